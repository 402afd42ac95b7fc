"""Payments in the client log and their shares among a machine's partners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.logline import kept_events
from ..functions.payload import payload_ok, quote_numbers

PAYMENT_EVENT_TYPE = "MINIK_CLIENT_PAY_REQ"
# Each share of the revenue and the rate it is taken by.
SHARE_RATES = {"inv_share": "inv_rate", "age_share": "age_rate", "com_share": "com_rate", "par_share": "par_rate"}


def payments(lines: DataFrame) -> DataFrame:
    """Payments of raw log lines: archive_dt, mid, order_id and `amount`, one row per order.

    An order may be logged several times; its largest amount counts.
    """
    events = kept_events(lines.select("archive_dt", "line")).where((F.col("event_type") == PAYMENT_EVENT_TYPE) & payload_ok())
    typed = events.select("archive_dt", "mid", F.from_json("payload", "order_id variant, amount variant").alias("typed"), F.from_json(quote_numbers(F.col("payload")), "order_id string").alias("text"))
    number = r"^(BIGINT|DECIMAL|DOUBLE)"
    order_type, amount_type = (F.schema_of_variant(F.col("typed")[name]) for name in ("order_id", "amount"))
    usable = (order_type.rlike(number) | (order_type == "STRING")) & amount_type.rlike(number)
    amounts = typed.where(usable).select("archive_dt", "mid", F.col("text.order_id").alias("order_id"), F.try_variant_get(F.col("typed.amount"), "$", "double").alias("amount"))
    return amounts.groupBy("archive_dt", "mid", "order_id").agg(F.max("amount").alias("amount"))


def machine_revenue_shares(lines: DataFrame, admin: DataFrame) -> DataFrame:
    """Per archive day and machine with payments: orders, revenue, and the revenue times each of the
    machine's rates. A rate on which the machine's back-office rows disagree gives a null share."""
    revenue = payments(lines).groupBy("archive_dt", "mid").agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue"))
    agreed = [F.when(F.min(rate) == F.max(rate), F.min(rate)).alias(rate) for rate in SHARE_RATES.values()]
    rates = admin.groupBy(F.col("mid").cast("string").alias("mid")).agg(*agreed)
    shares = [(F.col("revenue") * F.col(rate)).alias(share) for share, rate in SHARE_RATES.items()]
    return revenue.join(rates, "mid", "left").select("archive_dt", "mid", "orders", "revenue", *shares)
