"""Joins of a large table with a small one when a few keys hold much of the large one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARES = 16


def join_spread(large: DataFrame, small: DataFrame, key: str, how: str, shares: int = SHARES, deal_by: str | None = None) -> DataFrame:
    """`large` joined with `small` on `key`, the rows of each key dealt to `shares` tasks.

    Every share gets its own copy of `small`, which should have few rows per key. The copies are shuffled,
    never broadcast: Spark judges them by the size of `small`, and all of them would have to fit into the
    driver and every executor. Rows of `large` without
    a key match nothing; they do not take part in the shuffle of an inner join, and are spread otherwise.

    Rows are dealt in the order in which they are read. A shuffle may give another order when a lost task
    runs again, so if `large` comes from one, `deal_by` must name a column whose value deals the rows.
    """
    share = "_share"
    while share in large.columns or share in small.columns:
        share += "_"
    number = F.xxhash64(deal_by) if deal_by else F.monotonically_increasing_id()
    dealt = large.withColumn(share, F.pmod(number, F.lit(shares)).cast("int"))
    copies = small.withColumn(share, F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    return dealt.join(copies.hint("merge"), [key, share], how).drop(share)
