"""Day arithmetic on `yyyyMMdd` text.

Run days are job parameters, so window bounds are computed once on the driver and compared
with the bare `data_dt` column as text. For valid `yyyyMMdd` days text order is day order,
and a literal comparison lets Spark prune day partitions and push the filter into the scan.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FORMAT = "%Y%m%d"


def parse_day(day: str) -> date:
    """`yyyyMMdd` text to a date; raises on anything else."""
    return datetime.strptime(day, DAY_FORMAT).date()


def format_day(d: date) -> str:
    return d.strftime(DAY_FORMAT)


def shift_day(day: str, days: int) -> str:
    """The day `days` after `day` (negative for earlier days)."""
    return format_day(parse_day(day) + timedelta(days=days))


def days_between(first: str, last: str) -> list[str]:
    """Every day from `first` to `last`, both included, oldest first."""
    start, end = parse_day(first), parse_day(last)
    return [format_day(start + timedelta(days=i)) for i in range((end - start).days + 1)]


def in_trailing_days(day_col: Column | str, day: str, look_back: int) -> Column:
    """`day - look_back <= day_col <= day`, both ends included (8 days for a look-back of 7)."""
    c = F.col(day_col) if isinstance(day_col, str) else day_col
    return c.between(shift_day(day, -look_back), day)


def to_day_date(day_col: Column | str) -> Column:
    """`yyyyMMdd` text to a DATE, null when the text is not a day."""
    c = F.col(day_col) if isinstance(day_col, str) else day_col
    return F.try_to_date(c, "yyyyMMdd")


def day_text(date_col: Column) -> Column:
    """A DATE as `yyyyMMdd` text."""
    return F.date_format(date_col, "yyyyMMdd")
