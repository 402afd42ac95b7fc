"""Splitting raw client log lines.

A line is `epoch_seconds&mid&EVENT_TYPE&payload&exec_ver&ui_ver`. Trailing `&` characters are
removed before splitting, as a Java `String.split` would drop the empty pieces they leave, and
only lines of exactly six fields are kept, so a payload that contains `&` drops its line.
Fields are never trimmed and the event type keeps its case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Event type of a song-play operation, matched exactly (case matters).
PLAY_EVENT_TYPE = "MINIK_CLIENT_SONG_PLAY_OPERATE_REQ"

FIELD_COUNT = 6


def log_fields(line: Column | str = "line") -> Column:
    """Array of the line's `&`-separated fields after dropping trailing `&` characters.

    Few lines end with `&`, so only those pay for the pattern that drops them.
    """
    c = F.col(line) if isinstance(line, str) else line
    trimmed = F.when(c.endswith("&"), F.regexp_replace(c, r"&+\z", "")).otherwise(c)
    return F.split(trimmed, "&", -1)


def with_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds `fields` and `kept` (exactly six fields) to raw lines."""
    fields = log_fields(line_col)
    return lines.withColumn("fields", fields).withColumn("kept", F.size("fields") == FIELD_COUNT)


def kept_events(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Kept lines with their named fields.

    Output columns: every input column except the line, plus `epoch_field`, `mid`,
    `event_type`, `payload`, `exec_ver`, `ui_ver` as unchanged text.
    """
    f = F.col("fields")
    others = [c for c in lines.columns if c != line_col]
    return (
        with_fields(lines, line_col)
        .where(F.col("kept"))
        .select(
            *others,
            F.get(f, 0).alias("epoch_field"),
            F.get(f, 1).alias("mid"),
            F.get(f, 2).alias("event_type"),
            F.get(f, 3).alias("payload"),
            F.get(f, 4).alias("exec_ver"),
            F.get(f, 5).alias("ui_ver"),
        )
    )


def epoch_seconds(epoch_field: Column | str = "epoch_field") -> Column:
    """The first field as epoch seconds when it is digits only (no sign, no other text), else null."""
    c = F.col(epoch_field) if isinstance(epoch_field, str) else epoch_field
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))


def epoch_day(epoch: Column) -> Column:
    """Days from 1970-01-01 to the UTC+8 day of epoch seconds of any size, as a whole number.

    Decimals hold every epoch, and the six digits they keep behind the point are finer than a second's share of a day.
    """
    return F.floor((epoch.cast("decimal(20,0)") + F.lit(8 * 3600)) / F.lit(86400)).cast("bigint")


def local_time_text(epoch: Column, pattern: str) -> Column:
    """Formats epoch seconds as local time at UTC+8 with a datetime pattern.

    The offset is applied as arithmetic on a zone-less timestamp, so the result does not
    depend on the session time zone.
    """
    local = F.timestamp_add("SECOND", epoch + F.lit(8 * 3600), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.date_format(local, pattern)
