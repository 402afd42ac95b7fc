"""Tab-separated text export of play rows, with an exact round trip.

Each row is one line of tab-separated fields. Inside a field a backslash is written as `\\\\`,
a tab as `\\t`, a line feed as `\\n` and a carriage return as `\\r`; a null field is the marker
`\\N`, which no escaped value can equal. Lines therefore never contain raw tabs or line breaks,
files stay splittable, and reading an export back gives exactly the rows that were written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_MARKER = r"\N"


def _escape(c: Column) -> Column:
    e = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    e = F.replace(e, F.lit("\t"), F.lit("\\t"))
    e = F.replace(e, F.lit("\n"), F.lit("\\n"))
    e = F.replace(e, F.lit("\r"), F.lit("\\r"))
    return F.coalesce(e, F.lit(NULL_MARKER))


def _unescape(field: Column) -> Column:
    # Split on escaped backslashes first, so that `\\t` (a backslash and a t) is not read as a tab.
    pieces = F.split(field, r"\\\\", -1)
    decoded = F.transform(
        pieces,
        lambda p: F.replace(F.replace(F.replace(p, F.lit("\\t"), F.lit("\t")), F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")),
    )
    return F.when(field == NULL_MARKER, F.lit(None).cast("string")).otherwise(F.array_join(decoded, "\\"))


def to_tsv_lines(df: DataFrame, columns: list[str]) -> DataFrame:
    """One `value` line per row with the given text columns, escaped and tab-separated."""
    return df.select(F.concat_ws("\t", *[_escape(F.col(c)) for c in columns]).alias("value"))


def from_tsv_lines(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Inverse of `to_tsv_lines`."""
    fields = F.split(F.col("value"), "\t", -1)
    return lines.select(*[_unescape(F.get(fields, i)).alias(c) for i, c in enumerate(columns)])


def write_tsv_partition(df: DataFrame, columns: list[str], path: str, day: str) -> str:
    """Writes `df` as text under `<path>/data_dt=<day>`, replacing an earlier export of that day."""
    target = f"{path.rstrip('/')}/data_dt={day}"
    to_tsv_lines(df, columns).write.mode("overwrite").text(target)
    return target


def read_tsv_partition(spark: SparkSession, columns: list[str], path: str, day: str) -> DataFrame:
    """Reads back the export of one day, adding `data_dt`."""
    lines = spark.read.text(f"{path.rstrip('/')}/data_dt={day}")
    return from_tsv_lines(lines, columns).withColumn("data_dt", F.lit(day))
