"""Reading raw client log files as lines.

A day's log arrives as one or more plain or compressed text files, read by Spark's text reader. Gzip
files cannot be split, so each takes one task; bzip2 files and plain text are split by size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_client_log(spark: SparkSession, path: str, archive_dt: str) -> DataFrame:
    """One archive day's log (a file, folder or glob) as the `client_log` table rows (`archive_dt`, `line`)."""
    return spark.read.text(path).select(F.lit(archive_dt).alias("archive_dt"), F.col("value").alias("line"))
