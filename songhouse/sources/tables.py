"""Reading the raw input tables.

Each table is one Parquet dataset named after it inside a folder. Tables are always read
with their fixed schema, and the caller selects columns and filters so that Spark prunes the
scan and pushes predicates into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table with its fixed schema."""
    return spark.read.schema(schemas.RAW_TABLES[name]).parquet(table_path(tables_dir, name))


class Tables:
    """The raw tables of one folder, read lazily by name (`tables.song_plays`)."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.RAW_TABLES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
