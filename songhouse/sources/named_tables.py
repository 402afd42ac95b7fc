"""Tables that SQL users find by database and table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .warehouse import ddl, quote


def qualified(database: str, table: str) -> str:
    return f"{quote(database)}.{quote(table)}"


def create_day_table(df: DataFrame, database: str, table: str, place: str) -> None:
    """Writes `df` to the new folder `place`, partitioned by `data_dt`, and gives it a name in the catalog.

    An external table of that name is pointed to the new folder, and its old files stay. A table whose
    files belong to the catalog is never replaced.
    """
    spark, name = df.sparkSession, qualified(database, table)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql(f"DROP TABLE {name}")
    df.write.partitionBy("data_dt").parquet(place)
    spark.sql(f"CREATE TABLE {name} ({ddl(df.schema)}) USING parquet PARTITIONED BY (data_dt) LOCATION '{place}'")
    spark.catalog.recoverPartitions(name)


def read_day_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """The rows of `database`.`table`, with days whose folders were added since the catalog last looked."""
    spark.catalog.recoverPartitions(qualified(database, table))
    return spark.table(qualified(database, table))
