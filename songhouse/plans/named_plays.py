"""The play table under a name that SQL users and other sessions of the application can query."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.named_tables import create_day_table, read_day_table
from ..sources.tables import read_table
from ..sources.warehouse import Warehouse


def read_catalog_table(spark: SparkSession, tables_dir: str, database: str | None = None, table: str = "song_plays") -> DataFrame:
    """Stores the plays as `database`.`table` and reads them back by that name.

    All days but the last are there when the table is created. The last one arrives as a loader would bring
    it, as files in the table's folder, and is found when the table is read. The rows are also
    offered to other sessions as the view `global_temp`.`<database>_<table>`.
    """
    warehouse = Warehouse.for_sources(spark, tables_dir)
    database = database or f"{warehouse.database}_named"
    place = f"{warehouse.path('named')}/{table}-{uuid.uuid4().hex}"
    plays = read_table(spark, tables_dir, "song_plays")
    last = F.col("data_dt") == F.lit(plays.agg(F.max("data_dt")).first()[0] or "")
    create_day_table(plays.where(~last), database, table, place)
    plays.where(last).write.mode("append").partitionBy("data_dt").parquet(place)

    stored = read_day_table(spark, database, table)
    stored.createOrReplaceGlobalTempView(f"{database}_{table}")
    return stored
