"""Warehouse storage: day-partitioned and snapshot tables, progress records and catalog entries.

Tables are Parquet folders under one root, kept in runs: every run writes a folder of its own and then
records what it holds, the whole table or some of its days, and readers take each from its newest run.
So a re-run of one day never touches another, an empty result clears its day, jobs may run side by
side, and a result that is still being read stays whole when it is written again. Each table is also
registered as an external table in the session catalog, so SQL users see what the jobs wrote last.

The root comes from the session: `songhouse.warehouse.dir` when set, else Spark's own
`spark.sql.warehouse.dir`, both of which name shared storage on a cluster.
"""

from __future__ import annotations

import hashlib
import os
import re
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WAREHOUSE_CONF = "songhouse.warehouse.dir"
_RUNS_SCHEMA = "day string, run string, written_at bigint"
# Stands for the day in the records of tables without days.
WHOLE_TABLE = ""


def warehouse_root(spark: SparkSession) -> str:
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ddl(schema) -> str:
    """A StructType as a column list for CREATE TABLE."""
    return ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


class Warehouse:
    """Tables of one warehouse, stored under `root` and registered in database `database`."""

    def __init__(self, spark: SparkSession, root: str, database: str = "songhouse"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database

    @classmethod
    def for_sources(cls, spark: SparkSession, tables_dir: str) -> "Warehouse":
        """The warehouse fed by the raw tables in `tables_dir`.

        Each source folder gets its own warehouse (named by a hash of the folder path) so that
        results and progress records of different inputs never mix. A URI counts as given, a plain
        path by the folder it leads to.
        """
        source = tables_dir.rstrip("/") if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", tables_dir) else os.path.abspath(tables_dir)
        key = hashlib.sha1(source.encode()).hexdigest()[:12]
        return cls(spark, f"{warehouse_root(spark)}/songhouse_{key}", f"songhouse_{key}")

    # ------------------------------------------------------------ paths and catalog

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def qualified(self, table: str) -> str:
        return f"{quote(self.database)}.{quote(table)}"

    def _ensure_table(self, table: str, schema: str, partitioned: bool, place: str | None = None) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(self.database)}")
        part = "PARTITIONED BY (data_dt)" if partitioned else ""
        cols = schema if not partitioned else schema + ", data_dt string"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({cols}) USING parquet {part} "
            f"LOCATION '{place or self.path(table)}'"
        )

    # ------------------------------------------------------------ writes

    def overwrite_partition(self, df: DataFrame, table: str, day: str) -> DataFrame:
        """Replaces day `day` of a day-partitioned table with `df` and returns the stored rows."""
        return self.write_run(df.drop("data_dt").withColumn("data_dt", F.lit(day)), table, [day])

    def overwrite_table(self, df: DataFrame, table: str) -> DataFrame:
        """Replaces a whole snapshot table and returns the stored rows."""
        run = uuid.uuid4().hex
        place = f"{self.path(table)}/run={run}"
        df.write.parquet(place)
        self._record(table, run, [WHOLE_TABLE])
        # Created over the folder of all runs, the table would get their names as a column.
        self._ensure_table(table, ddl(df.schema), False, place)
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} SET LOCATION '{place}'")
        self.spark.sql(f"REFRESH TABLE {self.qualified(table)}")
        return self.spark.read.schema(df.schema).parquet(place)

    # ------------------------------------------------------------ runs

    def _record(self, table: str, run: str, days: list[str]) -> None:
        """Makes a written run the newest of its days."""
        held = self.spark.createDataFrame([(day, run, time.time_ns()) for day in days], _RUNS_SCHEMA)
        held.coalesce(1).write.parquet(f"{self.root}/_runs/{table}/{run}")

    def write_run(self, df: DataFrame, table: str, days: list[str], folders: tuple[str, ...] = ()) -> DataFrame:
        """Replaces `days` of `table` with `df` (by `data_dt`) and returns the stored rows; days without
        rows become empty.

        `folders` names further columns that get folders of their own below the day's.
        """
        parts = ["data_dt", *folders]
        columns = [c for c in df.columns if c not in parts] + parts
        if not days:
            return df.select(*columns).limit(0)
        run = uuid.uuid4().hex
        df.write.partitionBy(*parts).parquet(f"{self.path(table)}/run={run}")
        self._record(table, run, days)

        if not folders:
            self._ensure_table(table, ddl(df.drop("data_dt").schema), True)
            parts = [f"PARTITION (data_dt='{day}')" for day in days]
            places = [f"{part} LOCATION '{self.path(table)}/run={run}/data_dt={day}'" for part, day in zip(parts, days)]
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} DROP IF EXISTS {', '.join(parts)}")
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} ADD {' '.join(places)}")
        return self._stored(table, ddl(df.select(*columns).schema), dict.fromkeys(days, run))

    def newest_runs(self, table: str) -> dict[str, str]:
        """The newest run of each day of `table`."""
        try:
            runs = self.spark.read.schema(_RUNS_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{self.root}/_runs/{table}")
            return dict(runs.groupBy("day").agg(F.max_by("run", F.struct("written_at", "run"))).collect())
        except AnalysisException:
            return {}

    def read_runs(self, table: str, schema: str, days: list[str] | None = None) -> DataFrame:
        """The newest rows of `days` (all days by default); `schema` must include `data_dt string`.

        Days and runs are folders, so only the files of the days asked for are read.
        """
        return self._stored(table, schema, {day: run for day, run in self.newest_runs(table).items() if days is None or day in days})

    def _stored(self, table: str, schema: str, runs: dict[str, str]) -> DataFrame:
        """The rows of each day in `runs` from the run named there."""
        if not runs:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema + ", run string").option("basePath", self.path(table))
        stored = reader.parquet(*[f"{self.path(table)}/run={run}" for run in sorted(set(runs.values()))])
        held = F.concat_ws("/", "run", "data_dt").isin([f"{run}/{day}" for day, run in runs.items()])
        return stored.where(held).drop("run")

    def read_partition(self, table: str, day: str, schema: str) -> DataFrame | None:
        """One stored day with `data_dt` added, or None when the day was never written."""
        run = self.newest_runs(table).get(day)
        return None if run is None else self._stored(table, schema + ", data_dt string", {day: run})

    def read_table(self, table: str) -> DataFrame:
        """The newest rows of a snapshot table."""
        return self.spark.read.parquet(f"{self.path(table)}/run={self.newest_runs(table)[WHOLE_TABLE]}")

    # ------------------------------------------------------------ progress records

    def mark_done(self, job: str, days: list[str] | str) -> None:
        """Records that `job` completed `days`, in one small write. Called after the days' data
        is written, so a crash between the two only causes those days to be redone."""
        days = [days] if isinstance(days, str) else sorted(days)
        if not days:
            return
        self.spark.createDataFrame([(d,) for d in days], "finished_day string").coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{self.root}/_progress/{job}/{days[0]}-{days[-1]}-{len(days)}")

    def done_days(self, job: str) -> set[str]:
        """Days recorded as complete for `job`."""
        try:
            rows = (
                self.spark.read.schema("finished_day string")
                .option("recursiveFileLookup", "true")
                .parquet(f"{self.root}/_progress/{job}")
                .distinct()
                .collect()
            )
        except AnalysisException:
            return set()
        return {r["finished_day"] for r in rows}
