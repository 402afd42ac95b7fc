"""Structured Streaming jobs over the client log and the play table.

Sources are the raw Parquet tables read as file streams with their fixed schemas. Every job
keeps its progress in a checkpoint folder, so a restart resumes after the last committed
micro-batch: file sinks commit each batch's files through their own log (append jobs), while
running aggregates and the dedup store write one folder per micro-batch, which a re-run of
that batch replaces, so nothing is written twice.

The runnable entry points process everything available and stop (`availableNow`); the same
plans run continuously with another trigger.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.logline import epoch_day, epoch_seconds, kept_events, local_time_text
from ..operators import logs
from ..sources.tables import table_path
from ..sources.warehouse import Warehouse
from .upsert import read_batch, read_latest, write_versions

# Lines whose own day is at most this many days before their archive day are timely.
MAX_LATENESS_DAYS = 3


def checkpoint_root(spark: SparkSession, warehouse: Warehouse) -> str:
    """Stable folder for the stream checkpoints of one warehouse.

    It lies under `spark.checkpoint.dir` when the session names one, else under the warehouse,
    and is keyed by the warehouse's own location: a stream's progress belongs to the tables it
    writes, so a new warehouse starts its streams afresh and the same warehouse resumes them.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    base = configured.rstrip("/") if configured else f"{warehouse.root}/_checkpoints"
    key = hashlib.sha1(warehouse.root.encode()).hexdigest()[:12]
    return f"{base}/{warehouse.database}_{key}"


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table as a file stream. A table stored as one file is streamed from its folder
    with a file-name filter, since a file stream source watches folders."""
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schemas.RAW_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.schema(schemas.RAW_TABLES[name]).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def _run(queries) -> None:
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def timely_events(lines: DataFrame) -> DataFrame:
    """Kept lines whose own day (UTC+8) lies within three days before their archive day, with
    `epoch` (seconds) and `event_time` (timestamp).

    Spark evaluates a filter's columns anew wherever the condition names them. So the epoch is cut
    off the line's front rather than taken from the split fields, and the condition names it once.
    """
    ev = kept_events(lines.withColumn("epoch", epoch_seconds(F.substring_index("line", "&", 1))))
    # Whole day numbers hold for epochs that no timestamp does; those are never timely.
    lag = F.unix_date(F.try_to_date(F.col("archive_dt"), "yyyyMMdd")) - epoch_day(F.col("epoch"))
    # The cast, unlike timestamp_seconds, does not fail on such epochs, whichever condition runs first.
    return ev.where(lag.isin(*range(MAX_LATENESS_DAYS + 1))).withColumn("event_time", F.col("epoch").cast("timestamp"))


# ------------------------------------------------------------------ ingest


def stream_client_log_ingest(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams the client log into a plays table partitioned by day, with a quarantine of
    unusable lines alongside, and returns the plays table."""
    wh = Warehouse.for_sources(spark, tables_dir)
    ck = checkpoint_root(spark, wh)
    src = stream_table(spark, tables_dir, "client_log", max_files_per_trigger)
    plays = (
        logs.plays_from_lines(src)
        .writeStream.format("parquet")
        .partitionBy("data_dt")
        .option("checkpointLocation", f"{ck}/stream_plays")
        .trigger(availableNow=True)
        .start(wh.path("stream_plays"))
    )
    bad = (
        logs.quarantine_log_lines(src)
        .writeStream.format("parquet")
        .partitionBy("archive_dt")
        .option("checkpointLocation", f"{ck}/stream_quarantine")
        .trigger(availableNow=True)
        .start(wh.path("stream_quarantine"))
    )
    _run([plays, bad])
    return spark.read.schema(schemas.SONG_PLAYS).parquet(wh.path("stream_plays"))


# ------------------------------------------------------------------ dedup


DEDUP_SCHEMA = "line string, archive_dt string, batch_id bigint"


def stream_dedup_log_lines(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams the client log without lines repeated within an archive day.

    Each micro-batch first removes its own repeats with a map-side-combined aggregation, so a
    line copied many times never sends its copies to one task; then it drops the lines already
    stored for its archive days, reading only those days' folders of earlier batches; then it
    stores the new lines under its batch id. The stored lines are the dedup state, limited by
    day; a re-run batch replaces its own folder and compares only with earlier batches, so no
    line is emitted twice.
    """
    wh = Warehouse.for_sources(spark, tables_dir)
    ck = checkpoint_root(spark, wh)
    path = wh.path("stream_dedup_lines")
    src = stream_table(spark, tables_dir, "client_log", max_files_per_trigger)

    def store_new(batch: DataFrame, batch_id: int) -> None:
        distinct = batch.select("archive_dt", "line").distinct()
        days = [r["archive_dt"] for r in distinct.select("archive_dt").distinct().collect()]
        if not days:
            return
        seen = _read_batches(batch.sparkSession, path)
        fresh = distinct
        if seen is not None:
            earlier = seen.where(F.col("archive_dt").isin(days) & (F.col("batch_id") < batch_id))
            fresh = distinct.join(earlier.select("archive_dt", "line"), ["archive_dt", "line"], "left_anti")
        fresh.write.mode("overwrite").partitionBy("archive_dt").parquet(f"{path}/batch_id={batch_id}")

    q = (
        src.writeStream.foreachBatch(store_new)
        .option("checkpointLocation", f"{ck}/stream_dedup")
        .trigger(availableNow=True)
        .start()
    )
    _run([q])
    stored = _read_batches(spark, path)
    if stored is None:
        return spark.createDataFrame([], schemas.CLIENT_LOG)
    return stored.select("archive_dt", "line")


def _read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        df = spark.read.schema(DEDUP_SCHEMA).parquet(path)
        df.schema
        return df
    except AnalysisException:
        return None


# ------------------------------------------------------------------ hourly activity

HOURLY_VERSIONS_SCHEMA = "hour_start bigint, event_type string, mid string, lines bigint"


def stream_hourly_log_activity(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines and distinct machines per local hour and event type of timely log lines.

    A one-hour event-time window per (event type, machine) is counted with a four-day
    watermark: a timely line is at most three days older than its archive day, so no timely
    line can still reach an hour once the watermark has passed it, and its state is dropped.
    Counts are upserted per (hour, type, machine); distinct machines are counted on read.
    """
    wh = Warehouse.for_sources(spark, tables_dir)
    ck = checkpoint_root(spark, wh)
    path = wh.path("stream_hourly_versions")
    ev = timely_events(stream_table(spark, tables_dir, "client_log", max_files_per_trigger))
    counts = (
        ev.withWatermark("event_time", f"{MAX_LATENESS_DAYS + 1} days")
        .groupBy(F.window("event_time", "1 hour"), "event_type", "mid")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(F.unix_timestamp(F.col("window.start")).alias("hour_start"), "event_type", "mid", "lines")
    )
    q = (
        counts.writeStream.outputMode("update")
        .foreachBatch(
            lambda df, batch_id: write_versions(df, batch_id, path, ["hour_start", "event_type", "mid"], HOURLY_VERSIONS_SCHEMA)
        )
        .option("checkpointLocation", f"{ck}/stream_hourly")
        .trigger(availableNow=True)
        .start()
    )
    _run([q])
    latest = read_latest(spark, path, ["hour_start", "event_type", "mid"], HOURLY_VERSIONS_SCHEMA)
    return latest.groupBy(local_time_text(F.col("hour_start"), "yyyy-MM-dd HH:00:00").alias("hour"), "event_type").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.count("mid").alias("machines")
    )


# ------------------------------------------------------------------ machine last seen

LAST_SEEN_SCHEMA = "mid string, last_epoch bigint, exec_ver string, lines bigint"


def stream_machine_last_seen(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per machine id: latest epoch of its timely lines, the client version reported then (the
    largest text on ties) and its number of timely lines, upserted as the log streams in."""
    wh = Warehouse.for_sources(spark, tables_dir)
    ck = checkpoint_root(spark, wh)
    path = wh.path("stream_machine_last_seen")
    ev = timely_events(stream_table(spark, tables_dir, "client_log", max_files_per_trigger))
    per_machine = ev.groupBy("mid").agg(
        F.max(F.struct("epoch", "exec_ver")).alias("last"), F.count(F.lit(1)).alias("lines")
    ).select("mid", F.col("last.epoch").alias("last_epoch"), F.col("last.exec_ver").alias("exec_ver"), "lines")
    q = (
        per_machine.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_versions(df, batch_id, path, ["mid"], LAST_SEEN_SCHEMA))
        .option("checkpointLocation", f"{ck}/stream_last_seen")
        .trigger(availableNow=True)
        .start()
    )
    _run([q])
    return read_latest(spark, path, ["mid"], LAST_SEEN_SCHEMA)


# ------------------------------------------------------------------ song play counts

TRIPLES_SCHEMA = "data_dt string, songid string, uid string, n bigint"
COUNTS_SCHEMA = "data_dt string, songid string, plays bigint, users bigint"


def stream_song_play_counts(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per day and song id: plays and distinct users, kept current as play rows stream in.

    The streaming state counts rows per (day, song, user), spread over tasks by all three
    keys; nothing is dropped for lateness. Each micro-batch upserts the changed (day, song,
    user) counts, then recomputes and upserts the (day, song) rows it touched from them,
    reading only the day folders the batch touched (the batch's days are a short list).
    """
    wh = Warehouse.for_sources(spark, tables_dir)
    ck = checkpoint_root(spark, wh)
    triples_path, counts_path = wh.path("stream_song_user_counts"), wh.path("stream_song_counts")
    src = stream_table(spark, tables_dir, "song_plays", max_files_per_trigger).where(F.col("songid").isNotNull())
    triples = src.groupBy("data_dt", "songid", "uid").agg(F.count(F.lit(1)).alias("n"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        keys = ["data_dt", "songid", "uid"]
        write_versions(batch, batch_id, triples_path, keys, TRIPLES_SCHEMA, partition_by="data_dt")
        # What changed is read back from the stored rows: each use of the batch itself runs its stateful step again.
        changed = read_batch(batch.sparkSession, triples_path, TRIPLES_SCHEMA, batch_id)
        days = [r["data_dt"] for r in changed.select("data_dt").distinct().collect()]
        in_days = F.col("data_dt").isin(days)
        current = read_latest(batch.sparkSession, triples_path, keys, TRIPLES_SCHEMA, where=in_days, with_batch=True)
        counts = (
            current.groupBy("data_dt", "songid")
            .agg(F.sum("n").cast("bigint").alias("plays"), F.count("uid").alias("users"), F.max("batch_id").alias("batch_id"))
            .where(F.col("batch_id") == batch_id)
            .drop("batch_id")
        )
        write_versions(counts, batch_id, counts_path, ["data_dt", "songid"], COUNTS_SCHEMA, partition_by="data_dt")

    q = (
        triples.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{ck}/stream_song_counts")
        .trigger(availableNow=True)
        .start()
    )
    _run([q])
    return read_latest(spark, counts_path, ["data_dt", "songid"], COUNTS_SCHEMA)


# Reference SQL of the final tables of the streams that SQL states plainly.
STREAM_SQL = {
    "stream_dedup_log_lines": "SELECT DISTINCT archive_dt, line FROM client_log",
    "stream_song_play_counts": (
        "SELECT data_dt, songid, count(*) AS plays, count(DISTINCT uid) AS users "
        "FROM song_plays WHERE songid IS NOT NULL GROUP BY data_dt, songid"
    ),
}
