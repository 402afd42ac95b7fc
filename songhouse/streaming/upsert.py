"""A keyed table maintained by streaming upserts.

Each micro-batch writes its changed rows under `versions/batch_id=<n>`, replacing that folder,
so a batch re-run after a failure rewrites the same folder and nothing is counted twice. The
table's content is, per key, the row of the highest batch id — a map-side-combined `max_by`,
so reading never gathers a key's versions in one place, and rows of a single batch are not
shuffled at all. Keys may be null; a null key is one key.

Every few batches the current content is written as a snapshot, `snapshots/upto=<n>`. Readers
take the newest snapshot and only the batch folders after it (pruned on the batch id), so the
cost of a read stays bounded however long the stream runs. Older folders are simply no longer
read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMPACT_EVERY = 20


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema
        return df
    except AnalysisException:
        return None


def latest_snapshot(spark: SparkSession, path: str) -> int | None:
    """Batch id covered by the newest snapshot, or None."""
    snaps = _read(spark, f"{path.rstrip('/')}/snapshots", "upto bigint")
    if snaps is None:
        return None
    row = snaps.select(F.max("upto").alias("m")).first()
    return row["m"] if row else None


def read_batch(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """The rows that one micro-batch stored."""
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/versions/batch_id={batch_id}")


def read_latest(
    spark: SparkSession, path: str, keys: list[str], schema: str, where: Column | None = None, with_batch: bool = False
) -> DataFrame:
    """The current rows of the table: per key, the latest stored version.

    `schema` lists the stored columns (keys and values). `where`, a condition on key columns,
    restricts the read; on the partition column of a partitioned table it prunes folders.
    `with_batch` adds `batch_id`, the batch that stored the row, or the last one its snapshot covers.

    A batch holds a key once. So rows that all come from one batch or one snapshot, as those of a
    day that arrived whole do, are current as they are and need no shuffle.
    """
    base = path.rstrip("/")
    upto = latest_snapshot(spark, base)
    parts = []
    versions = _read(spark, f"{base}/versions", schema + ", batch_id bigint")
    if versions is not None:
        parts.append(versions if upto is None else versions.where(F.col("batch_id") > upto))
    if upto is not None:
        snap = _read(spark, f"{base}/snapshots", schema + ", upto bigint")
        parts.append(snap.where(F.col("upto") == upto).withColumnRenamed("upto", "batch_id"))
    if where is not None:
        parts = [p.where(where) for p in parts]
    if not parts:
        return spark.createDataFrame([], schema + ", batch_id bigint" if with_batch else schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    first, last = rows.select(F.min("batch_id"), F.max("batch_id")).first()
    if first != last:
        latest = F.max_by(F.struct(*[F.col(c) for c in values]), "batch_id").alias("v")
        rows = rows.groupBy(*keys).agg(latest, F.max("batch_id").alias("batch_id")).select(*keys, "v.*", "batch_id")
    return rows.select(*keys, *values, *(["batch_id"] if with_batch else []))


def write_versions(
    batch: DataFrame,
    batch_id: int,
    path: str,
    keys: list[str] | None = None,
    schema: str | None = None,
    compact_every: int = COMPACT_EVERY,
    partition_by: str | None = None,
) -> None:
    """Stores the changed rows of one micro-batch, one per key; every `compact_every` batches (when `keys`
    and `schema` are given) also writes a snapshot of the whole current content.

    `partition_by` names a key column to partition the stored rows by, so that reads
    restricted on it touch only its folders.
    """
    base = path.rstrip("/")

    def write(df: DataFrame, target: str) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            # Rows arrive spread over every state partition; gathering each folder's rows (one
            # micro-batch's changes) into one task writes one file per folder per batch, not
            # one per state partition and folder.
            writer = df.repartition(F.col(partition_by)).write.mode("overwrite").partitionBy(partition_by)
        writer.parquet(target)

    write(batch, f"{base}/versions/batch_id={batch_id}")
    if keys is not None and schema is not None and compact_every and batch_id > 0 and batch_id % compact_every == 0:
        write(read_latest(batch.sparkSession, base, keys, schema), f"{base}/snapshots/upto={batch_id}")
