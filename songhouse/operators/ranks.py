"""Numbering rows 1..n within groups by a total order, at any group size.

The input is range-partitioned on (group, order) and sorted within partitions, so each partition
holds a contiguous slice of the order and no group has to fit into one task. Every row gets its
partition and position from `monotonically_increasing_id`; the rows per (partition, group) are
counted, and a row's number is the count of its group's rows in earlier partitions plus its
position in its own. The indexed rows are stored before counting, so both passes see the same
partitioning. Parquet keeps them: it takes a fraction of the space of checkpointed rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33


def ensure_checkpoint_dir(df: DataFrame) -> None:
    """Sets the session's checkpoint folder when none is set (from `spark.checkpoint.dir`, or
    under the warehouse folder)."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    target = spark.conf.get("spark.checkpoint.dir", None)
    if not target:
        root = spark.conf.get("songhouse.warehouse.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
        target = f"{root.rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(target)


def _store(df: DataFrame) -> DataFrame:
    """`df` computed once and kept as Parquet in the checkpoint folder."""
    ensure_checkpoint_dir(df)
    place = f"{df.sparkSession.sparkContext.getCheckpointDir()}/rows-{uuid.uuid4().hex}"
    df.write.parquet(place)
    return df.sparkSession.read.schema(df.schema).parquet(place)


def number_rows(df: DataFrame, group_col: str | list[str], order: list[Column], out_col: str, stage: bool = True) -> DataFrame:
    """Adds `out_col` (bigint): 1..n within each `group_col` value in the given total order.

    `order` must be a total order within a group (end it with a unique key), so the numbers
    are repeatable. The ranges are chosen from a sample of the input, which reads it once more:
    `stage=False` skips storing the input, for input that is a cheap projection of
    stored data and can be read twice.
    """
    groups = [group_col] if isinstance(group_col, str) else list(group_col)
    staged = _store(df) if stage else df
    group = [F.col(g) for g in groups]
    ordered = staged.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
    indexed = _store(ordered.withColumn("_row_id", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_row_id"), _POSITION_BITS)
    pos = F.col("_row_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    located = indexed.withColumn("_part", part).withColumn("_pos", pos)
    counts = located.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).select(
        F.col("_part").alias("_o_part"), *[F.col(g).alias(f"_o_{i}") for i, g in enumerate(groups)], "_first", "_before"
    )
    keys = [F.col("_part") == F.col("_o_part")] + [F.col(g).eqNullSafe(F.col(f"_o_{i}")) for i, g in enumerate(groups)]
    # One row per group and one per partition at most, so the numbered rows need no second shuffle.
    numbered = located.join(F.broadcast(offsets), keys).drop("_o_part", *[f"_o_{i}" for i in range(len(groups))])
    number = (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("bigint")
    return numbered.withColumn(out_col, number).drop("_row_id", "_part", "_pos", "_first", "_before")
