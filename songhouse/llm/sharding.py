"""Even shards that keep linked documents together, by balanced label propagation.

Documents start in shards dealt by hash. In each round every linked document asks for the shard
where most of its leading neighbours are; a shard takes in only as many bytes as its quota leaves
room for, so a large group of linked documents cannot flood it. After the rounds all documents are
laid out in order of shard and group and cut into equal ranges of bytes. That leaves sizes equal up
to one document and cuts a group only where a border falls into it, so the quotas of the rounds can
be wide.

Documents that follow the same leader move together. A group larger than the room that a shard has
beyond its even share is split into parts with leaders of their own.

Links are given as (`node`, `leader`) rows and lead from a document to one that is followed: two
linked documents then never swap places. Equal texts are linked to one of them, not in pairs.

Defined results: a null text has no bytes and the checksum of an empty text; null and repeated ids
are rows like any other; an empty table gives an empty result. Other columns are not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import stage, table, text_or_empty

SHARDS = 40
ROUNDS = 3
SLACK = 1.5
ROW_OVERHEAD = 16


def propagate_labels(nodes: DataFrame, links: DataFrame, shards: int, rounds: int = ROUNDS, slack: float = SLACK) -> DataFrame:
    """`nodes` (`node`, `size`, ...) with a `shard` that most of each node's leaders share.

    Shards stay near their quota of all bytes, (1 + slack) / shards.
    """
    placed = stage(nodes.withColumn("shard", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int")))
    # At most one row per shard from here on.
    quota = placed.agg((F.sum("size") * (1 + slack) / shards).alias("quota"))
    for turn in range(rounds):
        leaders = placed.select(F.col("node").alias("leader"), F.col("shard").alias("wish"))
        votes = links.join(leaders, "leader").groupBy("node", "wish").agg(F.count(F.lit(1)).alias("votes"), F.min("leader").alias("followed"))
        best = F.max_by(F.struct("wish", "followed"), F.struct("votes", -F.col("wish")))
        wishes = votes.groupBy("node").agg(best.alias("best")).select("node", "best.*")
        asked = placed.join(wishes, "node", "left").withColumn("wish", F.coalesce("wish", "shard"))
        flows = asked.groupBy("shard", "wish").agg(F.sum("size").alias("bytes"))
        moving = F.when(F.col("shard") != F.col("wish"), F.col("bytes")).otherwise(0)
        staying = flows.groupBy("shard").agg((F.sum("bytes") - F.sum(moving)).alias("staying"))
        entering = flows.groupBy(F.col("wish").alias("to")).agg(F.sum(moving).alias("entering"))
        room = (
            entering.join(staying, F.col("to") == F.col("shard"), "left")
            .crossJoin(F.broadcast(quota))
            .select("to", F.greatest(F.lit(0.0), F.try_divide(F.col("quota") - F.coalesce("staying", F.lit(0)), F.col("entering"))).alias("share"))
        )
        draw = F.pmod(F.xxhash64("followed", F.lit(turn)), F.lit(1 << 30)) / float(1 << 30)
        admitted = (F.col("shard") != F.col("wish")) & (draw < F.coalesce("share", F.lit(0.0)))
        moved = asked.join(F.broadcast(room), F.col("wish") == F.col("to"), "left")
        placed = stage(moved.withColumn("shard", F.when(admitted, F.col("wish")).otherwise(F.col("shard"))).select(*placed.columns))
    return placed


def level_shards(placed: DataFrame, shards: int) -> DataFrame:
    """`placed` (`node`, `leader`, `size`, `shard`, ...) cut anew into equal ranges of bytes.

    The rows are laid out by shard and leader, in parallel ranges of the layout. Adds `slot`, the
    row's place in its shard, from 0 without gaps.
    """
    key = ["shard", "leader", "node"]
    laid = stage(placed.repartitionByRange(*key).withColumn("range", F.spark_partition_id()))
    # One row per partition of the layout.
    ranges = laid.groupBy("range").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(
        "range",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )
    inside = Window.partitionBy("range").orderBy(*key)
    middle = F.col("bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    even = F.least(F.floor(middle * shards / F.col("total")), F.lit(shards - 1)).cast("int")
    placed_anew = stage(
        laid.join(starts, "range")
        .withColumn("place", F.col("rows_before") + F.row_number().over(inside))
        .withColumn("shard", even)
        .drop("range", "bytes_before", "rows_before", "total")
    )
    firsts = placed_anew.groupBy("shard").agg(F.min("place").alias("first"))
    return placed_anew.join(F.broadcast(firsts), "shard").withColumn("slot", F.col("place") - F.col("first")).drop("place", "first")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per document of (`doc_id`, `text`) its `shard` of near equal bytes and its `slot` there.

    Documents with equal texts are linked. `size` counts the text's bytes and a fixed overhead.
    """
    text = text_or_empty().cast("binary")
    rows = stage(
        docs.select(
            "doc_id",
            (F.octet_length(text) + ROW_OVERHEAD).cast("bigint").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.sha2(text, 256).alias("digest"),
        ).withColumn("node", F.monotonically_increasing_id())
    )
    room = (rows.agg(F.sum("size").alias("bytes")).first().bytes or 1) * SLACK / shards
    groups = rows.groupBy("digest").agg(
        F.min("node").alias("first"), F.count(F.lit(1)).alias("copies"), F.ceil(F.sum("size") / room).alias("parts")
    )
    linked = rows.join(groups.where("copies > 1").drop("copies"), "digest", "left")
    linked = stage(linked.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts"))))
    # Fewer than two parts per shard, since each large group fills more than its room.
    parts = linked.where("parts > 1").groupBy("digest", "part").agg(F.min("node").alias("leader"))
    led = linked.join(F.broadcast(parts), ["digest", "part"], "left").withColumn("leader", F.coalesce("leader", "first", "node"))
    nodes = stage(led.drop("digest", "first", "parts", "part"))
    placed = propagate_labels(nodes, nodes.where("leader != node").select("node", "leader"), shards)
    return level_shards(placed, shards).select("doc_id", "size", "text_crc32", "shard", "slot")


def even_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All `documents` in shards of near equal bytes."""
    placed = shard_documents(table(spark, tables_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )
