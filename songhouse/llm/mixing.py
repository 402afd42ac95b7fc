"""Mixing sources to target weights with hash thresholds.

Each source gets a target number of words from its weight. Every document is taken a whole number
of times, and a fixed hash of its id decides which documents are taken once more. The hash limit
of a source is found without sorting: its words are summed by hash bucket, the bucket in which the
target is reached is split into finer buckets, and so on; only documents of that one bucket are
read again. The mix is a filter on the hash, so it is the same in every run.

Defined results: null texts have no words and are taken 0 words of; a null source is a source of
its own, the last in order; repeated rows are decided alike, since they share their hash; an empty
table gives an empty result. Other columns of the input are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import stage, table, text_or_empty, whole_row
from .words import WORD_PATTERN

SOURCE_WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BUCKET_BITS = 12
LEVELS = 4


def source_targets(sized: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Per source its `source_size` and `target`; the targets sum to the size of all sources.

    The sources share the total by weight. None gets more than `most` times its size; what a
    source cannot take is shared by the others, again by weight. In ascending order of
    size / weight the sources that reach their limit come first, so one pass of running sums
    finds the common rate of all the rest.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    weighted = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rated = weighted.withColumn(
        "rate",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after),
    )
    # The first source below its limit at its own rate sets the rate of all that follow.
    fits = F.when(F.col("rate") * F.col("weight") <= F.col("cap"), F.col("rate"))
    rate = F.first(fits, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return rated.withColumn("common", rate).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("common") * F.col("weight"), F.col("cap"))).alias("target")
    )


def _bucket(level: int) -> Column:
    """The bucket of a document on a level: the next BUCKET_BITS bits of its hash."""
    return F.shiftrightunsigned("hash", 64 - BUCKET_BITS * (level + 1)).bitwiseAND(F.lit((1 << BUCKET_BITS) - 1))


def _prefix(level: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - BUCKET_BITS * (level + 1))


def hash_limits(sized: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per source the hash prefix `limit`: documents below it hold about `wanted` words.

    `sized` has source, size and hash; `wanted` has source and wanted. A source without a limit
    takes none of its documents.
    """
    open_sources = wanted.where("wanted > 0").select(F.col("source").alias("s"), F.col("wanted").alias("rest"), F.lit(0).cast("bigint").alias("limit"))
    for level in range(LEVELS):
        same = F.col("source").eqNullSafe(F.col("s"))
        inside = same if level == 0 else same & (_prefix(level - 1) == F.col("limit"))
        sums = sized.join(open_sources, inside).groupBy("s", "rest", "limit", _bucket(level).alias("bucket")).agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("s").orderBy("bucket"))
        reached = sums.withColumn("upto", upto).withColumn("over", F.col("upto") >= F.col("rest"))
        # The first bucket that reaches the target; rounding may leave the last one just short.
        boundary = F.min_by(F.struct("bucket", "words", "upto"), F.struct(~F.col("over"), F.when(F.col("over"), F.col("bucket")).otherwise(-F.col("bucket"))))
        open_sources = stage(
            reached.groupBy("s", "rest", "limit")
            .agg(boundary.alias("b"))
            .select(
                "s",
                (F.col("rest") - F.col("b.upto") + F.col("b.words")).alias("rest"),
                (F.col("limit") * (1 << BUCKET_BITS) + F.col("b.bucket")).alias("limit"),
                F.col("b.words").alias("words"),
            )
        )
    # The last bucket holds single documents: take it if that comes nearer to the target.
    return open_sources.select("s", (F.col("limit") + F.when(F.col("rest") * 2 >= F.col("words"), 1).otherwise(0)).alias("limit"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Per document of (`doc_id`, `text`, `source`): how many words of it the mix takes.

    Returns doc_id, source, size, source_size, target, times (how often the document is taken)
    and taken = times * size.
    """
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    sized = stage(docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id").alias("hash")))
    targets = stage(source_targets(sized, weights, most))
    whole = F.least(F.floor(F.try_divide("target", "source_size")), F.lit(most)).cast("bigint")
    plan = targets.withColumn("whole", F.when(F.col("source_size") > 0, whole).otherwise(0))
    wanted = plan.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("wanted"))
    limits = hash_limits(sized, wanted)
    plan = plan.join(limits, F.col("source").eqNullSafe(F.col("s")), "left").drop("s").withColumnRenamed("source", "s")
    once_more = F.coalesce(_prefix(LEVELS - 1) < F.col("limit"), F.lit(False)) & (F.col("whole") < most)
    times = F.col("whole") + once_more.cast("bigint")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "source", "size", "source_size", "target", times.alias("times"), (times * F.col("size")).alias("taken")
    )


def take_mix(docs: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """The rows of `docs` as often as the mix takes them.

    Rows with one id and source share their hash, so they are taken alike.
    """
    mixed = mix_sources(docs, weights, most).where("times > 0").select("doc_id", "source", "times").distinct()
    rows = docs.select(whole_row(docs), F.col("doc_id").alias("id"), F.col("source").alias("own"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & F.col("own").eqNullSafe(F.col("source"))
    turn = F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))
    return rows.join(mixed, same).select("row", turn).select("row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all `documents`."""
    columns = ["doc_id", "size", "source_size", "target", "taken", "source", "times"]
    return mix_sources(table(spark, tables_dir, "documents")).select(*columns)
