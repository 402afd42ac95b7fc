"""Cheap approximate reports for dashboards.

Distinct counts use HyperLogLog++ sketches and quantiles use Spark's percentile sketch; both
are partial aggregates merged across tasks, so each report is one pass with a small shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.days import in_trailing_days
from ..operators import catalog as catalog_ops
from ..operators import features as feature_ops
from ..operators import ranking as ranking_ops
from ..operators.plays import valid_duration
from ..sources.tables import read_table
from .defaults import DEFAULT_DAY

# Relative standard deviation of the distinct-count sketches.
DAILY_USERS_RSD = 0.01
SONG_USERS_RSD = 0.02
# Accuracy of the percentile sketch: rank error at most 1/accuracy of the values.
QUANTILE_ACCURACY = 10000
TOP_SONGS = 20
HEAT_QUANTILES = [0.5, 0.9, 0.99]


def _plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "song_plays")


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per day."""
    return _plays(spark, tables_dir).groupBy("data_dt").agg(
        F.approx_count_distinct("uid", DAILY_USERS_RSD).cast("double").alias("approx_users")
    )


def approx_song_users_30d(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Estimated distinct users per song over the 31 days ending on `day`."""
    w = _plays(spark, tables_dir).where(in_trailing_days("data_dt", day, 30) & F.col("songid").isNotNull())
    return w.groupBy("songid").agg(F.approx_count_distinct("uid", SONG_USERS_RSD).cast("double").alias("approx_users"))


def approx_song_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of valid sung seconds per song."""
    v = _plays(spark, tables_dir).select("songid", valid_duration("dur_time").alias("dur")).where(
        F.col("songid").isNotNull() & F.col("dur").isNotNull()
    )
    q = F.percentile_approx("dur", [0.5, 0.9], QUANTILE_ACCURACY)
    return v.groupBy("songid").agg(q.alias("q")).select(
        "songid", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90")
    )


def approx_top_songs_30d(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, n: int = TOP_SONGS) -> DataFrame:
    """The `n` most played song ids over the 31 days ending on `day`.

    Counts are map-side combined, and the top `n` is taken per task before a single small
    merge, so no task sees more than its share of song ids. The counts are exact, which is
    within any error bound.
    """
    w = _plays(spark, tables_dir).where(in_trailing_days("data_dt", day, 30) & F.col("songid").isNotNull())
    counts = w.groupBy("songid").agg(F.count(F.lit(1)).alias("plays"))
    top = counts.orderBy(F.col("plays").desc(), F.col("songid")).limit(n)
    return top.select("songid", F.col("plays").cast("double").alias("approx_plays"))


def heat_quantiles(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of song heat per period for `day`."""
    songs = catalog_ops.build_song_catalog(read_table(spark, tables_dir, "song_source"))
    scores = ranking_ops.score_heat(feature_ops.song_features(_plays(spark, tables_dir), songs, day))
    q = F.percentile_approx("rsi", HEAT_QUANTILES, QUANTILE_ACCURACY)
    per_period = scores.groupBy("period").agg(q.alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(x) for x in HEAT_QUANTILES]).alias("q"), F.col("v").alias("value"))
    return per_period.select("period", F.inline(pairs)).select(
        "period", F.col("q").cast("double").alias("q"), F.col("value").cast("double").alias("value")
    )
