"""Learning from play history: next-day play forecasts and song recommendations.

Forecast. For a song and an as-of day t, the features are the plays on t, the mean daily plays
over t-6..t and over t-27..t (missing days count 0). The prediction for t+1 is
`scale * (a * lag1 + b * mean7 + c * mean28)`; the weights are chosen on a grid, by least mean
absolute error over the as-of days of the training range. Both simple baselines (yesterday's
plays, the 7-day mean) are points of the grid. Only the days that matter are read, and
each song's daily counts are gathered in one short array, from which all its features follow.

Recommendations. Songs are ranked by training plays (ties by song id). A user's
recommendations are the first k songs of that ranking the user has not sung; they lie within
the top k + P ranks, P being the number of distinct songs the user sang, so each user asks for
exactly that many ranks through an equi-join on the rank — no cap, no cross product. Every user
asks for the first ranks, so a bounded number of those is broadcast; only later ranks, which few
users ask for, are shuffled.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.days import parse_day, shift_day, to_day_date
from .ranks import number_rows

LONG_MEAN_DAYS = 28
SHORT_MEAN_DAYS = 7
ACTIVE_DAYS = 30
TRAIN_DAYS = 30
WEIGHT_STEP = 0.25
# The most popular songs up to this rank are broadcast, a few MB.
BROADCAST_RANKS = 50_000
SCALES = [0.5, 0.6, 0.7, 0.8, 0.9, 1.0]


def play_histories(plays: DataFrame, day: str, days: int) -> DataFrame:
    """Per song id played in the `days` days ending on `day`: `past`, its plays on each, oldest first."""
    first = shift_day(day, 1 - days)
    place = F.date_diff(to_day_date("data_dt"), F.lit(parse_day(first)))
    daily = (
        plays.where(F.col("data_dt").between(first, day) & F.col("songid").isNotNull())
        .groupBy("songid", place.alias("place"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("place").between(0, days - 1))
    )
    # At most one entry per day.
    counts = daily.groupBy("songid").agg(F.map_from_entries(F.collect_list(F.struct("place", "n"))).alias("counts"))
    every = F.sequence(F.lit(0), F.lit(days - 1))
    return counts.select("songid", F.transform(every, lambda i: F.coalesce(F.try_element_at("counts", i), F.lit(0))).alias("past"))


def forecast_features(histories: DataFrame, first: int, last: int) -> DataFrame:
    """lag1, mean7 and mean28 of each song as of places `first` to `last` (from 1) of its history, if
    it was played in the 31 days ending there; `past` and the place `t` are kept."""

    def plays_of(days: int) -> Column:
        recent = F.slice("past", F.col("t") - days + 1, days)
        return F.aggregate(recent, F.lit(0).cast("bigint"), lambda total, n: total + n)

    placed = histories.select("songid", "past", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("t"))
    return placed.where(plays_of(ACTIVE_DAYS + 1) > 0).select(
        "songid",
        "past",
        "t",
        F.element_at("past", F.col("t")).cast("double").alias("lag1"),
        (plays_of(SHORT_MEAN_DAYS) / SHORT_MEAN_DAYS).alias("mean7"),
        (plays_of(LONG_MEAN_DAYS) / LONG_MEAN_DAYS).alias("mean28"),
    )


def weight_grid() -> list[tuple[float, float, float, float]]:
    """Candidate (a, b, c, scale): weights on the simplex in steps of 0.25, times each scale."""
    steps = int(round(1 / WEIGHT_STEP))
    out = []
    for i, j in itertools.product(range(steps + 1), repeat=2):
        if i + j <= steps:
            out += [(i * WEIGHT_STEP, j * WEIGHT_STEP, (steps - i - j) * WEIGHT_STEP, s) for s in SCALES]
    return out


def _predict(a, b, c, s):
    return F.lit(s) * (F.lit(a) * F.col("lag1") + F.lit(b) * F.col("mean7") + F.lit(c) * F.col("mean28"))


def fit_forecast(plays: DataFrame, day: str) -> DataFrame:
    """One-row model trained on the 61 days up to `day`: `a, b, c, scale, train_mae, trained_dt`.

    Training pairs are (features as of t, plays on t+1) for t in the 30 days before `day`.
    The mean errors of all candidates are columns of one aggregation. Without training pairs the
    first candidate is taken.
    """
    before = ACTIVE_DAYS + 1
    train = forecast_features(play_histories(plays, day, TRAIN_DAYS + before), before, before + TRAIN_DAYS - 1)
    train = train.withColumn("y", F.element_at("past", F.col("t") + 1))
    grid = weight_grid()
    errors = train.agg(*[F.avg(F.abs(F.col("y") - _predict(*g))).alias(f"e{i}") for i, g in enumerate(grid)])
    least = F.array_min(F.array(*[F.struct(F.col(f"e{i}").alias("mae"), F.lit(i).alias("i")) for i in range(len(grid))]))
    best = errors.select(least.alias("b")).select(F.col("b.mae").alias("mae"), F.col("b.i").alias("i"))
    table = F.array(*[F.struct(*[F.lit(x) for x in g]) for g in grid])
    chosen = best.select(F.get(table, F.col("i")).alias("w"), "mae")
    return chosen.select(
        F.col("w.col1").alias("a"), F.col("w.col2").alias("b"), F.col("w.col3").alias("c"),
        F.col("w.col4").alias("scale"), F.col("mae").alias("train_mae"), F.lit(day).alias("trained_dt"),
    )


def predict_next_day(plays: DataFrame, day: str, model: DataFrame) -> DataFrame:
    """Per song id with a play in the 31 days ending on `day`: the forecast plays of the next day.

    The model is one row of four weights; they are read once and applied as literals.
    """
    w = model.select("a", "b", "c", "scale").first()
    feats = forecast_features(play_histories(plays, day, ACTIVE_DAYS + 1), ACTIVE_DAYS + 1, ACTIVE_DAYS + 1)
    pred = _predict(w["a"], w["b"], w["c"], w["scale"])
    return feats.select("songid", F.greatest(pred, F.lit(0.0)).alias("predicted"))


def song_popularity(training: DataFrame) -> DataFrame:
    """Training plays per song id with its popularity rank (1 = most played, ties by song id)."""
    counts = training.groupBy("songid").agg(F.count(F.lit(1)).alias("plays")).withColumn("all", F.lit(1))
    ranked = number_rows(counts, "all", [F.col("plays").desc(), F.col("songid")], "pop_rank")
    return ranked.drop("all")


def recommend_unsung(
    training: DataFrame, popularity: DataFrame, k: int = 10, min_plays: int = 5, broadcast_ranks: int = BROADCAST_RANKS
) -> DataFrame:
    """For each user with at least `min_plays` training plays: the k most popular songs the
    user has not sung, as `uid, rank, songid`."""
    sung = training.select("uid", "songid").distinct()
    users = training.groupBy("uid").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("songid").alias("p")).where(
        F.col("n") >= min_plays
    )
    asks = users.select("uid", F.explode(F.sequence(F.lit(1), F.col("p") + k)).alias("pop_rank"))
    ranks, first = popularity.select("pop_rank", "songid"), F.col("pop_rank") <= broadcast_ranks
    early = asks.where(first).join(F.broadcast(ranks.where(first)), "pop_rank")
    late = asks.where(~first).join(ranks.where(~first), "pop_rank")
    cand = early.unionByName(late).join(sung, ["uid", "songid"], "left_anti")
    w = Window.partitionBy("uid").orderBy("pop_rank")
    return cand.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select("uid", "rank", "songid")
