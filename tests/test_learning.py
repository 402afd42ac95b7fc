"""Forecast quality against the simple baselines; recommendations equal a brute-force ranking."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from songhouse.functions.days import shift_day
from songhouse.operators import learning
from songhouse.plans import learning_jobs


@pytest.mark.parametrize("day", ["20261210", "20261215"])
def test_forecast_not_worse_than_baselines(spark, odd_dir, day):
    pred = learning_jobs.forecast_song_plays(spark, odd_dir, day)
    plays = spark.read.parquet(f"{odd_dir}/song_plays.parquet").where("songid IS NOT NULL")
    truth = plays.where(F.col("data_dt") == shift_day(day, 1)).groupBy("songid").agg(F.count("*").alias("y"))
    lag = plays.where(F.col("data_dt") == day).groupBy("songid").agg(F.count("*").alias("lag1"))
    m7 = plays.where(F.col("data_dt").between(shift_day(day, -6), day)).groupBy("songid").agg((F.count("*") / 7).alias("m7"))
    j = pred.join(truth, "songid", "left").join(lag, "songid", "left").join(m7, "songid", "left").fillna(0)
    active = plays.where(F.col("data_dt").between(shift_day(day, -30), day)).select("songid").distinct()
    assert j.count() == active.count() and j.join(active, "songid", "left_anti").count() == 0
    r = j.agg(*[F.avg(F.abs(F.col("y") - F.col(c))).alias(c) for c in ("predicted", "lag1", "m7")]).first()
    assert r.predicted <= min(r.lag1, r.m7) + 1e-9
    first = sorted(map(tuple, pred.collect()))
    again = learning_jobs.forecast_song_plays(spark, odd_dir, day)
    assert sorted(map(tuple, again.collect())) == first


def test_recommendations_equal_brute_force(spark, odd_dir):
    day = "20261215"
    got = learning_jobs.recommend_songs(spark, odd_dir, day).toPandas()
    p = pd.read_parquet(f"{odd_dir}/song_plays.parquet")
    t = p[(p.data_dt <= day) & p.songid.notna() & p.uid.notna() & (p.uid != "0")]
    pop = t.groupby("songid").size().reset_index(name="n").sort_values(["n", "songid"], ascending=[False, True])
    order = list(pop.songid)
    want = []
    for uid, g in t.groupby("uid"):
        if len(g) < 5:
            continue
        sung = set(g.songid)
        recs = [s for s in order if s not in sung][:10]
        want += [(uid, i + 1, s) for i, s in enumerate(recs)]
    assert sorted(map(tuple, got[["uid", "rank", "songid"]].itertuples(index=False, name=None))) == sorted(want)


def test_late_ranks_are_joined_like_early_ones(spark, odd_dir):
    plays = spark.read.parquet(f"{odd_dir}/song_plays.parquet").where("songid IS NOT NULL AND uid IS NOT NULL AND uid != '0'")
    popularity = learning.song_popularity(plays)
    few, all_early = (sorted(map(tuple, learning.recommend_unsung(plays, popularity, broadcast_ranks=n).collect())) for n in (3, 10**6))
    assert few == all_early and few


def test_features_of_a_history_with_gaps(spark):
    rows = [("a", "20261201")] * 7 + [("a", "20261210")] * 14 + [("b", "20261109"), (None, "20261210"), ("c", "20261211"), ("c", "2026121x")]
    plays = spark.createDataFrame(rows, "songid string, data_dt string")
    got = learning.forecast_features(learning.play_histories(plays, "20261210", 31), 31, 31).select("songid", "lag1", "mean7", "mean28")
    assert list(map(tuple, got.collect())) == [("a", 14.0, 2.0, 0.75)]
