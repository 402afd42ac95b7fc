"""Learning jobs: train on play history up to day D, store the model, return predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import learning as ops
from ..sources.tables import read_table
from ..sources.warehouse import Warehouse
from .defaults import DEFAULT_DAY


def forecast_song_plays(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Trains the next-day play forecast on days up to `day`, stores the model under
    `models/forecast_song_plays/trained_dt=<day>`, and returns the forecast of the next day
    for every song played in the 31 days ending on `day`."""
    wh = Warehouse.for_sources(spark, tables_dir)
    plays = read_table(spark, tables_dir, "song_plays").where(F.col("data_dt") <= day)
    model = ops.fit_forecast(plays, day)
    path = f"{wh.path('models/forecast_song_plays')}/trained_dt={day}"
    model.drop("trained_dt").write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    return ops.predict_next_day(plays, day, stored)


def recommend_songs(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, k: int = 10) -> DataFrame:
    """Trains the song popularity model on days up to `day` (named users only), stores it under
    `models/recommend_songs/trained_dt=<day>`, and returns each regular user's k recommendations."""
    wh = Warehouse.for_sources(spark, tables_dir)
    training = read_table(spark, tables_dir, "song_plays").where(
        (F.col("data_dt") <= day) & F.col("songid").isNotNull() & F.col("uid").isNotNull() & (F.col("uid") != "0")
    )
    path = f"{wh.path('models/recommend_songs')}/trained_dt={day}"
    ops.song_popularity(training).write.mode("overwrite").parquet(path)
    popularity = spark.read.parquet(path)
    return ops.recommend_unsung(training, popularity, k)
