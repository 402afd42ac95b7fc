"""Reports over the play table (`song_plays` columns, one row per play event).

Day windows are literal text bounds on `data_dt`, so they prune day partitions and push into
the scan. Plays are aggregated to small keys before any join with a dimension, which keeps a
machine or a song that holds a large share of all rows from landing in one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.days import day_text, in_trailing_days, shift_day, to_day_date
from .joins import join_spread

# Consume types of paid plays: per song and package.
PAID_CONSUME_TYPES = ["1", "2"]

# Sung seconds count only when the text is an integer in this range.
MAX_DURATION_SECONDS = 86400


def valid_duration(dur="dur_time"):
    """`dur_time` as bigint when it is integer text from 0 to 86400, else null."""
    c = F.col(dur) if isinstance(dur, str) else dur
    v = F.when(c.rlike(r"^[+-]?0*[0-9]{1,18}\z"), c.try_cast("bigint"))
    return F.when(v.between(0, MAX_DURATION_SECONDS), v)


def song_window_counts(plays: DataFrame, day: str, look_back: int = 0) -> DataFrame:
    """Per song id played in `day - look_back .. day`: plays, distinct users, distinct orders.

    Distinct counts are over the whole window. Spark plans the two distinct counts with an
    expand keyed on (song, value), so a hot song is spread over many tasks.
    """
    w = plays.where(in_trailing_days("data_dt", day, look_back) & F.col("songid").isNotNull())
    return w.groupBy("songid").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("uid").alias("users"),
        F.count_distinct("order_id").alias("orders"),
    )


def song_daily_plays(plays: DataFrame) -> DataFrame:
    """Per day and song id: plays, distinct users and distinct orders within the day."""
    return (
        plays.where(F.col("songid").isNotNull())
        .groupBy("data_dt", "songid")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count_distinct("uid").alias("users"),
            F.count_distinct("order_id").alias("orders"),
        )
    )


def song_peaks(plays: DataFrame, day: str) -> DataFrame:
    """Per song id played in the 31 days ending on `day`: the largest one-day play count in the
    8 days and in the 31 days ending on `day`."""
    daily = (
        plays.where(in_trailing_days("data_dt", day, 30) & F.col("songid").isNotNull())
        .groupBy("songid", "data_dt")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return daily.groupBy("songid").agg(
        F.coalesce(F.max(F.when(in_trailing_days("data_dt", day, 7), F.col("n"))), F.lit(0)).alias("top_7"),
        F.max("n").alias("top_30"),
    )


def machine_daily_plays(plays: DataFrame) -> DataFrame:
    """Per day and machine id: plays, distinct songs, users and sessions, and paid plays."""
    return plays.groupBy("data_dt", "mid").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("songid").alias("songs"),
        F.count_distinct("uid").alias("users"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_if(F.col("consume_type").isin(PAID_CONSUME_TYPES)).alias("paid_plays"),
    )


def paid_play_summary(plays: DataFrame) -> DataFrame:
    """Per day, consume type and package: plays and distinct orders."""
    return plays.groupBy("data_dt", "consume_type", "pkg_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("order_id").alias("orders")
    )


def session_summary(plays: DataFrame) -> DataFrame:
    """Per session: first and last day, machines, plays, distinct songs and sung seconds."""
    per_session = (
        plays.where(F.col("session_id").isNotNull())
        .withColumn("d", to_day_date("data_dt"))
        .groupBy("session_id")
        .agg(
            F.min("d").alias("first_d"),
            F.max("d").alias("last_d"),
            F.count_distinct("mid").alias("machines"),
            F.count(F.lit(1)).alias("plays"),
            F.count_distinct("songid").alias("songs"),
            F.coalesce(F.sum(valid_duration("dur_time")), F.lit(0)).cast("bigint").alias("dur_sum"),
        )
    )
    return per_session.select(
        "session_id", day_text(F.col("first_d")).alias("first_dt"), day_text(F.col("last_d")).alias("last_dt"),
        "machines", "plays", "songs", "dur_sum",
    )


def active_user_counts(plays: DataFrame) -> DataFrame:
    """Distinct users per day present in the table, over that day and the 8 and 31 days ending on it.

    Each (user, active day) pair covers the following days up to the user's next active day, at
    most 30 days on, so every (user, covered day) is produced once and the window counts are
    plain counts. A user's pairs number at most the days of the table, however many plays the
    user has, so an anonymous user holding a third of all rows stays small.
    """
    days = plays.select("data_dt").distinct()
    user_days = plays.where(F.col("uid").isNotNull()).select("uid", "data_dt").distinct()
    d = to_day_date("data_dt")
    nxt = F.lead(d).over(Window.partitionBy("uid").orderBy("data_dt"))
    covered = user_days.select(
        "uid",
        d.alias("active"),
        F.least(F.date_add(d, 30), F.date_sub(nxt, 1)).alias("until"),
    ).where(F.col("active").isNotNull())
    per_day = covered.select(
        F.explode(F.sequence(F.col("active"), F.coalesce(F.col("until"), F.date_add(F.col("active"), 30)))).alias("day"),
        F.col("active"),
    ).select(F.date_format("day", "yyyyMMdd").alias("data_dt"), F.date_diff(F.col("day"), F.col("active")).alias("gap"))
    counts = per_day.groupBy("data_dt").agg(
        F.count_if(F.col("gap") == 0).alias("users_1d"),
        F.count_if(F.col("gap") <= 7).alias("users_7d"),
        F.count(F.lit(1)).alias("users_30d"),
    )
    return days.join(counts, "data_dt", "left").select(
        "data_dt",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("users_1d", "users_7d", "users_30d")],
    )


def top_per_group(counts: DataFrame, group: str, order_col: str, tie_col: str, n: int, rank_col: str = "rank") -> DataFrame:
    """The `n` rows of each group with the largest `order_col`, ties by `tie_col` ascending.

    A rank filter over a window lets Spark cut each group to `n` rows before the shuffle.
    """
    w = Window.partitionBy(group).orderBy(F.col(order_col).desc(), F.col(tie_col).asc())
    return counts.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)


def user_favorite_songs(plays: DataFrame, n: int = 3) -> DataFrame:
    """Each user's `n` most played songs over all days, ties by song id."""
    counts = (
        plays.where(F.col("uid").isNotNull() & F.col("songid").isNotNull())
        .groupBy("uid", "songid")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    return top_per_group(counts, "uid", "plays", "songid", n).select("uid", "rank", "songid", "plays")


def orphan_song_plays(plays: DataFrame, song_numbers: DataFrame) -> DataFrame:
    """Plays per day and song id whose id is null or not a catalog song number.

    Plays are counted per (day, song) first; only those counts meet the catalog.
    """
    counts = plays.groupBy("data_dt", "songid").agg(F.count(F.lit(1)).alias("plays"))
    nbrs = song_numbers.select(F.col("nbr").alias("songid")).distinct()
    return counts.join(nbrs, "songid", "left_anti").select("data_dt", "songid", "plays")


def unplayed_songs(song_numbers: DataFrame, plays: DataFrame, day: str) -> DataFrame:
    """Catalog song numbers with no play in the 31 days ending on `day`."""
    played = plays.where(in_trailing_days("data_dt", day, 30) & F.col("songid").isNotNull()).select(
        F.col("songid").alias("nbr")
    ).distinct()
    return song_numbers.select("nbr").distinct().join(played, "nbr", "left_anti")


def _machine_key(machines: DataFrame) -> DataFrame:
    """Adds `mid_text`, the decimal text of a bigint machine id, to match play rows."""
    return machines.withColumn("mid_text", F.col("mid").cast("string"))


def province_daily_plays(plays: DataFrame, locations: DataFrame) -> DataFrame:
    """Plays, machines and users per day and province of the playing machine's location.

    A busy machine has many users, and plays may lack a machine; users deal such rows to several tasks.
    """
    per_user = plays.groupBy("data_dt", "mid", "uid").agg(F.count(F.lit(1)).alias("n"))
    loc = _machine_key(locations).select(F.col("mid_text").alias("mid"), "prvc")
    placed = join_spread(per_user, loc, "mid", "left", deal_by="uid")
    return placed.groupBy("data_dt", "prvc").agg(
        F.sum("n").cast("bigint").alias("plays"),
        F.count_distinct("mid").alias("machines"),
        F.count_distinct("uid").alias("users"),
    )


def province_top_songs(plays: DataFrame, locations: DataFrame, day: str, n: int = 10) -> DataFrame:
    """The `n` most played songs of `day` per province of the playing machine, ties by song id."""
    per_machine = (
        plays.where((F.col("data_dt") == day) & F.col("songid").isNotNull())
        .groupBy("mid", "songid")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    loc = _machine_key(locations).select(F.col("mid_text").alias("mid"), "prvc")
    per_song = per_machine.join(loc, "mid", "left").groupBy("prvc", "songid").agg(F.sum("n").cast("bigint").alias("plays"))
    return top_per_group(per_song, "prvc", "plays", "songid", n).select("prvc", "rank", "songid", "plays")


def venue_daily_plays(plays: DataFrame, admin: DataFrame) -> DataFrame:
    """Plays and machines per day and venue, a play counting once for each venue its machine
    is assigned to in the back-office table."""
    per_machine = plays.groupBy("data_dt", "mid").agg(F.count(F.lit(1)).alias("n"))
    venues = (
        _machine_key(admin)
        .where(F.col("ground_nm").isNotNull())
        .select(F.col("mid_text").alias("mid"), "ground_nm")
        .distinct()
    )
    return (
        per_machine.join(venues, "mid", "inner")
        .groupBy("data_dt", "ground_nm")
        .agg(F.sum("n").cast("bigint").alias("plays"), F.count_distinct("mid").alias("machines"))
    )


def silent_active_machines(plays: DataFrame, admin: DataFrame, day: str) -> DataFrame:
    """Activated machines with no play in the 7 days ending on `day`, with their last play day
    before that window (null if none)."""
    last = (
        plays.where(F.col("data_dt") <= day)
        .groupBy("mid")
        .agg(day_text(F.max(to_day_date("data_dt"))).alias("last_dt"))
    )
    active = admin.where(F.col("is_actv") == 1).select("mid").distinct()
    joined = _machine_key(active).join(last.withColumnRenamed("mid", "mid_text"), "mid_text", "left")
    quiet_from = shift_day(day, -6)
    return joined.where(F.col("last_dt").isNull() | (F.col("last_dt") < quiet_from)).select(
        "mid", F.col("last_dt").alias("last_play_dt")
    )


def user_retention(plays: DataFrame) -> DataFrame:
    """Users by the day they first sang and by how many days later they sang again; 0 is the first day.

    Null and anonymous (`0`) users are left out, as are plays without a readable day.
    """
    known = plays.where("uid IS NOT NULL AND uid != '0'").select("uid", to_day_date("data_dt").alias("day"))
    days = known.where("day IS NOT NULL").distinct()
    since = days.withColumn("first", F.min("day").over(Window.partitionBy("uid")))
    return (
        since.groupBy("first", F.date_diff("day", "first").alias("days_later"))
        .agg(F.count(F.lit(1)).alias("users"))
        .select(day_text(F.col("first")).alias("first_dt"), "days_later", "users")
    )
