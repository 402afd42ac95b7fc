"""Reports over the play table, with the SQL each one must agree with.

Each report reads `song_plays` (and a dimension where needed) from a tables folder. The SQL
templates state the same results over views named after the raw tables; `{d}` is the run day
and `{d6}`, `{d7}`, `{d30}` the days 6, 7 and 30 days before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.days import shift_day
from ..operators import co_singing, orphans
from ..operators import plays as ops
from ..sources.tables import read_table
from .defaults import DEFAULT_DAY


def day_params(day: str) -> dict[str, str]:
    """Placeholders of the SQL templates for run day `day`."""
    return {"d": day, "d6": shift_day(day, -6), "d7": shift_day(day, -7), "d30": shift_day(day, -30)}


def _plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "song_plays")


SONG_WINDOW_COUNTS_SQL = """
SELECT songid, count(*) AS plays, count(DISTINCT uid) AS users, count(DISTINCT order_id) AS orders
FROM song_plays WHERE data_dt BETWEEN '{lo}' AND '{d}' AND songid IS NOT NULL GROUP BY songid
"""
DAILY_SONG_COUNTS_SQL = SONG_WINDOW_COUNTS_SQL.replace("{lo}", "{d}")
SONG_COUNTS_7D_SQL = SONG_WINDOW_COUNTS_SQL.replace("{lo}", "{d7}")
SONG_COUNTS_30D_SQL = SONG_WINDOW_COUNTS_SQL.replace("{lo}", "{d30}")


def daily_song_counts(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Per song id played on `day`: plays, distinct users and distinct orders."""
    return ops.song_window_counts(_plays(spark, tables_dir), day, 0)


def song_counts_7d(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Per song id played in the 8 days ending on `day`: plays, distinct users and orders."""
    return ops.song_window_counts(_plays(spark, tables_dir), day, 7)


def song_counts_30d(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Per song id played in the 31 days ending on `day`: plays, distinct users and orders."""
    return ops.song_window_counts(_plays(spark, tables_dir), day, 30)


SONG_PEAKS_SQL = """
WITH daily AS (
  SELECT songid, data_dt, count(*) AS n FROM song_plays
  WHERE data_dt BETWEEN '{d30}' AND '{d}' AND songid IS NOT NULL GROUP BY songid, data_dt)
SELECT songid, coalesce(max(n) FILTER (WHERE data_dt >= '{d7}'), 0) AS top_7, max(n) AS top_30
FROM daily GROUP BY songid
"""


def song_peaks(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Per song id: the largest one-day play count in the 8 and 31 days ending on `day`."""
    return ops.song_peaks(_plays(spark, tables_dir), day)


SONG_DAILY_PLAYS_SQL = """
SELECT data_dt, songid, count(*) AS plays, count(DISTINCT uid) AS users, count(DISTINCT order_id) AS orders
FROM song_plays WHERE songid IS NOT NULL GROUP BY data_dt, songid
"""


def song_daily_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily plays, users and orders per song id over the whole play table."""
    return ops.song_daily_plays(_plays(spark, tables_dir))


MACHINE_DAILY_PLAYS_SQL = """
SELECT data_dt, mid, count(*) AS plays, count(DISTINCT songid) AS songs, count(DISTINCT uid) AS users,
       count(DISTINCT session_id) AS sessions, count(*) FILTER (WHERE consume_type IN ('1', '2')) AS paid_plays
FROM song_plays GROUP BY data_dt, mid
"""


def machine_daily_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and machine: plays, distinct songs, users and sessions, and paid plays."""
    return ops.machine_daily_plays(_plays(spark, tables_dir))


PAID_PLAY_SUMMARY_SQL = """
SELECT data_dt, consume_type, pkg_id, count(*) AS plays, count(DISTINCT order_id) AS orders
FROM song_plays GROUP BY data_dt, consume_type, pkg_id
"""


def paid_play_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, consume type and package: plays and distinct orders."""
    return ops.paid_play_summary(_plays(spark, tables_dir))


SESSION_SUMMARY_SQL = """
SELECT session_id, min(data_dt) AS first_dt, max(data_dt) AS last_dt, count(DISTINCT mid) AS machines,
       count(*) AS plays, count(DISTINCT songid) AS songs,
       coalesce(sum(CASE WHEN regexp_full_match(dur_time, '[+-]?[0-9]{{1,18}}')
                          AND CAST(dur_time AS BIGINT) BETWEEN 0 AND 86400
                         THEN CAST(dur_time AS BIGINT) END), 0)::BIGINT AS dur_sum
FROM song_plays WHERE session_id IS NOT NULL GROUP BY session_id
"""


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session: first and last day, machines, plays, distinct songs and sung seconds."""
    return ops.session_summary(_plays(spark, tables_dir))


ACTIVE_USER_COUNTS_SQL = """
WITH days AS (SELECT DISTINCT data_dt, strptime(data_dt, '%Y%m%d')::DATE AS d FROM song_plays),
ud AS (SELECT DISTINCT uid, strptime(data_dt, '%Y%m%d')::DATE AS d FROM song_plays WHERE uid IS NOT NULL)
SELECT days.data_dt,
       count(DISTINCT ud.uid) FILTER (WHERE ud.d = days.d) AS users_1d,
       count(DISTINCT ud.uid) FILTER (WHERE ud.d >= days.d - 7) AS users_7d,
       count(DISTINCT ud.uid) AS users_30d
FROM days LEFT JOIN ud ON ud.d BETWEEN days.d - 30 AND days.d
GROUP BY days.data_dt
"""


def active_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per day over the day, the 8 days and the 31 days ending on it."""
    return ops.active_user_counts(_plays(spark, tables_dir))


USER_FAVORITE_SONGS_SQL = """
WITH c AS (SELECT uid, songid, count(*) AS plays FROM song_plays
           WHERE uid IS NOT NULL AND songid IS NOT NULL GROUP BY uid, songid),
r AS (SELECT uid, CAST(row_number() OVER (PARTITION BY uid ORDER BY plays DESC, songid) AS INTEGER) AS rank,
             songid, plays FROM c)
SELECT * FROM r WHERE rank <= 3
"""


def user_favorite_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's three most played songs over all days."""
    return ops.user_favorite_songs(_plays(spark, tables_dir))


ORPHAN_SONG_PLAYS_SQL = """
SELECT data_dt, songid, count(*) AS plays FROM song_plays p
WHERE songid IS NULL OR NOT EXISTS (SELECT 1 FROM song_source s WHERE s.nbr = p.songid)
GROUP BY data_dt, songid
"""


def orphan_song_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per day whose song id is null or missing from the raw catalog."""
    return ops.orphan_song_plays(_plays(spark, tables_dir), read_table(spark, tables_dir, "song_source"))


UNPLAYED_SONGS_SQL = """
SELECT DISTINCT nbr FROM song_source s
WHERE NOT EXISTS (SELECT 1 FROM song_plays p WHERE p.songid = s.nbr AND p.data_dt BETWEEN '{d30}' AND '{d}')
"""


def unplayed_songs(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Catalog songs with no play in the 31 days ending on `day`."""
    return ops.unplayed_songs(read_table(spark, tables_dir, "song_source"), _plays(spark, tables_dir), day)


PROVINCE_DAILY_PLAYS_SQL = """
SELECT p.data_dt, l.prvc, count(*) AS plays, count(DISTINCT p.mid) AS machines, count(DISTINCT p.uid) AS users
FROM song_plays p LEFT JOIN mac_location l ON CAST(l.mid AS VARCHAR) = p.mid
GROUP BY p.data_dt, l.prvc
"""


def province_daily_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays, machines and users per day and province of the machine's recorded location."""
    return ops.province_daily_plays(_plays(spark, tables_dir), read_table(spark, tables_dir, "mac_location"))


PROVINCE_TOP_SONGS_SQL = """
WITH c AS (
  SELECT l.prvc, p.songid, count(*) AS plays
  FROM song_plays p LEFT JOIN mac_location l ON CAST(l.mid AS VARCHAR) = p.mid
  WHERE p.data_dt = '{d}' AND p.songid IS NOT NULL GROUP BY l.prvc, p.songid),
r AS (SELECT prvc, CAST(row_number() OVER (PARTITION BY prvc ORDER BY plays DESC, songid) AS INTEGER) AS rank,
             songid, plays FROM c)
SELECT * FROM r WHERE rank <= 10
"""


def province_top_songs(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, n: int = 10) -> DataFrame:
    """The `n` most played songs of `day` in each province."""
    return ops.province_top_songs(_plays(spark, tables_dir), read_table(spark, tables_dir, "mac_location"), day, n)


VENUE_DAILY_PLAYS_SQL = """
WITH v AS (SELECT DISTINCT CAST(mid AS VARCHAR) AS mid, ground_nm FROM mac_admin WHERE ground_nm IS NOT NULL)
SELECT p.data_dt, v.ground_nm, count(*) AS plays, count(DISTINCT p.mid) AS machines
FROM song_plays p JOIN v ON v.mid = p.mid GROUP BY p.data_dt, v.ground_nm
"""


def venue_daily_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and machines per day and back-office venue."""
    return ops.venue_daily_plays(_plays(spark, tables_dir), read_table(spark, tables_dir, "mac_admin"))


SILENT_ACTIVE_MACHINES_SQL = """
WITH a AS (SELECT DISTINCT mid FROM mac_admin WHERE is_actv = 1),
last AS (SELECT mid, max(data_dt) AS last_dt FROM song_plays WHERE data_dt <= '{d}' GROUP BY mid)
SELECT a.mid, last.last_dt AS last_play_dt FROM a LEFT JOIN last ON last.mid = CAST(a.mid AS VARCHAR)
WHERE last.last_dt IS NULL OR last.last_dt < '{d6}'
"""


def silent_active_machines(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Activated machines with no play in the 7 days ending on `day`, with their last play day."""
    return ops.silent_active_machines(_plays(spark, tables_dir), read_table(spark, tables_dir, "mac_admin"), day)


# Reference SQL of each report above, by report name.
REPORT_SQL = {
    "daily_song_counts": DAILY_SONG_COUNTS_SQL,
    "song_counts_7d": SONG_COUNTS_7D_SQL,
    "song_counts_30d": SONG_COUNTS_30D_SQL,
    "song_peaks": SONG_PEAKS_SQL,
    "song_daily_plays": SONG_DAILY_PLAYS_SQL,
    "machine_daily_plays": MACHINE_DAILY_PLAYS_SQL,
    "paid_play_summary": PAID_PLAY_SUMMARY_SQL,
    "session_summary": SESSION_SUMMARY_SQL,
    "active_user_counts": ACTIVE_USER_COUNTS_SQL,
    "user_favorite_songs": USER_FAVORITE_SONGS_SQL,
    "orphan_song_plays": ORPHAN_SONG_PLAYS_SQL,
    "unplayed_songs": UNPLAYED_SONGS_SQL,
    "province_daily_plays": PROVINCE_DAILY_PLAYS_SQL,
    "province_top_songs": PROVINCE_TOP_SONGS_SQL,
    "venue_daily_plays": VENUE_DAILY_PLAYS_SQL,
    "silent_active_machines": SILENT_ACTIVE_MACHINES_SQL,
}


def report_sql(name: str, day: str = DEFAULT_DAY) -> str:
    """The reference SQL of report `name` for run day `day`."""
    return REPORT_SQL[name].format(**day_params(day))


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day on which users first sang and number of days later: how many of them sang then."""
    return ops.user_retention(_plays(spark, tables_dir))


def match_orphan_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays without a known song id, with the one catalog song that has their song name."""
    return orphans.match_orphan_plays(_plays(spark, tables_dir), read_table(spark, tables_dir, "song_source"))


def co_sung_song_pairs(spark: SparkSession, tables_dir: str, least_sessions: int = 3) -> DataFrame:
    """Pairs of songs that at least `least_sessions` sessions have in common."""
    return co_singing.co_sung_pairs(_plays(spark, tables_dir), least_sessions)
