"""Co-sung songs, orphan plays, retention, stays, revenue shares, machine history and named tables."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from songhouse.operators import payments, plays
from songhouse.operators.co_singing import co_sung_pairs
from songhouse.operators.orphans import match_orphan_plays
from songhouse.plans import named_plays, play_reports

CO_SUNG_SQL = """
WITH s AS (SELECT DISTINCT session_id, songid FROM song_plays WHERE session_id IS NOT NULL AND songid IS NOT NULL)
SELECT a.songid AS song_a, b.songid AS song_b, count(*) AS sessions
FROM s a JOIN s b ON a.session_id = b.session_id AND a.songid < b.songid GROUP BY ALL HAVING count(*) >= 3
"""

RETENTION_SQL = """
WITH d AS (SELECT DISTINCT uid, CAST(try_strptime(data_dt, '%Y%m%d') AS DATE) AS day FROM song_plays
           WHERE uid IS NOT NULL AND uid <> '0' AND try_strptime(data_dt, '%Y%m%d') IS NOT NULL),
f AS (SELECT *, min(day) OVER (PARTITION BY uid) AS first FROM d)
SELECT strftime(first, '%Y%m%d') AS first_dt, CAST(day - first AS INTEGER) AS days_later, count(*) AS users FROM f GROUP BY ALL
"""

STAYS_SQL = """
WITH d AS (SELECT mid, data_dt, row_number() OVER (PARTITION BY mid ORDER BY data_dt) AS n FROM (SELECT DISTINCT mid, data_dt FROM mac_admin_daily)),
v AS (SELECT DISTINCT mid, ground_nm, data_dt, n FROM mac_admin_daily JOIN d USING (mid, data_dt) WHERE ground_nm IS NOT NULL),
b AS (SELECT *, CASE WHEN lag(n) OVER w = n - 1 THEN 0 ELSE 1 END AS starts FROM v WINDOW w AS (PARTITION BY mid, ground_nm ORDER BY n)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY mid, ground_nm ORDER BY n) AS stay FROM b)
SELECT mid, ground_nm, min(data_dt) AS first_dt, max(data_dt) AS last_dt, count(*) AS days FROM s GROUP BY mid, ground_nm, stay
"""

ORPHANS_SQL = r"""
WITH c AS (SELECT nullif(regexp_replace(lower(coalesce(name, other_name)), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS key, nbr FROM song_source),
u AS (SELECT key, min(nbr) AS nbr FROM c WHERE key IS NOT NULL GROUP BY key HAVING count(DISTINCT nbr) = 1)
SELECT p.*, u.nbr FROM song_plays p
LEFT JOIN u ON u.key = regexp_replace(lower(p.songname), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')
WHERE p.songid IS NULL OR p.songid NOT IN (SELECT nbr FROM song_source)
"""

REVENUE_SQL = """
WITH f AS (SELECT archive_dt, string_split(regexp_replace(line, '&+$', ''), '&') AS x FROM client_log),
e AS (SELECT archive_dt, x[2] AS mid, x[4] AS p FROM f WHERE len(x) = 6 AND x[3] = 'MINIK_CLIENT_PAY_REQ' AND json_valid(x[4])),
p AS (SELECT archive_dt, mid, p ->> 'order_id' AS o, max(CAST(p ->> 'amount' AS DOUBLE)) AS amount FROM e
      WHERE json_type(p) = 'OBJECT' AND json_type(p, 'order_id') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
        AND json_type(p, 'amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') GROUP BY ALL),
r AS (SELECT CAST(mid AS VARCHAR) AS mid, CASE WHEN min(inv_rate) = max(inv_rate) THEN min(inv_rate) END AS i, CASE WHEN min(age_rate) = max(age_rate) THEN min(age_rate) END AS a,
      CASE WHEN min(com_rate) = max(com_rate) THEN min(com_rate) END AS c, CASE WHEN min(par_rate) = max(par_rate) THEN min(par_rate) END AS q FROM mac_admin GROUP BY 1),
t AS (SELECT archive_dt, mid, count(*) AS orders, sum(amount) AS revenue FROM p GROUP BY ALL)
SELECT t.*, revenue * i AS inv_share, revenue * a AS age_share, revenue * c AS com_share, revenue * q AS par_share FROM t LEFT JOIN r USING (mid)
"""

REPORTS = [
    (play_reports.co_sung_song_pairs, CO_SUNG_SQL),
    (play_reports.user_retention, RETENTION_SQL),
    (play_reports.match_orphan_plays, ORPHANS_SQL),
]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("report,sql", REPORTS, ids=lambda x: getattr(x, "__name__", ""))
def test_report_matches_sql(spark, small_dir, odd_dir, report, sql, which):
    folder = small_dir if which == "small" else odd_dir
    assert_same_rows(report(spark, folder), folder, sql)


@pytest.mark.parametrize("least,block", [(2, 4), (3, 16), (2, 1024)])
def test_long_sessions_count_in_full(spark, least, block):
    rng = random.Random(least)
    sessions = {f"s{i}": rng.sample(range(60), rng.choice([1, 2, 5, 40])) for i in range(50)} | {"all": range(60)}
    rows = [(s, str(song)) for s, songs in sessions.items() for song in songs] + [("s1", None), (None, "1"), ("all", "7")]
    counts = Counter(pair for songs in sessions.values() for pair in itertools.combinations(sorted(map(str, songs)), 2))
    found = co_sung_pairs(spark.createDataFrame(rows, "session_id string, songid string").repartition(5), least, block).collect()
    assert {(r.song_a, r.song_b): r.sessions for r in found} == {pair: n for pair, n in counts.items() if n >= least}
    assert len(found) == len({(r.song_a, r.song_b) for r in found})


def test_pairs_of_no_plays_and_of_one_session(spark):
    empty = spark.createDataFrame([], "session_id string, songid string")
    assert co_sung_pairs(empty, 2).count() == 0
    with pytest.raises(ValueError):
        co_sung_pairs(empty, 1)


def test_only_unique_names_match(spark):
    songs = [("1", "Hello ", None), ("1", "hello", None), ("2", None, "Twin"), ("3", "twin", "x"), ("4", " ", None), ("5", "Ärger", "x"), ("6", "a  b", None)]
    names = {"　HELLO ": "1", "twin": None, " ": None, None: None, "äRGER\n": "5", "a b": None, "A  B": "6"}
    catalog = spark.createDataFrame(songs, "nbr string, name string, other_name string")
    rows = [(i, name) for i in (None, "9", "1") for name in names] * 2
    found = match_orphan_plays(spark.createDataFrame(rows, "songid string, songname string"), catalog).collect()
    assert len(found) == 4 * len(names) and all(r.nbr == names[r.songname] and r.songid != "1" for r in found)


def test_payments_need_an_order_and_a_number(spark):
    # Made-up payment payloads, some deliberately broken.
    payloads = ['{"order_id":"1","amount":5}', '{"order_id":1,"amount":7.5}', '{"order_id":null,"amount":9}', '{"order_id":"2","amount":"9"}',
                '{"order_id":true,"amount":9}', '{"order_id":"3","amount":-1}', '{"order_id":[4],"amount":9}', '{"order_id":"5","amount":3', '{"amount":4}']
    lines = [("20261201", f"0&m&MINIK_CLIENT_PAY_REQ&{p}&1&2") for p in payloads]
    found = payments.payments(spark.createDataFrame(lines, "archive_dt string, line string")).collect()
    assert {r.order_id: r.amount for r in found} == {"1": 7.5, "3": -1.0}


def test_retention_of_repeated_and_unreadable_days(spark):
    rows = [("u", "20261130"), ("u", "20261201"), ("u", "20261201"), ("v", "20261130"), ("v", "junk"), ("0", "20261130"), (None, "20261130")]
    found = plays.user_retention(spark.createDataFrame(rows, "uid string, data_dt string")).collect()
    assert sorted(map(tuple, found)) == [("20261130", 0, 2), ("20261130", 1, 1)]


def test_plays_are_read_by_name_from_any_session(spark, odd_dir):
    given = spark.read.parquet(f"{odd_dir}/song_plays.parquet")
    for _ in range(2):
        stored = named_plays.read_catalog_table(spark, odd_dir, "Karaoke_Archive", "Plays")
        assert stored.schema.names == given.schema.names and dict(stored.dtypes)["data_dt"] == "string"
        assert stored.exceptAll(given).count() == given.exceptAll(stored).count() == 0
    other = spark.newSession()
    assert other.table("global_temp.karaoke_archive_plays").count() == other.table("karaoke_archive.PLAYS").count() == given.count()


def test_a_table_with_files_of_its_own_is_not_replaced(spark, odd_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS owned")
    spark.range(3).withColumn("data_dt", F.lit("1")).write.mode("overwrite").saveAsTable("owned.plays")
    with pytest.raises(ValueError):
        named_plays.read_catalog_table(spark, odd_dir, "owned", "plays")
    assert spark.table("owned.plays").count() == 3
