"""Streaming jobs end with the same tables as the batch computations, in any batching and
after a restart."""

import os
import time

import pytest
from pyspark.sql import functions as F
from songhouse.operators.plays import song_daily_plays
from songhouse.functions.logline import local_time_text
from songhouse.streaming import log_streams as S


def srt(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module")
def stream_dir(spark, odd_dir, scratch):
    """The odd tables split into several files per table, written one after another in archive
    and day order, so a file stream sees them in that order."""
    target = os.path.join(scratch, "stream_tables")
    for name, order in (("client_log", "archive_dt"), ("song_plays", "data_dt")):
        df = spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet"))
        days = sorted(r[0] for r in df.select(order).distinct().collect())
        chunks = [days[i : i + 13] for i in range(0, len(days), 13)]
        for chunk in chunks:
            df.where(F.col(order).isin(chunk)).coalesce(1).write.mode("append").parquet(
                os.path.join(target, f"{name}.parquet"))
            time.sleep(1.1)
    return target


def test_dedup_stream(spark, stream_dir, odd_dir):
    got = S.stream_dedup_log_lines(spark, stream_dir, max_files_per_trigger=1).collect()
    want = spark.read.parquet(f"{odd_dir}/client_log.parquet").select("archive_dt", "line").distinct().collect()
    assert srt(got) == srt(want)


def test_timely_events_split_lines_once_per_step(spark, odd_dir):
    ev = S.timely_events(spark.read.parquet(f"{odd_dir}/client_log.parquet"))
    for columns in (["mid", "event_type", "event_time"], ["mid", "epoch", "exec_ver"]):
        steps = ev.select(*columns)._jdf.queryExecution().optimizedPlan().toString().splitlines()
        assert max(step.count("split(") for step in steps) == 1


def test_timely_events_of_odd_lines(spark):
    epoch = 1765728000  # 2025-12-15 00:00 at UTC+8
    # Made-up lines, some deliberately broken.
    cases = [
        (f"{epoch}&m&T&{{}}&1&2", True),
        (f"{epoch}&m&T&{{}}&1&2&&&", True),
        (f"{epoch + 86399}&m&T&{{}}&1&2", True),
        (f"{epoch - 3 * 86400}&m&T&{{}}&1&2", True),
        (f"{epoch}&&&&&2", True),
        (f"{epoch + 86400}&m&T&{{}}&1&2", False),
        (f"{epoch - 3 * 86400 - 1}&m&T&{{}}&1&2", False),
        (f"{epoch}&m&T&{{}}&1&&", False),
        (f" {epoch}&m&T&{{}}&1&2", False),
        (f"&{epoch}&T&{{}}&1&2", False),
        (f"{epoch}", False),
        ("&&&", False),
        ("", False),
        (None, False),
    ]
    lines = spark.createDataFrame([("20251215", line) for line, _ in cases], "archive_dt string, line string")
    found = S.timely_events(lines).select("epoch_field", "epoch").collect()
    assert sorted(found) == sorted((line.split("&")[0], int(line.split("&")[0])) for line, kept in cases if kept)
    undated = spark.createDataFrame([(day, cases[0][0]) for day in ("", "x", None)], "archive_dt string, line string")
    assert S.timely_events(undated).count() == 0


def test_hourly_stream(spark, stream_dir, odd_dir):
    got = S.stream_hourly_log_activity(spark, stream_dir, max_files_per_trigger=1).collect()
    ev = S.timely_events(spark.read.parquet(f"{odd_dir}/client_log.parquet"))
    want = ev.groupBy(local_time_text(F.col("epoch"), "yyyy-MM-dd HH:00:00").alias("hour"), "event_type").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("mid").alias("machines")).collect()
    assert srt(got) == srt(want)


def test_last_seen_stream(spark, stream_dir, odd_dir):
    got = S.stream_machine_last_seen(spark, stream_dir, max_files_per_trigger=1).collect()
    ev = S.timely_events(spark.read.parquet(f"{odd_dir}/client_log.parquet"))
    want = ev.groupBy("mid").agg(F.max(F.struct("epoch", "exec_ver")).alias("l"), F.count(F.lit(1)).alias("lines")).select(
        "mid", "l.epoch", "l.exec_ver", "lines").collect()
    assert srt(got) == srt(want)


def test_last_seen_of_machines_over_batches(spark, scratch):
    target, epoch = os.path.join(scratch, "machine_lines"), 1765728000  # 2025-12-15 00:00 at UTC+8
    # Made-up lines: time, machine and client version.
    batches = [
        [(epoch + 5, "a", "1.9"), (epoch + 5, "a", "1.10"), (epoch, "a", "2.0"), (epoch, "b", "1"), (epoch, "b", "1"), (epoch, "", "")],
        [(epoch + 4, "a", "3.0"), (epoch + 1, "b", "0"), (epoch - 4 * 86400, "b", "9"), (epoch + 86400, "c", "1")],
    ]
    for batch in batches:
        lines = [("20251215", f"{at}&{mid}&T&{{}}&{version}&1") for at, mid, version in batch]
        df = spark.createDataFrame(lines, "archive_dt string, line string")
        df.coalesce(1).write.mode("append").parquet(os.path.join(target, "client_log.parquet"))
        time.sleep(1.1)
    got = S.stream_machine_last_seen(spark, target, max_files_per_trigger=1).collect()
    assert srt(got) == srt([("a", epoch + 5, "1.9", 4), ("b", epoch + 1, "0", 3), ("", epoch, "", 1)])


def test_song_count_stream(spark, stream_dir, odd_dir):
    got = S.stream_song_play_counts(spark, stream_dir, max_files_per_trigger=1).collect()
    want = song_daily_plays(spark.read.parquet(f"{odd_dir}/song_plays.parquet")).select(
        "data_dt", "songid", "plays", "users").collect()
    assert srt(got) == srt(want)
    again = S.stream_song_play_counts(spark, stream_dir, max_files_per_trigger=1).collect()
    assert srt(again) == srt(want)


def test_song_counts_of_days_spread_over_batches(spark, scratch):
    target = os.path.join(scratch, "late_plays")
    batches = [
        [("d1", "s", "u"), ("d1", "s", "u"), ("d1", "s", None), ("d1", "t", "u"), ("d1", None, "u"), ("d2", "s", "0")],
        [("d1", "s", "u"), ("d1", "s", "v"), ("d1", "", ""), ("d3", "s", None)],
        [("d3", None, "u")],
        [("d2", "s", "0"), ("d1", "s", None)],
    ]
    for rows in batches:
        plays = spark.createDataFrame(rows, "data_dt string, songid string, uid string")
        plays.coalesce(1).write.mode("append").parquet(os.path.join(target, "song_plays.parquet"))
        time.sleep(1.1)
    got = S.stream_song_play_counts(spark, target, max_files_per_trigger=1).collect()
    assert srt(got) == srt([("d1", "s", 6, 2), ("d1", "t", 1, 1), ("d1", "", 1, 1), ("d2", "s", 2, 1), ("d3", "s", 1, 0)])


def test_new_warehouse_starts_streams_afresh(spark, small_dir, scratch):
    from songhouse.sources.warehouse import WAREHOUSE_CONF

    want = song_daily_plays(spark.read.parquet(f"{small_dir}/song_plays.parquet")).select(
        "data_dt", "songid", "plays", "users").collect()
    first = S.stream_song_play_counts(spark, small_dir).collect()
    spark.conf.set(WAREHOUSE_CONF, os.path.join(scratch, "another_warehouse"))
    try:
        second = S.stream_song_play_counts(spark, small_dir).collect()
    finally:
        spark.conf.unset(WAREHOUSE_CONF)
    assert srt(first) == srt(want) and srt(second) == srt(want)


def test_dedup_across_batches(spark, odd_dir, scratch):
    target = os.path.join(scratch, "repeat_tables")
    df = spark.read.parquet(os.path.join(odd_dir, "client_log.parquet"))
    some = df.where(F.col("archive_dt") <= "20261110")
    for part in (some, some.where(F.col("archive_dt") >= "20261105"), df.where(F.col("archive_dt") > "20261110")):
        part.coalesce(1).write.mode("append").parquet(os.path.join(target, "client_log.parquet"))
        time.sleep(1.1)
    got = S.stream_dedup_log_lines(spark, target, max_files_per_trigger=1).collect()
    want = df.select("archive_dt", "line").distinct().collect()
    assert srt(got) == srt(want)
    again = S.stream_dedup_log_lines(spark, target, max_files_per_trigger=1).collect()
    assert srt(again) == srt(want)
