"""Payload, epoch and post-time parsing at the edges of what the rules allow."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from songhouse.functions.catalog_rules import NO_ALBUM, album_from_json, post_time, singer_columns
from songhouse.functions.payload import with_play_fields
from songhouse.functions.sql_functions import register_sql_functions
from songhouse.streaming import log_streams


def test_payloads_must_be_one_valid_object(spark):
    # Made-up payloads, some deliberately broken.
    cases = [
        ('{"songid":"1"}', True, "1"),
        ('{"songid":1.50}', True, "1.50"),
        ('{"a":"5\\" -7","songid":-2e3}', True, "-2e3"),
        ('{"songid":"1"}}', False, None),
        ('{"songid":"1"},{"songid":"2"}', False, None),
        ("{'songid':'1'}", False, None),
        ('{"songid":"1","songid":"2"}', True, "2"),
        ('{"x":"it\'s \\" \'","songid":"1"}', True, "1"),
        ('{"x":"a",\'songid\':"1"}', False, None),
        ('{"songid":"1"}] x', False, None),
        ('{"songid":"1"},"y":2', False, None),
        ('[{"songid":"1"}]', False, None),
        ("7", False, None),
        (None, False, None),
        ('{"x":"' + "long text " * 20000 + '","songid":12}', True, "12"),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, payload string")
    rows = {r.i: (r.payload_ok, r.songid) for r in with_play_fields(df).collect()}
    assert rows == {i: c[1:] for i, c in enumerate(cases)}


def test_odd_elements_leave_other_singers_readable(spark):
    # Made-up singer and album texts, some deliberately broken.
    cases = [
        ('[{"name":"a","id":1.50},{"name":"b"},7]', ("a", "b", "1.50", None), "a"),
        ('[3,{"name":"b","id":"2"}]', (None, "b", None, "2"), None),
        ('[{"name":"a"}] junk', (None,) * 4, NO_ALBUM),
        ('[{"name":"z","name":"a","id":"1"}]', ("a", "", "1", ""), "a"),
        ('[{"name":"a"}],[1]', (None,) * 4, NO_ALBUM),
        (' [{"name":"a","id":"1","more":{"x":[1]}}]', ("a", "", "1", ""), "a"),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, t string")
    register_sql_functions(spark)
    by_sql = [F.expr(f"singer_field(t, '{s}')") for s in ("singerName1", "singerName2", "singerId1", "singerId2")]
    for row in df.select("i", *singer_columns("t"), album_from_json("t"), *by_sql).collect():
        assert row[1:] == (*cases[row.i][1], cases[row.i][2], *cases[row.i][1])


def test_streams_pass_over_epochs_of_any_size(spark, tmp_path):
    epoch = 1765728000  # 2025-12-15 00:00 at UTC+8
    lines = [("20251215", f"{e}&m&T&{{}}&1&2") for e in (str(epoch), "9" * 18, "9" * 19, "9" * 20, "x", str(epoch - 4 * 86400))]
    spark.createDataFrame(lines, "archive_dt string, line string").coalesce(1).write.parquet(str(tmp_path / "client_log.parquet"))
    assert [tuple(r) for r in log_streams.stream_machine_last_seen(spark, str(tmp_path)).collect()] == [("m", epoch, "1", 1)]
    assert [tuple(r) for r in log_streams.stream_hourly_log_activity(spark, str(tmp_path)).collect()] == [("2025-12-15 00:00:00", "T", 1, 1)]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2013-01-01 00:00:200000000", "2019-05-04 19:33:20"),
        ("2013-99999999-01 00:00:00", ""),
        ("2013-14-31 25:00:00", "2014-03-04 01:00:00"),
        ("2013-1-99999999999999999 0:0:0", ""),
    ],
)
def test_post_time_rolls_over(spark, text, expected):
    assert spark.range(1).select(post_time(F.lit(text))).first()[0] == expected
