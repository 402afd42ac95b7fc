"""Catalog cleaning rules on literal inputs, and SQL functions equal to the DataFrame rules."""

import pytest
from pyspark.sql import functions as F

from songhouse.functions import catalog_rules as R
from songhouse.functions.sql_functions import CATALOG_FUNCTIONS_QUERY, register_sql_functions
from songhouse.operators.catalog import build_song_catalog, build_song_catalog_alt
from songhouse.sources.tables import read_table

NO = R.NO_ALBUM

# The literal catalog values below are made up for the tests (a few follow the raw catalog's
# formats), including deliberately malformed ones.


def one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_album_title(spark):
    vals = ['[{"name":"《中国好声音第二季 第十五期》","id":"5ce5ffdb2a0b8b6b4707263e"}]', '{"name":"x"}',
            "x《a》《b》", "《》", "[]", "", None]
    assert one_col(spark, vals, R.album_title) == ["中国好声音第二季 第十五期", NO, "a", "", NO, NO, NO]


def test_album_from_json(spark):
    vals = ['[{"name":"《中国好声音第二季 第十五期》","id":"5ce5ffdb2a0b8b6b4707263e"}]', '{"name":"x"}',
            "x《a》《b》", "《》", "[]", "", None, '[{"id":1}]']
    assert one_col(spark, vals, R.album_from_json) == ["《中国好声音第二季 第十五期》", "x", NO, NO, NO, NO, NO, None]


def test_post_time(spark):
    vals = ["1.3810752E+12", "1.3819392E+12", "1.0143072E+12", "8.676864E+11", "2013-10-31 00:00:00",
            "1381075200000", "2013-02-30 00:00:00", "2013-10-31 00:00:00.0", "", None, "1E17", "2013-1-5 0:0:0",
            "unknown", "2013-13-01 25:61:61"]
    assert one_col(spark, vals, R.post_time) == [
        "2013-10-07 00:00:00", "2013-10-17 00:00:00", "2002-02-22 00:00:00", "1997-07-01 00:00:00",
        "2013-10-31 00:00:00", "", "2013-03-02 00:00:00", "2013-10-31 00:00:00", "", "", "", "2013-01-05 00:00:00",
        "", "2014-01-02 02:02:01",
    ]


def test_post_time_strict(spark):
    vals = ["1.3810752E+12", "2013-10-31 00:00:00", "1381075200000", "2013-02-30 00:00:00",
            "2013-10-31 00:00:00.0", "", None, "1E17"]
    assert one_col(spark, vals, R.post_time_strict) == [
        "2013-10-07 00:00:00", "2013-10-31 00:00:00", "2013-10-07 00:00:00", "2013-02-30 00:00:00", None, None, None, None,
    ]


SINGER_INPUTS = ['[{"name":"胡海泉","id":"10306"},{"name":"丁于","id":"6311"}]',
                 '[{"name":"Stromae","id":"4475"},{"name":"蓝心湄","id":"15575"}]',
                 '[{"name":"a","id":1}]', '{"name":"a","id":1}', "[]", "x", "", None, '[{"name":"b"}]']


def _singers(spark, lenient):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(SINGER_INPUTS)], "i int, singer_info string")
    return [tuple(r) for r in df.orderBy("i").select(*R.singer_columns("singer_info", lenient)).collect()]


def test_singers(spark):
    assert _singers(spark, False) == [
        ("胡海泉", "丁于", "10306", "6311"), ("Stromae", "蓝心湄", "4475", "15575"), ("a", "", "1", ""),
        (None,) * 4, ("", "", "", ""), (None,) * 4, (None,) * 4, (None,) * 4, ("b", "", None, ""),
    ]


def test_singers_lenient(spark):
    assert _singers(spark, True) == [
        ("胡海泉", "丁于", "10306", "6311"), ("Stromae", "蓝心湄", "4475", "15575"), ("a", "", "1", ""),
        ("a", "", "1", ""), (None,) * 4, (None,) * 4, (None,) * 4, (None,) * 4, ("b", "", None, ""),
    ]


PRODUCT_INPUTS = ["[1.2,2.3]", "[8.0, -2.9]", "[1,x,3]", "[1,2,]", "[1,2,3,4]", "[]", "", None]


def test_product_types(spark):
    assert one_col(spark, PRODUCT_INPUTS, R.product_types) == [[1, 2], [8, -2], [1], [1, 2], [1, 2, 3, 4], [], [], []]


def test_product_types_or_zero(spark):
    assert one_col(spark, PRODUCT_INPUTS, R.product_types_or_zero) == [
        [1, 2], [8, -2], [0], [1, 2], [1, 2, 3, 4], [0], [0], [0]]


def test_int_rules(spark):
    assert one_col(spark, ["7", " 7 ", "x", "12.0", "1.00006555E8", "", None, "99999999999"], R.to_int) == [
        7, 7, None, None, None, None, None, None]
    assert one_col(spark, [None, "", "7", "x"], R.song_version_or_zero) == [0, 0, 7, None]
    assert one_col(spark, [None, "", "7", '{"a":1}'], R.auth_company_or_zero) == [0, 0, 7, 0]


def test_name_fallback(spark):
    df = spark.createDataFrame([(None, "b"), ("", "b"), ("a", "b")], "name string, other_name string")
    assert [r[0] for r in df.select(R.fill_name()).collect()] == ["b", "", "a"]


def test_catalog_shapes(spark, odd_dir):
    raw = read_table(spark, odd_dir, "song_source")
    for build in (build_song_catalog, build_song_catalog_alt):
        songs = build(raw)
        assert len(songs.columns) == 43
        assert songs.count() == raw.count()
        assert dict(songs.dtypes)["prdct_type"] == "array<int>"


def test_sql_functions_equal_dataframe_rules(spark, odd_dir):
    register_sql_functions(spark)
    raw = read_table(spark, odd_dir, "song_source")
    raw.createOrReplaceTempView("raw_songs_for_test")
    via_sql = spark.sql(CATALOG_FUNCTIONS_QUERY.format(view="raw_songs_for_test")).drop("heat")
    songs = build_song_catalog(raw).select(
        "nbr", "album", "post_time", F.col("singer1").alias("singer_name1"), F.col("singer2").alias("singer_name2"),
        F.col("singer1id").alias("singer_id1"), F.col("singer2id").alias("singer_id2"), "prdct_type")
    assert via_sql.exceptAll(songs).count() == 0
    assert songs.exceptAll(via_sql).count() == 0


def test_sql_heat_score(spark):
    register_sql_functions(spark)
    got = spark.sql("SELECT round(heat_score(70, 14, 7, 21, 7), 6) AS a, round(heat_score(3, 0, 1, 0, 0), 6) AS b").first()
    assert (got.a, got.b) == (pytest.approx(32.710354), pytest.approx(4.881710))
    assert spark.sql("SELECT singer_field('[{\"name\":\"a\",\"id\":1}]', 'other') AS s").first().s == ""


def test_second_singer_copied_from_first(spark):
    df = spark.createDataFrame([(SINGER_INPUTS[0],)], "singer_info string")
    got = tuple(df.select(*R.singer_columns("singer_info", second_from_first=True)).first())
    assert got == ("胡海泉", "胡海泉", "10306", "10306")
