"""Song catalog cleaning and catalog checks.

`build_song_catalog` turns the raw 40-column catalog into the typed 43-column song dimension
in one projection of built-in expressions: no shuffle, no Python, one pass over the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import catalog_rules as R
from ..functions.payload import is_json
from ..schemas import SONG_SOURCE_COLUMNS, SONGS_COLUMNS

_TEXT_COLUMNS = ["prdct", "lang", "video_format", "pinyin_fst", "pinyin", "ori_singer", "lyricist", "composer"]


def _assemble(raw: DataFrame, exprs: dict) -> DataFrame:
    cols = []
    for name in SONGS_COLUMNS:
        if name in exprs:
            cols.append(exprs[name].alias(name))
        elif name in _TEXT_COLUMNS or name == "nbr":
            cols.append(F.col(name))
        else:
            cols.append(R.to_int(name).alias(name))
    return raw.select(*cols)


def build_song_catalog(raw: DataFrame) -> DataFrame:
    """The song dimension under the standard rules; one row per raw row, repeats kept."""
    s1, s2, i1, i2 = R.singer_columns("singer_info")
    exprs = {
        "name": R.fill_name(),
        "album": R.album_title(),
        "post_time": R.post_time(),
        "singer1": s1,
        "singer2": s2,
        "singer1id": i1,
        "singer2id": i2,
        "mac_time": F.lit(0),
        "prdct_type": R.product_types(),
    }
    return _assemble(raw, exprs)


def build_song_catalog_alt(raw: DataFrame) -> DataFrame:
    """The song dimension under the alternative rules: JSON albums, strict times, lenient
    singers, all-or-nothing product types, and zero defaults for version and company."""
    s1, s2, i1, i2 = R.singer_columns("singer_info", lenient=True)
    exprs = {
        "name": F.col("name"),
        "album": R.album_from_json(),
        "post_time": R.post_time_strict(),
        "singer1": s1,
        "singer2": s2,
        "singer1id": i1,
        "singer2id": i2,
        "mac_time": F.lit(0),
        "song_ver": R.song_version_or_zero(),
        "auth_co": R.auth_company_or_zero(),
        "prdct_type": R.product_types_or_zero(),
    }
    return _assemble(raw, exprs)


def sample_song_catalog(songs: DataFrame, n: int = 100) -> DataFrame:
    """All rows of the `n` smallest distinct song numbers (compared as text).

    The numbers are picked with a top-k (each task keeps its own `n` smallest), and only those
    `n` numbers are broadcast to filter the catalog.
    """
    smallest = songs.select("nbr").where(F.col("nbr").isNotNull()).distinct().orderBy("nbr").limit(n)
    return songs.join(F.broadcast(smallest), "nbr", "left_semi").select(*songs.columns)


# Raw columns checked by the quality report, in report order.
QUALITY_COLUMNS = ["album", "post_time", "singer_info", "prdct_type"] + R.INT_COLUMNS


def _bad_value(name: str):
    c = F.col(name)
    if name == "album":
        return ~R.has_album_title(c)
    if name == "post_time":
        return R.post_time(c) == ""
    if name == "singer_info":
        return ~is_json(c, "ARRAY")
    if name == "prdct_type":
        return R.product_types_bad(c)
    return ~R.is_int_text(c)


def catalog_quality_report(raw: DataFrame) -> DataFrame:
    """Per checked raw column: all rows, null rows, and non-null values the rules reject.

    One global aggregation computes every count in a single pass; the one-row result is then
    turned into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for name in QUALITY_COLUMNS:
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"{name}__null"))
        aggs.append(F.count_if(F.col(name).isNotNull() & _bad_value(name)).alias(f"{name}__bad"))
    wide = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(n).alias("column_name"), F.col(f"{n}__null").alias("null_rows"), F.col(f"{n}__bad").alias("bad_rows"))
            for n in QUALITY_COLUMNS
        ]
    )
    return wide.select("total_rows", F.inline(rows)).select("column_name", "total_rows", "null_rows", "bad_rows")


def duplicate_song_numbers(raw: DataFrame) -> DataFrame:
    """Song numbers with two or more raw rows, and how many distinct rows (all 40 columns) they have."""
    return (
        raw.groupBy("nbr")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*[F.col(c) for c in SONG_SOURCE_COLUMNS])).alias("versions"),
        )
        .where(F.col("rows") >= 2)
    )


def singer_directory(songs: DataFrame) -> DataFrame:
    """Every singer id of the cleaned catalog with its smallest name and the songs naming it."""
    pairs = songs.select(
        "nbr",
        F.inline(
            F.array(
                F.struct(F.col("singer1id").alias("singer_id"), F.col("singer1").alias("singer_name")),
                F.struct(F.col("singer2id").alias("singer_id"), F.col("singer2").alias("singer_name")),
            )
        ),
    ).where(F.col("singer_id").isNotNull() & (F.col("singer_id") != ""))
    return pairs.groupBy("singer_id").agg(F.min("singer_name").alias("singer_name"), F.count_distinct("nbr").alias("songs"))
