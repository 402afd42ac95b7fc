"""Catalog cleaning rules and the heat score as SQL functions.

`register_sql_functions` creates session-scoped SQL functions whose bodies are plain Spark
SQL expressions, so SQL users get the same cleaning rules as the DataFrame jobs, evaluated by
the engine with no Python per row:

    album_title(album)                  text inside the first 《…》, or the no-album text
    post_time(text)                     normalised post time, '' when unreadable
    singer_field(singer_info, selector) singerName1, singerName2, singerId1 or singerId2; '' otherwise
    product_types(text)                 array<int> of product type codes
    heat_score(plays, likes, days, peak_plays, peak_likes)   unrounded heat
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from . import catalog_rules as R
from .heat import HEAT_SQL_BODY
from .payload import BARE_NUMBER, LOOSE_QUOTE

_TRIM = r"regexp_replace({x}, r'^[\x00-\x20]+|[\x00-\x20]+\z', '')"
_TITLE = r"r'(?s)《(.*?)》'"
_SIX = r"r'^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)'"


def _epoch_sql(ms: str) -> str:
    return (
        f"CASE WHEN {ms} BETWEEN {R._MIN_MS} AND {R._MAX_MS} THEN date_format(timestampadd(MILLISECOND, "
        f"CAST(floor({ms}) AS BIGINT) + {R._OFFSET_MS}, TIMESTAMP_NTZ'1970-01-01 00:00:00'), '{R.TIME_PATTERN}') END"
    )


def _lenient_sql(t: str) -> str:
    y, mo, d, h, mi, s = (f"try_cast(regexp_extract({t}, {_SIX}, {i}) AS BIGINT)" for i in range(1, 7))
    months = f"try_subtract(try_add(try_multiply({y}, 12L), {mo}), 1L)"
    year = f"CASE WHEN floor({months} / 12) BETWEEN 1 AND 9999 THEN CAST(floor({months} / 12) AS INT) END"
    month = f"CAST(pmod({months}, 12L) + 1 AS INT)"
    days = f"try_add(try_multiply(try_subtract({d}, 1L), 86400L), try_multiply({h}, 3600L))"
    seconds = f"try_add(try_add({days}, try_multiply({mi}, 60L)), {s})"
    ts = (
        f"timestampadd(SECOND, CASE WHEN {seconds} <= {R._MANY_SECONDS} THEN {seconds} END, "
        f"try_make_timestamp_ntz({year}, {month}, 1, 0, 0, 0))"
    )
    return f"CASE WHEN {t} RLIKE {_SIX} AND year({ts}) BETWEEN 1 AND 9999 THEN date_format({ts}, '{R.TIME_PATTERN}') END"


ALBUM_TITLE_SQL = (
    f"CASE WHEN coalesce(album RLIKE {_TITLE}, false) THEN regexp_extract(album, {_TITLE}, 1) ELSE '{R.NO_ALBUM}' END"
)

POST_TIME_SQL = (
    f"coalesce(CASE WHEN contains(text, 'E') THEN {_epoch_sql('try_cast(text AS DOUBLE)')} "
    f"ELSE {_lenient_sql('text')} END, '')"
)

_SINGERS = (
    "CASE WHEN json_array_length(singer_info) IS NOT NULL AND json_array_length(concat('[', singer_info, ']')) = 1 "
    "AND size(json_object_keys(concat('{\"x\":', singer_info, '}'))) = 1 "
    f"AND NOT (contains(singer_info, '\\'') AND singer_info RLIKE r'{LOOSE_QUOTE}') "
    f"THEN from_json(regexp_replace(singer_info, r'{BARE_NUMBER}', '$1\"$2\"'), 'array<string>') END"
)


def _singer_sql(key: str, index: int) -> str:
    singer = f"from_json(get({_SINGERS}, {index}), 'name string, id string')"
    return f"CASE WHEN array_size({_SINGERS}) <= {index} THEN '' ELSE {singer}.{key} END"


SINGER_FIELD_SQL = (
    "CASE selector "
    + " ".join(f"WHEN '{sel}' THEN {_singer_sql(key, i)}" for sel, (key, i) in R.SINGER_SELECTORS.items())
    + " ELSE '' END"
)

_PIECES = (
    "CASE WHEN translate(text, '[]', '') = '' THEN array('') "
    "WHEN regexp_replace(translate(text, '[]', ''), r',+\\z', '') = '' THEN CAST(array() AS ARRAY<STRING>) "
    "ELSE split(regexp_replace(translate(text, '[]', ''), r',+\\z', ''), ',', -1) END"
)
_NUMS = f"transform({_PIECES}, p -> try_cast(try_cast({_TRIM.format(x='p')} AS DOUBLE) AS INT))"
PRODUCT_TYPES_SQL = (
    f"coalesce(CASE WHEN array_position(transform({_NUMS}, x -> x IS NULL), true) = 0 THEN {_NUMS} "
    f"ELSE slice({_NUMS}, 1, array_position(transform({_NUMS}, x -> x IS NULL), true) - 1) END, "
    "CAST(array() AS ARRAY<INT>))"
)

FUNCTIONS = {
    "album_title": ("album STRING", "STRING", ALBUM_TITLE_SQL),
    "post_time": ("text STRING", "STRING", POST_TIME_SQL),
    "singer_field": ("singer_info STRING, selector STRING", "STRING", SINGER_FIELD_SQL),
    "product_types": ("text STRING", "ARRAY<INT>", PRODUCT_TYPES_SQL),
    "heat_score": (
        "plays BIGINT, likes BIGINT, days INT, peak_plays BIGINT, peak_likes BIGINT",
        "DOUBLE",
        HEAT_SQL_BODY,
    ),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Creates (or replaces) the five session SQL functions; returns their names."""
    for name, (params, returns, body) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return list(FUNCTIONS)


# Applies the functions to the raw catalog, one row per raw row.
CATALOG_FUNCTIONS_QUERY = """
SELECT nbr,
       album_title(album) AS album,
       post_time(post_time) AS post_time,
       singer_field(singer_info, 'singerName1') AS singer_name1,
       singer_field(singer_info, 'singerName2') AS singer_name2,
       singer_field(singer_info, 'singerId1') AS singer_id1,
       singer_field(singer_info, 'singerId2') AS singer_id2,
       product_types(prdct_type) AS prdct_type,
       heat_score(coalesce(CASE WHEN regexp_replace(dur, r'^[\\x00-\\x20]+|[\\x00-\\x20]+\\z', '') RLIKE r'^[+-]?[0-9]+\\z'
                               THEN try_cast(regexp_replace(dur, r'^[\\x00-\\x20]+|[\\x00-\\x20]+\\z', '') AS INT) END, 0),
                  0, 1, 0, 0) AS heat
FROM {view}
"""
