"""Play payload extraction.

A play payload is a JSON object. Ten keys are read, matched case-sensitively; a string value is
kept as is, a number as its JSON text, and a missing key or JSON null gives null. A payload that
is not a JSON object (truncated text, an array, a number) is flagged instead of failing the job.

Bare numbers are quoted before the fields are read, which keeps their text (`1.50` stays `1.50`).
The fields are read from one parsed struct in a projection of its own, so the parse is not repeated
per field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The ten play fields, in the order of the plays table.
PLAY_FIELDS = [
    "songid",
    "mid",
    "optrate_type",
    "uid",
    "consume_type",
    "dur_time",
    "session_id",
    "songname",
    "pkg_id",
    "order_id",
]

PAYLOAD_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in PLAY_FIELDS])


# Text up to the next bare number, skipping strings whole, and that number.
BARE_NUMBER = r'\G((?:[^"0-9\-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+\-]*)'


def quote_numbers(text: Column) -> Column:
    """JSON text with its bare numbers as strings, which keeps how they are written."""
    return F.regexp_replace(text, BARE_NUMBER, '$1"$2"')


# A single quote outside strings, where the JSON functions take it for a string's start.
LOOSE_QUOTE = r'^(?:[^"\x27]++|"[^"\\]*+(?:\\[\s\S][^"\\]*+)*+")*+\x27'


def is_json(text: Column, kind: str) -> Column:
    """True only for text that is exactly one JSON value of `kind`, `OBJECT` or `ARRAY`.

    The text must be valid both as the only element of an array and as the value of a key, so
    text before or after the value, or a second value, makes it invalid. Objects may repeat a key.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    keyed = F.size(F.json_object_keys(F.concat(F.lit('{"x":'), text, F.lit("}")))) == 1
    own = F.json_object_keys(text) if kind == "OBJECT" else F.json_array_length(text)
    return F.coalesce(own.isNotNull() & alone & keyed & ~(text.contains("'") & text.rlike(LOOSE_QUOTE)), F.lit(False))


def payload_ok(payload: Column | str = "payload") -> Column:
    """True only for a payload that is exactly one JSON object."""
    return is_json(F.col(payload) if isinstance(payload, str) else payload, "OBJECT")


def with_play_fields(df: DataFrame, payload_col: str = "payload", keep: list[str] | None = None) -> DataFrame:
    """`keep` columns of `df` plus `payload_ok` and the ten play fields (null when not ok)."""
    keep = [c for c in df.columns if c != payload_col] if keep is None else keep
    parsed = df.select(
        *keep,
        payload_ok(payload_col).alias("payload_ok"),
        F.from_json(quote_numbers(F.col(payload_col)), PAYLOAD_SCHEMA).alias("_play"),
    )
    ok = F.col("payload_ok")
    return parsed.select(*keep, "payload_ok", *[F.when(ok, F.col("_play")[name]).alias(name) for name in PLAY_FIELDS])
