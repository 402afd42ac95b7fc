"""Cleaning rules of the song catalog, as Column expressions.

Two rule sets exist. The standard rules feed the song dimension; the alternative rules are
stricter about dates and product types and read the album as JSON. Every rule is a built-in
expression, so a whole catalog is cleaned in one code-generated projection with no Python.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .payload import is_json, quote_numbers

# Album text used when no album title can be found ("no album").
NO_ALBUM = "暂无专辑"

# Raw catalog columns that the song dimension stores as int.
INT_COLUMNS = [
    "source",
    "dur",
    "sing_type",
    "bpm_val",
    "star_level",
    "video_qlty",
    "video_mk",
    "video_ftur",
    "lyric_ftur",
    "img_qlty",
    "subtitles_type",
    "audio_fmt",
    "ori_sound_qlty",
    "ori_trk",
    "ori_trk_vol",
    "acc_ver",
    "acc_qlty",
    "acc_trk_vol",
    "acc_trk",
    "width",
    "height",
    "video_rsvl",
    "song_ver",
    "auth_co",
    "state",
]

# Characters U+0000..U+0020, which Java's `String.trim` removes from both ends.
_JAVA_SPACE_CHARS = "".join(chr(i) for i in range(0x21))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c) -> Column:
    """Removes leading and trailing characters up to U+0020, as Java's `String.trim` does."""
    return F.btrim(_col(c), F.lit(_JAVA_SPACE_CHARS))


def is_int_text(c) -> Column:
    """True when the trimmed text is an integer in int range."""
    t = java_trim(c)
    return t.rlike(r"^[+-]?[0-9]+\z") & t.try_cast("int").isNotNull()


def to_int(c) -> Column:
    """Trimmed integer text as int; anything else (empty, `12.0`, `x`, out of range) is null."""
    t = java_trim(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("int"))


def fill_name(name="name", other_name="other_name") -> Column:
    """The name, or the other name when the name is null. An empty name stays empty."""
    return F.coalesce(_col(name), _col(other_name))


# ---------------------------------------------------------------- album

_TITLE = r"(?s)《(.*?)》"


def has_album_title(album="album") -> Column:
    return F.coalesce(_col(album).rlike(_TITLE), F.lit(False))


def album_title(album="album") -> Column:
    """Text inside the first 《…》 pair, possibly empty; the no-album text otherwise."""
    a = _col(album)
    return F.when(has_album_title(a), F.regexp_extract(a, _TITLE, 1)).otherwise(F.lit(NO_ALBUM))


# The elements of a JSON array as their own JSON texts, so an odd element leaves the others readable.
_ELEMENTS = T.ArrayType(T.StringType())
_NAMED = T.StructType([T.StructField("name", T.StringType()), T.StructField("id", T.StringType())])


def json_elements(text: Column) -> Column:
    """JSON texts of the elements of a JSON array, numbers as strings; null for any other text."""
    return F.when(is_json(text, "ARRAY"), F.from_json(quote_numbers(text), _ELEMENTS))


def album_from_json(album="album") -> Column:
    """Alternative rule: `name` of a JSON object, or of a JSON array's first element.

    Invalid JSON, `[]` or null give the no-album text; an element without `name` gives null.
    """
    a = _col(album)
    first = F.when(is_json(a, "OBJECT"), quote_numbers(a)).otherwise(F.get(json_elements(a), 0))
    return F.when(first.isNull(), F.lit(NO_ALBUM)).otherwise(F.from_json(first, _NAMED)["name"])


# ---------------------------------------------------------------- post time

def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

_OFFSET_MS = 8 * 3600 * 1000


def _epoch_ms(dt: datetime) -> int:
    return int(dt.replace(tzinfo=timezone.utc).timestamp() * 1000) - _OFFSET_MS


# Epoch milliseconds whose UTC+8 time lies in years 1..9999.
_MIN_MS = _epoch_ms(datetime(1, 1, 1))
_MAX_MS = _epoch_ms(datetime(9999, 12, 31, 23, 59, 59, 999000))

TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def epoch_ms_text(ms: Column) -> Column:
    """Epoch milliseconds (double) as `yyyy-MM-dd HH:mm:ss` at UTC+8; null outside years 1..9999."""
    in_range = ms.between(F.lit(_MIN_MS), F.lit(_MAX_MS))
    local = F.timestamp_add("MILLISECOND", F.floor(ms).cast("bigint") + F.lit(_OFFSET_MS), _epoch_ntz())
    return F.when(in_range, F.date_format(local, TIME_PATTERN))


_SIX_INTS = r"^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)"
# More seconds than all years up to 9999 have.
_MANY_SECONDS = 10**12


def lenient_time_text(text: Column) -> Column:
    """Text that begins with `y-M-d H:m:s` read leniently: fields roll over (Feb 30 is Mar 2)
    and trailing text is ignored. Null when the text does not begin so or the year leaves 1..9999.

    Months are carried into years first; sums too large for a number are null like any other time
    past year 9999.
    """
    y, mo, d, h, mi, s = (F.regexp_extract(text, _SIX_INTS, i).try_cast("bigint") for i in range(1, 7))
    months = F.try_subtract(F.try_add(F.try_multiply(y, F.lit(12)), mo), F.lit(1))
    year = F.floor(months / 12)
    month = F.when(year.between(1, 9999), F.pmod(months, F.lit(12)) + 1)
    base = F.try_make_timestamp_ntz(F.when(year.between(1, 9999), year).cast("int"), month.cast("int"), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    seconds = F.try_add(F.try_multiply(F.try_subtract(d, F.lit(1)), F.lit(86400)), F.try_multiply(h, F.lit(3600)))
    seconds = F.try_add(F.try_add(seconds, F.try_multiply(mi, F.lit(60))), s)
    ts = F.timestamp_add("SECOND", F.when(seconds <= _MANY_SECONDS, seconds), base)
    return F.when(text.rlike(_SIX_INTS) & F.year(ts).between(1, 9999), F.date_format(ts, TIME_PATTERN))


def post_time(raw="post_time") -> Column:
    """Standard rule: text containing `E` is epoch milliseconds; other text beginning with a
    date-time is read leniently; both shown as `yyyy-MM-dd HH:mm:ss` at UTC+8. Anything else,
    null, or a year outside 1..9999 gives ''."""
    t = _col(raw)
    epoch = epoch_ms_text(t.try_cast("double"))
    result = F.when(t.contains("E"), epoch).otherwise(lenient_time_text(t))
    return F.coalesce(result, F.lit(""))


_STRICT_TIME = r"^[1-9][0-9]{3}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01]) ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def post_time_strict(raw="post_time") -> Column:
    """Alternative rule: a well-formed `yyyy-MM-dd HH:mm:ss` is kept; other decimal-number text is
    epoch milliseconds shown at UTC+8; anything else, or a year outside 1..9999, is null."""
    t = _col(raw)
    return F.when(t.rlike(_STRICT_TIME), t).when(t.rlike(_DECIMAL), epoch_ms_text(t.try_cast("double")))


# ---------------------------------------------------------------- singers

SINGER_SELECTORS = {"singerName1": ("name", 0), "singerName2": ("name", 1), "singerId1": ("id", 0), "singerId2": ("id", 1)}


def singer_array(raw="singer_info", lenient: bool = False) -> Column:
    """The singers' JSON texts, or null when the rule rejects the text.

    Standard rule: the text must be a JSON array. Lenient rule: a bare object counts as one
    singer, and an empty array is a failure.
    """
    t = _col(raw)
    arr = json_elements(t)
    if lenient:
        return F.when(is_json(t, "OBJECT"), F.array(quote_numbers(t))).when(F.array_size(arr) > 0, arr)
    return arr


def singer_field(arr: Column, key: str, index: int) -> Column:
    """One singer's name or id: '' when the element is absent, null when the key is."""
    return F.when(F.array_size(arr) <= index, F.lit("")).otherwise(F.from_json(F.get(arr, index), _NAMED)[key])


def singer_columns(raw="singer_info", lenient: bool = False, second_from_first: bool = False) -> list[Column]:
    """`singer1, singer2, singer1id, singer2id` from one parse of the singer text.

    `second_from_first` reproduces the legacy behaviour where the second singer is read from
    the first element, making it a copy of the first.
    """
    arr = singer_array(raw, lenient)
    second = 0 if second_from_first else 1
    return [
        singer_field(arr, "name", 0).alias("singer1"),
        singer_field(arr, "name", second).alias("singer2"),
        singer_field(arr, "id", 0).alias("singer1id"),
        singer_field(arr, "id", second).alias("singer2id"),
    ]


# ---------------------------------------------------------------- product types


def _java_split_commas(text: Column) -> Column:
    """Splits on commas like Java's `String.split(",")`: trailing empty pieces are dropped,
    and an empty text gives one empty piece."""
    stripped = F.regexp_replace(text, r",+\z", "")
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, ",", -1))
    )


def _truncated(piece: Column) -> Column:
    """A trimmed number truncated toward zero, or null for a piece that is not a number."""
    return java_trim(piece).try_cast("double").try_cast("int")


def product_type_pieces(raw="prdct_type") -> Column:
    """The bracket-stripped comma pieces of a product type list (standard rule)."""
    return _java_split_commas(F.translate(_col(raw), "[]", ""))


def product_types(raw="prdct_type") -> Column:
    """Standard rule: numbers up to the first bad piece, truncated to int; null gives []."""
    nums = F.transform(product_type_pieces(raw), _truncated)
    first_bad = F.array_position(F.transform(nums, lambda x: x.isNull()), True)
    kept = F.when(first_bad == 0, nums).otherwise(F.slice(nums, 1, first_bad - 1))
    return F.coalesce(kept, F.array().cast("array<int>"))


def product_types_bad(raw="prdct_type") -> Column:
    """True when the standard parse stops at a bad piece; null for null text."""
    nums = F.transform(product_type_pieces(raw), _truncated)
    return F.exists(nums, lambda x: x.isNull())


def product_types_or_zero(raw="prdct_type") -> Column:
    """Alternative rule: drop the first and last character, split on commas, truncate each
    number; any bad piece, null or empty text gives [0]."""
    t = _col(raw)
    inner = F.when(F.length(t) >= 2, t.substr(F.lit(2), F.length(t) - 2)).otherwise(F.lit(""))
    nums = F.transform(_java_split_commas(inner), _truncated)
    good = (inner != "") & (F.size(nums) > 0) & F.forall(nums, lambda x: x.isNotNull())
    return F.when(t.isNotNull() & good, nums).otherwise(F.array(F.lit(0)))


# ---------------------------------------------------------------- defaults of the alternative rules


def song_version_or_zero(raw="song_ver") -> Column:
    """Null or empty version is 0; other text follows the int rule."""
    t = _col(raw)
    return F.when(t.isNull() | (t == ""), F.lit(0)).otherwise(to_int(t))


def auth_company_or_zero(raw="auth_co") -> Column:
    """Null, empty or JSON-looking (contains `{`) company is 0; other text follows the int rule."""
    t = _col(raw)
    return F.when(t.isNull() | (t == "") | t.contains("{"), F.lit(0)).otherwise(to_int(t))
