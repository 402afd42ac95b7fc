"""Grouping spelling variants: words that differ by one inserted, deleted or replaced character.

A dictionary holds each word at every place as a pair of numbered trie nodes: the prefix before the
place, a node of the trie of all words, and the suffix after it, a node of the trie of the reversed
words. With the character at the place skipped, equal pairs are words that differ in it; a pair of one
word with the character skipped and of another with nothing skipped is a word and the same with a
character more. So one grouping by pairs finds all neighbours exactly, and a group holds at most one
word per character of the alphabet and one that is shorter.

A node's number is a hash of its path, which every task computes alike without a shared table. Words
that meet by their numbers are grouped by their real prefix and suffix, so equal numbers of different
nodes change nothing. Groups are evaluated as a whole: their pairs are never written out.

Defined results: null words and null counts are left out, and the counts of repeated words are added;
an empty table gives an empty result. Null texts have no words; a null id counts as an empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import stage, table

LEAST_CHARACTERS = 7
LEAST_OCCURRENCES = 2
FORM_RATIO = 10
NOISE = 31
RUN = r"[A-Za-zÀ-ÿ]"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def node_pairs(words: DataFrame) -> DataFrame:
    """The dictionary of `words` (`word`, `n`): a row per word, place, and whether a character is skipped.

    `prefix_node`, `suffix_node` are the numbers of the pair; `shorter` marks rows without a skipped
    character, and `turn` the first of several equal characters in a row, any of which may be skipped
    for the same result.
    """
    length = F.char_length("word")
    placed = words.withColumn("at", F.explode(F.sequence(F.lit(0), length))).withColumn("shorter", F.explode(F.array(F.lit(False), F.lit(True))))
    placed = placed.where(F.col("shorter") | (F.col("at") < length))
    here = F.substring("word", F.col("at") + 1, F.lit(1))
    before = F.when(F.col("at") > 0, F.substring("word", F.col("at"), F.lit(1))).otherwise("")
    return placed.select(
        "word", "n", "at", "shorter",
        (here != before).alias("turn"),
        F.xxhash64(_prefix()).alias("prefix_node"),
        F.xxhash64(_suffix()).alias("suffix_node"),
    )


def _prefix() -> Column:
    return F.substring("word", F.lit(1), F.col("at"))


def _suffix() -> Column:
    skipped = F.when(F.col("shorter"), 0).otherwise(1)
    return F.substring("word", F.col("at") + skipped + 1, F.char_length("word"))


def _member() -> Column:
    """A word of a group; in ascending order the largest count comes first, then the smallest word."""
    return F.struct((-F.col("n")).alias("less"), "word", "shorter", "turn")


def near_words(words: DataFrame) -> DataFrame:
    """Per word of `words` (`word`, `n`) with a neighbour: `n_near`, how many it has, and `near`, the
    one with the largest count (`less`, its negative count, and `word`)."""
    pairs = node_pairs(words).repartition("prefix_node", "suffix_node")
    texts = pairs.select("prefix_node", "suffix_node", _prefix().alias("prefix"), _suffix().alias("suffix"), _member().alias("member"))
    groups = texts.groupBy("prefix_node", "suffix_node", "prefix", "suffix").agg(F.sort_array(F.collect_list("member")).alias("members")).where(F.size("members") > 1)
    counted = groups.select(
        "members",
        F.size(F.filter("members", lambda m: ~m["shorter"])).alias("skipped"),
        F.size(F.filter("members", lambda m: ~m["shorter"] & m["turn"])).alias("turns"),
    )
    members = counted.select("*", F.explode("members").alias("own"), F.col("members")[0].alias("top"), F.col("members")[1].alias("next"))
    # A shorter word meets each longer one once, by the first of its equal characters.
    longer = F.col("skipped") - 1 + F.when(F.col("own.turn") & (F.size("members") > F.col("skipped")), 1).otherwise(0)
    n_near = F.when(F.col("own.shorter"), F.col("turns")).otherwise(longer)
    other = F.when(F.col("top.word") == F.col("own.word"), F.col("next")).otherwise(F.col("top"))
    found = members.select(F.col("own.word").alias("word"), n_near.alias("near_here"), F.struct(other["less"].alias("less"), other["word"].alias("word")).alias("near"))
    return found.groupBy("word").agg(F.sum("near_here").cast("bigint").alias("n_near"), F.min("near").alias("near"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """`word`, `root` for `forms` (`word`, `form`): where following forms from a word ends.

    Every round doubles the steps that are followed. Forms must not lead in a circle.
    """
    led = stage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = led.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stage(led.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if not joined.where("moved").take(1):
            return joined.select("word", "root")
        led = joined.drop("moved")


def spelling_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Per distinct word of `words` (`word`, `n`): its usual `form` and the `root` of its forms.

    The form is the word's neighbour with the largest count (`form_n`), if that is at least `ratio`
    times the word's own; `n_near` counts all neighbours.
    """
    summed = stage(words.where("word IS NOT NULL AND n IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n")))
    near = summed.join(near_words(summed), "word", "left")
    usual = -F.col("near.less") >= F.col("n") * ratio
    formed = stage(
        near.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(usual, F.col("near.word")).alias("form"),
            F.when(usual, -F.col("near.less")).alias("form_n"),
        )
    )
    roots = follow_forms(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def noisy_words(docs: DataFrame) -> DataFrame:
    """Words of (`doc_id`, `text`) with their counts `n`, a fixed share of them misspelt.

    Words are runs of Latin letters in lower case. A checksum of the document and the word decides where
    one letter is left out, which gives known variants to measure the grouping with.
    """
    # Shorter runs cannot become words that are long enough.
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"{RUN}{{{LEAST_CHARACTERS},}}"), F.lit(0))).alias("run"))
    lower = F.when(F.col("run").rlike("[A-Z]"), F.translate("run", _UPPER, _UPPER.lower())).otherwise(F.col("run"))
    runs = runs.select("doc_id", lower.alias("run"))
    mark = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("run")).cast("binary"))
    at = (F.col("mark") % F.char_length("run")).cast("int")
    cut = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.char_length("run")))
    words = runs.withColumn("mark", mark).select(F.when(F.col("mark") % NOISE == 0, cut).otherwise(F.col("run")).alias("word"))
    counts = words.where(F.char_length("word") >= LEAST_CHARACTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= LEAST_OCCURRENCES)


def document_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the long words of all `documents`."""
    return spelling_variants(noisy_words(table(spark, tables_dir, "documents")))
