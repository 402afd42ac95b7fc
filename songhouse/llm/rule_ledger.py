"""Quality rules whose outcomes are kept as bits, so that policies can change without reading texts.

A ledger has a row per document with the measurements of its text and one number, `failures`, in
which bit i is set if the text fails rule i. Every rule is evaluated once, when the ledger is made.
A policy is a versioned choice of rules: those that reject a text on their own, and weaker ones of
which a few may fail. It is applied to the bits alone, also to ledgers made long before, and the
effect of leaving out a rule follows from counting documents by their bits.

Rules keep their place in `RULES` for good: new ones are added at the end.

Defined results: null and empty texts have all measurements 0, and fail the rule on few words;
repeated rows are measured each on its own; an empty table gives an empty ledger, and ablations that
count 0. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import table
from .words import gram_hashes, range_hashes, slices, split_words, text_bytes

WINDOW = 3
MEASUREMENTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letter_words", "n_marked_lines"]
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_LETTERS = np.isin(np.arange(256), [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
_BULLETS = np.isin(np.arange(256), list(b"-*|>"))


@dataclass(frozen=True)
class Rule:
    """A text fails if `fails`, a SQL condition over MEASUREMENTS, holds."""

    name: str
    fails: str


RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    Rule("short_words", "word_chars < 3 * n_words"),
    Rule("long_words", "word_chars > 12 * n_words"),
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    Rule("few_letters", "n_letter_words < 0.8 * n_words"),
    Rule("marked_lines", "n_marked_lines > 0.9 * n_lines"),
    Rule("some_repetition", "100 * n_repeat_words > 25 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A text is kept if no rule of `reject` and at most `most_doubts` rules of `doubt` fail."""

    version: str
    reject: tuple[str, ...]
    doubt: tuple[str, ...] = ()
    most_doubts: int = 0

    def keeps(self, failures: Column, without: int = 0) -> Column:
        """The verdict on `failures`, leaving out the rules whose bits are set in `without`."""
        rejecting, doubtful = bits(self.reject) & ~without, bits(self.doubt) & ~without
        return (failures.bitwiseAND(F.lit(rejecting)) == 0) & (F.bit_count(failures.bitwiseAND(F.lit(doubtful))) <= self.most_doubts)


BASE_POLICY = Policy("base", ("few_words", "repeated_windows"))
POLICY = Policy("2026-12", (*BASE_POLICY.reject, "symbols", "few_letters"), ("short_words", "long_words", "repeated_lines", "marked_lines", "some_repetition"), 1)


def bits(names: Iterable[str]) -> int:
    """The failure bits of the rules with these names."""
    places = {rule.name: place for place, rule in enumerate(RULES)}
    return sum(1 << places[name] for name in set(names))


def _sums(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many marks are set between successive bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[bounds])


def _groups(rows: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the items by row and key, keeping theirs, and for each sorted item whether it opens a
    group of equal ones, and its group's size."""
    order = np.lexsort((keys, rows))
    opens = np.ones(len(order), bool)
    opens[1:] = (keys[order][1:] != keys[order][:-1]) | (rows[order][1:] != rows[order][:-1])
    sizes = np.diff(np.append(np.flatnonzero(opens), len(order)))
    return order, opens, np.repeat(sizes, sizes)


def measure(column: pa.Array) -> np.ndarray:
    """MEASUREMENTS of every text, one column each. Lines and word windows are compared by 64-bit hashes."""
    data, offsets = text_bytes(column)
    n = len(column)
    words = split_words(column)
    rows, counts = words.rows, words.counts

    in_word = np.zeros(len(data) + 1, np.int64)
    in_word[words.starts] += 1
    in_word[words.ends] -= 1
    inside = np.cumsum(in_word)[:-1].astype(bool)
    letters = np.concatenate([[0], np.cumsum(_LETTERS[data])])
    with_letter = letters[words.ends] > letters[words.starts]

    windows = gram_hashes(words.hashes, WINDOW)
    starts = np.flatnonzero(rows[: len(windows)] == rows[WINDOW - 1 :]) if len(windows) else np.zeros(0, np.int64)
    order, _, sizes = _groups(rows[starts], windows[starts])
    repeated = np.zeros(len(rows), bool)
    for i in range(WINDOW):
        repeated[starts[order[sizes > 1]] + i] = True

    # Lines end at line feeds and at the end of their text.
    ends = np.unique(np.concatenate([np.flatnonzero(data == 0x0A), offsets[1:]]))
    begins = np.concatenate([[0], ends[:-1] + (data[ends[:-1]] == 0x0A)]) if len(ends) else ends
    first_word = np.searchsorted(words.starts, begins)
    full = first_word < np.searchsorted(words.starts, ends)
    begins, ends, first_word = begins[full], ends[full], first_word[full]
    line_rows = np.searchsorted(offsets, begins, "right") - 1
    order, opens, _ = _groups(line_rows, range_hashes(data, begins, ends))
    marked = _BULLETS[data[words.starts[first_word]]] if len(begins) else np.zeros(0, bool)

    def per_text(of: np.ndarray) -> np.ndarray:
        return np.bincount(of, minlength=n)

    return np.column_stack(
        [
            counts,
            _sums(inside & (data & 0xC0 != 0x80), offsets),
            _sums(_SYMBOLS[data], offsets),
            per_text(line_rows[order[~opens]]),
            _sums(repeated, words.first),
            per_text(line_rows),
            _sums(with_letter, words.first),
            per_text(line_rows[marked]),
        ]
    )


def make_ledger(docs: DataFrame) -> DataFrame:
    """Per row of (`doc_id`, `text`): doc_id, MEASUREMENTS and `failures`."""

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                columns = measure(batch.column("text")).T
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)], names=["doc_id", *MEASUREMENTS])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    rows = rows.mapInArrow(measured, ", ".join(f"{name} bigint" for name in ["doc_id", *MEASUREMENTS]))
    failures = F.lit(0).cast("bigint")
    for place, rule in enumerate(RULES):
        failures = failures.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << place)).otherwise(0).cast("bigint"))
    return rows.withColumn("failures", failures)


def ablate(ledger: DataFrame, policy: Policy = POLICY) -> DataFrame:
    """What each rule of a policy does: a row per rule, and one without a rule for the whole policy.

    Returns rule, `failed` (texts that fail it), `rejected` (texts that go only because of it), and
    `kept` and `kept_words`, the texts and words that stay when it is left out.
    """
    # At most one row per combination of failures.
    patterns = ledger.groupBy("failures").agg(F.count(F.lit(1)).alias("texts"), F.sum("n_words").alias("words"))
    failures, texts = F.col("failures"), F.col("texts")
    now = policy.keeps(failures)

    def total(values: Column, where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, values)), F.lit(0)).cast("bigint")

    effects = []
    for name in [None, *policy.reject, *policy.doubt]:
        own = bits([name] if name else [])
        kept = policy.keeps(failures, own)
        fails = failures.bitwiseAND(F.lit(own)) != 0
        row = [F.lit(name).cast("string").alias("rule"), total(texts, fails).alias("failed"), total(texts, kept & ~now).alias("rejected"), total(texts, kept).alias("kept"), total(F.col("words"), kept).alias("kept_words")]
        effects.append(F.struct(*row))
    return patterns.agg(F.array(*effects).alias("effects")).select(F.inline("effects"))


def ledger_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rules' measurements of all whole texts of `documents`, and the current policy's verdict."""
    ledger = make_ledger(table(spark, tables_dir, "documents"))
    failures = F.col("failures")
    kept = BASE_POLICY.keeps(failures) & POLICY.keeps(failures)
    columns = ["word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return ledger.select("doc_id", "n_words", *columns, (~BASE_POLICY.keeps(failures)).alias("base_failed"), kept.alias("kept"), "failures", F.lit(POLICY.version).alias("policy"))
