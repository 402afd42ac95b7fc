"""Removing passages that repeat across or within documents.

A window is `WINDOW` consecutive words. Of all places where the same window stands, the first one
(by document id, then place) keeps its words; at all others the covered words go.

Equal windows hold the same anchor: the run of `ANCHOR` words with the least hash. Anchors that occur
once cannot lie in a repeated window, so only the surroundings of recurring anchors, called pieces,
are looked at further. Pieces are known by 128 bits, their anchor and a digest; equal ones are reduced to one with its first
place. The recurring passages of a group of pieces are compiled into an Aho-Corasick automaton over
words, and the pieces are streamed through it, which finds each exact occurrence and the first place of
each window. The pieces of an anchor that has too many for one automaton are cut into their windows,
which are dealt out by their words, so that equal windows still meet. The documents are stored once in
buckets by row, so that joining them with their anchors, and later with the places to remove, does not
shuffle their texts.

Defined results: null texts have no words; rows without an id come after all others, and rows that
share an id are in the order of storage; texts shorter than a window stay whole; an empty table gives
an empty result. Other columns are not read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import stage, stage_root, table
from .words import Words, gram_hashes, mix, slices, split_words

WINDOW = 20
ANCHOR = 5
BUCKETS = 64
PIECES_PER_AUTOMATON = 4000
# Texts and pieces are stored several times over, so they are packed tighter than other steps.
ZSTD = "zstd"
_LAST = (1 << 63) - 1


def anchor_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: first window, number of windows and hash of the anchor."""
    grams = gram_hashes(words.hashes, ANCHOR)
    n = len(words.hashes) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    width = WINDOW - ANCHOR + 1
    best, at = grams.copy(), np.arange(len(grams))
    span = 1
    while span < width:  # the leftmost least hash of ever wider spans
        step = min(span, width - span)
        right, right_at = best[step:], at[step:]
        left, left_at = best[: len(right)], at[: len(right)]
        later = right < left
        best, at = np.where(later, right, left), np.where(later, right_at, left_at)
        span += step
    rows = words.rows
    whole = rows[:n] == rows[WINDOW - 1 :]
    starts = np.flatnonzero(whole)
    if not len(starts):
        return starts, starts, starts
    anchors = at[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    return starts[first], np.diff(np.append(first, len(starts))), grams[anchors[first]].view(np.int64)


def _anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole):
            words = split_words(batch.column("text"))
            starts, counts, anchors = anchor_runs(words)
            rows = words.rows[starts]
            columns = [batch.column("node").take(pa.array(rows)), pa.array((starts - words.first[rows])), pa.array(counts.astype(np.int32)), pa.array(anchors)]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "place", "windows", "anchor"])


def cut_pieces(batch: pa.RecordBatch) -> tuple[pa.StructArray, np.ndarray, list[bytes]]:
    """The pieces that the column `asked` names by `place` and `windows`: as given there, the rows they are
    from, and their words, joined by single spaces."""
    words = split_words(batch.column("text"), hashed=False)
    asked = batch.column("asked").flatten()
    rows = np.repeat(np.arange(batch.num_rows), batch.column("asked").value_lengths().to_numpy())
    starts = words.first[rows] + asked.field("place").to_numpy()
    begins, ends = words.starts[starts], words.ends[starts + asked.field("windows").to_numpy() + WINDOW - 2]
    data = words.data.tobytes()
    return asked, rows, [b" ".join(data[a:b].split()) for a, b in zip(begins.tolist(), ends.tolist())]


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole):
            asked, rows, pieces = cut_pieces(batch)
            digests = pa.array(np.frombuffer(b"".join([blake2b(piece, digest_size=8).digest() for piece in pieces]), np.int64))
            columns = [digests, *(asked.field(name) for name in ("anchor", "windows")), *(batch.column(name).take(pa.array(rows)) for name in ("first_id", "node")), asked.field("place")]
            yield pa.RecordBatch.from_arrays(columns, names=["digest", "anchor", "windows", "first_id", "node", "place"])


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole):
            asked, _, pieces = cut_pieces(batch)
            columns = [*(asked.field(name) for name in ("anchor", "digest")), pa.array(pieces, pa.binary()), *(asked.field(name) for name in ("first", "copies"))]
            yield pa.RecordBatch.from_arrays(columns, names=["anchor", "digest", "piece", "first", "copies"])


def locate(passages: list[str], texts: list[str], asked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every occurrence of the passages in the asked texts: text, offset and passage."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for number, passage in enumerate(passages):
        automaton.add_word(passage, number)
    automaton.make_automaton()
    found = [list(automaton.iter(texts[text])) for text in asked.tolist()]
    text = np.repeat(asked, [len(hits) for hits in found])
    ends, passage = np.fromiter(chain.from_iterable(chain.from_iterable(found)), np.int64, 2 * len(text)).reshape(-1, 2).T
    return text, ends - np.array([*map(len, passages)])[passage] + 1, passage


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its count."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def find_first_places(pieces: list[bytes], firsts: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window in the distinct pieces that may recur: its piece, its offset there, its first place.

    `firsts` holds the first place (id, node, word) of each piece in a row, `copies` their numbers.

    Neighbouring windows that occur equally often are looked up as one passage. Where a piece holds only
    a part of a passage, its windows are looked up one by one.
    """
    words = [piece.split(b" ") for piece in pieces]
    numbers = {word: number for number, word in enumerate(dict.fromkeys(chain.from_iterable(words)))}
    lengths = np.array([*map(len, words)], np.int64)
    of, begins = np.repeat(np.arange(len(words)), lengths), np.cumsum(lengths) - lengths
    flat = np.fromiter(map(numbers.__getitem__, chain.from_iterable(words)), np.uint32, len(of))
    # A letter per word: every code point but the surrogates.
    letters = (flat + np.uint32(0x800) * (flat >= 0xD800)).astype("<u4").tobytes().decode("utf-32-le")
    texts = [letters[a : a + n] for a, n in zip(begins.tolist(), lengths.tolist())]

    hashes = gram_hashes(mix(flat.astype(np.uint64)), WINDOW)
    whole = np.flatnonzero(of[: len(hashes)] == of[WINDOW - 1 :])
    _, one, kind, places = np.unique(hashes[whole], return_index=True, return_inverse=True, return_counts=True)
    recurs = np.bincount(kind, copies[of[whole]]) > 1
    # A window that stands in one piece only recurs with the whole piece.
    alone = whole[one[recurs & (places == 1)]]
    shared = np.sort(one[places > 1])
    models, times = whole[shared], places[kind[shared]]
    new = np.ones(len(models), bool)
    new[1:] = (np.diff(models) != 1) | (of[models[1:]] != of[models[:-1]]) | (np.diff(times) != 0)
    starts = np.flatnonzero(new)
    runs = np.diff(np.append(starts, len(models)))

    def passage(start: np.ndarray, windows: np.ndarray) -> list[str]:
        return [letters[a : a + n + WINDOW - 1] for a, n in zip(models[start].tolist(), windows.tolist())]

    found = [(of[alone], alone - begins[of[alone]], len(models) + np.arange(len(alone)))]
    if len(models):
        asked = np.unique(of[whole[places[kind] > 1]])
        text, offset, number = locate(passage(starts, runs), texts, asked)
        complete = np.bincount(number, minlength=len(starts)) == times[starts]
        text, offset, number = (x[complete[number]] for x in (text, offset, number))
        counts = runs[number]
        found.append((np.repeat(text, counts), spread(offset, counts), spread(starts[number], counts)))
        parts = spread(starts[~complete], runs[~complete])
        if len(parts):
            text, offset, number = locate(passage(parts, np.ones(len(parts), np.int64)), texts, asked)
            found.append((text, offset, parts[number]))
    piece, offsets, window = map(np.concatenate, zip(*found))

    places = firsts[piece]
    places[:, 2] += offsets
    order = np.lexsort((places[:, 2], places[:, 1], places[:, 0], window))
    least = np.zeros(len(models) + len(alone), np.int64)
    least[window[order][::-1]] = order[::-1]
    order = np.argsort(piece, kind="stable")
    return piece[order], offsets[order], places[least[window[order]]]


def _windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        of, shifts, windows = [], [], []
        for row, piece in enumerate(batch.column("piece").to_pylist()):
            words = piece.split(b" ")
            for shift in range(len(words) - WINDOW + 1):
                of.append(row)
                shifts.append(shift)
                windows.append(b" ".join(words[shift : shift + WINDOW]))
        kept = [batch.column(name).take(pa.array(of, pa.int64())) for name in ("anchor", "digest", "first", "copies")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(windows, pa.binary()), pa.array(shifts, pa.int64())], names=["anchor", "digest", "first", "copies", "piece", "shift"])


def deal_pieces(distinct: DataFrame) -> DataFrame:
    """The distinct pieces (`anchor`, `digest`, `piece`, `first`, `copies`) with their `automaton`.

    Pieces of an anchor with more than `PIECES_PER_AUTOMATON` become one row per window, which starts
    `shift` words into its piece.
    """
    counts = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > PIECES_PER_AUTOMATON)
    common = stage(counts)
    many = common.agg(F.sum("n")).first()[0] or 0
    automata = max(1, (distinct.count() + many * (WINDOW - ANCHOR)) // PIECES_PER_AUTOMATON)
    anchors = common.select("anchor")
    columns = ["anchor", "digest", "first", "copies", "piece", "shift"]
    whole = distinct.join(anchors, "anchor", "left_anti").withColumn("shift", F.lit(0).cast("bigint")).select(*columns)
    whole = whole.withColumn("automaton", F.pmod(F.xxhash64("anchor"), F.lit(automata)))
    if not many:
        return whole
    place = "struct<first_id: bigint, node: bigint, place: bigint>"
    cut = distinct.join(anchors, "anchor", "left_semi").mapInArrow(_windows, f"anchor bigint, digest {distinct.schema['digest'].dataType.simpleString()}, first {place}, copies bigint, piece binary, shift bigint")
    cut = cut.withColumn("first", F.col("first").withField("place", F.col("first.place") + F.col("shift")))
    return whole.unionByName(cut.withColumn("automaton", F.pmod(F.xxhash64("piece"), F.lit(automata))))


def _first_places(rows: pa.Table) -> pa.Table:
    first = rows["first"].combine_chunks()
    firsts = np.column_stack([first.field(name).to_numpy() for name in ("first_id", "node", "place")])
    piece, offsets, places = find_first_places(rows["piece"].to_pylist(), firsts, rows["copies"].to_numpy())
    offsets = offsets + rows["shift"].to_numpy()[piece]
    found = pa.StructArray.from_arrays([pa.array(column) for column in (offsets, *places.T)], ["offset", "first_id", "node", "place"])
    bounds = np.searchsorted(piece, np.arange(rows.num_rows + 1)).astype(np.int32)
    return pa.table({"anchor": rows["anchor"], "digest": rows["digest"], "windows": pa.ListArray.from_arrays(pa.array(bounds), found)})


def _without(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole):
            words = split_words(batch.column("text"), hashed=False)
            gone = np.zeros(len(words.starts) + 1, np.int64)
            repeats = batch.column("repeats").fill_null([])
            starts = repeats.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            starts = starts + np.repeat(words.first[:-1], repeats.value_lengths().to_numpy())
            np.add.at(gone, starts, 1)
            np.add.at(gone, starts + WINDOW, -1)
            kept = np.cumsum(gone)[:-1] == 0
            data, texts, removed = words.data.tobytes(), [], []
            for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
                places = (np.flatnonzero(kept[a:b]) + a).tolist()
                removed.append(b - a - len(places))
                if removed[-1]:
                    texts.append(b" ".join([data[words.starts[p] : words.ends[p]] for p in places]))
                else:
                    texts.append(b" ".join(data[words.starts[a] : words.ends[b - 1]].split()) if b > a else b"")
            columns = [batch.column("doc_id"), pa.array(words.counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "kept_text"])


def recurring_rows(anchors: DataFrame) -> DataFrame:
    """The rows of `anchors` whose `anchor` occurs more than once."""
    recurring = stage(anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    rows = recurring.agg(F.sum("n")).first()[0] or 0
    # Anchors with more than a thousandth of these rows, so fewer than a thousand, are dealt to many tasks.
    shared = recurring.select("anchor", F.ceil(F.col("n") / (rows // 1000 + 1)).cast("int").alias("shares"))
    common = F.broadcast(shared.where("shares > 1"))
    dealt = anchors.join(common, "anchor", "left").withColumn("share", F.coalesce(F.pmod(F.xxhash64("node"), F.col("shares")), F.lit(0)).cast("int"))
    copies = shared.select("anchor", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))
    return dealt.drop("shares").join(copies, ["anchor", "share"], "left_semi").drop("share")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per row of (`doc_id`, `text`): n_words, n_removed, and `kept_text`, the words left, joined by spaces."""
    spark = docs.sparkSession
    name = f"passages_{uuid.uuid4().hex}"
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").withColumn("node", F.monotonically_increasing_id())
    rows.write.option("compression", ZSTD).option("path", f"{stage_root(rows)}/{name}").bucketBy(BUCKETS, "node").saveAsTable(name)
    stored = spark.table(name)

    anchors = stored.select("node", "text").mapInArrow(_anchors, "node bigint, place bigint, windows int, anchor bigint")
    hits = stage(recurring_rows(anchors).groupBy("node").agg(F.collect_list(F.struct("place", "windows", "anchor")).alias("asked")), ZSTD)

    order = F.coalesce("doc_id", F.lit(_LAST)).alias("first_id")
    asked = stored.join(hits, "node").select("node", order, "text", "asked")
    pieces = stage(asked.mapInArrow(_digests, "digest bigint, anchor bigint, windows int, first_id bigint, node bigint, place bigint"), ZSTD)
    distinct = pieces.groupBy("anchor", "digest").agg(F.min(F.struct("first_id", "node", "place", "windows")).alias("one"), F.count(F.lit(1)).alias("copies"))
    # The text of each distinct piece is cut out once, at its first place.
    first = F.struct("one.first_id", "one.node", "one.place").alias("first")
    models = distinct.select("one.node", F.struct("one.place", "one.windows", "anchor", "digest", first, "copies").alias("model"))
    cut = stored.join(models.groupBy("node").agg(F.collect_list("model").alias("asked")), "node").select("text", "asked")
    distinct = cut.mapInArrow(_texts, "anchor bigint, digest bigint, piece binary, first struct<first_id: bigint, node: bigint, place: bigint>, copies bigint")
    dealt = deal_pieces(stage(distinct, ZSTD))
    window = "struct<offset: bigint, first_id: bigint, node: bigint, place: bigint>"
    firsts = stage(dealt.groupBy("automaton").applyInArrow(_first_places, f"anchor bigint, digest bigint, windows array<{window}>").where(F.size("windows") > 0), ZSTD)

    own = pieces.drop("windows").join(firsts, ["anchor", "digest"])
    later = F.filter("windows", lambda w: F.struct(w["first_id"], w["node"], w["place"]) < F.struct(F.col("first_id"), F.col("node"), F.col("place") + w["offset"]))
    starts = own.select("node", F.transform(later, lambda w: F.col("place") + w["offset"]).alias("starts")).where(F.size("starts") > 0)
    repeats = stage(starts.groupBy("node").agg(F.flatten(F.collect_list("starts")).alias("repeats")))
    left = stored.join(repeats, "node", "left").select("doc_id", "text", "repeats")
    return left.mapInArrow(_without, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")


def passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all whole texts of `documents` without their repeated passages."""
    left = remove_repeated_passages(table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
