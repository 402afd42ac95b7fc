"""Near-duplicate texts by weighted MinHash signatures from hashed darts.

A text is a weighted set: its runs of five words, weighted by how often they occur. Each unit of
weight throws darts at hashed times, and each dart hits one coordinate of the signature. The
earliest dart of a coordinate stays. Two texts agree in a coordinate with the probability of their
weighted Jaccard similarity. Darts are only followed up to the time by which all coordinates of the
text are likely hit, so a text costs time for its length plus a fixed number of darts, not their
product.

Signatures are cut into bands. Texts that share a band are candidates; candidates are compared on
their full sets of word runs and linked at a similarity of at least 0.8, and linked texts form one
class. In a bucket all texts are first compared with its centre, the text that shares most buckets
with others, which for a family of edited copies is most often their common source. Texts that this
leaves outside the centre's class are compared with every text of another class. Small buckets write
these pairs out. Large ones are cut into blocks, and each pair of blocks is compared in one call, which
only returns the links that join two classes. So a large group of copies never makes all its pairs.

Defined results: equal texts are always one class, also null and empty ones, which count as equal;
texts of one to four words are a single run; null ids never lead a class unless all are null;
repeated rows share their class; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .storage import stage, table, text_or_empty
from .words import Words, gram_hashes, mix, slices, split_words

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS = 20
BAND_ROWS = 4
SMALL_BUCKET = 16
BLOCK = 512
BLOCK_BYTES = 8 << 20
_STEP = np.uint64(0xD6E8FEB86659FD93)


def weighted_elements(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashes of the units of weight: the n-th occurrence of a word run in a text."""
    rows, counts = words.rows, words.counts
    grams = gram_hashes(words.hashes, size)
    whole = rows[: len(grams)] == rows[size - 1 :] if len(grams) else np.zeros(0, bool)
    of, hashes = rows[: len(grams)][whole], grams[whole]
    for n in range(1, size):  # texts shorter than a run
        short = np.flatnonzero(counts == n)
        if len(short):
            of = np.append(of, short)
            hashes = np.append(hashes, gram_hashes(words.hashes, n)[words.first[short]] + np.uint64(n))
    order = np.lexsort((hashes, of))
    of, hashes = of[order], hashes[order]
    starts = np.ones(len(of), bool)
    starts[1:] = (of[1:] != of[:-1]) | (hashes[1:] != hashes[:-1])
    first = np.flatnonzero(starts)
    again = np.arange(len(of)) - np.repeat(first, np.diff(np.append(first, len(of))))
    return of, mix(hashes + again.astype(np.uint64) * _STEP)


def dart_signatures(rows: np.ndarray, elements: np.ndarray, n: int, size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """The time of the earliest dart per coordinate for each of n texts; infinite for texts without elements."""
    weights = np.bincount(rows, minlength=n)
    until = size * (np.log(size) + 4) / np.maximum(weights, 1)
    earliest = np.full(n * size, np.inf)
    active = np.arange(len(rows))
    while len(active):
        open_rows, time, turn = active, np.zeros(len(active)), 0
        while len(active):
            bits = mix(elements[active] + np.uint64((turn + 1) * int(_STEP) % 2**64))
            time = time - np.log(((bits >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53)
            thrown = time <= until[rows[active]]
            active, time, bits = active[thrown], time[thrown], bits[thrown]
            coordinate = (mix(bits ^ _STEP) % np.uint64(size)).astype(np.int64)
            np.minimum.at(earliest, rows[active] * size + coordinate, time)
            turn = turn + 1
        # Texts with a coordinate still open look further ahead.
        late = np.isinf(earliest.reshape(n, size)).any(axis=1)
        until[late] *= 2
        active = open_rows[late[rows[open_rows]]]
    return earliest.reshape(n, size)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One bucket per band of each signature."""
    bits = signatures.view(np.uint64).reshape(len(signatures), BANDS, BAND_ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)[None, :] * _STEP
    for i in range(BAND_ROWS):
        keys = mix(keys + bits[:, :, i])
    return keys.view(np.int64)


def _signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole):
            rows, elements = weighted_elements(split_words(batch.column("text")))
            keys = band_keys(dart_signatures(rows, elements, batch.num_rows))
            some = np.bincount(rows, minlength=batch.num_rows) > 0
            buckets = pa.array([k if s else None for k, s in zip(keys, some)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("node"), buckets], names=["doc_id", "node", "buckets"])


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole):
            rows, elements = weighted_elements(split_words(batch.column("text")))
            short = (elements >> np.uint64(32)).astype("<u4")
            order = np.lexsort((short, rows))
            parts = np.split(short[order], np.searchsorted(rows[order], np.arange(1, batch.num_rows)))
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([p.tobytes() for p in parts], pa.binary())], names=["node", "elements"])


def similarity(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two sorted element sets."""
    x, y = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
    merged = np.sort(np.concatenate([x, y]), kind="stable")
    shared = int((merged[1:] == merged[:-1]).sum())
    return shared / max(1, len(merged) - shared)


def _similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = [similarity(x.as_py(), y.as_py()) >= MIN_SIMILARITY for x, y in zip(batch.column("x"), batch.column("y"))]
        yield batch.select(["a", "b", "weight"]).filter(pa.array(keep, pa.bool_()))


def text_node(text: str = "text") -> Column:
    """Equal texts are one node, named by half their SHA-256."""
    return F.substring(F.sha2(text_or_empty(text).cast("binary"), 256), 1, 32)


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (`a`, `b`, `weight`) of nodes that are similar enough."""
    first = pairs.join(sets.select(F.col("node").alias("a"), F.col("elements").alias("x")), "a")
    both = first.join(sets.select(F.col("node").alias("b"), F.col("elements").alias("y")), "b")
    return stage(both.select("a", "b", "weight", "x", "y").mapInArrow(_similar, "a string, b string, weight bigint"))


def _with_centre(rows: DataFrame) -> DataFrame:
    """Each row of `bucket`, `node`, `weight` that is not its bucket's centre, paired with it."""
    centres = rows.groupBy("bucket").agg(F.max(F.struct("weight", "node")).alias("centre"))
    pairs = rows.select("bucket", "node").join(centres, "bucket").where("node != centre.node")
    return pairs.select(F.col("node").alias("a"), F.col("centre.node").alias("b"), F.col("centre.weight").alias("weight"))


def join_classes(elements: list[bytes], classes: np.ndarray, sides: np.ndarray) -> list[tuple[int, int]]:
    """Links between similar texts of different classes, as few as join all classes that have one.

    `sides` is 0 or 1; if both occur, only texts from different sides are compared.
    """
    sets = [np.frombuffer(x, "<u4") for x in elements]
    sizes = np.array([len(x) for x in sets])
    ends = np.cumsum(sizes)
    of = np.repeat(np.arange(len(sets)), sizes)
    _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    _, classes, members = np.unique(classes, return_inverse=True, return_counts=True)
    both = sides.any() and not sides.all()
    # Every pair of two classes has a text outside the largest class.
    asked = np.flatnonzero(classes != members.argmax())
    waiting = np.ones(len(sets), bool)
    held = np.zeros(len(numbers), bool)
    links = []
    for i in asked.tolist():
        waiting[i] = False
        others = waiting & (classes != classes[i])
        if both:
            others &= sides != sides[i]
        if not others.any():
            continue
        own = numbers[ends[i] - sizes[i] : ends[i]]
        held[own] = True
        shared = np.bincount(of[held[numbers]], minlength=len(sets))
        held[own] = False
        near = np.flatnonzero(others & (shared / (sizes + sizes[i] - shared) >= MIN_SIMILARITY))
        joined, one = np.unique(classes[near], return_index=True)
        links += [(i, j) for j in near[one].tolist()]
        classes[np.isin(classes, joined)] = classes[i]
    return links


def _joined(rows: pa.Table) -> pa.Table:
    links = join_classes(rows["elements"].to_pylist(), rows["leader"].to_numpy(), rows["side"].to_numpy())
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": rows["node"].take(pa.array(a)), "b": rows["node"].take(pa.array(b))})


def _compare_blocks(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (`a`, `b`) that join the classes within each bucket of `bucket`, `node`, `leader`, `apart`."""
    lengths = sets.select("node", F.octet_length("elements").alias("bytes"))
    sizes = rows.join(lengths, "node").groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"), F.sum("bytes").alias("bytes"), F.max("apart").alias("open"))
    blocks = F.ceil(F.greatest(F.col("rows") / BLOCK, F.col("bytes") / BLOCK_BYTES)).cast("int")
    blocked = rows.join(sizes.where("open").select("bucket", blocks.alias("blocks")), "bucket")
    blocked = blocked.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    pairs = blocked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.select("bucket", "node", "leader", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), (F.col("block") > F.col("other")).cast("int").alias("side"))
    return pairs.join(sets, "node").groupBy("bucket", "low", "high").applyInArrow(_joined, "a string, b string")


def link_texts(shared: DataFrame, sets: DataFrame) -> DataFrame:
    """`node`, `component` of linked texts, from `shared` (`bucket`, `node`, `size`) and their `elements`."""
    weights = shared.groupBy("node").agg(F.sum("size").alias("weight"))
    placed = stage(shared.join(weights, "node"))
    links = _compare(_with_centre(placed).distinct(), sets)

    # A text follows the heaviest centre that it is linked to; texts with one leader are in one class.
    leaders = links.groupBy(F.col("a").alias("node")).agg(F.max(F.struct("weight", "b"))["b"].alias("leader"))
    led = stage(placed.join(leaders, "node", "left").withColumn("leader", F.coalesce("leader", "node")))
    centres = led.groupBy("bucket").agg(F.max(F.struct("weight", "node", "leader")).alias("centre"))
    apart = F.expr("node != centre.node AND leader != centre.node AND leader != centre.leader")
    met = led.join(centres, "bucket").withColumn("apart", apart)
    met = stage(met.select("bucket", "node", "size", "apart", F.when(F.col("apart"), F.col("leader")).otherwise(F.col("centre.node")).alias("leader")))
    small = met.where(F.col("size") <= SMALL_BUCKET)
    others = small.select("bucket", F.col("node").alias("other"), F.col("leader").alias("of"))
    few = small.where("apart").join(others, "bucket").where("leader != of").select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"), F.lit(0).cast("bigint").alias("weight"))
    near = links.unionByName(_compare(few.distinct(), sets)).select("a", "b")
    return connected_components(near.unionByName(_compare_blocks(met.where(F.col("size") > SMALL_BUCKET), sets)))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of (`doc_id`, `text`): `class_id`, the smallest doc_id among its near copies,
    `class_size`, `kept` for the row that stays, and `node`, which names its exact text."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_node().alias("node"), "text")
    signed = stage(texts.mapInArrow(_signed, "doc_id bigint, node string, buckets array<bigint>"))
    nodes = signed.where("buckets IS NOT NULL").groupBy("node").agg(F.first("buckets").alias("buckets"))
    placed = nodes.select("node", F.explode("buckets").alias("bucket"))
    sizes = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = stage(placed.join(sizes, "bucket"))
    wanted = texts.join(shared.select("node").distinct(), "node", "left_semi").select("node", "text")
    sets = stage(wanted.mapInArrow(_sets, "node string, elements binary").dropDuplicates(["node"]))
    groups = link_texts(shared, sets)
    rows = signed.select("doc_id", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    winner = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "node")).alias("winner")
    classes = rows.groupBy("component").agg(winner, F.count(F.lit(1)).alias("class_size"))
    kept = F.col("doc_id").eqNullSafe(F.col("winner.doc_id")) & (F.col("node") == F.col("winner.node"))
    return rows.join(classes, "component").select("doc_id", F.col("winner.doc_id").alias("class_id"), "class_size", kept.alias("kept"), "node")


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all whole texts of `documents`."""
    return near_duplicates(table(spark, tables_dir, "documents")).drop("node")
