"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned by fast pseudo-random rotations (random signs, then a Hadamard transform, three
times) and hashed to the axis it lies nearest to, with the axis' sign. A table joins two such hashes
into a bucket; each vector is also put in the bucket it missed most narrowly. Vectors that share a
bucket in any of the tables are compared exactly, and a pair is counted in the first bucket it
shares. Large buckets are cut into blocks, and pairs of blocks are compared in separate tasks.

Equal vectors are compared once. A bucket returns, for each of its vectors, the number of links
and one link into its group, never the pairs themselves.

Defined results: vectors that are null, zero, or hold null or non-finite components have no links,
nor have vectors without a label; vectors of different lengths are not linked; repeated rows are
vectors like any other; an empty table gives an empty result. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .storage import stage, table

MIN_COSINE = 0.98
TABLES = 16
HASHES = 2
BLOCK = 1024
ROWS_PER_TASK = 20_000
_PAIRS_AT_ONCE = 1 << 18


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each row; the number of columns is a power of two."""
    n, step = x.shape[1], 1
    while step < n:
        x = x.reshape(len(x), -1, 2, step)
        x = np.concatenate([x[:, :, :1] + x[:, :, 1:], x[:, :, :1] - x[:, :, 1:]], axis=2).reshape(len(x), n)
        step *= 2
    return x / np.sqrt(n)


def buckets(vectors: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """The two buckets of every vector in each table: shape (rows, tables, 2)."""
    size = max(2, 1 << (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), size))
    padded[:, : vectors.shape[1]] = vectors
    signs = np.random.Generator(np.random.PCG64(7)).choice([-1.0, 1.0], (tables, HASHES, 3, size))
    out = np.zeros((len(vectors), tables, 2), np.int64)
    every = np.arange(len(vectors))
    for t in range(tables):
        code, margins, swaps = np.zeros(len(vectors), np.int64), [], []
        for k in range(HASHES):
            turned = padded
            for flips in signs[t, k]:
                turned = hadamard(turned * flips)
            near = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            heights = np.abs(turned[every[:, None], near])
            swap = heights[:, 1] > heights[:, 0]
            near[swap], heights[swap] = near[swap][:, ::-1], heights[swap][:, ::-1]
            axis = 2 * near + (turned[every[:, None], near] < 0)
            scale = (2 * size) ** k
            code += axis[:, 0] * scale
            margins.append(heights[:, 0] - heights[:, 1])
            swaps.append((axis[:, 1] - axis[:, 0]) * scale)
        narrow = np.argmin(np.column_stack(margins), axis=1)
        out[:, t, 0], out[:, t, 1] = code, code + np.column_stack(swaps)[every, narrow]
    return out


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch.column("vector").value_lengths().to_numpy()
        for length in np.unique(lengths):
            part = batch.filter(pa.array(lengths == length))
            codes = buckets(_matrix(part.column("vector"))).reshape(part.num_rows, -1)
            yield part.append_column("codes", pa.array(list(codes), pa.list_(pa.int64())))


def _first_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first place of the codes `a` whose bucket is also one of `b`'s; both (rows, tables, 2)."""
    shared = (a[:, :, :, None] == b[:, :, None, :]).any(axis=3).reshape(len(a), -1)
    return shared.argmax(axis=1)


def compare_block(ids: np.ndarray, units: np.ndarray, copies: np.ndarray, codes: np.ndarray, table_no: int, code: int, sides: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links among the vectors of one bucket: how many each has that this bucket is the first to
    show, and the smallest id of its group.

    `sides` is 0 or 1; if both occur, only pairs from different sides are compared.
    """
    n = len(ids)
    near = units @ units.T >= least
    np.fill_diagonal(near, False)
    if sides.any() and not sides.all():
        near &= sides[:, None] != sides[None, :]
    links, group = np.zeros(n, np.int64), np.arange(n)
    left, right = np.nonzero(np.triu(near))
    for at in range(0, len(left), _PAIRS_AT_ONCE):
        a, b = left[at : at + _PAIRS_AT_ONCE], right[at : at + _PAIRS_AT_ONCE]
        # The first shared bucket depends on which vector is asked; in every bucket that is the one with the lesser id.
        a, b = np.where(ids[a] < ids[b], a, b), np.where(ids[a] < ids[b], b, a)
        first = _first_shared(codes[a], codes[b])
        new = (first // 2 == table_no) & (codes[a].reshape(len(a), -1)[np.arange(len(a)), first] == code)
        links += np.bincount(a[new], copies[b[new]], n).astype(np.int64) + np.bincount(b[new], copies[a[new]], n).astype(np.int64)
    while len(left):  # the least id spreads over the group
        order = np.minimum(group[left], group[right])
        spread = group.copy()
        np.minimum.at(spread, left, order)
        np.minimum.at(spread, right, order)
        spread = spread[spread]
        if (spread == group).all():
            break
        group = spread
    return links, ids[group]


def link_vectors(vectors: DataFrame, least: float = MIN_COSINE) -> DataFrame:
    """Links among distinct vectors (`id`, `label`, `vector`, `copies`): `id`, `links`, `component`.

    `links` counts the copies of the vectors linked to; vectors without links are left out.
    """
    hashed = stage(vectors.select("id", "label", "vector", "copies").mapInArrow(_hashed, "id bigint, label int, vector array<float>, copies bigint, codes array<bigint>"))
    placed = hashed.select("*", F.posexplode("codes").alias("place", "code")).withColumn("table_no", F.floor(F.col("place") / 2).cast("int")).drop("place")
    key = ["label", "dim", "table_no", "code"]
    placed = placed.withColumn("dim", F.size("vector"))
    # Buckets with a single vector have nothing to compare.
    sizes = hashed.select("label", F.size("vector").alias("dim"), F.posexplode("codes").alias("place", "code"))
    sizes = sizes.groupBy("label", "dim", F.floor(F.col("place") / 2).cast("int").alias("table_no"), "code").agg(F.count(F.lit(1)).alias("rows"))
    sizes = stage(sizes.where("rows > 1").withColumn("blocks", F.ceil(F.col("rows") / BLOCK).cast("int")))
    rows = sizes.agg(F.sum(F.col("rows") * F.col("blocks"))).first()[0] or 0
    tasks = max(1, -(-rows // ROWS_PER_TASK))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    shared = placed.join(sizes.drop("rows"), key).withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = shared.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    pairs = pairs.withColumn("side", ((F.col("block") == F.col("high")) & (F.col("low") != F.col("high"))).cast("int"))
    part = ["label", "dim", "table_no", "code", "low", "high"]
    dealt = pairs.withColumn("deal", F.pmod(F.xxhash64(*part), F.lit(tasks)))

    def compare(rows: pa.Table) -> pa.Table:
        keys = np.column_stack([rows[c].to_numpy() for c in part])
        order = np.lexsort(keys.T)
        keys = keys[order]
        cuts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
        ids, copies, sides = (rows[c].to_numpy()[order] for c in ("id", "copies", "side"))
        places = pa.array(order)
        vector, codes = (rows[c].combine_chunks().take(places) for c in ("vector", "codes"))
        out = []
        for a, b in zip(cuts, [*cuts[1:], len(order)]):
            x = _matrix(vector.slice(a, b - a))
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            own = codes.slice(a, b - a).flatten().to_numpy().reshape(b - a, -1, 2)
            links, group = compare_block(ids[a:b], x, copies[a:b], own, keys[a, 2], keys[a, 3], sides[a:b], least)
            some = (links > 0) | (group != ids[a:b])
            out.append(np.column_stack([ids[a:b], links, group])[some])
        found = np.concatenate(out) if out else np.zeros((0, 3), np.int64)
        return pa.table({"id": found[:, 0], "links": found[:, 1], "peer": found[:, 2]})

    columns = ["deal", *part, "id", "vector", "copies", "codes", "side"]
    found = stage(dealt.select(*columns).groupBy("deal").applyInArrow(compare, "id bigint, links bigint, peer bigint"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("peer").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    return links.join(groups, F.col("id") == F.col("node"), "left").select("id", "links", F.coalesce("component", "id").alias("component"))


def near_vectors(rows: DataFrame, least: float = MIN_COSINE) -> DataFrame:
    """Per row of (`vec_id`, `embedding`, `label`): n_links, component_id and kept."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0)
    rows = rows.select("vec_id", F.col("label").cast("int").alias("label"), F.col("embedding").cast("array<float>").alias("embedding"))
    marked = rows.withColumn("vector", F.when(usable, F.col("embedding")))
    same = marked.where("vector IS NOT NULL").groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    same = stage(same)
    linked = link_vectors(same, least)
    groups = same.join(linked, "id", "left").select(
        "label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    joined = marked.join(groups, ["label", "vector"], "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicates among all `embeddings` with the same label."""
    return near_vectors(table(spark, tables_dir, "embeddings"))
