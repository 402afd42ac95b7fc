"""Exact deduplication against an index of known texts held in minimal perfect hashes.

A text is known by its SHA-256 digest. All distinct digests of a history are split by their
leading bits into shards of bounded size, and each shard becomes one row: a minimal perfect hash that maps its n
digests to the slots 0..n-1 without gaps, and per slot the full digest and the locator of the row
that stays. A perfect hash gives some slot to any digest, so a lookup counts only if all 32 bytes
in the slot equal those asked for. Rows found this way take the winner of their slot; all others
are grouped among themselves.

Defined results: null texts count as empty; a row with a null id takes part, and only loses to
rows with an id; repeated ids stay as repeated rows; an empty table gives an empty result. Other
columns of the input are not read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import stage, table, text_or_empty
from .words import mix

DIGESTS_PER_SHARD = 250_000
ROWS_PER_LOOKUP = 200_000
_ROOM = 1.5
_LEVELS = 64


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each key (two 64-bit words of its digest) falls in the bit array of a level."""
    seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (2**64 - 1))
    return (mix(keys[:, 1] + seed * (keys[:, 2] | np.uint64(1))) % np.uint64(size)).astype(np.int64)


def build_perfect_hash(digests: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Bit arrays of a minimal perfect hash over distinct digests, and the slot of each digest.

    Keys that fall alone on a bit of a level are settled there; the others go on to the next,
    smaller level. A key's slot is the number of set bits before its own.
    """
    keys = digests.view(np.uint64).reshape(-1, 4)
    left, levels = np.arange(len(keys)), []
    while len(left):
        if len(levels) == _LEVELS:
            raise ValueError("the digests are not distinct")
        size = int(len(left) * _ROOM) + 1
        at = _positions(keys[left], len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(alone)
        left = left[~alone[at]]
    return levels, find_slots(levels, digests)


def find_slots(levels: list[np.ndarray], digests: np.ndarray) -> np.ndarray:
    """The slot that the perfect hash gives each digest; -1 if no level settles it."""
    keys = digests.view(np.uint64).reshape(-1, 4)
    slots, left, before = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for level, bits in enumerate(levels):
        at = _positions(keys[left], level, len(bits))
        hit = bits[at]
        slots[left[hit]] = before + np.cumsum(bits)[at[hit]] - 1
        left, before = left[~hit], before + int(bits.sum())
    return slots


def _digest_array(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 32).copy()


def text_digest(text_column: str = "text") -> Column:
    """The SHA-256 of a text in lower-case hexadecimal digits."""
    return F.sha2(text_or_empty(text_column).cast("binary"), 256)


def digests_of(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`id` and the 32-byte `digest` of every text."""
    return docs.select(F.col(id_column).cast("bigint").alias("id"), F.unhex(text_digest(text_column)).alias("digest"))


def _shard(shards: Column) -> Column:
    return F.pmod(F.conv(F.hex(F.substring("digest", 1, 6)), 16, 10).cast("bigint"), shards).cast("int").alias("shard")


def index_history(history: DataFrame) -> DataFrame:
    """The index of all distinct digests of `history` (`id`, `digest`), one row per shard.

    Returns shard, shards (their number), sizes and bits (the levels of the perfect hash), and the
    slots in order: digests, and winners, the largest id of each.
    """
    distinct = stage(history.groupBy("digest").agg(F.max("id").alias("winner")))
    shards = F.lit(distinct.count() // DIGESTS_PER_SHARD + 1)

    def build(part: pa.Table) -> pa.Table:
        digests = _digest_array(part["digest"])
        levels, slots = build_perfect_hash(digests)
        order = np.argsort(slots)
        return pa.table(
            {
                "shard": part["shard"][:1],
                "shards": part["shards"][:1],
                "sizes": pa.array([[len(x) for x in levels]], pa.list_(pa.int64())),
                "bits": pa.array([[np.packbits(x).tobytes() for x in levels]], pa.list_(pa.binary())),
                "digests": pa.array([digests[order].tobytes()], pa.binary()),
                "winners": pa.array([part["winner"].take(pa.array(order)).to_pylist()], pa.list_(pa.int64())),
            }
        )

    schema = "shard int, shards bigint, sizes array<bigint>, bits array<binary>, digests binary, winners array<bigint>"
    keyed = distinct.select("digest", "winner", _shard(shards), shards.cast("bigint").alias("shards"))
    return stage(keyed.groupBy("shard").applyInArrow(build, schema))


def look_up(rows: DataFrame, index: DataFrame) -> DataFrame:
    """`id`, `digest` of `rows`, whether the index knows the text, and if so its `winner`.

    A shard asked for by many rows, as happens when one text has very many copies, is looked up
    in several tasks, each with its own copy of the shard's index row.
    """
    first = index.select("shards").first()
    keyed = rows.select("id", "digest", _shard(F.lit(first.shards if first else 1)))
    # One row of two numbers per shard, so per DIGESTS_PER_SHARD digests.
    parts = keyed.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_LOOKUP).cast("int").alias("parts"))
    spread = keyed.join(F.broadcast(parts), "shard").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    copied = index.join(F.broadcast(parts), "shard").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def find(left: pa.Table, right: pa.Table) -> pa.Table:
        n = left.num_rows
        known, winner = np.zeros(n, bool), pa.nulls(n, pa.int64())
        if n and right.num_rows:
            row = {name: right[name][0].as_py() for name in ("sizes", "bits", "digests")}
            levels = [np.unpackbits(np.frombuffer(b, np.uint8), count=s).astype(bool) for b, s in zip(row["bits"], row["sizes"])]
            asked, held = _digest_array(left["digest"]), np.frombuffer(row["digests"], np.uint8).reshape(-1, 32)
            slots = find_slots(levels, asked)
            known = (slots >= 0) & (held[slots] == asked).all(axis=1)
            winner = right["winners"][0].values.take(pa.array(slots, mask=~known))
        return pa.table({"id": left["id"], "digest": left["digest"], "known": pa.array(known), "winner": winner})

    left = spread.select("shard", "part", "id", "digest").groupBy("shard", "part")
    right = copied.select("shard", "part", "sizes", "bits", "digests", "winners").groupBy("shard", "part")
    return left.cogroup(right).applyInArrow(find, "id bigint, digest binary, known boolean, winner bigint")


def resolve_copies(rows: DataFrame, index: DataFrame) -> DataFrame:
    """For every row of `id`, `digest`: the `winner` among equal texts and the number of `copies` in `rows`.

    Rows whose text is in the index take the winner from there. The rest are grouped by digest, and
    the largest id wins.
    """
    found = stage(look_up(rows, index))
    members, new = found.where("known"), found.where("NOT known").drop("winner")
    repeats = members.groupBy("digest").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    counted = members.join(repeats, "digest", "left").withColumn("copies", F.coalesce("copies", F.lit(1)))
    groups = new.groupBy("digest").agg(F.max("id").alias("winner"), F.count(F.lit(1)).alias("copies"))
    return counted.unionByName(new.join(groups, "digest")).drop("known")


def newest_half(rows: DataFrame) -> DataFrame:
    """The rows of `id` in the upper half of the range of ids."""
    middle = rows.agg(((F.min("id").cast("decimal(20)") + F.max("id")) / 2).alias("middle")).first().middle
    return rows.where(F.col("id") >= F.lit(middle))


def find_exact_copies(docs: DataFrame) -> DataFrame:
    """Per document of (`doc_id`, `text`): the row that stays for its text, and whether it is that row.

    The history is the newest half of the documents. Of equal texts the largest id stays, so no
    other document can take the place of a winner in the index.
    """
    rows = stage(digests_of(docs))
    resolved = resolve_copies(rows, index_history(newest_half(rows)))
    return resolved.select(
        F.col("id").alias("doc_id"),
        F.col("winner").alias("keep_id"),
        F.col("copies").alias("group_size"),
        F.col("id").eqNullSafe(F.col("winner")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies among all whole texts of `documents`."""
    return find_exact_copies(table(spark, tables_dir, "documents"))


# What exact_copies returns.
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
