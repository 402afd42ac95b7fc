"""Byte-level BPE encoding and decoding with a segment tree over the ranks of adjacent pairs.

A word's symbols start as its bytes. The leaves of a tree hold the merge rank of each pair of
neighbours and every node the least below it, so the root is the leftmost pair of lowest rank. A
merge changes three leaves and their paths to the root, so a word of n bytes takes O(n log n) time
however long it is. The trees of many short words are held in one array and take their steps
together. Words that were encoded before are taken from a bounded table.

Encoded texts are binaries of little-endian unsigned 32-bit ids. The tokenizer is a file in the
JSON format of the tokenizers library; its special strings are recognised in texts, and no others
are added.

Defined results: a null or empty text has no ids and decodes to the empty text; ids that are null
decode to it too. A column that has the name of the result is replaced; all others are kept.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import table, unused
from .words import slices, text_bytes

TOKENIZER_FILE = "byte_bpe_50k.json"
# The table of encoded words is emptied at about this much memory, counting so much per entry beside its bytes.
KEPT_BYTES = 100_000_000
ENTRY_BYTES = 200
KEPT_WORD_BYTES = 64
# So many leaves of the trees of short words are worked on at a time.
FOREST_LEAVES = 1 << 17
_NO_MERGE = 1 << 62
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files, as letter -> byte.

    Printable bytes stand for themselves, the others in order for the letters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """For each code point whether it is a letter, a number, white space or something else."""
    kinds = np.full(0x110000, _OTHER, np.uint8)
    characters = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, characters):
            kinds[run.start() : run.end()] = kind
    return kinds


def byte_kinds(data: np.ndarray) -> np.ndarray:
    """For each byte of UTF-8 text the kind of the character that it belongs to."""
    table = character_kinds()
    kinds = table[data]
    for width, low, high in ((2, 0xC0, 0xE0), (3, 0xE0, 0xF0), (4, 0xF0, 0xF8)):
        first = np.flatnonzero((data >= low) & (data < high))
        code = data[first].astype(np.int64) & (0x7F >> width)
        for i in range(1, width):
            code = code << 6 | data[first + i] & 0x3F
        for i in range(width):
            kinds[first + i] = table[code]
    return kinds


def word_starts(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Marks the bytes where words start in UTF-8 texts that lie one after the other; `edges` marks where texts start.

    A word is a run of letters, of numbers, of white space or of other characters. A space before one of
    the other runs belongs to it, and any other white space there is a word of its own. An apostrophe
    that starts a word takes the s, t, re, ve, m, ll or d after it, and no more.
    """
    n = len(data)
    kinds, starts = byte_kinds(data), edges.copy()
    starts[1:n] |= kinds[1:] != kinds[:-1]
    after_space = np.flatnonzero((kinds[1:] != _SPACE) & (kinds[:-1] == _SPACE) & ~edges[1:n]) + 1
    space = after_space - 1
    for _ in range(2):
        space = space - ((data[space] & 0xC0) == 0x80)
    starts[space] = True
    starts[after_space[data[space] == ord(" ")]] = False

    quotes = np.flatnonzero((data == ord("'")) & starts[:n])
    following = np.concatenate([data, np.zeros(2, np.uint8)])
    edges = np.concatenate([edges, [True]])
    one, two = following[quotes + 1], following[quotes + 2]
    inside = ~edges[quotes + 1]
    short = inside & np.isin(one, list(b"stmd"))
    long = inside & ~edges[quotes + 2] & (((two == ord("e")) & np.isin(one, list(b"rv"))) | ((one == ord("l")) & (two == ord("l"))))
    starts[quotes[short | long] + 1] = False
    starts[quotes[short] + 2] = True
    starts[quotes[long] + 3] = True
    return starts


class PairTree:
    """The least value over n leaves, with point updates."""

    def __init__(self, leaves: list[int]):
        self.size = 1 << max(0, (len(leaves) - 1).bit_length())
        self.nodes = [_NO_MERGE] * self.size + leaves + [_NO_MERGE] * (self.size - len(leaves))
        for i in range(self.size - 1, 0, -1):
            self.nodes[i] = min(self.nodes[2 * i], self.nodes[2 * i + 1])

    @property
    def root(self) -> int:
        return self.nodes[1]

    def update(self, leaf: int, value: int) -> None:
        nodes, i = self.nodes, self.size + leaf
        nodes[i] = value
        while i > 1:
            beside = nodes[i ^ 1]
            i >>= 1
            value = value if value < beside else beside
            if nodes[i] == value:
                return
            nodes[i] = value


class PairForest:
    """The least value over the leaves of each of many trees of one size, with point updates."""

    def __init__(self, leaves: np.ndarray):
        trees, self.size = leaves.shape
        nodes = np.full((trees, 2 * self.size), _NO_MERGE)
        nodes[:, self.size :] = leaves
        level = self.size
        while level > 1:
            np.minimum(nodes[:, level : 2 * level : 2], nodes[:, level + 1 : 2 * level : 2], out=nodes[:, level // 2 : level])
            level //= 2
        self.roots, self.nodes = nodes[:, 1], nodes.reshape(-1)

    def update(self, trees: np.ndarray, leaves: np.ndarray, values: np.ndarray) -> None:
        """Sets one leaf in each of `trees`, which may repeat with other leaves."""
        nodes, base, at = self.nodes, trees * (2 * self.size), leaves + self.size
        nodes[base + at] = values
        for _ in range(self.size.bit_length() - 1):
            beside = base + at
            at = at >> 1
            nodes[base + at] = np.minimum(nodes[beside], nodes[beside ^ 1])


def binaries(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The runs of `data` between neighbouring `bounds`."""
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])


class Tokenizer(dict):
    """Encodes and decodes texts; as a dict, the encoded words seen so far."""

    def __init__(self, source: str):
        super().__init__()
        spec = json.loads(source)
        vocabulary, letters = spec["model"]["vocab"], byte_letters()
        pairs = [p.split(" ") if isinstance(p, str) else p for p in spec["model"]["merges"]]
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in reversed(list(enumerate(pairs)))}
        self.of_byte = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.of_byte[byte] = vocabulary[letter]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        bytes_of = [b""] * (max([*vocabulary.values(), *special.values()]) + 1)
        for token, i in vocabulary.items():
            bytes_of[i] = bytes(letters[c] for c in token) if token not in special else token.encode()
        for token, i in special.items():
            bytes_of[i] = token.encode()
        self.bytes_of = pa.array(bytes_of, pa.large_binary())
        # The pairs that merge, as ascending numbers, with their ranks; and the merged symbol of each rank.
        self.base = len(bytes_of) + 1
        found = sorted((self.pair(a, b), rank) for (a, b), (rank, _) in self.merges.items())
        self.pairs, self.ranks = np.array([*found, (_NO_MERGE, 0)], np.int64).T.copy()
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.special = {token.encode(): np.array([i], "<u4").tobytes() for token, i in special.items()}
        self.special_places = regex.compile(b"|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if special else None
        self.forget()

    def forget(self) -> None:
        """Empties the table of encoded words, but for the special strings."""
        self.clear()
        self.update(self.special)
        self.held = 0

    def pair(self, left, right):
        """The number of a pair of symbols, or of each pair in two arrays; -1 stands for no symbol."""
        return (left + 1) * self.base + right + 1

    def merge(self, symbols: list[int]) -> list[int]:
        """The ids of a word, given the ids of its bytes."""
        n, merges = len(symbols), self.merges
        if n < 2:
            return symbols

        def value(left: int, right: int) -> int:
            # Rank first, then place: of equal ranks the leftmost is least.
            found = merges.get((symbols[left], symbols[right]))
            return found[0] * n + left if found else _NO_MERGE

        following, before = list(range(1, n + 1)), list(range(-1, n - 1))
        tree = PairTree([value(i, i + 1) for i in range(n - 1)])
        while tree.root != _NO_MERGE:
            left = tree.root % n
            right = following[left]
            symbols[left] = merges[symbols[left], symbols[right]][1]
            symbols[right] = -1
            after = following[left] = following[right]
            if right < n - 1:
                tree.update(right, _NO_MERGE)
            if after < n:
                before[after] = left
                tree.update(left, value(left, after))
            else:
                tree.update(left, _NO_MERGE)
            if before[left] >= 0:
                tree.update(before[left], value(before[left], left))
        return [s for s in symbols if s >= 0]

    def merge_together(self, words: list[bytes], size: int) -> list[bytes]:
        """The encoded ids of words that are all shorter than `size`, a power of two."""
        lengths, last = np.fromiter(map(len, words), np.int64, len(words)), size - 1
        symbols = np.full((len(words), size), -1)
        symbols[np.arange(size) < lengths[:, None]] = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]

        def values(left: np.ndarray, right: np.ndarray, places: np.ndarray) -> np.ndarray:
            pairs = self.pair(left, right)
            at = np.searchsorted(self.pairs, pairs)
            return np.where(self.pairs[at] == pairs, self.ranks[at] * size + places, _NO_MERGE)

        # The last place of each word is empty; it stands before the first symbol and after the last.
        leaves = np.full(symbols.shape, _NO_MERGE)
        leaves[:, :-1] = values(symbols[:, :-1], symbols[:, 1:], np.arange(last))
        forest, symbols = PairForest(leaves), symbols.reshape(-1)
        following = np.tile(np.minimum(np.arange(1, size + 1), last), len(words))
        before = np.tile(np.arange(-1, last) % size, len(words))
        trees = np.flatnonzero(forest.roots != _NO_MERGE)
        while len(trees):
            rank, left = np.divmod(forest.roots[trees], size)
            start = trees * size
            right, previous = following[start + left], before[start + left]
            after = following[start + right]
            symbol = symbols[start + left] = self.merged[rank]
            symbols[start + right] = -1
            following[start + left], before[start + after] = after, left
            changed = values(
                np.concatenate([symbol, symbols[start + previous]]),
                np.concatenate([symbols[start + after], symbol]),
                np.concatenate([left, previous]),
            )
            forest.update(np.tile(trees, 3), np.concatenate([left, previous, right]), np.append(changed, np.full(len(trees), _NO_MERGE)))
            trees = trees[forest.roots[trees] != _NO_MERGE]
        kept = symbols >= 0
        ends = (4 * np.cumsum(kept.reshape(-1, size).sum(axis=1))).tolist()
        ids = symbols[kept].astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def learn(self, words: list[bytes]) -> None:
        """Adds the short ones of `words`, which are distinct, to the table."""
        if self.held >= KEPT_BYTES:
            self.forget()
        by_size = defaultdict(list)
        for word in words:
            if len(word) <= KEPT_WORD_BYTES and word not in self:
                by_size[1 << len(word).bit_length()].append(word)
        for size, alike in by_size.items():
            step = FOREST_LEAVES // size
            for part in (alike[i : i + step] for i in range(0, len(alike), step)):
                ids = self.merge_together(part, size)
                self.update(zip(part, ids))
                self.held += sum(map(len, part)) + sum(map(len, ids)) + ENTRY_BYTES * len(part)

    def __missing__(self, word: bytes) -> bytes:
        return np.array(self.merge(self.of_byte[np.frombuffer(word, np.uint8)].tolist()), "<u4").tobytes()

    def split(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The places where words and special strings start in texts that lie one after the other."""
        edges = np.zeros(len(data) + 1, bool)
        edges[bounds] = True
        special = []
        if self.special_places:
            whole = data.tobytes()
            for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
                special += [found.span() for found in self.special_places.finditer(whole, start, end)]
        for span in special:
            edges[list(span)] = True
        starts = word_starts(data, edges)
        for start, end in special:
            starts[start + 1 : end] = False
        return np.flatnonzero(starts[:-1])

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        data, bounds = text_bytes(texts)
        starts = self.split(data, bounds)
        words = binaries(data, np.append(starts, len(data))).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        self.learn(distinct)
        ids, ends = text_bytes(pa.array(map(self.__getitem__, distinct), pa.large_binary()).take(words.indices))
        return binaries(ids, ends[np.searchsorted(starts, bounds)]).cast(pa.binary())

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each row of ids; bytes that are no UTF-8 become replacement characters."""
        data, bounds = text_bytes(ids)
        tokens, ends = text_bytes(self.bytes_of.take(pa.array(data.view("<u4"))))
        found = binaries(tokens, ends[bounds // 4])
        try:
            return found.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([text.decode("utf-8", "replace") for text in found.to_pylist()], pa.string())


@lru_cache(maxsize=2)
def load_tokenizer(source: str) -> Tokenizer:
    return Tokenizer(source)


def tokenizer_source(path: str | None = None) -> str:
    """The text of a tokenizer file; by default the one in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)).read_text(encoding="utf-8")


def _with_columns(df: DataFrame, read: str, made: dict[str, T.DataType], function: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """`df` with the columns `made`, which `function` returns for a run of values of column `read`."""
    kept = [c for c in df.columns if c not in made]
    value = unused("value", kept)

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, value):
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *function(batch.column(value))], names=[*kept, *made])

    schema = T.StructType([*(df.schema[c] for c in kept), *(T.StructField(name, kind) for name, kind in made.items())])
    return df.select(*kept, F.col(read).alias(value)).mapInArrow(convert, schema)


def encode_texts(docs: DataFrame, source: str, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """`docs` with the encoded text in `ids_column`; `source` is the text of a tokenizer file."""
    return _with_columns(docs, text_column, {ids_column: T.BinaryType()}, lambda texts: [load_tokenizer(source).encode(texts)])


def decode_texts(docs: DataFrame, source: str, ids_column: str = "ids", text_column: str = "decoded") -> DataFrame:
    """`docs` with the text of `ids_column` in `text_column`."""
    return _with_columns(docs, ids_column, {text_column: T.StringType()}, lambda ids: [load_tokenizer(source).decode(ids)])


def recode_texts(docs: DataFrame, source: str, text_column: str = "text", ids_column: str = "ids", decoded_column: str = "decoded") -> DataFrame:
    """`docs` with the encoded text in `ids_column`, and in `decoded_column` what those ids decode to."""

    def recode(texts: pa.Array) -> list[pa.Array]:
        ids = load_tokenizer(source).encode(texts)
        return [ids, load_tokenizer(source).decode(ids)]

    return _with_columns(docs, text_column, {ids_column: T.BinaryType(), decoded_column: T.StringType()}, recode)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All `documents` encoded and decoded again, as token counts and digests."""
    source = tokenizer_source()
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return recode_texts(docs, source, decoded_column="text").select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
