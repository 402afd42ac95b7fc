"""A quality classifier made of rules over text statistics.

Shallow boosted trees are grown on labelled documents; every path from a root to a node is a rule,
the conjunction of its comparisons. A logistic model with an L1 penalty gives the rules weights,
most of them zero. What is left compiles into one Spark column expression, so scoring needs no
model code in the tasks and the model can be read.

Statistics describe whole texts: lengths, shares of kinds of characters, repetition. The model is
fitted on at most `MAX_LABELLED` labelled documents, chosen by a hash of their id; with fewer, on all.

Defined results: null and empty texts have all statistics 0 and get a score like any other; rows
without a label only get a score; without labelled rows of both kinds the score is the share of
label 1 (one half without any labels).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import table, whole_row
from .words import slices, split_words, text_bytes

MAX_LABELLED = 20_000
REJECT_BELOW = 0.3
HELD_OUT_FOLDS = 5
TREES = 40
DEPTH = 3
BINS = 64
MIN_ROWS = 10
LEARNING_RATE = 0.3
PENALTY = 0.001
STEPS = 1500

# Shares of a text's bytes, by kind.
BYTE_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "spaces": b" \t",
    "lines": b"\n",
    "stops": b".?",
    "shouts": b"!",
    "commas": b",;:",
    "marks": b"#$%&*@^~+=<>_/\\",
    "bars": b"|-",
    "brackets": b"()[]{}\"'",
}
STATISTICS = ["log_words", "word_bytes", "distinct_words", "top_repeat", "high_bytes", *BYTE_KINDS]


def text_statistics(column: pa.Array) -> np.ndarray:
    """STATISTICS of every row, one column each."""
    data, offsets = text_bytes(column)
    n, sizes = len(column), np.diff(offsets)
    words = split_words(column)
    counts = words.counts

    def per_row(values: np.ndarray) -> np.ndarray:
        sums = np.add.reduceat(np.append(values, np.zeros(1, values.dtype)), offsets[:-1], dtype=np.int64) if n else np.zeros(0)
        return np.where(sizes > 0, sums, 0)

    # Words sorted by row and hash: equal neighbours are repeats.
    rows = words.rows
    order = np.lexsort((words.hashes, rows))
    keys, of = words.hashes[order], rows[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (of[1:] != of[:-1])
    starts = np.flatnonzero(new)
    runs = np.diff(np.append(starts, len(keys)))
    most = np.zeros(n, np.int64)
    np.maximum.at(most, of[starts], runs)

    some_bytes, some_words = np.maximum(sizes, 1), np.maximum(counts, 1)
    out = [np.log1p(counts), sizes / some_words, np.bincount(of[starts], minlength=n) / some_words, most / some_words, per_row(data >> 7) / some_bytes]
    for kind in BYTE_KINDS.values():
        member = np.zeros(256, np.uint8)
        member[list(kind)] = 1
        out.append(per_row(member[data]) / some_bytes)
    return np.where(counts[:, None] > 0, np.column_stack(out), 0.0)


def with_statistics(docs: DataFrame) -> DataFrame:
    """`docs` with a struct column `statistics` of its texts."""
    kept = [c for c in docs.columns if c != "statistics"]
    kind = pa.struct([(s, pa.float64()) for s in STATISTICS])

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "_read"):
                values = text_statistics(batch.column("_read"))
                made = pa.StructArray.from_arrays([pa.array(v) for v in values.T], fields=list(kind))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), made], names=[*kept, "statistics"])

    statistics = T.StructType([T.StructField(s, T.DoubleType()) for s in STATISTICS])
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField("statistics", statistics)])
    return docs.select(*kept, F.col("text").alias("_read")).mapInArrow(measure, schema)


@dataclass(frozen=True)
class Condition:
    """The statistic `name` is above `limit`, or at most `limit`."""

    name: str
    above: bool
    limit: float

    def holds(self, values: np.ndarray) -> np.ndarray:
        value = values[:, STATISTICS.index(self.name)]
        return value > self.limit if self.above else value <= self.limit

    def column(self) -> Column:
        value = F.col("statistics")[self.name]
        return value > self.limit if self.above else value <= self.limit


Rule = tuple[Condition, ...]


def grow_tree(values: np.ndarray, bins: np.ndarray, edges: list[np.ndarray], gradient: np.ndarray, curvature: np.ndarray) -> list[tuple[Rule, float, np.ndarray]]:
    """The nodes of a regression tree below its root: rule, step of the node, rows in it."""
    nodes, open_nodes = [], [((), np.arange(len(values)))]
    for _ in range(DEPTH):
        below = []
        for rule, rows in open_nodes:
            best = (1e-9, None, None)
            g, h = gradient[rows], curvature[rows]
            whole = g.sum() ** 2 / (h.sum() + 1)
            for j, limits in enumerate(edges):
                if not len(limits):
                    continue
                at = bins[rows, j]
                gs, hs, ns = (np.cumsum(np.bincount(at, w, len(limits) + 1))[:-1] for w in (g, h, np.ones(len(rows))))
                gain = gs**2 / (hs + 1) + (g.sum() - gs) ** 2 / (h.sum() - hs + 1) - whole
                gain[(ns < MIN_ROWS) | (len(rows) - ns < MIN_ROWS)] = 0
                k = int(np.argmax(gain))
                if gain[k] > best[0]:
                    best = (gain[k], j, k)
            if best[1] is None:
                continue
            _, j, k = best
            for above in (False, True):
                side = rows[(bins[rows, j] > k) == above]
                node = (*rule, Condition(STATISTICS[j], above, float(edges[j][k])))
                nodes.append((node, LEARNING_RATE * gradient[side].sum() / (curvature[side].sum() + 1), side))
                below.append((node, side))
        open_nodes = below
    return nodes


def tree_rules(values: np.ndarray, labels: np.ndarray) -> list[Rule]:
    """Distinct rules from boosted trees, in the order they were found."""
    edges = [np.unique(np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1])) for v in values.T]
    bins = np.column_stack([np.searchsorted(e, v, "left") for e, v in zip(edges, values.T)])
    margin, rules = np.zeros(len(labels)), {}
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-margin))
        nodes = grow_tree(values, bins, edges, labels - chance, chance * (1 - chance))
        if not nodes:
            break
        step = np.zeros(len(labels))
        for rule, value, rows in nodes:  # deeper nodes come later and replace their parents' steps
            step[rows] = value
            rules.setdefault(rule)
        margin += step
    return list(rules)


def lasso_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Bias and weights that minimise the logistic loss plus PENALTY times the weights' sizes."""
    n, m = features.shape
    rate = 4 / (np.linalg.norm(features, 2) ** 2 / n + 1)
    weights, bias = np.zeros(m), float(np.log(labels.mean() / (1 - labels.mean())))
    ahead, ahead_bias, pace = weights, bias, 1.0
    for _ in range(STEPS):
        error = 1 / (1 + np.exp(-(features @ ahead + ahead_bias))) - labels
        moved = ahead - rate * (features.T @ error) / n
        new = np.sign(moved) * np.maximum(np.abs(moved) - rate * PENALTY, 0)
        new_bias = ahead_bias - rate * error.mean()
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, ahead_bias = new + (pace - 1) / faster * (new - weights), new_bias + (pace - 1) / faster * (new_bias - bias)
        weights, bias, pace = new, new_bias, faster
    return bias, weights


@dataclass(frozen=True)
class RuleModel:
    """Rules with their weights; the score is the logistic function of bias and weights that hold."""

    bias: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self, values: np.ndarray) -> np.ndarray:
        margin = np.full(len(values), self.bias)
        for rule, weight in self.rules:
            margin += weight * np.logical_and.reduce([c.holds(values) for c in rule])
        return 1 / (1 + np.exp(-margin))

    def column(self) -> Column:
        """The score as an expression over the `statistics` column."""
        margin = F.lit(self.bias)
        for rule, weight in self.rules:
            holds = rule[0].column()
            for condition in rule[1:]:
                holds = holds & condition.column()
            margin = margin + F.when(holds, F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-margin))


def fit_rules(values: np.ndarray, labels: np.ndarray) -> RuleModel:
    """A rule model of 0/1 labels."""
    if len(set(labels.tolist())) < 2:
        return RuleModel(8.0 * (2 * float(labels[0]) - 1) if len(labels) else 0.0, ())
    rules = tree_rules(values, labels)
    if not rules:
        return RuleModel(float(np.log(labels.mean() / (1 - labels.mean()))), ())
    features = np.column_stack([np.logical_and.reduce([c.holds(values) for c in rule]) for rule in rules]).astype(float)
    bias, weights = lasso_logistic(features, labels.astype(float))
    return RuleModel(float(bias), tuple((r, float(w)) for r, w in zip(rules, weights) if w))


def held_out() -> Column:
    """Whether a document is kept out of fitting, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_FOLDS == 0, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> RuleModel:
    """The model of `labels` (`doc_id`, `quality`) over the texts of `docs`, without held-out rows."""
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    # At most `most` rows of two numbers, so they fit any task.
    chosen = usable.select("doc_id", "quality").distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = with_statistics(texts).select("doc_id", "quality", "statistics.*").toPandas().sort_values(["doc_id", "quality", *STATISTICS])
    return fit_rules(rows[STATISTICS].to_numpy(float), rows["quality"].to_numpy(float))


def keep_quality(docs: DataFrame, model: RuleModel, least: float = REJECT_BELOW) -> DataFrame:
    """The rows of `docs` that the model scores at `least` or higher."""
    return with_statistics(docs.select(whole_row(docs), "text")).where(model.column() >= least).select("row.*")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all `documents` by a model of their labels."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = with_statistics(docs).select("doc_id", learn_quality(docs, table(spark, tables_dir, "labels")).column().alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= REJECT_BELOW).cast("int").alias("predicted"))
