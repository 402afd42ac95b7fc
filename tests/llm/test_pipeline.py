"""The chain of all pipeline stages on odd rows, clashing columns and empty tables."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

CLASHES = ["row", "id", "node", "own", "value", "statistics", "times", "_id", "_read", "_turn"]


@pytest.fixture(scope="module")
def tables(spark, odd_documents, tmp_path_factory):
    """Made-up tables: the odd documents, a hundred plain ones, and labels for some."""
    folder = tmp_path_factory.mktemp("corpus")
    rng = np.random.default_rng(4)
    plain = [(100 + i, " ".join(f"w{x}" for x in rng.integers(0, 5000, 80)), f"s{i % 3}") for i in range(100)]
    columns = ", ".join(f"{name} string" for name in CLASHES)
    rows = [(i, text, "en", source, len(text or ""), *[f"{name} {i}" for name in CLASHES]) for i, text, source in [*odd_documents, *plain]]
    docs = spark.createDataFrame(rows, f"doc_id bigint, text string, lang string, source string, n_chars bigint, {columns}")
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.limit(0).write.parquet(f"{folder}/none/documents.parquet")
    labels = spark.createDataFrame([(i, int(i >= 100)) for i in [*range(15), *range(100, 160)]], "doc_id bigint, quality int")
    labels.write.parquet(f"{folder}/labels.parquet")
    labels.limit(0).write.parquet(f"{folder}/none/labels.parquet")
    return str(folder)


def test_stages_keep_columns_and_plain_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    names = docs.columns
    for name, step in corpus_pipeline.STAGES:
        before = docs
        docs = corpus_pipeline.stage(step(spark, docs, tables))
        assert docs.columns == ([c for c in names if c != "text"] + ["ids", "text"] if name == "encoding" else names)
        rows = docs.collect()
        assert all(r[c] == f"{c} {r.doc_id}" for r in rows for c in CLASHES)
        if name == "exact dedup":
            assert max(Counter(r.text or "" for r in rows).values()) == 1
        if name in ("quality classifier", "exact dedup", "near dedup"):
            assert {r.doc_id for r in rows} >= set(range(100, 200))
            assert docs.count() <= before.count()
        if name == "encoding":
            assert [r.text for r in before.orderBy("doc_id", "text").collect()] == [r.text for r in docs.orderBy("doc_id", "text").collect()]


def test_no_documents_pass_through(spark, tables):
    assert corpus_pipeline.run(spark, f"{tables}/none").count() == 0
