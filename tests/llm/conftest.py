"""Small text tables with odd rows, and brute-force helpers."""

from __future__ import annotations

import random

import duckdb
import pytest


@pytest.fixture(scope="session")
def sql(small_dir):
    """Runs SQL over views of the small tables and returns a set of rows."""

    def run(query: str) -> list[tuple]:
        db = duckdb.connect()
        for name in ("documents", "pages", "embeddings", "labels"):
            db.execute(f"CREATE VIEW {name} AS SELECT * FROM '{small_dir}/{name}.parquet'")
        return sorted(db.execute(query).fetchall(), key=repr)

    return run


@pytest.fixture(scope="session")
def odd_documents():
    """Made-up documents: nulls, empty and very long texts, copies, near copies, repeated rows."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    base = [rng.choice(words) for _ in range(400)]
    near = base[:200] + ["changed"] + base[201:]
    passage = [rng.choice(words) for _ in range(30)]
    texts = [None, "", " \t\n", "one", "one", " ".join(base), "\n".join(near), " ".join(base)]
    texts += [" ".join([rng.choice(words) for _ in range(40)] + passage + [rng.choice(words)]) for _ in range(4)]
    texts += ["same " * 3000, " ".join(rng.choice(words) for _ in range(20000)), "Ünï çödé \U0001f600 <|endoftext|> x"]
    rows = [(i, text, f"s{i % 3}" if i % 7 else None) for i, text in enumerate(texts)]
    return [*rows, rows[5], (None, "no id here", "s1")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_documents):
    return spark.createDataFrame(odd_documents, "doc_id bigint, text string, source string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id bigint, text string, source string")
