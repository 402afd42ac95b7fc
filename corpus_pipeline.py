"""The corpus pipeline: from raw documents to encoded training texts.

Documents of low quality go first, then exact copies and near copies; what is left is mixed to the
target weights of its sources, and encoded. Each stage reads what the one before it kept, as written
to storage, and all but the last return the columns of `documents`. Other columns pass unchanged,
whatever their names, but for `ids`, which the last stage adds.

Defined results: null texts count as empty in every stage; of repeated rows one stays in the
deduplicating stages; an empty table passes through as an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songhouse.llm import bpe, exact_dedup, minhash, mixing, quality
from songhouse.llm.storage import keep_rows, stage, table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return quality.keep_quality(docs, quality.learn_quality(docs, table(spark, sf_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    found = exact_dedup.find_exact_copies(docs).where("kept")
    return keep_rows(docs, found.select("doc_id", F.col("text_sha256").alias("node")), exact_dedup.text_digest())


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return keep_rows(docs, minhash.near_duplicates(docs).where("kept").select("doc_id", "node"), minhash.text_node())


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, from never to three times."""
    return mixing.take_mix(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the `ids` of their texts; `text` is what the ids decode to."""
    return bpe.recode_texts(docs, bpe.tokenizer_source(), decoded_column="text")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_to_weights),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stages applied to `documents` in order, each result written and read again."""
    docs = table(spark, sf_dir, "documents")
    for _, step in STAGES:
        docs = stage(step(spark, docs, sf_dir))
    return docs
