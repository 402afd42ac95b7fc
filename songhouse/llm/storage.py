"""Staging and spreading helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranks import ensure_checkpoint_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` of a folder that any file system known to Spark may hold."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stage_root(df: DataFrame) -> str:
    """The session's shared checkpoint folder."""
    ensure_checkpoint_dir(df)
    return df.sparkSession.sparkContext.getCheckpointDir().rstrip("/")


def stage(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """`df` computed once and kept as Parquet under the session's shared checkpoint folder.

    Later reads do not recompute it and survive the loss of any executor.
    """
    path = f"{stage_root(df)}/stage-{uuid.uuid4().hex}"
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def whole_row(df: DataFrame) -> Column:
    """All columns of `df` as one, `row`, so that names of other columns beside it cannot clash with them."""
    return F.struct(*[df[f"`{name}`"] for name in df.columns]).alias("row")


def unused(name: str, columns: list[str]) -> str:
    """`name`, made longer until no column has it."""
    taken = {column.lower() for column in columns}
    while name.lower() in taken:
        name += "_"
    return name


def keep_rows(docs: DataFrame, kept: DataFrame, node: Column) -> DataFrame:
    """The rows of `docs` that `kept` names by `doc_id` and `node`, each named row once.

    `node` is the column expression that gives a document's node. Rows of `docs` that agree in both
    are copies of each other, of which one stays.
    """
    named = kept.groupBy("doc_id", "node").agg(F.count(F.lit(1)).alias("rows"))
    named = stage(named.select(F.col("doc_id").alias("kept_id"), F.col("node").alias("kept_node"), "rows"))
    marked = docs.select(whole_row(docs), F.col("doc_id").alias("id"), node.alias("node"))
    same = (F.col("node") == F.col("kept_node")) & F.col("id").eqNullSafe(F.col("kept_id"))
    single = marked.join(named.where("rows = 1"), same, "left_semi")
    repeated = marked.join(named.where("rows > 1"), same, "left_semi").dropDuplicates(["id", "node"])
    return single.unionByName(repeated).select("row.*")
