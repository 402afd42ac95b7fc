"""Connected components of links between rows, by alternating star steps.

Each round links every node's larger neighbours, then its smaller ones, to the smallest node it
knows. Paths become stars whose centre is the smallest node of the component, in a number of
rounds that grows with the logarithm of the longest path. Only links are shuffled, and no node's
neighbours are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stage


def _to_least(links: DataFrame) -> DataFrame:
    """For links (`a`, `b`): every b, and a itself, linked to the least node among a and its b."""
    least = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Per node of the links (`a`, `b`) the smallest node of its component: `node`, `component`.

    Nodes may be of any type that can be ordered. Nodes without a link to another are left out.
    """
    links = stage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        small = _to_least(large)
        linked = small.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(small.select("a", F.col("low").alias("b")))
        links = stage(linked.where("a != b").distinct())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
