"""Parallel row numbering gives the numbers of a window."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from songhouse.operators.ranks import number_rows


@pytest.mark.parametrize("groups", [["period"], ["region", "period"]])
def test_numbering_equals_window(spark, groups):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), rng.choice(["1", "7"]), float(rng.randint(0, 5)), f"k{i:05d}") for i in range(2000)]
    df = spark.createDataFrame(rows, "region string, period string, rsi double, nbr string")
    order = [F.col("rsi").desc(), F.col("nbr").asc()]
    # Without coalescing, the groups are spread over several partitions.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = number_rows(df, groups, order, "r").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    wanted = df.withColumn("r", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).collect()
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, wanted), key=str)


def test_numbering_of_no_rows(spark):
    assert number_rows(spark.createDataFrame([], "g string, k string"), "g", [F.col("k")], "r").count() == 0
