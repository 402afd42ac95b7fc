"""The upsert table keeps the latest row per key across batches, snapshots and re-runs."""

from pyspark.sql import functions as F

from songhouse.streaming.upsert import latest_snapshot, read_latest, write_versions

SCHEMA = "k string, v bigint"


def test_latest_per_key_with_snapshots(spark, scratch):
    path = f"{scratch}/upsert_table"
    expected = {}
    for batch_id in range(7):
        rows = [(f"k{(batch_id + i) % 5}", batch_id * 10 + i) for i in range(3)] + [(None, batch_id)]
        for k, v in rows:
            expected[k] = v
        df = spark.createDataFrame(rows, SCHEMA)
        write_versions(df, batch_id, path, ["k"], SCHEMA, compact_every=3)
        if batch_id == 4:
            write_versions(df, batch_id, path, ["k"], SCHEMA, compact_every=3)
    assert latest_snapshot(spark, path) == 6
    got = {r.k: r.v for r in read_latest(spark, path, ["k"], SCHEMA).collect()}
    assert got == expected


def test_partitioned_table_reads_one_day(spark, scratch):
    path = f"{scratch}/upsert_by_day"
    schema = "day string, k string, v bigint"
    for batch_id in range(4):
        rows = [(f"d{batch_id % 2}", f"k{i}", batch_id) for i in range(3)]
        write_versions(spark.createDataFrame(rows, schema), batch_id, path, ["day", "k"], schema, 2, partition_by="day")
    got = {(r.day, r.k): r.v for r in read_latest(spark, path, ["day", "k"], schema, where=F.col("day") == "d1").collect()}
    assert got == {("d1", "k0"): 3, ("d1", "k1"): 3, ("d1", "k2"): 3}
    everything = read_latest(spark, path, ["day", "k"], schema).collect()
    assert {(r.day, r.k): r.v for r in everything}[("d0", "k0")] == 2


def test_rows_of_one_batch_are_read_without_a_shuffle(spark, scratch):
    path = f"{scratch}/upsert_one_batch"
    schema = "day string, k string, v bigint"

    def read(day=None):
        where = None if day is None else F.col("day") == day
        df = read_latest(spark, path, ["day", "k"], schema, where=where, with_batch=True)
        return "Exchange" in df._jdf.queryExecution().executedPlan().toString(), {tuple(r) for r in df.collect()}

    def store(rows, batch_id):
        write_versions(spark.createDataFrame(rows, schema), batch_id, path, ["day", "k"], schema, 2, partition_by="day")

    store([("d0", "a", 1), ("d0", None, 2)], 0)
    assert read() == (False, {("d0", "a", 1, 0), ("d0", None, 2, 0)})
    store([("d0", None, 3), ("d1", "a", None)], 1)
    assert read() == (True, {("d0", "a", 1, 0), ("d0", None, 3, 1), ("d1", "a", None, 1)})
    assert read("d1") == (False, {("d1", "a", None, 1)})
    store([("d1", "b", 4)], 2)  # every second batch is followed by a snapshot
    assert read() == (False, {("d0", "a", 1, 2), ("d0", None, 3, 2), ("d1", "a", None, 2), ("d1", "b", 4, 2)})
    assert read("d2") == (False, set())
