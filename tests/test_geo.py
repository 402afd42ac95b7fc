"""Machines that share coordinates get the same nearest venue, each with a row of its own."""

from songhouse.operators.geo import reverse_geocode_machines


def test_shared_coordinates(spark):
    spots = [(i, 0.0 if i % 2 else -0.0, 10.0) for i in range(50)] + [(50, 5.0, 5.0), (51, None, 1.0), (52, 0.0, 10.03), (52, 0.0, 10.03)]
    machines = spark.createDataFrame(spots, "mid bigint, lat double, lon double")
    venues = spark.createDataFrame([("near", "street", 0.0, 10.01), ("far", None, 0.0, 10.04)], "ground_nm string, addr string, lat double, lon double")
    got = sorted((r.mid, r.ground_nm) for r in reverse_geocode_machines(machines, venues).collect())
    assert got == [(i, "near") for i in range(50)] + [(50, None), (52, "far"), (52, "far")]
