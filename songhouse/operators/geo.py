"""Nearest place within a distance, by grid equi-joins at growing radii.

Places are put in latitude/longitude cells whose side is the search radius. Each point asks
only for the cells that can hold a place within the radius — the neighbouring latitude rows
and, per row, the longitude span that the radius covers at that latitude (wider towards the
poles, the whole circle when a pole is in reach) — so the join is an equi-join on the cell
key with no cross product. Candidates are filtered by the exact great-circle distance and the
nearest one is kept with a map-side-combined `min` over (distance, tie-break) structs.

The search runs at radii of 1/16, 1/4 and all of the limit. A point whose nearest place lies
within the current radius is final, since every place that close was a candidate; only the
other points go on to the next, coarser level. In dense areas points thus resolve on small
cells with few candidates each, instead of meeting every place of one large cell.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import join_spread
from .ranks import ensure_checkpoint_dir

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lon1, lat2, lon2):
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _has_position():
    """Latitude and longitude present and numbers (not NaN)."""
    lat, lon = F.col("lat"), F.col("lon")
    return lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)


# Search radii as fractions of the distance limit, finest first.
RADIUS_STEPS = (1 / 16, 1 / 4, 1.0)


def nearest_places(
    points: DataFrame,
    places: DataFrame,
    max_km: float,
    point_id: str = "id",
    place_cols: tuple[str, ...] = ("place_id",),
    steps: tuple[float, ...] = RADIUS_STEPS,
) -> DataFrame:
    """For every point (`point_id`, `lat`, `lon`), the nearest place within `max_km`.

    Returns one row per point with `place_cols` of the nearest place and `distance_km`, all null
    when no place is in range. Ties go to the smaller `place_cols` values, nulls last.
    """
    pending = points.where(_has_position()).select(point_id, "lat", "lon")
    ensure_checkpoint_dir(points)
    found = []
    for step in steps:
        # Each level's result feeds the next level and the final union: checkpoint it once.
        level = _nearest_within(pending, places, max_km * step, point_id, place_cols).checkpoint(eager=True)
        found.append(level)
        if step < steps[-1]:
            pending = pending.join(level.select(point_id), point_id, "left_anti")
    best = found[0]
    for level in found[1:]:
        best = best.unionByName(level)
    return points.select(point_id).join(best, point_id, "left")


def _nearest_within(
    points: DataFrame,
    places: DataFrame,
    max_km: float,
    point_id: str,
    place_cols: tuple[str, ...],
) -> DataFrame:
    """Points with a place within `max_km`, with the nearest one (points without are left out)."""
    cell = math.degrees(max_km / EARTH_RADIUS_KM)
    n_lon = max(1, math.ceil(360.0 / cell))
    # Longitude cells divide the circle exactly, so cell numbers wrap cleanly at longitude 180.
    lon_size = 360.0 / n_lon
    reach = math.sin(max_km / EARTH_RADIUS_KM)

    def lon_cell(lon):
        return F.pmod(F.floor((lon + 180.0) / lon_size), F.lit(n_lon)).cast("bigint")

    pl = places.where(_has_position()).select(
        *place_cols,
        F.col("lat").alias("p_lat"),
        F.col("lon").alias("p_lon"),
        F.floor(F.col("lat") / cell).cast("bigint").alias("cell_lat"),
        lon_cell(F.col("lon")).alias("cell_lon"),
    )
    pts = points.where(_has_position()).select(point_id, "lat", "lon")
    # Half-width in degrees of longitude reachable from the point's latitude band.
    band_cos = F.cos(F.radians(F.least(F.lit(90.0), F.abs(F.col("lat")) + F.lit(cell))))
    half = F.when(band_cos <= F.lit(reach), F.lit(180.0)).otherwise(F.degrees(F.asin(F.lit(reach) / band_cos)))
    lo = F.floor((F.col("lon") + 180.0 - half) / lon_size).cast("bigint")
    hi = F.floor((F.col("lon") + 180.0 + half) / lon_size).cast("bigint")
    lon_cells = F.when(half >= 180.0, F.sequence(F.lit(0).cast("bigint"), F.lit(n_lon - 1).cast("bigint"))).otherwise(
        F.array_distinct(F.transform(F.sequence(lo, hi), lambda c: F.pmod(c, F.lit(n_lon)).cast("bigint")))
    )
    lat_row = F.floor(F.col("lat") / cell).cast("bigint")
    asks = (
        pts.select(point_id, "lat", "lon", F.explode(F.sequence(lat_row - 1, lat_row + 1)).alias("cell_lat"), lon_cells.alias("lon_cells"))
        .select(point_id, "lat", "lon", "cell_lat", F.explode("lon_cells").alias("cell_lon"))
    )
    cand = asks.join(pl, ["cell_lat", "cell_lon"], "inner").withColumn(
        "distance_km", haversine_km(F.col("lat"), F.col("lon"), F.col("p_lat"), F.col("p_lon"))
    )
    cand = cand.where(F.col("distance_km") <= max_km)
    order_key = [F.col("distance_km")]
    for c in place_cols:
        order_key += [F.col(c).isNull(), F.col(c)]
    best = cand.groupBy(point_id).agg(F.min(F.struct(*order_key, *[F.col(c).alias(f"v_{c}") for c in place_cols])).alias("b"))
    return best.select(point_id, *[F.col(f"b.v_{c}").alias(c) for c in place_cols], F.col("b.distance_km").alias("distance_km"))


def reverse_geocode_machines(locations: DataFrame, stores: DataFrame, max_km: float = 5.0) -> DataFrame:
    """Each placed machine with the venue name, address and distance of the nearest venue
    within `max_km`; the three are null when none is in range.

    Machines often share coordinates, such as a default position, so each spot is searched once.
    """
    placed = locations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    spots = placed.select("lat", "lon").distinct().withColumn("spot", F.struct("lat", "lon"))
    found = nearest_places(spots, stores.select("ground_nm", "addr", "lat", "lon"), max_km, "spot", ("ground_nm", "addr"))
    machines = placed.select("mid", F.struct("lat", "lon").alias("spot"))
    return join_spread(machines, found, "spot", "left").select("mid", "ground_nm", "addr", "distance_km")
