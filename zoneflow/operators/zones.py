"""Landmark zones: distance to a landmark, radius filters and the landmark distance join.

The distance join is an equi-join on grid cells followed by the exact haversine test.
Each landmark expands to the cells its circle's bounding box touches; each observation
falls in one cell.  The expanded landmark table is broadcast only when its row count is
under a limit; beyond it the join shuffles on the cell key, so any number of landmarks
works.  An observation matches every landmark within the radius (not only the nearest).
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.geo import haversine_m
from zoneflow.schemas import DEFAULT_RADIUS_M, EARTH_RADIUS_M

# Largest expanded landmark-cell table that is broadcast to every task.
BROADCAST_MAX_CELLS = 2_000_000
_NOWHERE = -(1 << 60)  # a cell beyond every latitude


def _check_radius(radius_m: float) -> float:
    r = float(radius_m)
    if not (r >= 0 and math.isfinite(r)):
        raise ValueError(f"radius must be a finite number of metres, at least 0, not {radius_m!r}")
    return r


def grid_for(radius_m: float) -> tuple[float, int]:
    """Cell size in degrees and the number of cells around a parallel."""
    dlat = math.degrees(radius_m / EARTH_RADIUS_M)
    target = max(2 * dlat, 1e-4)
    ncols = max(1, int(360.0 // target))
    return 360.0 / ncols, ncols


def _cell_ranges(landmarks: DataFrame, radius_m: float) -> DataFrame:
    """landmark_id, location, lm_lat, lm_lon and the cell ranges (y0, y1, x0, x1) of each circle.

    The box is conservative: |dlat| <= r/R always, and |dlon| <= 2 asin(sin(r/2R) / cos(lat_max))
    over the box's latitudes; both are widened slightly against rounding.  ``full`` marks a
    box that covers every longitude.
    """
    r = _check_radius(radius_m)
    cell, ncols = grid_for(r)
    dlat = math.degrees(r / EARTH_RADIUS_M) * (1 + 1e-9) + 1e-9
    half = math.sin(r / (2 * EARTH_RADIUS_M))
    lat, lon = F.col("lm_lat"), F.col("lm_lon")
    lat_hi = F.abs(lat) + F.lit(dlat)
    arg = F.lit(half) / F.cos(F.radians(F.least(lat_hi, F.lit(90.0))))
    dlon = (F.when((lat_hi >= 90) | (arg >= 1), F.lit(180.0))
            .otherwise(F.degrees(2 * F.asin(arg)) * (1 + 1e-9) + 1e-9))
    base = landmarks.select(
        "landmark_id", "location",
        F.col("latitude").alias("lm_lat"), F.col("longitude").alias("lm_lon"))
    x0 = F.floor((lon - dlon) / cell)
    x1 = F.floor((lon + dlon) / cell)
    return base.select(
        "*",
        F.floor((lat - F.lit(dlat)) / cell).alias("y0"), F.floor((lat + F.lit(dlat)) / cell).alias("y1"),
        x0.alias("x0"), x1.alias("x1"), (x1 - x0 + 1 >= ncols).alias("full"))


def landmark_cell_count(landmarks: DataFrame, radius_m: float) -> int:
    """Rows :func:`landmark_cells` has, from one aggregate over the landmark rows."""
    _, ncols = grid_for(_check_radius(radius_m))
    ranges = _cell_ranges(landmarks, radius_m)
    per = (F.col("y1") - F.col("y0") + 1) * F.when(F.col("full"), F.lit(ncols)).otherwise(F.col("x1") - F.col("x0") + 1)
    row = ranges.agg(F.coalesce(F.sum(per), F.lit(0)).alias("n")).collect()[0]
    return int(row["n"])


def landmark_cells(landmarks: DataFrame, radius_m: float) -> DataFrame:
    """landmark_id, location, lm_lat, lm_lon and one row per grid cell (cy, cx) the circle can
    reach."""
    _, ncols = grid_for(_check_radius(radius_m))
    ranges = _cell_ranges(landmarks, radius_m)
    n = F.lit(ncols).cast("long")
    xs = F.when(F.col("full"), F.sequence(F.lit(0).cast("long"), n - 1)).otherwise(
        F.transform(F.sequence("x0", "x1"), lambda x: F.pmod(x, n)))
    return (ranges.select("landmark_id", "location", "lm_lat", "lm_lon",
                          F.explode(F.sequence("y0", "y1")).alias("cy"), xs.alias("_xs"))
             .select("landmark_id", "location", "lm_lat", "lm_lon", "cy", F.explode("_xs").alias("cx")))


def _point_cells(df: DataFrame, radius_m: float, lat_col: str, lon_col: str) -> DataFrame:
    """Rows with a position and its grid cell; a coordinate that is not a number gives no landmark's cell.

    A latitude beyond a pole names a point on the far side, with the same distances, and gets
    that point's cell.
    """
    cell, ncols = grid_for(radius_m)
    lat, lon = F.col(lat_col), F.col(lon_col)
    valid = F.abs(lat) <= 90
    north = F.when(valid, lat).otherwise(F.degrees(F.asin(F.sin(F.radians(lat)))))
    east = F.when(valid | (F.cos(F.radians(lat)) >= 0), lon).otherwise(lon + 180)
    known = ~F.isnan(north) & ~F.isnan(east)
    # Cells are never null: a join filters nullable keys, and that filter would work out the whole
    # expression, with the coordinates in it, once more below the join.
    nowhere = F.lit(_NOWHERE).cast("long")
    return (df.where(lat.isNotNull() & lon.isNotNull())
            .withColumn("cy", F.coalesce(F.when(known, F.floor(north / cell)).cast("long"), nowhere))
            .withColumn("cx", F.coalesce(F.when(known, F.pmod(F.floor(east / cell), F.lit(ncols).cast("long"))).cast("long"), nowhere)))


def broadcast_if_small(side: DataFrame, rows: int, max_rows: int) -> DataFrame:
    """``side`` marked for broadcast if its counted rows are at most ``max_rows``; otherwise
    marked for a sort-merge join, so a size estimate alone never broadcasts it."""
    return F.broadcast(side) if rows <= max_rows else side.hint("merge")


def match_landmarks(observations: DataFrame, landmarks: DataFrame,
                    radius_m: float = DEFAULT_RADIUS_M,
                    lat_col: str = "latitude", lon_col: str = "longitude",
                    max_broadcast_cells: int = BROADCAST_MAX_CELLS) -> DataFrame:
    """Distance join: one row per (observation, landmark) pair with distance <= radius_m.

    Adds landmark_id, location and distance_m.  Null positions never match.  Works on
    batch and streaming observations (the landmark side is a static table).
    """
    r = _check_radius(radius_m)
    cells = broadcast_if_small(landmark_cells(landmarks, r), landmark_cell_count(landmarks, r),
                               max_broadcast_cells)
    points = _point_cells(observations, r, lat_col, lon_col)
    joined = points.join(cells, ["cy", "cx"], "inner")
    dist = haversine_m(F.col(lat_col), F.col(lon_col), F.col("lm_lat"), F.col("lm_lon"))
    out_cols = [c for c in observations.columns] + ["landmark_id", "location", "distance_m"]
    return (joined.withColumn("distance_m", dist)
            .where(F.col("distance_m") <= F.lit(r))
            .select(*out_cols))


def landmark_point(landmarks: DataFrame, landmark_id: int):
    """(location, latitude, longitude) of one landmark; an unknown id is an error."""
    rows = (landmarks.where(F.col("landmark_id") == F.lit(landmark_id))
            .select("location", "latitude", "longitude").limit(2).collect())
    if len(rows) != 1:
        raise ValueError(f"landmark {landmark_id} is not in the landmark table")
    return rows[0]["location"], rows[0]["latitude"], rows[0]["longitude"]


def with_distance(observations: DataFrame, latitude: float, longitude: float,
                  lat_col: str = "latitude", lon_col: str = "longitude") -> DataFrame:
    """Adds distance_m to a fixed point (null when the position is null)."""
    return observations.withColumn(
        "distance_m", haversine_m(F.col(lat_col), F.col(lon_col), F.lit(latitude), F.lit(longitude)))


def within_radius(observations: DataFrame, location: str, latitude: float, longitude: float,
                  radius_m: float = DEFAULT_RADIUS_M,
                  lat_col: str = "latitude", lon_col: str = "longitude") -> DataFrame:
    """Observations with distance <= radius_m of one point, tagged with location and distance_m."""
    r = _check_radius(radius_m)
    return (with_distance(observations, latitude, longitude, lat_col, lon_col)
            .where(F.col("distance_m") <= F.lit(r))
            .withColumn("location", F.lit(location)))


def union_zones(observations: DataFrame, landmarks: DataFrame,
                radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Union, by name and keeping duplicates, of one radius filter per landmark.

    Equal to :func:`match_landmarks`, which reads the observations once for all landmarks and
    suits long lists; here each landmark is a branch of the plan.
    """
    r = _check_radius(radius_m)
    points = landmarks.select("landmark_id", "location", "latitude", "longitude").collect()
    if not points:
        return match_landmarks(observations, landmarks, r)
    parts = [
        within_radius(observations, p["location"], p["latitude"], p["longitude"], r)
        .withColumn("landmark_id", F.lit(p["landmark_id"]).cast("long"))
        for p in points
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)
