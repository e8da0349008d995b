"""Observation-level spatial and time jobs: distances, radius filters, the landmark
distance join, event time and window assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.functions.timefns import event_time as to_event_time
from zoneflow.operators import windows, zones
from zoneflow.schemas import DEFAULT_RADIUS_M
from zoneflow.session import use_utc
from zoneflow.sources.tables import read_table

DEFAULT_LANDMARK_ID = 7001


def distance_to_landmark(spark: SparkSession, folder: str, landmark_id: int = DEFAULT_LANDMARK_ID) -> DataFrame:
    """seq and haversine distance in metres from each observation to one landmark."""
    _, lat, lon = zones.landmark_point(read_table(spark, folder, "landmarks"), landmark_id)
    obs = read_table(spark, folder, "observations").select("seq", "latitude", "longitude")
    return zones.with_distance(obs, lat, lon).select("seq", "distance_m")


def within_radius(spark: SparkSession, folder: str, landmark_id: int = DEFAULT_LANDMARK_ID,
                  radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Observations within radius_m of one landmark, with its name and the distance."""
    name, lat, lon = zones.landmark_point(read_table(spark, folder, "landmarks"), landmark_id)
    obs = read_table(spark, folder, "observations").select("seq", "latitude", "longitude")
    return zones.within_radius(obs, name, lat, lon, radius_m).select("seq", "location", "distance_m")


def match_landmarks(spark: SparkSession, folder: str, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Every (observation, landmark) pair within radius_m."""
    obs = read_table(spark, folder, "observations").select("seq", "latitude", "longitude")
    matched = zones.match_landmarks(obs, read_table(spark, folder, "landmarks"), radius_m)
    return matched.select("seq", "landmark_id", "location", "distance_m")


def match_landmarks_overlapping(spark: SparkSession, folder: str) -> DataFrame:
    """The distance join at 400 m, where neighbouring circles overlap."""
    return match_landmarks(spark, folder, radius_m=400.0)


def union_zones(spark: SparkSession, folder: str, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Union of one radius filter per landmark; the same rows as the distance join."""
    obs = read_table(spark, folder, "observations").select("seq", "latitude", "longitude")
    unioned = zones.union_zones(obs, read_table(spark, folder, "landmarks"), radius_m)
    return unioned.select("seq", "landmark_id", "location", "distance_m")


def event_time(spark: SparkSession, folder: str) -> DataFrame:
    """seq and the instant timestamp seconds after 1970-01-01 UTC."""
    use_utc(spark)
    obs = read_table(spark, folder, "observations")
    return obs.select("seq", to_event_time(F.col("timestamp")).alias("event_time"))


def window_assignment(spark: SparkSession, folder: str, size_s: int = 60, slide_s: int | None = 30) -> DataFrame:
    """One row per (observation, covering window) for a window size and slide."""
    use_utc(spark)
    obs = read_table(spark, folder, "observations").select("seq", "timestamp")
    obs = obs.withColumn("event_time", to_event_time(F.col("timestamp"))).where(F.col("event_time").isNotNull())
    framed = windows.with_window(obs, "event_time", size_s, slide_s)
    return framed.select("seq", *windows.window_bounds(size_s, slide_s))


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
HAVERSINE_SQL = (
    "2 * 6371000 * asin(sqrt(pow(sin((radians(l.latitude) - radians(o.latitude)) / 2), 2)"
    " + cos(radians(o.latitude)) * cos(radians(l.latitude))"
    " * pow(sin((radians(l.longitude) - radians(o.longitude)) / 2), 2)))")

DISTANCE_TO_LANDMARK_SQL = f"""
SELECT o.seq, {HAVERSINE_SQL} AS distance_m
FROM observations o, (SELECT * FROM landmarks WHERE landmark_id = 7001) l
"""

WITHIN_RADIUS_SQL = f"""
SELECT o.seq, l.location, {HAVERSINE_SQL} AS distance_m
FROM observations o, (SELECT * FROM landmarks WHERE landmark_id = 7001) l
WHERE {HAVERSINE_SQL} <= 200
"""

LANDMARK_MATCHES_SQL = f"""
SELECT o.seq, l.landmark_id, l.location, {HAVERSINE_SQL} AS distance_m
FROM observations o JOIN landmarks l ON {HAVERSINE_SQL} <= 200
"""

OVERLAPPING_LANDMARK_MATCHES_SQL = LANDMARK_MATCHES_SQL.replace("<= 200", "<= 400")

EVENT_TIME_SQL = """
SELECT seq, make_timestamp(CAST(round(timestamp * 1000000) AS BIGINT)) AS event_time FROM observations
"""

SLIDING_WINDOW_ASSIGNMENT_SQL = """
WITH t AS (SELECT seq, CAST(round(timestamp * 1000000) AS BIGINT) AS us FROM observations
           WHERE timestamp IS NOT NULL),
w AS (SELECT seq, us, (floor(us / 30000000) - k) * 30000000 AS ws FROM t, range(0, 2) r(k))
SELECT seq, make_timestamp(CAST(ws AS BIGINT)) AS window_start,
       make_timestamp(CAST(ws + 60000000 AS BIGINT)) AS window_end
FROM w WHERE us < ws + 60000000
"""
