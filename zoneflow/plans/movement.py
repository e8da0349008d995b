"""Jobs that follow vehicles over time: visits to landmarks, moves between them, trips and lanes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zoneflow.functions.timefns import event_time
from zoneflow.operators import visits, zones
from zoneflow.plans.ingest import TRACE_OBSERVATIONS_SQL, trace_observations
from zoneflow.plans.zones import HAVERSINE_SQL
from zoneflow.schemas import DEFAULT_RADIUS_M, METRICS
from zoneflow.session import use_utc
from zoneflow.sources.tables import read_table

POLLUTANTS = ("co2", "co", "hc", "nox", "pmx")


def _visits(spark: SparkSession, folder: str, radius_m: float, gap_s: int, metrics=METRICS) -> DataFrame:
    use_utc(spark)
    rows = read_table(spark, folder, "observations").select("vehicle_id", "latitude", "longitude", "timestamp", *metrics)
    rows = rows.where("vehicle_id IS NOT NULL AND timestamp IS NOT NULL").withColumn("event_time", event_time(F.col("timestamp")))
    matched = zones.match_landmarks(rows, read_table(spark, folder, "landmarks"), radius_m)
    return visits.landmark_visits(matched, gap_s, metrics)


def landmark_visits(spark: SparkSession, folder: str, radius_m: float = DEFAULT_RADIUS_M,
                    gap_s: int = visits.DEFAULT_GAP_S) -> DataFrame:
    """Each vehicle's visits to each landmark, with their mean metrics; a longer gap starts a new visit."""
    return _visits(spark, folder, radius_m, gap_s)


def landmark_flows(spark: SparkSession, folder: str, radius_m: float = DEFAULT_RADIUS_M,
                   gap_s: int = visits.DEFAULT_GAP_S) -> DataFrame:
    """Moves between landmarks: how many, by how many vehicles, and their mean travel time.

    From each visit, a vehicle moves to the landmarks other than its own at which its next visit starts.
    """
    return visits.landmark_moves(_visits(spark, folder, radius_m, gap_s, metrics=()))


def vehicle_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every simulated vehicle's trip: when it drove, how far, and its mean metrics."""
    return visits.vehicle_trips(trace_observations(spark, folder))


def lane_emissions(spark: SparkSession, folder: str) -> DataFrame:
    """Emission inventory of each run by lane: vehicles, driving time, means and total pollutants.

    Pollutants are rates per second that hold for one step.  A run's step length is the smallest
    difference between its step times in either trace.
    """
    times = (read_table(spark, folder, "position_steps").select("run_id", "time")
             .union(read_table(spark, folder, "emission_steps").select("run_id", "time")).distinct())
    before = F.lag("time").over(Window.partitionBy("run_id").orderBy("time"))
    steps = times.withColumn("_length", F.col("time") - before).groupBy("run_id").agg(F.min("_length").alias("_length"))
    lanes = trace_observations(spark, folder).groupBy("run_id", "lane").agg(
        F.count_distinct("vehicle_id").alias("vehicles"), F.count(F.lit(1)).alias("_rows"),
        F.avg("speed").alias("avg_speed"), F.avg("noise").alias("avg_noise"), *[F.sum(m).alias(m) for m in POLLUTANTS])
    return lanes.join(steps, "run_id").select(
        "run_id", "lane", "vehicles", (F.col("_rows") * F.col("_length")).alias("vehicle_seconds"), "avg_speed", "avg_noise",
        *[(F.col(m) * F.col("_length")).alias(f"total_{m}") for m in POLLUTANTS])


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
_AVERAGES = ", ".join(f"avg({m}) AS avg_{m}" for m in METRICS)

LANDMARK_VISITS_SQL = f"""
WITH matched AS (
  SELECT o.*, l.location, CAST(round(o.timestamp * 1000000) AS BIGINT) AS t_us FROM observations o JOIN landmarks l ON {HAVERSINE_SQL} <= 200
  WHERE o.vehicle_id IS NOT NULL AND o.timestamp IS NOT NULL),
started AS (
  SELECT *, coalesce(t_us - lag(t_us) OVER w > 60000000, true) AS starts FROM matched
  WINDOW w AS (PARTITION BY vehicle_id, location ORDER BY t_us)),
numbered AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY vehicle_id, location ORDER BY t_us, starts DESC ROWS UNBOUNDED PRECEDING) AS visit
  FROM started)
SELECT vehicle_id, location, make_timestamp(min(t_us)) AS visit_start, make_timestamp(max(t_us)) AS visit_end,
       count(*) AS observations, {_AVERAGES}
FROM numbered GROUP BY vehicle_id, location, visit
"""

LANDMARK_FLOWS_SQL = f"""
WITH v AS ({LANDMARK_VISITS_SQL}),
departures AS (
  SELECT a.vehicle_id, a.location, a.visit_end, min(b.visit_start) AS next_start
  FROM v a JOIN v b ON a.vehicle_id = b.vehicle_id AND b.visit_start > a.visit_end
  GROUP BY a.vehicle_id, a.location, a.visit_start, a.visit_end)
SELECT d.location AS from_location, b.location AS to_location, count(*) AS moves, count(DISTINCT d.vehicle_id) AS vehicles,
       avg(epoch_us(d.next_start) - epoch_us(d.visit_end)) / 1000000 AS avg_travel_s
FROM departures d JOIN v b ON b.vehicle_id = d.vehicle_id AND b.visit_start = d.next_start AND b.location <> d.location
GROUP BY d.location, b.location
"""

VEHICLE_TRIPS_SQL = f"""
WITH o AS ({TRACE_OBSERVATIONS_SQL}),
legs AS (
  SELECT run_id, vehicle_id, latitude, longitude, lag(latitude) OVER w AS from_lat, lag(longitude) OVER w AS from_lon
  FROM o WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  WINDOW w AS (PARTITION BY run_id, vehicle_id ORDER BY timestamp, latitude, longitude)),
lengths AS (
  SELECT o.run_id, o.vehicle_id, sum({HAVERSINE_SQL.replace("l.latitude", "o.from_lat").replace("l.longitude", "o.from_lon")}) AS m
  FROM legs o GROUP BY o.run_id, o.vehicle_id)
SELECT o.run_id, o.vehicle_id, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS observations,
       coalesce(any_value(m), 0) AS distance_m, {_AVERAGES}
FROM o LEFT JOIN lengths n ON o.run_id = n.run_id AND o.vehicle_id = n.vehicle_id GROUP BY o.run_id, o.vehicle_id
"""

LANE_EMISSIONS_SQL = f"""
WITH times AS (SELECT run_id, time FROM position_steps UNION SELECT run_id, time FROM emission_steps),
gaps AS (SELECT run_id, time - lag(time) OVER (PARTITION BY run_id ORDER BY time) AS gap FROM times),
steps AS (SELECT run_id, min(gap) AS step FROM gaps GROUP BY run_id)
SELECT o.run_id, lane, count(DISTINCT vehicle_id) AS vehicles, count(*) * any_value(step) AS vehicle_seconds,
       avg(speed) AS avg_speed, avg(noise) AS avg_noise, {", ".join(f"sum({m} * step) AS total_{m}" for m in POLLUTANTS)}
FROM ({TRACE_OBSERVATIONS_SQL}) o JOIN steps s ON o.run_id = s.run_id GROUP BY o.run_id, lane
"""
