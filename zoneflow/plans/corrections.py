"""Landmark windows that the stream published too early, worked out again from the whole feed.

A stream closes a window once the times seen in earlier batches are past its end by the lateness.
Observations that arrive later are left out of what it published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.functions.timefns import event_time
from zoneflow.operators import decode, results, windows, zones
from zoneflow.operators.prefix import exclusive_prefix
from zoneflow.plans.feeds import DECODED_OBSERVATIONS_SQL
from zoneflow.plans.zones import HAVERSINE_SQL
from zoneflow.schemas import DEFAULT_LATENESS_S, DEFAULT_RADIUS_M, DEFAULT_WINDOW_S, METRICS
from zoneflow.session import run_dir, use_utc
from zoneflow.sources.messages import publish_messages
from zoneflow.sources.tables import read_table

BATCH_S = 600


def late_windows(messages: DataFrame, landmarks: DataFrame, batch_s: int = BATCH_S, radius_m: float = DEFAULT_RADIUS_M,
                 window_s: int = DEFAULT_WINDOW_S, lateness_s: int = DEFAULT_LATENESS_S) -> DataFrame:
    """Every window and landmark with a late row, with its statistics over all rows, late or not.

    The stream had one batch per ``batch_s`` seconds of ``broker_time``.  ``late_rows`` counts the rows
    it left out, and ``published_count`` is the vehicle count it published: null if it published
    nothing for that window.  A row is late if the window had closed before its batch.
    """
    batch = F.floor(F.unix_micros("broker_time") / (batch_s * 1_000_000)).cast("long")
    decoded = decode.decode_observations(messages.withColumn("batch", batch), keep=("batch",))
    timed = decoded.withColumn("event_time", event_time(F.col("timestamp")))
    seen = timed.groupBy("batch").agg(F.max(F.unix_micros("event_time")).alias("_seen"))
    seen = exclusive_prefix(seen, "batch", "_seen", "_before").select("batch", "_before")
    matched = zones.match_landmarks(timed.where("event_time IS NOT NULL"), landmarks, radius_m)
    framed = windows.with_window(matched, "event_time", window_s).join(seen, "batch")
    closed = F.unix_micros("window.end") <= F.col("_before") - lateness_s * 1_000_000
    framed = framed.withColumn("_late", F.coalesce(closed, F.lit(False)))
    vehicles = framed.groupBy("window", "location", "vehicle_id").agg(
        F.count_if("_late").alias("_late"), F.count_if(~F.col("_late")).alias("_timely"), *windows.mean_parts())
    known = F.col("vehicle_id").isNotNull()
    stats = vehicles.groupBy("window", "location").agg(
        F.sum("_late").alias("late_rows"),
        F.when(F.sum("_timely") > 0, F.count_if(known & (F.col("_timely") > 0))).alias("published_count"),
        F.count_if(known).alias("vehicle_count"), *windows.mean_columns())
    return stats.where("late_rows > 0").select(
        *windows.window_bounds(window_s), "location", "late_rows", "published_count", "vehicle_count", *[f"avg_{m}" for m in METRICS])


def correct_late_windows(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the corrected windows as a table and publish each as a result message, like the stream's.

    Readers that keep the last message of a window then have the corrected one.
    """
    use_utc(spark)
    target = target or run_dir(spark, "corrected-windows")
    late_windows(read_table(spark, folder, "vehicle_messages"), read_table(spark, folder, "landmarks")).write.parquet(f"{target}/windows")
    corrected = spark.read.parquet(f"{target}/windows")
    messages = results.format_results(corrected, "epoch")
    publish_messages(decode.encode_json(messages, messages.columns), f"{target}/messages")
    return corrected


# Reference SQL (DuckDB) for the job above.
CORRECTED_WINDOWS_SQL = f"""
WITH d AS (
  SELECT o.*, CAST(round(timestamp * 1000000) AS BIGINT) AS t_us, floor(epoch_us(m.broker_time) / 600000000) AS batch
  FROM ({DECODED_OBSERVATIONS_SQL}) o JOIN vehicle_messages m ON o.msg_id = m.msg_id),
seen AS (SELECT batch, max(t_us) AS t FROM d GROUP BY batch),
closed AS (SELECT batch, max(t) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000000 AS w FROM seen),
matched AS (
  SELECT o.*, l.location, floor(t_us / 60000000) * 60000000 AS ws, coalesce(floor(t_us / 60000000) * 60000000 + 60000000 <= w, false) AS late
  FROM d o JOIN landmarks l ON {HAVERSINE_SQL} <= 200 JOIN closed c ON c.batch = o.batch WHERE t_us IS NOT NULL)
SELECT make_timestamp(CAST(ws AS BIGINT)) AS window_start, make_timestamp(CAST(ws + 60000000 AS BIGINT)) AS window_end, location,
       count(*) FILTER (late) AS late_rows,
       CASE WHEN count(*) FILTER (NOT late) > 0 THEN count(DISTINCT vehicle_id) FILTER (NOT late) END AS published_count,
       count(DISTINCT vehicle_id) AS vehicle_count, {", ".join(f"avg({m}) AS avg_{m}" for m in METRICS)}
FROM matched GROUP BY ws, location HAVING count(*) FILTER (late) > 0
"""
