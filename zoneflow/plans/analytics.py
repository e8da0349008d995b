"""Landmark window statistics: per event-time window and landmark, distinct vehicles
within the radius and the mean speed, pollutant and noise levels over the matched rows.

:func:`zone_statistics` is the composition shared by every variant, batch or stream:
event time -> (watermark) -> landmark distance join -> windows -> aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.functions.timefns import event_time
from zoneflow.operators import decode, results, windows, zones
from zoneflow.schemas import DEFAULT_RADIUS_M, DEFAULT_RSD, DEFAULT_WINDOW_S, METRICS
from zoneflow.session import run_dir, use_utc
from zoneflow.sources.messages import publish_messages
from zoneflow.sources.tables import read_table


def zone_statistics(observations: DataFrame, landmarks: DataFrame,
                    radius_m: float = DEFAULT_RADIUS_M, window_s: int = DEFAULT_WINDOW_S,
                    slide_s: int | None = None, metrics=METRICS, count: str | None = "exact",
                    lateness_s: int | None = None, rsd: float = DEFAULT_RSD,
                    vehicle_cols=("vehicle_id",), event_time_col: str | None = None) -> DataFrame:
    """window_start, window_end, location, [vehicle_count], avg_<m> for each metric.

    Rows with null timestamp, latitude or longitude are ignored; repeated rows count each
    time; a null metric is skipped in its own mean.  One row per window and landmark with
    at least one matched row.  With ``lateness_s`` the frame gets a watermark before the
    landmark match, so rows far from every landmark also advance it, and each window is
    emitted once when the watermark passes its end (append mode).  A stream that already
    carries a watermark (such as a stream join's output) names its watermarked column in
    ``event_time_col`` instead of giving a lateness.
    """
    windows.check_window(window_s, slide_s)
    needed = ["timestamp", "latitude", "longitude", *vehicle_cols, *metrics]
    if event_time_col is not None:
        obs = (observations.select(*dict.fromkeys(needed), F.col(event_time_col).alias("event_time"))
               .where(F.col("event_time").isNotNull()))
    elif lateness_s is not None:
        obs = observations.select(*dict.fromkeys(needed)).withColumn("event_time", event_time(F.col("timestamp")))
        obs = windows.with_lateness(obs, "event_time", int(lateness_s))
        # Filters that do not name the event time are pushed below the watermark; making
        # the match inputs depend on it keeps every decoded row in the watermark.
        obs = obs.withColumn("latitude", F.when(F.col("event_time").isNotNull(), F.col("latitude")))
    else:
        obs = (observations.select(*dict.fromkeys(needed)).withColumn("event_time", event_time(F.col("timestamp")))
               .where(F.col("event_time").isNotNull()))
    matched = zones.match_landmarks(obs, landmarks, radius_m)
    framed = windows.with_window(matched, "event_time", window_s, slide_s)
    keys = ["window", "location"]
    if count == "exact" and observations.isStreaming:
        agg = windows.zone_aggregate_streaming_exact(framed, keys, metrics, vehicle_cols)
    else:
        agg = windows.zone_aggregate(framed, keys, metrics, count, rsd, vehicle_cols)
    head = ["vehicle_count"] if count else []
    return agg.select(*windows.window_bounds(window_s, slide_s), "location", *head,
                      *[f"avg_{m}" for m in metrics])


def _inputs(spark: SparkSession, folder: str):
    use_utc(spark)
    return read_table(spark, folder, "observations"), read_table(spark, folder, "landmarks")


def landmark_analytics(spark: SparkSession, folder: str, radius_m: float = DEFAULT_RADIUS_M,
                       window_s: int = DEFAULT_WINDOW_S, slide_s: int | None = None,
                       attributes: str | None = None, count: str = "exact") -> DataFrame:
    """Per 60 s window and landmark: distinct vehicles within 200 m and the seven means."""
    obs, lm = _inputs(spark, folder)
    return zone_statistics(obs, lm, radius_m, window_s, slide_s, windows.parse_metrics(attributes), count)


def landmark_analytics_approx(spark: SparkSession, folder: str) -> DataFrame:
    """As landmark_analytics with HyperLogLog++ vehicle counts (5% relative error)."""
    return landmark_analytics(spark, folder, count="approx")


def sliding_landmark_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """60 s windows sliding every 30 s: each row counts in two windows."""
    return landmark_analytics(spark, folder, window_s=60, slide_s=30)


def gapped_landmark_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """30 s windows every 60 s: rows in the gaps count nowhere."""
    return landmark_analytics(spark, folder, window_s=30, slide_s=60)


def hourly_landmark_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """One-hour tumbling windows."""
    return landmark_analytics(spark, folder, window_s=3600)


def zone_metric_averages(spark: SparkSession, folder: str) -> DataFrame:
    """The seven means per 60 s window and landmark, without vehicle counts."""
    obs, lm = _inputs(spark, folder)
    return zone_statistics(obs, lm, count=None)


def zone_vehicle_counts_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct vehicles per 60 s window and landmark."""
    obs, lm = _inputs(spark, folder)
    return zone_statistics(obs, lm, metrics=(), count="exact")


def zone_vehicle_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct vehicles per 60 s window and landmark (5% relative error)."""
    obs, lm = _inputs(spark, folder)
    return zone_statistics(obs, lm, metrics=(), count="approx")


def select_metrics(spark: SparkSession, folder: str, attributes: str = " Noise,speed,noise") -> DataFrame:
    """Landmark results projected to a validated metric list, in the order asked."""
    metrics = windows.parse_metrics(attributes)
    return landmark_analytics(spark, folder, attributes=",".join(metrics))


def format_results_text(spark: SparkSession, folder: str) -> DataFrame:
    """Landmark results tagged 'spark' with bounds as UTC text."""
    return results.format_results(landmark_analytics(spark, folder), "text")


def format_results_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """Landmark results tagged 'flink' with bounds as epoch milliseconds."""
    return results.format_results(landmark_analytics(spark, folder), "epoch")


_RESULT_MESSAGE_FIELDS = ("processor", "window_start", "window_end", "location", "vehicle_count") + tuple(
    f"avg_{m}" for m in METRICS)


def encode_result_messages(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Epoch-style results as one JSON object per row, null averages omitted, published keyless
    to ``target``.  Returns the published messages read back, with window_start and location.
    """
    formatted = results.format_results(landmark_analytics(spark, folder), "epoch")
    target = target or f"{run_dir(spark, 'encoded-results')}/result-messages"
    publish_messages(decode.encode_json(formatted, _RESULT_MESSAGE_FIELDS), target)
    return spark.read.text(target).select(
        F.get_json_object("value", "$.window_start").cast("long").alias("window_start"),
        F.get_json_object("value", "$.location").alias("location"), "value")


def backfill_result_feed(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Recompute results from the observation archive and publish them as text-style
    result messages (one JSON value per line in ``target``).  Returns the published
    messages read back, with window_start and location.
    """
    formatted = results.format_results(landmark_analytics(spark, folder), "text")
    messages = decode.encode_json(formatted, _RESULT_MESSAGE_FIELDS)
    target = target or f"{run_dir(spark, 'backfill')}/result-messages"
    messages.write.text(target)
    back = spark.read.text(target)
    return back.select(
        F.get_json_object("value", "$.window_start").alias("window_start"),
        F.get_json_object("value", "$.location").alias("location"),
        "value")


def feed_landmark_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Batch reprocessing of the whole observation feed, no lateness cut."""
    use_utc(spark)
    decoded = decode.decode_observations(read_table(spark, folder, "vehicle_messages"), keep=())
    return zone_statistics(decoded, read_table(spark, folder, "landmarks"))


def traces_to_landmark_results(spark: SparkSession, folder: str) -> DataFrame:
    """End to end: ingest the two traces, then 60 s landmark windows over the observations.

    A vehicle is (run_id, vehicle_id): equal ids of different runs are different vehicles.
    """
    from zoneflow.plans.ingest import trace_observations
    use_utc(spark)
    obs = trace_observations(spark, folder)
    return zone_statistics(obs, read_table(spark, folder, "landmarks"), vehicle_cols=("run_id", "vehicle_id"))




def window_stats_sql(source: str = "observations", size_s: int = 60, slide_s: int | None = None,
                     radius_m: float = 200, count: bool = True, metrics=METRICS,
                     vehicle: str = "vehicle_id", extra_where: str = "") -> str:
    """Reference SQL (DuckDB) of the window statistics over a table or subquery of
    observations and the ``landmarks`` table; written from the definition, not the plan."""
    slide_s = slide_s or size_s
    size_us, slide_us = size_s * 1_000_000, slide_s * 1_000_000
    kmax = -(-size_s // slide_s)
    cols = [f"count(DISTINCT {vehicle}) AS vehicle_count"] if count else []
    cols += [f"avg({m}) AS avg_{m}" for m in metrics]
    return f"""
WITH obs AS (
  SELECT *, CAST(round(timestamp * 1000000) AS BIGINT) AS t_us FROM {source}
  WHERE timestamp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
), matched AS (
  SELECT o.*, l.location FROM obs o JOIN landmarks l
    ON 2 * 6371000 * asin(sqrt(pow(sin((radians(l.latitude) - radians(o.latitude)) / 2), 2)
       + cos(radians(o.latitude)) * cos(radians(l.latitude))
       * pow(sin((radians(l.longitude) - radians(o.longitude)) / 2), 2))) <= {radius_m}
), windowed AS (
  SELECT m.*, (floor(t_us / {slide_us}) - k) * {slide_us} AS ws_us FROM matched m, range(0, {kmax}) r(k)
  WHERE t_us < (floor(t_us / {slide_us}) - k) * {slide_us} + {size_us}
)
SELECT make_timestamp(CAST(ws_us AS BIGINT)) AS window_start,
       make_timestamp(CAST(ws_us + {size_us} AS BIGINT)) AS window_end, location, {", ".join(cols)}
FROM windowed {extra_where} GROUP BY ws_us, location
"""


LANDMARK_WINDOW_STATS_SQL = window_stats_sql()
SLIDING_WINDOW_STATS_SQL = window_stats_sql(slide_s=30)
GAPPED_WINDOW_STATS_SQL = window_stats_sql(size_s=30, slide_s=60)
HOURLY_WINDOW_STATS_SQL = window_stats_sql(size_s=3600)
ZONE_METRIC_AVERAGES_SQL = window_stats_sql(count=False)
ZONE_VEHICLE_COUNTS_SQL = window_stats_sql(metrics=())
NOISE_SPEED_WINDOW_STATS_SQL = window_stats_sql(metrics=("noise", "speed"))

TEXT_STYLE_RESULTS_SQL = f"""
SELECT 'spark' AS processor, strftime(window_start, '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(window_end, '%Y-%m-%d %H:%M:%S') AS window_end, location, vehicle_count,
       {", ".join(f"avg_{m}" for m in METRICS)}
FROM ({LANDMARK_WINDOW_STATS_SQL})
"""

EPOCH_STYLE_RESULTS_SQL = f"""
SELECT 'flink' AS processor, epoch_ms(window_start) AS window_start, epoch_ms(window_end) AS window_end,
       location, vehicle_count, {", ".join(f"avg_{m}" for m in METRICS)}
FROM ({LANDMARK_WINDOW_STATS_SQL})
"""


def _feed_stats_sql() -> str:
    from zoneflow.plans.feeds import DECODED_OBSERVATIONS_SQL
    return window_stats_sql(f"({DECODED_OBSERVATIONS_SQL})")


def _trace_stats_sql() -> str:
    from zoneflow.plans.ingest import TRACE_OBSERVATIONS_SQL
    return window_stats_sql(f"({TRACE_OBSERVATIONS_SQL})", vehicle="(run_id, vehicle_id)")


FEED_WINDOW_STATS_SQL = _feed_stats_sql()
TRACE_WINDOW_STATS_SQL = _trace_stats_sql()
