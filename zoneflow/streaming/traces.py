"""The two traces joined as streams into typed observations.

Each side is de-duplicated inside its step rows (no state needed), watermarked on its
step time and joined on run, vehicle and event time.  As the time is part of the key, a step
meets only its counterpart, and the join drops its state once both watermarks pass it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.functions.timefns import event_time
from zoneflow.operators import ingest
from zoneflow.schemas import DEFAULT_LATENESS_S, DEFAULT_WINDOW_S, EMISSION_ATTRIBUTES, POSITION_ATTRIBUTES
from zoneflow.session import run_dir, use_utc
from zoneflow.sources.tables import read_table, stream_table
from zoneflow.streaming.runner import run_available

# Added to watermarked times, so that no step is at or before the epoch.
START_SHIFT_S = 10 * 365 * 86_400


def join_trace_streams(position_steps: DataFrame, emission_steps: DataFrame,
                       lateness_s: int = DEFAULT_LATENESS_S, shift_s: int = 0) -> DataFrame:
    """Raw paired entries (as the batch join) from two streams of step rows, with
    ``event_time``, the watermarked step time plus ``shift_s``, for later windowing.

    A new query's watermark stands at the epoch, and rows at or before it count as late.  A
    positive shift lets traces start at time 0.
    """
    delay = f"{int(lateness_s)} seconds"
    pos = (ingest.dedupe_step_entries(position_steps, POSITION_ATTRIBUTES)
           .withColumn("p_time", event_time(F.col("time") + shift_s)).withWatermark("p_time", delay))
    em = (ingest.dedupe_step_entries(emission_steps, EMISSION_ATTRIBUTES, keep=("run_id", "time"))
          .select(F.col("run_id").alias("e_run"), F.col("id").alias("e_id"), F.col("time").alias("e_t"),
                  *[a for a in EMISSION_ATTRIBUTES if a != "id"])
          .withColumn("e_time", event_time(F.col("e_t") + shift_s)).withWatermark("e_time", delay))
    cond = ((F.col("run_id") == F.col("e_run")) & (F.col("id") == F.col("e_id"))
            & (F.col("e_time") == F.col("p_time")))
    joined = pos.join(em, cond, "inner")
    return joined.select(
        "run_id", "time", F.col("p_time").alias("event_time"), F.col("id").alias("vehicle_id"),
        *[a for a in POSITION_ATTRIBUTES if a != "id"],
        *[a for a in EMISSION_ATTRIBUTES if a != "id"])


def stream_join_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Both traces read as streams, joined with watermarks, landed as typed observations."""
    use_utc(spark)
    base = run_dir(spark, "trace-stream-join")
    joined = join_trace_streams(stream_table(spark, folder, "position_steps"),
                                stream_table(spark, folder, "emission_steps"), shift_s=START_SHIFT_S)
    typed = ingest.to_observations(joined)
    run_available(typed.writeStream.format("parquet").option("path", f"{base}/table"), f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/table")


def traces_to_landmark_stream(position_steps: DataFrame, emission_steps: DataFrame, landmarks: DataFrame,
                              lateness_s: int = DEFAULT_LATENESS_S, window_s: int = DEFAULT_WINDOW_S,
                              slide_s: int | None = None, **stats) -> DataFrame:
    """Landmark window statistics straight from the two trace streams: the watermarked
    trace join feeds the windowed aggregate, and a window is emitted once both traces'
    watermarks pass its end.  A vehicle is (run_id, vehicle_id).

    Times are shifted by whole windows and slides while they are watermarked, so that traces can
    start at time 0, and the windows' bounds are shifted back."""
    from zoneflow.plans.analytics import zone_statistics
    period = math.lcm(window_s, slide_s or window_s)
    shift_s = math.ceil(START_SHIFT_S / period) * period
    joined = join_trace_streams(position_steps, emission_steps, lateness_s, shift_s)
    obs = ingest.to_observations(joined, keep=("run_id", "event_time"))
    found = zone_statistics(obs, landmarks, window_s=window_s, slide_s=slide_s, event_time_col="event_time",
                            vehicle_cols=("run_id", "vehicle_id"), **stats)
    shift = F.expr(f"INTERVAL {shift_s} SECONDS")
    return found.select(*[(F.col(c) - shift).alias(c) if c in ("window_start", "window_end") else c for c in found.columns])


def stream_traces_to_landmark_results(spark: SparkSession, folder: str) -> DataFrame:
    """Both traces streamed into 60 s landmark windows within 200 m, written as a table."""
    use_utc(spark)
    base = run_dir(spark, "trace-stream-windows")
    stats = traces_to_landmark_stream(stream_table(spark, folder, "position_steps"),
                                      stream_table(spark, folder, "emission_steps"),
                                      read_table(spark, folder, "landmarks"))
    run_available(stats.writeStream.format("parquet").option("path", f"{base}/table"), f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/table")


# Reference SQL (DuckDB): the batch window statistics over the paired traces, restricted to
# windows ending at or before the lower of the two traces' watermarks (greatest step time
# with an entry, minus 10 s).
def _closed_trace_windows_sql() -> str:
    from zoneflow.plans.analytics import TRACE_WINDOW_STATS_SQL
    has_entry = "len(list_filter(vehicles, lambda v: v.id IS NOT NULL)) > 0"
    return f"""
SELECT * FROM ({TRACE_WINDOW_STATS_SQL})
WHERE epoch(window_end) <= least((SELECT max(time) FROM position_steps WHERE {has_entry}),
                                 (SELECT max(time) FROM emission_steps WHERE {has_entry})) - 10
"""


CLOSED_TRACE_WINDOWS_SQL = _closed_trace_windows_sql()
