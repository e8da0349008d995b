"""Landmark window results: output styles, feed merging, latest-result tables, summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.text import summary_line
from zoneflow.functions.timefns import bound_millis, bound_text
from zoneflow.schemas import EPOCH_STYLE_PROCESSOR, METRICS, TEXT_STYLE_PROCESSOR

RESULT_STYLES = {"text": TEXT_STYLE_PROCESSOR, "epoch": EPOCH_STYLE_PROCESSOR}


def format_results(results: DataFrame, style: str = "text", processor: str | None = None,
                   metrics=METRICS) -> DataFrame:
    """processor tag first, then bounds as UTC text ('text') or epoch milliseconds ('epoch')."""
    if style not in RESULT_STYLES:
        raise ValueError(f"style must be 'text' or 'epoch', not {style!r}")
    tag = processor or RESULT_STYLES[style]
    conv = bound_text if style == "text" else bound_millis
    return results.select(
        F.lit(tag).alias("processor"),
        conv(F.col("window_start")).alias("window_start"),
        conv(F.col("window_end")).alias("window_end"),
        "location", "vehicle_count", *[f"avg_{m}" for m in metrics])


def merge_results(feeds: list[DataFrame]) -> DataFrame:
    """Union by column name, keeping every row; a missing average becomes null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feeds)


RESULT_FIELDS = ("msg_id", "window_start", "window_end", "vehicle_count") + tuple(f"avg_{m}" for m in METRICS)


def latest_results(decoded: DataFrame, by: str = "window", keys=("processor", "location"),
                   arrival_col: str = "msg_id") -> DataFrame:
    """One row per key: the latest window's result (``by='window'``; ties to the later
    arrival) or the last-arrived message (``by='arrival'``).  Arrival order is
    ``arrival_col``, such as a message id, an offset or a broker time.  The chosen row
    replaces all older ones.  A single ``max_by`` aggregate, partial per task, then final
    per key.
    """
    if by == "window":
        rows = decoded.where(F.col("window_end").isNotNull())
        order = F.struct("window_end", arrival_col)
    elif by == "arrival":
        rows = decoded
        order = F.col(arrival_col)
    else:
        raise ValueError(f"by must be 'window' or 'arrival', not {by!r}")
    rows = rows.where(F.col("processor").isNotNull() & F.col("location").isNotNull())
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*RESULT_FIELDS), order).alias("r"))
    return latest.select(*keys, *[F.col(f"r.{f}").alias(f) for f in RESULT_FIELDS])


def with_summary(latest: DataFrame) -> DataFrame:
    """Adds the one-line text summary of each result."""
    return latest.withColumn(
        "summary", summary_line(F.col("processor"), F.col("location"), F.col("vehicle_count")))


def landmark_report(latest: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Latest results of known landmarks with their coordinates and summary lines.

    Locations must equal a landmark name exactly; others are left out.
    """
    places = landmarks.select("location", "latitude", "longitude")
    return with_summary(latest).join(places, "location", "inner").select(
        "processor", "location", "latitude", "longitude", "window_start", "window_end",
        "vehicle_count", "summary")


def landmark_popups(latest: DataFrame, landmarks: DataFrame) -> DataFrame:
    """One row per known landmark with its coordinates and one entry per processor
    (processor, bounds, count, summary), sorted by processor.

    ``latest`` holds one row per (processor, location), so each landmark's list has one
    entry per processor; the grouping never gathers more than that.
    """
    report = landmark_report(latest, landmarks)
    entry = F.struct("processor", "window_start", "window_end", "vehicle_count", "summary")
    return report.groupBy("location", "latitude", "longitude").agg(
        F.sort_array(F.collect_list(entry)).alias("results"))


def processor_agreement(decoded: DataFrame, left: str = TEXT_STYLE_PROCESSOR,
                        right: str = EPOCH_STYLE_PROCESSOR) -> DataFrame:
    """Side by side counts and speeds of two processors for the same window and landmark.

    The last-arrived message of each processor wins.  One aggregate keyed by window and
    landmark, with a conditional max per processor (structs order by msg_id first).
    """
    keys = ("window_start", "window_end", "location")
    def pick(p):
        return F.max(F.when(F.col("processor") == F.lit(p), F.struct("msg_id", "vehicle_count", "avg_speed")))

    both = decoded.groupBy(*keys).agg(pick(left).alias("l"), pick(right).alias("r"))
    both = both.where(F.col("l").isNotNull() & F.col("r").isNotNull())
    return both.select(
        *keys,
        F.col("l.vehicle_count").alias(f"{left}_count"),
        F.col("r.vehicle_count").alias(f"{right}_count"),
        (F.col("l.vehicle_count") - F.col("r.vehicle_count")).alias("count_diff"),
        (F.col("l.avg_speed") - F.col("r.avg_speed")).alias("speed_diff"))
