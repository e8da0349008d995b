"""Event-time windows and the per-window, per-landmark aggregates.

Windows are aligned to the epoch: [k*slide, k*slide + size).  Tumbling (slide = size) and
sliding (slide < size) windows use Spark's ``window``; when slide > size, rows are put in
the tumbling window of length ``slide`` and kept only inside its first ``size`` seconds.
The ``window`` struct stays the grouping key so a streaming watermark can close it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.schemas import DEFAULT_RSD, METRICS


def check_window(size_s, slide_s=None) -> tuple[int, int]:
    """Validated (size, slide) in whole seconds; slide defaults to size."""
    slide_s = size_s if slide_s is None else slide_s
    for name, v in (("window size", size_s), ("slide", slide_s)):
        if isinstance(v, bool) or not isinstance(v, int) or v < 1:
            raise ValueError(f"{name} must be a whole number of seconds, at least 1, not {v!r}")
    return size_s, slide_s


def with_lateness(df: DataFrame, time_col: str = "event_time", lateness_s: int = 10) -> DataFrame:
    """Watermark ``lateness_s`` seconds behind the greatest event time seen so far.

    Rows for windows that closed before they arrived are dropped from those windows only;
    a late row still counts in every window that is open.
    """
    if isinstance(lateness_s, bool) or not isinstance(lateness_s, int) or lateness_s < 0:
        raise ValueError(f"lateness must be a whole number of seconds >= 0, not {lateness_s!r}")
    return df.withWatermark(time_col, f"{lateness_s} seconds")


def with_window(df: DataFrame, time_col: str, size_s: int, slide_s: int | None = None) -> DataFrame:
    """Adds the ``window`` struct; a row in k windows becomes k rows; gap rows are dropped."""
    size_s, slide_s = check_window(size_s, slide_s)
    t = F.col(time_col)
    if slide_s == size_s:
        return df.withColumn("window", F.window(t, f"{size_s} seconds"))
    if slide_s < size_s:
        return df.withColumn("window", F.window(t, f"{size_s} seconds", f"{slide_s} seconds"))
    framed = df.withColumn("window", F.window(t, f"{slide_s} seconds"))
    return framed.where(t < F.col("window.start") + F.expr(f"INTERVAL {size_s} SECONDS"))


def window_bounds(size_s: int, slide_s: int | None = None) -> list[Column]:
    """window_start and window_end columns from the ``window`` struct."""
    size_s, slide_s = check_window(size_s, slide_s)
    start = F.col("window.start")
    end = F.col("window.end") if slide_s <= size_s else start + F.expr(f"INTERVAL {size_s} SECONDS")
    return [start.alias("window_start"), end.alias("window_end")]


def zone_aggregate(df: DataFrame, keys, metrics=METRICS, count: str | None = "exact",
                   rsd: float = DEFAULT_RSD, vehicle_cols=("vehicle_id",)) -> DataFrame:
    """Per group: distinct non-null vehicle ids and the mean of each metric over rows.

    count: 'exact' (count distinct), 'approx' (HyperLogLog++ at ``rsd``) or None.
    A vehicle is the tuple ``vehicle_cols``; rows with a null part add no vehicle.
    Exact counts plan as a two-level aggregate shuffled first on (keys, vehicle_id), so one
    busy zone spreads over many tasks; means are partial-then-final aggregates.
    """
    aggs = []
    if count == "exact":
        aggs.append(F.count_distinct(*vehicle_cols).cast("long").alias("vehicle_count"))
    elif count == "approx":
        if len(vehicle_cols) != 1:
            raise ValueError("approximate counts take one vehicle column")
        aggs.append(F.approx_count_distinct(vehicle_cols[0], rsd).cast("long").alias("vehicle_count"))
    elif count is not None:
        raise ValueError(f"count must be 'exact', 'approx' or None, not {count!r}")
    aggs += [F.avg(m).alias(f"avg_{m}") for m in metrics]
    return df.groupBy(*keys).agg(*aggs)


def mean_parts(metrics=METRICS) -> list[Column]:
    """Sum and count of each metric, from which :func:`mean_columns` makes its mean over several groups."""
    return [F.sum(m).alias(f"_s_{m}") for m in metrics] + [F.count(m).alias(f"_n_{m}") for m in metrics]


def mean_columns(metrics=METRICS) -> list[Column]:
    """The mean of each metric as avg_<m>, null without values, from the sums and counts of its parts."""
    return [F.try_divide(F.sum(f"_s_{m}"), F.sum(f"_n_{m}")).alias(f"avg_{m}") for m in metrics]


def zone_aggregate_streaming_exact(df: DataFrame, keys, metrics=METRICS,
                                   vehicle_cols=("vehicle_id",)) -> DataFrame:
    """Exact distinct counts on a stream as two chained stateful aggregations.

    First per (keys, vehicle): metric sums and counts; then per keys, counting the
    vehicles with no null part.  State holds one row per vehicle and open window, never a
    collected id set.
    """
    first = df.groupBy(*keys, *vehicle_cols).agg(*mean_parts(metrics))
    known = None
    for c in vehicle_cols:
        known = F.col(c).isNotNull() if known is None else known & F.col(c).isNotNull()
    return first.groupBy(*keys).agg(
        F.count(F.when(known, F.lit(1))).cast("long").alias("vehicle_count"), *mean_columns(metrics))


def parse_metrics(attributes: str | None) -> tuple[str, ...]:
    """Metric names from a comma list: trimmed, lower-cased, first occurrence kept.

    None means all seven.  An empty or unknown name is an error.
    """
    if attributes is None:
        return METRICS
    names = []
    for raw in attributes.split(","):
        name = raw.strip().lower()
        if not name:
            raise ValueError(f"empty metric name in {attributes!r}")
        if name not in METRICS:
            raise ValueError(f"unknown metric {name!r}; allowed: {', '.join(METRICS)}")
        if name not in names:
            names.append(name)
    return tuple(names)
