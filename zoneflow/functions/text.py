"""Text rendering of results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zoneflow.schemas import METRIC_LABELS, METRICS


def two_decimals(x: Column) -> Column:
    """Exactly two decimals, rounding the exact binary value half to even (0.125 -> 0.12)."""
    return F.call_function("format_number", x, F.lit("0.00"))


def summary_line(processor: Column, location: Column, vehicle_count: Column,
                 metrics: tuple[str, ...] = METRICS) -> Column:
    """``PROCESSOR place vehicles=N | Avg speed: 7.50 | CO2: 2410.06 ...``; null averages skipped."""
    parts = [
        F.upper(processor), F.lit(" "), location, F.lit(" vehicles="),
        F.coalesce(vehicle_count.cast("string"), F.lit("None")),
    ]
    for m in metrics:
        avg = F.col(f"avg_{m}")
        parts.append(F.when(avg.isNotNull(), F.concat(F.lit(f" | {METRIC_LABELS[m]}: "), two_decimals(avg)))
                     .otherwise(F.lit("")))
    return F.concat(*parts)
