"""Distributed exclusive prefix scans (running maximum or running sum) over a unique
integer order key.

The key is cut into fixed-width buckets and buckets into groups of buckets.  The scan runs
inside each bucket, then over bucket results inside each group, then over group results,
so every window partition holds at most ``bucket_width`` rows, except the last, which holds
one row per ``bucket_width ** 2`` keys.  No step gathers the input in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width, in order-key values, of one bucket of the scan.
BUCKET_WIDTH = 1 << 16



def _add(a, b):
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


# Per scan kind: the aggregate over rows, and how two partial results combine.
_COMBINE = {"max": (F.max, F.greatest), "sum": (F.sum, _add)}


def _exclusive_running(df: DataFrame, part: str, order: str, value: str, out: str, how: str = "max") -> DataFrame:
    w = Window.partitionBy(part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn(out, _COMBINE[how][0](value).over(w))


def exclusive_prefix_with_total(df: DataFrame, order_col: str, value_col: str, out_col: str,
                                bucket_width: int = BUCKET_WIDTH, how: str = "max") -> tuple[DataFrame, DataFrame]:
    """(rows with ``out_col``, one-row frame ``total`` over all rows), for ``how`` 'max' or 'sum'.

    ``out_col`` combines ``value_col`` over the rows with a smaller ``order_col`` (a unique
    integer key).  The total is taken from the per-group results of the scan, so a query
    using both shares their shuffle instead of reading the input again.
    """
    agg, combine = _COMBINE[how]
    width = F.lit(bucket_width)
    staged = (df.withColumn("_b", F.floor(F.col(order_col) / width))
              .withColumn("_g", F.floor(F.col("_b") / width)))
    # Bucket results straight from the input: a partial aggregate of two columns, so this
    # branch shuffles one row per bucket and task, never the rows themselves.
    buckets = staged.groupBy("_g", "_b").agg(agg(value_col).alias("_bval"))
    buckets = _exclusive_running(buckets, "_g", "_b", "_bval", "_in_group", how)
    groups = buckets.groupBy("_g").agg(agg("_bval").alias("_gval"))
    total = groups.agg(agg("_gval").alias("total"))
    groups = groups.withColumn(
        "_before_group", agg("_gval").over(Window.orderBy("_g").rowsBetween(Window.unboundedPreceding, -1)))
    prior = buckets.join(groups.select("_g", "_before_group"), "_g").select(
        "_b", combine(F.col("_in_group"), F.col("_before_group")).alias("_before_bucket"))
    within = _exclusive_running(staged, "_b", order_col, value_col, "_in_bucket", how)
    rows = (within.join(prior, "_b", "left")
            .withColumn(out_col, combine(F.col("_in_bucket"), F.col("_before_bucket")))
            .drop("_b", "_g", "_in_bucket", "_before_bucket"))
    return rows, total


def exclusive_prefix(df: DataFrame, order_col: str, value_col: str, out_col: str,
                     how: str = "max", bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Adds ``out_col``: ``how`` ('max' or 'sum') of ``value_col`` over rows with a smaller
    ``order_col``; null (max) or 0 (sum) when there is none."""
    return exclusive_prefix_with_total(df, order_col, value_col, out_col, bucket_width, how)[0]
