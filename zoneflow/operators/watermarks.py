"""What a watermarked stream does when every message is its own micro-batch.

Before message i the watermark is the greatest event time of the messages ordered before
it, minus the lateness: an exclusive running maximum over the arrival order, computed as
a distributed prefix scan (:mod:`zoneflow.operators.prefix`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.operators.prefix import BUCKET_WIDTH, exclusive_prefix
from zoneflow.schemas import DEFAULT_LATENESS_S


def watermark_before(df: DataFrame, order_col: str = "msg_id", time_col: str = "event_time",
                     lateness_s: int = DEFAULT_LATENESS_S,
                     bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Adds ``watermark`` (TIMESTAMP): the greatest event time of rows strictly before, minus the lateness.

    It is null for the first row and while no earlier row has an event time.
    """
    staged = df.withColumn("_t", F.unix_micros(F.col(time_col)))
    scanned = exclusive_prefix(staged, order_col, "_t", "_prior", "max", bucket_width)
    return scanned.withColumn("watermark", F.timestamp_micros(F.col("_prior") - lateness_s * 1_000_000)).drop("_t", "_prior")
