"""Observation feed jobs against reference SQL, on clean and odd tables."""

import pytest


def test_replay_with_small_buckets(spark, sf001):
    """The bucketed prefix maximum equals the plain running maximum for any bucket width."""
    from pyspark.sql import functions as F

    from zoneflow.operators import watermarks
    df = spark.createDataFrame(
        [(i, float(t) if t is not None else None) for i, t in
         enumerate([5, None, 3, 40, 12, None, 90, 60, 61, 200, 150, 10])], "msg_id long, t double"
    ).withColumn("event_time", F.timestamp_seconds("t"))
    for width in (1, 2, 3, 5, 100):
        got = {r.msg_id: r.watermark for r in watermarks.watermark_before(df, bucket_width=width).collect()}
        best = None
        for r in sorted(df.collect(), key=lambda r: r.msg_id):
            expect = best
            w = got[r.msg_id]
            if expect is None:
                assert w is None
            else:
                assert (expect - w).total_seconds() == 10
            if r.event_time is not None and (best is None or r.event_time > best):
                best = r.event_time
