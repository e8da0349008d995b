"""Streaming jobs: one-batch runs against reference SQL, restarts, and step-by-step
lateness scenarios where each delivery is its own run resumed from the checkpoint."""

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same, duck
from zoneflow.plans.ingest import TRACE_OBSERVATIONS_SQL
from zoneflow.plans.serving import LATEST_WINDOW_RESULTS_SQL
from tests.helpers import default_landmarks
from zoneflow.session import run_dir
from zoneflow.streaming import feeds as sfeeds
from zoneflow.streaming import landmark_stream as ls
from zoneflow.streaming import latest, traces
from zoneflow.streaming.runner import rows_dropped_by_watermark

WKEY = ["window_start", "window_end", "location"]


@pytest.mark.parametrize("job,sql", [
    (ls.landmark_stream_exact, ls.CLOSED_EPOCH_WINDOWS_SQL),
    (ls.landmark_stream_three_metrics, ls.CLOSED_THREE_METRIC_WINDOWS_SQL),
    (ls.landmark_stream_sliding, ls.CLOSED_SLIDING_WINDOWS_SQL),
], ids=["exact", "three_metrics", "sliding"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_landmark_stream_matches_reference(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder).toPandas(), duck(folder, sql), WKEY)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_landmark_stream_approx(spark, request, which):
    folder = request.getfixturevalue(which)
    got = ls.landmark_stream_approx(spark, folder).toPandas()
    want = duck(folder, ls.CLOSED_TEXT_WINDOWS_SQL)
    cols = [c for c in want.columns if c != "vehicle_count"]
    assert_same(got[cols], want[cols], WKEY)
    both = want.merge(got, on=WKEY, suffixes=("_x", "_a"))
    err = (both.vehicle_count_a - both.vehicle_count_x).abs()
    assert (err <= (0.15 * both.vehicle_count_x).clip(lower=1)).all()


@pytest.mark.parametrize("job,sql,key", [
    (sfeeds.land_vehicle_feed, sfeeds.LANDED_FEED_SQL, ["msg_id"]),
    (sfeeds.stream_match_landmarks, sfeeds.FEED_LANDMARK_MATCHES_SQL, ["msg_id", "landmark_id"]),
    (traces.stream_join_traces, TRACE_OBSERVATIONS_SQL, ["run_id", "timestamp", "vehicle_id"]),
    (latest.latest_results_dashboard, latest.LANDMARK_DASHBOARD_SQL, ["processor", "location"]),
    (latest.latest_results, LATEST_WINDOW_RESULTS_SQL, ["processor", "location"]),
    (traces.stream_traces_to_landmark_results, traces.CLOSED_TRACE_WINDOWS_SQL, WKEY),
], ids=["land_feed", "match_feed", "trace_join", "dashboard", "latest", "trace_windows"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_jobs_match_reference(spark, request, which, job, sql, key):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder).toPandas(), duck(folder, sql), key)


def test_landed_feed_survives_restarts(spark, sf001):
    """Deliveries landed in three runs from one checkpoint equal one uninterrupted run."""
    from zoneflow.sources.tables import read_table
    msgs = read_table(spark, sf001, "vehicle_messages")
    base = run_dir(spark, "restart-test")
    for part, cond in enumerate([F.col("msg_id") < 700, (F.col("msg_id") >= 700) & (F.col("msg_id") < 1900),
                                 F.col("msg_id") >= 1900]):
        msgs.where(cond).write.parquet(f"{base}/landing/delivery={part}")
        stream = spark.readStream.schema(msgs.schema).parquet(f"{base}/landing/*")
        sfeeds.land_feed(stream, f"{base}/table", f"{base}/checkpoint")
    got = spark.read.parquet(f"{base}/table").toPandas()
    assert_same(got, duck(sf001, sfeeds.LANDED_FEED_SQL), ["msg_id"])


# Scenario rows (time, place, vehicle); TS Times Square, BP Bryant Park, far away from both.
PLACES = {"TS": (40.7580, -73.9855), "BP": (40.7536, -73.9832), "far": (40.8, -73.9)}


def _deliver(spark, landing, step, rows):
    values = [json.dumps({"timestamp": t, "vehicle_id": v, "latitude": PLACES[p][0], "longitude": PLACES[p][1],
                          "speed": 1.0}) for t, p, v in rows]
    spark.createDataFrame([(v,) for v in values], "value string").coalesce(1).write.parquet(
        f"{landing}/step={step:03d}")


def _run_steps(spark, steps, slide_s=None):
    base = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"scenario-{uuid.uuid4().hex[:8]}")
    landmarks = default_landmarks(spark)
    emitted, dropped = [], []
    for i, rows in enumerate(steps):
        _deliver(spark, f"{base}/landing", i, rows)
        stream = spark.readStream.schema("value string").parquet(f"{base}/landing/*")
        q = ls.start_landmark_stream(stream, landmarks, f"{base}/out", f"{base}/ck", style=None, slide_s=slide_s)
        dropped.append(rows_dropped_by_watermark(q))
        out = spark.read.parquet(f"{base}/out") if os.path.exists(f"{base}/out/_spark_metadata") else None
        got = set()
        if out is not None:
            got = {(int(r.window_start.timestamp()), r.location, r.vehicle_count) for r in out.collect()}
        emitted.append(got)
    return emitted, dropped


def test_tumbling_lateness_scenario(spark):
    steps = [[(1, "TS", "a"), (2, "TS", "a"), (3, "BP", "b")], [(69, "TS", "c")], [(5, "TS", "d")],
             [(70, "TS", "e")], [(6, "TS", "f")], [(200, "far", "g")]]
    seen, dropped = _run_steps(spark, steps)
    ts, bp = "Times Square", "Bryant Park"
    assert dropped[2] == 0 and dropped[4] > 0
    assert seen[0] == seen[1] == seen[2] == set()
    assert seen[3] == {(0, ts, 2), (0, bp, 1)}
    assert seen[4] == seen[3]
    assert seen[5] == seen[3] | {(60, ts, 2)}


def test_sliding_lateness_scenario(spark):
    steps = [[(35, "TS", "a")], [(70, "far", "b")], [(40, "TS", "c")], [(200, "far", "d")]]
    seen, dropped = _run_steps(spark, steps, slide_s=30)
    ts = "Times Square"
    assert seen[0] == set()
    assert seen[1] == {(0, ts, 1)}
    assert seen[2] == seen[1]
    assert seen[3] == {(0, ts, 1), (30, ts, 2)}


def test_published_text_topic_feeds_the_landmark_stream(spark, sf0001):
    """Observations published as a text topic, streamed into the landmark job, give the batch
    statistics of the same observations for every window the final watermark closed."""
    from zoneflow.operators import decode
    from zoneflow.plans.analytics import zone_statistics
    from zoneflow.schemas import OBSERVATION_FIELDS
    from zoneflow.sources.messages import publish_messages, stream_messages
    from zoneflow.sources.tables import read_table
    base = run_dir(spark, "text-topic")
    obs = read_table(spark, sf0001, "observations")
    landmarks = read_table(spark, sf0001, "landmarks")
    publish_messages(decode.encode_json(obs, OBSERVATION_FIELDS), f"{base}/topics/vehicle-data")
    ls.start_landmark_stream(stream_messages(spark, f"{base}/topics", "vehicle-data", fmt="text"), landmarks,
                             f"{base}/out", f"{base}/ck", style=None)
    got = spark.read.parquet(f"{base}/out")
    cut = obs.agg(F.max("timestamp")).first()[0] - 10
    want = zone_statistics(obs, landmarks).where(F.unix_seconds("window_end") <= cut)
    assert want.count() > 0
    assert_same(got.toPandas(), want.toPandas(), WKEY)


def test_trace_windows_from_time_zero(spark, sf0001, tmp_path):
    from zoneflow.plans.analytics import traces_to_landmark_results
    from zoneflow.sources.tables import read_table
    first = min(read_table(spark, sf0001, t).agg({"time": "min"}).first()[0] for t in ("position_steps", "emission_steps"))
    for name in ("position_steps", "emission_steps", "landmarks"):
        table = read_table(spark, sf0001, name)
        if name != "landmarks":
            table = table.withColumn("time", table["time"] - first)
        table.write.parquet(f"{tmp_path}/{name}.parquet")

    def first_window(found):
        rows = found.filter("unix_timestamp(window_start) = 0").collect()
        return [v if isinstance(v, float) else str(v) for r in sorted(rows, key=lambda r: r.location) for v in r]

    want = first_window(traces_to_landmark_results(spark, str(tmp_path)))
    found = first_window(traces.stream_traces_to_landmark_results(spark, str(tmp_path)))
    assert want and len(found) == len(want)
    assert all(a == (pytest.approx(b, rel=1e-9) if isinstance(b, float) else b) for a, b in zip(found, want))
