"""Pollution alerts against SQL and over restarts, and changes of the published metrics."""

import json

from pyspark.sql import functions as F

from tests.helpers import assert_same, default_landmarks, duck
from zoneflow.session import run_dir
from zoneflow.streaming import alerts
from zoneflow.streaming.landmark_stream import read_published_results, start_adjustable_stream


def test_alerts_match_reference(spark, odd):
    assert_same(alerts.pollution_alerts(spark, odd).toPandas(), duck(odd, alerts.POLLUTION_ALERTS_SQL), ["location", "metric", "window_start"])


def test_alerts_do_not_depend_on_where_the_job_was_restarted(spark):
    # Made-up results: the noise alternates between 50 and 52 and jumps twice; co2 is missing at times.
    noise = [50.0, 52.0] * 8
    noise[11] = noise[14] = 60.0
    values = [json.dumps({"processor": "p", "window_start": 60_000 * i, "window_end": 60_000 * (i + 1), "location": "Here",
                          "vehicle_count": 1, "avg_noise": n} | ({"avg_co2": 5.0} if i % 2 else {})) for i, n in enumerate(noise)]
    found = []
    for cuts in ([16], [12, 16], [3, 11, 13, 16]):
        base, start = run_dir(spark, "alerts-test"), 0
        for end in cuts:
            # Latest window first: the order inside a delivery doesn't matter.
            part = spark.createDataFrame([(v,) for v in reversed(values[start:end])], "value string")
            part.coalesce(1).write.mode("append").text(f"{base}/results")
            messages = spark.readStream.text(f"{base}/results")
            alerts.start_pollution_alerts(messages, f"{base}/alerts", f"{base}/checkpoint")
            start = end
        rows = alerts.read_alerts(spark, f"{base}/alerts").select("metric", F.unix_seconds("window_start").alias("at"), "value", "usual")
        found.append(sorted(map(tuple, rows.collect())))
    # The first jump widens what is usual, so the second one passes only if it is still far above it.
    usual = sum(noise[:11]) / 11
    assert found[0][0][:3] == ("noise", 660, 60.0) and abs(found[0][0][3] - usual) < 1e-9
    assert found[0] == found[1] == found[2]


def test_published_metrics_change_without_losing_open_windows(spark):
    base, landmarks = run_dir(spark, "adjustable-test"), default_landmarks(spark)
    steps = [("speed", [(1, 1.0), (65, 2.0), (75, 4.0)]), ("speed,co", [(70, 6.0), (200, 0.0)])]
    for number, (metrics, rows) in enumerate(steps):
        values = [json.dumps({"timestamp": t, "vehicle_id": "a", "latitude": 40.7580, "longitude": -73.9855, "speed": v, "co": 10 * v})
                  for t, v in rows]
        spark.createDataFrame([(v,) for v in values], "value string").write.parquet(f"{base}/landing/step={number}")
        stream = spark.readStream.schema("value string").parquet(f"{base}/landing/*")
        start_adjustable_stream(stream, landmarks, f"{base}/out", f"{base}/checkpoint", "epoch", metrics)
    found = read_published_results(spark, f"{base}/out", "epoch").select("window_start", "avg_speed", "avg_co").collect()
    assert sorted(map(tuple, found)) == [(0, 1.0, None), (60_000, 4.0, 40.0)]
