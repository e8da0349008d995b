"""Streams on topics as they come: text lines without ids, Kafka results, and running on."""

import json
import os
import time

import pytest
from pyspark.errors import PySparkException

from tests.helpers import default_landmarks
from zoneflow.session import run_dir
from zoneflow.sources.messages import stream_messages
from zoneflow.streaming import feeds, latest
from zoneflow.streaming import landmark_stream as ls


def _result(vehicles, start=0, location="Times Square"):
    return json.dumps({"processor": "spark", "window_start": start, "window_end": start + 60_000,
                       "location": location, "vehicle_count": vehicles})


def _write(base, name, lines, seconds):
    os.makedirs(f"{base}/topic", exist_ok=True)
    path = f"{base}/topic/{name}"
    with open(path, "w") as f:
        f.write("\n".join(lines))
    os.utime(path, (seconds, seconds))


def test_text_topic_lands_without_message_ids(spark):
    base = run_dir(spark, "text-feed")
    _write(base, "1.txt", ['{"timestamp": 1, "vehicle_id": "a"}', "no json"], 1000)
    feed = stream_messages(spark, base, "topic", "text")
    feeds.land_feed(feed, f"{base}/table", f"{base}/c1")
    assert [(r.msg_id, r.vehicle_id) for r in spark.read.parquet(f"{base}/table").collect()] == [(None, "a")]
    feeds.split_feed(feed, f"{base}/usable", f"{base}/bad", f"{base}/counts", f"{base}/c2")
    assert spark.read.parquet(f"{base}/bad").count() >= 1


def test_latest_table_of_a_text_topic_stays_one_folder_per_reader(spark):
    base = run_dir(spark, "text-results")
    for i in range(5):
        _write(base, f"{i}.txt", [_result(i)] + [_result(9, location="Bryant Park")] * (i == 0), 1000 + i)
    feed = stream_messages(spark, base, "topic", "text", max_files_per_trigger=1)
    latest.maintain_latest(feed, f"{base}/table", f"{base}/ck", arrival_col="broker_time")
    found = {r.location: r.vehicle_count for r in latest.read_latest(spark, f"{base}/table").collect()}
    assert found == {"Times Square": 4, "Bryant Park": 9}
    assert len([f for f in os.listdir(f"{base}/table") if f.startswith("batch_id=")]) == 2


def test_files_cannot_start_at_the_latest_message(spark, sf0001):
    for source, topic, fmt in ((sf0001, "vehicle_messages", "table"), (sf0001, "any", "text")):
        with pytest.raises(ValueError):
            stream_messages(spark, source, topic, fmt, starting="latest")


def test_results_go_to_kafka(spark, sf0001):
    """Without the connector on the classpath, Spark names it as what is missing."""
    base = run_dir(spark, "kafka-results")
    with pytest.raises(PySparkException, match="(?i)kafka"):
        ls.start_landmark_stream(stream_messages(spark, sf0001, "vehicle_messages"), default_landmarks(spark),
                                 "broker:9092", f"{base}/ck", sink_format="kafka", sink_topic="results")


def test_running_stream_takes_new_messages(spark):
    base = run_dir(spark, "running")
    observation = '{"timestamp": %d, "vehicle_id": "a", "latitude": 40.7580, "longitude": -73.9855, "speed": 1}'
    _write(base, "1.txt", [observation % 5], 1000)
    query = ls.start_landmark_stream(stream_messages(spark, base, "topic", "text"), default_landmarks(spark),
                                     f"{base}/out", f"{base}/ck", style=None, every_s=0.2)
    try:
        query.processAllAvailable()
        assert query.isActive
        _write(base, "2.txt", [observation % 500], 2000)
        deadline = time.time() + 60
        while time.time() < deadline and not (os.path.exists(f"{base}/out") and spark.read.parquet(f"{base}/out").count()):
            time.sleep(0.5)
        assert [r.vehicle_count for r in spark.read.parquet(f"{base}/out").collect()] == [1]
    finally:
        query.stop()
