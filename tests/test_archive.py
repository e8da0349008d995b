"""The topic archive, feed counts and streams that start at the newest message."""

import json

import pytest

from tests.helpers import assert_same, duck
from zoneflow.session import run_dir
from zoneflow.sources.messages import stream_messages
from zoneflow.streaming import archive, feeds
from zoneflow.streaming.runner import run_available

SCHEMA = "topic_partition int, msg_offset long, value string"


def rows_of(spark, path):
    return sorted((r.timestamp, r.vehicle_id, r.topic_partition, r.msg_offset) for r in archive.read_archive(spark, path).collect())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_archive_equals_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    found = archive.archive_vehicle_topic(spark, folder).toPandas()
    assert_same(found, duck(folder, archive.ARCHIVED_OBSERVATIONS_SQL), list(found.columns))


def test_copies_in_other_batches_and_runs(spark):
    """Made-up deliveries: copies far apart, in one batch, and all of them again from a new checkpoint."""
    base = run_dir(spark, "archive")

    def message(t, name="a", **more):
        return json.dumps({"timestamp": t, "vehicle_id": name, **more})

    deliveries = [
        [(0, 0, message(5)), (0, 1, message(5)), (1, 0, message(4000)), (1, 1, "[]"), (1, 2, message(None))],
        [(1, 3, message(5)), (0, 2, message(5, x=1)), (0, 3, message(None)), (0, 4, message(4000, "b"))],
    ]
    expected = [(5.0, "a", 0, 0), (5.0, "a", 0, 2), (4000.0, "a", 1, 0), (4000.0, "b", 0, 4)]

    def run(checkpoint):
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", "1").parquet(f"{base}/topic")
        archive.archive_feed(stream, f"{base}/archive", f"{base}/{checkpoint}")
        found = archive.read_archive(spark, f"{base}/archive")
        assert found.where("timestamp IS NULL").count() == 1
        return sorted((r.timestamp, r.vehicle_id, r.topic_partition, r.msg_offset) for r in found.where("timestamp IS NOT NULL").collect())

    for delivery in deliveries:
        spark.createDataFrame(delivery, SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/topic")
        found = run("checkpoint")
    assert found == expected
    assert run("checkpoint") == run("another") == expected


def test_repeated_batch_is_written_once(spark):
    """The second attempt at a batch replaces the first and does not take its rows for older ones."""
    base = run_dir(spark, "archive")
    spark.createDataFrame([(0, 0, '{"timestamp": 1}')], SCHEMA).write.parquet(f"{base}/topic")
    for _ in range(2):
        stream = spark.readStream.schema(SCHEMA).parquet(f"{base}/topic")
        archive.archive_feed(stream, f"{base}/archive", f"{base}/checkpoint")
        commits = spark._jvm.org.apache.hadoop.fs.Path(f"{base}/checkpoint/commits/0")
        assert commits.getFileSystem(spark._jsc.hadoopConfiguration()).delete(commits, False)
    assert archive.read_archive(spark, f"{base}/archive").count() == 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_outcome_counts(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(feeds.split_feed_batches(spark, folder).toPandas(), duck(folder, feeds.OUTCOME_COUNTS_SQL), ["batch_start", "outcome"])


@pytest.mark.parametrize("fmt", ["text", "table"])
def test_start_at_the_newest_message(spark, fmt):
    """Only what arrives after the first start counts, also if it arrives while the job is stopped."""
    base = run_dir(spark, "newest")
    path = f"{base}/topic" + (".parquet" if fmt == "table" else "")

    def deliver(value):
        rows = spark.createDataFrame([(value,)], "value string").write.mode("append")
        rows.text(path) if fmt == "text" else rows.parquet(path)

    def run():
        stream = stream_messages(spark, base, "topic", fmt, "latest", checkpoint=f"{base}/checkpoint").select("value")
        run_available(stream.writeStream.format("parquet").option("path", f"{base}/out"), f"{base}/checkpoint")
        return sorted(r.value for r in spark.read.schema("value string").parquet(f"{base}/out").collect())

    deliver("before")
    assert run() == []
    deliver("after")
    assert run() == ["after"]
    deliver("later")
    assert run() == ["after", "later"]
    with pytest.raises(ValueError):
        stream_messages(spark, base, "topic", fmt, "latest")
