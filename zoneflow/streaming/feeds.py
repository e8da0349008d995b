"""Streaming jobs over the observation feed: landing it as a typed table (with a
quarantine of unusable messages) and tagging each message with nearby landmarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.functions.timefns import event_time
from zoneflow.operators import decode, zones
from zoneflow.schemas import DEFAULT_RADIUS_M, OBSERVATION_FIELDS
from zoneflow.session import run_dir, use_utc
from zoneflow.sources.messages import stream_messages
from zoneflow.sources.tables import read_table
from zoneflow.streaming.runner import run_available

FEED = "vehicle_messages"
COUNT_PERIOD_S = 600
LANDED_COLUMNS = ("msg_id",) + OBSERVATION_FIELDS + ("event_time",)


def decoded_feed(messages: DataFrame) -> DataFrame:
    """msg_id, the twelve typed fields and event_time of every JSON-object message."""
    decoded = decode.decode_observations(messages)
    return decoded.withColumn("event_time", event_time(F.col("timestamp")))


def land_feed(messages: DataFrame, table: str, checkpoint: str):
    """Append decoded messages to a Parquet table; the file sink's log plus the checkpoint
    make a restart neither skip nor repeat a message."""
    writer = decoded_feed(messages).select(*LANDED_COLUMNS).writeStream.format("parquet").option("path", table)
    return run_available(writer, checkpoint)


def land_vehicle_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The observation feed landed as a typed table, read back."""
    use_utc(spark)
    base = run_dir(spark, "landed-feed")
    land_feed(stream_messages(spark, folder, FEED), f"{base}/table", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/table")


def split_feed(messages: DataFrame, usable: str, quarantine: str, counts: str, checkpoint: str,
               period_s: int = COUNT_PERIOD_S):
    """Per micro-batch: usable decoded messages to one table, the quarantine (with reason)
    to another, and the messages' outcomes, counted by time of arrival, to a third.

    ``counts`` is read with :func:`read_outcome_counts`, which adds up batches that share a period of
    ``period_s`` seconds, so the counts don't depend on how the stream cut its batches.  Each batch is decoded once, kept for its three writes, and split by filters.  Each
    batch overwrites its own ``batch_id`` folder, so a retried batch replaces itself.
    """
    meta = ("msg_id", "topic_partition", "msg_offset")
    period = F.window("broker_time", f"{period_s} seconds")["start"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = decode.decode_with_reason(batch.withColumn("batch_start", period), keep=(*meta, "batch_start")).persist()
        try:
            (decoded.where(F.col("reason").isNotNull()).select(*meta, "reason", "value")
             .write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}"))
            (decoded.where(F.col("reason").isNull())
             .withColumn("event_time", event_time(F.col("timestamp"))).select(*LANDED_COLUMNS)
             .write.mode("overwrite").parquet(f"{usable}/batch_id={batch_id}"))
            (decoded.groupBy("batch_start", F.coalesce("reason", F.lit("usable")).alias("outcome"))
             .agg(F.count(F.lit(1)).alias("messages"))
             .write.mode("overwrite").parquet(f"{counts}/batch_id={batch_id}"))
        finally:
            decoded.unpersist()

    return run_available(messages.writeStream.foreachBatch(write_batch), checkpoint)


def read_outcome_counts(spark: SparkSession, counts: str) -> DataFrame:
    """(batch_start, outcome, messages): messages of each period by outcome, 'usable' or why not."""
    return spark.read.parquet(counts).groupBy("batch_start", "outcome").agg(F.sum("messages").alias("messages"))


def stream_match_landmarks(spark: SparkSession, folder: str, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Each decoded message tagged with every landmark within the radius, appended to a
    checkpointed table; redelivered copies give their own rows."""
    use_utc(spark)
    base = run_dir(spark, "feed-landmarks")
    decoded = decoded_feed(stream_messages(spark, folder, FEED)).select(
        "msg_id", "vehicle_id", "latitude", "longitude", "event_time")
    matched = zones.match_landmarks(decoded, read_table(spark, folder, "landmarks"), radius_m)
    out = matched.select("msg_id", "landmark_id", "location", "distance_m", "event_time", "vehicle_id")
    run_available(out.writeStream.format("parquet").option("path", f"{base}/table"), f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/table")


# Reference SQL (DuckDB) for the jobs above.
def _decoded_sql():
    from zoneflow.plans.feeds import DECODED_OBSERVATIONS_SQL
    return DECODED_OBSERVATIONS_SQL


LANDED_FEED_SQL = f"""
SELECT *, make_timestamp(CAST(round(timestamp * 1000000) AS BIGINT)) AS event_time FROM ({_decoded_sql()})
"""

FEED_LANDMARK_MATCHES_SQL = f"""
SELECT o.msg_id, l.landmark_id, l.location,
  2 * 6371000 * asin(sqrt(pow(sin((radians(l.latitude) - radians(o.latitude)) / 2), 2)
       + cos(radians(o.latitude)) * cos(radians(l.latitude))
       * pow(sin((radians(l.longitude) - radians(o.longitude)) / 2), 2))) AS distance_m,
  o.event_time, o.vehicle_id
FROM ({LANDED_FEED_SQL}) o JOIN landmarks l
  ON 2 * 6371000 * asin(sqrt(pow(sin((radians(l.latitude) - radians(o.latitude)) / 2), 2)
       + cos(radians(o.latitude)) * cos(radians(l.latitude))
       * pow(sin((radians(l.longitude) - radians(o.longitude)) / 2), 2))) <= 200
"""


def split_feed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per ten minutes of arrival by outcome, from the feed split as it streams."""
    use_utc(spark)
    base = run_dir(spark, "feed-counts")
    split_feed(stream_messages(spark, folder, FEED), f"{base}/usable", f"{base}/quarantine", f"{base}/counts", f"{base}/checkpoint")
    return read_outcome_counts(spark, f"{base}/counts")


def quarantine_vehicle_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Split the feed as it streams: usable rows, quarantine and per-batch counts each go
    to their own table.  Returns the quarantine table (msg_id, partition, offset, reason,
    value text)."""
    use_utc(spark)
    base = run_dir(spark, "feed-split")
    split_feed(stream_messages(spark, folder, FEED), f"{base}/usable", f"{base}/quarantine",
               f"{base}/counts", f"{base}/checkpoint")
    quarantined = spark.read.parquet(f"{base}/quarantine")
    return quarantined.select("msg_id", "topic_partition", "msg_offset", "reason", "value")


def _outcome_counts_sql() -> str:
    from zoneflow.plans.feeds import QUARANTINE_SQL
    return f"""
SELECT time_bucket(INTERVAL 10 MINUTES, m.broker_time) AS batch_start, coalesce(q.reason, 'usable') AS outcome, count(*) AS messages
FROM vehicle_messages m LEFT JOIN ({QUARANTINE_SQL}) q ON m.msg_id = q.msg_id GROUP BY ALL
"""


OUTCOME_COUNTS_SQL = _outcome_counts_sql()
