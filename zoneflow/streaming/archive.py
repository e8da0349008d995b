"""An archive of the observation topic in which every observation stands once.

The topic is delivered at least once, so the same message can come again in any partition, batch or
run.  Copies are equal byte for byte.  Each batch keeps one row per different value and leaves out
those that the archive holds already.  Equal values have equal timestamps, so the archive is laid
out by hour of simulation time and a batch only reads the hours that it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow.operators import decode
from zoneflow.schemas import OBSERVATION_FIELDS, OBSERVATION_SCHEMA
from zoneflow.session import run_dir
from zoneflow.sources.messages import stream_messages
from zoneflow.streaming.runner import query_id, run_available

FEED = "vehicle_messages"
POSITION = ("topic_partition", "msg_offset")
HOUR_S = 3600
# A batch that touches more hours than this reads the whole archive.
MAX_HOURS = 1000

ARCHIVE_SCHEMA = T.StructType([
    *OBSERVATION_SCHEMA.fields, T.StructField("topic_partition", T.IntegerType()), T.StructField("msg_offset", T.LongType()),
    T.StructField("value_sha256", T.BinaryType()), T.StructField("batch", T.StringType()), T.StructField("hour", T.LongType())])


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archived observations: the twelve fields, then partition and offset of the message that
    brought each one, the SHA-256 of its value, and the batch and hour that hold it."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive)


def different_observations(messages: DataFrame) -> DataFrame:
    """One decoded row per different JSON-object value, from the message with the lowest partition and offset."""
    decoded = decode.decode_observations(messages.withColumn("value_sha256", F.unhex(F.sha2("value", 256))),
                                         keep=(*POSITION, "value_sha256"))
    first = decoded.groupBy("value_sha256").agg(F.min_by(F.struct(*OBSERVATION_FIELDS, *POSITION), F.struct(*POSITION)).alias("m"))
    hour = F.floor(F.col("timestamp") / HOUR_S).try_cast("long")
    return first.select("m.*", "value_sha256").withColumn("hour", hour)


def archive_feed(messages: DataFrame, archive: str, checkpoint: str):
    """Append the messages' observations to ``archive``, each only if it isn't there yet.

    A restart with the same ``checkpoint`` goes on where the last run stopped.  A new checkpoint
    reads the topic again and adds only what is missing.  A batch that is repeated after a failure
    replaces what it had written.  One query at a time may write to an archive.
    """
    spark = messages.sparkSession
    spark.createDataFrame([], ARCHIVE_SCHEMA).write.mode("append").parquet(archive)

    def append(batch: DataFrame, batch_id: int) -> None:
        name = f"{query_id(spark, checkpoint)}-{batch_id}"
        found = different_observations(batch).persist()
        try:
            hours = [r["hour"] for r in found.select("hour").distinct().limit(MAX_HOURS + 1).collect()]
            held = read_archive(spark, archive).where(F.col("batch") != name)
            if len(hours) <= MAX_HOURS:
                held = held.where(F.col("hour").isin([h for h in hours if h is not None]) | F.col("hour").isNull())
            fresh = found.join(held.select("value_sha256"), "value_sha256", "left_anti")
            fresh.write.mode("overwrite").partitionBy("hour").parquet(f"{archive}/batch={name}")
        finally:
            found.unpersist()

    return run_available(messages.writeStream.foreachBatch(append), checkpoint)


def archive_vehicle_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The observation topic archived from its start, read back as the twelve typed fields."""
    base = run_dir(spark, "topic-archive")
    topic = stream_messages(spark, folder, FEED).select(*POSITION, "broker_time", "value")
    archive_feed(topic, f"{base}/archive", f"{base}/checkpoint")
    return read_archive(spark, f"{base}/archive").select(*OBSERVATION_FIELDS)


# Reference SQL (DuckDB) for the job above.
def _archived_sql() -> str:
    from zoneflow.plans.feeds import DECODED_OBSERVATIONS_SQL
    return f"""
SELECT {", ".join(OBSERVATION_FIELDS)} FROM ({DECODED_OBSERVATIONS_SQL})
WHERE msg_id IN (SELECT min(msg_id) FROM vehicle_messages GROUP BY value)
"""


ARCHIVED_OBSERVATIONS_SQL = _archived_sql()
