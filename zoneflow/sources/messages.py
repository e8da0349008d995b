"""Message topics: the observation feed and the result feed.

A topic is read as rows with a ``value`` text column: from Kafka (``fmt='kafka'``), from a landed
Parquet table of messages (``fmt='table'``), or from a folder of text files holding one value per
line (``fmt='text'``, ``<source>/<topic>`` with its subfolders).  All have ``msg_id``, ``topic_partition``,
``msg_offset`` and ``broker_time`` too.  A Kafka message's id packs its offset and partition into
one number.  Lines of text have no id or offset, and their file's time as ``broker_time``.
Values are published keyless, one message per row, to Kafka or to a text folder, so a text
folder written by one job is a topic another job can read or stream.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.sources.tables import read_table, stream_table


def _kafka_reader(reader, servers: str, topic: str, starting: str):
    return (reader.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting))


PARTITION_BITS = 16  # of a Kafka message's id


def _kafka_values(df: DataFrame) -> DataFrame:
    return df.select(
        F.shiftleft(F.col("offset").cast("long"), PARTITION_BITS).bitwiseOR(F.col("partition").cast("long")).alias("msg_id"),
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").cast("long").alias("msg_offset"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("broker_time"),
    )


def _text_values(df: DataFrame) -> DataFrame:
    return df.select(
        F.lit(None).cast("long").alias("msg_id"),
        F.lit(None).cast("int").alias("topic_partition"),
        F.lit(None).cast("long").alias("msg_offset"),
        "value",
        F.col("_metadata.file_modification_time").alias("broker_time"),
    )


def _check_starting(starting: str) -> None:
    if starting not in ("earliest", "latest"):
        raise ValueError(f"starting position must be 'earliest' or 'latest', not {starting!r}")


def read_messages(spark: SparkSession, source: str, topic: str, fmt: str = "table",
                  starting: str = "earliest") -> DataFrame:
    """Batch read of a topic's messages, values as UTF-8 text.

    ``starting='earliest'`` reads every message, redeliveries included; ``'latest'``
    reads only what arrives after the start, which for a finished feed is nothing.
    """
    _check_starting(starting)
    if fmt == "kafka":
        # A batch read ends at the latest offset, so starting there reads nothing.
        df = _kafka_reader(spark.read, source, topic, "earliest").option("endingOffsets", "latest").load()
        values = _kafka_values(df)
    elif fmt == "text":
        values = _text_values(spark.read.option("recursiveFileLookup", "true").text(f"{source.rstrip('/')}/{topic}"))
    else:
        values = read_table(spark, source, topic)
    return values.where(F.lit(False)) if starting == "latest" else values


def _newest_file(spark: SparkSession, source: str, topic: str, fmt: str, checkpoint: str) -> datetime:
    """When the newest file of a topic was written, as found on the first call for this checkpoint.

    The time is kept in the checkpoint folder, so a restart doesn't skip what came in the meantime.
    """
    kept = f"{checkpoint}/starting_after"
    try:
        return spark.read.schema("newest timestamp").parquet(kept).first()["newest"]
    except AnalysisException:  # a new checkpoint
        files = read_table(spark, source, topic) if fmt == "table" else spark.read.option(
            "recursiveFileLookup", "true").text(f"{source.rstrip('/')}/{topic}")
        newest = files.select(F.max("_metadata.file_modification_time").alias("newest"))
        newest.select(F.coalesce("newest", F.timestamp_seconds(F.lit(0))).alias("newest")).write.parquet(kept)
        return spark.read.parquet(kept).first()["newest"]


def stream_messages(spark: SparkSession, source: str, topic: str, fmt: str = "table", starting: str = "earliest",
                    max_files_per_trigger: int | None = None, checkpoint: str | None = None) -> DataFrame:
    """Streaming read of a topic's messages (Kafka, or a folder of landed message files).

    ``starting='latest'`` reads what arrives after the job's first start.  A topic of files needs the
    job's ``checkpoint`` folder for that, to remember the time.
    """
    _check_starting(starting)
    if fmt == "kafka":
        return _kafka_values(_kafka_reader(spark.readStream, source, topic, starting).load())
    if starting == "latest" and not checkpoint:
        raise ValueError(f"a {fmt} topic can only be streamed from the latest message with a checkpoint folder")
    if fmt == "text":
        reader = spark.readStream.option("recursiveFileLookup", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        files = reader.text(f"{source.rstrip('/')}/{topic}")
    else:
        files = stream_table(spark, source, topic, max_files_per_trigger)
    if starting == "latest":
        newest = _newest_file(spark, source, topic, fmt, checkpoint)
        files = files.where(F.col("_metadata.file_modification_time") > F.lit(newest))
    return _text_values(files) if fmt == "text" else files


def publish_messages(df: DataFrame, target: str, topic: str | None = None, fmt: str = "text"):
    """Publish the ``value`` column keyless: to a Kafka topic, or as a text folder.

    Works for batch and streaming frames; for a stream it returns the writer, to which
    the caller adds a checkpoint location and a trigger.
    """
    values = df.select(F.col("value").cast("string").alias("value"))
    if values.isStreaming:
        writer = values.writeStream
        if fmt == "kafka":
            return writer.format("kafka").option("kafka.bootstrap.servers", target).option("topic", topic)
        return writer.format("text").option("path", target)
    if fmt == "kafka":
        values.write.format("kafka").option("kafka.bootstrap.servers", target).option("topic", topic).save()
    else:
        values.write.mode("errorifexists").text(target)
    return None
