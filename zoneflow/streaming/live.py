"""Both landmark processors and the latest-results table, running side by side on live topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from zoneflow.operators.results import RESULT_STYLES
from zoneflow.schemas import METRICS
from zoneflow.sources.messages import stream_messages
from zoneflow.streaming.landmark_stream import start_landmark_stream
from zoneflow.streaming.latest import maintain_latest, read_latest


def start_live_dashboard(spark: SparkSession, source: str, topic: str, landmarks: DataFrame, base: str, fmt: str = "table",
                         starting: str = "latest", every_s: float = 5) -> list[StreamingQuery]:
    """Start three queries that run until they are stopped; a restart with the same ``base`` goes on.

    Two landmark processors read the observation topic, by default from its newest message on: one
    estimates vehicle counts, the other counts them exactly.  Both publish to the result topic
    ``<base>/results``, each in its own subfolder.  The third reads that topic from its start and keeps
    the result of the latest window per processor and landmark in ``<base>/latest``.
    """
    # The result topic has to be there before its first message.
    spark.createDataFrame([], "value string").write.mode("append").text(f"{base}/results")
    queries = []
    for style, count in (("text", "approx"), ("epoch", "exact")):
        processor = RESULT_STYLES[style]
        checkpoint = f"{base}/checkpoints/{processor}"
        messages = stream_messages(spark, source, topic, fmt, starting, checkpoint=checkpoint)
        queries.append(start_landmark_stream(messages, landmarks, f"{base}/results/{processor}", checkpoint, style,
                                             count=count, every_s=every_s))
    results = stream_messages(spark, base, "results", "text")
    queries.append(maintain_latest(results, f"{base}/latest", f"{base}/checkpoints/latest", by="window",
                                   arrival_col="broker_time", every_s=every_s))
    return queries


def latest_on_map(spark: SparkSession, base: str, landmarks: DataFrame) -> DataFrame:
    """The latest result of each processor at each landmark, with the landmark's coordinates."""
    places = landmarks.select("location", "latitude", "longitude")
    return read_latest(spark, f"{base}/latest").join(places, "location").select(
        "processor", "location", "latitude", "longitude", "window_start", "window_end", "vehicle_count",
        *[f"avg_{m}" for m in METRICS])
