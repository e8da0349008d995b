"""The streaming landmark job: decode the observation feed, watermark with a lateness,
match landmarks, aggregate event-time windows and publish each closed window once.

Results go out as JSON messages in the text style (tag 'spark', UTC text bounds) or the
epoch style (tag 'flink', epoch-millisecond bounds), or as a typed Parquet table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow.operators import decode, results, windows
from zoneflow.plans.analytics import zone_statistics
from zoneflow.schemas import DEFAULT_LATENESS_S, DEFAULT_RADIUS_M, DEFAULT_WINDOW_S
from zoneflow.session import run_dir, use_utc
from zoneflow.sources.messages import publish_messages, stream_messages
from zoneflow.sources.tables import read_table
from zoneflow.streaming.runner import run_available, run_every

FEED = "vehicle_messages"


def landmark_results_stream(messages: DataFrame, landmarks: DataFrame, radius_m: float = DEFAULT_RADIUS_M,
                            window_s: int = DEFAULT_WINDOW_S, slide_s: int | None = None,
                            attributes: str | None = None, count: str = "exact",
                            lateness_s: int = DEFAULT_LATENESS_S) -> DataFrame:
    """Streaming landmark statistics of a message stream (``value`` holds the JSON)."""
    metrics = windows.parse_metrics(attributes)
    decoded = decode.decode_observations(messages, keep=())
    return zone_statistics(decoded, landmarks, radius_m, window_s, slide_s, metrics, count, lateness_s)


def result_message_schema(style: str, metrics) -> T.StructType:
    bound = T.StringType() if style == "text" else T.LongType()
    return T.StructType(
        [T.StructField("processor", T.StringType()), T.StructField("window_start", bound),
         T.StructField("window_end", bound), T.StructField("location", T.StringType()),
         T.StructField("vehicle_count", T.LongType())]
        + [T.StructField(f"avg_{m}", T.DoubleType()) for m in metrics])


def start_landmark_stream(messages: DataFrame, landmarks: DataFrame, sink: str, checkpoint: str,
                          style: str | None = "text", attributes: str | None = None, count: str = "exact",
                          window_s: int = DEFAULT_WINDOW_S, slide_s: int | None = None,
                          radius_m: float = DEFAULT_RADIUS_M, lateness_s: int = DEFAULT_LATENESS_S,
                          sink_format: str = "text", sink_topic: str | None = None, every_s: float | None = None):
    """Publish closed windows as JSON (``style``) or append them to a Parquet table (None).

    JSON goes to the text folder ``sink``, or with ``sink_format='kafka'`` to ``sink_topic`` on
    the brokers ``sink``.  The job runs over all available messages and ends, or with ``every_s``
    looks for new ones at that interval until the returned query is stopped.
    """
    metrics = windows.parse_metrics(attributes)
    stats = landmark_results_stream(messages, landmarks, radius_m, window_s, slide_s,
                                    ",".join(metrics), count, lateness_s)
    if style is None:
        writer = stats.writeStream.format("parquet").option("path", sink)
    else:
        formatted = results.format_results(stats, style, metrics=metrics)
        writer = publish_messages(decode.encode_json(formatted, formatted.columns), sink, sink_topic, sink_format)
    return run_available(writer, checkpoint) if every_s is None else run_every(writer, checkpoint, every_s)


def start_adjustable_stream(messages: DataFrame, landmarks: DataFrame, sink: str, checkpoint: str, style: str = "text",
                            attributes: str | None = None, every_s: float | None = None):
    """Publish closed windows as JSON with the metrics in ``attributes``, which a restart may change.

    The open windows in the checkpoint hold all metrics, whichever are published, so after a change
    the next windows have the new ones over all their rows.  Each batch writes its own folder of
    ``sink``; a batch that is run again writes the same folder.
    """
    metrics = windows.parse_metrics(attributes)
    stats = landmark_results_stream(messages, landmarks)

    def publish(batch: DataFrame, batch_id: int) -> None:
        formatted = results.format_results(batch, style, metrics=metrics)
        decode.encode_json(formatted, formatted.columns).write.mode("overwrite").text(f"{sink}/batch_id={batch_id}")

    writer = stats.writeStream.foreachBatch(publish)
    return run_available(writer, checkpoint) if every_s is None else run_every(writer, checkpoint, every_s)


def read_published_results(spark: SparkSession, sink: str, style: str, attributes: str | None = None) -> DataFrame:
    """The result messages a run published, decoded into their typed columns."""
    metrics = windows.parse_metrics(attributes)
    schema = result_message_schema(style, metrics)
    return spark.read.text(sink).select(F.from_json("value", schema).alias("r")).select("r.*")


def _run(spark: SparkSession, folder: str, name: str, style: str | None, count: str = "exact",
         attributes: str | None = None, slide_s: int | None = None) -> DataFrame:
    use_utc(spark)
    base = run_dir(spark, name)
    metrics = windows.parse_metrics(attributes)
    checkpoint = f"{base}/checkpoint-{'-'.join(metrics)}"
    messages = stream_messages(spark, folder, FEED)
    start_landmark_stream(messages, read_table(spark, folder, "landmarks"), f"{base}/out", checkpoint,
                          style, attributes, count, slide_s=slide_s)
    if style is None:
        return spark.read.parquet(f"{base}/out")
    return read_published_results(spark, f"{base}/out", style, attributes)


def landmark_stream_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Text-style results with approximate vehicle counts, each window once after 10 s lateness."""
    return _run(spark, folder, "landmark-stream-approx", "text", count="approx")


def landmark_stream_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Epoch-style results with exact vehicle counts, each window once after 10 s lateness."""
    return _run(spark, folder, "landmark-stream-exact", "epoch")


def landmark_stream_three_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Epoch-style results for speed, CO2 and noise only (own checkpoint per metric list)."""
    return _run(spark, folder, "landmark-stream-metrics", "epoch", attributes="speed,co2,noise")


def landmark_stream_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """60 s windows sliding by 30 s, exact counts, written as a typed table."""
    return _run(spark, folder, "landmark-stream-sliding", None, slide_s=30)


# Reference SQL (DuckDB): the windows a one-batch run emits are the batch statistics over
# the decoded feed whose end is at most the greatest decoded event time minus 10 s.
def closed_windows_sql(style: str | None, metrics=None, slide_s: int | None = None) -> str:
    from zoneflow.plans.analytics import window_stats_sql
    from zoneflow.plans.feeds import DECODED_OBSERVATIONS_SQL
    from zoneflow.schemas import METRICS
    metrics = metrics or METRICS
    stats = window_stats_sql(f"({DECODED_OBSERVATIONS_SQL})", slide_s=slide_s, metrics=metrics)
    cut = (f"epoch_us(window_end) <= (SELECT max(CAST(round(timestamp * 1000000) AS BIGINT)) "
           f"FROM ({DECODED_OBSERVATIONS_SQL})) - 10000000")
    avgs = ", ".join(f"avg_{m}" for m in metrics)
    if style == "epoch":
        head = "'flink' AS processor, epoch_ms(window_start) AS window_start, epoch_ms(window_end) AS window_end"
    elif style == "text":
        head = ("'spark' AS processor, strftime(window_start, '%Y-%m-%d %H:%M:%S') AS window_start, "
                "strftime(window_end, '%Y-%m-%d %H:%M:%S') AS window_end")
    else:
        head = "window_start, window_end"
    return f"SELECT {head}, location, vehicle_count, {avgs} FROM ({stats}) WHERE {cut}"


CLOSED_EPOCH_WINDOWS_SQL = closed_windows_sql("epoch")
CLOSED_TABLE_WINDOWS_SQL = closed_windows_sql(None)
CLOSED_TEXT_WINDOWS_SQL = closed_windows_sql("text")
CLOSED_THREE_METRIC_WINDOWS_SQL = closed_windows_sql("epoch", ("speed", "co2", "noise"))
CLOSED_SLIDING_WINDOWS_SQL = closed_windows_sql(None, slide_s=30)
