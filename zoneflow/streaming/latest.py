"""The latest-results table: the result feed read from its start and upserted per
(processor, location) as messages arrive, then shown per known landmark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.operators import decode, results
from zoneflow.session import run_dir, use_utc
from zoneflow.sources.messages import stream_messages
from zoneflow.sources.tables import read_table
from zoneflow.streaming.runner import run_available, run_every

_FIELDS = results.RESULT_FIELDS


def maintain_latest(messages: DataFrame, table: str, checkpoint: str, by: str = "arrival",
                    arrival_col: str = "msg_id", every_s: float | None = None):
    """Keep the latest result per (processor, location) in ``table`` as messages arrive.

    The stream's state holds one row per key, and every micro-batch writes the whole table to
    its own ``batch_id`` folder, so readers open one folder however many batches there were (see
    :func:`read_latest`).  The folder before stays for readers that have just opened it; older
    ones of the same run are removed.  A retried batch overwrites itself.

    ``arrival_col`` orders messages by arrival; text topics have only ``broker_time``.  The job ends
    with the available messages, or with ``every_s`` looks for new ones at that interval until the
    returned query is stopped.
    """
    keep = tuple(dict.fromkeys(("msg_id", arrival_col)))
    spark, written = messages.sparkSession, []
    decoded = decode.decode_results(messages, keep=keep).where(
        F.col("processor").isNotNull() & F.col("location").isNotNull())
    order = F.col(arrival_col) if by == "arrival" else F.struct("window_end", arrival_col)
    if by == "window":
        decoded = decoded.where(F.col("window_end").isNotNull())
    latest = decoded.groupBy("processor", "location").agg(F.max_by(F.struct(*_FIELDS), order).alias("r"))
    rows = latest.select("processor", "location", *[F.col(f"r.{f}").alias(f) for f in _FIELDS])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        written.append(f"{table}/batch_id={batch_id}")
        batch.write.mode("overwrite").parquet(written[-1])
        if len(written) > 2:
            _remove_folder(spark, written.pop(0))

    writer = rows.writeStream.foreachBatch(upsert)
    return (run_available(writer, checkpoint, "complete") if every_s is None
            else run_every(writer, checkpoint, every_s, "complete"))


def _remove_folder(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The current latest-results table, as the newest batch wrote it."""
    batches = spark.read.parquet(table)
    newest = batches.agg(F.max("batch_id")).first()[0]
    return batches.where(F.col("batch_id") == F.lit(newest)).select("processor", "location", *_FIELDS)


def latest_results_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Last-arrived result per processor and known landmark, with coordinates and summary."""
    use_utc(spark)
    base = run_dir(spark, "latest-results")
    maintain_latest(stream_messages(spark, folder, "result_messages", starting="earliest"),
                    f"{base}/table", f"{base}/checkpoint")
    return results.landmark_report(read_latest(spark, f"{base}/table"), read_table(spark, folder, "landmarks"))


# Reference SQL (DuckDB): last-arrived result per key, for known landmarks, with summary.
def _dashboard_sql():
    from zoneflow.plans.serving import LAST_ARRIVED_RESULTS_SQL, RESULT_SUMMARY_SQL_EXPR
    return f"""
SELECT r.processor, r.location, l.latitude, l.longitude, r.window_start, r.window_end, r.vehicle_count,
       {RESULT_SUMMARY_SQL_EXPR.replace("processor", "r.processor").replace("location", "r.location")} AS summary
FROM ({LAST_ARRIVED_RESULTS_SQL}) r JOIN landmarks l ON l.location = r.location
"""


LANDMARK_DASHBOARD_SQL = _dashboard_sql()


def latest_results(spark: SparkSession, folder: str) -> DataFrame:
    """Per processor and location, the latest window's result, kept current as the result
    feed streams in; returns the table's current rows."""
    use_utc(spark)
    base = run_dir(spark, "latest-window-results")
    maintain_latest(stream_messages(spark, folder, "result_messages", starting="earliest"),
                    f"{base}/table", f"{base}/checkpoint", by="window")
    latest = read_latest(spark, f"{base}/table")
    return latest.select("processor", "location", *_FIELDS)
