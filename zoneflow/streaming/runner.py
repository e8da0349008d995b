"""Running a streaming query: over the input there is, or until it is stopped."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, checkpoint: str, output_mode: str = "append") -> StreamingQuery:
    """Start with the ``availableNow`` trigger and wait until all input is processed.

    Offsets, open windows and join state live in ``checkpoint``; a later run with the same
    checkpoint resumes where this one stopped, without reprocessing.  The trigger also runs
    the closing batch that emits windows the final watermark has passed.
    """
    query = (writer.option("checkpointLocation", checkpoint)
             .outputMode(output_mode).trigger(availableNow=True).start())
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query


def run_every(writer: DataStreamWriter, checkpoint: str, seconds: float, output_mode: str = "append") -> StreamingQuery:
    """Start a query that looks for new input every ``seconds`` and keeps running.

    Returns at once; the caller waits for the query or stops it.  A later run with the same
    checkpoint, of either kind, resumes where this one stopped.
    """
    return (writer.option("checkpointLocation", checkpoint).outputMode(output_mode)
            .trigger(processingTime=f"{round(seconds * 1000)} milliseconds").start())


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id a started query keeps in its checkpoint, the same after every restart from there."""
    return spark.read.text(f"{checkpoint}/metadata").select(F.get_json_object("value", "$.id")).first()[0]


def rows_dropped_by_watermark(query: StreamingQuery) -> int:
    """Input rows the query's stateful operators dropped as too late, over its run."""
    return sum(op.get("numRowsDroppedByWatermark", 0)
               for progress in query.recentProgress for op in progress.get("stateOperators", []))
