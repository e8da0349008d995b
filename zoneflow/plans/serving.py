"""Jobs over the result feed: decoding, merging feeds, latest-result tables, summaries
and the comparison of the two processors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zoneflow.operators import decode, results
from zoneflow.schemas import METRIC_LABELS, METRICS
from zoneflow.session import use_utc
from zoneflow.sources.tables import read_table

FEED = "result_messages"


def _decoded(spark: SparkSession, folder: str, keep=("msg_id",)) -> DataFrame:
    use_utc(spark)
    return decode.decode_results(read_table(spark, folder, FEED), keep=keep)


def decode_result_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Result messages of either processor, bounds as instants, absent averages null."""
    return _decoded(spark, folder)


def merge_result_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """All topic partitions' result feeds as one table, each row tagged with its partition.

    Decoding is row-local, so decoding the whole topic in one scan equals decoding each
    partition's feed and unioning them by name; feeds that arrive as separate frames with
    different metric subsets are merged with :func:`zoneflow.operators.results.merge_results`.
    """
    return _decoded(spark, folder, keep=("msg_id", "topic_partition"))


def latest_results(spark: SparkSession, folder: str) -> DataFrame:
    """Per processor and location, the result of the latest window."""
    return results.latest_results(_decoded(spark, folder), by="window")


def latest_results_by_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Per processor and location, the last-arrived result, whatever its window."""
    return results.latest_results(_decoded(spark, folder), by="arrival")


def result_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Latest results with their one-line summaries."""
    latest = results.latest_results(_decoded(spark, folder), by="window")
    return results.with_summary(latest).select("processor", "location", "summary")


def processor_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and average speeds of both processors for the windows both report."""
    return results.processor_agreement(_decoded(spark, folder))


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
def _bound(field: str) -> str:
    path = f"'$.{field}'"
    text = f"json_extract_string(doc, {path})"
    return (f"CASE WHEN json_type(doc, {path}) IN ('BIGINT', 'UBIGINT') "
            f"THEN make_timestamp(CAST({text} AS BIGINT) * 1000) "
            f"WHEN json_type(doc, {path}) = 'VARCHAR' AND regexp_full_match({text}, '[+-]?[0-9]+') "
            f"THEN make_timestamp(CAST({text} AS BIGINT) * 1000) "
            f"WHEN json_type(doc, {path}) = 'VARCHAR' THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END")


def _avg(m: str) -> str:
    path = f"'$.avg_{m}'"
    return (f"CASE WHEN json_type(doc, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
            f"THEN CAST(json_extract_string(doc, {path}) AS DOUBLE) END AS avg_{m}")


DECODED_RESULTS_SQL = f"""
SELECT msg_id,
  CASE WHEN json_type(doc, '$.processor') = 'VARCHAR' THEN json_extract_string(doc, '$.processor') END AS processor,
  {_bound('window_start')} AS window_start, {_bound('window_end')} AS window_end,
  CASE WHEN json_type(doc, '$.location') = 'VARCHAR' THEN json_extract_string(doc, '$.location') END AS location,
  CASE WHEN json_type(doc, '$.vehicle_count') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract_string(doc, '$.vehicle_count') AS BIGINT) END AS vehicle_count,
  {", ".join(_avg(m) for m in METRICS)}
FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS doc FROM result_messages)
WHERE coalesce(json_type(doc) = 'OBJECT', false)
"""

MERGED_RESULT_FEEDS_SQL = DECODED_RESULTS_SQL.replace(
    "SELECT msg_id,", "SELECT msg_id, topic_partition,", 1)

_LATEST_COLS = ("processor, location, msg_id, window_start, window_end, vehicle_count, "
                + ", ".join(f"avg_{m}" for m in METRICS))

LATEST_WINDOW_RESULTS_SQL = f"""
SELECT {_LATEST_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY processor, location ORDER BY window_end DESC, msg_id DESC) AS rn
  FROM ({DECODED_RESULTS_SQL}) WHERE processor IS NOT NULL AND location IS NOT NULL AND window_end IS NOT NULL)
WHERE rn = 1
"""

LAST_ARRIVED_RESULTS_SQL = f"""
SELECT {_LATEST_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY processor, location ORDER BY msg_id DESC) AS rn
  FROM ({DECODED_RESULTS_SQL}) WHERE processor IS NOT NULL AND location IS NOT NULL)
WHERE rn = 1
"""

_LABELS = tuple(METRIC_LABELS.items())
RESULT_SUMMARY_SQL_EXPR = ("upper(processor) || ' ' || location || ' vehicles=' || coalesce(CAST(vehicle_count AS VARCHAR), 'None') || "
            + " || ".join(f"coalesce(' | {label}: ' || printf('%.2f', avg_{m}), '')" for m, label in _LABELS))

RESULT_SUMMARIES_SQL = f"SELECT processor, location, {RESULT_SUMMARY_SQL_EXPR} AS summary FROM ({LATEST_WINDOW_RESULTS_SQL})"

PROCESSOR_AGREEMENT_SQL = f"""
WITH d AS (SELECT * FROM ({DECODED_RESULTS_SQL}) WHERE processor IN ('spark', 'flink')),
last AS (SELECT * FROM (SELECT *, row_number() OVER (
           PARTITION BY processor, window_start, window_end, location ORDER BY msg_id DESC) AS rn FROM d) WHERE rn = 1)
SELECT s.window_start, s.window_end, s.location, s.vehicle_count AS spark_count, f.vehicle_count AS flink_count,
       s.vehicle_count - f.vehicle_count AS count_diff, s.avg_speed - f.avg_speed AS speed_diff
FROM (SELECT * FROM last WHERE processor = 'spark') s
JOIN (SELECT * FROM last WHERE processor = 'flink') f
  ON s.window_start IS NOT DISTINCT FROM f.window_start AND s.window_end IS NOT DISTINCT FROM f.window_end
 AND s.location IS NOT DISTINCT FROM f.location
"""


def landmark_popups(spark: SparkSession, folder: str) -> DataFrame:
    """Per known landmark: coordinates and one entry per processor with its last-arrived
    result (bounds, vehicle count, summary line), sorted by processor."""
    latest = results.latest_results(_decoded(spark, folder), by="arrival")
    return results.landmark_popups(latest, read_table(spark, folder, "landmarks"))
