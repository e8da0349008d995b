"""Ingest jobs: unnest the two traces, de-duplicate within steps, pair them into typed
observations, report mismatched steps, and land and publish the observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.operators import decode, ingest
from zoneflow.schemas import EMISSION_ATTRIBUTES, OBSERVATION_FIELDS, POSITION_ATTRIBUTES
from zoneflow.session import run_dir
from zoneflow.sources.messages import publish_messages
from zoneflow.sources.tables import read_table
from zoneflow.sources.traces import MALFORMED, read_trace_steps_xml, unnest_steps

OBSERVATION_COLUMNS = ("run_id",) + OBSERVATION_FIELDS


def _traces(spark: SparkSession, folder: str):
    return read_table(spark, folder, "position_steps"), read_table(spark, folder, "emission_steps")


def read_position_trace(spark: SparkSession, folder: str) -> DataFrame:
    """One row per position entry with its step, run, time and raw attribute text."""
    return unnest_steps(read_table(spark, folder, "position_steps"), POSITION_ATTRIBUTES)


def read_emission_trace(spark: SparkSession, folder: str) -> DataFrame:
    """One row per emission entry with its step, run, time and raw attribute text."""
    return unnest_steps(read_table(spark, folder, "emission_steps"), EMISSION_ATTRIBUTES)


def dedupe_timestep_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """One position entry per (step, id): first index, last entry's attributes."""
    deduped = ingest.dedupe_step_entries(read_table(spark, folder, "position_steps"), POSITION_ATTRIBUTES)
    return deduped.select("step_id", "id", "run_id", "time", "pos", "x", "y", "speed", "lane")


def join_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Position and emission entries paired on run, time and id, raw text kept."""
    return ingest.join_trace_entries(*_traces(spark, folder)).drop("step_id")


def timestep_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Step times one trace has and the other lacks, per run."""
    return ingest.timestep_mismatches(*_traces(spark, folder))


def trace_vehicles_per_step(spark: SparkSession, folder: str) -> DataFrame:
    """Entries, distinct ids and paired ids per step in each trace."""
    return ingest.vehicles_per_step(*_traces(spark, folder))


def trace_observations(spark: SparkSession, folder: str, keep=("run_id",)) -> DataFrame:
    """Typed observations from the paired traces (last entry wins, inner join)."""
    return ingest.to_observations(ingest.join_trace_entries(*_traces(spark, folder)), keep=keep)


def first_observations(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """The first n paired observations in position-file order (the ingest record limit)."""
    if isinstance(n, bool) or not isinstance(n, int) or n < 0:
        raise ValueError(f"record limit must be a whole number >= 0, not {n!r}")
    joined = ingest.join_trace_entries(*ingest.leading_steps(*_traces(spark, folder), n))
    candidates = ingest.to_observations(joined, keep=("run_id", "step_id", "pos"))
    return ingest.first_observations(candidates, n).select(*OBSERVATION_COLUMNS)


def ingest_traces(spark: SparkSession, folder: str, target: str | None = None, limit: int | None = None) -> DataFrame:
    """Land the paired traces as an observation table and publish one JSON message each.

    With ``limit``, only the first observations in file order.

    Writes ``<target>/observations`` (Parquet), ``<target>/messages`` (one JSON value per
    line) and ``<target>/timestep_mismatches``; returns the landed observation table.
    """
    target = target or run_dir(spark, "ingest")
    position, emission = _traces(spark, folder)
    ingest.timestep_mismatches(position, emission).write.parquet(f"{target}/timestep_mismatches")
    obs = trace_observations(spark, folder) if limit is None else first_observations(spark, folder, limit)
    obs.write.parquet(f"{target}/observations")
    landed = spark.read.parquet(f"{target}/observations")
    publish_messages(decode.encode_json(landed, OBSERVATION_FIELDS), f"{target}/messages")
    return landed


def land_trace_files(spark: SparkSession, positions: str, emissions: str, target: str) -> None:
    """Land two trace XML files (or folders of ``run_id=N`` folders) as the tables the other jobs read.

    Writes ``position_steps.parquet``, ``emission_steps.parquet`` and ``malformed_steps.parquet``
    (trace, run_id, time, and the text of each step that could not be parsed) under ``target``.
    Files without a run are run 0.  ``step_id`` orders steps by run and time, to the
    millisecond.
    """
    malformed = []
    for trace, path, attributes in (("position", positions, POSITION_ATTRIBUTES), ("emission", emissions, EMISSION_ATTRIBUTES)):
        steps = read_trace_steps_xml(spark, path, attributes)
        run = F.col("run_id").cast("long") if "run_id" in steps.columns else F.lit(0).cast("long")
        step_id = F.shiftleft(run, 40) + F.round(F.col("time") * 1000).cast("long")
        read = f"{target}/{trace}_steps_read"
        steps.select(step_id.alias("step_id"), run.alias("run_id"), "time", "vehicles", MALFORMED).write.parquet(read)
        landed = spark.read.parquet(read)
        landed.where(F.col(MALFORMED).isNull()).drop(MALFORMED).write.parquet(f"{target}/{trace}_steps.parquet")
        malformed.append(landed.where(F.col(MALFORMED).isNotNull())
                         .select(F.lit(trace).alias("trace"), "run_id", "time", MALFORMED))
    malformed[0].union(malformed[1]).write.parquet(f"{target}/malformed_steps.parquet")


def ingest_trace_files(spark: SparkSession, positions: str, emissions: str, target: str, limit: int | None = None) -> DataFrame:
    """Trace XML files to typed observations, published as messages, with unreadable steps reported.

    Writes the step tables and ``malformed_steps.parquet`` under ``<target>/traces`` (see
    :func:`land_trace_files`) and then what :func:`ingest_traces` writes under ``target``.
    """
    land_trace_files(spark, positions, emissions, f"{target}/traces")
    return ingest_traces(spark, f"{target}/traces", target, limit)


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.
def _unnest_sql(table: str, attributes) -> str:
    cols = ", ".join(f"v.{a} AS {a}" for a in attributes)
    return f"""
SELECT step_id, CAST(i - 1 AS INTEGER) AS pos, run_id, time, {cols}
FROM (SELECT step_id, run_id, time, unnest(vehicles) AS v, generate_subscripts(vehicles, 1) AS i FROM {table})
"""


POSITION_ENTRIES_SQL = _unnest_sql("position_steps", POSITION_ATTRIBUTES)
EMISSION_ENTRIES_SQL = _unnest_sql("emission_steps", EMISSION_ATTRIBUTES)


def _dedupe_sql(entries_sql: str, attributes) -> str:
    others = [a for a in attributes if a != "id"]
    last = ", ".join(f"arg_max({a}, pos) AS {a}" for a in others)
    return f"""
SELECT step_id, id, any_value(run_id) AS run_id, any_value(time) AS time, CAST(min(pos) AS INTEGER) AS pos, {last}
FROM ({entries_sql}) WHERE id IS NOT NULL GROUP BY step_id, id
"""


DEDUPED_POSITIONS_SQL = _dedupe_sql(POSITION_ENTRIES_SQL, POSITION_ATTRIBUTES)
DEDUPED_EMISSIONS_SQL = _dedupe_sql(EMISSION_ENTRIES_SQL, EMISSION_ATTRIBUTES)

PAIRED_ENTRIES_SQL = f"""
SELECT p.run_id, p.time, p.id AS vehicle_id, p.pos, p.x, p.y, p.speed, p.lane,
       e.co2, e.co, e.hc, e.nox, e.pmx, e.noise
FROM ({DEDUPED_POSITIONS_SQL}) p JOIN ({DEDUPED_EMISSIONS_SQL}) e
  ON p.run_id = e.run_id AND p.time = e.time AND p.id = e.id
"""

_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '{_DECIMAL}') THEN CAST(trim({c}) AS DOUBLE) END"


def _typed_sql(extra: str = "") -> str:
    return f"""
SELECT run_id, {extra}time AS timestamp, vehicle_id, {_num('x')} AS longitude, {_num('y')} AS latitude,
       {_num('speed')} AS speed, lane, {", ".join(f"{_num(m)} AS {m}" for m in ("co2", "co", "hc", "nox", "pmx", "noise"))}
FROM (SELECT pe.*, p.step_id FROM ({PAIRED_ENTRIES_SQL}) pe
      JOIN position_steps p ON p.run_id = pe.run_id AND p.time = pe.time)
"""


TRACE_OBSERVATIONS_SQL = _typed_sql()

FIRST_OBSERVATIONS_SQL = f"""
SELECT run_id, timestamp, vehicle_id, longitude, latitude, speed, lane, co2, co, hc, nox, pmx, noise
FROM ({_typed_sql("step_id, pos, ")}) ORDER BY step_id, pos LIMIT 1000
"""

STEP_MISMATCHES_SQL = """
SELECT coalesce(p.run_id, e.run_id) AS run_id, coalesce(p.time, e.time) AS time,
       CASE WHEN e.run_id IS NULL THEN 'emission' ELSE 'position' END AS missing_from
FROM (SELECT DISTINCT run_id, time FROM position_steps) p
FULL OUTER JOIN (SELECT DISTINCT run_id, time FROM emission_steps) e ON p.run_id = e.run_id AND p.time = e.time
WHERE p.run_id IS NULL OR e.run_id IS NULL
"""

STEP_VEHICLE_COUNTS_SQL = """
WITH p AS (SELECT run_id, time, coalesce(len(vehicles), 0) AS n,
                  coalesce(list_distinct(list_filter(list_transform(vehicles, lambda v: v.id), lambda i: i IS NOT NULL)), []) AS ids
           FROM position_steps),
     e AS (SELECT run_id, time, coalesce(len(vehicles), 0) AS n,
                  coalesce(list_distinct(list_filter(list_transform(vehicles, lambda v: v.id), lambda i: i IS NOT NULL)), []) AS ids
           FROM emission_steps)
SELECT coalesce(p.run_id, e.run_id) AS run_id, coalesce(p.time, e.time) AS time,
       p.n AS position_entries, e.n AS emission_entries,
       CAST(len(p.ids) AS BIGINT) AS position_ids, CAST(len(e.ids) AS BIGINT) AS emission_ids,
       CAST(coalesce(len(list_intersect(p.ids, e.ids)), 0) AS BIGINT) AS joined
FROM p FULL OUTER JOIN e ON p.run_id = e.run_id AND p.time = e.time
"""
