"""Position and emission traces: nested step tables and raw trace XML.

A trace is a sequence of ``timestep`` elements, each holding ``vehicle`` entries whose
attributes are text.  Both readers give one row per vehicle entry tagged with its step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow.schemas import POSITION_ATTRIBUTES


def unnest_steps(steps: DataFrame, attributes: tuple[str, ...]) -> DataFrame:
    """One row per element of each step's ``vehicles`` list, with its 0-based ``pos``.

    Null or empty lists give no row; repeated ids and null ids are kept; text is unchanged.
    Row-local (no shuffle): each step row expands in place.
    """
    return steps.select(
        "step_id", "run_id", "time",
        F.posexplode("vehicles").alias("pos", "v"),
    ).select(
        "step_id", F.col("pos").cast("int").alias("pos"), "run_id", "time",
        *[F.col(f"v.{a}").alias(a) for a in attributes],
    )


# Holds the text of a step that could not be parsed.
MALFORMED = "malformed"


def _step_schema(attributes: tuple[str, ...], entry_tag: str) -> T.StructType:
    entry = T.StructType([T.StructField(f"_{a}", T.StringType(), True) for a in attributes])
    return T.StructType([
        T.StructField("_time", T.DoubleType(), True),
        T.StructField(entry_tag, T.ArrayType(entry), True),
        T.StructField(MALFORMED, T.StringType(), True),
    ])


def _step_texts(spark: SparkSession, path: str, row_tag: str, entry_tag: str, stream: bool, partitions: str) -> DataFrame:
    """Partition columns and ``step``, the text of each step without the spaces around it.

    Files are cut at every opening tag, so each record but a file's first is one step, and a large
    file is read by many tasks.  The last step of a file ends at the end tag of the root.
    """
    if stream:
        schema = "value string" + (f", {partitions}" if partitions else "")
        records = spark.readStream.schema(schema).option("lineSep", f"<{row_tag}").text(path)
    else:
        records = spark.read.option("lineSep", f"<{row_tag}").text(path)
    partition_cols = [c for c in records.columns if c != "value"]
    root_end = rf"\s*(?:</(?!(?:{row_tag}|{entry_tag})\s*>)[^<>]+>\s*)?$"
    step = F.concat(F.lit(f"<{row_tag}"), F.regexp_replace("value", root_end, ""))
    # What follows the tag's name: an attribute, or the end of the tag.
    return records.where(F.col("value").rlike(r"^(?:\s+[^<\s]|[/>])")).select(*partition_cols, step.alias("step"))


def _step_time(step: str = "step"):
    return F.regexp_extract(step, r"^[^<>]*?<[^<>]*?\btime\s*=\s*[\"']([^\"']*)[\"']", 1).try_cast("double")


def read_trace_steps_xml(spark: SparkSession, path: str,
                         attributes: tuple[str, ...] = POSITION_ATTRIBUTES,
                         row_tag: str = "timestep", entry_tag: str = "vehicle",
                         stream: bool = False, partitions: str = "") -> DataFrame:
    """Read trace XML files of any size, one row per ``timestep`` element, empty ones included.

    Each step is parsed by itself with a declared schema, attributes as text with their spaces kept.
    Partition folders in ``path`` (such as ``run_id=7``) become columns; a stream (``stream=True``)
    reads new files as they land and names those columns in ``partitions``, such as ``"run_id int"``.

    Columns: partition columns, time, ``vehicles`` (a list of attribute structs, null for an empty
    step) and ``malformed``, the text of a step that is not one well-formed element with a numeric
    time: a broken entry, or a missing end because the file was cut off.  Such a step has null
    vehicles, and its neighbours are unharmed.
    """
    steps = _step_texts(spark, path, row_tag, entry_tag, stream, partitions)
    partition_cols = [c for c in steps.columns if c != "step"]
    options = {"rowTag": row_tag, "ignoreSurroundingSpaces": "false", "attributePrefix": "_",
               "mode": "PERMISSIVE", "columnNameOfCorruptRecord": MALFORMED}
    parsed = steps.select(*partition_cols, "step", F.from_xml("step", _step_schema(attributes, entry_tag), options).alias("s"))
    # The parser does not mind a missing end, or more text after it.
    close = f"</{row_tag}>"
    whole = F.col("step").rlike(r"^<[^<>]*/>$") | (F.locate(close, F.col("step")) == F.length("step") - len(close) + 1)
    broken = ~whole | F.col(f"s.{MALFORMED}").isNotNull() | F.col("s._time").isNull()
    entries = F.transform(F.col(f"s.{entry_tag}"), lambda v: F.struct(*[v[f"_{a}"].alias(a) for a in attributes]))
    return parsed.select(
        *partition_cols, F.coalesce("s._time", _step_time()).alias("time"), F.when(~broken, entries).alias("vehicles"),
        F.when(broken, F.col("step")).alias(MALFORMED))


def read_trace_xml(spark: SparkSession, path: str,
                   attributes: tuple[str, ...] = POSITION_ATTRIBUTES,
                   row_tag: str = "timestep", entry_tag: str = "vehicle",
                   stream: bool = False, partitions: str = "") -> DataFrame:
    """Read trace XML files of any size, one row per ``vehicle`` element.

    Steps are read by :func:`read_trace_steps_xml`, which also reports those it cannot parse.
    Columns: partition columns, time, pos, then ``attributes``.
    """
    steps = read_trace_steps_xml(spark, path, attributes, row_tag, entry_tag, stream, partitions)
    partition_cols = [c for c in steps.columns if c not in ("time", "vehicles", MALFORMED)]
    return steps.select(*partition_cols, "time", F.posexplode("vehicles").alias("pos", "v")).select(
        *partition_cols, "time", F.col("pos").cast("int").alias("pos"), *[F.col(f"v.{a}").alias(a) for a in attributes])


def read_trace_step_times(spark: SparkSession, path: str, row_tag: str = "timestep", entry_tag: str = "vehicle",
                          stream: bool = False, partitions: str = "") -> DataFrame:
    """One row per ``timestep`` element of trace XML files: partition columns, ``time`` and
    ``self_closing`` (an empty ``<timestep .../>``), without parsing the entries."""
    steps = _step_texts(spark, path, row_tag, entry_tag, stream, partitions)
    return steps.select(*[c for c in steps.columns if c != "step"], _step_time().alias("time"),
                        F.col("step").rlike(r"^<[^<>]*/>").alias("self_closing"))
