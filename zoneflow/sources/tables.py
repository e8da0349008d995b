"""Parquet tables laid out as ``<folder>/<name>.parquet`` (a file or a folder of parts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zoneflow.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table; filters and projections push down into the scan."""
    reader = spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    return reader.parquet(table_path(folder, name))


def _exact_glob(path: str) -> str:
    # The file stream source lists a folder or a glob, not a single file.  Bracketing the
    # last character gives a glob that matches exactly this path, file or folder.
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table's files with its declared (batch-read) schema, never inferred."""
    path = table_path(folder, name)
    # Files in subfolders are streamed too; what the folders' names say is no column of the stream.
    schema = TABLE_SCHEMAS.get(name) or spark.read.option("recursiveFileLookup", "true").parquet(path).schema
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_exact_glob(path))
