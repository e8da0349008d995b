"""Tables and files in the cluster's shared storage."""

from __future__ import annotations

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from zoneflow.session import run_dir


def store(table: DataFrame, name: str) -> DataFrame:
    """The table written to the cluster's shared folder and read back.

    Later steps start from the written rows.  Unlike a checkpoint, this computes them once only.
    """
    path = run_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def open_storage(uri: str) -> tuple[FileSystem, str]:
    """The file system and path of a folder given as Spark gives it (a path, file:, hdfs:, s3a:)."""
    if uri.startswith("s3a:"):
        uri = "s3:" + uri[4:]
    return FileSystem.from_uri("/" + uri[5:].lstrip("/") if uri.startswith("file:") else uri)
