"""Joins with one side that is usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 << 20
BYTES_PER_COLUMN = 24  # of numbers, in a broadcast table with its keys


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Mark a table of numbers for broadcasting if its size allows; the join's rows are the same.

    Counts the rows, so pass a table that is cheap to read.
    """
    size = table.count() * BYTES_PER_COLUMN * len(table.columns)
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


COMMON_KEYS = 1000


def join_weighted(items: DataFrame, table: DataFrame, keys: list[str], weight: str, total: int, how: str = "inner") -> DataFrame:
    """Join ``items`` with a written ``table`` that has one row per key, where a key may be very common.

    ``weight`` is a column of ``table``: how many rows of ``items`` hold the key; they add up to
    ``total`` at most.  Keys held by a thousandth of ``total`` or more, of which there are at most a
    thousand, are broadcast.  The rows left for the shuffle then have no common key.  ``how`` is
    ``inner`` or ``left``.
    """
    values = [c for c in table.columns if c not in keys]
    common = F.col(weight) * COMMON_KEYS >= total
    found = items.join(F.broadcast(table.filter(common)), keys, "left")
    rest = found.filter(F.col(weight).isNull()).drop(*values).join(table.filter(~common), keys, how)
    return found.filter(F.col(weight).isNotNull()).unionByName(rest)
