"""Exact duplicates by naming blocks of text.

Every text is cut into blocks of a fixed number of bytes.  All different blocks are sorted and
numbered, so a text becomes a short row of integers.  Adjacent integers are then paired, and the
different pairs sorted and numbered in turn, which halves every row until one number is left.  Two
texts have the same number after the same number of rounds exactly if they are identical.

Blocks find their number by a 128-bit hash instead of their text.  The hash is checked over all
different blocks: if two of them share one, another hash is taken, so no collision can join texts.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm.joins import join_weighted
from zoneflow.llm.storage import store
from zoneflow.sources.tables import read_table

BLOCK_BYTES = 4096


def text_blocks(text: Column, block_bytes: int = BLOCK_BYTES) -> Column:
    """The UTF-8 bytes of a text as an array of blocks; an empty text is one empty block."""
    data = text.cast("binary")
    last = F.greatest(F.ceil(F.octet_length(data) / block_bytes), F.lit(1)).cast("int") - 1
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(data, i * block_bytes + 1, F.lit(block_bytes)))


def block_hash(block: Column, attempt: int) -> list[Column]:
    """128 bits of a block, other ones for every attempt."""
    return [F.xxhash64(F.lit(2 * attempt), block).alias("h1"), F.xxhash64(F.lit(2 * attempt + 1), block).alias("h2")]


def _number(items: DataFrame, keys: list[str], kept: list[Column | str]) -> DataFrame:
    """``kept``, ``name`` and ``n`` of every different ``keys``, numbered in sorted order.

    Equal keys are in one partition, so numbers count up within partitions.  They are written once,
    as a partition that is made again may be numbered differently.
    """
    different = items.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).sortWithinPartitions(*keys)
    return store(different.select(*kept, F.monotonically_increasing_id().alias("name"), "n"), "block-names")


def _number_blocks(texts: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """(h1, h2, name, n) of every different block, and the attempt whose hash tells them apart."""
    blocks = texts.select(F.explode(text_blocks(F.col("text"), block_bytes)).alias("block"))
    for attempt in count():
        named = _number(blocks, ["block"], block_hash(F.col("block"), attempt))
        if named.groupBy("h1", "h2").count().filter("count > 1").isEmpty():
            return named, attempt


def copy_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for every row of ``documents``.

    Texts form a group if they are identical; null counts as empty.  The row with the largest id of
    each group is kept, and ``keep_id`` is its id.  Ids may repeat or be null: exactly one row of
    each group is kept, and a row without an id only if no row of its group has one.  An empty table
    gives an empty result.  Other columns are ignored.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    named, attempt = _number_blocks(texts, block_bytes)
    hashes = F.transform(text_blocks(F.col("text"), block_bytes), lambda b: F.struct(*block_hash(b, attempt)))
    rows = store(texts.select(F.monotonically_increasing_id().alias("row"), "id", F.sha2("text", 256).alias("text_sha256"),
                              hashes.alias("blocks")), "block-rows")
    longest, total = rows.agg(F.max(F.size("blocks")), F.sum(F.size("blocks"))).first()
    items = rows.select("row", F.size("blocks").alias("left"), F.posexplode("blocks").alias("pos", "b"))
    items = join_weighted(items.select("row", "left", "pos", "b.*"), named, ["h1", "h2"], "n", total or 0)
    done = items.filter("left = 1").select("row", F.lit(0).alias("level"), "name")
    for level in range(1, ((longest or 1) - 1).bit_length() + 1):
        even = F.col("pos") % 2 == 0
        half = [F.ceil(F.col("left") / 2).cast("int").alias("left"), F.floor(F.col("pos") / 2).cast("int").alias("pos")]
        pairs = store(items.filter("left > 1").groupBy("row", *half).agg(
            F.max(F.when(even, F.col("name"))).alias("first"),
            F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("second")), "block-pairs")
        named = _number(pairs, ["first", "second"], ["first", "second"])
        items = join_weighted(pairs, named, ["first", "second"], "n", total)
        done = done.union(items.filter("left = 1").select("row", F.lit(level), "name"))
    found = store(rows.drop("blocks").join(done, "row"), "text-names")
    groups = store(found.groupBy("level", "name").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("id", "row")).alias("keep")).filter("n > 1"), "text-groups")
    marked = join_weighted(found, groups, ["level", "name"], "n", total or 0, how="left")
    alone = F.col("n").isNull()
    return marked.select(
        F.col("id").alias(id_col), F.when(alone, F.col("id")).otherwise(F.col("keep.id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("keep.row") == F.col("row"))).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical texts of the whole ``documents`` table."""
    return copy_groups(read_table(spark, folder, "documents"))


# Reference SQL (DuckDB) for the job above.
IDENTICAL_TEXTS_SQL = """
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size, doc_id = max(doc_id) OVER w AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW w AS (PARTITION BY coalesce(text, ''))
"""
