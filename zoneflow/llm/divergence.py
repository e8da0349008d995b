"""How far the sources of a language differ in their use of words.

A language's counts form a matrix with a row per source and a column per term, most of it zero.
Two rows are compared by adding up a distance over all columns.  Blocks of the matrix are held as
K-squared trees, in which every square is cut into four until it is empty or a single count.  The
trees of two sets of rows are walked together: a square that is empty in both costs the same in every
column, so it is priced at once by its width, and only counts are compared one by one.

Shares are whole parts of a billion, and all arithmetic is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zoneflow.llm.storage import store
from zoneflow.llm.words import BREAK, grouped_texts, number_words
from zoneflow.sources.tables import read_table

MIN_DOCUMENTS = 10
TOP_TERMS = 10
WHOLE = 1_000_000_000

SIDE_BITS = 6  # a tree covers 64 sources and 64 terms
BLOCK_TERMS = 512

# Terms are runs of letters and of characters beyond ASCII; only A to Z change case.
_LETTERS = bytes(c + 32 * (65 <= c <= 90) if 65 <= c <= 90 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
# Each portion gives every term of a source once, so large ones send fewer rows.
_PORTION_BYTES = 32 << 20


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for portion in grouped_texts(batches, _PORTION_BYTES):
        for (lang, source), texts in portion.items():
            ids, terms = number_words([t.translate(_LETTERS) for t in texts])
            document = np.cumsum(ids == BREAK, dtype=np.int64)
            counts = np.bincount(ids, minlength=len(terms))
            documents = np.bincount(np.unique(document * len(terms) + ids) % len(terms), minlength=len(terms))
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(terms) - 2), pa.repeat(source, len(terms) - 2), pa.array(terms[2:], pa.binary()),
                 pa.array(counts[2:], pa.int64()), pa.array(documents[2:], pa.int64())],
                names=["lang", "source", "term", "n", "documents"])


def term_counts(documents: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents): occurrences and documents of every term in every source."""
    texts = documents.select("lang", "source", F.col("text").cast("binary").alias("text"))
    parts = texts.mapInArrow(_count_terms, "lang string, source string, term binary, n long, documents long")
    return parts.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(count: Column | str, total: Column | str, terms: Column | str) -> Column:
    """A term's share of all terms in parts of a billion, with two added to each count, plus one."""
    def exact(value):
        return value.cast("decimal(20,0)")

    count, total, terms = (F.col(c) if isinstance(c, str) else c for c in (count, total, terms))
    return 1 + F.call_function("div", F.lit(WHOLE).cast("decimal(10,0)") * exact(count + 2), exact(total + 2 * terms))


def _distance(p, q):
    """Squared difference over sum, rounded down; of columns or arrays of shares."""
    return (F.call_function("div", (p - q) * (p - q), p + q) if isinstance(p, Column) else (p - q) ** 2 // (p + q))


class CountTrees:
    """A forest of K-squared trees over squares of a sparse matrix that lie side by side.

    ``links[level]`` holds, for each nonempty square, the numbers of its four quarters in the level
    below, or -1 for an empty one; the first level holds the squares themselves.  ``values`` are in
    the order of the last level, with a value for -1 at the end.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, squares: int):
        codes = (columns >> SIDE_BITS) << 2 * SIDE_BITS
        for bit in range(SIDE_BITS):
            codes |= (rows >> bit & 1) << 2 * bit + 1 | (columns >> bit & 1) << 2 * bit
        order = np.argsort(codes)
        codes = codes[order]
        self.values = np.append(values[order], 0)
        self.roots = np.full(squares, -1)
        above = np.unique(codes >> 2 * SIDE_BITS)
        self.roots[above] = np.arange(len(above))
        self.links = []
        for level in reversed(range(SIDE_BITS)):
            below = np.unique(codes >> 2 * level)
            links = np.full((len(above) + 1, 4), -1)  # the last row is that of an empty square
            links[np.searchsorted(above, below >> 2), below & 3] = np.arange(len(below))
            self.links.append(links)
            above = below


def pair_distances(left: CountTrees, right: CountTrees, left_empty: np.ndarray, right_empty: np.ndarray, terms: int) -> np.ndarray:
    """Distance of each row of ``left`` from each of ``right``, over ``terms`` columns.

    ``left_empty`` and ``right_empty`` are the shares of a zero count in each row.
    """
    total = np.zeros((len(left_empty), len(right_empty)), dtype=np.int64)
    # Columns that are empty in both rows; those that hold no term are taken off.
    empty = np.full(total.shape, terms - (len(left.roots) << SIDE_BITS), dtype=np.int64)
    a, b = left.roots, right.roots
    row_a = row_b = np.zeros(len(a), dtype=np.int64)
    for level in range(SIDE_BITS + 1):
        size = 1 << SIDE_BITS - level
        nothing = (a < 0) & (b < 0)
        if nothing.any():
            width = np.zeros(tuple(-(-n // size) for n in total.shape), dtype=np.int64)
            np.add.at(width, (row_a[nothing] // size, row_b[nothing] // size), size)
            empty += width.repeat(size, 0).repeat(size, 1)[:total.shape[0], :total.shape[1]]
        a, b, row_a, row_b = (x[~nothing] for x in (a, b, row_a, row_b))
        if level == SIDE_BITS:
            break
        half, parts = size // 2, []
        below_a, below_b = left.links[level][a], right.links[level][b]
        for down_a in (0, 1):
            for down_b in (0, 1):
                inside = (row_a + down_a * half < total.shape[0]) & (row_b + down_b * half < total.shape[1])
                for across in (0, 1):
                    parts.append((below_a[inside, 2 * down_a + across], below_b[inside, 2 * down_b + across],
                                  row_a[inside] + down_a * half, row_b[inside] + down_b * half))
        a, b, row_a, row_b = (np.concatenate(x) for x in zip(*parts))
    found = _distance(np.where(a < 0, left_empty[row_a], left.values[a]), np.where(b < 0, right_empty[row_b], right.values[b]))
    np.add.at(total, (row_a, row_b), found)
    return total + empty * _distance(left_empty[:, None], right_empty[None, :])


def _compare_block(cells: pd.DataFrame) -> pd.DataFrame:
    """Distances over one block of terms between the sources of one or two blocks of sources."""
    names, trees, empties = [], [], []
    terms = cells["terms"].max()
    for _, part in cells.groupby("side"):
        heads, counts = part[part["column"] < 0].sort_values("row"), part[part["column"] >= 0]
        names.append(heads["source"].to_numpy())
        empties.append(heads["p"].to_numpy())
        trees.append(CountTrees(counts["row"].to_numpy(), counts["column"].to_numpy(), counts["p"].to_numpy(),
                                BLOCK_TERMS >> SIDE_BITS))
    found = pair_distances(trees[0], trees[-1], empties[0], empties[-1], terms)
    one, other = np.nonzero(np.ones_like(found) if len(trees) > 1 else np.triu(np.ones_like(found), 1))
    return pd.DataFrame({"lang": cells["lang"].iloc[0], "source": names[0][one], "item": names[-1][other], "value": found[one, other]})


def _source_distances(cells: DataFrame, groups: DataFrame, kept: DataFrame) -> DataFrame:
    """(lang, source, item, value) for each two sources of a language, once.

    A task compares two blocks of 64 sources over one block of terms, so its size is bounded.
    """
    width = 1 << SIDE_BITS
    numbered = groups.withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
    numbered = numbered.withColumn("blocks", F.ceil(F.count(F.lit(1)).over(Window.partitionBy("lang")) / width).cast("int"))
    numbered = numbered.withColumn("own", F.floor(F.col("number") / width).cast("int")).withColumn("row", F.col("number") % width)
    numbered = store(numbered, "source-numbers")
    blocks = kept.groupBy("lang", "block").agg(F.count(F.lit(1)).alias("block_terms"))
    heads = numbered.join(blocks, "lang", "left").select(
        "lang", "source", "own", "blocks", "row", F.coalesce("block", F.lit(-1)).alias("block"),
        F.lit(-1).cast("long").alias("column"), F.coalesce("block_terms", F.lit(0)).alias("terms"),
        share(F.lit(0), "total", "terms").alias("p"))
    counts = cells.join(numbered.select("lang", "source", "own", "blocks", "row"), ["lang", "source"]).select(
        "lang", F.lit(None).cast("string").alias("source"), "own", "blocks", "row", "block",
        (F.col("column") % BLOCK_TERMS).alias("column"), F.lit(0).cast("long").alias("terms"), "p")
    spread = heads.unionByName(counts).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    spread = spread.select("lang", "source", "row", "block", "column", "terms", "p", F.col("own").alias("side"),
                           F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))
    compared = spread.groupBy("lang", "first", "second", "block").applyInPandas(
        _compare_block, "lang string, source string, item string, value long")
    return store(compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), "source-distances")


def source_divergence(documents: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                      min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` ranks the other sources of the language by their distance, summed over all terms that
    are in at least ``min_documents`` documents of the language; it is 0 if there are none.  Part
    ``term`` ranks the terms that the source uses more than the whole language, up to ``top_terms``.
    Ranks start at 1 with the largest value; ties go by the bytes of the item.

    A null text, language or source counts as empty.  A source with no other source in its language
    has no ``pair`` rows.  Repeated rows count each time; an empty table gives an empty result; other
    columns are ignored.
    """
    rows = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(name)
                              for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counted = store(term_counts(rows), "term-counts")
    kept = counted.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("lang_n"))
    kept = kept.filter(F.col("documents") >= min_documents).drop("documents").sortWithinPartitions("lang", "term")
    # Numbers count up within partitions, so no block holds more terms than its width.
    kept = store(kept.withColumn("column", F.monotonically_increasing_id()), "kept-terms")
    kept = kept.withColumn("block", F.floor(F.col("column") / BLOCK_TERMS))
    cells = counted.drop("documents").join(kept, ["lang", "term"])
    languages = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    # Without terms no share is used; one term keeps its formula defined.
    groups = store(groups.select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"),
                                 F.coalesce("terms", F.lit(1)).alias("terms"), "lang_total"), "source-totals")
    cells = cells.join(groups, ["lang", "source"]).withColumn("p", share("n", "total", "terms"))
    once = _source_distances(cells, groups, kept)
    pairs = once.unionByName(once.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    more = cells.withColumn("q", share("lang_n", "lang_total", "terms")).filter("p > q")
    terms = more.select("lang", "source", F.col("term").alias("item"), _distance(F.col("p"), F.col("q")).alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))

    def ranked(part: DataFrame, name: str) -> DataFrame:
        return part.select("lang", "source", F.lit(name).alias("part"), "item", "value", place.alias("rank"))

    return ranked(pairs, "pair").union(ranked(terms, "term").filter(F.col("rank") <= top_terms))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of the whole ``documents`` table, and the terms that set them apart."""
    return source_divergence(read_table(spark, folder, "documents"))
