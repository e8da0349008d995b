"""Groups of identical texts against SQL and plain grouping."""

from itertools import product

from pyspark.sql import functions as F

from tests.helpers import assert_same, duck
from zoneflow.llm import exact_dedup

SCHEMA = "doc_id long, text string, row int, kept string"


def groups(spark, rows, **options):
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA)
    return sorted(map(tuple, exact_dedup.copy_groups(table, **options).collect()), key=str)


def test_documents_equal_sql(spark, odd):
    found = exact_dedup.document_copies(spark, odd).toPandas()
    assert_same(found, duck(odd, exact_dedup.IDENTICAL_TEXTS_SQL), ["doc_id"])


def test_texts_of_few_blocks(spark):
    """All texts of up to seven letters, each twice, in blocks of one and two bytes."""
    texts = ["".join(t) for n in range(8) for t in product("ab", repeat=n)]
    for size in (1, 2):
        found = groups(spark, [(i, t) for i, t in enumerate(texts + texts)], block_bytes=size)
        assert all(keep == doc % len(texts) + len(texts) and n == 2 and kept == (doc == keep)
                   for doc, keep, n, kept, _ in found) and len(found) == 2 * len(texts)


def test_odd_rows(spark):
    long = "é" * 700_000
    rows = [(1, None), (2, ""), (None, ""), (3, " "), (5, long), (4, long), (6, long + "x"), (7, "a"), (7, "a"),
            (None, "b"), (None, "b"), (8, "A")]
    found = groups(spark, rows)
    assert len(found) == len(rows) and sum(r[3] for r in found) == 7
    by_id = {(r[0], r[1], r[2]) for r in found}
    assert by_id == {(1, 2, 3), (2, 2, 3), (None, 2, 3), (3, 3, 1), (5, 5, 2), (4, 5, 2), (6, 6, 1), (7, 7, 2),
                     (None, None, 2), (8, 8, 1)}
    assert groups(spark, []) == []


def test_hash_that_collides_is_replaced(spark, monkeypatch):
    sound = exact_dedup.block_hash

    def weak(block, attempt):
        return sound(block, attempt) if attempt else [F.lit(0).alias("h1"), F.lit(0).alias("h2")]

    monkeypatch.setattr(exact_dedup, "block_hash", weak)
    assert [r[2] for r in groups(spark, [(1, "a"), (2, "b"), (3, "a")])] == [2, 1, 2]
