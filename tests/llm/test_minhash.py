"""Fingerprint likeness against the true similarity of the shingles."""

import random

import pytest
from pyspark.sql import functions as F

from zoneflow.llm.minhash import SHINGLE_WORDS, fingerprint, likeness


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + SHINGLE_WORDS]) for i in range(max(1, len(words) - SHINGLE_WORDS + 1))}


def test_likeness_estimates_jaccard(spark):
    rng = random.Random(4)
    rows = [("", None), ("a b", "a b c"), ("A b", "a  B"), ("one", ""), (None, None), ("a b c d e", "a b c d e")]
    for share in (0, 20, 100, 300, 380, 400):
        for _ in range(5):
            words = [f"w{rng.random()}" for _ in range(800 - share)]
            rows.append((" ".join(words[:400]), " ".join(words[400 - share:])))
    frame = spark.createDataFrame(rows, "a string, b string").withColumn(
        "found", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))))
    for row in frame.collect():
        a, b = shingles(row.a), shingles(row.b)
        true = len(a & b) / len(a | b)
        assert row.found == pytest.approx(true, abs=0.15 if 0 < true < 1 else 0.06 if not true else 0), (row.a or "")[:40]
    assert frame.limit(0).collect() == []
