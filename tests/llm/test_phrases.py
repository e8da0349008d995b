"""Phrases against plain counting of all word sequences."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from zoneflow.llm import phrases
from zoneflow.sources.tables import read_table


def plain_collocations(rows, min_count, max_words, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, text = "und" if lang is None else lang, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        inside = {(p[i:j], a) for p, a in frequent.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p)}
        scored = []
        for phrase, a in frequent.items():
            if (phrase, a) in inside:
                continue
            score, _, l, r = min((1000 * a * totals[lang] // (count[phrase[:k]] * count[phrase[k:]]), k, count[phrase[:k]], count[phrase[k:]])
                                 for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        found += [(lang, rank, p.decode(), -a, l, r, totals[lang], -score)
                  for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def check(spark, rows, min_count, max_words=5, top=2000, share=0.1):
    table = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit(1)).withColumn("n", F.lit(1))
    found = phrases.collocations(table, min_count=min_count, max_words=max_words, top=top, sample_share=share)
    expected = plain_collocations(rows, min_count, max_words, top)
    assert sorted(map(tuple, found.collect())) == expected
    return expected


def random_rows(seed, texts=300):
    rng = random.Random(seed)
    words = ["the", "The", "of", "a", "é", "x\x00y", "b c", "q\x1cr"]
    gaps = [" "] * 8 + ["  ", "\t", ". ", ",", "\n", "\x0b"]
    return [(rng.choice(["en", "fr", None]), "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(60))))
            for _ in range(texts)]


def test_collocations_equal_plain_counts(spark):
    rows = random_rows(1) + [("en", None), ("en", ""), ("de", " . "), ("en", "one long piece " * 2000)]
    assert check(spark, rows, 30)
    assert len({r[0] for r in check(spark, rows, 20, max_words=3, top=4)}) == 3


def test_phrases_that_the_sample_missed(spark):
    """With an empty sample, every length needs its own pass."""
    assert check(spark, random_rows(2, 100), 10, share=0.0)


def test_full_bit_tables_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(phrases, "_bit_table", lambda found: np.full(1, 2**64 - 1, dtype=np.uint64))
    assert check(spark, random_rows(3, 100), 10)


def test_no_phrases(spark):
    assert check(spark, [], 10) == check(spark, [("en", "a b c")], 10) == []


def test_documents(spark, odd):
    table = read_table(spark, odd, "documents")
    found = phrases.document_phrases(spark, odd).collect()
    expected = plain_collocations([(r.lang, r.text) for r in table.collect()], 100, 5, 2000)
    assert sorted(map(tuple, found)) == expected and expected


def test_phrases_are_sent_once_per_core(spark, monkeypatch):
    """Many small files do not multiply the counts that tasks send."""
    plans, store = {}, phrases.store

    def kept(frame, name):
        plans[name] = frame._jdf.queryExecution().executedPlan().toString()
        return store(frame, name)

    monkeypatch.setattr(phrases, "store", kept)
    rows = [("en", b"one two three")] * 100
    found = phrases.frequent_phrases(spark.createDataFrame(rows, "lang string, text binary").repartition(40), min_count=50)
    assert {r.phrase: r.n for r in found.collect()}["one two three"] == 100
    assert f"Coalesce {spark.sparkContext.defaultParallelism}" in plans["phrase-counts"]
