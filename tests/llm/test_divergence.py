"""Distances between sources against plain arithmetic over all terms."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from zoneflow.llm import divergence
from zoneflow.sources.tables import read_table


def plain_divergence(rows, min_documents=10, top=10):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    found = []
    for lang, in_documents in documents.items():
        kept = [t for t, n in in_documents.items() if n >= min_documents]
        sources = {s: c for (k, s), c in counts.items() if k == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return [1 + 1_000_000_000 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept]

        whole = shares(sum(sources.values(), Counter()))
        own = {s: shares(c) for s, c in sources.items()}
        for source, p in own.items():
            pairs = [(-sum((a - b) ** 2 // (a + b) for a, b in zip(p, q)), s.encode()) for s, q in own.items() if s != source]
            terms = [(-((a - b) ** 2 // (a + b)), t.encode()) for a, b, t in zip(p, whole, kept) if sources[source][t] and a > b]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(found)


def check(spark, rows, **options):
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, p int, term string")
    expected = plain_divergence(rows, **options)
    assert sorted(map(tuple, divergence.source_divergence(table, **options).collect())) == expected
    return expected


def random_rows(seed, sources, texts, words=200):
    rng = random.Random(seed)
    word = ["".join(rng.choices("abcdeÉß", k=3)) for _ in range(words)]
    return [(rng.choice(["en", "fr", None]), f"s{rng.randrange(sources)}",
             " ".join(rng.choice(word[:rng.randrange(1, words)]) + rng.choice(["", "1", "-B", "\x7f"]) for _ in range(30)))
            for _ in range(texts)]


def test_divergence_equals_plain_sums(spark):
    assert check(spark, random_rows(1, 5, 400))


def test_more_sources_and_terms_than_one_block(spark):
    assert check(spark, random_rows(2, 150, 900, 1500), min_documents=1)


def test_odd_rows(spark):
    common = [("en", "a", "Rare word")] * 10
    assert check(spark, []) == []
    assert {r[4] for r in check(spark, [("en", "a", "x"), ("en", "b", None), (None, None, "1 2 3")])} == {0}
    assert check(spark, common + [("en", None, ""), ("en", "b", "rare " * 300_000), ("de", "a", "word")])


def test_trees_equal_all_columns():
    """Every fill from an empty matrix to a full one."""
    rng = np.random.default_rng(1)
    for fill in (0, 0.01, 0.3, 1):
        sides, dense = [], []
        terms = 150
        for height in (3, 64):
            empty = rng.integers(1, 100, height)
            matrix = np.where(rng.random((height, terms)) < fill, rng.integers(1, 10**9, (height, terms)), 0)
            rows, columns = np.nonzero(matrix)
            sides.append((divergence.CountTrees(rows, columns, matrix[rows, columns], 3), empty))
            dense.append(np.where(matrix > 0, matrix, empty[:, None]))
        p, q = dense[0][:, None, :], dense[1][None, :, :]
        found = divergence.pair_distances(sides[0][0], sides[1][0], sides[0][1], sides[1][1], terms)
        assert (found == ((p - q) ** 2 // (p + q)).sum(axis=2)).all()


def test_documents(spark, odd):
    rows = [(r.lang, r.source, r.text) for r in read_table(spark, odd, "documents").collect()]
    found = divergence.document_source_divergence(spark, odd)
    assert sorted(map(tuple, found.collect())) == plain_divergence(rows)
