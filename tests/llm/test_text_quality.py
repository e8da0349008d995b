"""The language model against a plain Kneser-Ney version, and ratings of labelled documents."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from zoneflow.llm.text_quality import ORDER, document_quality, rate_documents, score_documents, train_model
from zoneflow.session import run_dir
from zoneflow.sources.tables import read_table

TEXTS = ["the cat sat on the mat", "the dog sat on the log", "a cat and a dog", "that is that", "the end", "on and on and on"]


def plain_model(texts):
    counts = {ORDER: Counter()}
    for text in texts:
        padded = "\x02" * (ORDER - 1) + text
        counts[ORDER].update(padded[i:i + ORDER] for i in range(len(text)))
    for n in range(ORDER - 1, 0, -1):
        counts[n] = Counter(gram[1:] for gram in counts[n + 1])

    def discounts(table):
        n = [sum(c == i for c in table.values()) for i in range(5)]
        out = []
        for i in (1, 2, 3):
            value = i - (i + 1) * n[1] / (n[1] + 2 * n[2]) * n[i + 1] / n[i] if n[1] and n[i] else 0
            out.append(value if 0.05 <= value <= i else 0.5)
        return out

    taken = {n: discounts(table) for n, table in counts.items()}
    totals, weights = defaultdict(int), defaultdict(float)
    for n, table in counts.items():
        for gram, c in table.items():
            totals[n, gram[:-1]] += c
            weights[n, gram[:-1]] += min(c, taken[n][min(c, 3) - 1])

    def p(gram):
        n = len(gram)
        if not n:
            return 1 / (len(counts[1]) + 1)
        total = totals.get((n, gram[:-1]))
        if not total:
            return p(gram[1:])
        c = counts[n][gram]
        return (c - min(c, taken[n][min(c, 3) - 1]) if c else 0) / total + weights[n, gram[:-1]] / total * p(gram[1:])

    return p


def test_perplexity_equals_plain_version(spark):
    trusted = spark.createDataFrame([("en", t) for t in TEXTS], "lang string, text string")
    model = train_model(trusted, run_dir(spark, "test-quality"))
    p = plain_model(TEXTS)
    asked = [*TEXTS, "the hat", "zebra", "é", "thththth on"]
    frame = spark.createDataFrame([(i, "en", t) for i, t in enumerate(asked)] + [(98, "en", ""), (99, "en", None)],
                                  "doc_id long, lang string, text string")
    found = {r.doc_id: r.perplexity for r in score_documents(frame, model).collect()}
    assert found[98] is None and found[99] is None
    for i, text in enumerate(asked):
        padded = "\x02" * (ORDER - 1) + text
        logs = [math.log(p(padded[j:j + ORDER])) for j in range(len(text))]
        assert found[i] == pytest.approx(math.exp(-np.mean(logs)), rel=1e-6), text


def test_labelled_documents(spark, sf001):
    labels = {r.doc_id: r.quality for r in read_table(spark, sf001, "labels").filter("toxic = 0").collect()}
    rated = {r.doc_id: r.keep for r in document_quality(spark, sf001).collect()}
    assert len(rated) == read_table(spark, sf001, "documents").count()
    assert np.mean([rated[d] for d, q in labels.items() if q == 1]) > 0.97
    assert np.mean([rated[d] for d, q in labels.items() if q == 0]) < 0.2


def test_odd_rows(spark):
    rows = [(1, None, "some text"), (2, "xx", "other text"), (3, "en", None), (4, "en", ""), (None, "en", "no id")]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = rate_documents(frame, frame.filter("doc_id = 1"), run_dir(spark, "test-quality"))
    assert {r.doc_id: r.keep for r in found.collect()} == {1: True, 2: True, 3: False, 4: False, None: True}
    nothing = rate_documents(frame.limit(0), frame.limit(0), run_dir(spark, "test-quality"))
    assert nothing.collect() == []


def test_languages_with_the_same_letters_have_their_own_keys():
    import numpy as np

    from zoneflow.llm.text_quality import gram_keys
    codes = np.array([[97, 98]])
    assert not set(gram_keys(codes, "en")[:, 0]) & set(gram_keys(codes, "ne")[:, 0])
