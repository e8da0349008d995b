"""Language profiles: accuracy on documents held out of training, and odd texts."""

import numpy as np
from pyspark.sql import functions as F

from zoneflow.llm.language_id import (DIMENSIONS, _letter_vector, document_languages, predict_language, profiles,
                                      train_prototypes)
from zoneflow.sources.tables import read_table


def plain_profile(text):
    letters = [ord(c) if c.isalpha() else 0 for c in f"\n{text.lower()}\n"]
    letters = [c for i, c in enumerate(letters) if c or i == 0 or letters[i - 1]]
    out = np.zeros(DIMENSIONS)
    for a, b, c in zip(letters, letters[1:], letters[2:]):
        out += np.roll(_letter_vector(a), 2) * np.roll(_letter_vector(b), 1) * _letter_vector(c)
    return out


def test_profiles_equal_plain_version():
    texts = ["", "a", "Ab, cd!", "über Öl 漢字", "1 2 3", "the the the " * 50, "".join(map(chr, range(0x4E00, 0x6000)))]
    assert np.array_equal(profiles(texts), [plain_profile(t) for t in texts])


def test_held_out_accuracy(spark, sf001):
    truth = read_table(spark, sf001, "documents").select("doc_id", "lang")
    rows = document_languages(spark, sf001).filter("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 200
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.98


def test_odd_rows_and_no_training(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "123 ...", None), (4, "hello there", "en"), (5, "bonjour là", "fr"), (6, "x", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = frame.select("doc_id", predict_language(F.col("text"), train_prototypes(frame)).alias("p"))
    assert {r.doc_id: r.p.lang for r in found.collect() if r.doc_id < 6} == {1: "und", 2: "und", 3: "und", 4: "en", 5: "fr"}
    nothing = train_prototypes(frame.limit(0))
    assert {r.p.lang for r in frame.select(predict_language(F.col("text"), nothing).alias("p")).collect()} == {"und"}
