"""The stages of the corpus pipeline, on made-up documents and on a table with odd rows."""

import pytest

from zoneflow.sources.tables import read_table

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_each_stage_takes_effect(spark, tmp_path):
    question = "How many green boats did the seven old fishermen sell at the harbour before the storm began"
    rows = [(1, "The quick brown fox jumps over the lazy dog again and again", "en", "a", 0),
            (2, "The quick brown fox jumps over the lazy dog again and again", "en", "b", 0),
            (3, "12345 67890", None, "c", 0), (4, None, "en", "d", 0), (5, f"Here it comes. {question}", None, "e", 0),
            (6, "the made-up password = hunter2hunter2 stands here", "en", "f", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = read_table(spark, str(tmp_path), "documents"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        found = stage(spark, docs, str(tmp_path))
        assert number == 4 or found.columns == docs.columns
        found.write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        kept.append(sorted(r.doc_id for r in docs.collect()))
        if number == 3:
            assert {r.doc_id: r.text for r in docs.collect()}[6] == "the made-up [secret] stands here"
    assert kept == [[1, 2, 5, 6], [1, 5, 6], [1, 6], [1, 6], [1, 6]]


def test_languages_are_predicted_once(spark):
    """The filter on the language found takes the same prediction as the column."""
    docs = spark.createDataFrame([(1, "The quick brown fox", "en", "a", 0), (2, "o cão", None, "b", 0), (3, "123", None, "c", 0)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    found = corpus_pipeline.identify_language(spark, docs, "")
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert sorted((r.doc_id, r.lang) for r in found.collect()) == [(1, "en"), (2, "en")]


def test_table_without_languages(spark):
    rows = [(1, "The quick brown fox", None, "a", 0), (2, "12345", None, "b", 0), (3, None, None, "c", 0), (4, "são", None, "d", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == [(1, None), (4, None)]


def test_odd_table(spark, odd):
    assert 0 < corpus_pipeline.run(spark, odd).count() < 1000
