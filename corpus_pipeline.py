"""Clean a document corpus and encode it for training.

``python corpus_pipeline.py FOLDER OUTPUT`` reads ``FOLDER/documents.parquet`` and
``FOLDER/benchmark.parquet`` and writes the encoded documents to ``OUTPUT``.  Every stage takes
what the one before has kept, and is written to the cluster's shared folder before the next.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm import decontaminate, encoding, language_id, secret_scan, simhash
from zoneflow.session import build_session, run_dir
from zoneflow.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language; name the language where the table does not.

    If the table names no language at all, there is nothing to learn from, and every document with
    a letter stays as it is.
    """
    prototypes = language_id.train_prototypes(docs)
    if not prototypes:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("found", language_id.predict_language(F.col("text"), prototypes)["lang"])
    kept = found.filter(F.col("found") != language_id.UNKNOWN)
    return kept.withColumn("lang", F.coalesce("lang", "found")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    leaks = decontaminate.benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets inside texts; every document stays."""
    text = secret_scan.redact_secrets(F.col("text"))
    return docs.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document and the source bytes that each piece covers."""
    return encoding.encode_documents(docs).select("doc_id", "ids", "ends")


STAGES = [
    ("language ID", identify_language),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
