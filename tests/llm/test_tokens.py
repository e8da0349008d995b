"""Token counts and encodings against the sentencepiece library itself."""

import hashlib
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from zoneflow.llm.encoding import document_encodings, encode_documents, normalise, piece_ends
from zoneflow.llm.pieces import load_model, read_model
from zoneflow.llm.token_counts import PrefixCounter, chars_within_budget, prefix_token_counts, tokens_in_prefix
from zoneflow.sources.tables import read_table

# Odd texts made up for the test.
TEXTS = ["", " ", "  a", "a  b ", "▁x ▁", "tab\tand\nline\r\n\n", "<s>hi</s><unk><0x0A>", "日本語 テキスト", "😀😀 é é",
         "1234567 3.14", "a" * 300, "thinthionly" * 40 + " end", "\x00 \x7f", "    def f(x):\n        return x"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=read_model())


def random_texts(n):
    rng = random.Random(5)
    parts = ["the", "ing", " ", "  ", "É", "tion", "9", "\n", "ß", "x", "über", "▁", "漢", "\U0001F600", ".", "Th"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(n)]


def test_every_prefix_has_its_exact_count(library):
    counter = PrefixCounter(read_model())
    texts = TEXTS + random_texts(300)
    for text, counts in zip(texts, counter.counts(texts)):
        expected = [len(library.encode(text[:n])) for n in range(1, len(text) + 1)]
        assert counts.tolist() == expected, text


def test_encoding_equals_the_library_and_covers_the_text(library):
    model = load_model(read_model())
    texts = TEXTS + random_texts(500)
    for text, ids in zip(texts, model.encode(texts)):
        ends = piece_ends(model, text, ids)
        assert ids.tolist() == library.encode(text), text
        spans = [(p.begin, p.end) for p in library.encode(text, return_type="proto").pieces]
        starts = [0, *ends.tolist()][:len(ends)]
        assert list(zip(starts, ends.tolist())) == spans, text


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nmt_nfkc_cf", "identity"])
def test_character_map_equals_the_library(rule):
    known = sentencepiece.SentencePieceNormalizer(rule_name=rule)
    spec = sentencepiece.sentencepiece_model_pb2.ModelProto()
    spec.ParseFromString(known.serialized_model_proto())
    for text in TEXTS + random_texts(100) + ["ﬁne ½ Ａ　b  ", "①​ x́"]:
        found, source = normalise(text.encode(), spec.normalizer_spec)
        assert found.decode() == known.normalize(text), text
        assert len(source) == len(found) + 1 and (source[1:] >= source[:-1]).all()


def test_documents(spark, odd, library):
    documents = read_table(spark, odd, "documents")
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    counted = prefix_token_counts(documents).select(
        "doc_id", "n_bytes", tokens_in_prefix(F.col("prefix_tokens"), 100).alias("head"), F.size("prefix_tokens").alias("n"),
        tokens_in_prefix(F.col("prefix_tokens"), F.size("prefix_tokens")).alias("all"),
        chars_within_budget(F.col("prefix_tokens"), 20).alias("fits"))
    rows = counted.collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        assert (row.n_bytes, row.n, row.all) == (len(text.encode()), len(text), len(library.encode(text)))
        assert row.head == len(library.encode(text[:100]))
        assert len(library.encode(text[:row.fits])) <= 20
        assert all(len(library.encode(text[:n])) > 20 for n in range(row.fits + 1, min(len(text), row.fits + 9) + 1))
    encoded = encode_documents(documents).select("doc_id", "ids", F.sha2("decoded", 256).alias("decoded")).collect()
    for row in encoded:
        ids = library.encode(texts[row.doc_id])
        assert row.ids == ids
        assert row.decoded == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_digest_of_piece_ends(spark, odd, library):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, odd, "documents").collect()}
    for row in document_encodings(spark, odd).collect():
        ends = ",".join(str(p.end) for p in library.encode(texts[row.doc_id], return_type="proto").pieces)
        assert row.ends_sha256 == hashlib.sha256(ends.encode()).hexdigest()


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id string, text string, id int")
    assert prefix_token_counts(empty).collect() == [] and encode_documents(empty).collect() == []
