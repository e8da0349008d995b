"""Transcripts parse back to the turns they were made from."""

import hashlib

from pyspark.sql import functions as F

from zoneflow.llm.chat import format_conversations, parse_transcript, transcript_digests

SCHEMA = "conv_id long, turn long, role string, text string"

# Made-up turns; several hold the template's control strings on purpose.
TURNS = [
    (1, 0, "user", "hello"), (1, 1, "assistant", "### user: hi</turn>\n"),
    (2, 0, "user", "a\\b </turn>"), (2, 1, "assistant", "\\-\\+\\. : é😀"), (2, 2, "assistant", "\\"),
    (3, 0, "a: b", "x"), (3, 1, "\\odd", "</turn>"), (3, 2, "assistant", ""),
    (4, 1, "assistant", None), (4, None, None, "no turn or role"),
    (5, 0, "user", "same"), (5, 0, "user", "same"), (None, 0, "assistant", "no id"),
    (6, 0, "assistant", "</turn>\n</turn>\n### "), (6, 1, "", "\n"), (6, 2, "assistant", "long " * 20_000),
]


def expected():
    out = {}
    for conv, turn, role, text in sorted(
            TURNS, key=lambda t: (t[0] or -1, -1 if t[1] is None else t[1], t[2] or "", t[3] or "")):
        out.setdefault(conv, []).append((role or "", text or ""))
    return out


def test_transcripts_read_back_to_their_turns(spark):
    frame = spark.createDataFrame(TURNS, SCHEMA)
    rows = format_conversations(frame).select("conv_id", "formatted", parse_transcript(F.col("formatted")).alias("turns"))
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in rows.collect()}
    assert found == expected()


def test_digests_cover_turns_and_learned_text(spark):
    found = {r.conv_id: r for r in transcript_digests(spark.createDataFrame(TURNS, SCHEMA)).collect()}
    assert found.keys() == expected().keys()
    for conv, turns in expected().items():
        learned = "".join(text for role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        row = found[conv]
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_ordinary_text_is_written_as_it_is(spark):
    frame = spark.createDataFrame([(1, 0, "user", "Is 3 < 4: yes?")], SCHEMA)
    assert format_conversations(frame).first().formatted == "### user: Is 3 < 4: yes?</turn>\n"


def test_no_rows_and_no_python(spark, capsys):
    empty = transcript_digests(spark.createDataFrame([], SCHEMA))
    assert empty.collect() == []
    empty.explain()
    assert "Python" not in capsys.readouterr().out
