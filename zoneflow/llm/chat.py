"""Chat transcripts: one training text per conversation, with a mask of what to learn from.

A turn is written as::

    ### <role>: <text></turn>

and a conversation is its turns in order.  The grammar is parsed back by a deterministic
parser, also a column expression.  Each turn is first written as it is; if the parser does not
return exactly the same role and text, the turn is written again with its control strings
escaped.  A transcript therefore always parses back to its source, and ordinary text stays
readable.

Everything is a DataFrame expression.  Null texts and roles count as empty.  Turns are ordered by
``turn`` (nulls first), then role and text; repeated rows are repeated turns.  Rows without a
conversation id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "### "
ROLE_END = ": "
TURN_END = "</turn>\n"

# Control strings and what stands for them inside escaped content.  The backslash comes first
# when escaping and last when reading back, so every replacement can be undone.
ESCAPES = (("\\", "\\-"), ("</turn>", "\\+"), (":", "\\."))


def _escape(content: Column) -> Column:
    for plain, escaped in ESCAPES:
        content = F.replace(content, F.lit(plain), F.lit(escaped))
    return content


def _unescape(content: Column) -> Column:
    for plain, escaped in reversed(ESCAPES):
        content = F.replace(content, F.lit(escaped), F.lit(plain))
    return content


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(TURN_START), role, F.lit(ROLE_END), text, F.lit(TURN_END))


def parse_transcript(formatted: Column) -> Column:
    """The turns of a transcript, as an array of (role, text).

    A role that starts with a backslash marks a turn whose role and text are escaped.
    """
    bodies = F.split(formatted, r"\Q" + TURN_END + r"\E", -1)
    bodies = F.slice(bodies, 1, F.greatest(F.size(bodies) - 1, F.lit(0)))

    def turn(body: Column) -> Column:
        role = F.substring_index(F.substring(body, len(TURN_START) + 1, 1 << 30), ROLE_END, 1)
        text = F.substring(body, F.char_length(role) + len(TURN_START + ROLE_END) + 1, F.lit(1 << 30))
        escaped = role.startswith("\\")
        return F.struct(
            F.when(escaped, _unescape(F.substring(role, 2, 1 << 30))).otherwise(role).alias("role"),
            F.when(escaped, _unescape(text)).otherwise(text).alias("text"))

    return F.transform(bodies, turn)


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation from rows of (conv_id, turn, role, text).

    Returns conv_id, ``formatted`` (the transcript) and ``loss_spans``: for each turn of the role
    ``learn_from``, the UTF-8 byte range of its text in the transcript as (start, length,
    escaped).  Training computes the loss inside these ranges only.
    """
    source = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    plain = _render(F.col("role"), F.col("text"))
    source = source.withColumn("plain", plain).withColumn("read_back", parse_transcript(F.col("plain")))
    kept = F.col("read_back") == F.array(F.struct(F.col("role"), F.col("text")))
    source = source.withColumn("escaped", ~kept).withColumn(
        "body", F.when(F.col("escaped"), _escape(F.col("text"))).otherwise(F.col("text")))
    source = source.withColumn("rendered", F.when(
        F.col("escaped"), _render(F.concat(F.lit("\\"), _escape(F.col("role"))), F.col("body"))
    ).otherwise(F.col("plain")))

    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    placed = source.select(
        "conv_id", "rendered", "escaped", "role",
        F.count(F.lit(1)).over(before).alias("place"),
        F.sum(F.octet_length("rendered")).over(before).alias("end"),
        F.octet_length("body").cast("long").alias("length"))
    end = F.col("end") - len(TURN_END)
    span = F.when(F.col("role") == learn_from, F.struct(
        "place", (end - F.col("length")).alias("start"), "length", "escaped"))
    return placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "rendered"))).alias("turns"),
        F.sort_array(F.collect_list(span)).alias("spans"),
    ).select(
        "conv_id",
        F.array_join(F.col("turns.rendered"), "").alias("formatted"),
        F.transform("spans", lambda s: F.struct(s["start"], s["length"], s["escaped"])).alias("loss_spans"))


def masked_text(formatted_bytes: Column, loss_spans: Column) -> Column:
    """The source text under the loss mask, turn after turn, from the transcript's bytes."""
    def text(span: Column) -> Column:
        part = F.substring(formatted_bytes, (span["start"] + 1).cast("int"), span["length"].cast("int")).cast("string")
        return F.when(span["escaped"], _unescape(part)).otherwise(part)

    return F.array_join(F.transform(loss_spans, text), "")


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return counts and digests of what was read.

    Returns conv_id, n_turns, turns_sha256 (over role, newline, text, newline of every turn),
    loss_chars and loss_sha256 (over the text under the loss mask) and formatted_chars.
    """
    read = format_conversations(turns).select(
        "conv_id", F.char_length("formatted").cast("long").alias("formatted_chars"), "loss_spans",
        parse_transcript(F.col("formatted")).alias("read"), F.col("formatted").cast("binary").alias("formatted_bytes"))
    lines = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        masked_text(F.col("formatted_bytes"), F.col("loss_spans")).alias("learned"), "formatted_chars",
    ).select(
        "conv_id", "n_turns", "turns_sha256", F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
