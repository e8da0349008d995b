"""Benchmark questions in documents, also with other numbers, names or units.

Texts are turned into templates: numbers, units after numbers, and names, that is capitalised
words, become typed placeholders.  Windows of five template words are hashed, and documents
are joined with the benchmark on them.  A document that holds most windows of a question is then
checked for consistency: where the question repeats a value, the document must repeat its own
value in the same places.  That keeps re-parameterised questions apart from texts that merely
follow the same pattern.

All questions are also searched for word by word, in any case of letters.  That is the only search for
a question with hardly a word besides its values, whose template fits many texts, and for one shorter
than a window.  In scripts without spaces every character is a word.

Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm.joins import broadcast_if_small
from zoneflow.sources.tables import read_table

WINDOW_WORDS = 5
MIN_OVERLAP = 0.8
# Different ordinary words that a question needs to be known by its template.
TEMPLATE_WORDS = 3

# What parts words.  A point or comma between digits belongs to the number.  Letters fail at the first
# class, so that the looks around are made at gaps only.
_GAP = r"[^\p{L}\p{M}\p{N}](?:(?<![0-9][.,])|(?![0-9]))[^\p{L}\p{M}\p{N}]*"

# Letters of scripts that do not part words by spaces: Thai, Lao, Burmese, Khmer, Japanese and
# Chinese.  Ranges cost far less per character than names of scripts, and the first one leaves out
# all other letters at once.
_UNSPACED = (r"[\u0E00-\x{3FFFF}&&[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF"
             r"\uFF66-\uFF9F\x{20000}-\x{3FFFF}]&&[\p{L}\p{N}]]\p{M}*")

# Placeholders, which stand among the hashes of ordinary words.
NAME, NUMBER, UNIT = 1, 2, 3

# Capital letters by range: Latin, accented Latin, Greek, Cyrillic.  Comparing strings costs far
# less per word than changing their case.
_CAPITALS = (("A", "Z"), ("À", "Þ"), ("Α", "Ω"), ("Ѐ", "Я"))
_LAST = "\U0010FFFF"


def _starts_within(word: Column, first: str, last: str) -> Column:
    return word.between(first, last + _LAST)


def _is_placeholder(code: Column) -> Column:
    return code.isin(NAME, NUMBER, UNIT)


def _template(words: Column) -> Column:
    """One integer per word of an array column: a placeholder, or the word's hash."""
    def code(word: Column, place: Column) -> Column:
        name = _starts_within(word, *_CAPITALS[0])
        for letters in _CAPITALS[1:]:
            name = name | _starts_within(word, *letters)
        after_number = (place > 0) & _starts_within(F.get(words, place - 1), "0", "9")
        return (F.when(_starts_within(word, "0", "9"), F.lit(NUMBER).cast("long"))
                .when(name, F.lit(NAME).cast("long"))
                .when(_starts_within(word, "a", "z") & after_number, F.lit(UNIT).cast("long"))
                .otherwise(F.xxhash64(word)))

    return F.transform(words, code)


def _windows(codes: Column, short: bool) -> Column:
    """(at, words, window): place, length and hash of every window of an array of word codes.

    With ``short`` there are windows of every smaller length too, for questions shorter than one.
    """
    def of(words: int) -> Column:
        starts = F.slice(F.sequence(F.lit(0), F.size(codes)), 1, F.greatest(F.size(codes) - words + 1, F.lit(0)))
        return F.transform(starts, lambda i: F.struct(
            i.alias("at"), F.lit(words).alias("words"), F.xxhash64(*(F.get(codes, i + n) for n in range(words))).alias("window")))

    return F.concat(*map(of, range(1, WINDOW_WORDS + 1))) if short else of(WINDOW_WORDS)


def _coded(table: DataFrame, exact: bool) -> DataFrame:
    """(key, words, codes) from (key, text): a template, or if exact, every word's hash in any case.

    Each step has its own projection: an array used inside a lambda must be a finished column.
    """
    text = F.lower("text") if exact else F.col("text")
    text = F.regexp_replace(text, _UNSPACED, " $0 ")
    words = table.withColumn("words", F.array_remove(F.split(text, _GAP), "")).drop("text")
    return words.withColumn("codes", F.transform("words", lambda w: F.xxhash64(w)) if exact else _template(F.col("words")))


def _places(table: DataFrame, key: str, exact: bool, short: bool) -> DataFrame:
    """(key, length, at, words, window, slots) of all windows: the words that stood at placeholders."""
    rows = _coded(table, exact).select(key, "words", "codes", F.explode(_windows(F.col("codes"), short)).alias("w"))
    inside = F.arrays_zip(F.slice("words", F.col("w.at") + 1, WINDOW_WORDS).alias("word"),
                          F.slice("codes", F.col("w.at") + 1, WINDOW_WORDS).alias("code"))
    held = F.filter(inside, lambda w: _is_placeholder(w["code"]))
    return rows.select(key, F.size("words").alias("length"), "w.at", "w.words", "w.window", held["word"].alias("slots"))


def _has_words(slots: Column) -> Column:
    """Whether a window has an ordinary word."""
    return F.size(slots) < WINDOW_WORDS


def _best_copies(matches: DataFrame, min_overlap: float) -> DataFrame:
    """(doc, item, overlap, consistency) of the best copy of each question in each document.

    Takes one row per pair of equal windows.  A copy's windows keep their distance from the
    question's, give or take the words added or left out.  So a copy is looked for in stretches
    as long as the question, which overlap by half and hold no second whole copy, and also in the
    whole document, for questions with much text between their parts.
    """
    by_copy = ["doc", "item", "size", "worded", "part"]
    start, length = F.col("start"), F.col("length")
    lines = matches.withColumn("start", F.col("found_at") - F.col("at")).groupBy(
        "doc", "item", "size", "worded", "length", "start").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("slots") == F.col("found")).alias("same"),
        F.collect_list(F.struct("at", "slots", "found")).alias("windows"))
    parts = F.array(F.lit(None).cast("long"), 2 * F.floor(start / length), 2 * F.floor(start / length + 0.5) + 1)
    # Of several windows for one place, that of the longest match counts, then that with most equal values.
    chosen = (lines.withColumn("part", F.explode(parts)).withColumn("w", F.explode("windows"))
              .groupBy(*by_copy, "w.at").agg(F.max_by("w", F.struct("n", "same", -start)).alias("w")))
    pairs = F.flatten(F.collect_list(F.arrays_zip(F.col("w.slots").alias("slot"), F.col("w.found").alias("found"))))
    overlap = F.least(F.count(F.lit(1)) / F.col("size"), F.count_if(_has_words(F.col("w.slots"))) / F.col("worded"))
    copies = (chosen.groupBy(*by_copy).agg(overlap.alias("overlap"), pairs.alias("pairs"))
              .filter(F.col("overlap") >= min_overlap))
    by_copy.append("overlap")
    values = (copies.select(*by_copy, F.explode_outer("pairs").alias("pair"))
              .groupBy(*by_copy, "pair.slot", "pair.found").agg(F.count(F.lit(1)).alias("n"))
              .groupBy(*by_copy, "slot").agg(F.max("n").alias("usual"), F.sum("n").alias("n")))
    agreed = values.groupBy(*by_copy).agg((F.sum("usual") / F.sum("n")).alias("consistency"))
    best = (agreed.filter(F.col("consistency") >= min_overlap).groupBy("doc", "item")
            .agg(F.max(F.struct("overlap", "consistency")).alias("best")))
    return best.select("doc", "item", "best.overlap", "best.consistency")


def _search(source: DataFrame, items: DataFrame, min_overlap: float, exact: bool, short: bool = False) -> DataFrame:
    """(doc, item, overlap, consistency) of the questions found by template, or word by word."""
    asked = (_places(items, "item", exact, short).filter(F.col("words") == F.least("length", F.lit(WINDOW_WORDS)))
             .withColumn("has_words", _has_words(F.col("slots"))).checkpoint())
    sizes = asked.groupBy("item").agg(F.count(F.lit(1)).alias("size"), F.count_if("has_words").alias("worded"))
    wanted = asked.groupBy("item", "window", "has_words").agg(F.count(F.lit(1)).alias("times"))
    held = _coded(source, exact).select("doc", F.explode(_windows(F.col("codes"), short)["window"]).alias("window"))
    shared = (held.join(broadcast_if_small(wanted), "window").distinct().groupBy("doc", "item")
              .agg(F.sum("times").alias("all"), F.sum(F.when(F.col("has_words"), F.col("times"))).alias("of_words"))
              .join(sizes, "item")
              .filter((F.col("all") / F.col("size") >= min_overlap) & (F.col("of_words") / F.col("worded") >= min_overlap))
              .select("doc", "item", "size", "worded").checkpoint())

    # Only documents with enough shared windows are looked at again.
    suspects = source.join(shared.select("doc").distinct(), "doc", "left_semi")
    theirs = _places(suspects, "doc", exact, short).select(
        "doc", "window", F.col("at").alias("found_at"), F.col("slots").alias("found"))
    return _best_copies(shared.join(asked, "item").join(theirs, ["doc", "window"]), min_overlap)


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text", min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """(id, item, overlap, consistency): the documents that hold a benchmark question.

    ``overlap`` is the share of the question's windows found in one copy of it, or of those with
    ordinary words if that is less, and ``consistency`` the share of its values whose counterpart
    in that copy is always the same; both are at least ``min_overlap``.  Questions of fewer than
    five words, or fewer than three different ordinary ones, are found with their own values only.
    With its own values, every question is found in any case of letters.  Null texts hold nothing; rows without an id are left out; rows that
    share an id count as one document.
    """
    source = documents.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).dropna()
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).dropna()
    ordinary = F.size(F.array_distinct(F.filter("codes", lambda c: ~_is_placeholder(c))))
    kinds = (_coded(items.withColumn("whole", F.col("text")), exact=False)
             .select("item", F.col("whole").alias("text"), (ordinary >= TEMPLATE_WORDS).alias("known"), (F.size("words") < WINDOW_WORDS).alias("short"))
             .checkpoint())
    leaks = _search(source, kinds.filter("known AND NOT short").select("item", "text"), min_overlap, exact=False)
    leaks = leaks.union(_search(source, kinds.filter("NOT short").select("item", "text"), min_overlap, exact=True))
    short = kinds.filter("short").select("item", "text")
    if not short.isEmpty():
        leaks = leaks.union(_search(source, short, min_overlap, exact=True, short=True))
    leaks = leaks.groupBy("doc", "item").agg(F.max(F.struct("overlap", "consistency")).alias("best")).select("doc", "item", "best.*")
    return leaks.select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "overlap", "consistency")


def document_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a question of the ``benchmark`` table."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
