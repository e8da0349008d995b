"""Fixed phrases of each language, found by sampling.

A phrase can only be frequent if the phrases without its first and without its last word are.  A
sample of the documents proposes phrases that are frequent in it.  One pass over all documents then
counts the proposed phrases and their border: all phrases that are not proposed themselves but whose
two shorter phrases are.  Border phrases that turn out frequent were missed by the sample, and another
pass counts all longer phrases that they make possible.

These passes count phrases by a short hash, which takes a fraction of the room of their words.  Two
phrases with one hash only look more frequent than they are.  A last pass counts the words of those
found frequent, so the result is exact.  Tasks look phrases up in a table of bits of bounded size,
where one may be found by mistake.  It is then counted without need, which changes no result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zoneflow.llm.storage import store
from zoneflow.llm.words import BREAK, grouped_texts, number_words
from zoneflow.sources.tables import read_table

MIN_COUNT = 100
MAX_WORDS = 5
TOP_PHRASES = 2000
SAMPLE_SHARE = 0.1
UNKNOWN_LANGUAGE = "und"

KEY_BITS = 40
BITS_PER_PHRASE = 32
MAX_BITS = 28  # the largest table has 2^28 bits, or 32 MB

# A to Z become lower case, tabs become spaces, and characters that end a piece become breaks.
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SECOND = 2654435  # gives a key its second place in a table of bits
_RANKED_PARTS = 64
_KEPT_PHRASES = 500_000  # a task adds up this many phrases before it sends their counts


def _language_hash(lang: str) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(lang)], dtype=np.uint64)


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _extend(hashes: np.ndarray, next_word: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one word more."""
    return (hashes ^ (hashes >> np.uint64(29))) * _MIX + next_word


def _keys(hashes: np.ndarray) -> np.ndarray:
    return (hashes * _MIX) >> np.uint64(64 - KEY_BITS)


def _held(tables: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Which phrases at least one of the bit tables holds."""
    found = np.zeros(len(keys), dtype=bool)
    for table in tables:
        held = np.uint64(1)
        for key in (keys, keys * np.uint64(_SECOND) & np.uint64((1 << KEY_BITS) - 1)):
            place = key >> np.uint64(KEY_BITS + 1 - (len(table) * 64).bit_length())
            held = held & table[place >> np.uint64(6)] >> (place & np.uint64(63))
        found |= held.astype(bool)
    return found


class _Phrases:
    """The phrases of some texts that a pass looks at, one length after the other."""

    def __init__(self, lang: str, texts: list[bytes]):
        self.lang = lang
        self.ids, self.words = number_words([t.translate(_FOLD).replace(b"\n", b" \n ") for t in texts])

    def found(self, tables: list[np.ndarray], seen: int, deep: bool, max_words: int) -> Iterator[tuple]:
        """(length, a place of each phrase, counts, keys, proposed, known) for each length.

        Phrases are those whose two shorter ones ``tables`` propose.  ``known`` marks those that a pass
        with the first ``seen`` tables counted; none are if ``seen`` is negative.  With ``deep``, a
        phrase that is not known counts as proposed for longer ones.
        """
        ids, word_hash = self.ids, _word_hashes(self.words)
        hashes = _extend(_language_hash(self.lang), word_hash)
        counts = np.bincount(ids, minlength=len(word_hash))
        place = np.zeros(len(word_hash), dtype=np.int64)
        place[ids] = np.arange(len(ids))
        name, is_phrase = ids.astype(np.int64), ids != BREAK
        known = np.full(len(word_hash), seen >= 0)
        present = counts > 0
        present[BREAK] = False
        for size in range(1, max_words + 1):
            keys = _keys(hashes)
            asked = _held(tables, keys)
            yield size, *(x[present] for x in (place, counts, keys, asked, known))
            # For each place: whether the phrase that starts there can be part of a longer one, now
            # and in the passes before.
            now, old = np.zeros(len(ids), dtype=bool), np.zeros(len(ids), dtype=bool)
            now[is_phrase] = (asked | ~known if deep else asked)[name[is_phrase]]
            old[is_phrase] = (known & _held(tables[:max(seen, 0)], keys))[name[is_phrase]]
            at = np.flatnonzero(now[:-1] & now[1:])
            if size == max_words or not len(at):
                return
            pairs, name_at, counts = np.unique(name[at] * len(word_hash) + ids[at + size], return_inverse=True, return_counts=True)
            place = np.empty(len(pairs), dtype=np.int64)
            place[name_at] = at
            hashes = _extend(hashes[name[place]], word_hash[ids[place + size]])
            known, present = old[place] & old[place + 1], slice(None)
            name, is_phrase = np.zeros_like(name), np.zeros_like(is_phrase)
            name[at], is_phrase[at] = name_at, True


def _frequent_keys(documents: DataFrame, min_count: int, max_words: int, tables: list[np.ndarray], deep: bool) -> DataFrame:
    """(key, n, proposed) of all phrases with at least ``min_count`` occurrences, and few others.

    ``tables`` propose phrases.  With ``deep`` there are two passes at most; otherwise each adds one
    word to the longest phrases, and counts fewer that are rare.
    """
    seen, parts = -1, []
    while True:
        shared = documents.sparkSession.sparkContext.broadcast((tables, seen, deep and bool(parts)))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for portion in grouped_texts(batches):
                for (lang,), texts in portion.items():
                    for size, _, counts, keys, asked, known in _Phrases(lang, texts).found(*shared.value, max_words):
                        columns = keys.astype(np.int64), counts, asked | (size == max_words)
                        yield pa.RecordBatch.from_arrays([pa.array(c[~known]) for c in columns], names=["key", "n", "proposed"])

        # Tasks have added up their own counts, so rows go straight to where their phrase is counted.
        counted = documents.mapInArrow(count, "key long, n long, proposed boolean").repartition("key")
        counted = counted.groupBy("key").agg(F.sum("n").alias("n"), F.bool_and("proposed").alias("proposed"))
        parts.append(store(counted.filter(F.col("n") >= min_count), "phrase-keys"))
        missed = parts[-1].filter("NOT proposed")
        if deep and len(parts) == 2 or missed.isEmpty():
            return reduce(DataFrame.union, parts)
        seen = len(tables)
        tables = [*tables, _bit_table(missed)]


def _bit_table(phrases: DataFrame) -> np.ndarray:
    """The phrases as a table with two bits each, gathered by 64-bit words, so that its size is all that moves."""
    bits = min(MAX_BITS, max(10, (phrases.count() * BITS_PER_PHRASE).bit_length()))
    second = (F.col("key") * _SECOND).bitwiseAND((1 << KEY_BITS) - 1)
    places = F.array(*[F.shiftright(key, KEY_BITS - bits) for key in (F.col("key"), second)])
    filled = phrases.select(F.explode(places).alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(place & 63 AS int)))").alias("bits")).toArrow()
    table = np.zeros(1 << bits - 6, dtype=np.int64)
    table[filled["word"].to_numpy()] = filled["bits"].to_numpy()
    return table.view(np.uint64)


def frequent_phrases(documents: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                     sample_share: float = SAMPLE_SHARE) -> DataFrame:
    """(lang, phrase, words, n) of every phrase with at least ``min_count`` occurrences, with exact counts.

    ``documents`` has columns ``lang`` and ``text`` (in bytes).  The row with an empty phrase holds the
    number of all words of a language.
    """
    # Two standard deviations below what a phrase that is just frequent enough has in the sample.
    expected = min_count * sample_share
    sample_count = max(2, int(expected - 2 * expected ** 0.5))
    proposed = _frequent_keys(documents.sample(sample_share, seed=1), sample_count, max_words, [], deep=False)
    found = _frequent_keys(documents, min_count, max_words, [_bit_table(proposed)], deep=True)
    shared = documents.sparkSession.sparkContext.broadcast([_bit_table(found)])

    def rows(totals: Counter) -> pa.RecordBatch:
        langs, sizes, phrases = zip(*totals)
        return pa.RecordBatch.from_arrays(
            [pa.array(langs), pa.array(phrases, pa.binary()), pa.array(sizes, pa.int32()), pa.array(totals.values(), pa.int64())],
            names=["lang", "phrase", "words", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = Counter()
        for portion in grouped_texts(batches):
            for (lang,), texts in portion.items():
                phrases = _Phrases(lang, texts)
                words = pa.array(phrases.words, pa.binary())
                totals[lang, 0, b""] += np.count_nonzero(phrases.ids != BREAK)
                for size, place, counts, _, asked, _ in phrases.found(shared.value, -1, False, max_words):
                    parts = [words.take(pa.array(phrases.ids[place[asked] + i])) for i in range(size)]
                    for phrase, n in zip(pc.binary_join_element_wise(*parts, b" ").to_pylist(), counts[asked].tolist()):
                        totals[lang, size, phrase] += n
            if len(totals) >= _KEPT_PHRASES:
                yield rows(totals)
                totals = Counter()
        if totals:
            yield rows(totals)

    # Each task sends every phrase that it holds, so there is one task per core, however many files there are.
    whole = documents.coalesce(documents.sparkSession.sparkContext.defaultParallelism)
    parts = whole.mapInArrow(count, "lang string, phrase binary, words int, n long")
    counted = parts.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "words").agg(F.sum("n").alias("n"))
    return store(counted.filter((F.col("n") >= min_count) | (F.col("words") == 0)), "phrase-counts")


def collocations(documents: DataFrame, lang_col: str = "lang", text_col: str = "text", min_count: int = MIN_COUNT,
                 max_words: int = MAX_WORDS, top: int = TOP_PHRASES, sample_share: float = SAMPLE_SHARE) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of two words or more of each language.

    Texts are cut at ``.,;:!?`` and line ends, and phrases lie within one piece.  A phrase occurs
    ``a`` times, its language has ``n`` words, and its two parts occur ``l`` and ``r`` times at the
    cut with the lowest score, ``1000 * a * n / (l * r)`` rounded down.  Phrases that only occur inside
    one longer phrase are left out.  Ties go to the more frequent phrase, then by its bytes.

    A null text counts as empty and a null language as ``und``.  Repeated rows count each time; other
    columns are ignored.  Without frequent phrases the result is empty.
    """
    texts = documents.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
                             F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    found = frequent_phrases(texts, min_count, max_words, sample_share)
    totals = found.filter("words = 0").select("lang", F.col("n").alias("total"))
    found = found.filter("words > 0")
    phrases = found.filter("words > 1")
    # The first word with the space after it ends where the rest begins.
    shorter = F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring(phrase, instr(phrase, ' ') + 1)"))
    inside = phrases.filter("words > 2").select("lang", F.explode(shorter).alias("phrase"), "n").distinct()
    cuts = phrases.join(inside, ["lang", "phrase", "n"], "left_anti").select(
        "lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', cut)")).withColumn(
        "right", F.expr("substring(phrase, length(left) + 2)"))
    cuts = (cuts.join(found.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(found.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
            .join(totals, "lang"))
    # Decimals of up to 38 digits hold the products exactly.
    score = F.expr("(1000BD * CAST(a AS decimal(17, 0)) * CAST(total AS decimal(17, 0))) "
                   "div (CAST(l AS decimal(19, 0)) * CAST(r AS decimal(19, 0)))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("c")).select("lang", "phrase", "a", "c.l", "c.r", "n", "c.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each part are ranked together, so no task ranks all phrases of a language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(_RANKED_PARTS))
    best = scored.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).filter(F.col("place") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The leading phrases of each language of the whole ``documents`` table."""
    return collocations(read_table(spark, folder, "documents"))
