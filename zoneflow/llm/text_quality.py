"""Text quality by perplexity under a language model of trusted text.

The model is an interpolated modified Kneser-Ney model of characters, one per language.  All
trusted text is counted.  Counts, discounts and probabilities are worked out with joins on the
n-grams and their contexts, and the result is written to shared storage in shards of bounded
size, sorted by key.  A scoring task numbers the distinct n-grams of a block of text and joins
them with one shard after the other, so neither a model nor a corpus of any size has to fit in
memory.  A document is kept if its perplexity is at most a quantile of that of trusted documents
of its language which the model has not learned from.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm.arrays import number_values
from zoneflow.llm.joins import broadcast_if_small
from zoneflow.llm.pieces import text_chunks
from zoneflow.llm.storage import open_storage
from zoneflow.session import run_dir
from zoneflow.sources.tables import read_table

ORDER = 5
QUANTILE = 0.995
UNKNOWN_LANGUAGE = "und"

BATCH_CHARS = 3_000_000
HELD_GRAMS = 1_000_000  # counted in a task before they are passed on
SHARD_ROWS = 4_000_000  # of 16 bytes

_START = "\x02"  # stands before a text
_FACTOR = 0x9E3779B97F4A7C15


def _spread(values: np.ndarray) -> np.ndarray:
    values = (values.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def gram_keys(codes: np.ndarray, lang: str) -> np.ndarray:
    """Keys of the last 0, 1, ... characters of each row of code points, as a (width + 1, rows) array."""
    letters = np.frombuffer(lang.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    start = _spread(letters + (np.arange(len(letters), dtype=np.uint64) << np.uint64(32))).sum(dtype=np.uint64)
    keys, factor = [np.full(len(codes), start)], 1
    for column in codes.T[::-1]:
        keys.append(keys[-1] + _spread(column) * np.uint64(factor))
        factor = factor * _FACTOR % (1 << 64)
    return np.stack(keys).view(np.int64)


def distinct_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All n-grams of the texts: (distinct n-grams as rows of code points, place of each, text of each).

    There is one n-gram for each character, with those before it.
    """
    pad = _START * (ORDER - 1)
    codes = np.frombuffer("".join(pad + t for t in texts).encode("utf-32-le"), dtype=np.uint32)
    letters, numbers = number_values(codes, 0x110000)
    ids, count = numbers, len(letters)
    for width in range(2, ORDER + 1):
        distinct, ids = number_values(ids[:-1].astype(np.int64) * len(letters) + numbers[width - 1:], count * len(letters))
        count = len(distinct)
    owner = np.repeat(np.arange(len(texts)), [len(t) + ORDER - 1 for t in texts])
    whole = owner[:len(ids)] == owner[ORDER - 1:]
    example = np.zeros(count, dtype=np.int64)
    example[ids] = np.arange(len(ids))
    return codes[example[:, None] + np.arange(ORDER)], ids[whole], owner[:len(ids)][whole]


def count_grams(trusted: DataFrame) -> DataFrame:
    """(lang, gram, n) over all rows of (lang, text)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, Counter] = {}

        def rows() -> pd.DataFrame:
            return pd.DataFrame([(lang, gram, n) for lang, grams in held.items() for gram, n in grams.items()],
                                columns=["lang", "gram", "n"])

        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for _, part in text_chunks([t for t in texts if t], BATCH_CHARS):
                    grams, ids, _ = distinct_grams(part)
                    counts = np.bincount(ids, minlength=len(grams))
                    whole = grams.tobytes().decode("utf-32-le")
                    held.setdefault(lang, Counter()).update(
                        {whole[i * ORDER:(i + 1) * ORDER]: int(counts[i]) for i in np.flatnonzero(counts)})
                    if sum(map(len, held.values())) > HELD_GRAMS:
                        yield rows()
                        held = {}
        if held:
            yield rows()

    return trusted.select("lang", "text").mapInPandas(count, "lang string, gram string, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"))


def _keyed(grams: DataFrame) -> DataFrame:
    """Add keys: g0 to g5 of a gram's last characters, c0 to c4 of those before its last."""
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, part in batch.groupby("lang"):
                codes = np.frombuffer("".join(part["gram"]).encode("utf-32-le"), dtype=np.uint32).reshape(-1, ORDER)
                out = {f"g{i}": key for i, key in enumerate(gram_keys(codes, lang))}
                out |= {f"c{i}": key for i, key in enumerate(gram_keys(codes[:, :-1], lang))}
                yield pd.DataFrame({"lang": lang, "n": part["n"].to_numpy(), **out})

    names = [f"g{i}" for i in range(ORDER + 1)] + [f"c{i}" for i in range(ORDER)]
    return grams.mapInPandas(keys, "lang string, n long, " + ", ".join(f"{n} long" for n in names))


def _discounts(grams: DataFrame) -> DataFrame:
    """(lang, d1, d2, d3): what is taken off counts of one, two, and three or more."""
    n = [F.count_if(F.col("n") == i).cast("double") for i in range(1, 5)]
    found = grams.groupBy("lang").agg(*(c.alias(f"n{i}") for i, c in enumerate(n, 1)))
    y = F.try_divide(F.col("n1"), F.col("n1") + 2 * F.col("n2"))

    def taken(i: int):
        value = i - (i + 1) * y * F.try_divide(F.col(f"n{i + 1}"), F.col(f"n{i}"))
        # With too few n-grams to estimate from, a fixed part is taken off.
        return F.when(value.between(0.05, i), value).otherwise(F.lit(0.5)).alias(f"d{i}")

    return found.select("lang", taken(1), taken(2), taken(3))


def train_model(trusted: DataFrame, folder: str) -> str:
    """Train on all rows of (lang, text) and write the model to ``folder``; returns the folder.

    The model has a row (key, value) for the probability of every n-gram, and one for the weight
    that each context gives to shorter n-grams, under its key with all bits turned.
    """
    grams = _keyed(count_grams(trusted)).checkpoint()
    levels = {ORDER: grams}
    for order in range(ORDER - 1, 0, -1):
        # Below the top, an n-gram counts once for each different character before it.
        keys = [f"g{i}" for i in range(order + 1)] + [f"c{i}" for i in range(order)]
        levels[order] = levels[order + 1].groupBy("lang", *keys).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    sizes = levels[1].groupBy("lang").agg((1 / (F.count(F.lit(1)) + 1)).alias("shorter"))
    below, model = None, None
    for order in range(1, ORDER + 1):
        table = levels[order].select("lang", "n", F.col(f"g{order}").alias("gram"), F.col(f"g{order - 1}").alias("suffix"),
                                     F.col(f"c{order - 1}").alias("context")).join(F.broadcast(_discounts(levels[order])), "lang")
        taken = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
        table = table.withColumn("taken", F.least(taken, F.col("n")))
        contexts = table.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("taken") / F.sum("n")).alias("weight"))
        table = table.join(contexts, "context")
        table = table.join(F.broadcast(sizes), "lang") if below is None else table.join(below, "suffix")
        found = table.select("gram", "context", "weight", (
            (F.col("n") - F.col("taken")) / F.col("total") + F.col("weight") * F.col("shorter")).alias("p")).checkpoint()
        below = found.select(F.col("gram").alias("suffix"), F.col("p").alias("shorter"))
        rows = found.select(F.col("gram").alias("key"), F.col("p").alias("value")).union(
            contexts.select(F.bitwise_not("context"), "weight"))
        model = rows if model is None else model.union(rows)
    # The probability of a character that the language does not have.
    model = model.union(_unseen(sizes))
    shards = max(1, -(-2 * grams.count() * ORDER // SHARD_ROWS))
    model.repartitionByRange(shards, "key").sortWithinPartitions("key").write.parquet(folder)
    return folder


def _unseen(sizes: DataFrame) -> DataFrame:
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [gram_keys(np.zeros((1, 0), dtype=np.uint32), lang)[0, 0] for lang in batch["lang"]]
            yield pd.DataFrame({"key": np.array(found, dtype=np.int64), "value": batch["shorter"]})

    return sizes.mapInPandas(keys, "key long, value double")


@lru_cache(maxsize=4)
def _shard(folder: str, name: str) -> tuple[np.ndarray, np.ndarray]:
    files, _ = open_storage(folder)
    table = pq.read_table(name, filesystem=files)
    return table["key"].to_numpy(), table["value"].to_numpy()


def look_up(folder: str, names: list[str], keys: np.ndarray, missing: float) -> np.ndarray:
    """Values of keys, joined with one shard at a time."""
    out = np.full(keys.shape, missing)
    for name in names:
        known, values = _shard(folder, name)
        if len(known):
            place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            out = np.where(known[place] == keys, values[place], out)
    return out


def log_probabilities(grams: np.ndarray, lang: str, folder: str, names: list[str]) -> np.ndarray:
    """Natural logarithm of the probability of the last character of each n-gram."""
    keys, contexts = gram_keys(grams, lang), gram_keys(grams[:, :-1], lang)
    seen = look_up(folder, names, keys, np.nan)
    weights = look_up(folder, names, ~contexts, 1.0)
    # Without a model of the language, all code points are equally likely.
    p = np.where(np.isnan(seen[0]), 1 / 0x110000, seen[0]) * weights[0]
    for order in range(1, ORDER + 1):
        p = np.where(np.isnan(seen[order]), p * (weights[order - 1] if order > 1 else 1), seen[order])
    return np.log(p)


def score_documents(documents: DataFrame, model: str) -> DataFrame:
    """Add ``perplexity`` per character to (doc_id, lang, text, ...) and drop the text.

    It is null for a null or empty text.
    """
    kept = [c for c in documents.columns if c != "text"]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = open_storage(model)
        names = sorted(f.path for f in files.get_file_info(FileSelector(path)) if f.path.endswith(".parquet"))
        for batch in batches:
            out = np.full(len(batch), np.nan)
            for lang, rows in batch.groupby("lang").indices.items():
                texts = batch["text"].to_numpy()[rows]
                for start, part in text_chunks(texts, BATCH_CHARS):
                    if any(part):
                        grams, ids, owner = distinct_grams(part)
                        sums = np.bincount(owner, log_probabilities(grams, lang, model, names)[ids], len(part))
                        lengths = np.array([len(t) or np.nan for t in part])
                        out[rows[start:start + len(part)]] = np.exp(-sums / lengths)
            yield batch[kept].assign(perplexity=out)

    schema = ", ".join(f"`{name}` {kind}" for name, kind in documents.dtypes if name != "text")
    scored = documents.mapInPandas(score, f"{schema}, perplexity double")
    return scored.withColumn("perplexity", F.when(~F.isnan("perplexity"), F.col("perplexity")))


def rate_documents(documents: DataFrame, trusted_ids: DataFrame, folder: str, quantile: float = QUANTILE) -> DataFrame:
    """(doc_id, lang, perplexity, threshold, keep) for every row of (doc_id, lang, text).

    ``trusted_ids`` names trusted documents.  The model learns from four fifths of them, and the
    threshold is the quantile of the others' perplexity in each language; a language without any
    has none, and its documents are kept.
    Documents without text are not.  A null language is a language of its own.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    trusted = trusted_ids.select("doc_id").distinct().withColumn("held_out", held_out)
    marked = documents.select("doc_id", F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    learned = broadcast_if_small(trusted.filter("not held_out").select("doc_id"))
    model = train_model(marked.join(learned, "doc_id", "left_semi"), folder)
    scored = score_documents(marked, model).join(trusted, "doc_id", "left").checkpoint()
    limits = scored.filter("held_out").groupBy("lang").agg(F.percentile("perplexity", F.lit(quantile)).alias("threshold"))
    return scored.join(F.broadcast(limits), "lang", "left").select(
        "doc_id", "lang", "perplexity", "threshold",
        (F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))).alias("keep"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rate the whole ``documents`` table, trusting those labelled good and not toxic."""
    trusted = read_table(spark, folder, "labels").filter("quality = 1 and toxic = 0")
    return rate_documents(read_table(spark, folder, "documents"), trusted, run_dir(spark, "text-quality"))
