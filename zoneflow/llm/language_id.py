"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A group of neighbouring letters is bound into
one vector by permuting each letter's vector according to its place and multiplying them.  A
text's profile is the sum of the vectors of its letter groups, a language's prototype that of
its known texts, and a text gets the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm.arrays import number_values
from zoneflow.llm.pieces import text_chunks
from zoneflow.sources.tables import read_table

GROUP_LETTERS = 3
DIMENSIONS = 1024
SEED = 1
UNKNOWN = "und"

# Texts profiled together, and letter groups whose vectors are held at once.
BATCH_CHARS = 600_000
BATCH_TEXTS = 256
BATCH_GROUPS = 8192

_CODE_POINTS = 0x110000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each letter's code point at its own place, zero for everything else."""
    is_letter = np.fromiter((unicodedata.category(chr(c))[0] == "L" for c in range(_CODE_POINTS)), bool, _CODE_POINTS)
    return np.where(is_letter, np.arange(_CODE_POINTS), 0).astype(np.int32)


@lru_cache(maxsize=20_000)
def _letter_vector(code_point: int) -> np.ndarray:
    return np.random.default_rng([SEED, code_point]).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1


def profiles(texts: list[str], rows: np.ndarray | None = None, n_rows: int | None = None) -> np.ndarray:
    """Sums of bound letter-group vectors, one row per text, or per group of texts by ``rows``.

    Text is lower-cased; everything between letters is one gap, which counts as a letter.
    """
    texts = [t.lower() for t in texts]
    rows = np.arange(len(texts)) if rows is None else rows
    n_rows = len(texts) if n_rows is None else n_rows
    out = np.zeros((n_rows, DIMENSIONS), dtype=np.float32)
    codes = _letters()[np.frombuffer("".join(f"\n{t}\n" for t in texts).encode("utf-32-le"), dtype=np.uint32)]
    owner = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in texts])
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = (codes[1:] != 0) | (codes[:-1] != 0) | (owner[1:] != owner[:-1])
    codes, owner = codes[keep], owner[keep]
    letters, places = number_values(codes, _CODE_POINTS)
    size = len(codes) - GROUP_LETTERS + 1
    if size < 1:
        return out
    groups = np.zeros(size, dtype=np.int64)
    for place in range(GROUP_LETTERS):
        groups = groups * len(letters) + places[place:place + size]
    inside = owner[:size] == owner[GROUP_LETTERS - 1:]
    distinct, column = number_values(groups[inside], len(letters) ** GROUP_LETTERS)
    row = rows[owner[:size][inside]]
    vectors = np.stack([_letter_vector(int(c)) for c in letters])
    turned = [np.roll(vectors, GROUP_LETTERS - 1 - place, axis=1) for place in range(GROUP_LETTERS)]
    for first in range(0, len(distinct), BATCH_GROUPS):
        group = distinct[first:first + BATCH_GROUPS]
        bound = np.ones((len(group), DIMENSIONS), dtype=np.int8)
        for place in range(GROUP_LETTERS):
            bound *= turned[place][group // len(letters) ** (GROUP_LETTERS - 1 - place) % len(letters)]
        here = (column >= first) & (column < first + BATCH_GROUPS)
        counts = np.bincount(row[here] * len(group) + column[here] - first, minlength=n_rows * len(group))
        out += counts.reshape(n_rows, len(group)).astype(np.float32) @ bound.astype(np.float32)
    return out


def train_prototypes(labelled: DataFrame, text_col: str = "text", label_col: str = "lang") -> dict[str, np.ndarray]:
    """The prototype of each label, from all rows that have a text and a label.

    Tasks sum the profiles of their rows first, so each sends one vector per label and batch,
    and the driver receives one per label.
    """
    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            labels, row = np.unique(batch["label"].to_numpy(dtype=str), return_inverse=True)
            for start, texts in text_chunks(batch["text"].tolist(), BATCH_CHARS):
                found = profiles(texts, row[start:start + len(texts)], len(labels))
                for label, vector in zip(labels, found.astype(np.float64)):
                    sums[label] = sums.get(label, 0) + vector
        if sums:
            yield pd.DataFrame({"label": list(sums), "vector": list(sums.values())})

    source = labelled.select(F.col(label_col).alias("label"), F.col(text_col).alias("text")).dropna()
    parts = source.mapInPandas(bundle, "label string, vector array<double>")
    sums = (parts.select("label", F.posexplode("vector")).groupBy("label", "pos").agg(F.sum("col").alias("value"))
            .groupBy("label").agg(F.sort_array(F.collect_list(F.struct("pos", "value")))["value"].alias("vector")))
    return {r.label: np.array(r.vector, dtype=np.float32) for r in sums.collect()}


def predict_language(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """Struct (lang, score) for a text column: the closest language and its cosine from 0 to 1.

    A null text, one without letters, or an empty set of prototypes gives ``und`` and 0.
    """
    names = np.array([*sorted(prototypes), UNKNOWN], dtype=object)
    known = np.array([prototypes[n] / max(np.linalg.norm(prototypes[n]), 1e-9) for n in names[:-1]],
                     dtype=np.float32).reshape(-1, DIMENSIONS)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        best, scores = [], []
        for _, part in text_chunks(texts.tolist(), BATCH_CHARS, BATCH_TEXTS):
            found = profiles(part)
            letters = np.array([any(map(str.isalpha, t)) for t in part])
            if not len(known):
                letters[:] = False
            cosines = found @ known.T / np.maximum(np.linalg.norm(found, axis=1), 1e-9)[:, None]
            cosines = np.hstack([np.clip(cosines, 0, 1), np.zeros((len(part), 1), dtype=np.float32)])
            best.append(np.where(letters, cosines[:, :-1].argmax(axis=1) if len(known) else 0, len(names) - 1))
            scores.append(np.where(letters, cosines.max(axis=1), 0.0))
        if not best:
            return pd.DataFrame({"lang": [], "score": []})
        return pd.DataFrame({"lang": names[np.concatenate(best)], "score": np.concatenate(scores).astype(float)})

    # Spark repeats a deterministic function for a filter on its result.
    return predict.asNondeterministic()(text)


def held_out(id_col: str) -> Column:
    """A fixed quarter of the ids, kept out of training."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with prototypes from those that are not held out."""
    documents = read_table(spark, folder, "documents")
    prototypes = train_prototypes(documents.filter(~held_out("doc_id")))
    found = documents.select("doc_id", held_out("doc_id").alias("held_out"),
                             predict_language(F.col("text"), prototypes).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
