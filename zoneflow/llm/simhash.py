"""Near-duplicate documents by SimHash, searched with Golay-code fuzzy hashing.

A fingerprint is the bitwise majority of the 64-bit hashes of a document's word shingles.  To
find fingerprints that differ in few bits without comparing all pairs, its 64 bits are cut into
three segments.  Three differing bits leave at least two segments with one difference or none.
Each segment is decoded with the perfect binary Golay code of length 23, in which every word
lies within three bits of exactly one codeword.  If two segments differ in one bit, the codeword
nearest to one lies within four bits of the other; at most six codewords do.  Fingerprints are
joined on pairs of codeword indices, one side with its nearest codewords and the other with all
within reach, and every candidate is then verified bit by bit, so no link is missed.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from zoneflow.llm.components import connected_components
from zoneflow.sources.tables import read_table

HASH_SEED = 42
MAX_BITS = 3

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_SEGMENTS = ((42, 22), (21, 21), (0, 21))  # (lowest bit, width)
_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def text_fingerprint(text: str, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of one text; zero if it has no words.

    Only A to Z are lower-cased; words are separated by ASCII white space.  A text shorter than
    a shingle is one shingle.  Repeated shingles count each time.
    """
    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, HASH_SEED) for s in shingles], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start:start + 65_536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text column as a signed 64-bit integer; null counts as empty."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t or "", shingle_words) for t in texts], dtype=np.uint64)
                         .view(np.int64))

    return simhash(text)


class _Golay:
    """Codewords of the length-23 Golay code near a word, by table look-up."""

    def __init__(self):
        remainder = []
        for bit in range(23):
            value = 1 << bit
            for high in range(bit, 10, -1):
                if value >> high & 1:
                    value ^= _GENERATOR << (high - 11)
            remainder.append(value)
        self.bit_syndromes = np.array(remainder, dtype=np.int64)
        self.nearest = np.zeros(2048, dtype=np.int64)
        further: dict[int, list[int]] = {}
        for weight in range(5):
            for bits in combinations(range(23), weight):
                syndrome, error = 0, 0
                for bit in bits:
                    syndrome ^= remainder[bit]
                    error |= 1 << bit
                if weight < 4:
                    self.nearest[syndrome] = error
                else:
                    further.setdefault(syndrome, []).append(error)
        # Words three bits from their codeword have five more codewords at distance four;
        # all others have none, shown by repeating the nearest.
        self.reach = np.repeat(self.nearest[:, None], 6, axis=1)
        for syndrome, errors in further.items():
            self.reach[syndrome, 1:] = errors

    def indices(self, words: np.ndarray) -> np.ndarray:
        """(n, 6) indices of the codewords within four bits of each word, nearest first."""
        syndromes = np.zeros(len(words), dtype=np.int64)
        for bit, syndrome in enumerate(self.bit_syndromes):
            syndromes ^= (words >> bit & 1) * syndrome
        return (words[:, None] ^ self.reach[syndromes]) >> 11


_golay: list[_Golay] = []


def codeword_keys(fingerprints: np.ndarray, reach: bool) -> np.ndarray:
    """Join keys of fingerprints: 3 each from nearest codewords, or 108 from all within reach.

    Keys of one fingerprint can repeat.
    """
    if not _golay:
        _golay.append(_Golay())
    bits = fingerprints.astype(np.int64).view(np.uint64)
    near = [_golay[0].indices((bits >> np.uint64(low)).astype(np.int64) & ((1 << width) - 1))
            for low, width in _SEGMENTS]
    width = 6 if reach else 1
    keys = [(number << 24) | (near[a][:, i] << 12) | near[b][:, j]
            for number, (a, b) in enumerate(combinations(range(3), 2))
            for i, j in product(range(width), repeat=2)]
    return np.stack(keys, axis=1)


@F.pandas_udf(ArrayType(IntegerType()))
def _nearest_keys(fingerprints: pd.Series) -> pd.Series:
    return pd.Series(list(codeword_keys(fingerprints.to_numpy(), False).astype(np.int32)))


@F.pandas_udf(ArrayType(IntegerType()))
def _reach_keys(fingerprints: pd.Series) -> pd.Series:
    return pd.Series([np.unique(k) for k in codeword_keys(fingerprints.to_numpy(), True).astype(np.int32)])


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b) with a < b: all pairs of distinct fingerprints at most ``max_bits`` bits apart.

    ``fingerprints`` has one column of distinct 64-bit integers.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")
    value = F.col(fingerprints.columns[0])
    one = fingerprints.select(value.alias("a"), F.explode(_nearest_keys(value)).alias("key"))
    other = fingerprints.select(value.alias("b"), F.explode(_reach_keys(value)).alias("key"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return one.join(other, "key").filter((F.col("a") < F.col("b")) & close).select("a", "b").distinct()


def _groups(documents: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """(id, fingerprint) of every document, and (fingerprint, first) of every fingerprint.

    ``first`` is the smallest (id, hash of the text) in the fingerprint's group.
    """
    marked = documents.select(
        F.col(id_col), F.xxhash64(text_col).alias("text_hash"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")).checkpoint()
    named = F.when(F.col(id_col).isNotNull(), F.struct(F.col(id_col).alias("id"), "text_hash"))
    firsts = marked.groupBy("fingerprint").agg(F.min(named).alias("first")).checkpoint()
    linked = connected_components(fingerprint_links(firsts.select("fingerprint"), max_bits))
    groups = (firsts.join(linked, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    smallest = groups.groupBy("component").agg(F.min("first").alias("first"))
    return marked.select(id_col, "fingerprint"), groups.drop("first").join(smallest, "component").select("fingerprint", "first")


def near_duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """(id, fingerprint, component_id) for every document.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits.
    ``component_id`` is the smallest id reachable over links, the document's own included; null
    if no document of the group has an id.  Equal fingerprints are searched once, so copies
    cost nothing.  ``fingerprint`` is a signed 64-bit integer.
    """
    marked, groups = _groups(documents, id_col, text_col, shingle_words, max_bits)
    return marked.join(groups, "fingerprint").select(id_col, "fingerprint", F.col("first.id").alias("component_id"))


def hex_fingerprint_groups(documents: DataFrame) -> DataFrame:
    """Near-duplicate groups with the fingerprint as 16 lower-case hexadecimal digits."""
    found = near_duplicate_groups(documents)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def keep_one_per_group(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with only the smallest id of each near-duplicate group left.

    Rows that repeat both id and text count as one document; those that repeat an id with
    another text are documents of their own.  Rows without an id cannot be told apart and all
    stay.  Columns are kept.
    """
    _, groups = _groups(documents, id_col, text_col, shingle_words, max_bits)
    hashed = "text_hash"
    while hashed in documents.columns:
        hashed += "_"
    keep = groups.filter("first is not null").select(F.col("first.id").alias(id_col), F.col("first.text_hash").alias(hashed)).distinct()
    named = documents.withColumn(hashed, F.xxhash64(text_col)).join(keep, [id_col, hashed], "left_semi").dropDuplicates([id_col, hashed])
    return named.select(documents.columns).unionByName(documents.filter(F.col(id_col).isNull()))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return hex_fingerprint_groups(read_table(spark, folder, "documents"))
