"""Exact token counts of every prefix of a text, by dynamic programming.

A text's byte-pair encoding has a useful property: cut it after any token and the tokens before
the cut are the encoding of the text before the cut.  So the encoding of a prefix is the
encoding of a shorter prefix plus one last token, and that token is the only one that stays a
token of its own beside the token before it.  One pass over a text finds the last token, and so
the count, at every prefix.  How many tokens the first n characters have, or how many characters
fit a budget, is then a look-up, without encoding again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from zoneflow.llm.pieces import SPACE, WordMemory, load_model, read_model, text_chunks
from zoneflow.sources.tables import read_table

CONTEXT_TOKENS = 4096

# Words whose counts are remembered per Python worker, about 200 MB; they cost more to work out
# than an encoding.
REMEMBERED_WORDS = 1_000_000


class PrefixCounter:
    """Token counts at every prefix of a text."""

    def __init__(self, model: bytes):
        self.model = load_model(model)
        if not self.model.plain_text:
            raise ValueError("prefix counts need a model that changes nothing but spaces")
        bare = sentencepiece_model_pb2.ModelProto()
        bare.ParseFromString(model)
        bare.normalizer_spec.add_dummy_prefix = False
        self.bare = SentencePieceProcessor(model_proto=bare.SerializeToString())
        self._beside: dict[tuple[str, str], bool] = {}
        self._memory = WordMemory(self._word_steps, REMEMBERED_WORDS)

    def _size(self, token: str) -> int:
        return 1 if token in self.model.ids else len(token.encode())

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether the two tokens are the encoding of their joined text."""
        known = self._beside.get((left, right))
        if known is None:
            if len(self._beside) >= 1_000_000:
                self._beside.clear()
            ids, found = self.model.ids, self.bare.encode(left + right)
            if left in ids and right in ids:
                known = found == [ids[left], ids[right]]
            else:  # a character that the model spells in bytes never joins a neighbour
                known = len(found) == (self._size(left) if left else 0) + self._size(right)
            self._beside[left, right] = known
        return known

    def _word_steps(self, words: list[str]) -> Iterator[bytes]:
        """By how much the count changes with each character of a word, as signed bytes.

        Words come in sorted order, so each goes on from the prefix it shares with the last.
        """
        ids, longest = self.model.ids, self.model.longest
        before, last, counts, steps = "", [""], [0], bytearray()
        for word in words:
            text = SPACE + word.replace(" ", SPACE)
            shared = len(commonprefix((before, text)))
            del last[shared + 1:], counts[shared + 1:], steps[shared:]
            for end in range(shared + 1, len(text) + 1):
                # Most often the last token grows by the new character, or a new token starts.
                likely = end - 1 - len(last[-1])
                for start in chain((likely, end - 1), range(max(0, end - longest), end - 1)):
                    token = text[start:end]
                    if (token in ids or start == end - 1) and self._stay_apart(last[start], token):
                        break
                count = counts[start] + self._size(token)
                steps.append(count - counts[-1] & 0xFF)
                last.append(token)
                counts.append(count)
            before = text
            yield bytes(steps)

    def counts(self, texts: list[str]) -> list[np.ndarray]:
        """For each text, the tokens in its first 1, 2, ... characters."""
        return [np.cumsum(np.frombuffer(steps, dtype=np.int8), dtype=np.int32)[1:]
                for steps in self._memory.joined([self.model.words(t) for t in texts])]


@lru_cache(maxsize=2)
def _counter(model: bytes) -> PrefixCounter:
    return PrefixCounter(model)


def prefix_token_counts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        model: bytes | None = None) -> DataFrame:
    """(id, n_bytes, prefix_tokens) for every document.

    ``prefix_tokens`` holds at position n the exact number of tokens of the first n characters.
    It is empty for an empty or null text.  ``model`` is the content of a SentencePiece model
    file; by default the 32k model of $TOKENIZER_DIR.
    """
    model = model or read_model()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model)
        for batch in batches:
            for start, texts in text_chunks(batch.column(1).to_pylist()):
                counts = counter.counts(texts)
                offsets = np.cumsum([0, *map(len, counts)], dtype=np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(counts)))
                rows = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(2), tokens],
                                                 names=["id", "n_bytes", "prefix_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    source = documents.select(F.col(id_col).alias("id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    kind = dict(documents.dtypes)[id_col]
    counted = source.mapInArrow(count, f"id {kind}, n_bytes long, prefix_tokens array<int>")
    return counted.withColumnRenamed("id", id_col)


def tokens_in_prefix(prefix_tokens: Column, n_chars: Column | int) -> Column:
    """Tokens of the first ``n_chars`` characters; of the whole text if it is shorter."""
    place = F.least(F.lit(n_chars) if isinstance(n_chars, int) else n_chars, F.size(prefix_tokens)).cast("int")
    return F.when(place < 1, F.lit(0)).otherwise(F.element_at(prefix_tokens, F.greatest(place, F.lit(1))))


def chars_within_budget(prefix_tokens: Column, max_tokens: int) -> Column:
    """Length of the longest prefix with at most ``max_tokens`` tokens."""
    fits = F.transform(F.reverse(prefix_tokens), lambda n: n <= max_tokens)
    place = F.array_position(fits, True)
    return F.when(place == 0, F.lit(0)).otherwise(F.size(prefix_tokens) - place + 1).cast("int")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    counted = prefix_token_counts(read_table(spark, folder, "documents"))
    tokens = tokens_in_prefix(F.col("prefix_tokens"), F.size("prefix_tokens")).cast("long")
    return counted.select("doc_id", "n_bytes", tokens.alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
