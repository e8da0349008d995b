"""A SentencePiece BPE model as tasks use it: loaded once, with a memory for repeated words.

No piece of such a model reaches across a word start, so a text is encoded word by word and the
results joined; most words of a corpus repeat.  Where a model allows pieces across words, the
whole text is one word, and everything still holds.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

SPACE = "▁"  # stands for a space inside pieces
DEFAULT_MODEL = "piece_bpe_32k.model"

# Encoded words remembered per Python worker, about 60 MB, and the longest that are.
REMEMBERED_WORDS = 300_000
LONGEST_REMEMBERED = 64

# Characters whose results are worked out, and sent to Spark, in one batch.
BATCH_CHARS = 1_500_000


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes, to be sent to tasks; by default the 32k model of $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb") as file:
        return file.read()


def text_chunks(texts: Sequence[str | None], max_chars: int = BATCH_CHARS,
                max_texts: int | None = None) -> Iterator[tuple[int, list[str]]]:
    """Cut texts into runs of about ``max_chars`` characters, and at most ``max_texts`` texts:
    (place of the first, texts)."""
    start, held, chars = 0, [], 0
    for place, text in enumerate(texts):
        held.append(text or "")
        chars += len(held[-1])
        if chars >= max_chars or len(held) == max_texts or place == len(texts) - 1:
            yield start, held
            start, held, chars = place + 1, [], 0


class WordMemory:
    """Bytes worked out once for each word and joined for each text.

    ``learn`` gets new words in sorted order and returns the bytes of each; up to ``size`` words
    are remembered.
    """

    def __init__(self, learn: Callable[[list[str]], Iterable[bytes]], size: int):
        self.learn = learn
        self.size = size
        self.known: dict[str, bytes] = {}

    def joined(self, texts: list[list[str]]) -> list[bytes]:
        """For each text, given as its words, the joined bytes of its words."""
        words = set(chain.from_iterable(texts))
        new = words - self.known.keys()
        if len(self.known) + len(new) > self.size:
            self.known.clear()
            new = words
        new = sorted(new)
        self.known.update(zip(new, self.learn(new)))
        found = [b"".join(map(self.known.__getitem__, text)) for text in texts]
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del self.known[word]
        return found


class PieceModel:
    """Encoding and decoding exactly as the sentencepiece library does, without begin or end ids."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        if not spec.trainer_spec.byte_fallback:
            raise ValueError("the model must encode unknown characters as bytes")
        self.normalizer = spec.normalizer_spec
        self.library = SentencePieceProcessor(model_proto=model)
        kinds = spec.SentencePiece
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces)
                    if p.type in (kinds.NORMAL, kinds.USER_DEFINED, kinds.UNUSED)}
        self.longest = max(map(len, self.ids))
        self.byte_lengths = np.array(
            [1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in spec.pieces], dtype=np.int64)
        # Only spaces change between a text and what the model sees of it.
        self.plain_text = (not self.normalizer.precompiled_charsmap and self.normalizer.add_dummy_prefix
                           and self.normalizer.escape_whitespaces and not self.normalizer.remove_extra_whitespaces)
        self.by_word = self.plain_text and not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids)
        self._spaced_words = re.compile(f"[ {SPACE}]([ {SPACE}]*[^ {SPACE}]*)").findall
        self._memory = WordMemory(self._encode_words, REMEMBERED_WORDS)

    def words(self, text: str) -> list[str]:
        """The text cut at the first space of each run; the model puts a space before every word."""
        if not text:
            return []
        if not self.by_word:
            return [text]
        if "  " in text or SPACE in text or text[0] == " ":
            return self._spaced_words(" " + text)
        return text.split(" ")

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        # The library adds the space before a word itself, but not to an empty one.
        alone = array("i", [self.ids[SPACE]]).tobytes()
        for word, found in zip(words, self.library.encode(words, num_threads=1)):
            yield array("i", found).tobytes() if word else alone

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text."""
        if self.plain_text:
            return [np.frombuffer(ids, dtype=np.int32) for ids in self._memory.joined([self.words(t) for t in texts])]
        return [np.array(ids, dtype=np.int32) for ids in self.library.encode(texts, num_threads=1)]


@lru_cache(maxsize=2)
def load_model(model: bytes) -> PieceModel:
    """The model of this Python worker; loaded on first use."""
    return PieceModel(model)
