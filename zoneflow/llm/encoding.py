"""SentencePiece encoding that keeps, for every piece, the bytes it came from.

A model does not see a text itself but a normalised form of it: the longest prefix that the
model's compiled character map knows is replaced, over and over, and spaces are escaped.  The
normaliser here does the same and records which source byte each normalised byte came from.
Piece lengths then give every piece's span in the source text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm.pieces import SPACE, PieceModel, load_model, read_model, text_chunks
from zoneflow.sources.tables import read_table

_SPACE = SPACE.encode()


class CharacterMap:
    """Longest-prefix replacement by a compiled character map.

    The map is a double-array trie from UTF-8 sequences to offsets into a block of
    zero-terminated replacements.  An empty map leaves every character as it is.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], dtype="<u4").tolist()
        self.replacements = compiled[4 + size:]

    def replace(self, text: bytes, start: int) -> tuple[bytes, int]:
        """The replacement at ``start`` and the number of source bytes it stands for."""
        found, length = -1, 0
        node = self._child(0, self.units[0]) if self.units else 0
        for place in range(start, len(text) if self.units else start):
            node ^= text[place]
            unit = self.units[node]
            if unit & 0x800000FF != text[place]:
                break
            node = self._child(node, unit)
            if unit >> 8 & 1:
                found, length = self.units[node] & 0x7FFFFFFF, place + 1 - start
        if length:
            return self.replacements[found:self.replacements.index(0, found)], length
        lead = text[start]
        length = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
        return text[start:start + length], length

    @staticmethod
    def _child(node: int, unit: int) -> int:
        return node ^ (unit >> 10 << ((unit & 0x200) >> 6))


def normalise(text: bytes, spec) -> tuple[bytes, np.ndarray]:
    """The text as the model sees it, and the source byte of each of its bytes and of its end.

    ``spec`` is the model's normaliser specification.
    """
    chars = CharacterMap(spec.precompiled_charsmap)
    space = _SPACE if spec.escape_whitespaces else b" "
    out, source, place = [], [], 0
    trim = spec.remove_extra_whitespaces
    after_space = trim
    while place < len(text):
        new, length = chars.replace(text, place)
        if after_space:
            new = new.lstrip(b" ")
        if new:
            if spec.add_dummy_prefix and not out:
                out.append(space)
                source += [place] * len(space)
            after_space = trim and new.endswith(b" ")
            new = new.replace(b" ", space)
            out.append(new)
            source += [place] * len(new)
        place += length
    whole, end = b"".join(out), len(text)
    while trim and whole.endswith(space):
        whole = whole[:-len(space)]
        end = source[len(whole)]
    return whole, np.array(source[:len(whole)] + [end], dtype=np.int64)


def _plain_alignment(text: bytes) -> np.ndarray:
    """What ``normalise`` records when only spaces change, without a step per character."""
    data = np.frombuffer(text, dtype=np.uint8)
    starts = np.maximum.accumulate(np.where(data & 0xC0 != 0x80, np.arange(len(data)), 0))
    widths = np.where(data == 0x20, len(_SPACE), 1)
    return np.concatenate([np.zeros(len(_SPACE), dtype=np.int64), np.repeat(starts, widths), [len(data)]])


def piece_ends(model: PieceModel, text: str, ids: np.ndarray) -> np.ndarray:
    """For each piece of an encoded text, the source byte where it ends and the next begins.

    A character spelled in several byte pieces belongs to the last of them.
    """
    if not len(ids):
        return ids
    data = text.encode()
    source = _plain_alignment(data) if model.plain_text else normalise(data, model.normalizer)[1]
    return source[np.cumsum(model.byte_lengths[ids])].astype(np.int32)


def encode_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     model: bytes | None = None) -> DataFrame:
    """(id, ids, ends, decoded) for every document.

    ``ids`` are the pieces of the whole text, without begin or end ids; piece n covers the
    source bytes from ``ends[n - 1]`` (0 for the first) to ``ends[n]``.  ``decoded`` is the text
    that the ids decode to.  A null text counts as empty and has no pieces.  ``model`` is the
    content of a SentencePiece model file; by default the 32k model of $TOKENIZER_DIR.
    """
    model = model or read_model()

    def lists(arrays: list[np.ndarray]) -> pa.ListArray:
        offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(arrays).astype(np.int32)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_model(model)
        for batch in batches:
            for start, texts in text_chunks(batch.column(1).to_pylist()):
                ids = pieces.encode(texts)
                ends = [piece_ends(pieces, *pair) for pair in zip(texts, ids)]
                decoded = [pieces.library.decode(i.tolist()) if len(i) else "" for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), lists(ids), lists(ends), pa.array(decoded, pa.string())],
                    names=["id", "ids", "ends", "decoded"])

    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(documents.dtypes)[id_col]
    encoded = source.mapInArrow(encode, f"id {kind}, ids array<int>, ends array<int>, decoded string")
    return encoded.withColumnRenamed("id", id_col)


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Number of pieces of every document, and digests of their ids, the decoded text and the pieces' source bytes.

    ``ends_sha256`` is over the decimal byte positions where the pieces end in the source, joined by commas.
    """
    encoded = encode_documents(read_table(spark, folder, "documents"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
        F.sha2(F.array_join("ends", ","), 256).alias("ends_sha256"))
