"""Words of many texts as arrays of numbers, counted inside tasks."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Text taken at once: a task keeps the words of one portion in memory.
PORTION_BYTES = 8 << 20
_SPLIT_BYTES = 1 << 20
_ROWS = 256

GAP, BREAK = 0, 1  # numbers of the empty word and of the word that separates pieces of text
BREAK_WORD = b"\n"


def grouped_texts(batches: Iterator[pa.RecordBatch], portion_bytes: int = PORTION_BYTES) -> Iterator[dict[tuple, list[bytes]]]:
    """The texts of a task in portions, each by the values of all columns but the last, the text in bytes.

    A portion ends with the text that brings it to ``portion_bytes``.
    """
    found, size = defaultdict(list), 0
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            *keys, texts = (column.to_pylist() for column in batch.slice(start, _ROWS).columns)
            for key, text in zip(zip(*keys), texts):
                found[key].append(text)
                size += len(text)
                if size >= portion_bytes:
                    yield found
                    found, size = defaultdict(list), 0
    if found:
        yield found


def number_words(pieces: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """The words of all pieces as numbers, and the word of each number.

    Words are separated by spaces.  ``BREAK`` stands between pieces and wherever a piece has the
    word ``BREAK_WORD``.
    """
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    numbers[b""], numbers[BREAK_WORD]  # take the first two numbers
    data, parts, start = b" \n ".join(pieces), [], 0
    while start < len(data):
        end = data.find(b" ", start + _SPLIT_BYTES)
        end = len(data) if end < 0 else end
        words = data[start:end].split(b" ")
        parts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
        start = end + 1
    found = np.concatenate(parts) if parts else np.empty(0, np.int32)
    return found[found != GAP], list(numbers)
