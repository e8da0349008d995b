"""Secrets in text: known forms, and strings that pass for random.

Known forms are assignments to names such as ``password``, access key ids and long hexadecimal
strings.  Beyond them, every long unbroken string is put through tests of the hypothesis that it
is random in its encoding (hexadecimal, base 32, base 36 or base 64): chi-squared uniformity of the
alphabet, the number of runs above and below the middle of the alphabet, and the correlation of
neighbours.  Ordinary strings are dismissed where the tests reject randomness, with the rate of
wrongly dismissed secrets in a document controlled by the Benjamini-Hochberg rule.  As short
strings can pass by chance, one is reported only if it is so long that plain letters or digits
of its length would have been rejected, or if its letters, its changes between vowels and
consonants, and those between capitals, small letters and digits are far likelier in a random
string than in writing.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.sources.tables import read_table

# Kinds of known forms, in the order in which spans with the same start are listed.
ASSIGN, ACCESS, HEX, RANDOM = "assign", "access", "hex", "random"
KINDS = (ASSIGN, ACCESS, HEX, RANDOM)

SECRET_NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LONG_STRING = re.compile(r"[A-Za-z0-9+/_-]{20,}")

# Encodings from the smallest alphabet up, with the largest part of it that ordinary writing
# uses: digits in hexadecimal, letters in the others.
_LETTERS, _DIGITS = string.ascii_uppercase, string.digits
ENCODINGS = (
    (_DIGITS + "abcdef", 10), (_DIGITS + "ABCDEF", 10), (_LETTERS + "234567", 26),
    (_DIGITS + string.ascii_lowercase, 26), (_DIGITS + _LETTERS, 26),
    (_LETTERS + string.ascii_lowercase + _DIGITS + "+/", 52), (_LETTERS + string.ascii_lowercase + _DIGITS + "-_", 52))

# Share of random strings in a document that may be dismissed as ordinary.
FALSE_DISMISSALS = 0.01
# Standard deviations by which ordinary writing must miss uniformity at a string's length.
SEPARATION = 3.0
# How many times likelier a shorter string must be as a random one than as writing.
LIKELIER = 100
# Percentages of the letters a to z in English text.
_LETTER_SHARES = dict(zip(string.ascii_lowercase, (
    8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4, 6.7, 7.5, 1.9, 0.095, 6.0, 6.3, 9.1, 2.8, 0.98, 2.4,
    0.15, 2.0, 0.074)))
# Percentages of what follows a capital, small letter, digit and sign in names and paths, in that order.
_NEXT_CLASS = ((35, 58, 3, 4), (12, 78, 3, 7), (15, 8, 67, 10), (25, 60, 10, 5))
# Percentages of vowels and consonants among letters, and after a vowel and a consonant, in writing.
_SOUNDS = (38, 62)
_NEXT_SOUND = ((18, 82), (56, 44))


def _normal_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def _class(character: str) -> int:
    return 0 if character.isupper() else 1 if character.islower() else 2 if character.isdigit() else 3


def _likelier_random(text: str, alphabet: str) -> bool:
    """Whether a string is far likelier as a random one in its alphabet than as writing."""
    sizes = Counter(map(_class, alphabet))
    classes = [_class(c) for c in text]
    letters = sum(math.log(100 / 26 / _LETTER_SHARES[c]) for c in text.lower() if c in _LETTER_SHARES)
    possible = [sum(_NEXT_CLASS[a][b] for b in sizes) for a in range(len(_NEXT_CLASS))]
    changes = sum(math.log(sizes[b] / len(alphabet) * possible[a] / _NEXT_CLASS[a][b]) for a, b in zip(classes, classes[1:]))
    # The letters' shares are counted already; here, only how they depend on the letter before.
    sounds = [0 if c in "aeiou" else 1 if c in _LETTER_SHARES else None for c in text.lower()]
    order = sum(math.log(_SOUNDS[b] / _NEXT_SOUND[a][b]) for a, b in zip(sounds, sounds[1:]) if None not in (a, b))
    return letters + changes + order >= math.log(LIKELIER)


def randomness(text: str) -> tuple[float, bool]:
    """(p-value of the hypothesis that the string is random, whether it differs enough from writing)."""
    used = set(text)
    alphabet, ordinary = next(((a, o) for a, o in ENCODINGS if used <= set(a)), (None, 0))
    if alphabet is None:
        return 0.0, False
    size, n = len(alphabet), len(text)
    codes = [alphabet.index(c) for c in text]
    # Chi-squared, as a normal variable by the cube-root transformation.
    chi = size / n * sum(text.count(c) ** 2 for c in used) - n
    free = size - 1
    uniform = _normal_tail(((chi / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free)))
    high = [2 * c >= size for c in codes]
    changes = sum(a != b for a, b in zip(high, high[1:]))
    runs = 2 * _normal_tail(abs(changes - (n - 1) / 2) / math.sqrt((n - 1) / 4))
    middle, spread = (size - 1) / 2, (size * size - 1) / 12
    serial = sum((a - middle) * (b - middle) for a, b in zip(codes, codes[1:])) / (spread * math.sqrt(n - 1))
    smallest = min(uniform, runs, 2 * _normal_tail(abs(serial)))
    long_enough = n * (size / ordinary - 1) >= SEPARATION * math.sqrt(2 * free)
    return min(1.0, 3 * smallest), long_enough or size > 16 and _likelier_random(text, alphabet)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets in a text, in code points, by start and then kind."""
    lower = text.lower()
    found = []
    if any(name in lower for name in SECRET_NAMES):
        found += [(ASSIGN, *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(ACCESS, *m.span()) for m in _ACCESS.finditer(text)]
    found += [(HEX, *m.span()) for m in _HEX.finditer(text)]
    tested = sorted((*randomness(m[0]), *m.span()) for m in _LONG_STRING.finditer(text)
                    if not any(a < m.end() and m.start() < b for _, a, b in found))
    # The largest p-value under its share of the allowed rate, and all below it, are dismissed.
    dismissed = max((i for i, (p, *_) in enumerate(tested, 1) if p <= FALSE_DISMISSALS * i / len(tested)), default=0)
    found += [(RANDOM, start, end) for _, long_enough, start, end in tested[dismissed:] if long_enough]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(text: Column) -> Column:
    """Array of (kind, start, end) for a text column; empty for null."""
    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t or "")] for t in texts],
                         dtype=object)

    return scan(text)


def redact_text(text: str, mask: str = "[secret]") -> str:
    """The text with every secret replaced by ``mask``."""
    parts, done = [], 0
    for _, start, end in find_secrets(text):
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join(parts) + text[done:] if parts else text


def redact_secrets(text: Column) -> Column:
    """A text column with secrets replaced; null stays null."""
    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else redact_text(t) for t in texts], dtype=object)

    return redact(text)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, positions and a digest of the secrets in every document."""
    found = read_table(spark, folder, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", count(ASSIGN).alias("n_assign"), count(ACCESS).alias("n_access"), count(HEX).alias("n_hex"),
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != RANDOM)), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))
