"""Reading numbers that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number, optionally signed, with an optional exponent (JSON number text).
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An optionally signed integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


# Characters a decimal number (DECIMAL_PATTERN) is made of.
DECIMAL_CHARS = "0123456789+-.eE"


def decimal_or_null(text: Column, trim: bool = False) -> Column:
    """The double a decimal text holds, or null for anything else ('', 'n/a', '1,5', 'NaN').

    Text made only of digits, signs, '.', 'e' and 'E' is cast; the cast itself rejects
    every such text that is not a decimal ('1e', '1.2.3', '--1'), so this matches
    DECIMAL_PATTERN without running a regular expression per value.
    """
    t = F.trim(text) if trim else text
    return F.when(F.translate(t, DECIMAL_CHARS, "") == "", t.try_cast("double"))
