"""Decimal digits of every script (Unicode category Nd), mapped to ASCII.

The table is built from the Unicode database by rule, not listed by hand:
each Nd character maps to its digit value.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _digit_table() -> tuple[str, str]:
    src = [chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Nd"]
    src = [ch for ch in src if not ("0" <= ch <= "9")]
    return "".join(src), "".join(str(unicodedata.digit(ch)) for ch in src)


_FROM, _TO = _digit_table()

# An optional sign then one or more decimal digits of any script; nothing else.
SIGNED_DIGITS = r"\A[+-]?\p{Nd}+\z"


def to_ascii_digits(text: Column) -> Column:
    return F.translate(text, _FROM, _TO)


def parse_int32(text: Column) -> Column:
    """The 32-bit value of a signed run of Unicode digits, null when malformed or out of range."""
    return F.when(text.rlike(SIGNED_DIGITS), to_ascii_digits(text).try_cast("int"))
