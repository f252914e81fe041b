"""Decoding of binary payloads (message keys and values, agent event bodies).

Spark's ``decode`` throws on malformed input.  Casting the bytes to a string
keeps them as they are, and ``make_valid_utf8`` then replaces each maximal
invalid byte sequence with U+FFFD, as the Unicode standard recommends.
``is_valid_utf8`` rejects overlong forms, surrogates and truncated sequences.
Both are JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(data: Column | str) -> Column:
    """Bytes decoded as UTF-8, invalid sequences replaced; null stays null."""
    return F.make_valid_utf8(_col(data).cast("string"))


def is_utf8(data: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8; null for null input."""
    return F.is_valid_utf8(_col(data).cast("string"))
