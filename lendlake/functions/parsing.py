"""Parsing of raw loan text into numbers.

Raw loan fields arrive as text. A field is a number only when, after leading
and trailing white space is removed, it is a signed decimal or exponent number
(``12.5``, ``-3``, ``.5``, ``1e3``). Anything else (``1,000``, ``12d``,
``1_000``, ``0x10``, ``nan``, ``inf``, the empty string) is NULL. Spark's own
cast would accept ``12d`` and ``inf``, so the text is checked first and the
cast is a ``try_cast``; a value that overflows to infinity is NULL too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Signed decimal or exponent notation, ASCII digits only, with optional
# white space around it; group 1 is the number.
NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
_INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_text(c) -> Column:
    """The number in the field without edge white space; empty when the field is not a number.

    One regular-expression match per field; ``try_cast`` of the empty text is NULL.
    """
    return F.regexp_extract(_col(c), NUMBER_PATTERN, 1)


def to_number(c) -> Column:
    """Text to double; NULL when the text is not a number or overflows."""
    v = number_text(c).try_cast("double")
    return F.when(F.abs(v) < F.lit(_INF), v)


def to_decimal(c, precision: int = 30, scale: int = 10) -> Column:
    """Text to an exact decimal, for money computed without binary rounding."""
    return number_text(c).try_cast(f"decimal({precision},{scale})")


def parse_percent(c) -> Column:
    """Rate text such as ``13.5%`` or ``13.5`` to percentage points (13.5)."""
    return to_number(F.regexp_replace(_col(c), "%", ""))


def term_months(c) -> Column:
    """The first run of ASCII digits in the term text, as a double."""
    return F.regexp_extract(_col(c), "([0-9]+)", 1).try_cast("double")
