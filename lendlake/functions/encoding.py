"""Encodings of categorical loan fields. Matching is exact: case and spaces count."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loan statuses that count as a default.
DEFAULT_STATUSES = (
    "Charged Off",
    "Default",
    "Does not meet the credit policy. Status:Charged Off",
    "Late (31-120 days)",
)

# Credit grade letter to rank.
GRADE_RANKS = {"A": 1, "B": 2, "C": 3, "D": 4, "E": 5, "F": 6, "G": 7}

# Home ownership to a rank that reflects stability; anything else is 0.
HOME_RANKS = {"MORTGAGE": 3, "OWN": 2, "RENT": 1}

# Income verification status to rank; anything else is 0.
VERIFICATION_RANKS = {"Verified": 2, "Source Verified": 1, "Not Verified": 0}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lookup(c, mapping: dict) -> Column:
    c = _col(c)
    items = list(mapping.items())
    first_key, first_val = items[0]
    expr = F.when(c == first_key, F.lit(first_val))
    return reduce(lambda e, kv: e.when(c == kv[0], F.lit(kv[1])), items[1:], expr)


def default_label(status) -> Column:
    """1 for a defaulted status, else 0 (open loans and NULL included)."""
    return F.when(_col(status).isin(*DEFAULT_STATUSES), F.lit(1)).otherwise(F.lit(0)).cast("int")


def grade_ordinal(grade) -> Column:
    """``A``..``G`` to 1..7; any other text or NULL gives NULL."""
    return _lookup(grade, GRADE_RANKS).cast("int")


def home_ordinal(home) -> Column:
    """MORTGAGE 3, OWN 2, RENT 1, anything else 0 (never NULL)."""
    return _lookup(home, HOME_RANKS).otherwise(F.lit(0)).cast("int")


def verification_ordinal(status) -> Column:
    """Verified 2, Source Verified 1, anything else 0 (never NULL)."""
    return _lookup(status, VERIFICATION_RANKS).otherwise(F.lit(0)).cast("int")


def is_msme(purpose, purposes) -> Column:
    """True when the purpose is exactly one of the MSME purposes; NULL is false."""
    purposes = list(purposes)
    if not purposes:
        return F.lit(False)
    return F.coalesce(_col(purpose).isin(*purposes), F.lit(False))
