"""Column expressions used by the loan jobs. All are native Spark expressions."""

from lendlake.functions.parsing import parse_percent, term_months, to_decimal, to_number
from lendlake.functions.encoding import (
    default_label,
    grade_ordinal,
    home_ordinal,
    is_msme,
    verification_ordinal,
)
from lendlake.functions.money import adjusted_pd, expected_interest, risk_adjusted_profit, sample_key

__all__ = [
    "to_number",
    "to_decimal",
    "parse_percent",
    "term_months",
    "default_label",
    "grade_ordinal",
    "home_ordinal",
    "verification_ordinal",
    "is_msme",
    "adjusted_pd",
    "expected_interest",
    "risk_adjusted_profit",
    "sample_key",
]
