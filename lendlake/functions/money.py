"""Money and risk expressions of the funding model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlake.functions.encoding import is_msme


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def expected_interest(installment, months, amount) -> Column:
    """Gross interest: all instalments less the amount lent. NULLs propagate."""
    return _col(installment) * _col(months) - _col(amount)


def adjusted_pd(pd, purpose, retained_risk: float, purposes) -> Column:
    """Default probability after the guarantee: MSME loans keep only ``retained_risk``."""
    pd = _col(pd)
    return F.when(is_msme(purpose, purposes), pd * F.lit(float(retained_risk))).otherwise(pd)


def risk_adjusted_profit(interest, adj_pd) -> Column:
    """Expected interest discounted by the adjusted default probability."""
    return _col(interest) * (F.lit(1.0) - _col(adj_pd))


def sample_key(loan_id) -> Column:
    """Repeatable sampling key: lower-case hex MD5 of the id's UTF-8 text."""
    return F.md5(_col(loan_id).cast("string"))
