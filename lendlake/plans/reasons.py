"""Why the default model rates a loan as it does."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.plans.risk_model import NUMERIC_PREDICTORS, full_fit


def decline_reasons(features: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` predictors that raise each loan's default probability most, one row per loan and rank.

    A predictor's contribution is its weight times its standardised value, so 0
    stands for the average loan; that of purpose is the sum over its columns. All
    contributions and the intercept add up to the log-odds of ``prob_default``.
    A predictor without any known value contributes 0. Everything is computed
    from the loan's own row.
    """
    fit, prep, rows = full_fit(features)
    rows.unpersist()
    part = {c: F.lit(w) * F.col(c) for c, w in zip(fit.columns, fit.weights)}
    purpose = sum((p for c, p in part.items() if c not in NUMERIC_PREDICTORS), F.lit(0.0))
    contributions = {**{c: part.get(c, F.lit(0.0)) for c in NUMERIC_PREDICTORS}, "purpose": purpose}
    # ascending order of the negative contribution, then of the name
    reasons = F.sort_array(F.array(*[F.struct((-v).alias("less"), F.lit(c).alias("predictor")) for c, v in contributions.items()]))
    listed = prep.standardized(rows).select("loan_id", fit.probability().alias("prob_default"), F.posexplode(F.slice(reasons, 1, top)).alias("place", "reason"))
    return listed.select("loan_id", (F.col("place") + 1).alias("rank"), "reason.predictor", (-F.col("reason.less")).alias("contribution"), "prob_default")
