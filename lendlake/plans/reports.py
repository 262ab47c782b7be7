"""Portfolio reports over a decision table.

A decision table ("results") has one row per evaluated candidate:
``loan_id, loan_amnt, purpose, expected_interest, prob_default`` (the raw
probability) and ``approved`` (1 or 0). The reports recompute the adjusted
default probability and the risk-adjusted profit from the funding rules, as
the dashboard does, and return one DataFrame per figure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions import adjusted_pd, format_percent, format_rupees, is_msme, risk_adjusted_profit
from lendlake.params import FundingParams

RESULT_COLUMNS = ["loan_id", "loan_amnt", "purpose", "expected_interest", "prob_default", "approved"]

# Exact decimal types for constraint checks: probabilities and fractions
# carry 18 decimals, amounts 6.
_PD_DEC = "decimal(20,18)"
_FRAC_DEC = "decimal(20,18)"
_AMT_DEC = "decimal(24,6)"


def with_model_terms(results: DataFrame, params: FundingParams) -> DataFrame:
    """Add the funding model's terms: m (MSME flag), p (adjusted PD), a (amount), v (profit)."""
    p = adjusted_pd("prob_default", "purpose", params.retained_risk, params.msme_purposes)
    return results.select(
        "*",
        is_msme("purpose", params.msme_purposes).alias("m"),
        p.alias("p"),
        F.col("loan_amnt").alias("a"),
        risk_adjusted_profit("expected_interest", p).alias("v"),
    )


def _approved() -> Column:
    return F.col("approved") == 1


def _sum_approved(c: Column) -> Column:
    return F.coalesce(F.sum(F.when(_approved(), c)), F.lit(0.0))


def _weighted_pd(capital: Column, risk: Column) -> Column:
    return F.when(capital > 0, risk / capital).otherwise(F.lit(0.0))


def _summary_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n_evaluated"),
        F.count_if(_approved()).alias("n_approved"),
        _sum_approved(F.col("a")).alias("capital"),
        _sum_approved(F.when(F.col("m"), F.col("a")).otherwise(F.lit(0.0))).alias("msme_capital"),
        _sum_approved(F.col("p") * F.col("a")).alias("risk_weight"),
        _sum_approved(F.col("v")).alias("profit"),
    ]


def filter_by_decision(results: DataFrame, value: int = 1) -> DataFrame:
    """Rows whose decision equals ``value`` (1 approved, 0 rejected)."""
    return results.where(F.col("approved") == F.lit(value))


def split_by_selection(candidates: DataFrame, chosen_ids: DataFrame) -> DataFrame:
    """Each candidate once, tagged ``chosen`` or ``rest`` by membership in ``chosen_ids``."""
    ids = chosen_ids.select("loan_id").distinct()
    chosen = candidates.join(ids, "loan_id", "left_semi").select("loan_id", F.lit("chosen").alias("side"))
    rest = candidates.join(ids, "loan_id", "left_anti").select("loan_id", F.lit("rest").alias("side"))
    return chosen.unionByName(rest)


def tag_and_union(chosen: DataFrame, rest: DataFrame) -> DataFrame:
    """Stack chosen rows (approved 1) over the remaining rows (approved 0)."""
    cols = RESULT_COLUMNS[:-1]
    return chosen.select(*cols, F.lit(1).alias("approved")).unionByName(
        rest.select(*cols, F.lit(0).alias("approved"))
    )


def row_counts(raw: DataFrame, features: DataFrame, results: DataFrame) -> DataFrame:
    """Rows loaded, feature rows, candidates evaluated and approved, as one row.

    The three inputs are tagged and stacked, and one aggregation counts them.
    """
    tagged = (
        raw.select(F.lit(0).alias("src"), F.lit(0).alias("approved"))
        .unionByName(features.select(F.lit(1).alias("src"), F.lit(0).alias("approved")))
        .unionByName(results.select(F.lit(2).alias("src"), F.col("approved")))
    )
    return tagged.agg(
        F.count_if(F.col("src") == 0).alias("n_loaded"),
        F.count_if(F.col("src") == 1).alias("n_features"),
        F.count_if(F.col("src") == 2).alias("n_evaluated"),
        F.count_if((F.col("src") == 2) & (F.col("approved") == 1)).alias("n_approved"),
    )


def capital_totals(results: DataFrame, params: FundingParams) -> DataFrame:
    t = with_model_terms(results, params).agg(*_summary_aggs())
    return t.select("capital", "msme_capital")


def weighted_pd(results: DataFrame, params: FundingParams) -> DataFrame:
    t = with_model_terms(results, params).agg(*_summary_aggs())
    return t.select(_weighted_pd(F.col("capital"), F.col("risk_weight")).alias("weighted_pd"))


def total_profit(results: DataFrame, params: FundingParams) -> DataFrame:
    return with_model_terms(results, params).agg(*_summary_aggs()).select("profit")


def msme_share(results: DataFrame, params: FundingParams) -> DataFrame:
    t = with_model_terms(results, params).agg(*_summary_aggs())
    return t.select(F.try_divide(F.col("msme_capital"), F.col("capital")).alias("msme_share"))


def approval_rate(results: DataFrame) -> DataFrame:
    """Percentage of evaluated candidates approved; 0.0 for an empty table."""
    return results.agg(
        F.coalesce(F.lit(100.0) * F.avg(F.col("approved").cast("double")), F.lit(0.0)).alias("approval_rate")
    )


def selection_summary(results: DataFrame, params: FundingParams) -> DataFrame:
    """One row: evaluated, approved, capital against the limit, profit, weighted PD, MSME share."""
    t = with_model_terms(results, params).agg(*_summary_aggs())
    return t.select(
        "n_evaluated",
        "n_approved",
        "capital",
        F.lit(float(params.capital_limit)).alias("capital_limit"),
        "profit",
        _weighted_pd(F.col("capital"), F.col("risk_weight")).alias("weighted_pd"),
        F.try_divide(F.col("msme_capital"), F.col("capital")).alias("msme_share"),
    )


def _rupee_text(c: Column) -> Column:
    return F.concat(F.lit("₹"), format_rupees(c, 0))


def executive_kpis(results: DataFrame, params: FundingParams) -> DataFrame:
    """The dashboard's KPI row: numbers and their display text."""
    t = with_model_terms(results, params).agg(*_summary_aggs())
    avg_pd = _weighted_pd(F.col("capital"), F.col("risk_weight"))
    rate = F.when(F.col("n_evaluated") > 0, F.lit(100.0) * F.col("n_approved") / F.col("n_evaluated")).otherwise(
        F.lit(0.0)
    )
    base = t.select("capital", "profit", avg_pd.alias("avg_pd"), rate.alias("approval_rate"))
    return base.select(
        "*",
        F.concat(_rupee_text(F.col("capital")), F.lit(" / "), _rupee_text(F.lit(float(params.capital_limit)))).alias(
            "capital_text"
        ),
        _rupee_text(F.col("profit")).alias("profit_text"),
        format_percent(F.col("avg_pd"), 2).alias("risk_text"),
        format_percent(F.lit(float(params.max_avg_pd)), 2).alias("ceiling_text"),
        format_percent(F.col("approval_rate"), 1, scale=1.0).alias("approval_text"),
    )


def capital_allocation(results: DataFrame, params: FundingParams) -> DataFrame:
    """Two rows: capital deployed and the unused part of the budget."""
    deployed = results.agg(_sum_approved(F.col("loan_amnt")).alias("d"))
    return deployed.selectExpr(
        f"stack(2, 'Deployed', d, 'Unused Buffer', CAST({float(params.capital_limit)!r} AS DOUBLE) - d) "
        "as (status, amount)"
    )


def risk_profit_points(results: DataFrame) -> DataFrame:
    """Raw PD, gross expected interest and decision of every candidate."""
    return results.select("loan_id", "prob_default", "expected_interest", "approved")


def approved_ledger(results: DataFrame) -> DataFrame:
    """Approved loans with rupee amounts (two decimals) and the raw PD as a percentage."""
    return filter_by_decision(results, 1).select(
        "loan_id",
        "purpose",
        F.concat(F.lit("₹"), format_rupees("loan_amnt", 2)).alias("amount_text"),
        F.concat(F.lit("₹"), format_rupees("expected_interest", 2)).alias("interest_text"),
        format_percent("prob_default", 2).alias("pd_text"),
    )


def exact_terms(results: DataFrame, params: FundingParams) -> DataFrame:
    """The model terms as exact decimals, for constraint checks."""
    a = F.col("loan_amnt").try_cast(_AMT_DEC)
    raw_pd = F.col("prob_default").cast(_PD_DEC)
    m = is_msme("purpose", params.msme_purposes)
    p = F.when(m, (raw_pd * F.lit(params.retained_risk).cast(_FRAC_DEC)).cast(_PD_DEC)).otherwise(raw_pd)
    return results.select(
        "*",
        m.alias("m"),
        a.alias("a_dec"),
        ((p - F.lit(params.max_avg_pd).cast(_FRAC_DEC)) * a).alias("risk_dec"),
        ((F.lit(params.min_msme_frac).cast(_FRAC_DEC) - F.when(m, F.lit(1)).otherwise(F.lit(0))) * a).alias(
            "quota_dec"
        ),
        risk_adjusted_profit(
            "expected_interest", adjusted_pd("prob_default", "purpose", params.retained_risk, params.msme_purposes)
        ).alias("v"),
    )


def constraint_totals(results: DataFrame, params: FundingParams) -> DataFrame:
    """Profit and the three constraint sums of the approved rows, and whether they are valid.

    Validity is judged in exact decimals: capital within the budget, no excess
    risk over the ceiling, no shortfall against the MSME quota, and no
    approved row without interest or with a non-positive amount.
    """
    t = exact_terms(results, params).where(_approved())
    sums = t.agg(
        F.coalesce(F.sum("v"), F.lit(0.0)).alias("profit"),
        F.sum("a_dec").alias("cap"),
        F.sum("risk_dec").alias("risk"),
        F.sum("quota_dec").alias("quota"),
        F.count_if(F.col("expected_interest").isNull() | ~(F.col("loan_amnt") > 0) | F.col("a_dec").isNull()).alias("bad"),
    )
    zero = F.lit(0)
    cap = F.coalesce(F.col("cap"), zero.cast(_AMT_DEC))
    risk = F.coalesce(F.col("risk"), zero)
    quota = F.coalesce(F.col("quota"), zero)
    valid = (cap <= F.lit(params.capital_limit).cast("decimal(24,6)")) & (risk <= 0) & (quota <= 0) & (
        F.col("bad") == 0
    )
    return sums.select(
        "profit",
        cap.cast("double").alias("capital"),
        risk.cast("double").alias("risk_excess"),
        quota.cast("double").alias("quota_excess"),
        valid.alias("valid"),
    )
