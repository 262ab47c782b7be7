"""Funding candidates: loans joined to their default probabilities.

A candidate is a feature row with a score, a non-NULL amount and a non-NULL
default probability. The selection works on a repeatable hash sample of the
candidates (the ``candidate_limit`` loans with the smallest MD5 of their id),
and the MSME feasibility check on the first loans in id order.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions import adjusted_pd, is_msme, risk_adjusted_profit, sample_key
from lendlake.operators.sampling import smallest_n
from lendlake.params import DEFAULT_FEASIBILITY_LIMIT, FundingParams

CANDIDATE_COLUMNS = ["loan_id", "loan_amnt", "purpose", "expected_interest", "prob_default"]


def join_scores(features: DataFrame, scores: DataFrame) -> DataFrame:
    """Inner equi-join of features and scores on the exact loan id text."""
    f = features.select("loan_id", "loan_amnt", "purpose", "expected_interest")
    s = scores.select("loan_id", "prob_default")
    return f.join(s, on="loan_id", how="inner").select(*CANDIDATE_COLUMNS)


def eligible_candidates(joined: DataFrame) -> DataFrame:
    """Joined loans with both an amount and a default probability."""
    return joined.where(F.col("loan_amnt").isNotNull() & F.col("prob_default").isNotNull())


def msme_flags(features: DataFrame, purposes) -> DataFrame:
    return features.select("loan_id", is_msme("purpose", purposes).alias("is_msme"))


def adjusted_pds(joined: DataFrame, params: FundingParams) -> DataFrame:
    return joined.select(
        "loan_id",
        adjusted_pd("prob_default", "purpose", params.retained_risk, params.msme_purposes).alias("adjusted_pd"),
    )


def risk_adjusted_profits(joined: DataFrame, params: FundingParams) -> DataFrame:
    p = adjusted_pd("prob_default", "purpose", params.retained_risk, params.msme_purposes)
    return joined.select("loan_id", risk_adjusted_profit("expected_interest", p).alias("risk_adjusted_profit"))


def sample_keys(scores: DataFrame) -> DataFrame:
    return scores.select("loan_id", sample_key("loan_id").alias("sample_key"))


def hash_sample(eligible: DataFrame, n: int | None) -> DataFrame:
    """The ``n`` candidates with the smallest (MD5 of id, id); all when ``n`` is None."""
    return smallest_n(eligible, [sample_key("loan_id"), F.col("loan_id")], n)


def feasibility_batch(eligible: DataFrame, n: int = DEFAULT_FEASIBILITY_LIMIT) -> DataFrame:
    """The first ``n`` candidates by id in binary text order."""
    return smallest_n(eligible, [F.col("loan_id")], n)


def _capital_sums(df: DataFrame, purposes) -> list[Column]:
    return [
        F.coalesce(F.sum("loan_amnt"), F.lit(0.0)).alias("total_capital"),
        F.coalesce(F.sum(F.when(is_msme("purpose", purposes), F.col("loan_amnt"))), F.lit(0.0)).alias(
            "msme_capital"
        ),
    ]


def _shortfall_cols(msme: Column, params: FundingParams) -> list[Column]:
    required = F.lit(params.min_msme_frac) * F.lit(params.capital_limit)
    short = msme < required
    quota = F.when(short, F.least(F.lit(params.min_msme_frac), msme / F.lit(params.capital_limit))).otherwise(
        F.lit(params.min_msme_frac)
    )
    return [required.alias("required"), short.alias("shortfall"), quota.alias("quota")]


def msme_supply(candidates: DataFrame, params: FundingParams) -> DataFrame:
    """MSME capital among the candidates against the capital the quota needs (Q x B)."""
    totals = candidates.agg(*_capital_sums(candidates, params.msme_purposes))
    required, short, _ = _shortfall_cols(F.col("msme_capital"), params)
    return totals.select("total_capital", "msme_capital", required, short)


def msme_feasibility(batch: DataFrame, params: FundingParams) -> DataFrame:
    """Supply check on a batch, with the quota lowered to what the batch can supply.

    The lowered quota is advice only; the selection keeps its own rules.
    """
    totals = batch.agg(F.count(F.lit(1)).alias("n_batch"), *_capital_sums(batch, params.msme_purposes))
    return totals.select(
        "n_batch", "total_capital", "msme_capital", *_shortfall_cols(F.col("msme_capital"), params)
    )


def relaxed_quota(eligible: DataFrame, scenarios: list[FundingParams]) -> DataFrame:
    """Per scenario: MSME capital among its candidates, and the quota it can supply.

    Scenarios that share a candidate limit share one sample and one
    aggregation, which computes every such scenario's MSME sum at once. Only
    those sums (one number per scenario) reach the driver.
    """
    spark = eligible.sparkSession
    by_limit: dict = defaultdict(list)
    for p in scenarios:
        by_limit[p.candidate_limit].append(p)
    pool = eligible.select("loan_id", "loan_amnt", "purpose").persist()
    msme = {}
    for limit, group in by_limit.items():
        cands = hash_sample(pool, limit)
        row = cands.agg(
            *[
                F.coalesce(F.sum(F.when(is_msme("purpose", p.msme_purposes), F.col("loan_amnt"))), F.lit(0.0)).alias(
                    f"m{p.scenario_id}"
                )
                for p in group
            ]
        ).collect()[0]
        for p in group:
            msme[p.scenario_id] = float(row[f"m{p.scenario_id}"])
    pool.unpersist()
    rows = []
    for p in scenarios:
        m = msme[p.scenario_id]
        required = p.min_msme_frac * p.capital_limit
        short = m < required
        quota = min(p.min_msme_frac, m / p.capital_limit) if short else p.min_msme_frac
        rows.append((p.scenario_id, m, required, short, quota))
    return spark.createDataFrame(
        rows, "scenario_id bigint, msme_capital double, required double, shortfall boolean, quota double"
    )
