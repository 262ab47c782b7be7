"""The funding rule replayed on past years, each scored from earlier loans only."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions import adjusted_pd, risk_adjusted_profit, to_number
from lendlake.params import FundingParams
from lendlake.plans.candidates import CANDIDATE_COLUMNS
from lendlake.plans.cohorts import score_cohorts
from lendlake.plans.features import RAW_FEATURE_INPUTS, derive_features, issue_year
from lendlake.plans.optimizer import Selection, select_loans
from lendlake.plans.profits import FINISHED, delivered_loans
from lendlake.plans.risk_model import fit_by_year


def past_loans(files: DataFrame) -> DataFrame:
    """Feature rows of delivered loans whose issue month can be read, with ``issue_year`` and ``earned``.

    ``earned`` is what a finished loan paid beyond its amount; NULL for open loans.
    """
    loans = delivered_loans(files, [*RAW_FEATURE_INPUTS, "issue_d", "total_pymnt"]).withColumnRenamed("id", "loan_id")
    earned = F.when(F.col("loan_status").isin(FINISHED), to_number("total_pymnt") - to_number("loan_amnt"))
    dated = loans.withColumn("issue_year", issue_year("issue_d")).withColumn("earned", earned)
    return derive_features(dated.where("issue_year is not null"), ("issue_year", "earned"))


def replay_funding(loans: DataFrame, params: FundingParams, write: Callable[[int, DataFrame], object], parallel: int = 4) -> dict[int, Selection]:
    """Fund each year's ``loans`` with the full budget; returns the outcome of each year's selection.

    The model of a year knows only loans of earlier years, so a year without
    any, or with one label among them, is left out. ``write`` gets a year and
    its candidates with decisions, from a few threads at once: the years don't depend
    on each other.
    """
    rows, columns, models, _ = fit_by_year(loans, keep=("purpose", "earned"))
    if not models:
        rows.unpersist()
        return {}
    scored = score_cohorts(rows, columns, "issue_year", models, keep=("loan_id", "loan_amnt", "purpose", "expected_interest", "earned"))
    candidates = scored.where("loan_amnt is not null").select("issue_year", *CANDIDATE_COLUMNS, "earned").persist()
    candidates.count()
    rows.unpersist()

    def fund(year: int) -> Selection:
        decisions, outcome = select_loans(candidates.where(F.col("issue_year") == year), params)
        write(year, decisions.select("issue_year", *CANDIDATE_COLUMNS, "approved", "earned"))
        return outcome

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        outcomes = dict(zip(models, pool.map(fund, models)))
    candidates.unpersist()
    return outcomes


def yearly_profits(decisions: DataFrame, params: FundingParams) -> DataFrame:
    """Per year: loans approved, the profit that the model expected of them, and what the finished ones have earned."""
    expected = risk_adjusted_profit("expected_interest", adjusted_pd("prob_default", "purpose", params.retained_risk, params.msme_purposes))
    chosen = decisions.where("approved = 1").groupBy("issue_year")
    return chosen.agg(F.count(F.lit(1)).alias("n_approved"), F.sum(expected).alias("modelled_profit"), F.count("earned").alias("n_finished"), F.sum("earned").alias("earned_profit")).orderBy("issue_year")
