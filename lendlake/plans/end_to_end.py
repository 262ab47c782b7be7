"""The whole lending run as one job, and the dashboard's figures.

``end_to_end_decisions`` loads newly arrived CSV extracts after the raw
loan rows, builds one feature row per loan, scores every loan out-of-fold,
selects the loans to fund under the base rules, stores the decisions and
returns the selection summary. ``dashboard_figures`` turns a decision table
into the dashboard's four figures in one long table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.params import FundingParams
from lendlake.plans import candidates as cand
from lendlake.plans import features as feat
from lendlake.plans import optimizer as opt
from lendlake.plans import reports
from lendlake.plans import risk_model as rm
from lendlake.plans import selection as sel
from lendlake.sources import book
from lendlake.sources.store import TableStore


def _joined(separator: str, *columns: str) -> Column:
    """The columns as one text; a NULL is an empty place, so the others keep theirs."""
    return F.concat_ws(separator, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def dashboard_figures(results: DataFrame, params: FundingParams) -> DataFrame:
    """figure, item, value, text: the KPI row, the allocation, the risk points and the ledger."""
    kpis = reports.executive_kpis(results, params)
    kpi_rows = kpis.selectExpr(
        "stack(4, 'capital', capital, capital_text, 'profit', profit, profit_text, "
        "'avg_pd', avg_pd, risk_text, 'approval_rate', approval_rate, approval_text) as (item, value, text)"
    ).select(F.lit("kpi").alias("figure"), "item", "value", "text")
    alloc = reports.capital_allocation(results, params).select(
        F.lit("allocation").alias("figure"), F.col("status").alias("item"), F.col("amount").alias("value"),
        F.lit(None).cast("string").alias("text"),
    )
    points = reports.risk_profit_points(results).select(
        F.lit("risk_points").alias("figure"), F.col("loan_id").alias("item"),
        F.col("prob_default").alias("value"),
        _joined(";", "expected_interest", "approved").alias("text"),
    )
    ledger = reports.approved_ledger(results).select(
        F.lit("ledger").alias("figure"), F.col("loan_id").alias("item"), F.lit(None).cast("double").alias("value"),
        _joined(" | ", "purpose", "amount_text", "interest_text", "pd_text").alias("text"),
    )
    return kpi_rows.unionByName(alloc).unionByName(points).unionByName(ledger)


def end_to_end_decisions(spark: SparkSession, raw: DataFrame, extracts: DataFrame, params: FundingParams,
                         store: TableStore) -> DataFrame:
    """Raw rows and new extracts to stored features, scores, decisions and the summary row."""
    first = book.first_rows(store, book.append_arrivals(raw, extracts, store))
    store.replace("loan_features", feat.derive_features(first))
    features = store.read("loan_features")
    store.replace("loan_predictions", rm.out_of_fold_scores(features))
    scores = store.read("loan_predictions")
    eligible = cand.eligible_candidates(cand.join_scores(features, scores))
    candidates = cand.hash_sample(eligible, params.candidate_limit).persist()
    decisions, selection = opt.select_loans(candidates, params)
    decisions = decisions.persist()
    _, outcome = sel.store_decisions(decisions, params, store)
    summary = reports.selection_summary(decisions, params)
    return summary.select(
        F.lit(selection.status).alias("status"),
        F.lit(outcome.status).alias("stored"),
        "*",
        F.lit(selection.upper_bound).alias("upper_bound"),
        F.lit(selection.gap).alias("gap"),
    )
