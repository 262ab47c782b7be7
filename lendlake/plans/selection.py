"""Loan selection: which candidates to fund under budget, risk ceiling and MSME quota.

For loan i let a be its amount, p its adjusted default probability, v its
risk-adjusted profit and m its MSME flag; x is the 0/1 decision. The model is

    maximise  sum v x
    subject to  sum a x <= B                 (capital)
                sum (p - P) a x <= 0         (capital-weighted PD <= P)
                sum (Q - m) a x <= 0         (MSME share of deployed capital >= Q)

Loans with no profit (NULL expected interest) or a non-positive amount are
never chosen. This module stores decision tables; the search itself is in
``lendlake.plans.optimizer``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lendlake.params import FundingParams
from lendlake.plans.reports import RESULT_COLUMNS, constraint_totals
from lendlake.sources.store import TableStore

DECISIONS_TABLE = "optimization_results"


@dataclass(frozen=True)
class StoreOutcome:
    status: str
    profit: float
    capital: float
    stored_version: str | None


def store_decisions(results: DataFrame, params: FundingParams, store: TableStore, table: str = DECISIONS_TABLE) -> tuple[DataFrame, StoreOutcome]:
    """Replace the decision table only when the approved set passes the constraint check.

    Returns the stored rows (no rows when the check fails, in which case the
    previous table stays as it was) and the outcome.
    """
    check = constraint_totals(results, params).collect()[0]
    if not check["valid"]:
        outcome = StoreOutcome("invalid", float(check["profit"]), float(check["capital"]), None)
        return results.select(*RESULT_COLUMNS).limit(0), outcome
    version = store.replace(table, results.select(*RESULT_COLUMNS))
    outcome = StoreOutcome("stored", float(check["profit"]), float(check["capital"]), version)
    return store.read(table, version), outcome


def selection_report(decisions: DataFrame, params: FundingParams, selection) -> str:
    """The console summary of a selection, as printed after each run."""
    from lendlake.plans.reports import selection_summary

    s = selection_summary(decisions, params).collect()[0]
    share = "n/a" if s["msme_share"] is None else f"{100 * s['msme_share']:.2f}%"
    return (
        f"status {selection.status}; evaluated {s['n_evaluated']:,}; approved {s['n_approved']:,}; "
        f"capital {s['capital']:,.2f} of {s['capital_limit']:,.2f}; profit {s['profit']:,.2f} "
        f"(bound {selection.upper_bound:,.2f}, gap {100 * selection.gap:.4f}%); "
        f"weighted PD {100 * s['weighted_pd']:.2f}%; MSME share {share}"
    )
