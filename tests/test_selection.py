"""Loan selection: exact on small books, feasible and near the bound on larger ones."""

from __future__ import annotations

import itertools
from fractions import Fraction

import pytest

from lendlake.params import FundingParams
from lendlake.plans import optimizer as opt
from lendlake.plans.reports import constraint_totals

# Eight loans with unique optima (id, amount, purpose, expected interest, PD).
EIGHT = [
    ("L1", 10000.0, "car", 4000.0, 0.20),
    ("L2", 10000.0, "car", 2500.0, 0.08),
    ("L3", 5000.0, "small_business", 600.0, 0.30),
    ("L4", 15000.0, "car", 2400.0, 0.03),
    ("L5", 10000.0, "car", 3500.0, 0.15),
    ("L6", 5000.0, "car", 900.0, 0.04),
    ("L7", 5000.0, "small_business", 500.0, 0.10),
    ("L8", 20000.0, "car", 7000.0, 0.25),
]
SCHEMA = "loan_id string, loan_amnt double, purpose string, expected_interest double, prob_default double"


def _brute(rows, B, P, Q):
    best = (Fraction(0), ())
    for k in range(len(rows) + 1):
        for combo in itertools.combinations(rows, k):
            cap = sum(Fraction(r[1]) for r in combo)
            p = [Fraction(r[4]) * (Fraction(1, 5) if r[2] == "small_business" else 1) for r in combo]
            risk = sum((pi - Fraction(P)) * Fraction(r[1]) for pi, r in zip(p, combo))
            quota = sum((Fraction(Q) - (r[2] == "small_business")) * Fraction(r[1]) for r in combo)
            if cap <= B and risk <= 0 and quota <= 0:
                profit = sum(Fraction(r[3]) * (1 - pi) for pi, r in zip(p, combo))
                if profit > best[0]:
                    best = (profit, tuple(sorted(r[0] for r in combo)))
    return best


CASES = [
    (40000, 0.10, 0.10, ("L1", "L2", "L3", "L4"), 8392),
    (40000, 1.0, 0.10, ("L1", "L2", "L3", "L5", "L6"), 9903),
    (40000, 0.10, 0.0, ("L1", "L2", "L4", "L6"), 8692),
    (80000, 0.10, 0.10, ("L1", "L2", "L3", "L4", "L5", "L6", "L7"), 12721),
    (4000, 0.10, 0.10, (), 0),
]


@pytest.mark.parametrize("B,P,Q,ids,profit", CASES)
def test_eight_loans_exact(spark, B, P, Q, ids, profit):
    df = spark.createDataFrame(EIGHT, SCHEMA)
    params = FundingParams(capital_limit=float(B), max_avg_pd=P, min_msme_frac=Q)
    assert _brute(EIGHT, B, P, Q)[1] == ids
    decisions, s = opt.select_loans(df, params)
    got = tuple(sorted(r.loan_id for r in decisions.where("approved = 1").collect()))
    assert got == ids
    assert s.status == "optimal" and abs(s.objective - profit) < 1e-6
    assert constraint_totals(decisions, params).collect()[0].valid


def test_no_msme_candidates_funds_nothing(spark):
    rows = [r for r in EIGHT if r[2] != "small_business"]
    _, s = opt.select_loans(spark.createDataFrame(rows, SCHEMA), FundingParams(40000.0, 0.10, 0.10))
    assert s.n_approved == 0 and s.objective == 0.0


def test_ineligible_rows_never_approved(spark):
    rows = EIGHT + [("N1", 1000.0, "car", None, 0.01), ("N2", 0.0, "car", 500.0, 0.01)]
    decisions, _ = opt.select_loans(spark.createDataFrame(rows, SCHEMA), FundingParams(80000.0, 0.10, 0.10))
    flags = {r.loan_id: r.approved for r in decisions.collect()}
    assert flags["N1"] == 0 and flags["N2"] == 0 and len(flags) == 10


def test_huge_amounts_are_not_eligible(spark):
    # an amount made up to exceed every exact sum
    rows = [*EIGHT, ("L9", 1e19, "car", 1e18, 0.01)]
    params = FundingParams(capital_limit=30000.0)
    decisions, chosen = opt.select_loans(spark.createDataFrame(rows, SCHEMA), params)
    assert (chosen.n_candidates, chosen.n_eligible) == (9, 8)
    assert decisions.where("loan_id = 'L9' and approved = 0").count() == 1
    approved = spark.createDataFrame([(*rows[-1], 1)], SCHEMA + ", approved int")
    assert not constraint_totals(approved, params).first().valid


def test_larger_book_is_valid_and_near_bound(spark, small_dir):
    from lendlake import jobs

    params = FundingParams(capital_limit=5_000_000.0)
    cands = jobs.base_candidates(spark, small_dir, params)
    decisions, s = opt.select_loans(cands, params)
    assert constraint_totals(decisions, params).collect()[0].valid
    assert s.objective <= s.upper_bound * (1 + 1e-9)
    assert s.gap < 0.01
    again, s2 = opt.select_loans(cands.repartition(5), params)
    assert {r.loan_id for r in again.where("approved = 1").collect()} == {
        r.loan_id for r in decisions.where("approved = 1").collect()}


def test_fixed_price_selection_is_best_valid_prefix(spark):
    df = spark.createDataFrame(EIGHT, SCHEMA)
    params = FundingParams(capital_limit=40000.0, max_avg_pd=0.10, min_msme_frac=0.10)
    out = {r.loan_id: r for r in opt.select_at_fixed_prices(opt.model_terms(df, params), params, 1.0, 0.0).collect()}
    order = sorted(out.values(), key=lambda r: r["rank"])
    assert [r["rank"] for r in order] == list(range(1, 9))
    k = sum(r.approved for r in out.values())
    assert all(r.approved == (r["rank"] <= k) for r in out.values())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_fixed_prices_match_sql(spark, folder, request):
    from conftest import assert_matches_sql, duck

    from lendlake import jobs
    from lendlake.plans.optimizer_sql import SELECT_AT_FIXED_PRICES_SQL

    path = request.getfixturevalue(folder)
    assert_matches_sql(jobs.select_at_fixed_prices(spark, path), duck(path), SELECT_AT_FIXED_PRICES_SQL)


def test_prefix_sums_over_many_buckets(spark, small_dir, monkeypatch):
    from lendlake import jobs
    from lendlake.operators import ranking

    base = sorted(map(tuple, jobs.select_at_fixed_prices(spark, small_dir).collect()), key=repr)
    monkeypatch.setattr(ranking, "DEFAULT_ROWS_PER_BUCKET", 50)
    again = sorted(map(tuple, jobs.select_at_fixed_prices(spark, small_dir).collect()), key=repr)
    assert again == base


def test_refused_selection_keeps_the_stored_table(spark, tmp_path):
    # made-up loans for the test: one affordable, one far beyond the budget
    from lendlake.params import FundingParams
    from lendlake.plans.selection import DECISIONS_TABLE, store_decisions
    from lendlake.sources.store import TableStore

    store = TableStore(spark, str(tmp_path / "tables"))
    fields = "loan_id string, loan_amnt double, purpose string, expected_interest double, prob_default double, approved int"
    loan = lambda key, amount: spark.createDataFrame([(key, amount, "small_business", 100.0, 0.05, 1)], fields)
    kept, outcome = store_decisions(loan("a", 1000.0), FundingParams(), store)
    assert outcome.status == "stored" and [r.loan_id for r in kept.collect()] == ["a"]
    refused, outcome = store_decisions(loan("b", 1e12), FundingParams(), store)
    assert outcome.status == "invalid" and outcome.stored_version is None and refused.count() == 0
    assert [r.loan_id for r in store.read(DECISIONS_TABLE).collect()] == ["a"]
