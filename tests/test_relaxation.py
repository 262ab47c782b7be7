"""The continuous relaxation from both sides, and selections over whole books."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlake import jobs
from lendlake.params import scenarios_from_table
from lendlake.plans.relaxation import best_mixture
from lendlake.plans.reports import constraint_totals
from lendlake.sources import tables
from lendlake.sources.store import default_store


def test_best_mixture_is_the_best_vertex():
    # two sets: one over budget, one within; half of each or so uses the budget up
    totals = np.array([[100.0, 200.0, 0.0, 0.0], [30.0, 20.0, 0.0, 0.0]])
    weights, prices = best_mixture(totals, 110.0)
    assert weights == pytest.approx([0.5, 0.5]) and prices[0] == pytest.approx(70 / 180)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_certificate_can_be_recomputed(spark, folder, request):
    path = request.getfixturevalue(folder)
    rows = {r.scenario_id: r for r in jobs.selection_gap_certificate(spark, path).collect()}
    weights = default_store(spark, path).read("relaxation_weights")
    eligible = jobs.eligible_candidates(spark, path).persist()
    scenarios = scenarios_from_table(tables.funding_scenarios(spark, path))
    assert set(rows) == {p.scenario_id for p in scenarios}
    for p in scenarios:
        row = rows[p.scenario_id]
        loans = jobs.cand.hash_sample(eligible, p.candidate_limit).join(weights.where(F.col("scenario_id") == p.scenario_id).select("loan_id", "weight"), "loan_id", "left").toPandas()
        loans = loans[loans.expected_interest.notna() & (loans.loan_amnt > 0)]
        x, a, m = loans.weight.fillna(0).to_numpy(), loans.loan_amnt.to_numpy(), loans.purpose.isin(p.msme_purposes).to_numpy().astype(float)
        pd = loans.prob_default.to_numpy() * np.where(m == 1, p.retained_risk, 1)
        v = loans.expected_interest.to_numpy() * (1 - pd)
        slack = 1e-9 * (a @ x)
        assert ((x >= 0) & (x <= 1)).all() and a @ x <= p.capital_limit + slack
        assert (pd - p.max_avg_pd) @ (a * x) <= slack and (p.min_msme_frac - m) @ (a * x) <= slack
        lam, mu, nu = row.price_capital, row.price_risk, row.price_quota
        bound = lam * p.capital_limit + (a * np.maximum(0, v / a - mu * (pd - p.max_avg_pd) - nu * (p.min_msme_frac - m) - lam)).sum()
        assert min(lam, mu, nu) >= 0 and row.upper_bound == pytest.approx(bound, rel=1e-9) and row.allocation_profit == pytest.approx(v @ x, rel=1e-9)
        assert -1e-9 * bound <= row.upper_bound - row.allocation_profit <= 1e-6 * row.upper_bound
    eligible.unpersist()


def test_scenarios_share_their_samples(spark, small_dir, monkeypatch):
    drawn, draw = [], jobs.cand.hash_sample
    monkeypatch.setattr(jobs.cand, "hash_sample", lambda eligible, n: drawn.append(n) or draw(eligible, n))
    assert jobs.selection_gap_certificate(spark, small_dir).count() == 10
    assert sorted(drawn) == [5000, 15000]


def test_whole_book_selection_is_valid_and_near_the_bound(spark, small_dir):
    spark.catalog.clearCache()  # what other tests have left
    params = jobs.base_params(spark, small_dir)
    result = jobs.select_portfolio_whole_book(spark, small_dir)
    assert result.count() == jobs.eligible_candidates(spark, small_dir).count()
    check = constraint_totals(result, params).first()
    _, bound = jobs.opt.upper_bound(jobs.eligible_candidates(spark, small_dir), params)
    assert check.valid and 0.99 * bound <= check.profit <= bound * (1 + 1e-9)
    assert jobs.selection_upper_bound(spark, small_dir).first().upper_bound == pytest.approx(bound, rel=1e-6)
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


@pytest.mark.parametrize("limit, ceiling, quota", [(5e6, 0.1, 0.015), (1e12, 0.1, 0.02), (1e12, 0.05, 0.3), (1e12, 1.0, 0.0), (0.0, 0.1, 0.0)])
def test_best_prefix_without_ranking_the_whole_book(spark, small_dir, limit, ceiling, quota):
    params = jobs.base_params(spark, small_dir).with_(capital_limit=limit, max_avg_pd=ceiling, min_msme_frac=quota)
    terms = jobs.opt.model_terms(jobs.eligible_candidates(spark, small_dir), params).persist()
    n = terms.where("eligible").count()
    for mu, nu in ((0.5, 0.0), (0.0, 0.2)):
        ranked = jobs.opt.ranked_prefixes(terms, params, mu, nu)
        part = jobs.opt.contending_prefixes(terms, params, mu, nu, n, slice_rows=25).persist()
        k, profit = jobs.opt.best_prefix(part, params)
        assert (k, profit) == jobs.opt.best_prefix(ranked, params)
        columns = ["loan_id", "rank", "cum_cap", "cum_risk", "cum_quota", "cum_profit"]
        rows = lambda df: sorted(map(tuple, df.select(columns).collect()))
        assert set(rows(part)) <= set(rows(ranked)) and part.count() < n / 2
        around = f"rank between {k - 8} and {k + 8}"
        assert rows(part.where(around)) == rows(ranked.where(around))
        part.unpersist()
    terms.unpersist()


def test_every_scenario_is_funded_near_its_bound(spark, small_dir):
    swept = jobs.scenario_sweep_selection(spark, small_dir).collect()
    assert len(swept) == 10
    for r in swept:
        assert 0.99 * r.upper_bound <= r.profit <= r.upper_bound * (1 + 1e-9) and r.n_approved <= r.n_candidates
