"""Candidate jobs against their reference SQL, and formatting edge cases."""

from __future__ import annotations

import pytest
from conftest import assert_matches_sql, duck

from lendlake import jobs
from lendlake.plans import candidates_sql as sql

CASES = [
    ("join_scores", sql.JOIN_SCORES_SQL),
    ("eligible_candidates", sql.ELIGIBLE_CANDIDATES_SQL),
    ("msme_flag", sql.MSME_FLAG_SQL),
    ("adjusted_pd", sql.ADJUSTED_PD_SQL),
    ("risk_adjusted_profit", sql.RISK_ADJUSTED_PROFIT_SQL),
    ("sample_keys", sql.SAMPLE_KEYS_SQL),
    ("hash_sample_candidates", sql.HASH_SAMPLE_CANDIDATES_SQL),
    ("feasibility_batch", sql.FEASIBILITY_BATCH_SQL),
    ("msme_feasibility_check", sql.MSME_FEASIBILITY_CHECK_SQL),
    ("msme_supply", sql.MSME_SUPPLY_SQL),
    ("relaxed_quota", sql.RELAXED_QUOTA_SQL),
    ("format_rupees", sql.FORMAT_RUPEES_SQL),
    ("format_percent", sql.FORMAT_PERCENT_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_candidate_jobs_match_sql(spark, odd_dir, name, query):
    assert_matches_sql(getattr(jobs, name)(spark, odd_dir), duck(odd_dir), query)


@pytest.mark.parametrize("name,query", CASES[6:11], ids=[c[0] for c in CASES[6:11]])
def test_candidate_jobs_match_sql_small(spark, small_dir, name, query):
    assert_matches_sql(getattr(jobs, name)(spark, small_dir), duck(small_dir), query)


def test_large_hash_sample_uses_distributed_rank(spark, odd_dir, monkeypatch):
    """A sample above the single-task top-n size is cut at an exact rank, with the same rows."""
    from lendlake.operators import sampling
    from lendlake.plans import candidates as cand

    eligible = jobs.eligible_candidates(spark, odd_dir)
    small = {r.loan_id for r in cand.hash_sample(eligible, 3000).collect()}
    monkeypatch.setattr(sampling, "TOP_N_IN_ONE_TASK", 10)
    from lendlake.operators import ranking

    monkeypatch.setattr(ranking, "DEFAULT_ROWS_PER_BUCKET", 500)
    big = {r.loan_id for r in cand.hash_sample(eligible, 3000).collect()}
    assert small == big and len(big) == 3000
