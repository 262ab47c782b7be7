"""Default timing, drift, reasons, loan versions, candidates from two streams and the replay of past years."""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np
import pytest
from conftest import assert_matches_sql, duck
from pyspark.sql import functions as F

from lendlake import jobs
from lendlake.plans import monitoring, policy_backtest, reasons
from lendlake.plans import risk_model as rm
from lendlake.plans.candidates_sql import SCORED_CANDIDATES_SQL
from lendlake.plans.features import RAW_FEATURE_INPUTS
from lendlake.plans.reports import constraint_totals
from lendlake.sources import history, tables
from lendlake.sources.store import TableStore
from lendlake.streaming import candidate_stream


def test_default_timing(spark):
    # made-up loans: grade, status, issue month, month of the last payment
    loans = [
        ("A", "Charged Off", "Jan-2015", "Mar-2015"), ("A", "Fully Paid", "Dec-2014", "Feb-2015"), ("A", "Current", "Jan-2015", "Feb-2015"),
        ("A", "Default", "Jan-2015", ""), ("A", "Charged Off", "Jan-2015", "Jan-2016"), ("A", "Fully Paid", "Mar-2015", "Jan-2015"),
        ("", "Charged Off", "Jan-2015", "Jan-2015"), ("B", "Fully Paid", "jan-2015", ""), ("B", "Fully Paid", "", "Jan-2015"), ("B", "Fully Paid", "Jan-2015", "2015"),
    ]
    text = "\n".join(["id,grade,loan_status,issue_d,last_pymnt_d", *[f"{i},{','.join(r)}" for i, r in enumerate(loans)]])
    files = spark.createDataFrame([("x", datetime(2020, 1, 1), text)], "file_name string, arrived_at timestamp, content string")
    got = {(r.grade, r.month): tuple(r)[2:] for r in monitoring.default_timing(files).collect()}
    # five loans of grade A; one defaults at once, one leaves open, one is repaid and two default later
    expected = {("A", 0): (5, 1, 0, 0.2), ("A", 1): (4, 0, 0, 0.2), ("A", 2): (3, 1, 1, 0.2 + 0.8 / 3), ("A", 12): (1, 1, 0, 0.2 + 0.8 / 3 + 0.8 / 3), (None, 0): (1, 1, 0, 1.0)}
    assert got.keys() == expected.keys()
    for k, row in expected.items():
        assert got[k] == pytest.approx(row, abs=1e-12)


def test_default_timing_of_the_test_tables(spark, small_dir):
    by_grade: dict = {}
    for r in sorted(jobs.default_timing(spark, small_dir).collect(), key=lambda r: (r.grade or "", r.month)):
        before = by_grade.get(r.grade)
        assert 0 <= r.cumulative_default <= 1 and r.n_defaults + r.n_repaid <= r.n_at_risk
        assert before is None or before.cumulative_default <= r.cumulative_default and before.n_at_risk > r.n_at_risk
        by_grade[r.grade] = r
    assert len(by_grade) >= 5


def _features(spark, rows):
    """Made-up feature rows: interest rate and purpose; every other predictor is NULL."""
    df = spark.createDataFrame(rows, "int_rate double, purpose string")
    return df.select("*", *[F.lit(None).cast("double").alias(c) for c in rm.NUMERIC_PREDICTORS if c != "int_rate"])


def test_feature_drift(spark):
    rng = np.random.default_rng(5)
    sides = []
    for n, shift in ((400, 0), (150, 2)):
        values = [None if v % 7 == 0 else float(v + shift) for v in rng.integers(0, 25, n)]
        sides.append(list(zip(values, rng.choice(np.array(["car", "Car", "house", None], object), n).tolist())))
    book, new = (_features(spark, s) for s in sides)
    got = {r.predictor: r for r in monitoring.feature_drift(book, new).collect()}
    a, b = ([v for v, _ in s if v is not None] for s in sides)
    gap = max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in a + b)
    assert got["int_rate"].distance == pytest.approx(gap, abs=1e-12)
    assert (got["int_rate"].n_book, got["int_rate"].n_new, got["int_rate"].missing_book) == (len(a), len(b), pytest.approx(1 - len(a) / 400))
    p, q = ([t for _, t in s if t is not None] for s in sides)
    assert got["purpose"].distance == pytest.approx(sum(abs(p.count(t) / len(p) - q.count(t) / len(q)) for t in ("car", "Car", "house")) / 2)
    assert got["dti"].distance is None and got["dti"].missing_new == 1 and len(got) == 14
    assert {r.predictor: r.distance for r in monitoring.feature_drift(new, book).collect()} == pytest.approx({k: r.distance for k, r in got.items()})
    twice = {r.predictor: r.distance for r in monitoring.feature_drift(book, book.unionByName(book)).collect()}
    assert twice["int_rate"] == twice["purpose"] == 0
    none = monitoring.feature_drift(book, book.limit(0)).collect()
    assert len(none) == 14 and all(r.distance is None and r.missing_new is None and r.n_new == 0 for r in none)


def test_reasons_add_up_to_the_log_odds(spark, small_dir):
    features = jobs.loan_features(spark, small_dir)
    model = {r.term: r.coefficient for r in rm.fit_pd_model(features).collect()}
    predicted = {r.loan_id: r.prob_default for r in rm.predict_pd(features).collect()}
    found: dict = {}
    for r in reasons.decline_reasons(features, top=14).collect():
        found.setdefault(r.loan_id, {})[r["rank"]] = r
    assert found.keys() == predicted.keys()
    for loan, rows in found.items():
        values = [rows[k].contribution for k in range(1, 15)]
        assert values == sorted(values, reverse=True) and len({r.predictor for r in rows.values()}) == 14
        p = predicted[loan]
        assert rows[1].prob_default == pytest.approx(p, abs=1e-9)
        assert sum(values) + model["intercept"] == pytest.approx(math.log(p / (1 - p)), abs=1e-6)
    assert jobs.decline_reasons(spark, small_dir).count() == 3 * len(predicted)


def _versions(rows):
    """loan_id, version_no, valid_from, valid_to and amount, worked out one record at a time."""
    out = []
    for loan in {r[0] for r in rows}:
        told: list = []
        for written, _, _, amount in sorted(r[1:] for r in rows if r[0] == loan):
            if told and told[-1][0] == written:
                continue
            told.append((written, amount))
        kept = [t for k, t in enumerate(told) if k == 0 or t[1] != told[k - 1][1]]
        out += [(loan, k + 1, t, kept[k + 1][0] if k + 1 < len(kept) else None, a) for k, (t, a) in enumerate(kept)]
    return sorted(out)


def test_history_equals_a_rebuild(spark, tmp_path):
    # made-up files: name, day of writing, records; the later steps bring late and repeated ones
    steps = [
        [("c", 5, ["1,100", "2,7", "1,999"]), ("d", 9, ["1,100", "3,5"])],
        [("c", 5, ["1,100", "2,7", "1,999"]), ("a", 7, ["1,150"]), ("b", 5, ["2,8"])],
        [("e", 3, ["1,100", "4,1"]), ("f", 4, [])],
        [("e", 3, ["1,100", "4,1"])],
    ]
    store, seen = TableStore(spark, str(tmp_path)), {}
    for files in steps:
        seen |= {name: (day, rows) for name, day, rows in files}
        df = spark.createDataFrame([(n, datetime(2020, 1, d), "\n".join(["id,loan_amnt", *r])) for n, d, r in files], "file_name string, written_at timestamp, content string")
        got = history.loan_history(store, history.append_files(df, store))
        records = [(*r.split(",")[:1], datetime(2020, 1, day), name, k, r.split(",")[1]) for name, (day, rows) in seen.items() for k, r in enumerate(rows)]
        assert sorted(tuple(r)[:5] for r in got.collect()) == _versions(records)
    assert got.columns == ["loan_id", "version_no", "valid_from", "valid_to", *RAW_FEATURE_INPUTS]
    assert len(store.committed_units(store.latest_version(history.RECORDS_TABLE))) == 3


def test_candidates_from_two_streams(spark, small_dir, odd_dir, tmp_path):
    for folder in (small_dir, odd_dir):
        assert_matches_sql(jobs.stream_scored_candidates(spark, folder), duck(folder), SCORED_CANDIDATES_SQL)
    # the same rows in three arrivals: some loans come before their scores, some after, and all scores are sent again
    loans, scores = tables.loan_records(spark, small_dir), tables.loan_scores(spark, small_dir)
    part = lambda c: F.pmod(F.xxhash64(c), F.lit(2))
    steps = [(loans.where(part("row_seq") == 0), scores.where(part("loan_id") == 1)), (loans.where("false"), scores), (loans.where(part("row_seq") == 1), scores.where("false"))]
    sizes = []
    for k, (a, b) in enumerate(steps):
        a.coalesce(1).write.parquet(f"{tmp_path}/loans/{k}")
        b.coalesce(1).write.parquet(f"{tmp_path}/scores/{k}")
        candidate_stream.run_candidate_stream(spark, f"{tmp_path}/loans/*", loans.schema, f"{tmp_path}/scores/*", scores.schema, f"{tmp_path}/out", f"{tmp_path}/progress")
        sizes.append(candidate_stream.published_candidates(spark, f"{tmp_path}/out").count())
    assert 0 < sizes[0] < sizes[1] < sizes[2]
    assert_matches_sql(candidate_stream.published_candidates(spark, f"{tmp_path}/out"), duck(small_dir), SCORED_CANDIDATES_SQL)


def test_past_years_are_funded_from_earlier_loans(spark, small_dir):
    params = jobs.base_params(spark, small_dir)
    # 240 loans made from the raw rows, ten months of issue in each of three years
    raw = tables.loan_records(spark, small_dir).where("id is not null and loan_amnt is not null").orderBy("row_seq").limit(240).toPandas()
    raw["issue_d"] = [f"Jan-{2012 + k % 3}" for k in range(len(raw))]
    raw["total_pymnt"] = "1000"

    def replay(rows):
        content = rows[["id", *RAW_FEATURE_INPUTS, "issue_d", "total_pymnt"]].to_csv(index=False)
        loans = policy_backtest.past_loans(spark.createDataFrame([("x", datetime(2020, 1, 1), content)], "file_name string, arrived_at timestamp, content string"))
        found = {}
        outcomes = policy_backtest.replay_funding(loans, params, lambda year, df: found.update({year: (constraint_totals(df, params).first(), {r.loan_id: r for r in df.collect()})}))
        return loans, outcomes, found

    loans, outcomes, found = replay(raw)
    assert outcomes.keys() == found.keys() == {2013, 2014}
    means = {r.issue_year: r.mean_pd for r in rm.out_of_time_backtest(loans).collect()}
    for year, (totals, rows) in found.items():
        assert totals["valid"] and totals["profit"] >= 0.99 * outcomes[year].upper_bound > 0
        assert np.mean([r.prob_default for r in rows.values()]) == pytest.approx(means[year], abs=1e-9)
    # what becomes of the loans of 2013 changes the decisions of 2014 only
    raw.loc[raw["issue_d"] == "Jan-2013", ["loan_status", "total_pymnt"]] = ["Charged Off", "5"]
    _, _, changed = replay(raw)
    decided = lambda rows: {k: (round(r.prob_default, 9), r.approved) for k, r in rows.items()}
    assert decided(changed[2013][1]) == decided(found[2013][1]) and decided(changed[2014][1]) != decided(found[2014][1])
    assert {r.earned for r in changed[2013][1].values()} == {5 - r.loan_amnt for r in changed[2013][1].values()}
