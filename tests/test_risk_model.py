"""Risk model: medians, splits, ROC areas and the logistic fit against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from conftest import assert_matches_sql, duck

from lendlake import jobs
from lendlake.plans import risk_model as rm
from lendlake.plans import risk_model_sql as sql


@pytest.fixture(scope="module")
def small_features(spark, small_dir):
    return jobs.loan_features(spark, small_dir).persist()


def test_model_input_matrix_matches_sql(spark, odd_dir):
    assert_matches_sql(jobs.model_input_matrix(spark, odd_dir), duck(odd_dir), sql.MODEL_INPUT_MATRIX_SQL)


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_exact_medians_match_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_matches_sql(jobs.impute_median(spark, path), duck(path), sql.IMPUTE_MEDIAN_SQL)


def test_exact_medians_spread_over_buckets(spark, monkeypatch):
    from lendlake.operators import ranking

    monkeypatch.setattr(ranking, "DEFAULT_ROWS_PER_BUCKET", 3)
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (2.0,), (7.0,)], "x double")
    row = rm.exact_medians(df, ["x"]).collect()[0]
    assert row["median"] == float(np.median([1, 2, 3, 10, 2, 7])) and row["n_missing"] == 1
    even = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    assert rm.exact_medians(even, ["x"]).collect()[0]["median"] == 2.5


def test_approx_medians_within_rank_error(spark, odd_dir):
    f = jobs.loan_features(spark, odd_dir)
    approx = {r.column_name: r for r in jobs.approx_median_impute(spark, odd_dir).collect()}
    pdf = f.select(*rm.NUMERIC_PREDICTORS).toPandas()
    for c in rm.NUMERIC_PREDICTORS:
        vals = np.sort(pdf[c].dropna().to_numpy(dtype=float))
        m = approx[c].median
        n = len(vals)
        lo, hi = np.searchsorted(vals, m, "left"), np.searchsorted(vals, m, "right")
        mid = (n - 1) / 2
        assert lo - 0.01 * n <= mid <= hi - 1 + 0.01 * n
        assert approx[c].n_missing == int(pdf[c].isna().sum())


def test_stratified_split_and_folds(spark, odd_dir):
    f = jobs.loan_features(spark, odd_dir)
    split = rm.stratified_split(f).toPandas()
    for _, g in split.groupby("is_default"):
        assert int(g.is_test.sum()) == int(round(0.2 * len(g)))
    again = rm.stratified_split(f.repartition(7)).toPandas().set_index("loan_id").is_test
    assert (split.set_index("loan_id").is_test == again.loc[split.loan_id].to_numpy()).all()
    other_seed = rm.stratified_split(f, seed=7).toPandas().set_index("loan_id").is_test
    assert (other_seed.loc[split.loan_id].to_numpy() != split.is_test.to_numpy()).any()
    folds = rm.stratified_folds(f).toPandas()
    for _, g in folds.groupby("is_default"):
        sizes = g.fold.value_counts()
        assert len(sizes) == 5 and sizes.max() - sizes.min() <= 1


def _brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_exact_auc_with_ties(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "prob_default double, is_default int")
    row = rm.exact_auc(df).collect()[0]
    assert (row.n_pos, row.n_neg, row.auc) == (2, 2, 0.875)
    empty = spark.createDataFrame([(0.1, 0)], "prob_default double, is_default int")
    assert rm.exact_auc(empty).collect()[0].auc is None


def test_binned_auc_without_scores(spark):
    empty = spark.createDataFrame([], "prob_default double, is_default int")
    assert tuple(rm.binned_auc(empty).first()) == (0, 0, None)


def test_holdout_auc_matches_sql_and_brute_force(spark, small_dir):
    assert_matches_sql(jobs.holdout_auc(spark, small_dir), duck(small_dir), sql.HOLDOUT_AUC_SQL)
    f = jobs.loan_features(spark, small_dir).select("loan_id", "is_default")
    s = jobs.join_scores(spark, small_dir).select("loan_id", "prob_default").where("prob_default is not null")
    pdf = f.join(s, "loan_id").toPandas()
    exact = jobs.holdout_auc(spark, small_dir).collect()[0].auc
    assert abs(exact - _brute_auc(pdf.prob_default.tolist(), pdf.is_default.tolist())) < 1e-12
    binned = jobs.binned_auc(spark, small_dir).collect()[0].auc
    assert abs(binned - exact) <= 0.002


def _numpy_newton(x, y):
    n, d = x.shape
    xe = np.column_stack([x, np.ones(n)])
    beta = np.zeros(d + 1)
    pen = np.ones(d + 1)
    pen[-1] = 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-xe @ beta))
        g = xe.T @ (p - y) + pen * beta
        h = xe.T @ (xe * (p * (1 - p))[:, None]) + np.diag(pen)
        step = np.linalg.solve(h, -g)
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def test_newton_fit_matches_numpy_and_mllib(spark, small_features):
    fit, prep, design_df = rm.full_fit(small_features)
    st = prep.standardized(design_df).toPandas()
    x = st[prep.kept].to_numpy(dtype=float)
    beta = _numpy_newton(x, st.label.to_numpy(dtype=float))
    assert np.allclose(fit.weights, beta[:-1], atol=1e-8) and abs(fit.intercept - beta[-1]) < 1e-8
    ml, _, _ = rm.full_fit(small_features, solver="mllib")
    assert np.allclose(ml.weights, fit.weights, atol=1e-4)


def test_out_of_fold_scores(spark, small_features):
    oof = rm.out_of_fold_scores(small_features).toPandas()
    assert oof.loan_id.is_unique and len(oof) == small_features.count()
    assert ((oof.prob_default > 0) & (oof.prob_default < 1)).all()
    rate = small_features.toPandas().is_default.mean()
    assert abs(oof.prob_default.mean() - rate) < 0.01


def test_train_pd_model_reports_split_sizes(spark, small_features):
    row = rm.train_pd_model(small_features).collect()[0]
    n = small_features.count()
    assert row.n_train + row.n_test == n and 0.0 <= row.auc <= 1.0


def test_one_hot_and_standardize(spark, odd_dir):
    f = jobs.loan_features(spark, odd_dir)
    cats = rm.purpose_categories(f)
    dummies = rm.one_hot_purpose(f, cats).collect()
    keys = {tuple(sorted(r.dummies)) for r in dummies}
    assert len(keys) == 1 and all(sum(r.dummies.values()) <= 1 for r in dummies)
    stats = {r.column_name: r for r in jobs.standardize_features(spark, odd_dir).collect()}
    assert set(stats) == set(rm.NUMERIC_PREDICTORS) | {f"purpose_{c}" for c in cats}
    assert all(r.scale > 0 for r in stats.values())


def test_bucketed_running_totals_change_nothing(spark, small_dir, monkeypatch):
    """Splits, folds and ROC areas are the same whether one bucket or many carry the running totals."""
    from lendlake.operators import ranking

    f = jobs.loan_features(spark, small_dir).persist()
    scores = jobs.join_scores(spark, small_dir).select("loan_id", "prob_default")
    split = sorted(map(tuple, rm.stratified_split(f).collect()))
    folds = sorted(map(tuple, rm.stratified_folds(f).collect()))
    auc = rm.holdout_auc(f, scores).collect()[0]
    monkeypatch.setattr(ranking, "DEFAULT_ROWS_PER_BUCKET", 37)
    assert sorted(map(tuple, rm.stratified_split(f).collect())) == split
    assert sorted(map(tuple, rm.stratified_folds(f).collect())) == folds
    again = rm.holdout_auc(f, scores).collect()[0]
    assert again.n_pos == auc.n_pos and abs(again.auc - auc.auc) < 1e-12


def test_running_totals_with_a_thousand_buckets(spark):
    from lendlake.operators.ranking import running_totals

    rows = spark.range(3000).select((F.col("id") % 2).alias("g"), "id", (F.col("id") % 7).alias("v"))
    totals = running_totals(rows, ["id"], {"so_far": F.col("v")}, ["g"], rows_per_bucket=3)
    assert len(totals._jdf.queryExecution().optimizedPlan().toString()) < 20_000
    expected, sums = {}, [0, 0]
    for i in range(3000):
        sums[i % 2] += i % 7
        expected[i] = sums[i % 2]
    assert {r.id: r.so_far for r in totals.collect()} == expected


@pytest.mark.parametrize("name,query", [("one_hot_purpose", sql.ONE_HOT_PURPOSE_SQL),
                                        ("standardize_features", sql.STANDARDIZE_FEATURES_SQL)])
def test_design_jobs_match_sql(spark, odd_dir, name, query):
    assert_matches_sql(getattr(jobs, name)(spark, odd_dir), duck(odd_dir), query, digits=9)
