"""Models fitted side by side against models fitted one by one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendlake import jobs
from lendlake.plans import features as feat
from lendlake.plans import risk_model as rm
from lendlake.plans.reports import constraint_totals
from lendlake.sources import tables


def test_folds_fitted_together_equal_folds_fitted_alone(spark, small_dir):
    features = jobs.loan_features(spark, small_dir).persist()
    together = {r.loan_id: r.prob_default for r in rm.out_of_fold_scores(features).collect()}
    design_df, design = rm.design_table(features, rm.purpose_categories(features))
    rows = design_df.join(rm.stratified_folds(features).select("loan_id", "fold"), "loan_id").persist()
    prep = rm.fit_preparation(rows.drop("fold"), design)
    ready = prep.standardized(rows, extra=["fold"]).persist()
    fit = rm.fit_logistic_newton(ready.where("fold <> 2"), prep.kept)
    alone = {r.loan_id: r.prob_default for r in rm.predict(fit, ready.where("fold = 2")).collect()}
    assert len(together) == features.count() and len(alone) > 50
    assert all(together[k] == pytest.approx(p, abs=1e-8) for k, p in alone.items())


def test_each_year_is_scored_from_earlier_loans(spark, small_dir):
    raw = tables.loan_records(spark, small_dir)
    found = {r.issue_year: r for r in jobs.out_of_time_backtest(spark, small_dir).collect()}
    dated = feat.dated_features(raw).persist()
    sizes = {r.issue_year: r["count"] for r in dated.groupBy("issue_year").count().collect()}
    assert set(found) == set(sorted(sizes)[1:])
    for year, r in found.items():
        assert r.n_test == sizes[year] and r.n_train == sum(n for y, n in sizes.items() if y < year)
    year = max(found)
    earlier = dated.where(F.col("issue_year") < year)
    fit, prep, _ = rm.full_fit(earlier.drop("issue_year"))
    scored = rm.score_with_saved(dated.where(F.col("issue_year") == year), rm.saved_model(spark, fit, prep))
    auc = rm.exact_auc(scored).first()
    assert found[year].mean_pd == pytest.approx(scored.agg(F.avg("prob_default")).first()[0], abs=1e-8)
    assert found[year].auc == pytest.approx(auc.auc, abs=1e-6) and found[year].n_defaults == auc.n_pos
    # later loans have no influence
    cut = {r.issue_year: r for r in rm.out_of_time_backtest(dated.where(F.col("issue_year") < year)).collect()}
    assert all(cut[y].mean_pd == pytest.approx(found[y].mean_pd, abs=1e-9) if found[y].mean_pd is not None else cut[y].mean_pd is None for y in cut)


def test_new_loans_are_scored_by_the_saved_model(spark, small_dir):
    funded = jobs.fund_new_applicants(spark, small_dir).persist()
    known = tables.loan_records(spark, small_dir).select(F.col("id").alias("loan_id"))
    assert funded.count() == funded.select("loan_id").distinct().count() > 50
    assert funded.join(known, "loan_id", "left_semi").count() == 0 and funded.where("prob_default is null or loan_amnt is null").count() == 0
    assert constraint_totals(funded, jobs.base_params(spark, small_dir)).first().valid and funded.where("approved = 1").count() > 0
    # on the book itself, the saved model gives what the fitted one gives
    store = jobs.default_store(spark, small_dir)
    saved = rm.score_with_saved(jobs.loan_features(spark, small_dir), store.read("default_model")).select("loan_id", "prob_default")
    both = saved.join(jobs.predict_pd(spark, small_dir).withColumnRenamed("prob_default", "fitted"), "loan_id")
    assert both.where("abs(prob_default - fitted) > 1e-9").count() == 0 and both.count() == saved.count()
    # a purpose made up for the test is treated like none
    strange = jobs.loan_features(spark, small_dir).limit(20).withColumn("purpose", F.lit("moon trip"))
    missing = strange.withColumn("purpose", F.lit(None).cast("string"))
    score = lambda df: sorted(r.prob_default for r in rm.score_with_saved(df, store.read("default_model")).collect())
    assert score(strange) == score(missing)
