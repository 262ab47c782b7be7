"""Named jobs over a folder of loan tables.

Every function here takes ``(spark, folder)``, reads the tables it needs from
``folder`` and returns the job's result as a DataFrame. Jobs that must store
a table (``loan_features``, ``loan_predictions``, ``optimization_results``,
the raw loan table) write it to the versioned table store in the session's
shared checkpoint folder and return what they stored.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions import format_percent as percent_text
from lendlake.params import FundingParams, scenario_by_name, scenarios_from_table
from lendlake.plans import candidates as cand
from lendlake.plans import features as feat
from lendlake.plans import monitoring
from lendlake.plans import optimizer as opt
from lendlake.plans import policy_backtest, profits, reasons
from lendlake.plans import risk_model as rm
from lendlake.plans import selection as sel
from lendlake.plans.reports import constraint_totals
from lendlake.sources import ingest as ing
from lendlake.sources import book, history, tables
from lendlake.sources.connectors import CatalogTables
from lendlake.sources.csv_extracts import parse_extracts
from lendlake.streaming import candidate_stream, feature_stream, ingest_stream, snapshots
from lendlake.sources.store import default_store


# -- raw rows -----------------------------------------------------------------
def project_raw_loans(spark: SparkSession, folder: str) -> DataFrame:
    """The sixteen raw columns the feature job reads, id renamed to loan_id."""
    return feat.project_raw_loans(tables.loan_records(spark, folder))


def drop_null_loan_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows that carry a loan id."""
    return feat.drop_null_loan_ids(tables.loan_records(spark, folder))


def first_row_per_loan(spark: SparkSession, folder: str) -> DataFrame:
    """First row_seq and row count of every loan id."""
    return feat.first_row_per_loan(tables.loan_records(spark, folder))


def duplicate_loan_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids on several raw rows, with whether the copies agree."""
    return feat.duplicate_loan_ids(tables.loan_records(spark, folder))


def parse_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Plain numeric raw fields parsed to doubles."""
    return feat.parse_numbers(tables.loan_records(spark, folder))


def parse_percents(spark: SparkSession, folder: str) -> DataFrame:
    """Interest rate and revolving utilisation in percentage points."""
    return feat.parse_percents(tables.loan_records(spark, folder))


def term_months(spark: SparkSession, folder: str) -> DataFrame:
    """Loan term in months from the term text."""
    return feat.term_months_of(tables.loan_records(spark, folder))


def expected_interest(spark: SparkSession, folder: str) -> DataFrame:
    """Gross expected interest of every raw row."""
    return feat.expected_interest_of(tables.loan_records(spark, folder))


def default_label(spark: SparkSession, folder: str) -> DataFrame:
    """Default label of every raw row."""
    return feat.default_labels(tables.loan_records(spark, folder))


def grade_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    """Credit grade rank of every raw row."""
    return feat.grade_ranks(tables.loan_records(spark, folder))


def home_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    """Home ownership rank of every raw row."""
    return feat.home_ranks(tables.loan_records(spark, folder))


def verification_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    """Income verification rank of every raw row."""
    return feat.verification_ranks(tables.loan_records(spark, folder))


def raw_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per parsed field, present values and values that failed to parse."""
    return feat.raw_parse_failures(tables.loan_records(spark, folder))


def raw_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Columns and types of the raw loan table."""
    return feat.raw_schema_check(spark, tables.loan_records(spark, folder))


# -- features -----------------------------------------------------------------
def loan_features(spark: SparkSession, folder: str) -> DataFrame:
    """The feature rows (not stored), for jobs that build on them."""
    return feat.build_loan_features(tables.loan_records(spark, folder))


def build_loan_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the features and replace the stored loan_features table."""
    store = default_store(spark, folder)
    store.replace("loan_features", loan_features(spark, folder))
    return store.read("loan_features")


def purpose_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows per purpose, most frequent first."""
    return feat.purpose_distribution(loan_features(spark, folder))


def default_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows per default label."""
    return feat.default_distribution(loan_features(spark, folder))


# -- candidates ---------------------------------------------------------------


def base_params(spark: SparkSession, folder: str) -> FundingParams:
    """The ``base`` funding scenario of the folder's scenario table."""
    return scenario_by_name(tables.funding_scenarios(spark, folder), "base")


def join_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows joined to their default probabilities."""
    features = feat.candidate_features(tables.loan_records(spark, folder))
    return cand.join_scores(features, tables.loan_scores(spark, folder))


def eligible_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Joined loans with an amount and a default probability."""
    return cand.eligible_candidates(join_scores(spark, folder))


def msme_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each loan belongs to the MSME segment (default purposes)."""
    return cand.msme_flags(loan_features(spark, folder), FundingParams().msme_purposes)


def adjusted_pd(spark: SparkSession, folder: str) -> DataFrame:
    """Default probability after the MSME guarantee (default rules)."""
    return cand.adjusted_pds(join_scores(spark, folder), FundingParams())


def risk_adjusted_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Expected interest discounted by the adjusted default probability (default rules)."""
    return cand.risk_adjusted_profits(join_scores(spark, folder), FundingParams())


def sample_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The MD5 sampling key of every scored loan id."""
    return cand.sample_keys(tables.loan_scores(spark, folder))


def hash_sample_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """The base scenario's repeatable hash sample of candidates."""
    return cand.hash_sample(eligible_candidates(spark, folder), base_params(spark, folder).candidate_limit)


def feasibility_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The first candidates by id, used by the MSME feasibility check."""
    return cand.feasibility_batch(eligible_candidates(spark, folder))


def msme_feasibility_check(spark: SparkSession, folder: str) -> DataFrame:
    """MSME supply of the feasibility batch, with a lowered quota on a shortfall."""
    return cand.msme_feasibility(feasibility_batch(spark, folder), base_params(spark, folder))


def msme_supply(spark: SparkSession, folder: str) -> DataFrame:
    """MSME capital among the base candidates against the quota's need."""
    return cand.msme_supply(hash_sample_candidates(spark, folder), base_params(spark, folder))


def relaxed_quota(spark: SparkSession, folder: str) -> DataFrame:
    """For every funding scenario, the quota its candidates can supply."""
    scenarios = scenarios_from_table(tables.funding_scenarios(spark, folder))
    return cand.relaxed_quota(eligible_candidates(spark, folder), scenarios)


def format_rupees(spark: SparkSession, folder: str) -> DataFrame:
    """Expected interest and instalment of every raw row as Indian-grouped rupee text."""
    return feat.rupee_columns(tables.loan_records(spark, folder))


def format_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Every score's default probability as percentage text."""
    scores = tables.loan_scores(spark, folder)
    return scores.select("loan_id", percent_text(F.col("prob_default"), 2).alias("pd_pct"))


# -- risk model -----------------------------------------------------------------
def model_input_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Label, numeric predictors and purpose of every feature row."""
    return rm.model_input_matrix(loan_features(spark, folder))


def one_hot_purpose(spark: SparkSession, folder: str) -> DataFrame:
    """Purpose indicator map of every feature row (first category dropped)."""
    features = loan_features(spark, folder)
    return rm.one_hot_purpose(features, rm.purpose_categories(features))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 80/20 split of the feature rows that keeps the default ratio."""
    return rm.stratified_split(loan_features(spark, folder))


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Five seeded folds of the feature rows that keep the default ratio."""
    return rm.stratified_folds(loan_features(spark, folder))


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and NULL count of every numeric predictor."""
    return rm.exact_medians(loan_features(spark, folder), rm.NUMERIC_PREDICTORS)


def approx_median_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Median of every numeric predictor within a bounded rank error."""
    return rm.approx_medians(loan_features(spark, folder), rm.NUMERIC_PREDICTORS)


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population deviation of every predictor after imputation."""
    features = loan_features(spark, folder)
    design_df, design = rm.design_table(features, rm.purpose_categories(features))
    prep = rm.fit_preparation(design_df, design)
    rows = [(n, prep.stats[c][0], prep.stats[c][1]) for c, n in zip(prep.kept, prep.names_of(prep.kept))]
    return spark.createDataFrame(rows, "column_name string, mean double, scale double")


def fit_pd_model(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the default model fitted on all feature rows."""
    return rm.fit_pd_model(loan_features(spark, folder))


def predict_pd(spark: SparkSession, folder: str) -> DataFrame:
    """Default probability of every feature row from the all-rows model."""
    return rm.predict_pd(loan_features(spark, folder))


def holdout_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC area of the stored scores against the default labels."""
    return rm.holdout_auc(loan_features(spark, folder), tables.loan_scores(spark, folder))


def binned_auc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area of the stored scores from score histograms."""
    return rm.scores_binned_auc(loan_features(spark, folder), tables.loan_scores(spark, folder))


def train_pd_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on a stratified 80% split and report the exact held-out ROC area."""
    return rm.train_pd_model(loan_features(spark, folder))


def score_out_of_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold out-of-fold default probabilities; replaces the loan_predictions table."""
    store = default_store(spark, folder)

    def stored(scores: DataFrame) -> DataFrame:
        return store.read("loan_predictions", store.replace("loan_predictions", scores))

    return rm.out_of_fold_scores(loan_features(spark, folder), sink=stored)


def out_of_time_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per issue year: the default model of all earlier loans, measured on that year's."""
    return rm.out_of_time_backtest(feat.dated_features(tables.loan_records(spark, folder)))


def pd_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted against observed defaults in ten equal risk bands per scoring model."""
    return rm.pd_calibration(loan_features(spark, folder), tables.loan_scores(spark, folder))


def profit_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per credit grade, the profit that the funding formula expects and what finished loans have earned."""
    return profits.profit_backtest(tables.read_table(spark, folder, "loan_csv_drops"))


def funding_policy_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Fund every past year's loans on what was known before it, and show what they have earned.

    Decisions are stored in the ``policy_backtest`` table; modelled and earned profit per year are printed.
    """
    params, store = base_params(spark, folder), default_store(spark, folder)
    version = store.new_version("policy_backtest")
    loans = policy_backtest.past_loans(tables.read_table(spark, folder, "loan_csv_drops"))
    if not policy_backtest.replay_funding(loans, params, lambda year, decisions: store.write_unit(version, f"{year:04d}", decisions)):
        return spark.createDataFrame([], "issue_year int, loan_id string, loan_amnt double, purpose string, expected_interest double, prob_default double, approved int, earned double")
    decisions = store.read("policy_backtest", version)
    for r in policy_backtest.yearly_profits(decisions, params).collect():
        print(", ".join(f"{k} {v}" for k, v in r.asDict().items()))
    return decisions


def default_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Share of loans that has defaulted by each month after issue, per credit grade."""
    return monitoring.default_timing(tables.read_table(spark, folder, "loan_csv_drops"))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far newly delivered loans are from the book, per predictor of the default model."""
    new = feat.new_loan_features(parse_extracts(tables.loan_csv_files(spark, folder)), tables.loan_records(spark, folder))
    return monitoring.feature_drift(loan_features(spark, folder), new)


def decline_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """The three predictors that raise each loan's default probability most."""
    return reasons.decline_reasons(loan_features(spark, folder))


def loan_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge files that have arrived since the last call into the stored history of loan versions."""
    store = default_store(spark, folder)
    return history.loan_history(store, history.append_files(tables.read_table(spark, folder, "loan_csv_drops"), store))


def catalog_loan_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Features, scores and selection as named catalogue tables, and a list of their columns."""
    catalog = CatalogTables(spark, f"{default_store(spark, folder).root}/catalog")
    params = base_params(spark, folder)
    catalog.replace("raw_loan_data", tables.loan_records(spark, folder))
    catalog.replace("loan_features", feat.build_loan_features(catalog.read("raw_loan_data")))
    rm.out_of_fold_scores(catalog.read("loan_features"), sink=partial(catalog.replace, "loan_predictions"))
    joined = cand.join_scores(catalog.read("loan_features"), catalog.read("loan_predictions"))
    candidates = cand.hash_sample(cand.eligible_candidates(joined), params.candidate_limit)
    decisions, _ = opt.select_loans(candidates, params)
    if constraint_totals(decisions, params).first()["valid"]:
        catalog.replace("optimization_results", decisions)
    return catalog.columns(["raw_loan_data", "loan_features", "loan_predictions", "optimization_results"])


def save_default_model(spark: SparkSession, folder: str) -> None:
    """Fit the default model on the loaded book and save it in the ``default_model`` table."""
    fit, prep, rows = rm.full_fit(loan_features(spark, folder))
    default_store(spark, folder).replace("default_model", rm.saved_model(spark, fit, prep))
    rows.unpersist()


def fund_new_applicants(spark: SparkSession, folder: str) -> DataFrame:
    """Score newly delivered loans with the saved default model and choose which of them to fund."""
    save_default_model(spark, folder)
    new = feat.new_loan_features(parse_extracts(tables.loan_csv_files(spark, folder)), tables.loan_records(spark, folder))
    scored = rm.score_with_saved(new, default_store(spark, folder).read("default_model"))
    candidates = cand.eligible_candidates(scored.select(*cand.CANDIDATE_COLUMNS))
    return _select_and_store(spark, folder, base_params(spark, folder), candidates, "applicant_decisions")


# -- selection ------------------------------------------------------------------
def base_candidates(spark: SparkSession, folder: str, params: FundingParams | None = None) -> DataFrame:
    params = params or base_params(spark, folder)
    return cand.hash_sample(eligible_candidates(spark, folder), params.candidate_limit)


def select_at_fixed_prices(spark: SparkSession, folder: str, mu: float = 1.0, nu: float = 0.0) -> DataFrame:
    """Approve the best valid prefix of the base candidates ranked at fixed constraint prices."""
    params = base_params(spark, folder)
    return opt.select_at_fixed_prices(opt.model_terms(base_candidates(spark, folder, params), params), params, mu, nu)


def selection_upper_bound(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous-relaxation bound on the base scenario's funding profit."""
    params = base_params(spark, folder)
    ne, ub = opt.upper_bound(base_candidates(spark, folder, params), params)
    return spark.createDataFrame([(int(ne), float(ub))], "n_eligible bigint, upper_bound double")


def select_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Select the base scenario's loans and report profit, bound and gap."""
    params = base_params(spark, folder)
    _, s = opt.select_loans(base_candidates(spark, folder, params), params)
    return spark.createDataFrame(
        [(s.status, s.n_approved, s.objective, s.upper_bound, s.gap)],
        "status string, n_approved bigint, objective double, upper_bound double, gap double",
    )


def _select_and_store(spark: SparkSession, folder: str, params: FundingParams, candidates: DataFrame, table: str) -> DataFrame:
    """Select, store the decisions if they are valid, print the report with the time that it took."""
    began = time.time()
    cands = candidates.persist()
    decisions, s = opt.select_loans(cands, params)
    stored, outcome = sel.store_decisions(decisions, params, default_store(spark, folder), table)
    report = sel.selection_report(stored if outcome.stored_version else decisions, params, s)
    print(f"{report}; table {outcome.status}; {time.time() - began:.1f} s")
    cands.unpersist()
    return stored


def select_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Select the base scenario's loans and store one decision per candidate."""
    params = base_params(spark, folder)
    return _select_and_store(spark, folder, params, base_candidates(spark, folder, params), sel.DECISIONS_TABLE)


def select_portfolio_whole_book(spark: SparkSession, folder: str) -> DataFrame:
    """Select among all eligible loans of the book under the base rules; stored in a table of its own."""
    params = base_params(spark, folder).with_(candidate_limit=None)
    joined = eligible_candidates(spark, folder).where(~F.isnan("loan_amnt") & ~F.isnan("prob_default"))
    return _select_and_store(spark, folder, params, joined, "whole_book_decisions")


def _per_scenario(spark: SparkSession, folder: str, run: Callable[[DataFrame, FundingParams], tuple], parallel: int) -> list[tuple]:
    """``run(candidates, scenario)`` for every funding scenario, a few at once, so that their many small jobs share the cluster.

    Scenarios with the same candidate limit share one cached sample; those without
    a limit share the cached book.
    """
    scenarios = scenarios_from_table(tables.funding_scenarios(spark, folder))
    eligible = eligible_candidates(spark, folder).persist()
    eligible.count()
    pools = {n: cand.hash_sample(eligible, n).persist() for n in {p.candidate_limit for p in scenarios} - {None}}
    for pool in pools.values():
        pool.count()
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as threads:
        rows = list(threads.map(lambda p: run(pools.get(p.candidate_limit, eligible), p), scenarios))
    for pool in (*pools.values(), eligible):
        pool.unpersist()
    return rows


def selection_gap_certificate(spark: SparkSession, folder: str, parallel: int = 4) -> DataFrame:
    """Per funding scenario, a bound on the profit with its prices, and an allocation that nearly reaches it.

    The shares of the loans that make up the allocations are stored in the
    ``relaxation_weights`` table; each profit is summed from there.
    """
    store = default_store(spark, folder)
    version = store.new_version("relaxation_weights")

    def run(candidates: DataFrame, p: FundingParams) -> tuple:
        relaxed = opt.gap_certificate(candidates, p, partial(store.write_unit, version, f"{p.scenario_id:08d}"))
        return (p.scenario_id, relaxed.upper_bound, *relaxed.prices)

    rows = _per_scenario(spark, folder, run, parallel)
    bounds = spark.createDataFrame(rows, "scenario_id bigint, upper_bound double, price_capital double, price_risk double, price_quota double")
    profits = store.read("relaxation_weights", version).groupBy("scenario_id").agg(F.sum("profit").alias("profit"))
    return bounds.join(profits, "scenario_id", "left").select(
        "scenario_id", F.coalesce("profit", F.lit(0.0)).alias("allocation_profit"), "upper_bound", "price_capital", "price_risk", "price_quota"
    )


def scenario_sweep_selection(spark: SparkSession, folder: str, parallel: int = 4) -> DataFrame:
    """Run the selection once per funding scenario and report the outcomes side by side."""
    from lendlake.plans.reports import selection_summary

    def run(candidates: DataFrame, p: FundingParams) -> tuple:
        decisions, s = opt.select_loans(candidates, p)
        summ = selection_summary(decisions, p).collect()[0]
        return (p.scenario_id, s.n_candidates, summ["n_approved"], summ["capital"], summ["profit"],
                summ["weighted_pd"], summ["msme_share"], s.upper_bound)

    rows = _per_scenario(spark, folder, run, parallel)
    return spark.createDataFrame(
        rows,
        "scenario_id bigint, n_candidates bigint, n_approved bigint, capital double, profit double, "
        "weighted_pd double, msme_share double, upper_bound double",
    )


# -- loading and streams ---------------------------------------------------------
def _stream_dir(spark: SparkSession, folder: str, name: str) -> str:
    """Where a stream keeps its output and progress; a later call goes on from there."""
    return f"{default_store(spark, folder).root}/streams/{name}"


def ingest_loan_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load every CSV extract into a new version of the raw loan table."""
    store = default_store(spark, folder)
    ing.load_extracts(spark, tables.loan_csv_files(spark, folder), store, resume=False)
    return ing.loaded_records(store)


def resume_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Continue the newest raw-table load, loading only the units it is missing."""
    store = default_store(spark, folder)
    ing.load_extracts(spark, tables.loan_csv_files(spark, folder), store, resume=True)
    return ing.loaded_records(store)


def incremental_feature_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Append new raw rows and extracts to the loan book and bring loan_features up to date.

    The table equals a rebuild from all rows: late files take their place in the
    order of delivery, and running the job again on the same files changes nothing.
    """
    store = default_store(spark, folder)
    version = book.append_arrivals(tables.loan_records(spark, folder), tables.loan_csv_files(spark, folder), store)
    return store.read("loan_features", store.replace("loan_features", feat.derive_features(book.first_rows(store, version))))


def stream_ingest_loan_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the CSV extracts that have arrived since the last call into the raw table, each exactly once."""
    run = _stream_dir(spark, folder, "extracts")
    schema = tables.loan_csv_files(spark, folder).schema
    q = ingest_stream.start_extract_stream(spark, tables.stream_source(folder, tables.LOAN_CSV_FILES), schema,
                                           f"{run}/raw", f"{run}/checkpoint")
    q.awaitTermination()
    return ingest_stream.streamed_records(spark, f"{run}/raw")


def _first_row_stream(spark: SparkSession, folder: str) -> str:
    run = _stream_dir(spark, folder, "first_rows")
    schema = tables.loan_records(spark, folder).schema
    q = feature_stream.start_first_row_stream(spark, tables.stream_source(folder, tables.LOAN_RECORDS), schema,
                                              f"{run}/rows", f"{run}/checkpoint", files_per_trigger=None)
    q.awaitTermination()
    return f"{run}/rows"


def stream_feature_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Take in the raw rows that have arrived since the last call and replace loan_features."""
    store = default_store(spark, folder)
    current = feature_stream.current_features(spark, _first_row_stream(spark, folder))
    return store.read("loan_features", store.replace("loan_features", current))


def stream_purpose_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Loans per purpose, maintained batch by batch while raw rows stream in."""
    counts = feature_stream.maintained_counts(spark, _first_row_stream(spark, folder), "purpose")
    return counts.orderBy(F.desc("n_loans"), F.asc_nulls_last("purpose"))


def stream_purpose_counts_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Loans per purpose after every day of the stream of raw rows."""
    run = _stream_dir(spark, folder, "purpose_snapshots")
    schema = tables.loan_records(spark, folder).schema
    snapshots.run_purpose_snapshots(spark, tables.stream_source(folder, tables.LOAN_RECORDS), schema, f"{run}/days", f"{run}/checkpoint")
    return snapshots.purpose_snapshots(spark, f"{run}/days")


def stream_scored_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates published as soon as a loan's record and its score have both arrived, from two streams."""
    run = _stream_dir(spark, folder, "scored_candidates")
    loans, scores = ((tables.stream_source(folder, t), tables.read_table(spark, folder, t).schema) for t in (tables.LOAN_RECORDS, tables.LOAN_SCORES))
    candidate_stream.run_candidate_stream(spark, *loans, *scores, f"{run}/candidates", f"{run}/checkpoint")
    return candidate_stream.published_candidates(spark, f"{run}/candidates")


def stream_default_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Loans per default label, maintained batch by batch while raw rows stream in."""
    counts = feature_stream.maintained_counts(spark, _first_row_stream(spark, folder), "is_default")
    return counts.orderBy("is_default")


# -- whole runs -----------------------------------------------------------------
def executive_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's figures from the newest stored decisions (selecting first if none)."""
    from lendlake.plans import end_to_end

    params = base_params(spark, folder)
    store = default_store(spark, folder)
    if not store.exists(sel.DECISIONS_TABLE):
        select_portfolio(spark, folder)
    return end_to_end.dashboard_figures(store.read(sel.DECISIONS_TABLE), params)


def end_to_end_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Extracts through loading, features, out-of-fold scores and selection, in one job."""
    from lendlake.plans import end_to_end

    return end_to_end.end_to_end_decisions(
        spark, tables.loan_records(spark, folder), tables.loan_csv_files(spark, folder),
        base_params(spark, folder), default_store(spark, folder),
    )


def portfolio_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The KPI row of a fresh base-rule selection: raw rows through features, candidates and selection."""
    from lendlake.plans.reports import executive_kpis

    params = base_params(spark, folder)
    cands = base_candidates(spark, folder, params).persist()
    decisions, _ = opt.select_loans(cands, params)
    return executive_kpis(decisions, params)
