"""Default-probability model: logistic regression on the loan features.

Design: the 13 numeric feature columns as doubles and one 0/1 column per
distinct non-NULL purpose except the alphabetically first (a NULL purpose is
all zeros). Missing values are filled with exact medians, then every column
is standardised with its mean and population deviation (a deviation of 0 is
read as 1). The model minimises ``0.5 |w|^2 + sum log-loss`` with an
unpenalised intercept, the form of an L2 logistic regression with C = 1; in
MLlib that is ``regParam = 1 / n`` without MLlib's own standardisation.

Medians, ranks, folds and the ROC area are computed with distributed
aggregations and running totals; only small statistics (medians, means,
coefficients, category names) reach the driver.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.operators.ranking import dense_positions, running_totals
from lendlake.plans.cohorts import Cohort, fit_cohorts, medians_before, score_cohorts, standardize_cohorts
from lendlake.params import DEFAULT_FOLDS, DEFAULT_MAX_ITER, DEFAULT_SEED, DEFAULT_TEST_FRACTION

NUMERIC_PREDICTORS = [
    "int_rate", "installment", "annual_inc", "dti", "delinq_2yrs", "pub_rec",
    "revol_util", "term_months", "loan_amnt", "expected_interest", "grade_num",
    "home_ownership_num", "verification_num",
]
LABEL = "is_default"
# Purposes are a category column; more distinct values than this means the
# column is not categorical and one-hot encoding it is refused.
MAX_CATEGORIES = 10_000
DEFAULT_TOL = 1e-10


# -- design -------------------------------------------------------------------
def model_input_matrix(features: DataFrame) -> DataFrame:
    """loan_id, the label and the 13 numeric predictors as doubles (NULLs kept), and purpose."""
    return features.select(
        "loan_id",
        F.col(LABEL).alias("label"),
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_PREDICTORS],
        "purpose",
    )


def purpose_categories(features: DataFrame) -> list[str]:
    """The kept purpose categories: distinct non-NULL texts in binary order, first dropped."""
    rows = (
        features.where(F.col("purpose").isNotNull())
        .select("purpose")
        .distinct()
        .limit(MAX_CATEGORIES + 1)
        .collect()
    )
    if len(rows) > MAX_CATEGORIES:
        raise ValueError(f"purpose has more than {MAX_CATEGORIES} distinct values")
    cats = sorted((r[0] for r in rows), key=lambda s: s.encode("utf-8"))
    return cats[1:]


def dummy_name(category: str) -> str:
    return f"purpose_{category}"


def one_hot_purpose(features: DataFrame, categories: list[str]) -> DataFrame:
    """loan_id and a map from ``purpose_<category>`` to 1.0 or 0.0 for every kept category."""
    if not categories:
        empty = F.create_map().cast("map<string,double>")
        return features.select("loan_id", empty.alias("dummies"))
    pairs = []
    for c in categories:
        pairs += [F.lit(dummy_name(c)), F.col("purpose").eqNullSafe(F.lit(c)).cast("double")]
    return features.select("loan_id", F.create_map(*pairs).alias("dummies"))


@dataclass(frozen=True)
class Design:
    """The predictor columns of a design table and the names they stand for."""

    columns: list[str]  # column names in the design table
    names: list[str]    # predictor names (numeric column or purpose_<category>)


def design_table(features: DataFrame, categories: list[str]) -> tuple[DataFrame, Design]:
    """loan_id, label and one double column per predictor (NULLs kept)."""
    dummy_cols = [f"__d{i}" for i in range(len(categories))]
    df = features.select(
        "loan_id",
        F.col(LABEL).cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_PREDICTORS],
        *[F.col("purpose").eqNullSafe(F.lit(c)).cast("double").alias(d) for c, d in zip(categories, dummy_cols)],
    )
    return df, Design(NUMERIC_PREDICTORS + dummy_cols, NUMERIC_PREDICTORS + [dummy_name(c) for c in categories])


# -- medians --------------------------------------------------------------------
def _long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])
    )
    return df.select(cells.alias("cell")).select("cell.column_name", "cell.value")


def _missing_counts(df: DataFrame, cols: list[str]) -> dict[str, int]:
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).collect()[0]
    return {c: int(row[c]) for c in cols}


def exact_medians(df: DataFrame, cols: list[str]) -> DataFrame:
    """column_name, median (mean of the two middle values for an even count) and n_missing.

    Values are counted per distinct value (combined map-side; NULL counted as
    its own value), the counts are accumulated in value order with
    distributed running totals, and the middle ranks are read off, so no task
    holds a whole column. The input is read once.
    """
    spark = df.sparkSession
    all_counts = (
        _long_values(df, cols)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .persist()
    )
    counts = all_counts.where(F.col("value").isNotNull())
    cum = running_totals(counts, ["value"], {"cum": F.col("cnt")}, group_by=["column_name"])
    totals = counts.groupBy("column_name").agg(F.sum("cnt").alias("n"))
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.floor(F.col("n") / 2) + 1

    def covers(k):
        return (F.col("cum") - F.col("cnt") < k) & (k <= F.col("cum"))

    mids = (
        cum.join(totals, "column_name")
        .groupBy("column_name")
        .agg(
            F.max(F.when(covers(lo), F.col("value"))).alias("v_lo"),
            F.max(F.when(covers(hi), F.col("value"))).alias("v_hi"),
        )
        .select("column_name", ((F.col("v_lo") + F.col("v_hi")) / 2).alias("median"))
    )
    missing = {r["column_name"]: int(r["cnt"]) for r in all_counts.where(F.col("value").isNull()).collect()}
    # one row per column: computed now, so the cached counts can be released
    medians = {r["column_name"]: r["median"] for r in mids.collect()}
    all_counts.unpersist()
    return spark.createDataFrame(
        [(c, medians.get(c), missing.get(c, 0)) for c in cols], "column_name string, median double, n_missing bigint"
    )


def approx_medians(df: DataFrame, cols: list[str], rank_error: float = 0.001) -> DataFrame:
    """Medians with rank error at most ``rank_error x n`` (Greenwald-Khanna sketches).

    Memory per column is bounded by the sketch size, independent of the
    number of rows or distinct values.
    """
    spark = df.sparkSession
    accuracy = max(1, int(round(1.0 / rank_error)))
    row = df.agg(
        *[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
    ).collect()[0]
    rows = [(c, None if row[f"m{i}"] is None else float(row[f"m{i}"]), int(row[f"n{i}"])) for i, c in
            enumerate(cols)]
    return spark.createDataFrame(rows, "column_name string, median double, n_missing bigint")


# -- standardisation ----------------------------------------------------------------
def impute(df: DataFrame, medians: dict[str, float | None], cols: list[str]) -> tuple[DataFrame, list[str]]:
    """Fill NULLs with the medians; columns whose median is NULL (all NULL) are dropped."""
    kept = [c for c in cols if medians.get(c) is not None]
    out = df.select(
        *[c for c in df.columns if c not in cols],
        *[F.coalesce(F.col(c), F.lit(float(medians[c]))).alias(c) for c in kept],
    )
    return out, kept


def standardization_stats(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation (0 read as 1) of every column, in one aggregation."""
    row = df.agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)],
    ).collect()[0]
    out = {}
    for i, c in enumerate(cols):
        s = row[f"s{i}"]
        out[c] = (float(row[f"m{i}"]), 1.0 if not s else float(s))
    return out


@dataclass
class Preparation:
    """Fitted medians and scaling of a design, applied to any rows."""

    design: Design
    medians: dict[str, float | None]
    stats: dict[str, tuple[float, float]]
    kept: list[str]

    def names_of(self, cols: list[str]) -> list[str]:
        lookup = dict(zip(self.design.columns, self.design.names))
        return [lookup[c] for c in cols]

    def standardized(self, df: DataFrame, extra: list[str] | None = None) -> DataFrame:
        """loan_id, label, any ``extra`` columns and one standardised column per kept predictor."""
        filled, _ = impute(df, self.medians, self.design.columns)
        return filled.select(
            "loan_id",
            "label",
            *(extra or []),
            *[((F.col(c) - F.lit(self.stats[c][0])) / F.lit(self.stats[c][1])).alias(c) for c in self.kept],
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """loan_id, label and the standardised ``features`` vector (for MLlib)."""
        assembler = VectorAssembler(inputCols=self.kept, outputCol="features", handleInvalid="error")
        return assembler.transform(self.standardized(df)).select("loan_id", "label", "features")


def medians_dict(medians: DataFrame) -> dict[str, float | None]:
    return {r["column_name"]: r["median"] for r in medians.collect()}


def _indicator_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact medians of 0/1 columns without NULLs, from their counts of ones.

    In ascending order the zeros come first, so the value at rank k is 0 when
    k is at most the number of zeros and 1 otherwise.
    """
    if not cols:
        return {}
    row = df.agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(f"s{i}") for i, c in enumerate(cols)]).collect()[0]
    n = int(row["n"])
    out: dict[str, float | None] = {}
    for i, c in enumerate(cols):
        if n == 0:
            out[c] = None
            continue
        zeros = n - int(row[f"s{i}"] or 0)
        lo, hi = (n + 1) // 2, n // 2 + 1

        def at(k):
            return 0.0 if k <= zeros else 1.0

        out[c] = (at(lo) + at(hi)) / 2.0
    return out


def fit_preparation(fit_rows: DataFrame, design: Design) -> Preparation:
    """Exact medians of the fitting rows, then means and deviations after imputation."""
    numeric = [c for c in design.columns if c in NUMERIC_PREDICTORS]
    indicators = [c for c in design.columns if c not in NUMERIC_PREDICTORS]
    meds = medians_dict(exact_medians(fit_rows, numeric))
    meds.update(_indicator_medians(fit_rows, indicators))
    filled, kept = impute(fit_rows, meds, design.columns)
    stats = standardization_stats(filled, kept)
    return Preparation(design, meds, stats, kept)


# -- model ----------------------------------------------------------------------
@dataclass(frozen=True)
class LogisticFit:
    """Fitted weights on the standardised predictor columns, and the intercept."""

    columns: list[str]
    weights: list[float]
    intercept: float
    iterations: int

    def margin(self):
        z = F.lit(float(self.intercept))
        for c, w in zip(self.columns, self.weights):
            z = z + F.lit(float(w)) * F.col(c)
        return z

    def probability(self):
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin()))


def _partition_sums(cols: list[str], w: np.ndarray, b: float):
    """Per-partition loss, gradient and Hessian sums, computed with NumPy inside the task."""
    d = len(cols)
    size = 1 + (d + 1) + (d + 1) * (d + 1)

    def run(batches):
        acc = np.zeros(size)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.column_stack([pdf[c].to_numpy(dtype=float) for c in cols] + [np.ones(len(pdf))])
            y = pdf["label"].to_numpy(dtype=float)
            z = x[:, :d] @ w + b
            t = np.where(y > 0.5, z, -z)
            p = 1.0 / (1.0 + np.exp(-z))
            acc[0] += float(np.sum(np.maximum(-t, 0.0) + np.log1p(np.exp(-np.abs(t)))))
            acc[1:d + 2] += x.T @ (p - y)
            acc[d + 2:] += (x.T @ (x * (p * (1.0 - p))[:, None])).ravel()
        yield pd.DataFrame({"s": [acc.tolist()]})

    return run


def _sum_vectors(parts: DataFrame, size: int) -> np.ndarray:
    """Add the per-partition vectors inside Spark (partial sums per task, then one merge)."""
    row = parts.select(Summarizer.sum(array_to_vector("s")).alias("t")).collect()[0]["t"]
    return np.zeros(size) if row is None else row.toArray()


def _newton_pass(rows: DataFrame, cols: list[str], w: np.ndarray, b: float):
    """One distributed pass: objective, gradient and Hessian of the penalised log-loss.

    Each task reduces its own rows to one vector of sums; the driver adds the
    (at most one per partition) vectors and gets a (d+1)^2 system.
    """
    d = len(cols)
    parts = rows.select(*cols, "label").mapInPandas(_partition_sums(cols, w, b), "s array<double>")
    total = _sum_vectors(parts, 1 + (d + 1) * (d + 2))
    grad = total[1:d + 2].copy()
    grad[:d] += w
    hess = total[d + 2:].reshape(d + 1, d + 1).copy()
    hess[np.arange(d), np.arange(d)] += 1.0
    objective = float(total[0]) + 0.5 * float(np.dot(w, w))
    return objective, grad, hess


def fit_logistic_newton(rows: DataFrame, cols: list[str], max_iter: int = 100, tol: float = 1e-9,
                        start: LogisticFit | None = None) -> LogisticFit:
    """Minimise ``0.5 |w|^2 + sum log-loss`` by Newton's method with step halving.

    Each iteration is one aggregation over the rows; the driver solves the
    small (d+1)-dimensional system. The objective is strictly convex, so the
    optimum is unique and Newton's method converges quadratically near it.
    """
    d = len(cols)
    w = np.zeros(d) if start is None else np.asarray(start.weights, dtype=float)
    b = 0.0 if start is None else float(start.intercept)
    obj, grad, hess = _newton_pass(rows, cols, w, b)
    it = 0
    for it in range(1, max_iter + 1):
        step = np.linalg.solve(hess, -grad)
        scale = 1.0
        while True:
            w_new = w + scale * step[:d]
            b_new = b + scale * step[d]
            obj_new, grad_new, hess_new = _newton_pass(rows, cols, w_new, b_new)
            if obj_new <= obj + 1e-9 * max(1.0, abs(obj)) or scale < 1e-3:
                break
            scale /= 2.0
        moved = float(np.max(np.abs(scale * step)))
        w, b, obj, grad, hess = w_new, b_new, obj_new, grad_new, hess_new
        if moved < tol:
            break
    else:
        warnings.warn(f"the logistic fit did not converge in {max_iter} steps", stacklevel=2)
    return LogisticFit(list(cols), [float(x) for x in w], float(b), it)


def fit_logistic_mllib(train: DataFrame, n_rows: int | None = None, max_iter: int = DEFAULT_MAX_ITER,
                       tol: float = DEFAULT_TOL) -> LogisticRegressionModel:
    """The same model with MLlib's L-BFGS on a ``features`` / ``label`` table (C = 1)."""
    n = n_rows if n_rows is not None else train.count()
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        family="binomial",
        regParam=1.0 / max(1, n),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
    )
    return lr.fit(train)


def mllib_as_fit(model: LogisticRegressionModel, cols: list[str]) -> LogisticFit:
    return LogisticFit(list(cols), [float(x) for x in model.coefficients.toArray()], float(model.intercept),
                       int(model.summary.totalIterations))


def fit_model(prep: "Preparation", rows: DataFrame, solver: str = "newton",
              max_iter: int = DEFAULT_MAX_ITER) -> LogisticFit:
    """Fit on design rows with the chosen solver ("newton" or "mllib")."""
    if solver == "mllib":
        prepared = prep.transform(rows).persist()
        fit = mllib_as_fit(fit_logistic_mllib(prepared, None, max_iter), prep.kept)
        prepared.unpersist()
        return fit
    standardized = prep.standardized(rows).persist()
    fit = fit_logistic_newton(standardized, prep.kept, max_iter=max_iter)
    standardized.unpersist()
    return fit


def predict(fit: LogisticFit, standardized: DataFrame) -> DataFrame:
    """loan_id and the probability of default (class 1)."""
    return standardized.select("loan_id", fit.probability().alias("prob_default"))


def coefficient_table(spark: SparkSession, fit: LogisticFit, prep: "Preparation") -> DataFrame:
    names = prep.names_of(fit.columns)
    rows = [(n, float(w)) for n, w in zip(names, fit.weights)]
    rows.append(("intercept", float(fit.intercept)))
    return spark.createDataFrame(rows, "term string, coefficient double")


# -- splits ---------------------------------------------------------------------
def _seeded_order(seed: int) -> list:
    return [F.xxhash64(F.lit(int(seed)), F.col("loan_id")), F.col("loan_id")]


def stratified_split(features: DataFrame, test_fraction: float = DEFAULT_TEST_FRACTION,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """loan_id, is_default, is_test: exactly round(fraction x class size) test rows per label."""
    rows = features.select("loan_id", LABEL)
    ranked = dense_positions(rows, _seeded_order(seed), group_by=[LABEL], name="__pos")
    sizes = rows.groupBy(LABEL).agg(F.count(F.lit(1)).alias("__n"))
    return ranked.join(sizes, LABEL).select(
        "loan_id", LABEL, (F.col("__pos") <= F.round(F.col("__n") * F.lit(float(test_fraction)))).alias("is_test")
    )


def stratified_folds(features: DataFrame, k: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED) -> DataFrame:
    """loan_id, is_default, fold: rows dealt round-robin into k folds in a seeded order per label."""
    rows = features.select("loan_id", LABEL)
    ranked = dense_positions(rows, _seeded_order(seed), group_by=[LABEL], name="__pos")
    return ranked.select("loan_id", LABEL, ((F.col("__pos") - 1) % k).cast("int").alias("fold"))


# -- ROC area ---------------------------------------------------------------------
def exact_auc(scored: DataFrame, score: str = "prob_default", label: str = LABEL) -> DataFrame:
    """n_pos, n_neg and the exact ROC area (ties count half); NULL area without both classes."""
    per_score = (
        scored.groupBy(F.col(score).alias("s"))
        .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
        .persist()
    )
    cum = running_totals(per_score, ["s"], {"cum_neg": F.col("neg")})
    # a single row: computed now, so the cached per-score counts can be released
    row = _auc_from_counts(cum).collect()[0]
    per_score.unpersist()
    return scored.sparkSession.createDataFrame([tuple(row)], "n_pos bigint, n_neg bigint, auc double")


def _auc_from_counts(cum: DataFrame, by: list[str] | None = None) -> DataFrame:
    t = cum.groupBy(*(by or [])).agg(
        F.sum("pos").cast("bigint").alias("n_pos"),
        F.sum("neg").cast("bigint").alias("n_neg"),
        F.sum(F.col("pos").cast("double") * ((F.col("cum_neg") - F.col("neg")) + 0.5 * F.col("neg"))).alias("w"),
    )
    n_pos = F.coalesce(F.col("n_pos"), F.lit(0).cast("bigint"))
    n_neg = F.coalesce(F.col("n_neg"), F.lit(0).cast("bigint"))
    auc = F.when((n_pos > 0) & (n_neg > 0), F.col("w") / (n_pos.cast("double") * n_neg.cast("double")))
    return t.select(*(by or []), n_pos.alias("n_pos"), n_neg.alias("n_neg"), auc.alias("auc"))


def auc_by(scored: DataFrame, group: str) -> DataFrame:
    """n_pos, n_neg and the exact ROC area of each group of ``scored`` (group, label, prob_default)."""
    counts = scored.groupBy(group, "prob_default").agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    return _auc_from_counts(running_totals(counts, ["prob_default"], {"cum_neg": F.col("neg")}, group_by=[group]), [group])


def binned_auc(scored: DataFrame, score: str = "prob_default", label: str = LABEL,
               n_bins: int = 2000) -> DataFrame:
    """ROC area from per-bin label counts over equal-frequency score bins.

    Bin edges are approximate quantiles (one bounded-memory pass); pairs that
    share a bin count half, so the error is at most the share of
    positive-negative pairs inside one bin, about 1 / (n_bins x pos x neg
    shares) of the pairs.
    """
    s = scored.select(F.col(score).cast("double").alias("s"), F.col(label).alias("y")).where(
        F.col("s").isNotNull()
    )
    probs = [i / n_bins for i in range(1, n_bins)]
    edges = s.approxQuantile("s", probs, 1.0 / (4 * n_bins)) if probs else []
    # without any score there is no edge, but a binning needs one
    splits = [float("-inf"), *(sorted(set(edges)) or [0.0]), float("inf")]
    binned = Bucketizer(splits=splits, inputCol="s", outputCol="b").transform(s)
    per_bin = binned.groupBy("b").agg(
        F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg")
    )
    # per_bin holds at most n_bins rows, so one ordered window over it is small
    w = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _auc_from_counts(per_bin.withColumn("cum_neg", F.sum("neg").over(w)))


# -- jobs -------------------------------------------------------------------------
def holdout_auc(features: DataFrame, scores: DataFrame) -> DataFrame:
    """Exact ROC area of given scores against the feature rows' default labels."""
    joined = features.select("loan_id", LABEL).join(scores.select("loan_id", "prob_default"), "loan_id")
    return exact_auc(joined.where(F.col("prob_default").isNotNull()))


def scores_binned_auc(features: DataFrame, scores: DataFrame) -> DataFrame:
    joined = features.select("loan_id", LABEL).join(scores.select("loan_id", "prob_default"), "loan_id")
    return binned_auc(joined.where(F.col("prob_default").isNotNull()))


def train_pd_model(features: DataFrame, test_fraction: float = DEFAULT_TEST_FRACTION, seed: int = DEFAULT_SEED,
                   max_iter: int = DEFAULT_MAX_ITER, solver: str = "newton") -> DataFrame:
    """Fit on a stratified training split and report the exact held-out ROC area.

    Medians, means and deviations come from the training rows only.
    """
    spark = features.sparkSession
    features = features.persist()
    cats = purpose_categories(features)
    design_df, design = design_table(features, cats)
    split = stratified_split(features, test_fraction, seed).select("loan_id", "is_test")
    rows = design_df.join(split, "loan_id").persist()
    train = rows.where(~F.col("is_test")).drop("is_test")
    test = rows.where(F.col("is_test")).drop("is_test")
    prep = fit_preparation(train, design)
    fit = fit_model(prep, train, solver, max_iter)
    scored = prep.standardized(test).select(
        "loan_id", fit.probability().alias("prob_default"), F.col("label").cast("int").alias(LABEL)
    )
    auc = exact_auc(scored).collect()[0]
    n_test = int(auc["n_pos"] + auc["n_neg"])
    n_train = rows.count() - n_test
    rows.unpersist()
    features.unpersist()
    return spark.createDataFrame(
        [(int(n_train), n_test, auc["auc"])], "n_train bigint, n_test bigint, auc double"
    )


def full_fit(features: DataFrame, max_iter: int = DEFAULT_MAX_ITER, solver: str = "newton"):
    """Fit on all feature rows; returns the fit, the preparation and the design rows."""
    features = features.persist()
    cats = purpose_categories(features)
    design_df, design = design_table(features, cats)
    design_df = design_df.persist()
    prep = fit_preparation(design_df, design)
    fit = fit_model(prep, design_df, solver, max_iter)
    # the design rows are cached by now; the feature rows are no longer read
    features.unpersist()
    return fit, prep, design_df


def fit_pd_model(features: DataFrame, max_iter: int = DEFAULT_MAX_ITER, solver: str = "newton") -> DataFrame:
    """Coefficients (and intercept) of the model fitted on all feature rows."""
    fit, prep, design_df = full_fit(features, max_iter, solver)
    out = coefficient_table(features.sparkSession, fit, prep)
    design_df.unpersist()
    return out


def predict_pd(features: DataFrame, max_iter: int = DEFAULT_MAX_ITER, solver: str = "newton") -> DataFrame:
    """Each feature row scored by the model fitted on all feature rows."""
    fit, prep, design_df = full_fit(features, max_iter, solver)
    return predict(fit, prep.standardized(design_df))


def out_of_fold_scores(features: DataFrame, k: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED,
                       max_iter: int = DEFAULT_MAX_ITER, solver: str = "newton", sink=None) -> DataFrame:
    """Every loan scored by a model fitted on the other k - 1 folds.

    As in the original job, medians, means and deviations are fitted on all
    rows before the folds are cut, which leaks a little information from each
    held-out fold into its preparation; the model weights never see it.

    ``sink`` (optional) receives the scores, must materialise them (for
    example by writing a table) and returns what the caller should get; the
    job's cached intermediates are released once it has run.
    """
    features = features.persist()
    cats = purpose_categories(features)
    design_df, design = design_table(features, cats)
    folds = stratified_folds(features, k, seed).select("loan_id", "fold")
    rows = design_df.join(folds, "loan_id").persist()
    prep = fit_preparation(rows.drop("fold"), design)
    standardized = prep.standardized(rows, extra=["fold"]).persist()
    if solver == "mllib":
        fits = []
        for f in range(k):
            vec = VectorAssembler(inputCols=prep.kept, outputCol="features").transform(standardized.where(F.col("fold") != f))
            fits.append(mllib_as_fit(fit_logistic_mllib(vec.select("label", "features"), None, max_iter), prep.kept))
    else:
        cohorts = [Cohort.plain([g for g in range(k) if g != f], len(prep.kept)) for f in range(k)]
        fits = [LogisticFit(prep.kept, c.weights[:-1].tolist(), float(c.weights[-1]), 0) for c in fit_cohorts(standardized, prep.kept, "fold", cohorts, max_iter)]
    # each row is scored by the model of its own fold
    weight = lambda values: F.element_at(F.array(*[F.lit(float(v)) for v in values]), F.col("fold") + 1)
    margin = weight([f.intercept for f in fits])
    for i, c in enumerate(prep.kept):
        margin = margin + weight([f.weights[i] for f in fits]) * F.col(c)
    out = standardized.select("loan_id", (1 / (1 + F.exp(-margin))).alias("prob_default"))
    if sink is None:
        return out
    result = sink(out)
    for cached in (standardized, rows, features):
        cached.unpersist()
    return result


def fit_by_year(features: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, list[str], dict[int, Cohort], list[int]]:
    """For each ``issue_year`` of ``features``, a model of all loans of earlier years.

    Returns the cached design rows (to be released by the caller) with the columns in ``keep``, their
    predictor columns, the model of every year that earlier loans of both labels
    come before, and all years. Medians, scales, purposes and weights of a model
    come from its own loans alone.
    """
    features = features.persist()
    labels = features.groupBy("issue_year").agg(F.min(LABEL).alias("lo"), F.max(LABEL).alias("hi")).collect()
    years = sorted(r["issue_year"] for r in labels)
    known = {y: {x for r in labels if r["issue_year"] < y for x in (r["lo"], r["hi"])} for y in years}
    usable = [y for y in years if len(known[y]) == 2]
    purposes = {r["purpose"]: r["since"] for r in features.where("purpose is not null").groupBy("purpose").agg(F.min("issue_year").alias("since")).collect()}
    names = sorted(purposes, key=lambda s: s.encode("utf-8"))
    indicators = [F.col("purpose").eqNullSafe(F.lit(c)).cast("double").alias(f"__d{i}") for i, c in enumerate(names)]
    columns = NUMERIC_PREDICTORS + [f"__d{i}" for i in range(len(names))]
    rows = features.select("loan_id", "issue_year", F.col(LABEL).cast("double").alias("label"), *[F.col(c).cast("double").alias(c) for c in NUMERIC_PREDICTORS], *indicators, *keep).persist()
    cohorts = []
    medians = medians_before(rows, NUMERIC_PREDICTORS, "issue_year", usable) if usable else {}
    for y in usable:
        fill = [medians[y][c] for c in NUMERIC_PREDICTORS]
        seen = [purposes[c] < y for c in names]
        # the first purpose among its loans has no column, nor have those that come later
        left_out = [f is None for f in fill] + [not s or not any(seen[:i]) for i, s in enumerate(seen)]
        start = Cohort.plain([x for x in years if x < y], len(columns))
        cohorts.append(replace(start, fill=np.array([f or 0.0 for f in fill] + [0.0] * len(names)), scale=np.where(left_out, np.inf, 1.0)))
    fitted = fit_cohorts(rows, columns, "issue_year", standardize_cohorts(rows, columns, "issue_year", cohorts)) if cohorts else []
    features.unpersist()
    return rows, columns, dict(zip(usable, fitted)), years


def out_of_time_backtest(features: DataFrame) -> DataFrame:
    """Per issue year after the first: loans trained on and scored, defaults, mean predicted PD and exact ROC area.

    ``features`` has ``issue_year`` besides the feature columns. Mean and area
    are NULL where all earlier loans have one label.
    """
    rows, columns, models, _ = fit_by_year(features)
    counts = {r["issue_year"]: r for r in rows.groupBy("issue_year").agg(F.count(F.lit(1)).alias("n"), F.sum("label").cast("bigint").alias("bad")).collect()}
    found = {}
    if models:
        scored = score_cohorts(rows, columns, "issue_year", models).persist()
        means = scored.groupBy("issue_year").agg(F.avg("prob_default").alias("mean_pd"))
        found = {r["issue_year"]: r for r in means.join(auc_by(scored, "issue_year"), "issue_year").collect()}
        scored.unpersist()
    rows.unpersist()
    out, before = [], 0
    for y in sorted(counts):
        if before:
            out.append((y, before, counts[y]["n"], counts[y]["bad"], *((found[y]["mean_pd"], found[y]["auc"]) if y in found else (None, None))))
        before += counts[y]["n"]
    return features.sparkSession.createDataFrame(out, "issue_year int, n_train bigint, n_test bigint, n_defaults bigint, mean_pd double, auc double")


def pd_calibration(features: DataFrame, scores: DataFrame, bands: int = 10) -> DataFrame:
    """Per model_tag and risk band: loans, defaults, mean PD, and PD and default rate weighted by capital.

    The loans of a model are ordered by PD, then id, and cut into bands whose
    sizes differ by one at most.
    """
    known = scores.where(F.col("prob_default").isNotNull() & ~F.isnan("prob_default")).select("loan_id", "model_tag", "prob_default")
    joined = features.select("loan_id", "loan_amnt", LABEL).join(known, "loan_id")
    ranked = dense_positions(joined, ["prob_default", "loan_id"], group_by=["model_tag"], name="place")
    sizes = joined.groupBy("model_tag").agg(F.count(F.lit(1)).alias("n"))
    banded = ranked.join(sizes, "model_tag").withColumn("band", F.expr(f"cast({bands} * (place - 1) div n + 1 as int)"))
    capital = F.when(F.col("loan_amnt") > 0, F.col("loan_amnt"))
    return banded.groupBy("model_tag", "band").agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.sum(LABEL).cast("bigint").alias("n_defaults"),
        F.avg("prob_default").alias("mean_pd"),
        F.try_divide(F.sum(F.col("prob_default") * capital), F.sum(capital)).alias("capital_pd"),
        F.try_divide(F.sum(F.col(LABEL) * capital), F.sum(capital)).alias("capital_default_rate"),
    )


# -- saved models -----------------------------------------------------------------
def saved_model(spark: SparkSession, fit: LogisticFit, prep: Preparation) -> DataFrame:
    """A fitted model as a table: one row per predictor with its median, mean, scale and weight, and the intercept.

    ``purpose`` is set for the columns that stand for one.
    """
    weights, lookup = dict(zip(fit.columns, fit.weights)), dict(zip(prep.design.columns, prep.design.names))
    rows = [("intercept", None, None, None, None, float(fit.intercept))]
    for c in prep.kept:
        purpose = None if c in NUMERIC_PREDICTORS else lookup[c].removeprefix(dummy_name(""))
        rows.append((c if purpose is None else "purpose", purpose, float(prep.medians[c]), *prep.stats[c], float(weights[c])))
    return spark.createDataFrame(rows, "predictor string, purpose string, median double, mean double, scale double, weight double")


def score_with_saved(features: DataFrame, model: DataFrame) -> DataFrame:
    """``features`` with ``prob_default`` from a saved model; a purpose that it doesn't know sets no purpose column."""
    margin = F.lit(0.0)
    for r in model.collect():
        if r["predictor"] == "intercept":
            margin = margin + F.lit(r["weight"])
            continue
        value = F.coalesce(F.col(r["predictor"]).cast("double"), F.lit(r["median"])) if r["purpose"] is None else F.col("purpose").eqNullSafe(F.lit(r["purpose"])).cast("double")
        margin = margin + (value - F.lit(r["mean"])) / F.lit(r["scale"]) * F.lit(r["weight"])
    return features.withColumn("prob_default", 1 / (1 + F.exp(-margin)))
