"""Several default models fitted at once, each on its own part of the loans.

Rows carry a group number (a fold, an issue year), and each model learns from
some of the groups. One pass over the rows serves all models that have not
converged yet: a task adds up loss, gradient and Hessian for each of them.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.ranking import running_totals


@dataclass(frozen=True)
class Cohort:
    """The groups that a model learns from, how it prepares predictors, and its weights (the last one is the intercept).

    A missing value becomes ``fill``; then ``mean`` is taken off and the rest
    divided by ``scale``. An infinite scale leaves a predictor out.
    """

    groups: tuple[int, ...]
    fill: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def plain(cls, groups: Sequence[int], size: int) -> Cohort:
        """For predictors that are ready to use."""
        return cls(tuple(groups), np.zeros(size), np.zeros(size), np.ones(size), np.zeros(size + 1))

    def prepared(self, x: np.ndarray) -> np.ndarray:
        ready = (np.where(np.isnan(x), self.fill, x) - self.mean) / self.scale
        return np.hstack([ready, np.ones((len(x), 1))])


def _totals(rows: DataFrame, columns: list[str], group: str, cohorts: dict[int, Cohort], measure: Callable[[Cohort, np.ndarray, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """For each cohort the sum of ``measure`` (of its predictors as they are, and labels) over the rows it learns from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            *x, y, g = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            x = np.stack(x, axis=1).astype(float)
            for k, cohort in cohorts.items():
                mine = np.isin(g, cohort.groups)
                if mine.any():
                    sums[k] = sums.get(k, 0) + measure(cohort, x[mine], y[mine])
        for k, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([total.tolist()], pa.list_(pa.float64()))], names=["cohort", "sums"])

    parts = rows.select(*columns, "label", group).mapInArrow(run, "cohort long, sums array<double>")
    return {r["cohort"]: r["t"].toArray() for r in parts.groupBy("cohort").agg(Summarizer.sum(array_to_vector("sums")).alias("t")).collect()}


def _slopes(cohort: Cohort, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Log-loss, gradient and Hessian."""
    x = cohort.prepared(x)
    z = x @ cohort.weights
    p = 1 / (1 + np.exp(-np.clip(z, -700, 700)))
    loss = np.logaddexp(0, np.where(y > 0.5, -z, z)).sum()
    return np.concatenate([[loss], x.T @ (p - y), (x.T @ (x * (p * (1 - p))[:, None])).ravel()])


def fit_cohorts(rows: DataFrame, columns: list[str], group: str, cohorts: list[Cohort], max_iter: int = 100, tol: float = 1e-9) -> list[Cohort]:
    """The cohorts with fitted weights: least ``0.5 |w|^2 + sum log-loss``, the intercept without penalty.

    ``rows`` has the predictor ``columns``, ``label`` and ``group``. Each model
    takes Newton steps of its own, halved where they don't help; the passes over
    ``rows`` are shared. Cohorts without rows keep their weights.
    """
    size = len(columns)
    penalty = np.append(np.ones(size), 0.0)
    trial, best = dict(enumerate(cohorts)), {}
    steps: dict[int, np.ndarray] = {}
    turns = dict.fromkeys(trial, 0)
    while trial:
        found = _totals(rows, columns, group, trial, _slopes)
        for k in list(trial):
            if k not in found:
                best[k] = trial.pop(k), 0.0
                continue
            tried = trial[k]
            loss, gradient, hessian = found[k][0], found[k][1 : size + 2], found[k][size + 2 :].reshape(size + 1, -1)
            loss += 0.5 * float(penalty @ tried.weights**2)
            if k in best and loss > best[k][1] + 1e-9 * max(1.0, abs(loss)) and np.abs(steps[k]).max() > 1e-6:
                steps[k] = steps[k] / 2
            else:
                best[k] = tried, loss
                turns[k] += 1
                if k in steps and np.abs(steps[k]).max() < tol or turns[k] > max_iter:
                    if turns[k] > max_iter:
                        warnings.warn(f"a logistic fit did not converge in {max_iter} steps", stacklevel=2)
                    del trial[k]
                    continue
                steps[k] = np.linalg.solve(hessian + np.diag(penalty), -(gradient + penalty * tried.weights))
            trial[k] = replace(tried, weights=best[k][0].weights + steps[k])
    return [best[k][0] for k in range(len(cohorts))]


def standardize_cohorts(rows: DataFrame, columns: list[str], group: str, cohorts: list[Cohort]) -> list[Cohort]:
    """The cohorts with mean and population deviation of their own rows after filling; a deviation of 0 counts as 1."""

    def measure(cohort: Cohort, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        off = np.where(np.isnan(x), 0, x - cohort.fill)
        return np.concatenate([[len(x)], off.sum(0), (off**2).sum(0)])

    found, out = _totals(rows, columns, group, dict(enumerate(cohorts)), measure), []
    for k, cohort in enumerate(cohorts):
        if k in found:
            n, first, second = found[k][0], *found[k][1:].reshape(2, -1)
            deviation = np.sqrt(np.maximum(second / n - (first / n) ** 2, 0))
            scale = np.where(np.isinf(cohort.scale), np.inf, np.where(deviation > 0, deviation, 1))
            cohort = replace(cohort, mean=cohort.fill + first / n, scale=scale)
        out.append(cohort)
    return out


def medians_before(rows: DataFrame, columns: list[str], group: str, limits: Sequence[int]) -> dict[int, dict[str, float | None]]:
    """For each limit, the exact median of every column over the rows of smaller groups; NULL values don't count."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    n = {y: f"n{k}" for k, y in enumerate(limits)}
    counts = rows.select(group, cells.alias("cell")).where("cell.value is not null").groupBy("cell.column_name", "cell.value").agg(*[F.count_if(F.col(group) < y).alias(c) for y, c in n.items()]).persist()
    sums = running_totals(counts, ["value"], {f"sum_{c}": F.col(c) for c in n.values()}, group_by=["column_name"])
    totals = counts.groupBy("column_name").agg(*[F.sum(c).alias(f"all_{c}") for c in n.values()])

    def at(c: str, rank):
        return F.max(F.when((F.col(f"sum_{c}") - F.col(c) < rank) & (rank <= F.col(f"sum_{c}")), F.col("value")))

    middle = [((at(c, F.floor((F.col(f"all_{c}") + 1) / 2)) + at(c, F.floor(F.col(f"all_{c}") / 2) + 1)) / 2).alias(c) for c in n.values()]
    found = {r["column_name"]: r for r in sums.join(totals, "column_name").groupBy("column_name").agg(*middle).collect()}
    counts.unpersist()
    return {y: {column: found[column][c] if column in found else None for column in columns} for y, c in n.items()}


def score_cohorts(rows: DataFrame, columns: list[str], group: str, models: dict[int, Cohort], keep: Sequence[str] = ()) -> DataFrame:
    """group, label, prob_default and the columns in ``keep`` of the rows whose group has a model in ``models``."""
    n = len(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *x, _, g = (c.to_numpy(zero_copy_only=False) for c in batch.columns[: n + 2])
            x, p = np.stack(x, axis=1).astype(float), np.full(len(g), np.nan)
            for value in np.unique(g).tolist():
                if value in models:
                    mine = g == value
                    p[mine] = 1 / (1 + np.exp(-np.clip(models[value].prepared(x[mine]) @ models[value].weights, -700, 700)))
            kept = [batch.column(c) for c in keep]
            yield pa.RecordBatch.from_arrays([batch.column(group), batch.column("label"), pa.array(p), *kept], names=[group, "label", "prob_default", *keep])

    others = [c for c in keep if c not in columns]
    chosen = rows.where(F.col(group).isin(list(models))).select(*columns, F.col("label").cast("int").alias("label"), group, *others)
    kept_types = "".join(f", {c} {rows.schema[c].dataType.simpleString()}" for c in keep)
    return chosen.mapInArrow(run, f"{group} int, label int, prob_default double{kept_types}")
