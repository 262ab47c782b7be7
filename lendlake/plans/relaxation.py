"""The continuous relaxation of the funding model, solved from both sides.

Prices on the three constraints split the problem into one decision per loan:
fund it if it earns more than it costs at these prices. One pass over the book
totals what each of many price points would fund. Every point bounds the best
profit from above; and mixtures of the funded sets, weighted so that they keep the
constraints, are allocations that reach a profit from below. The best mixture is a
linear program of four rows over the totals, solved on the driver. Its own prices
say where to look next, until both sides meet.

Sums don't depend on the order of rows: each value is first rounded to a step so
coarse that no sum needs rounding.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.params import FundingParams

#: Distance of the two sides, as a share of the bound, at which the search ends.
TOLERANCE = 1e-7
_OFFSETS = np.array([[i, j, k] for i in (-1, -0.25, 0, 0.25, 1) for j in (-1, -0.25, 0, 0.25, 1) for k in (-1, -0.25, 0, 0.25, 1)])


@dataclass(frozen=True)
class Relaxation:
    """upper_bound holds at ``prices`` (capital, risk, quota); the ``mixture`` of sets funded at other prices earns ``profit``."""

    upper_bound: float
    profit: float
    prices: tuple[float, float, float]
    mixture: list[tuple[float, tuple[float, float, float]]]
    passes: int


def funded(params: FundingParams, prices: tuple[float, float, float]) -> Column:
    """Whether a loan (a, v, p, m) earns more than it costs at the given prices."""
    capital, risk, quota = (F.lit(float(x)) for x in prices)
    share = F.lit(params.min_msme_frac) - F.col("m").cast("double")
    return F.col("v") / F.col("a") - capital - (F.col("p") - F.lit(params.max_avg_pd)) * risk - share * quota > 0


def funded_totals(eligible: DataFrame, params: FundingParams, points: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """For each price point: profit, capital, excess risk and missing quota of the loans funded there, in one pass."""
    ceiling, quota = params.max_avg_pd, params.min_msme_frac

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(points), 4))
        for batch in batches:
            a, v, p, m = (batch.column(k).to_numpy() for k in range(4))
            risk, missing, earned = p - ceiling, quota - m, v / a
            on = (earned[:, None] - points[:, 0] - risk[:, None] * points[:, 1] - missing[:, None] * points[:, 2] > 0).astype(float)
            sums += on.T @ (np.round(np.stack([v, a, risk * a, missing * a], axis=1) / steps) * steps)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["place", "total"])

    parts = eligible.select(*[F.col(c).cast("double") for c in ("a", "v", "p", "m")]).mapInArrow(run, "place long, total double")
    totals = np.zeros((len(points), 4))
    for place, total in parts.groupBy("place").agg(F.sum("total")).collect():
        totals.flat[place] = total
    return totals


def best_mixture(totals: np.ndarray, capital: float) -> tuple[np.ndarray, np.ndarray]:
    """Weights (sum at most 1) of most profit whose capital, risk and quota fit, and the prices of the constraints.

    The simplex method on four rows, starting from funding nothing.
    """
    unit = max(1.0, float(np.abs(totals[:, 0]).max(initial=0)))
    rows = np.hstack([np.vstack([totals[:, 1:].T / capital, np.ones(len(totals))]), np.eye(4)])
    gain = np.append(totals[:, 0] / unit, np.zeros(4))
    limit, basis = np.array([1.0, 0, 0, 1.0]), list(range(len(totals), len(totals) + 4))
    for turn in range(10_000):
        base = rows[:, basis]
        duals = np.linalg.solve(base.T, gain[basis])
        better = gain - duals @ rows
        better[basis] = 0
        # after many turns the first column that helps is taken, which can't go round in circles
        enter = int(np.argmax(better)) if turn < 500 else int(np.argmax(better > 1e-13))
        if better[enter] <= 1e-13:
            break
        held, change = np.maximum(np.linalg.solve(base, limit), 0), np.linalg.solve(base, rows[:, enter])
        ratios = np.where(change > 1e-12, held / np.where(change > 1e-12, change, 1), np.inf)
        ties = np.flatnonzero(ratios <= ratios.min())
        basis[min(ties, key=lambda k: basis[k])] = enter
    weights = np.zeros(len(gain))
    weights[basis] = np.maximum(np.linalg.solve(rows[:, basis], limit), 0)
    return weights[: len(totals)], np.maximum(duals[:3], 0) * unit / capital


def solve_relaxation(eligible: DataFrame, params: FundingParams, tolerance: float = TOLERANCE) -> Relaxation:
    """The relaxation over ``eligible`` loans (a, v, p, m), to within ``tolerance`` of its optimum.

    ``eligible`` is read once per pass, so it should be stored or cached.
    """
    a, v, p, m = F.col("a"), F.col("v"), F.col("p"), F.col("m").cast("double")
    sizes = eligible.agg(
        F.sum(F.abs(v)), F.sum(a), F.sum(F.abs(p - params.max_avg_pd) * a), F.sum(F.abs(params.min_msme_frac - m) * a), F.max(F.abs(v / a)), F.max(F.abs(p - params.max_avg_pd))
    ).first()
    if not sizes[0] or params.capital_limit <= 0:
        return Relaxation(0.0, 0.0, (0.0, 0.0, 0.0), [], 0)
    steps = np.array([2.0 ** (np.ceil(np.log2(s)) - 51) if s else 1.0 for s in sizes[:4]])
    reach = np.array([sizes[4], sizes[4] / (sizes[5] or 1), sizes[4] / max(params.min_msme_frac, 1 - params.min_msme_frac)])
    ladder = np.array([0, 1e-3, 1e-2, 0.1, 1])
    points = np.array([[i, j, k] for i in ladder for j in ladder for k in ladder]) * reach
    seen, totals, bounds = np.zeros((0, 3)), np.zeros((0, 4)), np.zeros(0)
    passes, width, last = 0, reach, None
    while True:
        new = funded_totals(eligible, params, points, steps)
        passes += 1
        seen, totals = np.vstack([seen, points]), np.vstack([totals, new])
        bounds = np.append(bounds, points[:, 0] * params.capital_limit + new[:, 0] - (new[:, 1:] * points).sum(1))
        weights, prices = best_mixture(totals, params.capital_limit)
        best, profit = int(np.argmin(bounds)), float(weights @ totals[:, 0])
        upper = max(float(bounds[best]), 0.0)
        state = (upper, profit, *prices)
        if upper - profit <= tolerance * upper or state == last:
            break
        width = np.abs(prices - (seen[best] if last is None else last[2:])) + width / 16
        points, last = np.unique(np.vstack([np.maximum(prices + _OFFSETS * width, 0), (prices + seen[best]) / 2]), axis=0), state
    if upper - profit > 10 * tolerance * upper:
        warnings.warn(f"the funding bound is {upper - profit:g} above the best allocation found", stacklevel=2)
    mixture = [(float(w), tuple(x)) for w, x in zip(weights, seen.tolist()) if w > 0]
    return Relaxation(upper, profit, tuple(seen[best].tolist()), mixture, passes)


def allocation(eligible: DataFrame, params: FundingParams, relaxation: Relaxation) -> DataFrame:
    """``eligible`` with the share ``weight`` (above 0, at most 1) of each loan that the best mixture funds."""
    weight = F.lit(0.0)
    for share, prices in relaxation.mixture:
        weight = weight + F.when(funded(params, prices), F.lit(share)).otherwise(F.lit(0.0))
    return eligible.withColumn("weight", F.least(weight, F.lit(1.0))).where("weight > 0")
