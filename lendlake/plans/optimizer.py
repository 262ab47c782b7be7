"""Distributed loan selection by Lagrangian relaxation.

There is one 0/1 variable per loan but only three constraints (capital, risk
ceiling, MSME quota). With a price on each constraint every loan can be
decided on its own: loan i's score is

    d_i = v_i / a_i - mu (p_i - P) - nu (Q - m_i)

and for any capital price lam >= 0,

    lam B + sum_i a_i max(0, d_i - lam)

bounds the best profit from above (weak duality; its minimum over
lam, mu, nu >= 0 is the optimum of the continuous relaxation). The job

1. finds the prices of the smallest bound, and an allocation that nearly reaches
   it, in about ten passes (``lendlake.plans.relaxation``);
2. orders the loans by score at the best prices (and a few nearby prices) and
   keeps the most profitable prefix that satisfies all three constraints in
   exact decimals (no prefix is left out, because risk and quota are not monotone
   along the order; sums over slices of a large book show where the best one can
   end, and only the loans there are ranked);
3. enumerates every subset of the loans nearest the cut with
   ``spark.range(2 ** k)``, which is exhaustive when there are at most
   ``k`` eligible loans;
4. reports the objective, the bound and the gap. The status is ``optimal``
   only when the bound proves it.

Only prices, sums and at most ``k`` boundary loans reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lendlake.functions import adjusted_pd
from lendlake.operators.ranking import running_totals
from lendlake.params import FundingParams
from lendlake.plans.relaxation import Relaxation, allocation, solve_relaxation
from lendlake.plans.reports import exact_terms

_AMT_DEC = "decimal(24,6)"
_PROFIT_DEC = "decimal(30,8)"
REFINE_ITEMS = 16
#: Loans in a slice of the score order; a book of up to this size is ranked as a whole.
SLICE_ROWS = 100_000


@dataclass(frozen=True)
class Selection:
    status: str
    n_candidates: int
    n_eligible: int
    n_approved: int
    objective: float
    upper_bound: float
    gap: float
    prices: tuple[float, float, float]


# -- model terms --------------------------------------------------------------------
def model_terms(candidates: DataFrame, params: FundingParams) -> DataFrame:
    """Candidates with a, p, v, m, the exact-decimal constraint terms and the eligibility flag."""
    p = adjusted_pd("prob_default", "purpose", params.retained_risk, params.msme_purposes)
    terms = exact_terms(candidates, params)
    fundable = F.col("expected_interest").isNotNull() & (F.col("loan_amnt") > 0) & p.isNotNull()
    # amounts too large for the exact sums can't be funded
    exact = F.col("a_dec").isNotNull() & F.col("v").try_cast(_PROFIT_DEC).isNotNull()
    return terms.select("*", F.col("loan_amnt").cast("double").alias("a"), p.alias("p"), (fundable & exact).alias("eligible"))


def score_expr(params: FundingParams, mu: float, nu: float):
    e = F.lit(params.min_msme_frac) - F.when(F.col("m"), F.lit(1.0)).otherwise(F.lit(0.0))
    return F.try_divide("v", "a") - F.lit(float(mu)) * (F.col("p") - F.lit(params.max_avg_pd)) - F.lit(
        float(nu)
    ) * e


# -- prefix selection -----------------------------------------------------------------------
def _prefix_sums() -> dict[str, Column]:
    return {
        "rank": F.lit(1).cast("bigint"),
        "cum_cap": F.col("a_dec"),
        "cum_risk": F.col("risk_dec"),
        "cum_quota": F.col("quota_dec"),
        "cum_profit": F.col("v").cast(_PROFIT_DEC),
    }


def ranked_prefixes(terms: DataFrame, params: FundingParams, mu: float, nu: float) -> DataFrame:
    """Eligible rows ranked by score (desc, then loan_id) with running constraint sums."""
    elig = terms.where(F.col("eligible")).withColumn("score", score_expr(params, mu, nu))
    return running_totals(elig, [-F.col("score"), F.col("loan_id")], _prefix_sums())


def _valid(cap: Column, risk: Column, quota: Column, params: FundingParams) -> Column:
    return (cap <= F.lit(params.capital_limit).cast(_AMT_DEC)) & (risk <= 0) & (quota <= 0)


def contending_prefixes(terms: DataFrame, params: FundingParams, mu: float, nu: float, n_eligible: int, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """The rows of ``ranked_prefixes`` among which the best valid prefix ends, and ``REFINE_ITEMS`` or more on either side.

    The loans are cut into slices of the score order, and each slice is summed. A
    slice is left out only if no prefix that ends in it can be valid, or if all of
    its profitable loans together would not reach what a valid prefix is known to
    earn. So the whole book is never sorted or shuffled.
    """
    if n_eligible <= slice_rows:
        return ranked_prefixes(terms, params, mu, nu)
    scored = terms.where(F.col("eligible")).withColumn("score", score_expr(params, mu, nu)).withColumn("__key", F.lit(0.0) - F.col("score"))
    n = math.ceil(n_eligible / slice_rows)
    cuts = scored.agg(F.percentile_approx("__key", [i / n for i in range(1, n)], 10 * n)).first()[0]
    sliced = Bucketizer(splits=[-math.inf, *sorted(set(cuts)), math.inf], inputCol="__key", outputCol="__slice").transform(scored)
    sums = _prefix_sums()
    least = lambda c: F.sum(F.least(F.col(c), F.lit(0)))
    totals = sliced.groupBy("__slice").agg(
        *[F.sum(x).alias(c) for c, x in sums.items()],
        F.sum(F.greatest(sums["cum_profit"], F.lit(0))).alias("gain"), least("risk_dec").alias("less_risk"), least("quota_dec").alias("less_quota"),
    )
    # one digit to spare, so that adding two sums rounds nothing
    kinds = {c: DecimalType(37, t.scale) if isinstance(t := totals.schema[c].dataType, DecimalType) else t for c in sums}
    plus = lambda x, y, c: x.cast(kinds[c]) + y.cast(kinds[c])
    # one row per slice
    earlier = Window.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = {c: F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in sums}
    ends = {c: plus(start, F.col(c), c) for c, start in starts.items()}
    slices = totals.select(
        "__slice",
        F.col("rank").alias("n"),
        *[start.alias(f"{c}_before") for c, start in starts.items()],
        _valid(starts["cum_cap"], plus(starts["cum_risk"], F.col("less_risk"), "cum_risk"), plus(starts["cum_quota"], F.col("less_quota"), "cum_quota"), params).alias("possible"),
        plus(starts["cum_profit"], F.col("gain"), "cum_profit").alias("reach"),
        F.when(_valid(ends["cum_cap"], ends["cum_risk"], ends["cum_quota"], params), ends["cum_profit"]).alias("earned"),
    )
    rows = slices.collect()
    known = max([0, *[r["earned"] for r in rows if r["earned"] is not None]])
    spans = [(0, 0), *[(r["rank_before"], r["rank_before"] + r["n"]) for r in rows if r["possible"] and r["reach"] >= known]]
    near = lambda r: any(r["rank_before"] < end + REFINE_ITEMS and r["rank_before"] + r["n"] > start - REFINE_ITEMS for start, end in spans)
    offsets = terms.sparkSession.createDataFrame([r for r in rows if near(r)], slices.schema).select("__slice", *[f"{c}_before" for c in sums])
    order = Window.partitionBy("__slice").orderBy("__key", "loan_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    contending = sliced.join(F.broadcast(offsets), "__slice")
    return contending.select(*terms.columns, "score", *[plus(F.sum(x).over(order), F.col(f"{c}_before"), c).alias(c) for c, x in sums.items()])


def best_prefix(prefixes: DataFrame, params: FundingParams) -> tuple[int, float]:
    """Length and profit of the most profitable valid prefix (smallest length on ties; 0 allowed)."""
    valid = _valid(F.col("cum_cap"), F.col("cum_risk"), F.col("cum_quota"), params)
    row = (
        prefixes.where(valid)
        .agg(F.max_by(F.struct(F.col("cum_profit"), -F.col("rank")), F.struct(F.col("cum_profit"), -F.col("rank")))
             .alias("best"))
        .collect()[0]["best"]
    )
    if row is None or row[0] is None or row[0] <= 0:
        return 0, 0.0
    return int(-row[1]), float(row[0])


def select_at_fixed_prices(terms: DataFrame, params: FundingParams, mu: float = 1.0, nu: float = 0.0) -> DataFrame:
    """loan_id, score, rank and approved for the best valid prefix at the given prices."""
    prefixes = ranked_prefixes(terms, params, mu, nu).persist()
    k, _ = best_prefix(prefixes, params)
    scored = prefixes.select("loan_id", "score", "rank", (F.col("rank") <= k).cast("int").alias("approved"))
    rest = terms.where(~F.col("eligible")).select(
        "loan_id", F.lit(None).cast("double").alias("score"), F.lit(None).cast("bigint").alias("rank"),
        F.lit(0).alias("approved"),
    )
    return scored.unionByName(rest)


# -- refinement ----------------------------------------------------------------------------
def _enumerate_subsets(spark: SparkSession, items: list, base: tuple, params: FundingParams):
    """Best valid subset of ``items`` added to a fixed base set, by exhaustive search on Spark."""
    k = len(items)
    cap0, risk0, quota0, profit0 = base
    bits = [((F.col("id").bitwiseAND(F.lit(1 << j))) > 0) for j in range(k)]

    def total(vals, start, cast):
        expr = F.lit(start).cast(cast)
        for b, v in zip(bits, vals):
            expr = expr + F.when(b, F.lit(v).cast(cast)).otherwise(F.lit(0).cast(cast))
        return expr

    subsets = spark.range(1 << k).select(
        "id",
        total([it["a_dec"] for it in items], cap0, _AMT_DEC).alias("cap"),
        total([it["risk_dec"] for it in items], risk0, "decimal(38,16)").alias("risk"),
        total([it["quota_dec"] for it in items], quota0, "decimal(38,16)").alias("quota"),
        total([it["v_dec"] for it in items], profit0, _PROFIT_DEC).alias("profit"),
    )
    best = subsets.where(_valid(F.col("cap"), F.col("risk"), F.col("quota"), params)).orderBy(F.desc("profit"), "id").limit(1).collect()
    if not best:
        return None
    return int(best[0]["id"]), float(best[0]["profit"])


# -- the job --------------------------------------------------------------------------------
def _up_to(row) -> Column:
    """Whether a loan ranks no later than ``row`` (score, loan_id)."""
    if row is None:
        return F.lit(False)
    return (F.col("score") > F.lit(row["score"])) | ((F.col("score") == F.lit(row["score"])) & (F.col("loan_id") <= F.lit(row["loan_id"])))


def select_loans(candidates: DataFrame, params: FundingParams, refine_items: int = REFINE_ITEMS):
    """Choose loans to fund; returns (decisions per candidate, Selection summary).

    The decision is an expression over each candidate's own row, so the result
    needs no join, and nothing that the search has cached is left behind.
    """
    spark = candidates.sparkSession
    cached_here = not candidates.storageLevel.useMemory
    if cached_here:
        candidates.persist()
    terms = model_terms(candidates, params).select("loan_id", "a", "v", "p", "m", "a_dec", "risk_dec", "quota_dec", "eligible")
    eligible = terms.where(F.col("eligible"))
    narrow = eligible.select("a", "v", "p", "m").persist()
    n, ne = candidates.count(), narrow.count()
    if ne == 0:
        narrow.unpersist()
        if cached_here:
            candidates.unpersist()
        decisions = candidates.select("*", F.lit(0).alias("approved"))
        return decisions, Selection("optimal", n, 0, 0, 0.0, 0.0, 0.0, (0.0, 0.0, 0.0))

    relaxed = solve_relaxation(narrow, params)
    narrow.unpersist()
    upper, (lam, mu, nu) = relaxed.upper_bound, relaxed.prices

    # best valid prefix over a few nearby price pairs
    best = None
    nudge = relaxed.upper_bound / params.capital_limit * 1e-6 if params.capital_limit > 0 else 0.0
    for fm, fn in [(1.0, 1.0), (1.02, 1.0), (1.05, 1.05)]:
        m_, n_ = mu * fm, nu * fn if nu > 0 else (0.0 if fn == 1.0 else nudge)
        prefixes = contending_prefixes(eligible, params, m_, n_, ne).persist()
        k, profit = best_prefix(prefixes, params)
        if best is None or profit > best[0]:
            if best is not None:
                best[3].unpersist()
            best = (profit, k, (m_, n_), prefixes)
        else:
            prefixes.unpersist()
    profit, k, (mu_b, nu_b), prefixes = best

    # refine: enumerate the loans nearest the cut (all of them when there are few)
    exhaustive = ne <= refine_items
    lo = 0 if exhaustive else max(0, k - refine_items // 2)
    near = prefixes.where((F.col("rank") >= lo) & (F.col("rank") <= lo + refine_items) | (F.col("rank") == k)).withColumn("v_dec", F.col("v").cast(_PROFIT_DEC))
    ranked = {r["rank"]: r.asDict() for r in near.collect()}
    items = [ranked[i] for i in range(lo + 1, lo + refine_items + 1) if i in ranked]
    base = tuple(ranked[lo][c] for c in ("cum_cap", "cum_risk", "cum_quota", "cum_profit")) if lo else (0, 0, 0, 0)
    chosen, n_approved = _up_to(ranked.get(k)), k
    found = _enumerate_subsets(spark, items, base, params) if items else None
    if found is not None and found[1] > profit:
        mask, profit = found
        extra = [it["loan_id"] for j, it in enumerate(items) if mask >> j & 1]
        chosen, n_approved = _up_to(ranked.get(lo)) | F.col("loan_id").isin(extra), lo + len(extra)
    prefixes.unpersist()
    if cached_here:
        candidates.unpersist()

    scored = model_terms(candidates, params).withColumn("score", score_expr(params, mu_b, nu_b))
    approved = F.coalesce(F.col("eligible") & chosen, F.lit(False)).cast("int")
    decisions = scored.select(*candidates.columns, approved.alias("approved"))
    gap = 0.0 if upper <= 0 else max(0.0, (upper - profit) / upper)
    status = "optimal" if exhaustive or gap <= 1e-12 else "feasible"
    if exhaustive:
        gap = 0.0
        upper = profit
    return decisions, Selection(status, n, ne, int(n_approved), float(profit), float(upper), float(gap),
                                (lam, mu_b, nu_b))


def upper_bound(candidates: DataFrame, params: FundingParams) -> tuple[int, float]:
    """Number of eligible candidates and the optimum of the continuous relaxation."""
    eligible = model_terms(candidates, params).where(F.col("eligible")).select("a", "v", "p", "m").persist()
    ne = eligible.count()
    value = solve_relaxation(eligible, params).upper_bound if ne else 0.0
    eligible.unpersist()
    return ne, value


def gap_certificate(candidates: DataFrame, params: FundingParams, write: Callable[[DataFrame], object]) -> Relaxation:
    """The relaxation's two sides; ``write`` gets the weights (scenario_id, loan_id, weight, profit) of the allocation below."""
    eligible = model_terms(candidates, params).where(F.col("eligible")).select("loan_id", "a", "v", "p", "m")
    narrow = eligible.select("a", "v", "p", "m").persist()
    relaxed = solve_relaxation(narrow, params)
    narrow.unpersist()
    weights = allocation(eligible, params, relaxed)
    write(weights.select(F.lit(params.scenario_id).cast("bigint").alias("scenario_id"), "loan_id", "weight", (F.col("v") * F.col("weight")).alias("profit")))
    return relaxed
