"""Funding parameters and the business constants of the lending model."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

# Business defaults of the funding model: a 5 crore rupee budget, a 10%
# capital-weighted default-risk ceiling, a 1.5% MSME share of deployed
# capital, 20% of MSME default risk retained (80% government guarantee),
# 15,000 hash-sampled candidates and small_business as the MSME purpose.
DEFAULT_CAPITAL_LIMIT = 50_000_000.0
DEFAULT_MAX_AVG_PD = 0.10
DEFAULT_MIN_MSME_FRAC = 0.015
DEFAULT_RETAINED_RISK = 0.20
DEFAULT_CANDIDATE_LIMIT = 15_000
DEFAULT_MSME_PURPOSES = ("small_business",)

# Size of the batch used by the MSME feasibility check.
DEFAULT_FEASIBILITY_LIMIT = 5_000

# Risk model settings: 20% stratified hold-out, seed 42, at most 1,000
# optimiser iterations and five out-of-fold folds.
DEFAULT_TEST_FRACTION = 0.2
DEFAULT_SEED = 42
DEFAULT_MAX_ITER = 1000
DEFAULT_FOLDS = 5

# A scenario table that claims to hold more rows than this is rejected: the
# scenarios are read to the driver, which runs one selection per scenario.
MAX_SCENARIOS = 1000


@dataclass(frozen=True)
class FundingParams:
    """One set of funding rules (budget B, ceiling P, quota Q and the MSME rule)."""

    capital_limit: float = DEFAULT_CAPITAL_LIMIT
    max_avg_pd: float = DEFAULT_MAX_AVG_PD
    min_msme_frac: float = DEFAULT_MIN_MSME_FRAC
    retained_risk: float = DEFAULT_RETAINED_RISK
    candidate_limit: int | None = DEFAULT_CANDIDATE_LIMIT
    msme_purposes: tuple[str, ...] = field(default=DEFAULT_MSME_PURPOSES)
    scenario_id: int = 1
    scenario_name: str = "base"

    def with_(self, **changes) -> "FundingParams":
        return replace(self, **changes)


def scenarios_from_table(scenarios: DataFrame) -> list[FundingParams]:
    """Read the (small, fixed-size) funding scenario table into parameter objects.

    The table holds one row per scenario and does not grow with the loan book;
    its size is checked before it is brought to the driver.
    """
    rows = scenarios.limit(MAX_SCENARIOS + 1).collect()
    if len(rows) > MAX_SCENARIOS:
        raise ValueError(f"more than {MAX_SCENARIOS} funding scenarios")
    out = []
    for r in sorted(rows, key=lambda r: r["scenario_id"]):
        limit = r["candidate_limit"]
        out.append(
            FundingParams(
                capital_limit=float(r["capital_limit"]),
                max_avg_pd=float(r["max_avg_pd"]),
                min_msme_frac=float(r["min_msme_frac"]),
                retained_risk=float(r["retained_risk"]),
                candidate_limit=None if limit is None else int(limit),
                msme_purposes=tuple(r["msme_purposes"] or ()),
                scenario_id=int(r["scenario_id"]),
                scenario_name=str(r["scenario_name"]),
            )
        )
    return out


def scenario_by_name(scenarios: DataFrame, name: str = "base") -> FundingParams:
    """The scenario with the given name (``base`` holds the default rules)."""
    for p in scenarios_from_table(scenarios):
        if p.scenario_name == name:
            return p
    raise KeyError(f"no funding scenario named {name!r}")
