"""Reference SQL (DuckDB dialect) for the candidate jobs, used by the tests."""

from __future__ import annotations

from lendlake.plans.features_sql import LOAN_FEATURES_CTE, number_sql

JOINED_CTE = f"""{LOAN_FEATURES_CTE},
joined AS (
  SELECT f.loan_id, f.loan_amnt, f.purpose, f.expected_interest, s.prob_default
  FROM loan_features f JOIN loan_scores s ON f.loan_id = s.loan_id
),
eligible AS (
  SELECT * FROM joined WHERE loan_amnt IS NOT NULL AND prob_default IS NOT NULL
),
base AS (SELECT * FROM funding_scenarios WHERE scenario_name = 'base'),
candidates AS (
  SELECT e.* FROM eligible e
  QUALIFY row_number() OVER (ORDER BY md5(e.loan_id), e.loan_id)
          <= coalesce((SELECT candidate_limit FROM base), 9223372036854775807)
)"""

JOIN_SCORES_SQL = f"WITH {JOINED_CTE} SELECT * FROM joined"
ELIGIBLE_CANDIDATES_SQL = f"WITH {JOINED_CTE} SELECT * FROM eligible"
SCORED_CANDIDATES_SQL = f"""WITH {JOINED_CTE},
first_rows AS (SELECT id AS loan_id, arg_min(loaded_at, row_seq) AS loaded_at FROM loan_records WHERE id IS NOT NULL GROUP BY id)
SELECT e.*, greatest(s.scored_at, r.loaded_at) AT TIME ZONE 'UTC' AS ready_at
FROM eligible e JOIN loan_scores s USING (loan_id) JOIN first_rows r USING (loan_id)"""

HASH_SAMPLE_CANDIDATES_SQL = f"WITH {JOINED_CTE} SELECT * FROM candidates"

MSME_FLAG_SQL = f"""WITH {LOAN_FEATURES_CTE}
SELECT loan_id, coalesce(purpose = 'small_business', false) AS is_msme FROM loan_features"""

_ADJ = "(CASE WHEN purpose = 'small_business' THEN prob_default * 0.2 ELSE prob_default END)"

ADJUSTED_PD_SQL = f"WITH {JOINED_CTE} SELECT loan_id, {_ADJ} AS adjusted_pd FROM joined"

RISK_ADJUSTED_PROFIT_SQL = f"""WITH {JOINED_CTE}
SELECT loan_id, expected_interest * (1 - {_ADJ}) AS risk_adjusted_profit FROM joined"""

SAMPLE_KEYS_SQL = "SELECT loan_id, md5(loan_id) AS sample_key FROM loan_scores"

FEASIBILITY_BATCH_SQL = f"""WITH {JOINED_CTE}
SELECT * FROM eligible ORDER BY loan_id LIMIT 5000"""

MSME_FEASIBILITY_CHECK_SQL = f"""WITH {JOINED_CTE},
batch AS (SELECT * FROM eligible ORDER BY loan_id LIMIT 5000),
t AS (
  SELECT count(*)::BIGINT AS n_batch, coalesce(sum(loan_amnt), 0)::DOUBLE AS total_capital,
         coalesce(sum(CASE WHEN purpose = 'small_business' THEN loan_amnt END), 0)::DOUBLE AS msme_capital
  FROM batch
)
SELECT n_batch, total_capital, msme_capital, b.min_msme_frac * b.capital_limit AS required,
       msme_capital < b.min_msme_frac * b.capital_limit AS shortfall,
       CASE WHEN msme_capital < b.min_msme_frac * b.capital_limit
            THEN least(b.min_msme_frac, msme_capital / b.capital_limit) ELSE b.min_msme_frac END AS quota
FROM t, base b"""

MSME_SUPPLY_SQL = f"""WITH {JOINED_CTE},
t AS (
  SELECT coalesce(sum(loan_amnt), 0)::DOUBLE AS total_capital,
         coalesce(sum(CASE WHEN purpose = 'small_business' THEN loan_amnt END), 0)::DOUBLE AS msme_capital
  FROM candidates
)
SELECT total_capital, msme_capital, b.min_msme_frac * b.capital_limit AS required,
       msme_capital < b.min_msme_frac * b.capital_limit AS shortfall
FROM t, base b"""

RELAXED_QUOTA_SQL = f"""WITH {JOINED_CTE},
ranked AS (SELECT *, row_number() OVER (ORDER BY md5(loan_id), loan_id) AS rn FROM eligible),
m AS (
  SELECT s.scenario_id, s.min_msme_frac, s.capital_limit,
         coalesce(sum(CASE WHEN list_contains(s.msme_purposes, r.purpose) THEN r.loan_amnt END), 0)::DOUBLE
           AS msme_capital
  FROM funding_scenarios s LEFT JOIN ranked r
    ON r.rn <= coalesce(s.candidate_limit, 9223372036854775807)
  GROUP BY s.scenario_id, s.min_msme_frac, s.capital_limit
)
SELECT scenario_id, msme_capital, min_msme_frac * capital_limit AS required,
       msme_capital < min_msme_frac * capital_limit AS shortfall,
       CASE WHEN msme_capital < min_msme_frac * capital_limit
            THEN least(min_msme_frac, msme_capital / capital_limit) ELSE min_msme_frac END AS quota
FROM m"""


def grouping_sql(digits: str) -> str:
    """Indian digit grouping without look-ahead: group the leading digits in reversed pairs."""
    head = f"left({digits}, length({digits}) - 3)"
    pairs = f"reverse(rtrim(regexp_replace(reverse({head}), '([0-9][0-9])', '\\1,', 'g'), ','))"
    return f"(CASE WHEN length({digits}) <= 3 THEN {digits} ELSE {pairs} || ',' || right({digits}, 3) END)"


def rupees_sql(expr: str, decimals: int = 0) -> str:
    d = f"CAST({expr} AS DECIMAL(38,10))"
    if decimals == 0:
        shown = f"CAST(CASE WHEN {d} < 0 THEN ceil({d}) ELSE floor({d}) END AS HUGEINT)"
        body = grouping_sql(f"CAST(abs({shown}) AS VARCHAR)")
    else:
        shown = f"CAST(round({d}, {decimals}) AS DECIMAL(38,{decimals}))"
        text = f"CAST(abs({shown}) AS VARCHAR)"
        body = f"{grouping_sql(f'split_part({text}, chr(46), 1)')} || '.' || split_part({text}, chr(46), 2)"
    return f"(CASE WHEN {expr} IS NULL THEN NULL ELSE (CASE WHEN {shown} < 0 THEN '-' ELSE '' END) || {body} END)"


def percent_sql(expr: str, decimals: int = 2, scale: float = 100.0) -> str:
    # Rounds the shortest decimal text of the scaled double, half up.
    shortest = f"CAST(CAST({expr} * {scale} AS VARCHAR) AS DECIMAL(38,20))"
    return (
        f"(CASE WHEN {expr} IS NULL THEN NULL "
        f"ELSE printf('%.{decimals}f%%', CAST(round({shortest}, {decimals}) AS DOUBLE)) END)"
    )


def _dec(expr: str) -> str:
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DECIMAL(18,6)) END)"
    )


_EXACT_INTEREST = (
    f"({_dec('installment')} * TRY_CAST(NULLIF(regexp_extract(term, '([0-9]+)', 1), '') AS DECIMAL(6,0))"
    f" - {_dec('loan_amnt')})"
)

FORMAT_RUPEES_SQL = f"""
SELECT row_seq, {rupees_sql(_EXACT_INTEREST, 0)} AS interest_inr,
       {rupees_sql(number_sql('installment'), 2)} AS installment_inr
FROM loan_records"""

FORMAT_PERCENT_SQL = f"SELECT loan_id, {percent_sql('prob_default')} AS pd_pct FROM loan_scores"
