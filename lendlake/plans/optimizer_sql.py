"""Reference SQL (DuckDB dialect) for selection at fixed constraint prices."""

from __future__ import annotations

from lendlake.plans.candidates_sql import JOINED_CTE


def fixed_prices_sql(mu: float = 1.0, nu: float = 0.0) -> str:
    return f"""WITH {JOINED_CTE},
terms AS (
  SELECT c.loan_id, c.loan_amnt AS a, coalesce(list_contains(b.msme_purposes, c.purpose), false) AS m,
         b.capital_limit AS cap_limit, b.max_avg_pd AS pmax, b.min_msme_frac AS q,
         CASE WHEN coalesce(list_contains(b.msme_purposes, c.purpose), false)
              THEN c.prob_default * b.retained_risk ELSE c.prob_default END AS p,
         c.expected_interest, c.prob_default, b.retained_risk
  FROM candidates c, base b
),
valued AS (
  SELECT *, expected_interest * (1 - p) AS v,
         expected_interest IS NOT NULL AND a > 0 AS eligible,
         CAST(a AS DECIMAL(24,6)) AS a_dec,
         (CAST(CASE WHEN m THEN CAST(prob_default AS DECIMAL(20,18)) * CAST(retained_risk AS DECIMAL(20,18))
                    ELSE CAST(prob_default AS DECIMAL(20,18)) END AS DECIMAL(20,18))
            - CAST(pmax AS DECIMAL(20,18))) * CAST(a AS DECIMAL(24,6)) AS risk_dec,
         (CAST(q AS DECIMAL(20,18)) - CASE WHEN m THEN 1 ELSE 0 END) * CAST(a AS DECIMAL(24,6)) AS quota_dec
  FROM terms
),
scored AS (
  SELECT *, v / a - CAST({float(mu)!r} AS DOUBLE) * (p - pmax)
               - CAST({float(nu)!r} AS DOUBLE) * (q - CASE WHEN m THEN 1.0 ELSE 0.0 END) AS score
  FROM valued WHERE eligible
),
ranked AS (
  SELECT *, row_number() OVER w AS rnk,
         sum(a_dec) OVER w AS cum_cap, sum(risk_dec) OVER w AS cum_risk, sum(quota_dec) OVER w AS cum_quota,
         sum(CAST(v AS DECIMAL(30,8))) OVER w AS cum_profit
  FROM scored
  WINDOW w AS (ORDER BY score DESC, loan_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
best AS (
  SELECT coalesce(max(cum_profit), 0) AS top FROM ranked
  WHERE cum_cap <= cap_limit AND cum_risk <= 0 AND cum_quota <= 0
),
cut AS (
  SELECT CASE WHEN (SELECT top FROM best) <= 0 THEN 0
              ELSE (SELECT min(rnk) FROM ranked WHERE cum_cap <= cap_limit AND cum_risk <= 0 AND cum_quota <= 0
                      AND cum_profit = (SELECT top FROM best)) END AS k
)
SELECT loan_id, score, rnk::BIGINT AS rank, (CASE WHEN rnk <= (SELECT k FROM cut) THEN 1 ELSE 0 END)::INTEGER
       AS approved
FROM ranked
UNION ALL
SELECT loan_id, NULL::DOUBLE, NULL::BIGINT, 0 FROM valued WHERE NOT eligible"""


SELECT_AT_FIXED_PRICES_SQL = fixed_prices_sql(1.0, 0.0)
