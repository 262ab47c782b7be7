"""Reference SQL (DuckDB dialect) for the risk-model jobs that have a closed form."""

from __future__ import annotations

from lendlake.plans.features_sql import LOAN_FEATURES_CTE

_NUMERIC = [
    "int_rate", "installment", "annual_inc", "dti", "delinq_2yrs", "pub_rec", "revol_util",
    "term_months", "loan_amnt", "expected_interest", "grade_num", "home_ownership_num", "verification_num",
]

MODEL_INPUT_MATRIX_SQL = f"""WITH {LOAN_FEATURES_CTE}
SELECT loan_id, is_default AS label, {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in _NUMERIC)}, purpose
FROM loan_features"""

IMPUTE_MEDIAN_SQL = f"""WITH {LOAN_FEATURES_CTE}
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, median(CAST({c} AS DOUBLE)) AS median, "
    f"count_if({c} IS NULL)::BIGINT AS n_missing FROM loan_features"
    for c in _NUMERIC
)

HOLDOUT_AUC_SQL = f"""WITH {LOAN_FEATURES_CTE},
scored AS (
  SELECT f.is_default AS y, s.prob_default AS s
  FROM loan_features f JOIN loan_scores s ON f.loan_id = s.loan_id
  WHERE s.prob_default IS NOT NULL
),
ranked AS (
  SELECT y, rank() OVER (ORDER BY s) + (count(*) OVER (PARTITION BY s) - 1) / 2.0 AS r FROM scored
),
t AS (
  SELECT count_if(y = 1)::BIGINT AS n_pos, count_if(y = 0)::BIGINT AS n_neg,
         sum(CASE WHEN y = 1 THEN r END) AS rank_sum
  FROM ranked
)
SELECT n_pos, n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0
            THEN (rank_sum - n_pos * (n_pos + 1) / 2.0) / (n_pos::DOUBLE * n_neg) END AS auc
FROM t"""

PD_CALIBRATION_SQL = f"""WITH {LOAN_FEATURES_CTE},
ranked AS (
  SELECT s.model_tag, s.prob_default, f.loan_amnt, f.is_default,
         row_number() OVER (PARTITION BY s.model_tag ORDER BY s.prob_default, s.loan_id) AS place,
         count(*) OVER (PARTITION BY s.model_tag) AS n
  FROM loan_features f JOIN loan_scores s USING (loan_id)
  WHERE s.prob_default IS NOT NULL AND NOT isnan(s.prob_default)
)
SELECT model_tag, CAST(10 * (place - 1) // n + 1 AS INTEGER) AS band, count(*) AS n_loans,
       CAST(sum(is_default) AS BIGINT) AS n_defaults, avg(prob_default) AS mean_pd,
       sum(prob_default * loan_amnt) FILTER (loan_amnt > 0) / sum(loan_amnt) FILTER (loan_amnt > 0) AS capital_pd,
       sum(is_default * loan_amnt) FILTER (loan_amnt > 0) / sum(loan_amnt) FILTER (loan_amnt > 0) AS capital_default_rate
FROM ranked GROUP BY ALL"""

_KEPT_CTE = """cats AS (SELECT DISTINCT purpose AS c FROM loan_features WHERE purpose IS NOT NULL),
kept AS (SELECT c FROM cats WHERE c > (SELECT min(c) FROM cats))"""

ONE_HOT_PURPOSE_SQL = f"""WITH {LOAN_FEATURES_CTE},
{_KEPT_CTE}
SELECT f.loan_id,
       map_from_entries(coalesce(
         list({{'key': 'purpose_' || k.c, 'value': CASE WHEN f.purpose = k.c THEN 1.0 ELSE 0.0 END::DOUBLE}})
           FILTER (WHERE k.c IS NOT NULL),
         [])) AS dummies
FROM loan_features f LEFT JOIN kept k ON true
GROUP BY f.loan_id"""


def _standardize_sql() -> str:
    meds = ", ".join(f"median(CAST({c} AS DOUBLE)) AS m_{c}" for c in _NUMERIC)
    filled = ", ".join(f"coalesce(CAST(f.{c} AS DOUBLE), m.m_{c}) AS {c}" for c in _NUMERIC)
    numeric = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, avg({c}) AS mean, "
        f"CASE WHEN coalesce(stddev_pop({c}), 0) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS scale "
        f"FROM filled HAVING count({c}) > 0"
        for c in _NUMERIC
    )
    return f"""WITH {LOAN_FEATURES_CTE},
{_KEPT_CTE},
m AS (SELECT {meds} FROM loan_features),
filled AS (SELECT {filled}, f.purpose FROM loan_features f, m),
dummies AS (
  SELECT 'purpose_' || k.c AS column_name,
         avg(CASE WHEN f.purpose = k.c THEN 1.0 ELSE 0.0 END::DOUBLE) AS mean,
         stddev_pop(CASE WHEN f.purpose = k.c THEN 1.0 ELSE 0.0 END::DOUBLE) AS sd
  FROM loan_features f, kept k GROUP BY k.c
)
{numeric}
UNION ALL
SELECT column_name, mean, CASE WHEN coalesce(sd, 0) = 0 THEN 1.0 ELSE sd END AS scale FROM dummies"""


STANDARDIZE_FEATURES_SQL = _standardize_sql()
