"""Reference SQL (DuckDB dialect) for the feature jobs, used by the tests.

Each constant computes the same rows as the job of the same name from the
tables registered as views under their own names.
"""

from __future__ import annotations

_NUMBER_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def number_sql(expr: str) -> str:
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    v = f"TRY_CAST({t} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({t}, '{_NUMBER_RE}') AND NOT isinf({v}) THEN {v} END)"


def percent_sql(expr: str) -> str:
    return number_sql(f"replace({expr}, '%', '')")


def term_sql(expr: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({expr}, '([0-9]+)', 1), '') AS DOUBLE)"


def default_sql(expr: str) -> str:
    return (
        f"(CASE WHEN {expr} IN ('Charged Off', 'Default', "
        f"'Does not meet the credit policy. Status:Charged Off', 'Late (31-120 days)') "
        f"THEN 1 ELSE 0 END)::INTEGER"
    )


def grade_sql(expr: str) -> str:
    return (
        f"(CASE {expr} WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 WHEN 'D' THEN 4 "
        f"WHEN 'E' THEN 5 WHEN 'F' THEN 6 WHEN 'G' THEN 7 END)::INTEGER"
    )


def home_sql(expr: str) -> str:
    return f"(CASE {expr} WHEN 'MORTGAGE' THEN 3 WHEN 'OWN' THEN 2 WHEN 'RENT' THEN 1 ELSE 0 END)::INTEGER"


def verification_sql(expr: str) -> str:
    return f"(CASE {expr} WHEN 'Verified' THEN 2 WHEN 'Source Verified' THEN 1 ELSE 0 END)::INTEGER"


# The loan_features rows as a CTE named loan_features.
LOAN_FEATURES_CTE = f"""
loan_features AS (
  SELECT
    id AS loan_id,
    {percent_sql('int_rate')} AS int_rate,
    {number_sql('installment')} AS installment,
    {number_sql('annual_inc')} AS annual_inc,
    {number_sql('dti')} AS dti,
    {number_sql('delinq_2yrs')} AS delinq_2yrs,
    {number_sql('pub_rec')} AS pub_rec,
    {percent_sql('revol_util')} AS revol_util,
    {term_sql('term')} AS term_months,
    {number_sql('loan_amnt')} AS loan_amnt,
    {default_sql('loan_status')} AS is_default,
    {number_sql('installment')} * {term_sql('term')} - {number_sql('loan_amnt')} AS expected_interest,
    {grade_sql('grade')} AS grade_num,
    {home_sql('home_ownership')} AS home_ownership_num,
    {verification_sql('verification_status')} AS verification_num,
    purpose
  FROM loan_records
  WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_seq) = 1
)"""

BUILD_LOAN_FEATURES_SQL = f"WITH {LOAN_FEATURES_CTE} SELECT * FROM loan_features"

PROJECT_RAW_LOANS_SQL = """
SELECT row_seq, id AS loan_id, loan_amnt, term, int_rate, installment, grade, emp_length,
       home_ownership, annual_inc, verification_status, loan_status, purpose, dti,
       delinq_2yrs, pub_rec, revol_util
FROM loan_records"""

DROP_NULL_LOAN_IDS_SQL = "SELECT row_seq, id FROM loan_records WHERE id IS NOT NULL"

FIRST_ROW_PER_LOAN_SQL = """
SELECT id AS loan_id, min(row_seq) AS row_seq, count(*)::BIGINT AS n_rows
FROM loan_records WHERE id IS NOT NULL GROUP BY id"""

PARSE_NUMBERS_SQL = f"""
SELECT row_seq,
  {number_sql('loan_amnt')} AS loan_amnt, {number_sql('installment')} AS installment,
  {number_sql('annual_inc')} AS annual_inc, {number_sql('dti')} AS dti,
  {number_sql('delinq_2yrs')} AS delinq_2yrs, {number_sql('pub_rec')} AS pub_rec
FROM loan_records"""

PARSE_PERCENTS_SQL = f"""
SELECT row_seq, {percent_sql('int_rate')} AS int_rate, {percent_sql('revol_util')} AS revol_util
FROM loan_records"""

TERM_MONTHS_SQL = f"SELECT row_seq, {term_sql('term')} AS term_months FROM loan_records"

EXPECTED_INTEREST_SQL = f"""
SELECT row_seq,
  {number_sql('installment')} * {term_sql('term')} - {number_sql('loan_amnt')} AS expected_interest
FROM loan_records"""

DEFAULT_LABEL_SQL = f"SELECT row_seq, {default_sql('loan_status')} AS is_default FROM loan_records"
GRADE_ORDINAL_SQL = f"SELECT row_seq, {grade_sql('grade')} AS grade_num FROM loan_records"
HOME_ORDINAL_SQL = f"SELECT row_seq, {home_sql('home_ownership')} AS home_ownership_num FROM loan_records"
VERIFICATION_ORDINAL_SQL = (
    f"SELECT row_seq, {verification_sql('verification_status')} AS verification_num FROM loan_records"
)

_LOAN_FIELDS = (
    "id, member_id, loan_amnt, funded_amnt, term, int_rate, installment, grade, sub_grade, "
    "emp_title, emp_length, home_ownership, annual_inc, verification_status, issue_d, "
    "loan_status, purpose, title, \"desc\", zip_code, addr_state, dti, delinq_2yrs, "
    "earliest_cr_line, inq_last_6mths, open_acc, pub_rec, revol_bal, revol_util, total_acc, "
    "application_type"
)

DUPLICATE_LOAN_IDS_SQL = f"""
SELECT id AS loan_id, count(*)::BIGINT AS n_rows, min(row_seq) AS first_row_seq,
       count(DISTINCT ({_LOAN_FIELDS})) = 1 AS identical
FROM (SELECT row_seq, {_LOAN_FIELDS} FROM loan_records WHERE id IS NOT NULL) r
GROUP BY id HAVING count(*) >= 2"""


def _failures_branch(field: str, parsed: str) -> str:
    return (
        f"SELECT '{field}' AS field, count({field})::BIGINT AS n_present, "
        f"count_if({field} IS NOT NULL AND {parsed} IS NULL)::BIGINT AS n_failed FROM loan_records"
    )


RAW_PARSE_FAILURES_SQL = "\nUNION ALL\n".join(
    [_failures_branch(f, number_sql(f)) for f in
     ["loan_amnt", "installment", "annual_inc", "dti", "delinq_2yrs", "pub_rec"]]
    + [_failures_branch(f, percent_sql(f)) for f in ["int_rate", "revol_util"]]
    + [_failures_branch("term", term_sql("term")), _failures_branch("grade", grade_sql("grade"))]
)

PURPOSE_DISTRIBUTION_SQL = f"""
WITH {LOAN_FEATURES_CTE}
SELECT purpose, count(*)::BIGINT AS n_loans FROM loan_features
GROUP BY purpose ORDER BY n_loans DESC, purpose ASC NULLS LAST"""

PURPOSE_SNAPSHOTS_SQL = """
WITH days AS (SELECT DISTINCT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS batch_day FROM loan_records),
loans AS (
  SELECT d.batch_day, r.id, min(struct_pack(s := r.row_seq, purpose := r.purpose)).purpose AS purpose
  FROM days d JOIN loan_records r ON CAST(r.loaded_at AT TIME ZONE 'UTC' AS DATE) <= d.batch_day
  WHERE r.id IS NOT NULL GROUP BY ALL
)
SELECT batch_day, purpose, count(*) AS n_loans FROM loans GROUP BY ALL"""

DEFAULT_DISTRIBUTION_SQL = f"""
WITH {LOAN_FEATURES_CTE}
SELECT is_default, count(*)::BIGINT AS n_loans FROM loan_features
GROUP BY is_default ORDER BY is_default"""
