"""Feature jobs against their reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest
from conftest import assert_matches_sql, duck, rows_of

from lendlake import jobs
from lendlake.plans import features
from lendlake.plans import features_sql as sql

CASES = [
    ("project_raw_loans", sql.PROJECT_RAW_LOANS_SQL, False),
    ("drop_null_loan_ids", sql.DROP_NULL_LOAN_IDS_SQL, False),
    ("first_row_per_loan", sql.FIRST_ROW_PER_LOAN_SQL, False),
    ("duplicate_loan_ids", sql.DUPLICATE_LOAN_IDS_SQL, False),
    ("parse_numbers", sql.PARSE_NUMBERS_SQL, False),
    ("parse_percents", sql.PARSE_PERCENTS_SQL, False),
    ("term_months", sql.TERM_MONTHS_SQL, False),
    ("expected_interest", sql.EXPECTED_INTEREST_SQL, False),
    ("default_label", sql.DEFAULT_LABEL_SQL, False),
    ("grade_ordinal", sql.GRADE_ORDINAL_SQL, False),
    ("home_ordinal", sql.HOME_ORDINAL_SQL, False),
    ("verification_ordinal", sql.VERIFICATION_ORDINAL_SQL, False),
    ("raw_parse_failures", sql.RAW_PARSE_FAILURES_SQL, False),
    ("purpose_distribution", sql.PURPOSE_DISTRIBUTION_SQL, True),
    ("default_distribution", sql.DEFAULT_DISTRIBUTION_SQL, True),
    ("build_loan_features", sql.BUILD_LOAN_FEATURES_SQL, False),
]


@pytest.mark.parametrize("name,query,ordered", CASES, ids=[c[0] for c in CASES])
def test_feature_jobs_match_sql(spark, odd_dir, name, query, ordered):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_matches_sql(df, duck(odd_dir), query, ordered=ordered)


def test_number_parsing_edge_cases(spark):
    from pyspark.sql import functions as F

    from lendlake.functions import parse_percent, term_months, to_number

    texts = [" 12.5 ", "1e3", "bad", "1,000", "12d", "1_000", "nan", "inf", "0x10", "", None,
             "-3", ".5", "+7", "1e400", "12."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(to_number("t")).collect()]
    assert got == [12.5, 1000.0, None, None, None, None, None, None, None, None, None,
                   -3.0, 0.5, 7.0, None, 12.0]
    pct = spark.createDataFrame([("13.5%",), ("13.5",), ("%",), ("13.5 %",)], "t string")
    assert [r[0] for r in pct.select(parse_percent("t")).collect()] == [13.5, 13.5, None, 13.5]
    terms = spark.createDataFrame([(" 36 months",), ("term 60/72",), ("months",), (None,)], "t string")
    assert [r[0] for r in terms.select(term_months("t")).collect()] == [36.0, 60.0, None, None]


def test_first_row_wins_and_ids_are_exact_text(spark):
    raw = spark.createDataFrame(
        [(3, "1", "car"), (1, "1", "house"), (2, "01", "wedding"), (4, None, "x"), (5, "1 ", "y")],
        "row_seq bigint, id string, purpose string",
    )
    for c in ["loan_amnt", "term", "int_rate", "installment", "grade", "emp_length", "home_ownership",
              "annual_inc", "verification_status", "loan_status", "dti", "delinq_2yrs", "pub_rec",
              "revol_util"]:
        from pyspark.sql import functions as F

        raw = raw.withColumn(c, F.lit(None).cast("string"))
    from lendlake.plans.features import build_loan_features

    got = sorted((r.loan_id, r.purpose, r.home_ownership_num, r.grade_num)
                 for r in build_loan_features(raw).collect())
    assert got == [("01", "wedding", 0, None), ("1", "house", 0, None), ("1 ", "y", 0, None)]


def test_raw_schema_check(spark, small_dir):
    rows = rows_of(jobs.raw_schema_check(spark, small_dir))
    assert len(rows) == 34
    assert rows[0] == (1, "row_seq", "bigint")
    assert rows[2] == (3, "loaded_at", "timestamp")


def test_feature_table_is_replaced(spark, small_dir):
    first = jobs.build_loan_features(spark, small_dir)
    second = jobs.build_loan_features(spark, small_dir)
    assert first.count() == second.count()
    assert second.columns[0] == "loan_id" and second.columns[-1] == "purpose"


def test_rupee_text_of_large_amounts(spark):
    rows = [(1, " 36 months", "2000000000000", "1000000000000"), (2, " 12345678 months", "1", "0")]
    raw = spark.createDataFrame(rows, "row_seq long, term string, installment string, loan_amnt string")
    got = {r.row_seq: r.interest_inr for r in features.rupee_columns(raw).collect()}
    assert got == {1: "7,10,00,00,00,00,000", 2: "1,23,45,678"}
