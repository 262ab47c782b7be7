"""From raw loan rows to one typed feature row per loan.

The feature job reads sixteen raw text columns, parses numbers, rates and
terms, labels defaults, encodes grade, home ownership and verification as
ranks, drops rows with no loan id and keeps the first row (lowest
``row_seq``) of each id. Ids are compared as exact text: ``01``, ``1`` and
``1 `` are three loans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.functions import (
    default_label,
    expected_interest,
    grade_ordinal,
    home_ordinal,
    parse_percent,
    term_months,
    to_number,
    verification_ordinal,
)
from lendlake.operators.dedupe import drop_null_keys, first_row_per_key, key_occurrences

# The raw columns read by the feature job (id is renamed loan_id).
RAW_FEATURE_INPUTS = [
    "loan_amnt", "term", "int_rate", "installment", "grade", "emp_length",
    "home_ownership", "annual_inc", "verification_status", "loan_status",
    "purpose", "dti", "delinq_2yrs", "pub_rec", "revol_util",
]
NUMBER_FIELDS = ["loan_amnt", "installment", "annual_inc", "dti", "delinq_2yrs", "pub_rec"]
PERCENT_FIELDS = ["int_rate", "revol_util"]

# Output columns of the loan_features table, in stored order.
FEATURE_COLUMNS = [
    "loan_id", "int_rate", "installment", "annual_inc", "dti", "delinq_2yrs",
    "pub_rec", "revol_util", "term_months", "loan_amnt", "is_default",
    "expected_interest", "grade_num", "home_ownership_num", "verification_num",
    "purpose",
]
FEATURE_SCHEMA = T.StructType(
    [T.StructField("loan_id", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in FEATURE_COLUMNS[1:10]]
    + [T.StructField("is_default", T.IntegerType()), T.StructField("expected_interest", T.DoubleType())]
    + [T.StructField(c, T.IntegerType()) for c in ["grade_num", "home_ownership_num", "verification_num"]]
    + [T.StructField("purpose", T.StringType())]
)

# The loan fields of a raw row (everything but the load bookkeeping).
RAW_LOAN_FIELDS = [
    "id", "member_id", "loan_amnt", "funded_amnt", "term", "int_rate",
    "installment", "grade", "sub_grade", "emp_title", "emp_length",
    "home_ownership", "annual_inc", "verification_status", "issue_d",
    "loan_status", "purpose", "title", "desc", "zip_code", "addr_state", "dti",
    "delinq_2yrs", "earliest_cr_line", "inq_last_6mths", "open_acc", "pub_rec",
    "revol_bal", "revol_util", "total_acc", "application_type",
]


def project_raw_loans(raw: DataFrame) -> DataFrame:
    """``row_seq``, ``loan_id`` (the raw id) and the fifteen text fields the features read."""
    return raw.select("row_seq", F.col("id").alias("loan_id"), *RAW_FEATURE_INPUTS)


def parse_numbers(raw: DataFrame) -> DataFrame:
    return raw.select("row_seq", *[to_number(c).alias(c) for c in NUMBER_FIELDS])


def parse_percents(raw: DataFrame) -> DataFrame:
    return raw.select("row_seq", *[parse_percent(c).alias(c) for c in PERCENT_FIELDS])


def term_months_of(raw: DataFrame) -> DataFrame:
    return raw.select("row_seq", term_months("term").alias("term_months"))


def expected_interest_of(raw: DataFrame) -> DataFrame:
    return raw.select(
        "row_seq",
        expected_interest(
            to_number("installment"), term_months("term"), to_number("loan_amnt")
        ).alias("expected_interest"),
    )


def default_labels(raw: DataFrame) -> DataFrame:
    return raw.select("row_seq", default_label("loan_status").alias("is_default"))


def grade_ranks(raw: DataFrame) -> DataFrame:
    return raw.select("row_seq", grade_ordinal("grade").alias("grade_num"))


def home_ranks(raw: DataFrame) -> DataFrame:
    return raw.select("row_seq", home_ordinal("home_ownership").alias("home_ownership_num"))


def verification_ranks(raw: DataFrame) -> DataFrame:
    return raw.select("row_seq", verification_ordinal("verification_status").alias("verification_num"))


def derive_features(projected: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed feature columns from the projected raw text (one row in, one row out), and the columns in ``keep``."""
    installment = to_number("installment")
    months = term_months("term")
    amount = to_number("loan_amnt")
    return projected.select(
        F.col("loan_id").cast("string").alias("loan_id"),
        parse_percent("int_rate").alias("int_rate"),
        installment.alias("installment"),
        to_number("annual_inc").alias("annual_inc"),
        to_number("dti").alias("dti"),
        to_number("delinq_2yrs").alias("delinq_2yrs"),
        to_number("pub_rec").alias("pub_rec"),
        parse_percent("revol_util").alias("revol_util"),
        months.alias("term_months"),
        amount.alias("loan_amnt"),
        default_label("loan_status").alias("is_default"),
        expected_interest(installment, months, amount).alias("expected_interest"),
        grade_ordinal("grade").alias("grade_num"),
        home_ordinal("home_ownership").alias("home_ownership_num"),
        verification_ordinal("verification_status").alias("verification_num"),
        F.col("purpose").cast("string").alias("purpose"),
        *keep,
    )


def issue_year(c) -> Column:
    """The year of an issue month such as ``Jan-2015``; NULL for any other text."""
    months = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
    return F.regexp_extract(c, rf"\A(?:{months})-([0-9]{{4}})\z", 1).try_cast("int")


def dated_features(raw: DataFrame) -> DataFrame:
    """The feature rows of loans whose issue month can be read, with ``issue_year``."""
    first = first_row_per_key(drop_null_keys(raw.select("row_seq", F.col("id").alias("loan_id"), *RAW_FEATURE_INPUTS, "issue_d"), "loan_id"), "loan_id", "row_seq")
    return derive_features(first.withColumn("issue_year", issue_year("issue_d")).where("issue_year is not null"), ("issue_year",))


def new_loan_features(extracts: DataFrame, book: DataFrame) -> DataFrame:
    """Feature rows of parsed extract records whose ids the ``book`` of raw rows lacks; the first delivered record counts."""
    unknown = extracts.where("id is not null").join(book.select("id").where("id is not null").distinct(), "id", "left_anti")
    placed = unknown.select(F.struct("arrived_at", "file_name", "rec_no").alias("place"), F.col("id").alias("loan_id"), *RAW_FEATURE_INPUTS)
    return derive_features(first_row_per_key(placed, "loan_id", "place"))


def first_raw_rows(raw: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """The projected raw row with the lowest ``row_seq`` for each non-NULL id.

    ``fields`` narrows the raw text fields carried through the shuffle (and
    read from storage) to those a job needs.
    """
    projected = drop_null_keys(project_raw_loans(raw), "loan_id")
    if fields is not None:
        projected = projected.select("row_seq", "loan_id", *fields)
    return first_row_per_key(projected, "loan_id", "row_seq")


# Raw fields behind the candidate columns (amount, purpose, expected interest).
CANDIDATE_INPUTS = ["loan_amnt", "installment", "term", "purpose"]


def candidate_features(raw: DataFrame) -> DataFrame:
    """loan_id, loan_amnt, purpose and expected_interest of every loan, as in the full features.

    The same first-row rule and parsing as ``build_loan_features``, reading and
    shuffling only the four raw fields these columns need.
    """
    first = first_raw_rows(raw, CANDIDATE_INPUTS)
    installment = to_number("installment")
    months = term_months("term")
    amount = to_number("loan_amnt")
    return first.select(
        F.col("loan_id").cast("string").alias("loan_id"),
        amount.alias("loan_amnt"),
        F.col("purpose").cast("string").alias("purpose"),
        expected_interest(installment, months, amount).alias("expected_interest"),
    )


def build_loan_features(raw: DataFrame) -> DataFrame:
    """One typed feature row per distinct non-NULL loan id, from its first raw row."""
    return derive_features(first_raw_rows(raw))


def drop_null_loan_ids(raw: DataFrame) -> DataFrame:
    return drop_null_keys(raw.select("row_seq", "id"), "id")


def first_row_per_loan(raw: DataFrame) -> DataFrame:
    """Per id: the first ``row_seq`` and how many rows carry the id."""
    rows = drop_null_keys(raw.select(F.col("id").alias("loan_id"), "row_seq"), "loan_id")
    return key_occurrences(rows, "loan_id", "row_seq")


def duplicate_loan_ids(raw: DataFrame) -> DataFrame:
    """Ids on two or more raw rows, and whether all their copies agree.

    Repeated ids are found from the ids alone; only their rows are compared.
    Copies agree when the smallest and the largest struct of their loan
    fields are equal (NULL equal to NULL); both are combined map-side, so the
    check is exact without collecting any group.
    """
    content = F.struct(*RAW_LOAN_FIELDS)
    repeated = (
        raw.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("loan_id"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("row_seq").alias("first_row_seq"))
        .where(F.col("n_rows") >= 2)
    )
    compared = (
        raw.join(repeated, F.col("id") == F.col("loan_id"))
        .groupBy("loan_id", "n_rows", "first_row_seq")
        .agg(F.min(content).alias("__lo"), F.max(content).alias("__hi"))
    )
    return compared.select(
        "loan_id", "n_rows", "first_row_seq", F.col("__lo").eqNullSafe(F.col("__hi")).alias("identical")
    )


def raw_parse_failures(raw: DataFrame) -> DataFrame:
    """Per parsed raw field: values present, and present values that did not parse."""
    parsers = {c: to_number(c) for c in NUMBER_FIELDS}
    parsers.update({c: parse_percent(c) for c in PERCENT_FIELDS})
    parsers["term"] = term_months("term")
    parsers["grade"] = grade_ordinal("grade")
    aggs = []
    for field, parsed in parsers.items():
        present = F.col(field).isNotNull()
        aggs.append(F.count_if(present).alias(f"p_{field}"))
        aggs.append(F.count_if(present & parsed.isNull()).alias(f"f_{field}"))
    totals = raw.agg(*aggs)
    stack = ", ".join(f"'{f}', p_{f}, f_{f}" for f in parsers)
    return totals.selectExpr(f"stack({len(parsers)}, {stack}) as (field, n_present, n_failed)")


def raw_schema_check(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """The raw table's columns: 1-based position, name and Spark SQL type."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(raw.schema.fields)]
    return spark.createDataFrame(rows, "ordinal int, column_name string, data_type string")


def purpose_distribution(features: DataFrame) -> DataFrame:
    """Feature rows per exact purpose text (NULL is a group), most frequent first."""
    return (
        features.groupBy("purpose")
        .agg(F.count(F.lit(1)).alias("n_loans"))
        .orderBy(F.desc("n_loans"), F.asc_nulls_last("purpose"))
    )


def default_distribution(features: DataFrame) -> DataFrame:
    """Feature rows per default label, label ascending."""
    return (
        features.groupBy("is_default")
        .agg(F.count(F.lit(1)).alias("n_loans"))
        .orderBy("is_default")
    )


def rupee_columns(raw: DataFrame) -> DataFrame:
    """Per raw row: expected interest (exact, from the texts) and instalment as rupee text.

    The interest is computed in decimal from the raw texts, so the rupee
    digits carry no binary rounding; it is truncated toward zero. The
    instalment is rounded half up to two decimals.
    """
    from lendlake.functions import format_rupees, to_decimal

    months = F.regexp_extract("term", "([0-9]+)", 1).try_cast("decimal(10,0)")
    exact_interest = to_decimal("installment", 27, 6) * months - to_decimal("loan_amnt", 27, 6)
    return raw.select(
        "row_seq",
        format_rupees(exact_interest, 0).alias("interest_inr"),
        format_rupees(to_number("installment"), 2).alias("installment_inr"),
    )
