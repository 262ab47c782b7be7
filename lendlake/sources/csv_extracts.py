"""Parsing CSV loan extracts that arrive as whole-file text values.

Each row of the extracts table holds one file: a header line naming the
columns, then one loan per record. Fields are comma separated and may be
quoted with double quotes; a doubled quote inside quotes is one quote, and
quoted fields may hold commas and line breaks. Lines end in LF or CRLF and
blank lines are skipped.

The parse stays inside Spark's JVM:

1. ``regexp_extract_all`` splits the text into records with a pattern that
   treats quoted fields as opaque, so a line break inside quotes does not end
   a record (the pattern is possessive, so it never backtracks). Only a quote
   at the start of a field opens a quoted one;
2. a second pattern splits each record into its fields, however many;
3. fields are matched to columns by the file's own header, short records
   are padded with NULL, and the empty field and the usual NA tokens become
   NULL. Every other value is kept as exact text, spaces included.

A file is one value, so it is parsed by one task; files are spread over all
tasks. ``read_csv_files`` reads the same columns from CSV files on disk, record
by record, so a file of any size fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Loan columns of an extract, in stored order.
EXTRACT_COLUMNS = [
    "id", "member_id", "loan_amnt", "funded_amnt", "term", "int_rate", "installment", "grade",
    "sub_grade", "emp_title", "emp_length", "home_ownership", "annual_inc", "verification_status",
    "issue_d", "loan_status", "pymnt_plan", "desc", "purpose", "title", "zip_code", "addr_state", "dti",
    "delinq_2yrs", "earliest_cr_line", "inq_last_6mths", "open_acc", "pub_rec", "revol_bal",
    "revol_util", "total_acc", "initial_list_status", "application_type", "policy_code",
]

# Field texts read as missing values (the common CSV reader defaults).
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# One field: a quoted run that ends where the field ends, or text without
# commas, in which quotes are ordinary characters.
_QUOTED = r'"(?:[^"]++|"")*+"(?=,|\r?\n|\r?$)'
_RECORD = rf"(?:{_QUOTED}|[^,\n]*+)(?:,(?:{_QUOTED}|[^,\n]*+))*+"
_FIELD = r',("(?:[^"]++|"")*+"(?=,|$)|[^,]*+)'


def _fields(text: Column) -> Column:
    """The fields of one record, as many as it has."""
    bare = lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) > 1), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    ).otherwise(f)
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(1)), bare)


def parse_extracts(files: DataFrame, columns: list[str] = EXTRACT_COLUMNS) -> DataFrame:
    """One row per CSV record: ``file_name``, ``rec_no`` (1-based) and every column as text."""
    lines = F.filter(
        F.transform(F.regexp_extract_all(F.col("content"), F.lit(_RECORD), F.lit(0)),
                    lambda r: F.regexp_replace(r, "\r$", "")),
        lambda r: r != F.lit(""),
    )
    keep = [c for c in files.columns if c != "content"]
    split = files.select(*keep, lines.alias("__lines")).select(
        *keep,
        _fields(F.element_at("__lines", 1)).alias("__header"),
        F.slice("__lines", 2, F.greatest(F.size("__lines") - 1, F.lit(0))).alias("__records"),
    )
    positions = [F.array_position("__header", F.lit(c)).alias(f"__pos_{i}") for i, c in enumerate(columns)]
    with_pos = split.select(*keep, "__records", *positions)
    records = with_pos.select(
        *keep,
        *[f"__pos_{i}" for i in range(len(columns))],
        F.posexplode("__records").alias("__i", "__rec"),
    )
    values = records.select(
        *keep,
        (F.col("__i") + 1).cast("bigint").alias("rec_no"),
        _fields(F.col("__rec")).alias("__f"),
        *[f"__pos_{i}" for i in range(len(columns))],
    )
    out = []
    for i, c in enumerate(columns):
        pos = F.col(f"__pos_{i}")
        raw = F.when(pos > 0, F.try_element_at(F.col("__f"), pos.cast("int")))
        out.append(F.when(raw.isin(*NA_TOKENS), F.lit(None).cast("string")).otherwise(raw).alias(c))
    return values.select(*keep, "rec_no", *out)


def read_csv_files(spark: SparkSession, path: str, columns: list[str] = EXTRACT_COLUMNS, multiline: bool = True) -> DataFrame:
    """Every record of the CSV file or folder ``path``: ``file_name`` and ``columns`` as text.

    Columns are matched by header name; those that the header lacks are NULL,
    and so are NA tokens. All files must have the same header: Spark raises an
    error for one that differs. ``multiline=False`` lets many tasks share a
    large file, for files without line breaks inside quotes.
    """
    options = {"header": True, "escape": '"', "multiLine": multiline, "enforceSchema": False, "maxCharsPerColumn": -1}
    # the header alone names the columns: no pass over the data to guess types
    rows = spark.read.options(**options).csv(path)
    value = lambda c: F.when(~F.col(f"`{c}`").isin(*NA_TOKENS), F.col(f"`{c}`"))
    return rows.select(
        F.col("_metadata.file_name").alias("file_name"),
        *[(value(c) if c in rows.columns else F.lit(None).cast("string")).alias(c) for c in columns],
    )
