"""Readers for the loan tables kept as Parquet in one folder.

Tables: ``loan_records`` (raw loan rows, all text, with ``row_seq`` for source
order), ``loan_csv_files`` (new CSV extracts, one row per file),
``loan_scores`` (external default probabilities) and ``funding_scenarios``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOAN_RECORDS = "loan_records"
LOAN_CSV_FILES = "loan_csv_files"
LOAN_SCORES = "loan_scores"
FUNDING_SCENARIOS = "funding_scenarios"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_source(folder: str, name: str) -> str:
    """A path for Structured Streaming's file source that matches the table.

    The file source needs a directory or a glob; the glob matches the table
    whether it is stored as one Parquet file or as a folder of them.
    """
    return f"{table_path(folder, name)}*"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def loan_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOAN_RECORDS)


def loan_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOAN_CSV_FILES)


def loan_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOAN_SCORES)


def funding_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FUNDING_SCENARIOS)
