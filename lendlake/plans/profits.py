"""What finished loans have earned, next to what the funding formula expects of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions import default_label, expected_interest, term_months, to_number
from lendlake.operators.dedupe import drop_null_keys, first_row_per_key
from lendlake.sources.csv_extracts import parse_extracts

#: Statuses of loans that no more payments are due on.
FINISHED = [prefix + status for prefix in ("", "Does not meet the credit policy. Status:") for status in ("Fully Paid", "Charged Off")]


def delivered_loans(files: DataFrame, fields: list[str]) -> DataFrame:
    """``fields`` of each loan's first record in a folder of CSV files, taken as one sequence in order of delivery.

    ``files`` has file_name, arrived_at and content. Each file is read by its own
    header, so headers may differ. The order is arrived_at, file_name and place in
    the file, whatever the files are split into.
    """
    records = parse_extracts(files.select("file_name", "arrived_at", "content"), ["id", *fields])
    placed = records.select(F.struct("arrived_at", "file_name", "rec_no").alias("source_place"), "id", *fields)
    return first_row_per_key(drop_null_keys(placed, "id"), "id", "source_place")


def profit_backtest(files: DataFrame) -> DataFrame:
    """Per grade text: finished loans, those with known figures, and over these the default rate, modelled and realised profit.

    The modelled profit discounts the expected interest by the grade's own default
    rate. Without known figures, all three are NULL.
    """
    loans = delivered_loans(files, ["loan_status", "grade", "loan_amnt", "installment", "term", "total_pymnt"])
    amount = to_number("loan_amnt")
    figures = loans.where(F.col("loan_status").isin(FINISHED)).select(
        "grade", default_label("loan_status").alias("bad"), expected_interest(to_number("installment"), term_months("term"), amount).alias("interest"), (to_number("total_pymnt") - amount).alias("earned")
    )
    known = F.col("interest").isNotNull() & F.col("earned").isNotNull()
    totals = figures.groupBy("grade").agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.count_if(known).alias("n_known"),
        F.avg(F.when(known, F.col("bad"))).alias("default_rate"),
        F.sum(F.when(known, F.col("interest"))).alias("interest"),
        F.sum(F.when(known, F.col("earned"))).alias("realised_profit"),
    )
    return totals.select("grade", "n_loans", "n_known", "default_rate", (F.col("interest") * (1 - F.col("default_rate"))).alias("modelled_profit"), "realised_profit")
