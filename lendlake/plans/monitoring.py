"""Watching a loan book: when loans default, and whether new loans still resemble the book."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions import default_label
from lendlake.operators.ranking import running_totals
from lendlake.plans.profits import FINISHED, delivered_loans
from lendlake.plans.risk_model import NUMERIC_PREDICTORS

_MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
#: Statuses of loans that were paid back in full.
REPAID = [status for status in FINISHED if status.endswith("Fully Paid")]


def month_number(c: str) -> Column:
    """Months since year 0 of a text such as ``Jan-2015``; NULL for any other text."""
    form = rf"\A({'|'.join(_MONTHS)})-([0-9]{{4}})\z"
    month = F.array_position(F.array(*map(F.lit, _MONTHS)), F.regexp_extract(c, form, 1))
    return (F.regexp_extract(c, form, 2).try_cast("int") * 12 + month - 1).cast("int")


def default_timing(files: DataFrame) -> DataFrame:
    """Per grade and month after issue: loans at risk, defaults, repayments, and the share defaulted so far.

    ``files`` is a folder of CSV files as in ``delivered_loans``. A loan's month is
    that of its last payment, 0 without one. The share is the cumulative incidence:
    open loans count as at risk until their last month, and never as good ones.
    Only counts per grade and month are ever put in order.
    """
    loans = delivered_loans(files, ["grade", "loan_status", "issue_d", "last_pymnt_d"])
    issued = month_number("issue_d")
    last = F.when(F.col("last_pymnt_d").isNull(), issued).otherwise(month_number("last_pymnt_d"))
    counts = loans.select("grade", "loan_status", (last - issued).alias("month")).where("month >= 0").groupBy("grade", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(default_label("loan_status") == 1).alias("n_defaults"),
        F.count_if(F.col("loan_status").isin(REPAID)).alias("n_repaid"),
    )
    months = Window.partitionBy("grade").orderBy("month")
    at_risk = counts.withColumn("n_at_risk", F.sum("n").over(months.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    staying = 1 - (F.col("n_defaults") + F.col("n_repaid")) / F.col("n_at_risk")
    alive = F.coalesce(F.product(staying).over(months.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))
    steps = at_risk.withColumn("step", alive * F.col("n_defaults") / F.col("n_at_risk"))
    so_far = F.sum("step").over(months.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return steps.select("grade", "month", "n_at_risk", "n_defaults", "n_repaid", F.least(so_far, F.lit(1.0)).alias("cumulative_default"))


def feature_drift(book: DataFrame, new: DataFrame) -> DataFrame:
    """Per predictor, how far the values of ``new`` feature rows are from those of the ``book``.

    For numbers the distance is the largest gap between the two cumulative
    distributions, for purposes half the sum of all differences in share. NULL
    values are counted apart. Both sides are read once and reduced to counts per
    distinct value before anything is ordered.
    """
    texts = F.struct(F.lit("purpose").alias("predictor"), F.lit(None).cast("double").alias("value"), F.col("purpose").alias("text"))
    numbers = [F.struct(F.lit(c).alias("predictor"), F.col(c).cast("double").alias("value"), F.lit(None).cast("string").alias("text")) for c in NUMERIC_PREDICTORS]
    cells = F.explode(F.array(*numbers, texts)).alias("cell")
    both = book.select(cells, F.lit(True).alias("known")).unionByName(new.select(cells, F.lit(False).alias("known")))
    counts = both.groupBy("cell.predictor", "cell.value", "cell.text").agg(F.count_if("known").alias("book"), F.count_if(~F.col("known")).alias("new")).persist()

    present = F.col("value").isNotNull() | F.col("text").isNotNull()
    sides = ("book", "new")
    totals = counts.groupBy("predictor").agg(*[F.sum(s).alias(f"rows_{s}") for s in sides], *[F.coalesce(F.sum(F.when(present, F.col(s))), F.lit(0)).alias(f"n_{s}") for s in sides])
    gap = F.abs(F.try_divide("so_far_book", "n_book") - F.try_divide("so_far_new", "n_new"))
    ordered = running_totals(counts.where("value is not null"), ["value"], {f"so_far_{s}": F.col(s) for s in sides}, group_by=["predictor"])
    apart = ordered.join(totals, "predictor").groupBy("predictor").agg(F.max(gap).alias("distance"))
    share_gap = F.abs(F.try_divide("book", "n_book") - F.try_divide("new", "n_new"))
    purposes = counts.where("text is not null").join(totals, "predictor").groupBy("predictor").agg((F.sum(share_gap) / 2).alias("distance"))

    # one row per predictor: computed now, so that the cached counts can be released
    distance = {r["predictor"]: r["distance"] and min(r["distance"], 1.0) for r in apart.unionByName(purposes).collect()}
    found = {r["predictor"]: r for r in totals.collect()}
    counts.unpersist()
    rows = []
    for c in [*NUMERIC_PREDICTORS, "purpose"]:
        n = [found[c][f"n_{s}"] if c in found else 0 for s in sides]
        size = [found[c][f"rows_{s}"] if c in found else 0 for s in sides]
        rows.append((c, *n, *[1 - k / s if s else None for k, s in zip(n, size)], distance.get(c)))
    return book.sparkSession.createDataFrame(rows, "predictor string, n_book bigint, n_new bigint, missing_book double, missing_new double, distance double")
