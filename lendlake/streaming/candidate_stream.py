"""Funding candidates from two streams: loan records and default scores.

Both streams are read side by side and reduced, per loan id, to the loan's first row
(lowest ``row_seq``) and its score. Either may come first, any length of time before the
other: the aggregation state keeps what has arrived. Whenever a loan with both
sides changes, its candidate row is published in the unit of that batch, and the
newest unit of a loan counts. A batch that Spark replays after a restart is already
there and is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions import expected_interest, term_months, to_number
from lendlake.plans.candidates import CANDIDATE_COLUMNS, eligible_candidates
from lendlake.plans.features import CANDIDATE_INPUTS
from lendlake.sources.store import TableStore


def run_candidate_stream(spark: SparkSession, loans: str, loan_schema, scores: str, score_schema, output: str, checkpoint: str, files_per_trigger: int = 1000) -> None:
    """Take in the loan and score files that have arrived since the last call, and publish their candidates."""
    store = TableStore(spark, output)
    read = lambda path, schema: spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(path)
    rows = read(loans, loan_schema).select(F.col("id").alias("loan_id"), F.struct("row_seq", "loaded_at", *CANDIDATE_INPUTS).alias("loan"))
    scored = read(scores, score_schema).where("prob_default is not null").select("loan_id", F.struct("scored_at", "prob_default").alias("score"))
    both = rows.unionByName(scored, allowMissingColumns=True).where("loan_id is not null")
    known = both.groupBy("loan_id").agg(F.min("loan").alias("loan"), F.min("score").alias("score")).where("loan is not null and score is not null")
    amount = to_number("loan.loan_amnt")
    candidates = known.select(
        "loan_id",
        amount.alias("loan_amnt"),
        "loan.purpose",
        expected_interest(to_number("loan.installment"), term_months("loan.term"), amount).alias("expected_interest"),
        "score.prob_default",
        F.greatest("score.scored_at", "loan.loaded_at").alias("ready_at"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        unit = f"{batch_id:012d}"
        if not store.committed_attempt(f"{output}/unit={unit}"):
            store.write_unit(output, unit, batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")))

    query = candidates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    query.foreachBatch(publish).trigger(availableNow=True).start().awaitTermination()


def published_candidates(spark: SparkSession, output: str) -> DataFrame:
    """The candidates published so far, with the time at which both sides were there.

    A loan whose newest first row has no readable amount is no longer a candidate.
    """
    store = TableStore(spark, output)
    values = [*CANDIDATE_COLUMNS[1:], "ready_at"]
    rows = store.read_units(output, sorted(store.committed_units(output)))
    newest = rows.groupBy("loan_id").agg(F.max(F.struct("batch_id", *values)).alias("newest"))
    return eligible_candidates(newest.select("loan_id", *[f"newest.{c}" for c in values]))
