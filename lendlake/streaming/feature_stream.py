"""Keeping loan features and their counts current while raw rows arrive as a stream.

Each micro-batch is reduced to the first row (lowest ``row_seq``) of every loan id
in it. ``foreachBatch`` then writes, as units named after the batch:

- the rows that come before all stored rows of their loan (an upsert: readers keep,
  per id, the row with the smallest ``row_seq``), each with the purpose and status
  that it replaces, and
- count changes made from these rows: +1 under the new purpose and default label,
  -1 under the ones they replace.

Counts per purpose or per label are then the sums of the changes, maintained batch
by batch. The stored rows are all that the stream remembers of earlier batches. Each
batch reads four of their columns, so a backlog is best taken in one batch. A unit
that is already committed is skipped when Spark replays its batch after a restart, so
a restart never counts a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions import default_label
from lendlake.operators.dedupe import drop_null_keys, first_row_per_key
from lendlake.plans.features import RAW_FEATURE_INPUTS, derive_features, project_raw_loans
from lendlake.sources.store import TableStore


def _count_changes(rows: DataFrame) -> DataFrame:
    """purpose, is_default and change of the count, from newly stored first rows."""
    new = rows.select("purpose", default_label("loan_status").alias("is_default"), F.lit(1).alias("change"))
    gone = rows.where("replaced is not null").select("replaced.purpose", default_label("replaced.loan_status").alias("is_default"), F.lit(-1).alias("change"))
    return new.unionByName(gone).groupBy("purpose", "is_default").agg(F.sum("change").alias("change"))


def start_first_row_stream(spark: SparkSession, source: str, schema, output: str, checkpoint: str,
                           files_per_trigger: int | None = 1):
    """Start the per-id first-row query; returns the running ``StreamingQuery``.

    With ``files_per_trigger=None`` a batch takes all files that have arrived.
    """
    store, counts = TableStore(spark, output), f"{output}/counts"
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        unit = f"{batch_id:012d}"
        stored = store.committed_units(output)
        if unit not in stored:
            first = first_row_per_key(batch, "loan_id", "row_seq")
            if stored:
                known = store.read_units(output, sorted(stored)).select("loan_id", "row_seq", "purpose", "loan_status")
                known = known.groupBy("loan_id").agg(F.min(F.struct("row_seq", "purpose", "loan_status")).alias("replaced"))
                first = first.join(known, "loan_id", "left").where("replaced is null or row_seq < replaced.row_seq")
            else:
                first = first.withColumn("replaced", F.lit(None).cast("struct<row_seq: bigint, purpose: string, loan_status: string>"))
            store.write_unit(output, unit, first)
        if not store.committed_attempt(f"{counts}/unit={unit}"):
            store.write_unit(counts, unit, _count_changes(store.read_units(output, [unit])))

    # columns are chosen before upsert, which gets its batch with all columns of the stream read
    rows = drop_null_keys(project_raw_loans(reader.parquet(source)), "loan_id")
    return (
        rows.writeStream
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )


def current_first_rows(spark: SparkSession, output: str) -> DataFrame:
    """Per id, the upserted row with the smallest ``row_seq``."""
    store = TableStore(spark, output)
    units = sorted(store.committed_units(output))
    rows = store.read_units(output, units).select("loan_id", "row_seq", *RAW_FEATURE_INPUTS)
    # a unit has one row per loan
    return rows if len(units) == 1 else first_row_per_key(rows, "loan_id", "row_seq")


def current_features(spark: SparkSession, output: str) -> DataFrame:
    return derive_features(current_first_rows(spark, output))


def maintained_counts(spark: SparkSession, output: str, key: str) -> DataFrame:
    """Loans per ``key`` (purpose or is_default) from the maintained count changes."""
    return (
        TableStore(spark, output).read("counts", f"{output}/counts")
        .groupBy(key)
        .agg(F.sum("change").cast("bigint").alias("n_loans"))
        .where(F.col("n_loans") != 0)
    )
