"""Loans per purpose after every day of a stream of raw loan rows.

Each micro-batch takes what has arrived, however many days that is. A loan counts
under the purpose of its first row (lowest ``row_seq``) so far, so a day can move
it to another purpose. Such moves are stored as changes of counts, per day and
purpose; the snapshot of a day is the sum of all changes up to it. Rows that arrive
for a day that is already published count from the day after the last one on, so
a published snapshot never changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.sources.store import TableStore


def _changes(rows: DataFrame) -> DataFrame:
    """batch_day, purpose and change of the count, from (loan_id, batch_day, first); known loans have a row with no day."""
    so_far = F.min("first").over(Window.partitionBy("loan_id").orderBy(F.asc_nulls_first("batch_day")))
    steps = rows.withColumn("now", so_far)
    steps = steps.withColumn("before", F.lag("now").over(Window.partitionBy("loan_id").orderBy(F.asc_nulls_first("batch_day"))))
    moved = steps.where(F.col("batch_day").isNotNull() & ~F.col("now").eqNullSafe(F.col("before")))
    gone = moved.where("before is not null").select("batch_day", "before.purpose", F.lit(-1).alias("change"))
    return moved.select("batch_day", "now.purpose", F.lit(1).alias("change")).unionByName(gone).groupBy("batch_day", "purpose").agg(F.sum("change").alias("change"))


def run_purpose_snapshots(spark: SparkSession, source: str, schema, output: str, checkpoint: str) -> None:
    """Take in all rows that have arrived under ``source`` since the last call, and publish their days."""
    store = TableStore(spark, output)

    def publish(batch: DataFrame, batch_id: int) -> None:
        unit = f"{batch_id:012d}"
        if store.committed_attempt(f"{output}/unit={unit}"):
            return  # published before a restart
        days = store.listing(output)
        last = days.agg(F.max("batch_day")).first()[0] if days is not None else None
        # days are those of UTC, whatever the session's time zone
        day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
        if last is not None:
            day = F.greatest(day, F.date_add(F.lit(last), 1))
        rows = batch.select(F.col("id").alias("loan_id"), day.alias("batch_day"), F.struct("row_seq", "purpose").alias("first")).persist()
        daily = rows.where("loan_id is not null").groupBy("loan_id", "batch_day").agg(F.min("first").alias("first"))
        if days is not None:
            known = store.read_units(output, sorted(store.committed_units(output))).where("loan_id is not null")
            known = known.join(daily.select("loan_id").distinct(), "loan_id", "left_semi").groupBy("loan_id").agg(F.min("first").alias("first"))
            daily = daily.unionByName(known.withColumn("batch_day", F.lit(None).cast("date")))
        firsts = daily.groupBy("loan_id").agg(F.min("first").alias("first"))
        store.write_unit(output, unit, firsts.unionByName(_changes(daily), allowMissingColumns=True), rows.select("batch_day").distinct())
        rows.unpersist()

    raw = spark.readStream.schema(schema).parquet(source).select("id", "row_seq", "purpose", "loaded_at")
    raw.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish).trigger(availableNow=True).start().awaitTermination()


def purpose_snapshots(spark: SparkSession, output: str) -> DataFrame:
    """batch_day, purpose and n_loans: the published snapshots, without purposes that have no loan."""
    store = TableStore(spark, output)
    # one row per day of the stream
    days = sorted(r["batch_day"] for r in store.listing(output).distinct().collect())
    changes = store.read_units(output, sorted(store.committed_units(output))).where("batch_day is not null")
    by_day = Window.partitionBy("purpose").orderBy("batch_day")
    sums = changes.select("purpose", F.col("batch_day").alias("since"), F.sum("change").over(by_day).alias("n_loans"), F.lead("batch_day").over(by_day).alias("until"))
    held = F.filter(F.array(*[F.lit(d) for d in days]), lambda d: (d >= F.col("since")) & (F.col("until").isNull() | (d < F.col("until"))))
    return sums.where("n_loans > 0").select(F.explode(held).alias("batch_day"), "purpose", "n_loans")
