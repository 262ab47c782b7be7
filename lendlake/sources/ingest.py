"""Loading CSV extracts into the raw loan table, restartably.

Files that the table doesn't hold yet are taken in delivery order
(``arrived_at``, then ``file_name``) and grouped into units of consecutive
files. Each unit is parsed and written by one Spark job into its own attempt
folder of the table version, next to the list of its files; a unit counts once
an attempt has committed. A file counts as loaded when a committed unit lists it,
even if it has no records, so running a load again - after a stop, or when more
files have arrived, late ones included - adds exactly the files that are missing.

Every record gets a source-order number when it is loaded:
``row_seq = base + file_position x 2^32 + rec_no``, where ``file_position``
goes on from the files loaded before. A number never changes afterwards.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.ranking import dense_positions
from lendlake.sources.csv_extracts import EXTRACT_COLUMNS, parse_extracts
from lendlake.sources.store import TableStore

RAW_TABLE = "raw_loan_data"
RECORDS_PER_FILE = 1 << 32
DEFAULT_FILES_PER_UNIT = 256


def _positions(files: DataFrame) -> DataFrame:
    meta = files.select("file_name", "arrived_at")
    return dense_positions(meta, ["arrived_at", "file_name"], name="file_position")


def load_extracts(
    spark: SparkSession,
    files: DataFrame,
    store: TableStore,
    table: str = RAW_TABLE,
    resume: bool = False,
    row_seq_base: int = 0,
    files_per_unit: int = DEFAULT_FILES_PER_UNIT,
    max_units: int | None = None,
    version: str | None = None,
) -> str:
    """Load every extract into ``table``; returns the table version written.

    ``resume=False`` starts a new version (the first batch replaces the
    table, later batches append to it); ``resume=True`` continues the newest
    version, skipping the files it already holds. ``max_units`` stops after
    that many newly written units (a planned stop). ``version`` names the
    version to continue explicitly.
    """
    if version is None:
        versions = store.versions(table)
        version = versions[-1] if resume and versions else store.new_version(table)
    done = store.committed_units(version)
    first_unit, first_position = max((int(u) + 1 for u in done), default=0), 0
    if done:
        loaded = store.listing(version)
        files = files.join(loaded.select("file_name"), "file_name", "left_anti")
        first_position = loaded.agg(F.max("file_position")).first()[0] or 0
    positioned = _positions(files).withColumn(
        "unit", F.floor((F.col("file_position") - 1) / F.lit(files_per_unit)).cast("bigint")
    ).withColumn("file_position", F.col("file_position") + F.lit(first_position)).persist()
    n_files = positioned.count()
    n_units = math.ceil(n_files / files_per_unit)
    for u in range(n_units if max_units is None else min(n_units, max_units)):
        key = f"{first_unit + u:08d}"
        members = positioned.where(F.col("unit") == u).select("file_name", "file_position")
        # at most files_per_unit names: the scan reads only this unit's files
        names = [r["file_name"] for r in members.select("file_name").collect()]
        batch = (
            files.where(F.col("file_name").isin(names))
            .select("file_name", "arrived_at", "content")
            .join(F.broadcast(members), "file_name")
            # files that are stored together are parsed by different tasks
            .repartition(min(len(names), spark.sparkContext.defaultParallelism))
        )
        records = parse_extracts(batch)
        seq = F.lit(int(row_seq_base)) + F.col("file_position").cast("long") * F.lit(RECORDS_PER_FILE) + F.col("rec_no")
        checked = F.assert_true(F.col("rec_no") < F.lit(RECORDS_PER_FILE), "extract has too many records")
        out = records.select(
            F.when(checked.isNull(), seq).alias("row_seq"),
            F.col("file_name").alias("src_file"),
            "arrived_at",
            "file_name",
            "rec_no",
            *EXTRACT_COLUMNS,
        )
        store.write_unit(version, key, out, members)
    positioned.unpersist()
    return version


def loaded_records(store: TableStore, table: str = RAW_TABLE, version: str | None = None) -> DataFrame:
    """The committed records of the newest (or the given) version, in the extract's own columns."""
    return store.read(table, version).select("file_name", "rec_no", *EXTRACT_COLUMNS)
