"""Every published version of each loan, with the period it held.

Senders deliver a loan again whenever something about it changes. What counts is
when a file was written, not when it arrived, so a late file can split periods that
are already stored. The records themselves are therefore kept, one unit per run,
with the list of files in it. The history is brought up to date from the units
that it lacks: only loans with new records are worked out again. It always
equals a rebuild from all files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.plans.features import RAW_FEATURE_INPUTS
from lendlake.sources.csv_extracts import parse_extracts
from lendlake.sources.store import TableStore

RECORDS_TABLE = "loan_versions"


def append_files(files: DataFrame, store: TableStore) -> str:
    """Append the records of files (file_name, written_at, content) that the store lacks; returns its version."""
    version = store.latest_version(RECORDS_TABLE) or store.new_version(RECORDS_TABLE)
    units = store.committed_units(version)
    if units:
        files = files.join(store.listing(version), "file_name", "left_anti")
    if not units or files.take(1):
        records = parse_extracts(files.select("file_name", "written_at", "content"), ["id", *RAW_FEATURE_INPUTS])
        store.write_unit(version, f"{len(units):08d}", records.where("id is not null").withColumnRenamed("id", "loan_id"), files.select("file_name"))
    return version


def versions_of(records: DataFrame) -> DataFrame:
    """Numbered versions with their periods, from all records of the loans concerned.

    Of a loan's records written at the same moment the first by file name and place
    counts; one that equals the record before it adds nothing.
    """
    fields = F.struct(*RAW_FEATURE_INPUTS)
    moments = records.groupBy("loan_id", "written_at").agg(F.min(F.struct("file_name", "rec_no", fields.alias("fields"))).alias("first"))
    loan = Window.partitionBy("loan_id").orderBy("written_at")
    told = moments.select("loan_id", F.col("written_at").alias("valid_from"), F.col("first.fields").alias("fields"), F.lag("first.fields").over(loan).alias("before"))
    changed = told.where(~F.col("fields").eqNullSafe(F.col("before")))
    loan = Window.partitionBy("loan_id").orderBy("valid_from")
    return changed.select("loan_id", F.row_number().over(loan).alias("version_no"), "valid_from", F.lead("valid_from").over(loan).alias("valid_to"), "fields.*")


def loan_history(store: TableStore, version: str) -> DataFrame:
    """The history of all loans in the stored records, merged with what has come since it was last read."""
    folder = f"{version}/history"
    units, done = store.committed_units(version), store.committed_units(folder)
    last = max(done, default="")
    missing = sorted(u for u in units if u > last)
    if missing:
        records = store.read_units(version, sorted(units))
        if last:
            touched = store.read_units(version, missing).select("loan_id").distinct()
            rest = store.read_units(folder, [last]).join(touched, "loan_id", "left_anti")
            merged = rest.unionByName(versions_of(records.join(touched, "loan_id", "left_semi")))
        else:
            merged = versions_of(records)
        store.write_unit(folder, missing[-1], merged)
    return store.read_units(folder, [max(units)])
