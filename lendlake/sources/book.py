"""The loan book: raw rows and CSV extracts in one table, and each loan's first row in it.

Raw rows come first, by ``row_seq``, then extract records as they were delivered:
by arrival, file name and place in the file. Every run appends what is new as one
unit, with the list of files in it. The first rows are then brought up to date
from the units that they lack. So a stop between two steps loses nothing, and the
result is that of a rebuild from all rows, whatever arrives late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.dedupe import first_row_per_key
from lendlake.plans.features import RAW_FEATURE_INPUTS, RAW_LOAN_FIELDS
from lendlake.sources.csv_extracts import parse_extracts
from lendlake.sources.store import TableStore

BOOK_TABLE = "loan_book"
#: What the order of a loan's rows is judged by; raw rows have source 0, extract records 1.
_PLACE = ["source", "row_seq", "arrived_at", "file_name", "rec_no"]


def append_arrivals(raw: DataFrame, files: DataFrame, store: TableStore) -> str:
    """Append the raw rows and extract files that the book lacks; returns the book's version."""
    version = store.latest_version(BOOK_TABLE) or store.new_version(BOOK_TABLE)
    units = store.committed_units(version)
    if units:
        raw = raw.join(store.read(BOOK_TABLE, version).where("source = 0").select("row_seq"), "row_seq", "left_anti")
        files = files.join(store.listing(version), "file_name", "left_anti")
    if raw.take(1) or files.take(1):
        records = parse_extracts(files.select("file_name", "arrived_at", "content"))
        rows = raw.select(F.lit(0).alias("source"), "row_seq", *RAW_LOAN_FIELDS).unionByName(records.withColumn("source", F.lit(1)), allowMissingColumns=True)
        store.write_unit(version, f"{len(units):08d}", rows, files.select("file_name"))
    return version


def first_rows(store: TableStore, version: str) -> DataFrame:
    """loan_id, place and raw feature fields of each loan's first row in the book."""
    folder = f"{version}/first"
    units, done = store.committed_units(version), store.committed_units(folder)
    last = max(done, default="")
    missing = sorted(u for u in units if u > last)
    if missing:
        place = F.struct(*[F.col(c) for c in _PLACE]).alias("place")
        new = store.read_units(version, missing).where("id is not null").select(F.col("id").alias("loan_id"), place, *RAW_FEATURE_INPUTS)
        rows = new.unionByName(store.read_units(folder, [last])) if last else new
        store.write_unit(folder, missing[-1], first_row_per_key(rows, "loan_id", "place"))
    return store.read_units(folder, [max(units)])
