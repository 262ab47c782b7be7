"""The loan book against rebuilds, catalogue tables, and reports on past loans."""

from __future__ import annotations

import csv
import io
from collections import defaultdict
from datetime import datetime

import pytest
from conftest import assert_matches_sql, duck
from pyspark.sql import functions as F

from lendlake import jobs
from lendlake.plans import features as feat
from lendlake.plans.features_sql import PURPOSE_SNAPSHOTS_SQL
from lendlake.plans.risk_model_sql import PD_CALIBRATION_SQL
from lendlake.sources import book, ingest, tables
from lendlake.sources.csv_extracts import NA_TOKENS
from lendlake.sources.store import TableStore
from lendlake.streaming import snapshots

HEADER = "id,loan_amnt,purpose"


def files_of(spark, *rows):
    """Made-up extracts: (name, day of arrival, records)."""
    return spark.createDataFrame([(n, datetime(2020, 1, d), "\n".join([HEADER, *r])) for n, d, r in rows], "file_name string, arrived_at timestamp, content string")


def merged(store, raw, files):
    first = book.first_rows(store, book.append_arrivals(raw, files, store))
    return sorted(map(str, feat.derive_features(first).collect()))


def test_the_book_equals_a_rebuild(spark, small_dir, tmp_path):
    raw = tables.loan_records(spark, small_dir)
    early, late = ("b", 5, ["new,100,car", "both,1,car"]), ("a", 2, ["new,200,house", "12,5,car"])
    steps = [
        (raw.where("row_seq % 2 = 0"), files_of(spark, early)),
        (raw, files_of(spark, early)),  # raw rows that have come since
        (raw, files_of(spark, early, late)),  # a late file, delivered before the other one
        (raw, files_of(spark, early, late, ("c", 9, []))),  # a file without records
        (raw, files_of(spark, early, late, ("c", 9, []))),
    ]
    store = TableStore(spark, str(tmp_path / "kept"))
    for k, (rows, files) in enumerate(steps):
        rebuilt = merged(TableStore(spark, str(tmp_path / f"new{k}")), rows, files)
        assert merged(store, rows, files) == rebuilt and len(rebuilt) > 300
    assert any("loan_id='new'" in r and "loan_amnt=200.0" in r for r in rebuilt)
    # four steps had something new, the last one nothing
    assert len(store.committed_units(store.latest_version(book.BOOK_TABLE))) == 4


def test_files_without_records_are_loaded_once(spark, tmp_path):
    store, files = TableStore(spark, str(tmp_path)), files_of(spark, ("a", 1, ["1,2,car"]), ("b", 2, []))
    for _ in range(3):
        version = ingest.load_extracts(spark, files, store, resume=True, files_per_unit=1)
    assert len(store.committed_units(version)) == 2 and store.read(ingest.RAW_TABLE).count() == 1


def test_calibration_matches_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_matches_sql(jobs.pd_calibration(spark, folder), duck(folder), PD_CALIBRATION_SQL, digits=9)


def test_profits_of_finished_loans(spark):
    # made-up loans: headers differ, a late file repeats a loan, one has an unreadable payment
    head = "id,grade,loan_status,loan_amnt,installment,term,total_pymnt"
    rows = {
        ("x", 3): f"{head}\n1,A,Fully Paid,100,10, 12 months,130\n2,A,Charged Off,200,20, 12 months,50\n3,A,Current,1,1, 1 months,1",
        ("y", 1): "total_pymnt,term,installment,loan_amnt,loan_status,extra,grade,id\n7, 12 months,10,100,Fully Paid,,B,1\nbad, 12 months,1,1,Does not meet the credit policy. Status:Fully Paid,,,4",
    }
    files = spark.createDataFrame([(n, datetime(2020, 1, d), t) for (n, d), t in rows.items()], "file_name string, arrived_at timestamp, content string")
    got = {r.grade: tuple(r)[1:] for r in jobs.profits.profit_backtest(files).collect()}
    assert got == {"A": (1, 1, 1.0, 0.0, -150.0), "B": (1, 1, 0.0, 20.0, -93.0), None: (1, 0, None, None, None)}


def test_delivered_loans_of_the_test_tables(spark, small_dir):
    """Each loan's first record, against Python's own CSV reader where it reads files alike."""
    files = tables.read_table(spark, small_dir, "loan_csv_drops")
    seen: dict[str, str | None] = {}
    for r in sorted(files.collect(), key=lambda r: (r.arrived_at, r.file_name)):
        for record in csv.DictReader(io.StringIO(r.content, newline="")):
            if record["id"] not in (*NA_TOKENS, None):
                seen.setdefault(record["id"], record["grade"] if record["grade"] not in NA_TOKENS else None)
    got = {r.id: r.grade for r in jobs.profits.delivered_loans(files, ["grade"]).collect()}
    assert len(got) > 100 and got == seen


def test_catalogue_tables_are_replaced(spark, small_dir):
    first, second = (sorted(map(tuple, jobs.catalog_loan_tables(spark, small_dir).collect())) for _ in range(2))
    assert first == second
    sizes = defaultdict(set)
    for name, _, _, _, n, _ in first:
        sizes[name].add(n)
    n_loans = jobs.loan_features(spark, small_dir).count()
    assert sizes["loan_features"] == sizes["loan_predictions"] == {n_loans} and set(sizes) == {"raw_loan_data", "loan_features", "loan_predictions", "optimization_results"}
    assert ("raw_loan_data", 1, "row_seq", "bigint", tables.loan_records(spark, small_dir).count(), 0) in first
    assert spark.table("optimization_results").where(F.col("approved") == 1).count() > 0


def test_streams_go_on_where_they_stopped(spark, small_dir):
    expected = sorted(map(str, jobs.loan_features(spark, small_dir).collect()))
    for _ in range(2):
        assert sorted(map(str, jobs.stream_feature_refresh(spark, small_dir).collect())) == expected
    folder = jobs._stream_dir(spark, small_dir, "first_rows")
    assert len(TableStore(spark, folder).committed_units(f"{folder}/rows")) == 1


def test_daily_snapshots(spark, small_dir, odd_dir, tmp_path):
    for folder in (small_dir, odd_dir):
        assert_matches_sql(jobs.stream_purpose_counts_snapshots(spark, folder), duck(folder), PURPOSE_SNAPSHOTS_SQL)
    # the same rows in three arrivals, the last of which belongs to a day that is already published
    raw, source, out = tables.loan_records(spark, small_dir), f"{tmp_path}/land", f"{tmp_path}/days"
    cut = raw.approxQuantile("row_seq", [0.5], 0)[0]
    late = F.col("row_seq") == raw.agg(F.min("row_seq")).first()[0]
    seen: set = set()
    for k, part in enumerate((~late & (F.to_date("loaded_at") < "2017-07-01"), ~late & (F.to_date("loaded_at") >= "2017-07-01"), late | (F.col("row_seq") == cut))):
        raw.where(part).coalesce(1).write.parquet(f"{source}/{k}")
        snapshots.run_purpose_snapshots(spark, f"{source}/*/*.parquet", raw.schema, out, f"{tmp_path}/checkpoint")
        now = set(map(tuple, snapshots.purpose_snapshots(spark, out).collect()))
        assert seen <= now
        seen = now
    last = max(d for d, _, _ in seen)
    assert {p: n for d, p, n in seen if d == last} == {r.purpose: r.n_loans for r in jobs.purpose_distribution(spark, small_dir).collect()}


@pytest.mark.parametrize("text, year", [("Jan-2015", 2015), ("jan-2015", None), ("Jan-2015\n", None), ("Jan-15", None), (None, None)])
def test_issue_year(spark, text, year):
    assert spark.createDataFrame([(text,)], "t string").select(feat.issue_year("t")).first()[0] == year
