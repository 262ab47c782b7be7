"""CSV extract parsing, restartable loads and the streaming jobs."""

from __future__ import annotations

import csv
import io
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lendlake import jobs
from lendlake.plans.features import RAW_FEATURE_INPUTS
from lendlake.sources import ingest as ing
from lendlake.sources.csv_extracts import EXTRACT_COLUMNS, NA_TOKENS, parse_extracts, read_csv_files
from lendlake.sources.store import TableStore
from lendlake.streaming import feature_stream, ingest_stream


def _python_parse(path):
    out = []
    for r in pq.read_table(path).to_pylist():
        rows = list(csv.reader(io.StringIO(r["content"], newline="")))
        header, n = rows[0], 0
        for rec in rows[1:]:
            if not rec:
                continue
            n += 1
            d = dict(zip(header, rec))
            out.append(tuple([r["file_name"], n] + [None if d.get(c) in NA_TOKENS else d.get(c)
                                                    for c in EXTRACT_COLUMNS]))
    return sorted(out)


def test_parser_matches_python_csv(spark, odd_dir):
    path = os.path.join(odd_dir, "loan_csv_files.parquet")
    got = parse_extracts(spark.read.parquet(path).select("file_name", "content")).collect()
    assert sorted(tuple(r) for r in got) == _python_parse(path)


def test_parser_edge_cases(spark):
    # made-up extract text for the test: quoting, CRLF, blank lines, NA tokens, a short record
    header = "purpose,id,desc,term\r\n"
    body = (
        'car,1,"a, b",36\r\n'
        '\r\n'
        'house,2,"say ""hi""",NA\r\n'
        'wedding,3,"two\nlines", 60 months\r\n'
        'other,4\r\n'
        ',5,#N/A,null\r\n'
    )
    files = spark.createDataFrame([("f.csv", header + body)], "file_name string, content string")
    rows = {r.id: r for r in parse_extracts(files, ["id", "purpose", "desc", "term"]).collect()}
    assert rows["1"].desc == "a, b" and rows["1"].rec_no == 1
    assert rows["2"].desc == 'say "hi"' and rows["2"].term is None and rows["2"].rec_no == 2
    assert rows["3"].desc == "two\nlines" and rows["3"].term == " 60 months"
    assert rows["4"].desc is None and rows["4"].term is None
    assert rows["5"].purpose is None and rows["5"].desc is None and rows["5"].term is None


def test_load_resumes_after_a_stop(spark, small_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="lendlake-store-"))
    files = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "loan_csv_files.parquet"))
    full = TableStore(spark, tempfile.mkdtemp(prefix="lendlake-store-"))
    ing.load_extracts(spark, files, full, files_per_unit=1)
    expected = sorted(tuple(r) for r in full.read(ing.RAW_TABLE).collect())
    ing.load_extracts(spark, files, store, files_per_unit=1, max_units=1)
    assert store.read(ing.RAW_TABLE).select("file_name").distinct().count() == 1
    ing.load_extracts(spark, files, store, resume=True, files_per_unit=1)
    ing.load_extracts(spark, files, store, resume=True, files_per_unit=1)
    got = sorted(tuple(r) for r in store.read(ing.RAW_TABLE).collect())
    assert got == expected


def test_uncommitted_attempts_are_ignored(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="lendlake-store-"))
    version = store.new_version("t")
    spark.range(3).write.parquet(f"{version}/unit=00000000/attempt=1")
    spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{version}/unit=00000001/attempt=1")
    assert store.committed_units(version) == {"00000000"}
    assert store.read("t").count() == 3


def test_incremental_merge_is_idempotent(spark, small_dir):
    first = sorted(tuple(r) for r in jobs.incremental_feature_merge(spark, small_dir).collect())
    second = sorted(tuple(r) for r in jobs.incremental_feature_merge(spark, small_dir).collect())
    assert first == second
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids))
    base = {r.loan_id: tuple(r) for r in jobs.loan_features(spark, small_dir).collect()}
    merged = {r[0]: r for r in first}
    assert all(merged[k] == v for k, v in base.items())


def test_stream_ingest_equals_batch_and_survives_restart(spark, small_dir):
    run = tempfile.mkdtemp(prefix="lendlake-stream-")
    schema = spark.read.parquet(os.path.join(small_dir, "loan_csv_files.parquet")).schema
    source = os.path.join(small_dir, "loan_csv_files.parquet*")
    for _ in range(2):
        ingest_stream.start_extract_stream(spark, source, schema, f"{run}/out", f"{run}/ck").awaitTermination()
    got = sorted(tuple(r) for r in ingest_stream.streamed_records(spark, f"{run}/out").collect())
    expected = sorted(tuple(r) for r in jobs.ingest_loan_csv(spark, small_dir).collect())
    assert got == expected


def test_stream_feature_refresh_takes_late_earlier_rows(spark, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "loan_records.parquet"))
    land = tempfile.mkdtemp(prefix="lendlake-land-")
    # the earliest half of the rows arrives last
    cut = raw.approxQuantile("row_seq", [0.5], 0.0)[0]
    raw.where(f"row_seq > {cut}").coalesce(1).write.parquet(f"{land}/a")
    raw.where(f"row_seq <= {cut}").coalesce(1).write.parquet(f"{land}/b")
    run = tempfile.mkdtemp(prefix="lendlake-stream-")
    q = feature_stream.start_first_row_stream(spark, f"{land}/*/*.parquet", raw.schema, f"{run}/rows", f"{run}/ck")
    q.awaitTermination()
    got = sorted(tuple(r) for r in feature_stream.current_features(spark, f"{run}/rows").collect())
    expected = sorted(tuple(r) for r in jobs.loan_features(spark, small_dir).collect())
    assert got == expected
    counts = {r.purpose: r.n_loans for r in jobs.stream_purpose_counts(spark, small_dir).collect()}
    batch = {r.purpose: r.n_loans for r in jobs.purpose_distribution(spark, small_dir).collect()}
    assert counts == batch


def test_stream_counts_are_maintained_across_batches(spark, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "loan_records.parquet"))
    land = tempfile.mkdtemp(prefix="lendlake-land-")
    # three arrivals; the earliest rows come last, so some ids change purpose or label mid-stream
    q1, q2 = raw.approxQuantile("row_seq", [0.33, 0.66], 0.0)
    raw.where(f"row_seq > {q2}").coalesce(1).write.parquet(f"{land}/a")
    raw.where(f"row_seq > {q1} and row_seq <= {q2}").coalesce(1).write.parquet(f"{land}/b")
    raw.where(f"row_seq <= {q1}").coalesce(1).write.parquet(f"{land}/c")
    run = tempfile.mkdtemp(prefix="lendlake-stream-")
    for _ in range(2):
        feature_stream.start_first_row_stream(
            spark, f"{land}/*/*.parquet", raw.schema, f"{run}/rows", f"{run}/ck").awaitTermination()
    purposes = {r.purpose: r.n_loans for r in feature_stream.maintained_counts(spark, f"{run}/rows", "purpose")
                .collect()}
    batch = {r.purpose: r.n_loans for r in jobs.purpose_distribution(spark, small_dir).collect()}
    assert purposes == batch
    labels = {r.is_default: r.n_loans for r in feature_stream.maintained_counts(spark, f"{run}/rows", "is_default")
              .collect()}
    assert labels == {r.is_default: r.n_loans for r in jobs.default_distribution(spark, small_dir).collect()}


@pytest.mark.parametrize("streamed, batch", [("stream_default_distribution", "default_distribution"), ("stream_feature_refresh", "loan_features"), ("stream_purpose_counts", "purpose_distribution")])
def test_a_backlog_is_one_batch(spark, small_dir, tmp_path, streamed, batch):
    """However many files wait, stored rows are read once; files that come later, with earlier rows, are another batch."""
    raw, folder = spark.read.parquet(os.path.join(small_dir, "loan_records.parquet")), str(tmp_path)
    cut = raw.approxQuantile("row_seq", [0.5], 0.0)[0]
    units = f"{jobs._stream_dir(spark, folder, 'first_rows')}/rows"
    for n, part in enumerate((raw.where(f"row_seq > {cut}"), raw.where(f"row_seq <= {cut}")), 1):
        part.repartition(5).write.mode("append").parquet(f"{folder}/loan_records.parquet")
        got = sorted(map(str, getattr(jobs, streamed)(spark, folder).collect()))
        assert got == sorted(map(str, getattr(jobs, batch)(spark, folder).collect()))
        assert len(TableStore(spark, folder).committed_units(units)) == n


def test_first_row_stream_reads_only_the_columns_it_stores(spark, tmp_path):
    # loans made up for this test; desc can't be read as the number that the schema says
    columns = ["id", *RAW_FEATURE_INPUTS, "desc"]
    rows = spark.range(3).select(F.col("id").alias("row_seq"), *[F.lit("x").alias(c) for c in columns])
    rows.write.parquet(f"{tmp_path}/land")
    schema = "row_seq bigint, " + ", ".join(f"{c} string" for c in columns[:-1]) + ", desc bigint"
    feature_stream.start_first_row_stream(spark, f"{tmp_path}/land", schema, f"{tmp_path}/rows", f"{tmp_path}/checkpoint").awaitTermination()
    assert list(map(tuple, feature_stream.maintained_counts(spark, f"{tmp_path}/rows", "purpose").collect())) == [("x", 1)]


def test_counts_go_on_after_a_stop_between_rows_and_counts(spark, tmp_path):
    # loans made up for this test; the second batch moves loan 1 to another purpose
    first, second = f"{tmp_path}/rows/unit=000000000000", f"{tmp_path}/rows/unit=000000000001"
    schema = "row_seq bigint, id string, " + ", ".join(f"{c} string" for c in RAW_FEATURE_INPUTS)
    row = lambda seq, id, purpose: (seq, id, *[purpose if c == "purpose" else None for c in RAW_FEATURE_INPUTS])
    store = TableStore(spark, str(tmp_path))
    for n, rows in enumerate(([row(5, "1", "car"), row(6, "2", "car")], [row(1, "1", "house")])):
        data = spark.createDataFrame(rows, schema)
        data.coalesce(1).write.parquet(f"{tmp_path}/land/{n}")
        if n:
            # the rows of the second batch are already stored, their counts are not
            moved = data.withColumnRenamed("id", "loan_id").selectExpr("*", "struct(5L as row_seq, 'car' as purpose, cast(null as string) as loan_status) as replaced")
            store.write_unit(f"{tmp_path}/rows", "000000000001", moved)
        feature_stream.start_first_row_stream(spark, f"{tmp_path}/land/*/*.parquet", data.schema, f"{tmp_path}/rows", f"{tmp_path}/checkpoint").awaitTermination()
    assert len(os.listdir(first)) == len(os.listdir(second)) == 1
    assert sorted(map(tuple, feature_stream.maintained_counts(spark, f"{tmp_path}/rows", "purpose").collect())) == [("car", 1), ("house", 1)]


def test_parquet_and_catalog_round_trip(spark, small_dir):
    from lendlake.sources.connectors import read_source, replace_target

    scores = read_source(spark, os.path.join(small_dir, "loan_scores.parquet"))
    out = os.path.join(tempfile.mkdtemp(prefix="lendlake-rt-"), "scores")
    replace_target(scores, out)
    assert sorted(map(tuple, read_source(spark, out).collect())) == sorted(map(tuple, scores.collect()))
    replace_target(scores.limit(7), "lendlake_roundtrip_scores")
    assert read_source(spark, "lendlake_roundtrip_scores").count() == 7


def test_files_that_arrive_later_are_loaded(spark, tmp_path):
    """Later files, one of them with an earlier arrival time, join a table loaded before; none is stored twice."""
    # file contents made up for this test: 75 columns, a bare quote, a quoted line break
    header = ",".join([*(f"x{i}" for i in range(70)), "purpose", "id", "title", "desc", "term"])
    row = lambda i: "," * 70 + f'car,{i},5" pipe,"a ""b"",\nc",x'
    rows = [(f"f{i}", f"2020-01-0{day}", f"{header}\r\n{row(i)}\r\n\r\n{row(i + 10)}") for i, day in ((1, 3), (2, 5), (3, 1))]
    files = spark.createDataFrame(rows, "file_name string, arrived_at string, content string")
    store = TableStore(spark, str(tmp_path))
    for known in (["f1"], ["f1", "f2"], ["f1", "f2", "f3"], ["f1", "f2", "f3"]):
        ing.load_extracts(spark, files.where(files.file_name.isin(known)), store, resume=True)
    loaded = store.read(ing.RAW_TABLE).select("file_name", "rec_no", "purpose", "id", "title", "desc", "term").collect()
    assert sorted(map(tuple, loaded)) == [(f"f{i}", n, "car", str(i + 10 * (n - 1)), '5" pipe', 'a "b",\nc', "x") for i in (1, 2, 3) for n in (1, 2)]
    assert store.read(ing.RAW_TABLE).select("row_seq").distinct().count() == 6


def test_csv_files_by_path(spark, tmp_path):
    # made-up loans for the test: 75 columns, a stray quote, a quoted line break, doubled quotes, NA tokens
    names = [f"extra_{i}" for i in range(71)] + ["desc", "id", "term", "purpose"]
    filler = ",".join(["x"] * 71)
    rows = ['5" pipe,1, 36 months,car', '"two\nlines, ""so""",2,NA,house', ",3,n/a,other"]
    (tmp_path / "loans.csv").write_text("\n".join([",".join(names), *[f"{filler},{r}" for r in rows]]) + "\n")
    got = read_csv_files(spark, str(tmp_path / "loans.csv"), ["id", "purpose", "desc", "term", "grade"])
    assert sorted(map(tuple, got.collect())) == [
        ("loans.csv", "1", "car", '5" pipe', " 36 months", None),
        ("loans.csv", "2", "house", 'two\nlines, "so"', None, None),
        ("loans.csv", "3", "other", None, None, None),
    ]
