"""Stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")

#: Column names that the operators behind the stages use themselves.
CLASHING = ["kept", "text_key", "packed", "strings", "n_bytes", "_row", "row", "number", "toxicity", "score", "_source", "both"]


@pytest.fixture(scope="module")
def folder(spark, docs, texts, tmp_path_factory):
    path = f"file://{tmp_path_factory.mktemp('corpus')}"
    spark.createDataFrame([(k, 1, int(k % 5 == 0)) for k in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, " ".join(texts[7][1].split(" ")[:12]))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_keep_columns_of_any_name(spark, docs, folder, name, stage):
    extra = docs.withColumns({c: F.concat(F.lit(c), F.coalesce(F.col("doc_id"), F.lit(-1))) for c in CLASHING}).withColumn("n_chars", F.length("text"))
    out = stage(spark, extra, folder)
    assert out.columns[: len(extra.columns)] == extra.columns and out.count() > 0
    for r in out.collect():
        key = -1 if r.doc_id is None else r.doc_id
        assert all(r[c] == f"{c}{key}" for c in CLASHING)
        assert r.n_chars == (None if r.text is None else len(r.text))
    assert stage(spark, extra.limit(0), folder).count() == 0


def test_rows_are_told_apart_however_the_input_is_split(spark, docs, folder, tmp_path):
    """The stage's input is split into other tasks each time that it is read, as on a cluster that gains or loses cores."""
    docs.repartition(7).write.parquet(f"file://{tmp_path}/docs")
    split, results = "spark.sql.files.minPartitionNum", []
    shared = corpus_pipeline.stored

    def resplitting(df, name):
        out = shared(df, name)
        spark.conf.set(split, "9" if spark.conf.get(split, "1") == "1" else "1")
        return out

    for change in (False, True):
        with pytest.MonkeyPatch.context() as patch:
            if change:
                patch.setattr(corpus_pipeline, "stored", resplitting)
            kept = corpus_pipeline.drop_near_copies(spark, spark.read.parquet(f"file://{tmp_path}/docs"), folder)
            results.append({r.text for r in kept.collect()})
        spark.conf.unset(split)
    groups = corpus_pipeline.shingle_groups(docs.select(F.monotonically_increasing_id().alias("k"), "text").persist(), "k")
    n_groups = groups.select("component_id").distinct().count()
    # one text of every group, and no other; texts without words are the same few strings
    assert len(results[0]) == len(results[1]) and results[0] - {None, "", " \n\t "} and kept.count() == n_groups
