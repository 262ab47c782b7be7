"""Learned text operators by their accuracy on rows kept out of training, and the formatting of preference pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlake.llm import language_id, preference_format, quality_model, rule_forest, toxicity


@pytest.fixture(scope="module")
def folder(small_dir):
    return small_dir.replace("sf0.001", "sf0.01")


def area(labels, scores):
    """Area under the ROC curve by comparing all pairs."""
    good, bad = (np.array([s for y, s in zip(labels, scores) if y == k]) for k in (1, 0))
    return np.mean((good[:, None] > bad) + 0.5 * (good[:, None] == bad))


@pytest.mark.parametrize("job,label", [(quality_model.score_document_quality, "quality"), (toxicity.score_document_toxicity, "toxic")])
def test_scores_tell_held_out_labels_apart(spark, folder, job, label):
    scored = job(spark, folder)
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert scored.where("score is null or score < 0 or score > 1").count() == 0
    rows = scored.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").select(label, "score").collect()
    assert area(*zip(*rows)) > 0.9


def test_languages_of_held_out_documents(spark, folder):
    named = language_id.predict_document_languages(spark, folder).where("held_out")
    right = named.join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id").where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_rare_languages_are_learned_too(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id % 1000 = 0, 'rare', 'common') as lang", "concat('some text ', id) as text")
    assert language_id.fit_languages(docs.union(docs), rows=20).languages == ["common", "rare"]


def test_texts_without_letters_have_no_language(spark):
    rows = [(1, "ein Haus und der Hund", "de"), (2, "the house and the dog", "en"), (3, "12 !", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    named = {r.doc_id: r.lang_pred for r in language_id.with_language(docs, language_id.fit_languages(docs)).collect()}
    assert [named[k] for k in (3, 4, 5)] == ["und"] * 3 and named[1] != "und"
    assert {r.lang_pred for r in language_id.with_language(docs, language_id.fit_languages(docs.limit(0))).collect()} == {"und"}


def test_gradients_match_differences():
    model = language_id.ByteTagger(["a", "b"])
    model.weights = {k: w.astype(np.float64) for k, w in model.weights.items()}
    strips, labels = np.random.default_rng(1).integers(0, 9, (7, 5)).astype(np.uint8), np.array([0, 1, 1, 0, 1])

    def loss():
        p = model.probabilities(strips).astype(float)
        return -(np.log(p[:, np.arange(5), labels]) * (strips > 0)).sum() / (strips > 0).sum()

    gradients = model._gradients(strips, labels)
    for name, at in (("hzf", (1, 2)), ("hrb", (0, 3)), ("hcf", (2, 2)), ("xcb", (4, 1)), ("outf", (3, 1)), ("bias", (0,))):
        model.weights[name][at] += 1e-2
        above = loss()
        model.weights[name][at] -= 2e-2
        below = loss()
        model.weights[name][at] += 1e-2
        assert gradients[name][at] == pytest.approx((above - below) / 2e-2, rel=0.05, abs=1e-4)


def test_models_without_labels(spark, docs):
    none = spark.createDataFrame([], "doc_id long, label int")
    assert toxicity.with_toxicity(docs, toxicity.fit_toxicity(docs, none)).where("score > 0.01").count() == 0
    empty = docs.limit(0)
    assert toxicity.with_toxicity(empty, toxicity.fit_toxicity(empty, none)).count() == 0
    rows = quality_model.with_counts(docs).limit(0).withColumn("label", F.lit(1)).withColumn("calibrate", F.lit(False))
    assert quality_model.score_quality(quality_model.with_counts(docs), quality_model.fit_quality(rows)).where("score <> 0.5").count() == 0


def test_rules_turn_bad_documents_away_and_keep_good_ones(spark, folder):
    kept = rule_forest.apply_quality_rules(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("not base_failed")
    shares = {r.quality: r.share for r in kept.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert shares[1] >= 0.98 and shares[0] < 0.7


def test_preferences_share_their_first_turns(spark):
    # chat turns made up for this test
    kind = "id int, prompt string, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>"
    hi, good, bad = ("user", "hi"), ("assistant", "hello"), ("assistant", None)
    rows = [(1, "x", [hi, good], [hi, bad]), (2, "x", [hi], [hi]), (3, "x", [hi, good], [hi]), (4, "x", None, [hi]), (5, "x", [good], [(None, "?")])]
    out = {r.id: r for r in preference_format.format_preferences(spark.createDataFrame(rows, kind)).collect()}
    assert [out[k].shared_turns for k in range(1, 6)] == [1, 1, 1, 0, 0]
    assert out[1].prompt == "<|im_start|>user\nhi<|im_end|>\n" and out[5].prompt == ""
    assert [tuple(p) for p in out[1].chosen_parts] == [("<|im_start|>assistant\n", False), ("hello<|im_end|>\n", True)]
    assert [p.text for p in out[1].rejected_parts] == ["<|im_start|>assistant\n", "<|im_end|>\n"]
    assert out[2].chosen_parts == [] and out[3].rejected_parts == [] and out[4].chosen_parts == []
