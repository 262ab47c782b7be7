"""Prepares a text corpus for training, stage by stage.

``STAGES`` lists (name, function); each function takes the session, the
documents that the stage before kept and the folder with the other tables
(``labels``, ``benchmark``). ``run`` writes the result of each stage as
Parquet in the shared folder and hands it to the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.byte_bpe import read_ranks, token_columns
from lendlake.llm.decontaminate import remove_contamination
from lendlake.llm.repeated_passages import without_repeats
from lendlake.llm.shingle_join import shingle_groups
from lendlake.llm.storage import stored
from lendlake.llm.toxicity import REJECT, fit_toxicity, toxicity_labels, with_toxicity


def _packed(docs: DataFrame) -> DataFrame:
    """``text``, and all other columns in the struct ``row``, where they can't clash with columns that a stage adds.

    In ``row``, the field ``text`` tells whether there is no text.
    """
    return docs.select(F.struct(*[F.isnull("text").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")


def _unpacked(rows: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like`` from ``row`` and ``text``; ``n_chars``, if there is one, counts the characters of the new text."""
    text = F.when(~F.col("row.text"), F.col("text"))
    new = {"text": text}
    if "n_chars" in like.columns:
        new["n_chars"] = F.length(text).cast(like.schema["n_chars"].dataType)
    return rows.select(*[new.get(c, F.col("row")[c]).alias(c) for c in like.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject; those without text stay."""
    scored = with_toxicity(_packed(docs), fit_toxicity(docs, toxicity_labels(spark, sf_dir)), into="toxicity")
    return scored.where(F.col("toxicity") < REJECT).select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, repeated rows included; those without words all stay.

    Rows are numbered once, in a stored table. The groups and the rows that stay
    are both read from it, so a number means the same row in every task.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")), "numbered")
    copies = shingle_groups(rows.select("number", "row.text"), "number").where("component_id <> number").select("number")
    return rows.join(copies, "number", "left_anti").select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that occur in more than one place; NULL texts stay NULL."""
    cut = without_repeats(_packed(docs), whole_characters=True)
    return _unpacked(cut.select("row", F.col("kept").cast("string").alias("text")), docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that benchmark items share with them."""
    return _unpacked(remove_contamination(_packed(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet")), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their token ``ids``, ``n_tokens``, and whether the ids give the text back (``round_trip``).

    These three replace columns of the same name.
    """
    return token_columns(docs, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("benchmark_passages", cut_benchmark),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
