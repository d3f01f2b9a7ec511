"""Prepare a text corpus for training: filter, clean, deduplicate, mix and encode.

Each stage takes (spark, docs, folder) and works on all that the stage before it kept.  Null and empty texts pass the stages as
texts without words.  Rows that share a doc_id stay or go together, and rows without one are never taken for copies.  Further columns are kept up to
the last stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm import jobs, lines, merge_dropout, mixing, near_duplicates, quality
from sitelens.llm.tables import recorded, remove_tables, written

COPY = "mix_copy"  # tells the copies of a document apart
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_earlier: list[str] = []


def tidy(stage: Stage) -> Stage:
    """Have a stage delete the intermediate tables of the stages before it, whose results are written when it starts."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        _earlier[:] = remove_tables(spark, _earlier, docs)
        with recorded() as made:
            out = stage(spark, docs, sf_dir)
        _earlier.extend(made)
        return out

    return run_stage


@tidy
def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose probability of being good is below 0.3."""
    return quality.score_quality(docs, jobs.fit_quality(spark, sf_dir)).where("score >= 0.3").select(docs.columns)


@tidy
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop long lines that many documents repeat, except in one of them."""
    return lines.drop_repeated_lines(docs).select(docs.columns)


@tidy
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies keep the longest text, of equal ones the largest id.

    A line that many documents repeat now stands in one of them only, which makes that one longer than its copies.
    """
    ids = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(F.coalesce(F.length("text"), F.lit(0))).alias("size"))
    groups = near_duplicates.near_duplicates(docs).where("doc_id IS NOT NULL").select("doc_id", "component_id").distinct()
    best = groups.join(ids, "doc_id").groupBy("component_id").agg(F.max(F.struct("size", "doc_id"))["doc_id"].alias("best"))
    copies = groups.join(best, "component_id").where("doc_id <> best").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


@tidy
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample and repeat documents to bring their sources to target weights."""
    return mixing.mix_documents(docs.drop(COPY), number=COPY)


@tidy
def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text with merge dropout, each copy with its own skips."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = merge_dropout.encode_pieces(docs.select("doc_id", "source", "text", F.col(COPY).alias("copy")), model)
    return encoded.select("doc_id", "source", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "pipeline")
    return docs
