"""Jobs over the ``documents`` and ``embeddings`` tables: each takes (spark, folder) and returns one compact result.

The operators return texts, spans, files and neighbours; these jobs apply them to a whole table with
production parameters and keep what identifies each result: ids, counts and checksums.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm import (divergence, fill_in_middle, lines, main_text, merge_dropout, mixing, near_duplicates, pivot_search, quality,
                          repeated_passages, token_counts, token_files, vantage_trees)
from sitelens.session import run_folder


def _documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_line_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Documents without lines of 40 or more characters that five or more documents repeat."""
    kept = lines.drop_repeated_lines(_documents(spark, base).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def run_source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    return mixing.mix_report(_documents(spark, base))


def run_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates.near_duplicates(_documents(spark, base))


def fit_quality(spark: SparkSession, base: str) -> quality.QualityModel:
    """The quality model from the labels outside the held-out fifth of the documents."""
    labels = spark.read.parquet(f"{base}/labels.parquet").where(~_held_out()).select("doc_id", F.col("quality").alias("label"))
    return quality.train_quality(_documents(spark, base), labels)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def run_quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, and whether it passes at 0.3."""
    scored = quality.score_quality(_documents(spark, base).select("doc_id", "text", "n_chars"), fit_quality(spark, base))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def run_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Where each document's ids stand in the corpus's token files, how many there are, and their checksum."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(_documents(spark, base), path, _tokenizer("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def run_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 512."""
    return token_counts.count_tokens(_documents(spark, base), _tokenizer("byte_bpe_50k.json"))


def run_merge_dropout(spark: SparkSession, base: str) -> DataFrame:
    """Pieces of every document with a tenth of merges skipped: their number, checksum, and whether they decode to the text."""
    encoded = merge_dropout.encode_pieces(_documents(spark, base).select("doc_id", "text"), _tokenizer("piece_bpe_32k.model"), check=True)
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"), "lossless")


def run_exact_search(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all, in whole numbers."""
    found = pivot_search.search_exact(spark.read.parquet(f"{base}/embeddings.parquet"), every=50, k=5, quantum=256)
    return found.withColumn("score", F.col("score").cast("long"))


def run_tree_search(spark: SparkSession, base: str) -> DataFrame:
    """About the twenty best matches of every twentieth vector among all."""
    return vantage_trees.search_trees(spark.read.parquet(f"{base}/embeddings.parquet"), every=20, k=20)


def run_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages of 50 or more words that stand in more than one document."""
    return repeated_passages.repeated_passages(_documents(spark, base))


def run_main_text(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    found = main_text.extract_main_text(spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def run_fill_in_middle(spark: SparkSession, base: str) -> DataFrame:
    """How every document is cut to fill in its middle, with checksums of the rearranged text and of the text restored from it."""
    cut = fill_in_middle.fill_in_middle(_documents(spark, base).select("doc_id", "text"))
    restored = fill_in_middle.restored_text(F.col("output"), F.col("form"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored, 256).alias("restored_sha256"))


def run_source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """How far each source's words are from those of the other sources in its language, and which words stand out."""
    return divergence.source_divergence(_documents(spark, base))
