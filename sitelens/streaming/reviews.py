"""Streaming review rollups: per-place sentiment and per-place daily volume.

Both read review files as they land, drop repeated review ids in streaming
state, aggregate in update mode and upsert changed keys into a keyed table
through ``foreachBatch``.  The checkpoint folder makes a restart resume from
the last committed batch: no review is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.parsing import utc_date
from sitelens.functions.text import lexicon_label
from sitelens.streaming.upsert import compact, latest_rows, read_current, upsert_batch

LABELS = ("Positive", "Negative", "Neutral")


def review_stream(spark: SparkSession, folder: str, pattern: str = "review_texts*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Review Parquet files under ``folder`` as a stream; the schema comes from the files present.

    What matches ``pattern`` may be a file or, as Spark writes larger tables, a folder of files.
    """
    path = f"{folder.rstrip('/')}/{pattern}"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def sentiment_updates(stream: DataFrame) -> DataFrame:
    """Per-place sentiment aggregates over distinct review ids, as a streaming aggregate."""
    s = lexicon_label(F.col("text"))
    labelled = stream.dropDuplicates(["review_id"]).select("place_key", s["sentiment"].alias("sentiment"),
                                                            s["score"].alias("score"),
                                                            s["confidence"].alias("confidence"))
    agg = labelled.groupBy("place_key").agg(
        F.avg("score").alias("avg_sentiment_score"), F.stddev_samp("score").alias("_std"),
        F.count(F.lit(1)).alias("sentiment_review_count"), F.avg("confidence").alias("avg_sentiment_confidence"),
        *[F.count_if(F.col("sentiment") == lab).alias(f"_{lab.lower()}") for lab in LABELS])
    n = F.col("sentiment_review_count")
    return agg.select(
        "place_key", "avg_sentiment_score",
        F.when(n == 1, F.lit(0.0)).otherwise(F.col("_std")).alias("sentiment_score_std"),
        "sentiment_review_count", "avg_sentiment_confidence",
        *[F.round(100.0 * F.col(f"_{lab.lower()}") / n, 2).alias(f"{lab.lower()}_pct") for lab in LABELS])


def daily_volume_updates(stream: DataFrame) -> DataFrame:
    """Distinct reviews and mean rating per place and UTC publication day, as a streaming aggregate.

    There is no watermark: a backlog may arrive in any order, and no late
    review is dropped.  State keeps every review id and day.
    """
    d = stream.dropDuplicates(["review_id"])
    agg = d.groupBy("place_key", F.window("published_at", "1 day").alias("_day")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("avg_rating"))
    return agg.select("place_key", utc_date(F.col("_day.start")).alias("day"), "reviews", "avg_rating")


def run_upserting(updates: DataFrame, table: str, checkpoint: str, key: Sequence[str], available_now: bool = True,
                  processing_time: str | None = None, compact_every: int = 100):
    """Start the stream, upserting each micro-batch's changed rows into ``table``, compacted every so many batches."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, batch_id, table)
        if (batch_id + 1) % compact_every == 0:
            compact(batch.sparkSession, table, lambda rows: latest_rows(rows, key))

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def sentiment_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                     pattern: str = "review_texts*.parquet", max_files_per_trigger: int | None = None,
                     compact_every: int = 100) -> DataFrame:
    """Process every review file present now and return the per-place rollup table."""
    q = run_upserting(sentiment_updates(review_stream(spark, source, pattern, max_files_per_trigger)),
                      table, checkpoint, ["place_key"], compact_every=compact_every)
    q.awaitTermination()
    return read_current(spark, table, ["place_key"])


def daily_volume_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                        pattern: str = "review_texts*.parquet", max_files_per_trigger: int | None = None,
                        compact_every: int = 100) -> DataFrame:
    """Process every review file present now and return the table of daily volumes per place."""
    q = run_upserting(daily_volume_updates(review_stream(spark, source, pattern, max_files_per_trigger)),
                      table, checkpoint, ["place_key", "day"], compact_every=compact_every)
    q.awaitTermination()
    return read_current(spark, table, ["place_key", "day"])
