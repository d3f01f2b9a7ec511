"""A keyed table that accepts upserts batch by batch and reads back one row per key.

Each batch is written as its own Parquet partition (``_batch``) with dynamic
partition overwrite, so replaying a batch after a failure replaces exactly what
that batch wrote: the write is idempotent.  Readers take, per key, the row of
the highest batch.

``compact`` merges all rows into a snapshot beside the table and then records which batches
it contains.  Readers take the newest recorded snapshot and only the batches outside it, so
a batch replayed after its compaction changes nothing, and an unfinished snapshot is never read.  Batches
inside a snapshot, and earlier snapshots, are left for the storage's own clean-up.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch"
RECORD = "version LONG, folder STRING, batches ARRAY<STRUCT<first: LONG, last: LONG>>"


def upsert_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    """Write ``rows`` (at most one per key) as batch ``batch_id`` of the table at ``path``."""
    rows.withColumn(BATCH, F.lit(int(batch_id)).cast("bigint")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def _newest_snapshot(spark: SparkSession, path: str) -> tuple[int, str | None, list[tuple[int, int]]]:
    """Version, folder and contained batches (as ranges) of the newest snapshot; version 0 if there is none."""
    records = f"{path}-snapshots/records"
    if not _exists(spark, records):
        return 0, None, []
    r = spark.read.schema(RECORD).parquet(records).orderBy(F.col("version").desc(), "folder").first()
    return r["version"], r["folder"], [(b["first"], b["last"]) for b in r["batches"]]


def _ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same whole numbers in as few ranges as possible."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _outside(batches: DataFrame, ranges: Iterable[tuple[int, int]]) -> DataFrame:
    for first, last in ranges:
        batches = batches.where(~F.col(BATCH).between(first, last))
    return batches


def table_rows(spark: SparkSession, path: str) -> DataFrame:
    """All rows that count: those of the newest snapshot and of the batches outside it."""
    _, folder, ranges = _newest_snapshot(spark, path)
    batches = _outside(spark.read.parquet(path), ranges)
    return spark.read.parquet(folder).unionByName(batches, allowMissingColumns=True) if folder else batches


def latest_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key: the one written by the latest batch, with that batch's number."""
    cols = [c for c in rows.columns if c not in key]
    return rows.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("_row")).select(*key, "_row.*")


def read_current(spark: SparkSession, path: str, key: Sequence[str]) -> DataFrame:
    """One row per key: the one written by the latest batch."""
    return latest_rows(table_rows(spark, path), key).drop(BATCH)


def compact(spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write ``merge`` of the table's rows as its new snapshot.

    ``merge`` must give the same result whether it is applied to all batches at once or to an earlier result and the
    batches since.  One compaction of a table may run at a time.
    """
    version, folder, ranges = _newest_snapshot(spark, path)
    batches = _outside(spark.read.parquet(path), ranges)  # lists the files once: later batches stay outside
    new = [(r[0], r[0]) for r in batches.select(BATCH).distinct().collect()]
    if not new:
        return
    rows = spark.read.parquet(folder).unionByName(batches, allowMissingColumns=True) if folder else batches
    out = f"{path}-snapshots/{uuid.uuid4().hex}"
    merge(rows).write.parquet(out)
    spark.createDataFrame([(version + 1, out, _ranges(ranges + new))], RECORD).coalesce(1) \
        .write.mode("append").parquet(f"{path}-snapshots/records")
