"""Find long passages that documents repeat, through a suffix array sorted as deep as the shortest passage.

A passage of ``min_words`` stands in two documents exactly if suffixes of both agree in their first
``min_words`` words, so the array is sorted by those words (by their hash) and no further; suffixes that agree are then neighbours,
however many there are and whatever surrounds them.  Most suffixes can't have such a partner.  A sparse array
sorts them out first: of each ``min_words`` words only the word group that hashes lowest enters it, which is the
same group wherever the words stand, and only suffixes whose group stands in another document go on.  Both arrays are
sorted by range partitions, so even a passage in a third of all documents is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelens.llm import text_bytes as tb
from sitelens.llm.tables import written

GROUP = 12


def _slide(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``size`` neighbours, by doubling."""
    width = 1
    while width * 2 <= size:
        values, width = pick(values[:-width], values[width:]), width * 2
    return pick(values[:len(values) - (size - width)], values[size - width:]) if size > width else values


def _suffixes(batch: pa.RecordBatch, min_words: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Of all suffixes with ``min_words`` words or more: word hashes, first word among them, text, first word in it, lowest group."""
    data, offsets = tb.flat(batch["text"])
    group = min(GROUP, min_words)
    for a, b in tb.slices(offsets, 1 << 20):
        lower = tb.LOWER[data[offsets[a]:offsets[b]]]
        starts, ends, first = tb.words(lower, offsets[a:b + 1] - offsets[a])
        if len(starts) < min_words:
            continue
        words = tb.hash_ranges(lower, starts, ends)
        text = np.repeat(np.arange(b - a), np.diff(first))
        at = np.flatnonzero(np.arange(len(words)) + min_words <= first[text + 1])
        lowest = _slide(tb.combine(words, group), min_words - group + 1, np.minimum)
        yield words, at, text[at] + a, at - first[text[at]], lowest[at].view(np.int64)


def _lowest_groups(min_words: int):
    """The sparse array's entries: each document's lowest word groups."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, text, _, lowest in _suffixes(batch, min_words):
                new = np.ones(len(text), bool)
                new[1:] = (lowest[1:] != lowest[:-1]) | (text[1:] != text[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(lowest[new]), batch["doc_id"].take(pa.array(text[new])), pa.array(np.zeros(new.sum(), np.int64))],
                                                 ["start", "doc_id", "word"])

    return select


def _whole_starts(min_words: int):
    """The deep array's entries: suffixes whose lowest group is among the shared ones, by their first ``min_words`` words."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = np.unique(batch["shared"].flatten().to_numpy())
            for words, at, text, word, lowest in _suffixes(batch, min_words):
                kept = np.isin(lowest, shared)
                start = tb.combine(words, min_words)[at[kept]].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(start), batch["doc_id"].take(pa.array(text[kept])), pa.array(word[kept])],
                                                 ["start", "doc_id", "word"])

    return select


def _partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes of a sorted partition that start like one of another document, with the two smallest documents that do.

    The first and last start may go on in other partitions; all their suffixes come, marked as open.
    """
    held = [b for b in batches if len(b)]
    if not held:
        return
    rows = pa.Table.from_batches(held)
    start, doc, word = (rows[c].to_numpy() for c in ("start", "doc_id", "word"))
    turn = np.append(True, start[1:] != start[:-1])
    begin = np.flatnonzero(turn)
    group = np.cumsum(turn) - 1
    changes = np.append(np.flatnonzero(turn | np.append(False, doc[1:] != doc[:-1])), len(doc))
    second = changes[np.searchsorted(changes, begin) + 1]
    several = second < np.append(begin[1:], len(doc))
    least, following = doc[begin], doc[np.where(several, second, begin)]
    is_open = np.zeros(len(begin), bool)
    is_open[[0, -1]] = True
    kept = np.flatnonzero((several | is_open)[group])
    group = group[kept]
    columns = [start[kept], doc[kept], word[kept], least[group], following[group], is_open[group]]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["start", "doc_id", "word", "least", "following", "open"])


def _shared(suffixes: DataFrame) -> DataFrame:
    """Suffixes that start like one of another document, and the smallest id of such a document as ``other``."""
    found = written(suffixes.repartitionByRange("start", "doc_id", "word").sortWithinPartitions("start", "doc_id")
                    .mapInArrow(_partners, "start long, doc_id long, word long, least long, following long, open boolean"), "partners")
    ends = found.where("open").groupBy("start").agg(  # at most two starts and four documents per partition
        F.array_sort(F.array_union(F.collect_set("least"), F.collect_set("following"))).alias("docs")).where("size(docs) > 1")
    found = found.join(F.broadcast(ends), "start", "left").where("not open or docs is not null")
    least, following = F.coalesce(F.col("docs")[0], "least"), F.coalesce(F.col("docs")[1], "following")
    return found.select("start", "doc_id", "word", F.when(F.col("doc_id") == least, following).otherwise(least).alias("other"))


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Passages of at least ``min_words`` words that also stand in another document.

    One row per passage: doc_id, first_word (from 0), n_words, and also_in, the smallest id of a document that shares
    ``min_words`` words of it.  Overlapping and adjoining matches are one passage.  Words are runs without ASCII white space; A-Z count as lower case.
    Documents without a repeated passage, an id or a text have no row; of rows with one id one text counts.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    entry = "start long, doc_id long, word long"
    groups = _shared(written(docs.mapInArrow(_lowest_groups(min_words), entry), "word-groups"))
    groups = groups.groupBy("doc_id").agg(F.collect_set("start").alias("shared"))
    texts = docs.join(groups, "doc_id").dropDuplicates(["doc_id"])
    found = _shared(written(texts.mapInArrow(_whole_starts(min_words), entry), "suffixes"))
    place = Window.partitionBy("doc_id").orderBy("word")
    found = found.withColumn("new", F.when(F.col("word") <= F.lag("word").over(place) + min_words, 0).otherwise(1))
    return (found.withColumn("passage", F.sum("new").over(place.rowsBetween(Window.unboundedPreceding, 0))).groupBy("doc_id", "passage")
            .agg(F.min("word").alias("first_word"), (F.max("word") - F.min("word") + min_words).alias("n_words"), F.min("other").alias("also_in")).drop("passage"))
