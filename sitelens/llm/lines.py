"""Drop lines that many documents repeat, through a sharded minimal perfect hash.

One pass hashes every line and counts the documents that hold it.  The few lines that qualify get a
minimal perfect hash per shard, which numbers them without gaps, with flat arrays of fingerprints,
document counts and last documents behind it (about 21 bytes a line, whatever its length).  A second
pass over the documents probes these arrays; no line is joined and no text is shuffled.  The arrays are
broadcast in groups of shards within ``broadcast_bytes``.  If they need more than one group, documents
pass once for each, written to the shared folder between passes: dropping one group's lines does not
change what another group's lines are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.llm import text_bytes as tb
from sitelens.llm.tables import written

SHARD_KEYS = 200_000
_INDEX = "shard int, sizes binary, bits binary, fingerprints binary, counts binary, last binary"


def split_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of every line; each text has one line more than line feeds."""
    feeds = np.flatnonzero(data == 10)
    ends = np.concatenate([offsets[1:], feeds])
    order = np.argsort(ends, kind="stable")
    last = order < len(offsets) - 1
    ends = ends[order]
    starts = np.concatenate([offsets[:1], ends[:-1] + ~last[:-1]])
    return starts, ends, np.cumsum(last) - last


def line_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and hashes of the lines whose key, stripped and with A-Z in lower case, has ``min_chars`` characters."""
    maybe = np.flatnonzero(ends - starts >= min_chars)
    ink = np.flatnonzero(~tb.SPACE[data])
    first, last = np.searchsorted(ink, starts[maybe]), np.searchsorted(ink, ends[maybe]) - 1
    maybe, first, last = (x[first <= last] for x in (maybe, first, last))
    starts, ends = ink[first], ink[last] + 1
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    long = chars[ends] - chars[starts] >= min_chars
    return maybe[long], tb.hash_ranges(tb.LOWER[data], starts[long], ends[long])


def count_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Lines held by at least ``min_docs`` documents: hash, number of documents and the largest doc_id."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = tb.flat(batch["text"])
            for a, b in tb.slices(offsets):
                part = data[offsets[a]:offsets[b]]
                starts, ends, text = split_lines(part, offsets[a:b + 1] - offsets[a])
                line, key = line_keys(part, starts, ends, min_chars)
                pairs = np.unique(np.rec.fromarrays([key, text[line]], names="key,text"))
                ids = batch["doc_id"].take(pa.array(pairs["text"] + a))
                yield pa.RecordBatch.from_arrays([pa.array(pairs["key"].view(np.int64)), ids], ["key", "doc_id"])

    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        keys, "key long, doc_id long")
    return (found.distinct().groupBy("key").agg(F.count("doc_id").alias("docs"), F.max("doc_id").alias("last_doc"))
            .where(F.col("docs") >= min_docs))


def build_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A minimal perfect hash of distinct ``keys``: level sizes, bits of all levels, and each key's number.

    Each level marks the slots that exactly one remaining key takes; the other keys go to the next level.
    A key's number is the count of marked slots before its own.
    """
    sizes, levels, slot = [], [], np.zeros(len(keys), np.int64)
    left, before = np.arange(len(keys)), 0
    while len(left):
        size = -(-2 * len(left) // 64) * 64
        at = (tb.mix(keys[left] + np.uint64(len(sizes) + 1)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        slot[left[alone[at]]] = at[alone[at]] + before
        levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
        sizes.append(size)
        left, before = left[~alone[at]], before + size
    bits = np.concatenate(levels) if levels else np.zeros(0, np.uint64)
    return np.array(sizes, np.int64), bits, _number(bits, slot)


def _number(bits: np.ndarray, slot: np.ndarray) -> np.ndarray:
    ones = np.bitwise_count(bits).astype(np.int64)
    below = bits[slot >> 6] & ((np.uint64(1) << (slot & 63).astype(np.uint64)) - np.uint64(1))
    return (np.cumsum(ones) - ones)[slot >> 6] + np.bitwise_count(below)


def find(keys: np.ndarray, sizes: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``keys`` reach a marked slot, and the numbers there; a fingerprint must tell members from others."""
    slot, left, before = np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, size in enumerate(sizes):
        at = (tb.mix(keys[left] + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64) + before
        marked = (bits[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1
        slot[left[marked]] = at[marked]
        left, before = left[~marked], before + size
    hit = np.flatnonzero(slot >= 0)
    return hit, _number(bits, slot[hit])


def index_lines(lines: DataFrame, shard_keys: int = SHARD_KEYS) -> DataFrame:
    """One row per shard of the counted lines: its perfect hash and the arrays that it numbers."""
    shards = max(1, -(-lines.count() // shard_keys))

    def build(table: pa.Table) -> pa.Table:
        key = table["key"].to_numpy().view(np.uint64)
        sizes, bits, number = build_hash(key)
        order = np.argsort(number)
        arrays = [sizes, bits, key[order], table["docs"].to_numpy()[order].astype(np.uint32),
                  table["last_doc"].to_numpy()[order]]
        return pa.table([table["shard"][:1], *([x.tobytes()] for x in arrays)],
                        ["shard", "sizes", "bits", "fingerprints", "counts", "last"])

    return (lines.withColumn("shard", F.pmod("key", F.lit(shards)).cast("int"))
            .groupBy("shard").applyInArrow(build, _INDEX))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5,
                        broadcast_bytes: int = 64 << 20, shard_keys: int = SHARD_KEYS) -> DataFrame:
    """``docs`` without the long lines that many documents hold, except in the largest doc_id holding each.

    A line's key is the line without ASCII white space at its ends and with A-Z in lower case.  Keys of at
    least ``min_chars`` characters in at least ``min_docs`` documents lose all their lines except in the
    document with the largest id.  The other lines stay, joined by line feeds.  Adds ``n_lines`` (before
    dropping) and ``n_dropped``, replacing columns of these names.  A null text counts as one empty line and
    stays null.  Documents without an id don't count and keep no such line; rows with the same id count once.
    """
    lines = written(count_lines(docs, min_chars, min_docs), "line-counts")
    index = written(index_lines(lines, shard_keys), "line-index")
    shards = max(1, -(-lines.count() // shard_keys))
    nbytes = sum(F.length(c) for c in index.columns[1:])
    groups, room = [[]], broadcast_bytes
    for row in index.select("shard", nbytes.alias("n")).orderBy("shard").toLocalIterator():
        if groups[-1] and row.n > room:
            groups.append([])
            room = broadcast_bytes
        groups[-1].append(row.shard)
        room -= row.n
    out = docs.withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")})
    for k, group in enumerate(groups):
        out = _drop(out, index.where(F.col("shard").isin(group)), shards, min_chars)
        if k < len(groups) - 1:
            out = written(out, "line-pass")
    return out


def _drop(docs: DataFrame, index: DataFrame, shards: int, min_chars: int) -> DataFrame:
    """One pass: drop the lines of the given shards and add to the counts."""
    types = (np.int64, np.uint64, np.uint64, np.uint32, np.int64)
    arrays = docs.sparkSession.sparkContext.broadcast(
        {r[0]: [np.frombuffer(x, t) for x, t in zip(r[1:], types)] for r in index.toLocalIterator()})

    def repeated(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Whether each line is to go: it is counted, and its document is not the last to hold it."""
        gone = np.zeros(len(keys), bool)
        shard = np.mod(keys.view(np.int64), shards)
        for number, (sizes, bits, prints, _, last) in arrays.value.items():
            own = np.flatnonzero(shard == number)
            hit, at = find(keys[own], sizes, bits)
            hit, at = (x[prints[at] == keys[own[hit]]] for x in (hit, at))
            gone[own[hit]] = last[at] != ids[own[hit]]
        return gone

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            every = tb.flat(whole["text"])[1]
            for a, b in tb.slices(every):
                batch = whole.slice(a, b - a)
                data, offsets = tb.flat(batch["text"])
                starts, ends, text = split_lines(data, offsets)
                line, key = line_keys(data, starts, ends, min_chars)
                ids = batch["doc_id"].cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
                gone = np.zeros(len(text), bool)
                gone[line] = repeated(key, ids[text[line]])
                first = np.searchsorted(text, np.arange(b - a + 1))
                dropped = np.bincount(text[gone], minlength=b - a)
                texts = batch["text"]
                if gone.any():
                    values = texts.to_pylist()
                    for i in np.flatnonzero(dropped):
                        values[i] = "\n".join(compress(values[i].split("\n"), ~gone[first[i]:first[i + 1]]))
                    texts = pa.array(values, texts.type)
                before = batch["n_dropped"].to_numpy()
                new = {"text": texts, "n_lines": pa.array(np.diff(first) + before), "n_dropped": pa.array(dropped + before)}
                yield pa.RecordBatch.from_arrays([new.get(c, batch[c]) for c in batch.schema.names], batch.schema.names)

    schema = T.StructType([T.StructField(f.name, f.dataType) for f in docs.schema])
    return docs.mapInArrow(drop, schema)
