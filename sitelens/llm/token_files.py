"""Token ids of a corpus in compact files: canonical length-limited Huffman codes in independent blocks.

The ids of all documents, in ascending doc_id order, form one long sequence.  Their counts over the whole
corpus give each id a code of at most ``MAX_BITS`` bits, so one table look-up decodes an id.  A folder of
token files holds two Parquet tables:

``codes``   id, bits: code lengths.  Codes are canonical, so lengths alone define them.
``blocks``  start (ids before the block), doc_ids and lengths of its documents, data (the codes, highest bit
            first) and checkpoints (the bit where every 256th id starts).  Each block decodes by itself, and the
            checkpoints let a reader start inside it or decode all stretches side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm import piece_encoder
from sitelens.llm import text_bytes as tb
from sitelens.llm.tables import written

MAX_BITS = 18
STRETCH = 256
BLOCK_TOKENS = 1 << 18


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal prefix code lengths of at most ``max_bits`` for positive ``counts``, by package-merge."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    weights, packages, levels = counts[order].astype(np.float64), np.zeros(0), []
    for _ in range(max(max_bits, int(n - 1).bit_length())):
        both = np.concatenate([weights, packages])
        rank = np.argsort(both, kind="stable")
        levels.append(rank < n)
        both = both[rank]
        packages = both[:len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for single in reversed(levels):
        used = int(single[:take].sum())
        lengths[:used] += 1
        take = 2 * (take - used)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Code:
    """The canonical code of ascending ``ids`` with the given lengths."""

    def __init__(self, ids: np.ndarray, bits: np.ndarray):
        self.width = int(bits.max()) if len(bits) else 1
        order = np.lexsort((ids, bits))
        room = 1 << (self.width - bits[order])
        size = int(ids.max()) + 1 if len(ids) else 1
        self.codes, self.bits = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.codes[ids[order]] = (np.cumsum(room) - room) >> (self.width - bits[order])
        self.bits[ids] = bits
        table = np.repeat((ids[order].astype(np.uint64) << np.uint64(6)) | bits[order].astype(np.uint64), room)
        self.table = np.append(table, np.full((1 << self.width) - len(table), 1, np.uint64))

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids' codes in 64-bit words, and the bit where every ``STRETCH``-th id starts."""
        if not len(ids):
            return np.zeros(0, ">u8"), np.zeros(0, np.int64)
        bits = self.bits[ids]
        at = np.cumsum(bits) - bits
        word, codes = at >> 6, self.codes[ids]
        over = (at & 63) + bits - 64
        fits = np.where(over > 0, codes >> np.maximum(over, 0).astype(np.uint64),
                        codes << np.maximum(-over, 0).astype(np.uint64))
        first = np.flatnonzero(np.diff(word, prepend=-1))
        words = np.append(np.add.reduceat(fits, first), np.uint64(0))
        split = np.flatnonzero(over > 0)
        words[word[split] + 1] += codes[split] << (64 - over[split]).astype(np.uint64)
        return words.astype(">u8"), at[::STRETCH]

    def decode(self, data: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a block: one id of every stretch at each step."""
        words = np.concatenate([np.frombuffer(data, ">u8").astype(np.uint64), np.zeros(STRETCH * self.width // 64 + 2, np.uint64)])
        at, out = checkpoints.astype(np.uint64), np.empty((min(n, STRETCH), len(checkpoints)), np.uint32)
        six, last, one, low = np.uint64(6), np.uint64(63), np.uint64(1), np.uint64(64 - self.width)
        for step in range(len(out)):
            word, bit = at >> six, at & last
            window = (words[word] << bit) | ((words[word + one] >> one) >> (last - bit))
            found = self.table[window >> low]
            out[step] = found >> six
            at = at + (found & last)
        return out.T.reshape(-1)[:n]


def _encode_blocks(tokenizer: str, end_id: int | None):
    """Documents in order to rows of raw ids, each with whole documents and at least ``BLOCK_TOKENS`` ids but the last."""
    names = ["part", "before", "doc_ids", "lengths", "ids"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = piece_encoder.load(tokenizer), TaskContext.get().partitionId(), 0
        held: list[tuple] = []

        def block() -> pa.RecordBatch:
            nonlocal before
            docs, lengths, ids = zip(*held)
            ids, lengths = np.concatenate(ids), np.concatenate(lengths)
            held.clear()
            before += len(ids)
            whole = pa.concat_arrays(docs)
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([before - len(ids)]), pa.ListArray.from_arrays([0, len(whole)], whole),
                pa.ListArray.from_arrays([0, len(lengths)], pa.array(lengths)), pa.array([_narrow(ids)], pa.binary())], names)

        for batch in batches:
            data, offsets = tb.flat(batch["text"])
            for a, b in tb.slices(offsets, BLOCK_TOKENS * 4):
                ids, first = encoder.encode(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                if end_id is not None:
                    ids, first = np.insert(ids, first[1:], end_id), first + np.arange(b - a + 1)
                held.append((batch["doc_id"][a:b].cast(pa.int64()), np.diff(first), ids))
                if sum(len(x[2]) for x in held) >= BLOCK_TOKENS:
                    yield block()
        if held:
            yield block()

    return encode


def _narrow(ids: np.ndarray) -> bytes:
    """Low halves, then high halves: the high ones repeat and compress well."""
    return ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _wide(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").reshape(-1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for row in batch["ids"]:
            found = np.bincount(_wide(row.as_py()))
            total = np.pad(total, (0, max(0, len(found) - len(total))))
            total[:len(found)] += found
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = 2) -> None:
    """Encode every whole text with a ``tokenizers`` file and write the ids to the new folder ``path``.

    Null texts are empty; ``end_id`` follows each document.  Documents stand in ascending doc_id order, null
    first; rows with equal ids stand in order of their texts.  The files' names and the blocks in each file keep that order.
    """
    ordered = docs.select("doc_id", F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    raw = written(ordered.mapInArrow(
        _encode_blocks(tokenizer, end_id), "part int, before long, doc_ids array<long>, lengths array<long>, ids binary"), "token-ids")
    counted = raw.select("ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts = counted.orderBy("id").toPandas()  # at most one row per id of the vocabulary
    ids, bits = counts["id"].to_numpy(np.int64), code_lengths(counts["n"].to_numpy(np.int64))
    parts = raw.groupBy("part").agg(F.max(F.col("before") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    parts = parts.orderBy("part").toPandas()  # one row per partition
    spark = docs.sparkSession
    starts = dict(zip(parts["part"], parts["n"].cumsum() - parts["n"]))
    shared = spark.sparkContext.broadcast((Code(ids, bits), starts))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, starts = shared.value
        for batch in batches:
            for k in range(len(batch)):
                data, checkpoints = code.encode(_wide(batch["ids"][k].as_py()))
                start = int(starts[batch["part"][k].as_py()]) + batch["before"][k].as_py()
                yield pa.RecordBatch.from_arrays(
                    [batch["part"][k:k + 1], pa.array([start], pa.int64()), batch["doc_ids"][k:k + 1], batch["lengths"][k:k + 1], pa.array([data.tobytes()], pa.binary()),
                     pa.ListArray.from_arrays([0, len(checkpoints)], pa.array(checkpoints))],
                    ["part", "start", "doc_ids", "lengths", "data", "checkpoints"])

    spark.createDataFrame([(int(i), int(b)) for i, b in zip(ids, bits)], "id long, bits long").coalesce(1).write.parquet(f"{path}/codes")
    packed = raw.mapInArrow(pack, "part int, start long, doc_ids array<long>, lengths array<long>, data binary, checkpoints array<long>")
    # Spark reads the raw ids back largest file first; each part becomes one file again, in its place.
    packed = packed.repartitionById(max(starts, default=0) + 1, "part").sortWithinPartitions("start").drop("part")
    packed.write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a folder of token files: doc_id, start (ids before it), n_tokens and ids (little-endian 32-bit)."""
    codes = spark.read.parquet(f"{path}/codes").orderBy("id").toPandas()
    shared = spark.sparkContext.broadcast(Code(codes["id"].to_numpy(np.int64), codes["bits"].to_numpy(np.int64)))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                lengths = batch["lengths"][k].values.to_numpy()
                ends = np.cumsum(lengths)
                ids = shared.value.decode(batch["data"][k].as_py(), batch["checkpoints"][k].values.to_numpy(), int(lengths.sum()))
                where = pa.py_buffer(np.append(0, ends * 4).astype(np.int32))
                rows = pa.Array.from_buffers(pa.binary(), len(lengths), [None, where, pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][k].values, pa.array(ends - lengths + batch["start"][k].as_py()), pa.array(lengths), rows],
                    ["doc_id", "start", "n_tokens", "ids"])

    return spark.read.parquet(f"{path}/blocks").mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")
