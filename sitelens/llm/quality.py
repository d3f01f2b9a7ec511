"""Text quality by a factorisation machine over hashed words, structure statistics and metadata.

Every feature has a weight and a short factor; each pair of features interacts by the product of their
factors.  The sum over all pairs is half the square of the factors' sum less the sum of their squares, so a
text is scored in time linear in its features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.llm import text_bytes as tb

WORD_BITS = 14
BINS = 16
STATISTICS = 10
FACTORS = 8
_FEATURES = "row long, feature array<int>, value array<float>"
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def features(data: np.ndarray, offsets: np.ndarray, metadata: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all texts in a row: ids, values, and each text's first (one more than texts).

    Word counts are damped and scaled to length one.  Each statistic and metadata column sets one of 16 bins.
    """
    n = len(offsets) - 1
    starts, ends, first = tb.words(data, offsets)
    hashes = tb.hash_ranges(tb.LOWER[data], starts, ends)
    text = np.repeat(np.arange(n), np.diff(first))
    slot, times = np.unique((text << WORD_BITS) | (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), return_counts=True)
    of = slot >> WORD_BITS
    value = 1 + np.log(times)
    value /= np.sqrt(np.bincount(of, value * value, n))[of]

    def per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[at[1:]] - total[at[:-1]]

    words, size = np.maximum(np.diff(first), 1), np.maximum(np.diff(offsets), 1)
    marks = _PUNCTUATION[data]
    again, doubled = np.zeros(len(hashes), bool), np.zeros(len(data), bool)
    again[1:], doubled[1:] = hashes[1:] == hashes[:-1], marks[1:] & (data[1:] == data[:-1])
    far = np.zeros(len(hashes), bool)
    order = np.lexsort((hashes, text))
    far[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    most = np.zeros(n)
    np.maximum.at(most, of, times)
    shares = [per_text(_UPPER[data], offsets) / np.maximum(per_text(_LETTER[data], offsets), 1),
              per_text(marks, offsets) / size, per_text(doubled, offsets) / size,
              per_text((data >= 48) & (data < 58), offsets) / size, per_text(again, first) / words,
              per_text(far, first) / words, most / words, per_text(data == 10, offsets) / words,
              per_text(ends - starts == 1, first) / words, size / words / 32]
    bins = [np.sqrt(np.clip(s, 0, 1)) * BINS for s in shares]
    bins += [np.log2(np.maximum(np.nan_to_num(m, nan=0.0), 0) + 1) for m in metadata]
    bins = np.minimum(np.array(bins), BINS - 1).astype(np.int64) + np.arange(len(bins))[:, None] * BINS + (1 << WORD_BITS)
    ids = np.concatenate([slot & ((1 << WORD_BITS) - 1), bins.T.reshape(-1)])
    values = np.concatenate([value, np.full(bins.size, 0.5)]).astype(np.float32)
    of = np.concatenate([of, np.repeat(np.arange(n), len(bins))])
    order = np.argsort(of, kind="stable")
    return ids[order], values[order], np.searchsorted(of[order], np.arange(n + 1))


@dataclass
class QualityModel:
    """Bias, weights and factors of a fitted factorisation machine, and the metadata columns it reads."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...]

    def margin(self, ids: np.ndarray, values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each text, and the sums of its factors.  Every text has features."""
        scaled = self.factors[ids] * values[:, None]
        sums = np.add.reduceat(scaled, first[:-1])
        pairs = (sums ** 2 - np.add.reduceat(scaled ** 2, first[:-1])).sum(axis=1) / 2
        return self.bias + np.add.reduceat(self.weights[ids] * values, first[:-1]) + pairs, sums


def fit(ids: np.ndarray, values: np.ndarray, first: np.ndarray, labels: np.ndarray, metadata: tuple[str, ...],
        epochs: int = 12, batch: int = 128, rate: float = 0.02, decay: float = 1e-4, seed: int = 7) -> QualityModel:
    """Fit by Adam on the logistic loss."""
    rng = np.random.default_rng(seed)
    size = (1 << WORD_BITS) + (STATISTICS + len(metadata)) * BINS
    params = np.zeros((size, 1 + FACTORS), np.float32)
    params[:, 1:] = rng.normal(0, 0.02, (size, FACTORS))
    model = QualityModel(float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))), params[:, 0], params[:, 1:], metadata)
    mean, spread, step = np.zeros_like(params), np.zeros_like(params), 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for a in range(0, len(order), batch):
            rows = order[a:a + batch]
            lengths = first[rows + 1] - first[rows]
            begin = np.concatenate([[0], np.cumsum(lengths)])
            at = np.arange(begin[-1]) + np.repeat(first[rows] - begin[:-1], lengths)
            i, x = ids[at], values[at]
            margin, sums = model.margin(i, x, begin)
            error = np.repeat((1 / (1 + np.exp(-margin)) - labels[rows]) / len(rows), lengths).astype(np.float32) * x
            slope = np.concatenate([np.ones((len(x), 1), np.float32), np.repeat(sums, lengths, axis=0) - model.factors[i] * x[:, None]], axis=1)
            grad = np.stack([np.bincount(i, error * slope[:, k], size) for k in range(1 + FACTORS)], axis=1) + decay * params
            step += 1
            mean += 0.1 * (grad - mean)
            spread += 0.001 * (grad ** 2 - spread)
            params -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return model


def _batches(batch: pa.RecordBatch, metadata: Sequence[str]) -> Iterator[tuple[int, int, tuple]]:
    data, offsets = tb.flat(batch["text"])
    extra = [batch[c].cast(pa.float64()).to_numpy(zero_copy_only=False) for c in metadata]
    for a, b in tb.slices(offsets, 1 << 20):
        yield a, b, features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], [x[a:b] for x in extra])


def train_quality(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = ("n_chars",), max_rows: int = 8000) -> QualityModel:
    """Fit on the labelled texts: ``labels`` has doc_id and label, 0 or 1.

    At most ``max_rows`` of them are used, those whose ids hash lowest, and only their features reach the
    driver.  Rows without an id or label don't count.  Without any labels every text scores one half.
    """
    sample = (labels.where("doc_id is not null and label is not null").select("doc_id", F.col("label").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, (ids, values, first) in _batches(batch, metadata):
                yield pa.RecordBatch.from_arrays(
                    [batch["label"][a:b].cast(pa.int64()), pa.ListArray.from_arrays(first.astype(np.int32), pa.array(ids.astype(np.int32))),
                     pa.ListArray.from_arrays(first.astype(np.int32), pa.array(values))], ["row", "feature", "value"])

    rows = docs.select("doc_id", "text", *metadata).join(F.broadcast(sample), "doc_id")  # at most max_rows pairs
    found = rows.drop("doc_id").mapInArrow(extract, _FEATURES).toArrow().combine_chunks()
    counts = found["feature"].combine_chunks().value_lengths().to_numpy() if len(found) else np.zeros(0, np.int64)
    flat = [found[c].combine_chunks().flatten().to_numpy() if len(found) else np.zeros(0, t)
            for c, t in (("feature", np.int64), ("value", np.float32))]
    return fit(flat[0].astype(np.int64), flat[1], np.concatenate([[0], np.cumsum(counts)]).astype(np.int64), found["row"].to_numpy(), tuple(metadata))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is good, replacing a column of that name.

    Null texts are scored as empty ones, from their structure and metadata alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [shared.value.margin(*found)[0] for _, _, found in _batches(batch, shared.value.metadata)]
            margin = np.concatenate(parts) if parts else np.zeros(0)
            scores = pa.array(1 / (1 + np.exp(-margin.astype(np.float64))))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), scores], [*kept, "score"])

    schema = T.StructType([*(T.StructField(c, docs.schema[c].dataType) for c in kept), T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(score, schema)
