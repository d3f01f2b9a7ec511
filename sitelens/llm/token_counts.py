"""Token counts of whole texts: Arrow functions that return lengths only.

Batches are balanced by bytes, not rows: texts go to the tokenizer in runs of about ``slice_bytes``, and long
texts are split where no token can cross, so a text of any length costs no more memory than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sitelens.llm import piece_encoder
from sitelens.llm import text_bytes as tb

SLICE_BYTES = 2 << 20


class _WholeTexts:
    """Counts by a ``sentencepiece`` model, which has no cuts that are safe for every model."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        raw = data.tobytes()
        texts = [raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:])]
        return np.array([len(ids) for ids in self.model.encode(texts, num_threads=1)], np.int64)


def _counts(counter: piece_encoder.PieceEncoder | _WholeTexts, data: np.ndarray, offsets: np.ndarray, limit: int) -> np.ndarray:
    out = np.zeros(len(offsets) - 1, np.int64)
    for a, b in tb.slices(offsets, limit):
        part, at = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        if b - a > 1 or len(part) <= limit or not getattr(counter, "splits", False):
            out[a:b] = counter.count(part, at)
            continue
        start = 0
        while start < len(part):
            end = len(part)
            reach = start + limit
            while reach < len(part):
                cuts = piece_encoder.safe_cuts(part[reach - limit // 2:reach])
                if len(cuts):
                    end = reach - limit // 2 + int(cuts[-1])
                    break
                reach += limit // 4
            out[a] += counter.count(part[start:end], np.array([0, end - start]))[0]
            start = end
    return out


def count_tokens(docs: DataFrame, tokenizer: str, max_tokens: int = 512, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens, and whether that is over ``max_tokens``.

    ``tokenizer`` is the path of a ``tokenizers`` .json or ``sentencepiece`` .model file that all executors
    can read.  No begin, end or other special tokens are added; special strings in a text count as the
    library counts them.  Null and empty texts have no bytes and no tokens; repeated rows count alike.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _WholeTexts(tokenizer) if tokenizer.endswith(".model") else piece_encoder.load(tokenizer)
        for batch in batches:
            data, offsets = tb.flat(batch["text"])
            tokens = _counts(counter, data, offsets, slice_bytes)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(offsets)), pa.array(tokens), pa.array(tokens > max_tokens)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
