"""SentencePiece encoding with seeded merge dropout, and decoding.

A BPE model merges neighbouring symbols by an agenda of candidates, best score first.  Here each candidate
that comes up is skipped with a fixed probability.  Every occurrence of a word draws its own skips, by a hash of the seed, the
document, its copy and the place in it, so segmentations vary wherever a word stands, are always the same for the same seed, and
all decode to the same text.  Merges never cross into the next word, and what a word becomes depends only on which
of its merges are skipped.  Each distinct word and set of skips thus goes through the agenda once, short words side by side, and stays in
a bounded memo of its Python worker.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from sitelens.llm import text_bytes as tb
from sitelens.llm.piece_encoder import PieceMemo, spread

SPACE = "▁"
MEMO_WORDS = 300_000
_NEVER = 1 << 40
SHORT_WORD = 22  # bytes; at most 3 * 21 candidates come up in such a word, so its skips fit 64 bits


class DropoutEncoder(PieceMemo):
    """Encodes and decodes with the pieces and scores of a BPE ``.model`` file with byte fallback."""

    def __init__(self, path: str, dropout: float = 0.1, seed: int = 0):
        super().__init__(MEMO_WORDS)
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.pieces = {model.id_to_piece(i): i for i in plain}
        self.order = {model.id_to_piece(i): rank for rank, i in enumerate(sorted(plain, key=lambda i: -model.get_score(i)))}
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        text = {i: p.replace(SPACE, " ").encode() for p, i in self.pieces.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        parts = [text.get(i, b"") for i in ids]
        self.text = np.frombuffer(b"".join(parts), np.uint8)
        self.sizes = np.array([len(p) for p in parts])
        self.begin = np.cumsum(self.sizes) - self.sizes
        self.ids_by_rank = np.array(sorted(plain, key=lambda i: -model.get_score(i)), np.uint32)
        self.characters = np.full(0x110000, -1, np.int32)
        for piece, i in self.pieces.items():
            if len(piece) == 1 and piece != SPACE:
                self.characters[ord(piece)] = i
        self.characters[ord(" ")] = self.pieces.get(SPACE, -1)
        splits = [(self.pieces[p[:k]] << 32 | self.pieces[p[k:]], rank) for p, rank in self.order.items()
                  for k in range(1, len(p)) if p[:k] in self.pieces and p[k:] in self.pieces]
        self.pairs, self.pair_ranks = np.array(sorted(splits) or [(-1, 0)], np.int64).T.copy()
        self.seed = seed
        self.gap = -math.inf if dropout <= 0 else 0.0 if dropout >= 1 else 1 / math.log1p(-dropout)

    def segment(self, word: str, skips: Iterator[int]) -> list[int]:
        """Ids of a word whose spaces are U+2581.  ``skips`` are the numbers of the candidates to skip, in order, from 0."""
        parts, n, order = list(word), len(word), self.order
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(order[p], i, p) for i, p in enumerate(map(str.__add__, word, word[1:])) if p in order]
        heapify(agenda)
        number, skip = -1, next(skips, math.inf)
        while agenda:
            rank, i, piece = heappop(agenda)
            j = after[i]
            if not parts[i] or j >= n or parts[i] + parts[j] != piece:
                continue
            number += 1
            if number == skip:
                skip = next(skips, math.inf)
                continue
            parts[i], parts[j] = piece, ""
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (p := piece + parts[k]) in order:
                    heappush(agenda, (order[p], i, p))
            k = before[i]
            if k >= 0 and (p := parts[k] + piece) in order:
                heappush(agenda, (order[p], k, p))
        out: list[int] = []
        for p in parts:
            if p in self.pieces:
                out.append(self.pieces[p])
            elif p:
                out.extend(self.bytes[b] for b in p.encode())
        return out

    def _skips(self, draw: int, size: int) -> Iterator[int]:
        """Candidates to skip: of a short word the bits of ``draw``, of a longer one a random series from it."""
        if size <= SHORT_WORD:
            yield from (k for k in range(draw.bit_length()) if draw >> k & 1)
            return
        rng, number = random.Random(draw), -1
        while self.gap > -math.inf:
            number += 1 + math.floor(math.log(1 - rng.random()) * self.gap)
            yield number

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the piece that each two symbols merge to, or ``_NEVER``."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], _NEVER)

    def segment_all(self, symbols: np.ndarray, word: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``segment`` for many short words side by side: each step takes every word's next candidate.

        ``symbols`` are the ids of their characters and ``word`` the words' numbers, ascending.  Returns the pieces' ids and words.
        """
        done, number = [(symbols[:0], word[:0])], np.zeros(len(draws), np.uint64)
        rank = np.full(len(symbols), _NEVER)
        inner = np.flatnonzero(word[:-1] == word[1:])
        rank[inner] = self._ranks(symbols[inner], symbols[inner + 1])
        while len(symbols):
            start = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(start, len(word)))
            place = np.arange(len(word)) - np.repeat(start, sizes)
            best = np.minimum.reduceat(rank << 5 | place, start)
            more = best < _NEVER << 5
            going = np.repeat(more, sizes)
            done.append((symbols[~going], word[~going]))
            at = (start + (best & 31))[more] - (np.cumsum(~going) - ~going)[start[more]]
            symbols, word, rank = symbols[going], word[going], rank[going]
            own = word[at]
            skipped = (draws[own] >> number[own] & np.uint64(1)).astype(bool)
            number[own] += np.uint64(1)
            rank[at[skipped]] = _NEVER
            at = at[~skipped]
            symbols[at] = self.ids_by_rank[rank[at]]
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            symbols, word, rank = symbols[kept], word[kept], rank[kept]
            at -= np.arange(len(at))
            for left in (at[at > 0] - 1, at[at < len(word) - 1]):
                inside = word[left] == word[left + 1]
                rank[left[inside]] = self._ranks(symbols[left[inside]], symbols[left[inside] + 1])
            rank[at[(at == len(word) - 1) | (word[np.minimum(at + 1, len(word) - 1)] != word[at])]] = _NEVER
        return np.concatenate([x[0] for x in done]), np.concatenate([x[1] for x in done])

    def _learn(self, ranges: np.ndarray, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Short words of known characters go side by side, the others one by one."""
        texts = [p.decode() for p in pieces]
        sizes, nbytes = (np.fromiter(map(len, x), np.int64, len(x)) for x in (texts, pieces))
        symbols = self.characters[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(texts)), sizes)
        alone = nbytes > SHORT_WORD
        alone[word[symbols < 0]] = True
        together = ~alone[word]
        found, of = self.segment_all(symbols[together], word[together], self.draws[ranges])
        order = np.argsort(of, kind="stable")
        lengths = np.bincount(of, minlength=len(texts))
        rest = np.flatnonzero(alone)
        first, more, ids = self._learn_each(ranges[rest], [pieces[i] for i in rest])
        lengths[rest] = more
        begin = np.cumsum(np.where(alone, 0, lengths)) - lengths
        begin[rest] = first + len(found)
        return begin, lengths, [found[order].astype(np.uint32), *ids]

    def _learn_each(self, ranges: np.ndarray, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        found = []
        for draw, piece in zip(self.draws[ranges].tolist(), pieces):
            literal = piece.decode().split(SPACE)  # a U+2581 of the text itself is written as bytes
            ids = self.segment(literal[0].replace(" ", SPACE), self._skips(draw, len(piece)))
            for rest in literal[1:]:
                ids += [self.bytes[b] for b in SPACE.encode()] + self.segment(rest.replace(" ", SPACE), self._skips(draw, len(piece)))
            found.append(ids)
        lengths = np.array([len(ids) for ids in found], np.int64)
        return np.cumsum(lengths) - lengths, lengths, [np.array([i for ids in found for i in ids], np.uint32)]

    def _draw(self, occurrences: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Each occurrence's skips as bits, by random gaps between them; of longer words the occurrence itself.

        A word of n symbols merges at most n - 1 times, so it has no candidate with n - 1 or more unskipped ones before it.
        """
        draws = np.where(sizes > SHORT_WORD, occurrences, np.uint64(0))
        at = np.flatnonzero(sizes <= SHORT_WORD)
        merges, state, taken, count = sizes[at] - 1, occurrences[at], np.zeros(len(at)), 0
        while len(at):
            state = tb.mix(state + np.uint64(0x9E3779B97F4A7C15))
            taken = taken + np.floor(np.log(((state >> np.uint64(12)).astype(float) + 0.5) / (1 << 52)) * self.gap)
            more = (taken < merges) & (taken + count < 64)
            at, merges, state, taken = at[more], merges[more], state[more], taken[more]
            draws[at] |= np.uint64(1) << (taken + count).astype(np.uint64)
            count += 1
        return draws

    def encode(self, data: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's start (one more than texts).  ``rows`` has a hash of each text's document and copy."""
        full = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][full], 32)
        offsets = offsets + np.concatenate([[0], np.cumsum(full)])
        begins = data == 32
        begins[1:] &= data[:-1] != 32
        begins[offsets[:-1][full]] = True
        starts = np.flatnonzero(begins)
        first = np.searchsorted(starts, offsets)
        place = np.arange(len(starts)) - np.repeat(first[:-1], np.diff(first))
        text = tb.mix(tb.hash_ranges(data, offsets[:-1], offsets[1:]) + tb.mix(rows + tb.mix(np.array([self.seed], np.int64).view(np.uint64))))
        ends = np.append(starts[1:], len(data))
        self.draws = self._draw(tb.mix(np.repeat(text, np.diff(first)) + place.astype(np.uint64)), ends - starts)
        keys = tb.mix(tb.hash_ranges(data, starts, ends) + tb.mix(self.draws))
        return self.gather(self.entries(data, starts, ends, keys), first)

    def decode(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts in a row and their offsets: the ids' pieces without the space before the first."""
        sizes, begin = self.sizes[ids], self.begin[ids]
        some = first[:-1][np.diff(first) > 0]
        lead = some[self.text[begin[some]] == 32]
        sizes[lead] -= 1
        begin[lead] += 1
        total = np.concatenate([[0], np.cumsum(sizes)])
        return self.text[spread(begin, sizes)], total[first]


_loaded: dict[tuple, DropoutEncoder] = {}


def _load(*settings) -> DropoutEncoder:
    if settings not in _loaded:
        _loaded.clear()
        _loaded[settings] = DropoutEncoder(*settings)
    return _loaded[settings]


def _replace(df: DataFrame, added: dict[str, T.DataType], values) -> DataFrame:
    """``df`` with columns that ``values`` makes from each batch, in place of those of their names."""
    kept = [c for c in df.columns if c not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *values(batch)], [*kept, *added])

    return df.mapInArrow(run, T.StructType([*(T.StructField(c, df.schema[c].dataType) for c in kept), *(T.StructField(c, t) for c, t in added.items())]))


def encode_pieces(docs: DataFrame, model: str, dropout: float = 0.1, seed: int = 0, check: bool = False) -> DataFrame:
    """``docs`` with ``ids``: each whole text's piece ids as little-endian 32-bit integers, replacing a column of that name.

    ``model`` is the path of a BPE .model file that all executors can read.  Every occurrence of a word draws its
    own skips by text, place, ``doc_id`` and, where ``docs`` has it, the number of the ``copy``; another ``seed`` gives others.
    Null and empty texts have no ids.  With ``check``, ``lossless`` tells whether the ids decode to the text again, in the same pass.
    """
    def ids(batch: pa.RecordBatch) -> list[pa.Array]:
        encoder = _load(model, dropout, seed)
        data, offsets = tb.flat(batch["text"])
        rows = batch["ids"].to_numpy().view(np.uint64)
        parts, ends, same = [], [np.zeros(1, np.int64)], []
        for a, b in tb.slices(offsets, 1 << 20):
            text, at = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
            found, first = encoder.encode(text, at, rows[a:b])
            parts.append(found.astype("<u4"))
            ends.append(first[1:] + ends[-1][-1])
            if check:
                again, where = encoder.decode(found, first)
                same += [np.array_equal(text[at[i]:at[i + 1]], again[where[i]:where[i + 1]]) for i in range(b - a)]
        where, flat = np.concatenate(ends) * 4, np.concatenate(parts) if parts else np.zeros(0, "<u4")
        out = pa.Array.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(where), pa.py_buffer(flat)]).cast(pa.binary())
        return [out, pa.array(same, pa.bool_())] if check else [out]

    row = F.xxhash64(*(c for c in ("doc_id", "copy") if c in docs.columns))
    return _replace(docs.withColumn("ids", row), {"ids": T.BinaryType()} | ({"lossless": T.BooleanType()} if check else {}), ids)


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with ``text`` from its ``ids``, replacing a column of that name.  No ids give an empty text."""
    def text(batch: pa.RecordBatch) -> list[pa.Array]:
        data, offsets = tb.flat(batch["ids"])
        found, ends = _load(model, 0.0, 0).decode(np.frombuffer(data.tobytes(), "<u4"), offsets // 4)
        where = pa.py_buffer(ends.astype(np.int64))
        return [pa.Array.from_buffers(pa.large_string(), len(batch), [None, where, pa.py_buffer(np.ascontiguousarray(found))]).cast(pa.string())]

    return _replace(encoded, {"text": T.StringType()}, text)
