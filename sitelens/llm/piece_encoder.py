"""Encode whole texts with a ``tokenizers`` file, each distinct piece once per worker.

A byte-level tokenizer with the usual split pattern never joins what stands before and after a single space
between two visible characters, so texts are cut before such spaces and at some punctuation.  Distinct pieces go to the library in batches; their ids
stay in a bounded memo, which later batches of the same Python worker use again.  A file whose parts could
look across such a cut (a normaliser, another pre-tokenizer, special strings with spaces) gets whole texts.
"""

from __future__ import annotations

import json
import os

import numpy as np
from tokenizers import Tokenizer

from sitelens.llm import text_bytes as tb

MEMO_PIECES = 1_000_000
_GROUP = 64


def spread(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes ``first[i] .. first[i] + lengths[i]`` of all i in a row."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + lengths, lengths)


PUNCTUATION = frozenset(b'!"#$%&()*+,-./:;<=>?@[]^_`{|}~')
_NO_MARKS = np.zeros(256, bool)


def safe_cuts(data: np.ndarray, marks: np.ndarray = _NO_MARKS) -> np.ndarray:
    """Positions that no token crosses, whatever stands around them.

    These are single spaces and line feeds between two visible characters, the character after such a line
    feed, and punctuation in ``marks`` after an ASCII letter or digit.  There is no cut next to a character
    that may be wide white space.
    """
    if len(data) < 3:
        return np.zeros(0, np.int64)
    near, ahead = data[:-2], data[2:]
    before = np.zeros((2, len(near)), np.uint8)
    before[0, 1:], before[1, 2:] = near[:-1], near[:-2]
    visible = (near > 32) & (near < 127)
    visible |= (near >= 128) & ~((before[0] == 0xC2) | ((before[1] >= 0xE1) & (before[1] <= 0xE3)))
    follows = ((ahead > 32) & (ahead < 127)) | ((ahead > 0xC2) & ((ahead < 0xE1) | (ahead > 0xE3)))
    here = data[1:-1]
    between = visible & follows
    feed = between & (here == 10)
    cut = feed | (between & (here == 32)) | (marks[here] & _ALNUM[near])
    cut[1:] |= feed[:-1]
    return np.flatnonzero(cut) + 1


_ALNUM = np.zeros(256, bool)
_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True


class PieceMemo:
    """Ids of the pieces seen so far by hash; at ``memo_pieces`` it starts anew.  Subclasses encode new pieces."""

    def __init__(self, memo_pieces: int = MEMO_PIECES):
        self.memo_pieces = memo_pieces
        self._forget()

    def _forget(self) -> None:
        self.keys, self.first, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, ranges: np.ndarray, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Where each piece's ids start, how many there are, and all ids.  ``ranges`` are the pieces' numbers among those asked for."""
        raise NotImplementedError

    def entries(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The memo's entry for each range of ``data``; ranges with equal keys have equal ids."""
        distinct, where, entry = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.keys) + len(distinct) > self.memo_pieces:
            self._forget()
        new = ~np.isin(distinct, self.keys, assume_unique=True)
        if new.any():
            raw = data.tobytes()
            first, lengths, ids = self._learn(where[new], [raw[starts[i]:ends[i]] for i in where[new]])
            at = np.searchsorted(self.keys, distinct[new])
            self.keys, self.lengths = np.insert(self.keys, at, distinct[new]), np.insert(self.lengths, at, lengths)
            self.first = np.insert(self.first, at, first + len(self.ids))
            self.ids = np.concatenate([self.ids, *ids])
        return np.searchsorted(self.keys, distinct)[entry]

    def gather(self, entry: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all entries in a row, and where those of each text start, given its first entry."""
        lengths = self.lengths[entry].astype(np.int64)
        total = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[spread(self.first[entry], lengths)], total[first]


class PieceEncoder(PieceMemo):
    """Ids or token counts of whole texts, as ``encode(text, add_special_tokens=False)`` gives them."""

    def __init__(self, path: str, memo_pieces: int = MEMO_PIECES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        with open(path, encoding="utf-8") as f:
            content = f.read()
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(content)
        split = spec.get("pre_tokenizer") or {}
        added = spec.get("added_tokens") or []
        self.splits = (spec.get("normalizer") is None and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                       and not split.get("add_prefix_space") and spec["model"]["type"] == "BPE"
                       and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in added))
        self.marks = np.zeros(256, bool)
        self.marks[list(PUNCTUATION - set("".join(t["content"] for t in added).encode()))] = True
        self.starts_word = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.starts_word[i] = token.startswith("Ġ")
        super().__init__(memo_pieces)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, ranges: np.ndarray, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Plain words share a library call: only the first token of each has a space."""
        plain = [i for i, p in enumerate(pieces) if p[:1] == b" " and p.count(b" ") == 1]
        ids, lengths = [], np.zeros(len(pieces), np.int64)
        groups = [plain[a:a + _GROUP] for a in range(0, len(plain), _GROUP)]
        for group in groups:
            found = self.tokenizer.encode(b"".join(pieces[i] for i in group).decode(), add_special_tokens=False).ids
            found = np.array(found, np.uint32)
            begin = np.flatnonzero(self.starts_word[found])
            lengths[group] = np.diff(np.append(begin, len(found)))
            ids.append(found)
        alone = sorted(set(range(len(pieces))) - set(plain))
        for i, found in zip(alone, self._encode([pieces[i].decode() for i in alone])):
            lengths[i] = len(found)
            ids.append(np.array(found, np.uint32))
        order = np.array(plain + alone, np.int64)
        first = np.zeros(len(pieces), np.int64)
        first[order] = np.cumsum(lengths[order]) - lengths[order]
        return first, lengths, ids

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Memo entry of every piece in order, and each text's first piece (one more than texts)."""
        begins = np.zeros(len(data), bool)
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        if self.splits:
            begins[safe_cuts(data, self.marks)] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        return self.entries(data, starts, ends, tb.hash_ranges(data, starts, ends)), np.searchsorted(starts, offsets)

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Number of tokens of every text."""
        entry, first = self._pieces(data, offsets)
        total = np.concatenate([[0], np.cumsum(self.lengths[entry], dtype=np.int64)])
        return np.diff(total[first])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's start (one more than texts)."""
        return self.gather(*self._pieces(data, offsets))


_loaded: dict[str, PieceEncoder] = {}


def load(path: str) -> PieceEncoder:
    """The encoder of this Python worker for a file."""
    if path not in _loaded:
        _loaded.clear()
        _loaded[path] = PieceEncoder(path)
    return _loaded[path]
