"""Fill-in-the-middle: cut each text in three and move its middle part to the end, between marks.

Cuts are counted in units: characters, words or lines.  A wavelet matrix over the character classes of many texts in a
row tells how many bytes of a class stand before any byte.  Summed over the classes that begin a unit, these ranks are the number
of units before it, and bisection on that number finds the byte where a unit begins.  All texts of a slice ask at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.llm import text_bytes as tb

MARKS = ("<P>", "<S>", "<M>")
# Classes of bytes: 0 goes on with a character; 1 to 4 begin one, and with it no more, a word, a line, or both.
UNITS = {"characters": (1, 2, 3, 4), "words": (2, 4), "lines": (3, 4)}
_ADDED = {"n": T.LongType(), "form": T.StringType(), "prefix_chars": T.LongType(), "middle_chars": T.LongType(), "output": T.StringType()}


def character_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The class of every byte of texts in a row."""
    text_start = np.zeros(len(data) + 1, bool)
    text_start[offsets[:-1]] = True
    after_space, after_feed = np.ones(len(data), bool), np.ones(len(data), bool)
    after_space[1:], after_feed[1:] = tb.SPACE[data[:-1]], data[:-1] == 10
    word = (after_space | text_start[:-1]) & ~tb.SPACE[data]
    line = after_feed | text_start[:-1]
    return np.where((data & 0xC0) == 0x80, 0, 1 + word + 2 * line).astype(np.uint8)


class WaveletMatrix:
    """Ranks of small numbers: how often each stands before a position, from one bit vector per binary digit."""

    def __init__(self, values: np.ndarray, digits: int = 3):
        self.levels = []
        for digit in reversed(range(digits)):
            ones = (values >> digit & 1).astype(bool)
            packed = np.zeros((len(ones) // 64 + 1) * 8, np.uint8)
            packed[:-(-len(ones) // 8)] = np.packbits(ones, bitorder="little")
            words = packed.view(np.uint64)
            counts = np.bitwise_count(words).astype(np.int64)
            self.levels.append((digit, words, np.cumsum(counts) - counts, len(ones) - int(counts.sum())))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: int, at: np.ndarray) -> np.ndarray:
        """How often ``value`` stands before each position."""
        at = np.append(at, 0)  # the last one follows where the value's own stretch starts
        for digit, words, before, zeros in self.levels:
            below = words[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
            ones = before[at >> 6] + np.bitwise_count(below)
            at = zeros + ones if value >> digit & 1 else at - ones
        return at[:-1] - at[-1]

    def count(self, values: Sequence[int], at: np.ndarray) -> np.ndarray:
        """How many of ``values`` stand before each position."""
        return sum(self.rank(value, at) for value in values)

    def place(self, values: Sequence[int], number: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The last position in ``low`` to ``high`` with at most ``number`` of ``values`` before it."""
        while (low < high).any():
            middle = (low + high + 1) >> 1
            fits = self.count(values, middle) <= number
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low


def cut_texts(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray, unit: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text; the bytes where its two cuts are; and the characters before it, its cuts and its end.

    With n units, the remainders of two draws by n + 1 say how many stand before the cuts.
    """
    matrix, units = WaveletMatrix(character_classes(data, offsets)), UNITS[unit]
    start, end = offsets[:-1], offsets[1:]
    before = matrix.count(units, start)
    n = matrix.count(units, end) - before
    wanted = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    cuts = [np.where(k == 0, start, matrix.place(units, before + k, start, end)) for k in wanted.T]
    return n, np.array(cuts), np.array([matrix.count(UNITS["characters"], at) for at in (start, *cuts, end)])


def fill_in_middle(docs: DataFrame, unit: str = "characters", plain_percent: int = 10, suffix_first_percent: int = 20,
                   seed: int = 1, marks: Sequence[str] = MARKS) -> DataFrame:
    """``docs`` with every whole text rearranged for training to fill in its middle.

    Adds, replacing columns of these names: ``n`` (units of the text), ``form``, ``prefix_chars`` and ``middle_chars`` (their lengths
    in characters; null if plain) and ``output``.  Forms: ``plain`` leaves the text as it is; ``psm`` gives prefix, suffix and
    middle, each after its mark of ``marks`` (prefix, suffix, middle); ``spm`` starts with the suffix.  Null and empty texts, texts that hold a mark
    and ``plain_percent`` of the others are plain; of the rest ``suffix_first_percent`` are spm.  All draws come from a hash of
    ``seed`` and doc_id alone, so rows with one doc_id draw alike; a null doc_id draws as an empty one.
    """
    name = "draws"
    while name in docs.columns:
        name += "_"
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = F.array(*(F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)))
    kept = [c for c in docs.columns if c not in _ADDED]
    prefix_mark, suffix_mark, middle_mark = (m.encode() for m in marks)

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            every = tb.flat(whole["text"])[1]
            for a, b in tb.slices(every):
                batch = whole.slice(a, b - a)
                data, offsets = tb.flat(batch["text"])
                draws = batch[name].flatten().to_numpy().reshape(-1, 4)
                n, cuts, chars = cut_texts(data, offsets, draws, unit)
                marked = np.zeros(b - a, bool)
                for mark in marks:
                    marked |= pc.match_substring(batch["text"].fill_null(""), mark).to_numpy(zero_copy_only=False)
                plain = (np.diff(offsets) == 0) | marked | (draws[:, 2] % 100 >= 100 - plain_percent)
                suffix_first = draws[:, 3] % 100 < suffix_first_percent
                raw, out = data.tobytes(), []
                for start, one, two, end, as_is, spm in zip(offsets[:-1], *cuts, offsets[1:], plain, suffix_first):
                    if as_is:
                        out.append(raw[start:end])
                        continue
                    prefix, suffix = prefix_mark + raw[start:one], suffix_mark + raw[two:end]
                    out.append((suffix + prefix if spm else prefix + suffix) + middle_mark + raw[one:two])
                form = np.where(plain, "plain", np.where(suffix_first, "spm", "psm"))
                added = [pa.array(n), pa.array(form), *(pa.array(x, mask=plain) for x in np.diff(chars, axis=0)[:2]), pa.array(out, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *added], [*kept, *_ADDED])

    schema = T.StructType([*(T.StructField(c, docs.schema[c].dataType) for c in kept), *(T.StructField(c, t) for c, t in _ADDED.items())])
    return docs.select(*(F.col(f"`{c}`") for c in kept), draws.alias(name)).mapInArrow(rearrange, schema)


def restored_text(output: Column, form: Column, marks: Sequence[str] = MARKS) -> Column:
    """The text from which ``fill_in_middle`` made ``output``.  Its parts hold no marks, so the marks alone part them."""
    part = F.split(output, "|".join(f"\\Q{m}\\E" for m in marks), -1)
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output)
