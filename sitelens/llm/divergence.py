"""Audit how sources differ in the words they use, by bitmaps of terms per count.

A term's share in a source depends on its count alone, so two sources differ by the same amount for all terms that have the
same two counts.  Terms are numbered within shards, and each source keeps a bit set of the terms for every count that occurs.  The
AND of two sets, one from each source, has one bit per term with those counts; the number of bits times the amount
is what these terms add.  Terms that a source lacks are the complement of its sets.  Numbers go by frequency, so 64 neighbours have few counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.llm import text_bytes as tb
from sitelens.llm.tables import broadcast_if_small, written

SCALE = 1_000_000_000
SHARD_ROWS = 200_000
_NO_LETTER = np.zeros(256, bool)
_NO_LETTER[[*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each term per lang and source, and how many ``docs`` hold it, summed up in part.

    Terms are runs of ASCII letters and characters beyond ASCII; A-Z count as lower case.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = tb.flat(batch["text"])[1]
            for a, b in tb.slices(every, 16 << 20):
                data, offsets = tb.flat(batch["text"][a:b])
                data = tb.LOWER[data]
                names = [batch[c][a:b].dictionary_encode() for c in ("lang", "source")]
                lang, source = (x.indices.to_numpy().astype(np.uint64) for x in names)
                starts, ends, first = tb.words(data, offsets, _NO_LETTER)
                doc = np.repeat(np.arange(b - a), np.diff(first))
                term = tb.hash_ranges(data, starts, ends)
                key = term + tb.mix((lang << np.uint64(32)) + source + np.uint64(1))[doc]
                once = np.unique(term + tb.mix(doc + 1), return_index=True)[1]
                _, where, n = np.unique(key, return_index=True, return_counts=True)
                holders = np.unique(key[once], return_counts=True)[1]
                raw = data.tobytes()
                texts = pa.array([raw[i:j] for i, j in zip(starts[where], ends[where])], pa.binary()).cast(pa.string())
                at = pa.array(doc[where])
                yield pa.RecordBatch.from_arrays([batch["lang"][a:b].take(at), batch["source"][a:b].take(at), texts, pa.array(n), pa.array(holders)],
                                                 ["lang", "source", "term", "n", "docs"])

    return docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def _kept_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """Counts per lang, source and term, for terms in at least ``min_docs`` documents of the lang.

    ``lang_n`` is the term's count in the lang; ``first`` marks one row per lang and term.  One shuffle by lang and term serves all sums.
    """
    counts = count_terms(docs).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    same = Window.partitionBy("lang", "term")
    return (counts.withColumn("lang_n", F.sum("n").over(same)).withColumn("lang_docs", F.sum("docs").over(same))
            .withColumn("first", F.row_number().over(same.orderBy("source")) == 1)
            .where(F.col("lang_docs") >= min_docs).drop("docs", "lang_docs"))


def _pair_values(key: tuple, rows: pa.Table, groups: pa.Table) -> pa.Table:
    """For one shard of a lang's terms, what they add to the distance of every source from every other one."""
    order = pc.sort_indices(groups["source"])
    groups = groups.take(order)
    sources, room = groups["source"].combine_chunks(), (groups["total"].to_numpy() + groups["terms"].to_numpy())
    out = np.zeros((len(sources), len(sources)), np.int64)
    if len(rows):
        source = pc.index_in(rows["source"], value_set=sources).to_numpy().astype(np.int64)
        term, n = rows["number"].to_numpy().astype(np.int64) - 1, rows["n"].to_numpy()
        word, size = term >> 6, int(term.max()) + 1
        order = np.lexsort((n, source, word))
        word, source, n, bit = word[order], source[order], n[order], np.uint64(1) << (term[order] & 63).astype(np.uint64)
        new = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (source[1:] != source[:-1]) | (n[1:] != n[:-1])))
        word, source, n, bits = word[new], source[new], n[new], np.bitwise_or.reduceat(bit, new)
        words = -(-size // 64)
        absent = np.full((words, len(sources)), ~np.uint64(0))
        if size % 64:
            absent[-1] = (np.uint64(1) << np.uint64(size % 64)) - np.uint64(1)
        np.bitwise_and.at(absent, (word, source), ~bits)
        word = np.concatenate([word, np.repeat(np.arange(words), len(sources))])
        source = np.concatenate([source, np.tile(np.arange(len(sources)), words)])
        n, bits = np.concatenate([n, np.zeros(absent.size, np.int64)]), np.concatenate([bits, absent.reshape(-1)])
        order = np.lexsort((source, word))
        source, bits, share = source[order], bits[order], (1 + SCALE * (n + 1) // room[source])[order]
        ends = np.searchsorted(word[order], np.arange(words + 1))
        for a, b in zip(ends[:-1], ends[1:]):
            p, q = share[a:b, None], share[None, a:b]
            cells = np.bitwise_count(bits[a:b, None] & bits[None, a:b]) * ((p - q) * (p - q) // q)
            first = np.searchsorted(source[a:b], np.arange(len(sources)))
            out += np.add.reduceat(np.add.reduceat(cells, first, axis=0), first, axis=1)
    one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
    lang = pa.array([key[0].as_py()] * len(one), pa.string())
    return pa.table([lang, sources.take(pa.array(one)), sources.take(pa.array(other)), pa.array(out[one, other])], ["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """Distances between the sources of each lang, and the terms that set each source apart.

    A lang keeps the terms in at least ``min_docs`` of its documents, V in number.  A source gives each the share 1 + floor(10^9 (count + 1) /
    (N + V)), N its count of all kept terms; so does the lang as a whole.  Shares p and q differ by floor((p - q)^2 / q).  Rows of part ``pair``: for each
    other source (``item``) of the lang, the sum over all kept terms.  Part ``term``: the ``top`` terms of the source with a larger share than in
    the lang.  ``rank`` goes from 1 per source and part, largest ``value`` first, then by item.  Null text, lang and source count as empty.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = written(_kept_terms(docs, min_docs), "kept-terms")
    langs = broadcast_if_small(written(kept.groupBy("lang").agg(
        F.sum("n").alias("lang_total"), F.count_if("first").alias("terms"), F.ceil(F.count("*") / SHARD_ROWS).alias("shards")), "lang-totals"))
    groups = (docs.select("lang", "source").distinct().join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(langs, "lang", "left").na.fill(0, ["total", "lang_total", "terms"]).na.fill(1, ["shards"]))
    groups = broadcast_if_small(written(groups, "source-totals"))

    shard = F.pmod(F.xxhash64("term"), F.col("shards")).alias("shard")
    by_count = Window.partitionBy("lang", "shard").orderBy("lang_n", "term")
    rows = (kept.join(langs.select("lang", "shards"), "lang").select("lang", shard, "source", "term", "lang_n", "n").repartition("lang", "shard")
            .select("lang", "shard", "source", "n", F.dense_rank().over(by_count).alias("number")))
    every = groups.select("lang", "source", "total", "terms", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("shard"))
    pairs = (rows.groupBy("lang", "shard").cogroup(every.groupBy("lang", "shard"))
             .applyInArrow(_pair_values, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    def share(n: str, total: str) -> Column:
        return F.expr(f"1 + ({SCALE}L * ({n} + 1)) div ({total} + terms)")

    terms = (kept.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), share("n", "total").alias("p"), share("lang_n", "lang_total").alias("q"))
             .where("p > q").select("lang", "source", "item", F.expr("((p - q) * (p - q)) div q").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).withColumn("rank", rank).select(columns)
            .union(terms.withColumn("part", F.lit("term")).withColumn("rank", rank).where(F.col("rank") <= top).select(columns)))
