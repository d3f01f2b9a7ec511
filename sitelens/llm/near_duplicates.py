"""Link documents whose sets of word shingles overlap, by adaptive multi-match prefixes.

Shingles have one order for all documents, rare ones first.  Two similar sets share a shingle in their
prefixes; if both prefixes are longer by some shingles, they share as many more.  Each document picks its
depth, the number of shared prefix shingles asked for, by the cost of the candidates it expects: the
frequencies along its prefix, from a fixed-size count of all shingles.  Two documents are compared at the
smaller of their depths.

Exact copies count as one.  In a long list of documents that share a prefix shingle, counting all pairs would
cost its square.  So the documents of long lists first meet a few hubs of their list, and then hubs of the list's
largest group.  One hub is the most typical document, whose shingles occur most often in others: of near copies of one
text, it is the least edited, and links with nearly all that link with any.  The others are picked by hash.  These
links join most of a group of near copies; after them, only
pairs that are still apart are counted and compared.  Pairs already joined can't change what is
reachable, so groups are the same as from all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.llm import text_bytes as tb
from sitelens.llm.components import components
from sitelens.llm.tables import written

SLOT_BITS = 18
MAX_DEPTH = 8
COMPARE_COST = 8
HOT_ROWS = 100_000
LONG_LIST = 16
BROADCAST_ROWS = 1_000_000
HUBS = 2


def _sets(column: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Distinct shingles of texts a to b, by text and hash, with each text's first (one more than texts)."""
    data, offsets = tb.flat(column)
    for a, b in tb.slices(offsets, 1 << 20):
        part = tb.LOWER[data[offsets[a]:offsets[b]]]
        starts, ends, first = tb.words(part, offsets[a:b + 1] - offsets[a])
        hashes, text = tb.shingles(tb.hash_ranges(part, starts, ends), first, size)
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        new = np.ones(len(text), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        yield a, b, hashes[new], np.searchsorted(text[new], np.arange(b - a + 1))


def _content(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for each set of shingles."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tb.mix(hashes), dtype=np.uint64)])
    return tb.mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def profile(docs: DataFrame, size: int) -> DataFrame:
    """Per document: doc_id, a hash of its text, n_shingles and the content number of its set."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, hashes, first in _sets(batch["text"], size):
                yield pa.RecordBatch.from_arrays([batch["doc_id"][a:b], batch["mark"][a:b], pa.array(np.diff(first)),
                                                  pa.array(_content(hashes, first))], ["doc_id", "mark", "n_shingles", "content"])

    return docs.mapInArrow(read, "doc_id long, mark long, n_shingles long, content long")


def shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How many documents' shingles fall into each of a fixed number of slots."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for _, _, hashes, _ in _sets(batch["text"], size):
                total += np.bincount((hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64), minlength=len(total))
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], ["slot", "n"])

    summed = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(1 << SLOT_BITS, np.int64)
    out[summed["slot"].to_numpy()] = summed["n"].to_numpy()
    return np.maximum(out - int(np.median(out)), 1)


def prefixes(hashes: np.ndarray, first: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, ...]:
    """Prefix shingles of all texts: text, hash, the depth from which each belongs to the prefix, and the text's depth."""
    often = counts[(hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]
    n = np.diff(first)
    text = np.repeat(np.arange(len(n)), n)
    order = np.lexsort((hashes, often, text))
    hashes, often = hashes[order], often[order]
    overlap = -(-percent * n // 100)
    base = n - overlap + 1
    total = np.concatenate([[0], np.cumsum(often)])
    cost = np.full((MAX_DEPTH, len(n)), np.inf)
    for depth in range(1, MAX_DEPTH + 1):
        able = (overlap >= depth) & (n > 0)
        scanned = total[(first[:-1] + base + depth - 1)[able]] - total[first[:-1][able]]
        cost[depth - 1, able] = scanned * (1 + COMPARE_COST / depth)
    depth = cost.argmin(axis=0) + 1
    place = np.arange(len(hashes)) - first[text]
    used = place < (base + depth - 1)[text]
    text, place = text[used], place[used]
    return text, hashes[used], place - base[text] + 2, depth[text], often[used]


def postings(docs: DataFrame, size: int, percent: int, counts: np.ndarray) -> DataFrame:
    """Prefix shingles of each content, at most once per task; hot ones are dealt over ``part``s."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)
    names = ["shingle", "part", "parts", "content", "tier", "depth", "n"]

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in batches:
            for _, _, hashes, first in _sets(batch["text"], size):
                content = _content(hashes, first)
                text, shingle, tier, depth, often = prefixes(hashes, first, shared.value, percent)
                new = np.zeros(len(content), bool)
                new[np.unique(content, return_index=True)[1]] = True
                new &= ~np.isin(content, seen)
                seen = np.concatenate([seen, content[new]])
                keep = new[text]
                text, shingle, tier, depth, often = (x[keep] for x in (text, shingle, tier, depth, often))
                parts = often // HOT_ROWS + 1
                columns = [shingle.view(np.int64), np.mod(content[text], parts), parts, content[text], tier, depth, np.diff(first)[text]]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64 if k in (0, 3) else np.int32)) for k, c in enumerate(columns)], names)

    return docs.select("text").mapInArrow(emit, "shingle long, part int, parts int, content long, tier int, depth int, n int")


def _overlaps(size: int, percent: int):
    """Keep the pairs of texts that are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = np.maximum(tb.flat(batch["left"])[1], tb.flat(batch["right"])[1])
            for a, b in tb.slices(every, 1 << 20):
                sides, sizes = [], np.zeros(b - a, np.int64)
                for side in ("left", "right"):
                    for c, d, hashes, first in _sets(batch[side][a:b], size):
                        n = np.diff(first)
                        sizes[c:d] += n
                        sides.append(np.rec.fromarrays([np.repeat(np.arange(c, d), n), hashes], names="row,hash"))
                both = np.concatenate(sides)
                order = np.lexsort((both["hash"], both["row"]))
                both = both[order]
                same = both["row"][1:][both[1:] == both[:-1]]
                common = np.bincount(same, minlength=b - a)
                linked = np.flatnonzero((100 * common >= percent * (sizes - common)) & (common > 0)) + a
                yield batch.select(["a", "b"]).take(pa.array(linked))

    return compare


def _small(ids: DataFrame) -> DataFrame:
    """A table of ids, to be broadcast if it has at most ``BROADCAST_ROWS`` rows, so that texts it picks needn't be shuffled."""
    ids = written(ids, "ids")
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def _compare(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links among ``pairs`` (a, b).  The text of b, often the same for many pairs, travels to a."""
    pairs = written(pairs, "pairs")
    texts = texts.join(_small(pairs.select(F.col("a").alias("content")).union(pairs.select("b")).distinct()), "content", "left_semi")
    right = pairs.join(texts.select(F.col("content").alias("b"), F.col("text").alias("right")), "b")
    return right.join(texts.select(F.col("content").alias("a"), F.col("text").alias("left")), "a").select(
        "a", "b", "left", "right").mapInArrow(_overlaps(size, percent), "a long, b long")


def _spanning(active: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Lists whose documents are not all in one group yet: each row's group, and the list's largest one."""
    root = F.col("content")
    if groups is not None:
        active, root = active.join(groups.withColumnRenamed("node", "content"), "content", "left"), F.coalesce("root", "content")
    rows = active.withColumn("root", root)
    sizes = rows.groupBy("shingle", "root").agg(F.count("*").alias("size"))
    main = sizes.groupBy("shingle").agg(F.max(F.struct("size", "root")).alias("main"), F.count("*").alias("groups"))
    return rows.join(main.where("groups > 1").select("shingle", F.col("main.root").alias("main"), F.col("main.size").alias("size")), "shingle")


def _typical(long: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """Add ``typical`` to the rows of long lists: in how many of their documents a shingle of this one occurs, on average."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, hashes, first in _sets(batch["text"], size):
                content = batch["content"].take(pa.array(np.repeat(np.arange(a, b), np.diff(first))))
                yield pa.RecordBatch.from_arrays([content, pa.array(hashes.view(np.int64))], ["content", "shingle"])

    shingles = texts.join(_small(long.select("content").distinct()), "content", "left_semi").select("content", "text").mapInArrow(
        read, "content long, shingle long")
    often = _small(shingles.groupBy("shingle").agg(F.count("*").alias("often")).where("often > 1"))
    return long.join(_small(shingles.join(often, "shingle").groupBy("content").agg(F.sum("often").alias("often"))), "content").withColumn(
        "typical", F.col("often") / F.col("n")).drop("often")


def _to_hubs(rows: DataFrame, seed: int, percent: int) -> DataFrame:
    """Pairs of each document outside its list's largest group with a few of that group; of any, before there are groups.

    A near copy meets the same hub in most of its lists, so only pairs that share a third of the shortest prefix are compared.  Others
    that are similar all the same stay apart for now.
    """
    picks = [F.min(F.struct(F.xxhash64("content", F.lit(seed + k)), "content"))["content"] for k in range(HUBS)]
    picks.append(F.max(F.struct("typical", "content"))["content"])
    hubs = rows.where("root = main or size = 1").groupBy("shingle").agg(F.array_distinct(F.array(*picks)).alias("hubs"))
    pairs = rows.where("root <> main or size = 1").select("shingle", "content", "n").join(hubs, "shingle").select(
        F.col("content").alias("a"), "n", F.explode("hubs").alias("b")).where("a <> b")
    return pairs.groupBy("a", "b").agg(F.count("*").alias("shared"), F.first("n").alias("n")).where(
        F.col("shared") * 300 >= F.col("n") * (100 - percent)).select("a", "b")


def _apart(rows: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs of different groups that share enough prefix shingles.

    In each list, documents outside the largest group meet all others but their own group's.  The smaller set of a
    pair needs a larger part in common, so a shorter prefix of it does.  Shingles beyond the prefixes can
    add a known number at most to what the pair shares; with less than the rest, it is no candidate.
    """
    def overlap(n: Column) -> Column:
        return F.ceil(n * percent / 100)

    def overlap_as_smaller(n: Column) -> Column:
        return F.ceil(n * (2 * percent) / (100 + percent))

    x, y = rows.where("root <> main").alias("x"), rows.alias("y")
    depth, small, large = F.least("x.depth", "y.depth"), F.least("x.n", "y.n"), F.greatest("x.n", "y.n")

    def within(side: str) -> Column:
        n = F.col(f"{side}.n")
        return F.col(f"{side}.tier") + F.when(n == small, overlap_as_smaller(n) - overlap(n)).otherwise(0) <= depth

    met = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.root") != F.col("y.root"))
                 & ((F.col("y.root") == F.col("y.main")) | (F.col("x.content") < F.col("y.content")))
                 & (small * 100 >= large * percent) & within("x") & within("y"))
    beyond = F.greatest(overlap_as_smaller(small), overlap(large))
    needed = F.ceil((small + large) * percent / (100 + percent)) - beyond + depth
    return (met.groupBy(F.least("x.content", "y.content").alias("a"), F.greatest("x.content", "y.content").alias("b"))
            .agg(F.count("*").alias("shared"), F.min(F.greatest(depth, needed)).alias("needed")).where("shared >= needed").select("a", "b"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id that links reach from it.

    Words are runs without ASCII white space, with A-Z in lower case.  A document's set holds its distinct runs of
    ``size`` words, or all its words as one if it has fewer.  Documents link when the sets' intersection is
    at least ``percent`` hundredths of their union.  Null, empty and blank texts have no shingles and no links.  Rows with
    one doc_id share its component; a null doc_id is never a component's smallest.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("mark", F.xxhash64("text"))
    known = written(profile(docs, size), "shingle-sets")
    same = Window.partitionBy("shingle", "part")
    active = written(postings(docs, size, percent, shingle_counts(docs, size)).withColumn("first", F.min("content").over(same))
                     .withColumn("last", F.max("content").over(same)).withColumn("listed", F.count("*").over(same))
                     .where("first <> last or parts > 1").drop("first", "last", "part").distinct(), "shared-shingles")
    classes = known.where("n_shingles > 0").groupBy("content").agg(F.min("doc_id").alias("doc_id"))
    first = known.where("n_shingles > 0").groupBy("content").agg(F.min(F.struct(F.coalesce("doc_id", F.lit(0)).alias("id"), "mark")).alias("first"))
    needed = _small(first.join(active.select("content").distinct(), "content").select("content", "first.*"))
    texts = written(docs.withColumn("id", F.coalesce("doc_id", F.lit(0))).join(needed, ["id", "mark"]).select("content", "text"), "shared-texts")
    long, links, groups = active.where((F.col("listed") >= LONG_LIST) | (F.col("parts") > 1)), None, None
    long = written(_typical(long, texts, size), "long-lists")
    for step in range(2):
        found = written(_compare(_to_hubs(_spanning(long, groups), step * HUBS, percent), texts, size, percent), "links")
        links = found if links is None else links.union(found)
        groups = components(links)
    more = written(_compare(_apart(written(_spanning(active, groups), "apart"), percent), texts, size, percent), "links")
    groups = components(links.union(more)).withColumnRenamed("node", "content")
    roots = classes.join(groups, "content", "left").withColumn("root", F.coalesce("root", "content"))
    smallest = roots.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = roots.join(smallest, "root").select("content", "component_id")
    key = F.when(F.col("n_shingles") > 0, F.col("content")).otherwise(F.xxhash64("doc_id"))
    return (known.withColumn("content", key).join(found, "content", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id")))
