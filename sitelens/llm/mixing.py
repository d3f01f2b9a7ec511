"""Mix sources to target weights by Pareto order sampling, in DataFrame operations only.

Each source gets a target in words, and its documents expected copies that add up to it.  Longer texts count for more:
a document weighs as much as its number of words has binary digits.  The whole part of the expected copies is certain, and
the fraction is the document's chance of one more.  Pareto order sampling ranks documents by the odds of a keyed random number
over the odds of that chance and takes the lowest ranks until the words are reached.  The cut in a
source's ranking is found by narrowing cells of the rank (sums per cell combine before the shuffle), so
a source of any size is never sorted or summed in one task; documents then compare their rank with the
small table of cuts where they stand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"
CELLS = 1024
LEVELS = 2


def _with_level(rows: DataFrame, within: Sequence[str]) -> DataFrame:
    """Add the ``level``, in words per weight, at which ``rows`` share out ``words``; null if every row is full.

    Each row takes its weight times the level, but ``most`` at most.  Filling rows in order of ``ratio``, most over weight, settles
    all of them in one pass: each is full if it is at or below the level that the words left would reach.
    """
    whole, order = Window.partitionBy(*within), Window.partitionBy(*within).orderBy("ratio", "place")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("words") - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (rows.withColumn("level", F.try_divide(left, weight))
            .withColumn("level", F.min(F.when(F.col("ratio") > F.col("level"), F.struct("ratio", "place", "level"))).over(whole)["level"]))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_copies: int) -> DataFrame:
    """Target words per source.

    ``sizes`` has source and source_size.  The weights repeat over the sources in code point order, null
    last, and divide ``share`` times all words.  No target exceeds ``max_copies`` times its source; what a
    full source can't take goes to the others by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    rows = (sizes.withColumn("place", place).withColumn("weight", weight)
            .withColumn("words", F.sum("source_size").over(Window.partitionBy()) * share)
            .withColumn("most", F.col("source_size") * float(max_copies))
            .withColumn("ratio", F.col("most") / F.col("weight")))
    return (_with_level(rows, []).withColumn("target", F.least("most", F.coalesce(F.col("weight") * F.col("level"), "most")))
            .select("source", "source_size", "target"))


def _digits(size: Column) -> Column:
    """Binary digits of a number of words: a document's weight within its source."""
    return F.length(F.bin(size))


def _whole_and_odds(digits: Column, level: Column, max_copies: int) -> tuple[Column, Column]:
    """Certain copies of a document, and the odds of one more: 0 where its expected copies are whole but for rounding."""
    expected = F.least(F.lit(float(max_copies)), digits * level)
    whole = F.floor(expected + 1e-9)
    part = F.greatest(expected - whole, F.lit(0.0))
    return whole, part / (1 - part)


def _rank(doc_id: Column, odds: Column, seed: int) -> Column:
    """Random odds over inclusion odds, mapped into 0 to 1 in the same order; null where nothing is sampled."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + 0.5) / float(1 << 53)
    rank = F.try_divide(u / (1 - u), odds)
    return rank / (1 + rank)


def source_levels(sized: DataFrame, weights: Sequence[float], share: float, max_copies: int) -> DataFrame:
    """Per source: its words and target, the expected copies per digit (``level``), and the words left to sample."""
    classes = written(sized.groupBy("source", _digits(F.col("size")).alias("place")).agg(F.sum("size").alias("size")), "mix-classes")
    targets = source_targets(classes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_copies)
    rows = (classes.alias("k").join(targets.alias("t"), F.col("k.source").eqNullSafe(F.col("t.source")))
            .select("t.*", "place", "size", F.col("target").alias("words"), (F.col("place") * F.col("size")).alias("weight"),
                    (F.col("size") * float(max_copies)).alias("most"), (float(max_copies) / F.col("place")).alias("ratio")))
    full = F.when(F.col("source_size") > 0, float(max_copies)).otherwise(0.0)
    rows = _with_level(rows, ["source"]).withColumn("level", F.coalesce("level", full))
    whole, _ = _whole_and_odds(F.col("place"), F.col("level"), max_copies)
    return rows.groupBy("source", "source_size", "target", "level").agg((F.first("target") - F.sum(whole * F.col("size"))).alias("left"))


def source_cuts(sized: DataFrame, levels: DataFrame, max_copies: int, seed: int) -> DataFrame:
    """Per source: its level, and the last (rank, doc_id) that the sample takes."""
    cuts = written(levels.withColumn("cell", F.lit(0).cast("long")), "mix-cuts")
    cells = 1
    by_rank = Window.partitionBy("source").orderBy("rank", "doc_id")
    for _ in range(LEVELS):
        inside = _inside(sized, cuts, cells, max_copies, seed)
        cells *= CELLS
        summed = (inside.groupBy("source", "left", F.floor(F.col("rank") * cells).alias("cell"))
                  .agg(F.sum("size").alias("words"))
                  .withColumn("end", F.sum("words").over(Window.partitionBy("source").orderBy("cell"))))
        found = (summed.where(F.col("end") > F.col("left")).groupBy("source")
                 .agg(F.min_by(F.struct("cell", (F.col("left") - F.col("end") + F.col("words")).alias("left")), "cell").alias("at")))
        cuts = written(cuts.drop("left", "cell").alias("c")
                       .join(found.alias("f"), F.col("c.source").eqNullSafe(F.col("f.source")), "left")
                       .select("c.*", F.coalesce("f.at.left", F.lit(0.0)).alias("left"),
                               F.coalesce("f.at.cell", F.lit(cells)).alias("cell")), "mix-cuts")
    end = F.sum("size").over(by_rank.rowsBetween(Window.unboundedPreceding, 0))
    last = (_inside(sized, cuts, cells, max_copies, seed).withColumn("end", end)
            .where(F.col("end") - F.col("size") / 2 <= F.col("left"))
            .groupBy("source").agg(F.max(F.struct("rank", "doc_id")).alias("last")))
    return written(cuts.alias("c").join(last.alias("l"), F.col("c.source").eqNullSafe(F.col("l.source")), "left").select(
        "c.source", "c.source_size", "c.target", "c.level",
        F.coalesce(F.col("l.last.rank"), F.col("c.cell") / float(cells)).alias("last_rank"),
        F.col("l.last.doc_id").alias("last_id")), "mix-cuts")


def _inside(sized: DataFrame, cuts: DataFrame, cells: int, max_copies: int, seed: int) -> DataFrame:
    """Documents whose rank lies in their source's current cell."""
    cuts = cuts.select(F.col("source").alias("of"), "level", "left", "cell")
    _, odds = _whole_and_odds(_digits(F.col("size")), F.col("level"), max_copies)
    return (sized.join(cuts, F.col("source").eqNullSafe(F.col("of"))).withColumn("rank", _rank(F.col("doc_id"), odds, seed))
            .where(F.floor(F.col("rank") * cells) == F.col("cell")).select("source", "doc_id", "size", "rank", "left"))


def _copies(doc_id: Column, size: Column, max_copies: int, seed: int) -> Column:
    """Copies of a document, from its source's cut: the certain ones, and one more up to the last rank taken."""
    whole, odds = _whole_and_odds(_digits(size), F.col("level"), max_copies)
    rank, last = _rank(doc_id, odds, seed), F.col("last_rank")
    taken = (rank < last) | ((rank == last) & F.coalesce(doc_id <= F.col("last_id"), doc_id.isNull()))
    return whole + F.when(taken, 1).otherwise(0)


def _size(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def plan_mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_copies: int = 2,
             seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Words of every document (doc_id, source, size) and the cut of every source.

    Null and empty texts have no words and the chances of the shortest texts; a source without any words is left out.  Null is a source
    of its own.  Rows that share a doc_id, or have none, share their random number.
    """
    sized = written(docs.select("doc_id", "source", _size(F.col("text")).alias("size")), "mix-sizes")
    return sized, source_cuts(sized, source_levels(sized, weights, share, max_copies), max_copies, seed)


def mix_report(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_copies: int = 2,
               seed: int = 17) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes of it."""
    sized, cuts = plan_mix(docs, weights, share, max_copies, seed)
    cuts = cuts.withColumnRenamed("source", "of")
    return (sized.join(cuts, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * _copies(F.col("doc_id"), F.col("size"), max_copies, seed)).alias("taken")))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_copies: int = 2,
                  seed: int = 17, number: str | None = None) -> DataFrame:
    """The mixed documents: every row as often as the mix takes it, with the columns of ``docs``.

    ``number`` names a further column, which tells a document's copies apart: 0 for the first, 1 for the next.
    """
    _, cuts = plan_mix(docs, weights, share, max_copies, seed)
    rows = docs.select(F.struct("*").alias("d"), _size(F.col("text")).alias("size"))
    return (rows.join(cuts, F.col("d.source").eqNullSafe(F.col("source")))
            .withColumn("copies", _copies(F.col("d.doc_id"), F.col("size"), max_copies, seed).cast("int")).where("copies > 0")
            .select("d", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")).select("d.*", *([F.col("copy").alias(number)] if number else [])))
