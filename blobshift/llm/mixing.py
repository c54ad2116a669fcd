"""Mixing sources to target weights, on a low-discrepancy schedule.

Every source's documents are shuffled and laid end to end, and the line is cut
into blocks of equal word counts. The mix is a row of slots, each filled by one
block. Slot i belongs to the source that the i-th golden-ratio point falls on
when the sources share the unit interval by weight, so any stretch of the mix
holds every source in nearly its share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blobshift.llm.frames import in_row, out_of_row, save
from blobshift.operators.ranges import number_within

#: Points lie on a grid of 2^31; the step is the odd number nearest to the golden section of that.
GRID, STEP = 1 << 31, 1_327_217_885

WORD_BREAK = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Share the sum of ``sizes`` by weight; a source gets at most ``most`` times its size.

    What a source can't take is shared among the others, again by weight.
    """
    out, left, rest = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while left:
        unit = rest / sum(weights[i] for i in left)
        full = {i for i in left if unit * weights[i] >= most * sizes[i]}
        for i in full or left:
            out[i] = float(most * sizes[i]) if full else unit * weights[i]
            rest -= out[i]
        left -= full or left
    return out


@dataclass
class Source:
    """One source's line of documents: its length, what the mix takes, and the blocks that makes."""

    words: int
    take: int
    block: int

    @property
    def blocks(self) -> int:
        return -(-self.words // self.block)

    @property
    def slots(self) -> int:
        if not self.words:
            return 0
        rounds, more = divmod(self.take, self.words)
        return rounds * self.blocks + -(-more // self.block)


def points_below(edges: np.ndarray, n: int) -> np.ndarray:
    """How many of the first ``n`` points lie below each of ``edges``."""

    def whole_steps(more: int) -> int:
        """The sum of ``(i * STEP + more) // GRID`` over the first ``count`` numbers i, by Euclid's algorithm."""
        total, size, grid, step = 0, count, GRID, STEP
        while size:
            total += size * (size - 1) // 2 * (step // grid) + size * (more // grid)
            step, more = step % grid, more % grid
            size, more = divmod(step * size + more, grid)
            grid, step = step, grid
        return total

    cycles, count = divmod(n, GRID)  # a cycle has every point of the grid once
    none = whole_steps(0) + count
    return np.array([cycles * e + none - whole_steps(GRID - e) for e in edges.tolist()], dtype="int64")


def schedule(spark, sources: list[Source]) -> DataFrame:
    """The slots of the mix: ``slot``, ``group`` (the source's number), ``block`` and ``room``.

    A source's blocks fill its slots in turn, again and again. ``room`` is how
    many words of its line the mix still takes when it begins anew.

    The points give a source a few slots more or less than it needs. Extra
    ones are left out, and missing ones follow at the end of the mix.

    How many slots a source has before any place follows from the points alone.
    So each task numbers its own, and no slot is moved to be counted.
    """
    need, words, take, blocks = np.array([(s.slots, s.words, s.take, s.blocks) for s in sources], dtype="int64").reshape(-1, 4).T
    total = int(need.sum())
    edges = (np.cumsum(need) / max(total, 1) * GRID).astype("int64")

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            slot = rows["id"].to_numpy()
            if not len(slot):
                continue
            group = np.searchsorted(edges, (slot % GRID) * STEP % GRID, side="right")
            nth = np.diff(points_below(edges, int(slot[0])), prepend=0)[group] + pd.Series(group).groupby(group).cumcount().to_numpy()
            if slot[-1] == total - 1:
                dealt = np.diff(points_below(edges, total), prepend=0)
                short = np.maximum(need - dealt, 0)
                late = np.repeat(np.arange(len(need)), short)
                more = dealt[late] + pd.Series(late).groupby(late).cumcount().to_numpy()
                slot, group, nth = np.append(slot, total + more), np.append(group, late), np.append(nth, more)
            there = nth < need[group]
            slot, group, nth = slot[there], group[there], nth[there]
            turn, block = np.divmod(nth, blocks[group])
            yield pd.DataFrame({"slot": slot, "group": group, "block": block, "room": take[group] - turn * words[group]})

    return spark.range(total).mapInPandas(deal, "slot bigint, group bigint, block bigint, room bigint")


def mix_sources(
    docs: DataFrame,
    size: Column,
    weight: Callable[[int, str | None], float] = lambda place, source: 1.0,
    most: int = 3,
    block_words: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """How much of every document a mix of ``docs`` takes, as large as all of them.

    ``docs`` has ``doc_id`` and ``source``; ``size`` is a document's words.
    ``weight`` gives a source's weight from its place in code-point order (null
    comes last) and its name. No source is taken more than ``most`` times over.

    Returns the columns of ``docs`` with ``size``, ``source_size``, ``target``
    (what the source should give), ``taken`` (the words the mix takes of the
    document, repeats counted) and ``first_slot`` (the earliest place in the
    mix, null where nothing is taken). Only the last document that a source
    gives is cut; all others are taken whole, as often as the mix needs.
    The same rows give the same mix. Empty documents are taken 0 words of.

    One row per source comes to the driver. Documents of one source are
    numbered and joined in many tasks, so one may hold most of the corpus.
    """
    spark = docs.sparkSession
    key = F.coalesce(F.concat(F.lit("+"), "source"), F.lit(""))
    kept = save(
        in_row(docs, F.monotonically_increasing_id().alias("id"), key.alias("source"), size.cast("long").alias("size"),
               F.xxhash64(F.lit(seed), "doc_id").alias("draw"), F.col("doc_id").cast("string").alias("name")),
        "mix-documents",
    )
    found = {r["source"]: r["words"] or 0 for r in kept.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    names = sorted(found, key=lambda s: (s == "", s))
    sizes = [found[s] for s in names]
    wanted = targets(sizes, [weight(i, s[1:] or None) for i, s in enumerate(names)], most)
    sources = [Source(n, min(round(t), most * n), block_words) for n, t in zip(sizes, wanted, strict=True)]
    plan = spark.createDataFrame(
        [(s, i, n, t) for i, (s, n, t) in enumerate(zip(names, sizes, wanted, strict=True))],
        "source string, group bigint, source_size bigint, target double",
    )

    line = number_within(kept.select("id", "source", "size", "draw", "name"), ["source"], ["draw", "name", "size"], size="size")
    last_block = F.floor((F.col("offset") + F.col("size") - 1) / block_words)
    pieces = (
        line.where("size > 0").join(F.broadcast(plan), "source")
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("offset") / block_words), last_block)))
        .withColumn("start", F.greatest("offset", F.col("block") * block_words))
        .withColumn("stop", F.least(F.col("offset") + F.col("size"), (F.col("block") + 1) * block_words))
        .select("group", "block", "id", "start", "stop")
    )
    taken = (
        schedule(spark, sources).join(pieces, ["group", "block"])
        .withColumn("words", F.least("stop", "room") - F.col("start"))
        .where("words > 0")
        .groupBy("id").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    )
    out = kept.join(F.broadcast(plan), "source").join(taken, "id", "left")
    return out_of_row(
        out, size=F.col("size"), source_size=F.col("source_size"), target=F.col("target"),
        taken=F.coalesce("taken", F.lit(0)), first_slot=F.col("first_slot"),
    )


def first_words(text: Column, n: Column) -> Column:
    """``text`` up to the end of its ``n``-th word."""
    start = F.ltrim(text, F.lit(" \t\n\x0b\f\r"))
    parts = F.split(start, WORD_BREAK, (n + 1).cast("int"))
    rest = F.when(F.size(parts) > n, F.length(F.element_at(parts, -1))).otherwise(0)
    return F.rtrim(F.left(start, F.length(start) - rest), F.lit(" \t\n\x0b\f\r"))


def write_out(mixed: DataFrame) -> DataFrame:
    """The documents that ``mix_sources`` takes: one row per copy, the cut one shortened."""
    whole, more = F.floor(F.col("taken") / F.col("size")), F.col("taken") % F.col("size")
    lengths = F.concat(F.array_repeat(F.col("size"), whole.cast("int")), F.when(more > 0, F.array(more)).otherwise(F.array()))
    copies = in_row(mixed.where("taken > 0"), F.explode(lengths).alias("words"))
    text = F.when(F.col("words") == F.col("row.size"), F.col("row.text")).otherwise(first_words(F.col("row.text"), F.col("words")))
    return out_of_row(copies, text=text)
