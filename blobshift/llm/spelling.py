"""Grouping spelling variants: words one edit apart, found by composing finite-state machines.

A minimal acceptor of the vocabulary, a transducer that makes one edit, and the
acceptor again, composed, accept exactly the pairs of words that one inserted,
deleted or replaced character tells apart. Up to the edit both copies of the
acceptor are in the same state; after it they are in two and read the same
characters.

One edit leaves at least one half of a word as it is. So the composition is
split by the state that a shared half leads to: words that share it meet in one
task, which builds the acceptor of their other halves only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from os.path import commonprefix

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blobshift.llm.frames import save
from blobshift.llm.line_dedup import LOWER, UPPER

#: Characters of words: ASCII letters and those of Latin-1.
LETTERS = r"[A-Za-zÀ-ÿ]+"

#: Words that share more letters with so many others are dealt out by more of them.
CROWD = 20_000

SHARED = ["size", "front", "back"]
NEAR = "word string, near string, near_n bigint"

#: Characters read so far, last first: (character, what came before).
Spelt = tuple[str, "Spelt"] | None


def words_of(text: Column) -> Column:
    """The maximal runs of ``LETTERS`` in a text; null has none."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0)), F.array().cast("array<string>"))


def lower_ascii(word: Column) -> Column:
    """``word`` with A-Z in lower case and all else as it is."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def count_words(words: DataFrame, least_chars: int = 5, least_times: int = 3) -> DataFrame:
    """``word`` and ``n``, how often it occurs in the ``word`` column; short and rare ones are left out."""
    counted = words.where(F.length("word") >= least_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= least_times)


def acceptor(words: Iterable[str]) -> list[tuple[bool, tuple[tuple[str, int], ...]]]:
    """The smallest acceptor of sorted, distinct ``words``.

    A state says whether a word can end in it, and where each character leads. The last state is the first to read.
    """
    states, numbers = [], {}
    path, last = [[False, []]], ""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            ends, arcs = path.pop()
            state = (ends, tuple(arcs))
            if state not in numbers:
                numbers[state] = len(states)
                states.append(state)
            path[-1][1].append((last[len(path) - 1], numbers[state]))

    for word in words:
        shared = len(commonprefix([last, word]))
        close(shared)
        path += [[False, []] for _ in range(shared, len(word))]
        path[-1][0], last = True, word
    close(0)
    return [*states, (path[0][0], tuple(path[0][1]))]


def spell(spelt: Spelt) -> str:
    out = []
    while spelt:
        char, spelt = spelt
        out.append(char)
    return "".join(reversed(out))


def one_edit_pairs(words: list[str]) -> Iterator[tuple[str, str]]:
    """All pairs of sorted, distinct ``words`` that differ by one edit, each once and the shorter word first."""
    states = acceptor(words)
    endings: dict[tuple[int, int, str], list[str]] = {}

    def both(a: int, b: int, new: str = "") -> list[str]:
        """What can be read to an end from ``a`` and ``b``; from ``a`` it doesn't begin with ``new``.

        A character added next to an equal one gives the same word on either side of it, so one side is enough.
        """
        if (a, b, new) not in endings:
            found, todo = [], [(a, b, new, None)]
            while todo:
                p, q, but, spelt = todo.pop()
                if states[p][0] and states[q][0]:
                    found.append(spell(spelt))
                there = dict(states[q][1])
                todo += [(to, there[c], "", (c, spelt)) for c, to in states[p][1] if c in there and c != but]
            endings[a, b, new] = found
        return endings[a, b, new]

    unedited: list[tuple[int, Spelt]] = [(len(states) - 1, None)]
    while unedited:
        state, spelt = unedited.pop()
        arcs = states[state][1]
        for i, (char, to) in enumerate(arcs):
            unedited.append((to, (char, spelt)))
            added = both(state, to, char)
            replaced = [(other, both(to, end)) for other, end in arcs[i + 1 :]]
            if added or any(tails for _, tails in replaced):
                head = spell(spelt)
                yield from ((head + tail, head + char + tail) for tail in added)
                yield from ((head + char + tail, head + other + tail) for other, tails in replaced for tail in tails)


def deal(words: DataFrame) -> DataFrame:
    """Each row twice: once for an edit in the second half of ``middle``, once for one in the first.

    The other half moves to ``front`` or ``back``, the letters that words must share to meet. ``size`` is the length
    of the shorter word of a pair, so that words of two lengths are halved at the same place.
    """
    half = F.floor((F.col("size") - F.length("front") - F.length("back")) / 2).cast("int")
    kept = (F.length("middle") - half).cast("int")
    first = F.struct(F.concat("front", F.left("middle", half)).alias("front"), "back", F.right("middle", kept).alias("middle"))
    second = F.struct("front", F.concat(F.right("middle", half), "back").alias("back"), F.left("middle", kept).alias("middle"))
    return words.select("size", "n", F.explode(F.array(first, second)).alias("cut")).select("size", "n", "cut.*")


def near_words(counts: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Every ``word`` with each word ``near`` it, one edit away, and that one's count ``near_n``.

    ``counts`` has distinct words and their ``n``. Where more than ``crowd`` words share a half, they are dealt out again
    by half of what they don't share, until few enough meet or all but one letter is shared. No pair is lost by that.
    """
    sizes = F.explode(F.array(F.length("word"), F.length("word") - 1))
    whole = counts.select(sizes.alias("size"), F.lit("").alias("front"), F.lit("").alias("back"), F.col("word").alias("middle"), "n")
    waiting, ready = save(deal(whole), "halves"), []
    while True:
        apart = F.col("size") - F.length("front") - F.length("back") > 1
        crowded = waiting.where(apart).groupBy(*SHARED).count().where(F.col("count") > crowd).select(*SHARED)
        if crowded.isEmpty():
            break
        ready.append(waiting.join(crowded, SHARED, "left_anti"))
        waiting = save(deal(waiting.join(crowded, SHARED, "left_semi")), "halves")
    for more in ready:
        waiting = waiting.unionByName(more)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = chain.from_iterable(b[[*SHARED, "middle", "n"]].itertuples(index=False, name=None) for b in batches)
        out = []
        for (size, front, back), group in groupby(rows, key=lambda r: r[:3]):
            n = {middle: times for *_, middle, times in group}
            shorter = size - len(front) - len(back)
            for a, b in one_edit_pairs(sorted(n)) if len(n) > 1 else ():
                if len(a) == shorter:
                    x, y = front + a + back, front + b + back
                    out += [(x, y, n[b]), (y, x, n[a])]
            if len(out) > 10_000:
                yield pd.DataFrame(out, columns=["word", "near", "near_n"])
                out = []
        yield pd.DataFrame(out, columns=["word", "near", "near_n"])

    together = waiting.repartition(*SHARED).sortWithinPartitions(*SHARED)
    return together.mapInPandas(compare, NEAR).repartition("word").distinct()


def variants(counts: DataFrame, times: float = 2) -> DataFrame:
    """The usual form of each word: the most frequent near word, if ``times`` as frequent.

    ``counts`` has ``word``, distinct and not null, and ``n``. Returns ``word``, ``form`` (null if there is none),
    ``root``, ``n``, ``n_near`` and ``form_n``. ``root`` is where forms lead in the end, the word itself if it has none.
    Of equally frequent words the first in code-point order is the form.
    """
    counts = save(counts.select("word", F.col("n").cast("long").alias("n")), "words")
    best = near_words(counts).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    form = F.when(-F.col("best.less") >= times * F.col("n"), F.col("best"))
    known = save(
        counts.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form["near"].alias("form"), (-form["less"]).alias("form_n")
        ),
        "forms",
    )
    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = save(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
