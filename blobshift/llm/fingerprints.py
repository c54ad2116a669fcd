"""Document fingerprints from closed syncmers: runs of words that any text they occur in selects alike.

A run of ``RUN`` words is an anchor if, of the ``INNER``-word pieces inside it,
the one with the smallest hash is the first or the last. That depends on the
run's own words only, so an edit changes just the anchors it touches, and
shared passages share their anchors wherever they stand. About half of all runs
are anchors, and no stretch of text long enough for one goes without.

Everything here is a column expression that Spark evaluates without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blobshift.llm.frames import in_row, out_of_row

RUN, INNER = 5, 2


def with_anchors(docs: DataFrame, text: str = "text", anchors: str = "anchors") -> DataFrame:
    """``docs`` with the distinct anchors of ``text``, in the order of the text, as an array of hashes.

    Case and the kind of white space don't matter. A text with no anchor, such
    as one of fewer than ``RUN`` words, is stood for by its single words. An
    empty or null text has an empty array.
    """
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+"), lambda w: w != "")
    rows = in_row(docs, F.transform(words, lambda w: F.xxhash64(w)).alias("words"))
    last = F.size("words") - INNER
    rows = rows.withColumn(
        "inner",
        F.when(last < 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get("words", i + j) for j in range(INNER)]))
        ),
    )
    places = RUN - INNER + 1

    def anchor(i: Column) -> Column:
        inner = [F.get("inner", i + j) for j in range(places)]
        least = F.least(*inner)
        return F.when((inner[0] == least) | (inner[-1] == least), F.hash(*inner[::INNER], inner[-1]))

    starts = F.when(F.size("inner") >= places, F.sequence(F.lit(0), F.size("inner") - places))
    rows = rows.withColumn("found", F.array_distinct(F.array_compact(F.transform(starts, anchor))))
    single = F.array_distinct(F.transform("words", lambda w: F.hash(w)))
    return out_of_row(rows, **{anchors: F.when(F.size("found") > 0, F.col("found")).otherwise(single)})


def as_string(anchors: Column) -> Column:
    """A fingerprint to store or compare as a whole: the anchors in order."""
    return F.array_join(anchors.cast("array<string>"), " ")


def likeness(a: Column, b: Column) -> Column:
    """The share of anchors that two texts have in common, from 0 to 1; two empty texts are alike."""
    both = F.size(a) + F.size(b)
    return F.when(both == 0, F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(a, b)) / both)
