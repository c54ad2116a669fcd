"""Dropping lines that many documents share: navigation, licences, boilerplate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blobshift.llm.frames import hash_pair, in_row, out_of_row

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What two lines must share to count as the same: ASCII case and outer white space are ignored."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Remove every line whose key has ``min_chars`` code points and is in ``min_docs`` documents.

    ``docs`` needs ``doc_id`` and ``text``. Returns one row per input row with
    all its columns, ``text`` without the dropped lines, and ``n_lines`` and
    ``n_dropped``. Lines end at ``\\n``; the lines that stay keep their order.

    A null text counts as one empty line and comes back as an empty text. Rows
    that repeat a ``doc_id`` are one document in the count and each lose their
    lines; rows without ``doc_id`` are told apart by their text.

    Only hashes of lines are counted and matched. Each text moves once, to meet
    the positions it loses.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    document = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.md5(text)))
    lines = (
        docs.select(
            F.struct(*hash_pair(F.col("doc_id"), text)).alias("at"),
            document.alias("document"),
            F.posexplode(F.split(text, "\n", -1)).alias("position", "line"),
        )
        .withColumn("key", line_key(F.col("line")))
        .where(F.length("key") >= min_chars)
        .select("at", "document", "position", *hash_pair(F.col("key")))
    )
    shared = lines.groupBy("k1", "k2").agg(F.count_distinct("document").alias("n")).where(F.col("n") >= min_docs)
    dropped = (
        lines.join(shared, ["k1", "k2"], "left_semi")
        .groupBy(F.col("at.k1").alias("k1"), F.col("at.k2").alias("k2"))
        .agg(F.sort_array(F.collect_set("position")).alias("dropped"))
    )
    kept = in_row(docs, *hash_pair(F.col("doc_id"), text)).join(dropped, ["k1", "k2"], "left")
    whole = F.coalesce(F.col("row.text"), F.lit(""))
    all_lines = F.split(whole, "\n", -1)
    return out_of_row(
        kept.withColumn("lines", all_lines),
        text=F.when(F.col("dropped").isNull(), whole).otherwise(F.array_join(_between("lines", "dropped"), "\n")),
        n_lines=F.size("lines").cast("long"),
        n_dropped=F.coalesce(F.size("dropped"), F.lit(0)).cast("long"),
    )


def _between(items: str, dropped: str) -> Column:
    """The elements of ``items`` outside the sorted positions ``dropped``, in time linear in their number."""
    stops = F.concat(F.col(dropped), F.array(F.size(items)))
    starts = F.concat(F.array(F.lit(0)), F.transform(F.col(dropped), lambda p: p + 1))
    runs = F.zip_with(starts, stops, lambda a, b: F.slice(F.col(items), a + 1, b - a))
    return F.flatten(runs)
