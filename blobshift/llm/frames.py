"""Helpers the corpus operators share: row keys, clash-free columns, saved tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blobshift.settings import shared_dir


def hash_pair(*cols: Column) -> list[Column]:
    """A 128-bit key of ``cols`` as two longs, ``k1`` and ``k2``.

    64 bits alone would collide among the tens of billions of lines or
    documents of a large corpus.
    """
    return [F.xxhash64(*cols).alias("k1"), F.xxhash64(F.lit(7), *cols).alias("k2")]


def in_row(df: DataFrame, *more: Column) -> DataFrame:
    """``df`` with all its columns inside one struct ``row``, next to ``more``.

    Operators work on this form, so an input column can have any name.
    """
    return df.select(F.struct("*").alias("row"), *more)


def out_of_row(df: DataFrame, **new: Column) -> DataFrame:
    """The columns of ``row`` again, with ``new`` added; a column of the same name is replaced."""
    names = df.schema["row"].dataType.names
    old = [F.col("row").getField(c).alias(c) for c in names if c not in new]
    return df.select(*old, *[v.alias(k) for k, v in new.items()])


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    This cuts the lineage: what follows survives lost executors without
    repeating what came before, and sees one fixed copy of the rows. Texts and
    token ids take a fifth to a third less room with zstd than with Spark's default.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
