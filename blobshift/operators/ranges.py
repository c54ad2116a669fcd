"""Byte ranges: splitting sizes into ranges, slicing bytes, numbering in order.

A range is ``(part_index, part_start, part_size)``, half-open, relative to its
object. Ranges of one object tile it with no gap or overlap; only the last
may be short, and no range is empty. An empty object has no ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from blobshift.settings import shared_dir

# Ranges are generated in chunks of this many, so that no single array in a
# row grows with the object: a 5 TiB object cut into 64 KiB parts still only
# materialises arrays of at most 65,536 offsets.
RANGE_CHUNK = 1 << 16


def _as_col(v) -> Column:
    """A column, a column name, or a constant."""
    if isinstance(v, Column):
        return v
    if isinstance(v, str):
        return F.col(v)
    return F.lit(v)


def split_ranges(df: DataFrame, size, part_size) -> DataFrame:
    """One row per range of each input row.

    ``size`` and ``part_size`` are columns, column names or constants. Adds
    ``part_index`` (0-based), ``part_start`` and ``part_size``; a row whose
    size is 0 or null, or whose part size is not positive, gives no rows.
    """
    size_c = _as_col(size).cast("long")
    p = _as_col(part_size).cast("long")
    n = F.floor((size_c + p - 1) / p).cast("long")
    chunks = F.floor((n + RANGE_CHUNK - 1) / RANGE_CHUNK).cast("long")
    out = (
        df.withColumn("__p", p)
        .withColumn("__size", size_c)
        .withColumn("__n", n)
        .filter((F.col("__size") > 0) & (F.col("__p") > 0))
        .withColumn("__chunk", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)))
        .withColumn(
            "part_index",
            F.explode(
                F.sequence(
                    F.col("__chunk") * RANGE_CHUNK,
                    F.least(F.col("__chunk") * RANGE_CHUNK + RANGE_CHUNK, F.col("__n")) - 1,
                )
            ),
        )
        .withColumn("part_start", F.col("part_index") * F.col("__p"))
        .withColumn("part_size", F.least(F.col("__p"), F.col("__size") - F.col("part_start")))
    )
    return out.drop("__p", "__size", "__n", "__chunk")


def range_count(size, part_size) -> Column:
    """Number of ranges of ``size`` at ``part_size`` (0 for an empty object)."""
    s = _as_col(size).cast("long")
    p = _as_col(part_size).cast("long")
    return F.when(s > 0, F.floor((s + p - 1) / p)).otherwise(F.lit(0)).cast("long")


def block_count(length, block_size) -> Column:
    """Filesystem blocks of a file: ceil(length / block_size), 0 when empty."""
    return range_count(length, block_size)


def slice_bytes(content: Column, part_start: Column, part_size: Column) -> Column:
    """Bytes ``[part_start, part_start + part_size)`` of a binary value."""
    return F.substr(content, part_start + F.lit(1), part_size)


def number_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    size: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Dense 0-based ``ordinal`` of each row within its group, in ``order``.

    Also adds ``offset`` (sum of ``size`` over earlier rows of the group; 0
    when no size column is given) and ``group_rows`` (rows in the group).

    A plain window would sort each group in a single task; a group holding a
    third of all rows would then stall the job. Instead the rows are range
    partitioned on (group, order), so a large group is spread over many
    tasks; each task numbers its slice, a small per-(partition, group) table
    of counts and sums is prefix-summed, and the bases are joined back.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = list(group)
    order = list(order)
    keyed = df.withColumn("__size", F.col(size).cast("long") if size else F.lit(0).cast("long"))
    ranged = (
        keyed.repartitionByRange(n, *group, *order)
        .sortWithinPartitions(*group, *order)
        .withColumn("__pid", F.spark_partition_id())
    )

    out_schema = T.StructType(
        ranged.schema.fields
        + [T.StructField("__local_n", T.LongType()), T.StructField("__local_s", T.LongType())]
    )

    def local_numbers(batches):
        carry_key = None
        carry_n = 0
        carry_s = 0
        for pdf in batches:
            rows = len(pdf)
            if rows == 0:
                yield pdf.assign(__local_n=pd.Series(dtype="int64"), __local_s=pd.Series(dtype="int64"))
                continue
            change = np.zeros(rows, dtype=bool)
            for c in group:
                v = pdf[c].to_numpy()
                if rows > 1:
                    change[1:] |= v[1:] != v[:-1]
            first_key = tuple(pdf[c].iloc[0] for c in group)
            change[0] = first_key != carry_key
            run = np.cumsum(change)
            sizes = pdf["__size"].fillna(0).to_numpy(dtype="int64")
            grouped = pd.Series(sizes).groupby(run)
            local_n = grouped.cumcount().to_numpy(dtype="int64")
            local_s = (grouped.cumsum() - sizes).to_numpy(dtype="int64")
            if not change[0]:
                head = run == run[0]
                local_n[head] += carry_n
                local_s[head] += carry_s
            carry_n = int(local_n[-1]) + 1
            carry_s = int(local_s[-1]) + int(sizes[-1])
            carry_key = tuple(pdf[c].iloc[-1] for c in group)
            yield pdf.assign(__local_n=local_n, __local_s=local_s)

    # Range bounds come from sampling, which is not repeatable over shuffled
    # input, so the slice assignment is materialised once (a reliable
    # checkpoint in the shared folder) and both the local numbers and the
    # per-slice bases are read from that single copy.
    shared_dir(spark)
    local = ranged.mapInPandas(local_numbers, out_schema).checkpoint(eager=True)

    per_slice = local.groupBy("__pid", *group).agg(
        F.count(F.lit(1)).alias("__slice_n"), F.sum("__size").alias("__slice_s")
    )
    before = Window.partitionBy(*group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    bases = per_slice.select(
        "__pid",
        *group,
        F.coalesce(F.sum("__slice_n").over(before), F.lit(0)).alias("__base_n"),
        F.coalesce(F.sum("__slice_s").over(before), F.lit(0)).alias("__base_s"),
        F.sum("__slice_n").over(whole).alias("group_rows"),
    )
    joined = local.join(bases, on=["__pid", *group], how="inner")
    result = joined.withColumn("ordinal", F.col("__base_n") + F.col("__local_n")).withColumn(
        "offset", F.col("__base_s") + F.col("__local_s")
    )
    return result.drop("__pid", "__size", "__local_n", "__local_s", "__base_n", "__base_s")
