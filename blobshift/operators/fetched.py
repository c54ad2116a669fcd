"""Fetched object bytes: the latest fetch of each object and checks against the listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blobshift.operators.ranges import slice_bytes, split_ranges


def latest_fetch(object_bytes: DataFrame, with_content: bool = True) -> DataFrame:
    """Per (bucket, key) the row with the latest ``fetched_at``.

    Adds ``length`` (null when the fetch found the object gone). Without
    content, only lengths travel through the shuffle and the bytes aren't hashed.
    """
    length = F.octet_length("content").cast("long")
    if not with_content:
        return object_bytes.groupBy("bucket", "key").agg(
            F.max_by(length, "fetched_at").alias("length"), F.max("fetched_at").alias("fetched_at")
        )
    latest = F.max_by(F.struct(length.alias("length"), "fetched_at", "content"), "fetched_at")
    return object_bytes.groupBy("bucket", "key").agg(latest.alias("__f")).select("bucket", "key", "__f.*")


def latest_content(object_bytes: DataFrame) -> DataFrame:
    """Per (bucket, key), the latest fetch; rows whose content is null are dropped."""
    return latest_fetch(object_bytes).filter(F.col("content").isNotNull())


def part_digests(object_bytes: DataFrame, part_size: int = 1024) -> DataFrame:
    """Cut the latest content of every object into ranges and checksum each slice."""
    latest = latest_content(object_bytes).select("bucket", "key", "content", "length")
    ranges = split_ranges(latest, F.col("length"), part_size)
    return ranges.select(
        "bucket", "key", "part_index", "part_start", "part_size",
        F.md5(slice_bytes(F.col("content"), F.col("part_start"), F.col("part_size"))).alias("md5"),
    )


def read_ranges(ranges: DataFrame, objects: DataFrame, max_part_size: int) -> DataFrame:
    """Read the bytes of each range from the objects' content.

    ``ranges`` has (bucket, key, part_index, part_start, part_size);
    ``objects`` has (bucket, key, content). A range that is empty, longer
    than ``max_part_size`` or runs past the end of its object fails the job
    with an error rather than producing a short row.
    """
    joined = ranges.join(objects.select("bucket", "key", "content"), ["bucket", "key"])
    length = F.octet_length("content")
    bad = (
        F.col("content").isNull()
        | (F.col("part_size") <= 0)
        | (F.col("part_size") > F.lit(max_part_size))
        | (F.col("part_start") < 0)
        | (F.col("part_start") + F.col("part_size") > length)
    )
    checked = F.when(
        bad,
        F.raise_error(
            F.concat(
                F.lit("invalid range "), F.col("bucket"), F.lit("/"), F.col("key"), F.lit(" @"),
                F.col("part_start").cast("string"), F.lit("+"), F.col("part_size").cast("string"),
            )
        ),
    ).otherwise(slice_bytes(F.col("content"), F.col("part_start"), F.col("part_size")))
    return joined.select(
        "bucket", "key", "part_index", "part_start", "part_size", checked.cast("binary").alias("content")
    )


def source_changed_after_listing(object_bytes: DataFrame, current: DataFrame) -> DataFrame:
    """Objects whose latest fetch is gone, unlisted, or of another length than listed."""
    fetched = latest_fetch(object_bytes, with_content=False).select("bucket", "key", "length")
    listed = current.select("bucket", "key", F.col("size").alias("listed_size"), F.lit(True).alias("__listed"))
    j = fetched.join(listed, ["bucket", "key"], "left")
    status = (
        F.when(F.col("length").isNull(), "gone")
        .when(F.col("__listed").isNull(), "unlisted")
        .when(F.col("length") != F.col("listed_size"), "changed")
    )
    return j.select(
        "bucket", "key", "listed_size", F.col("length").alias("fetched_length"), status.alias("status")
    ).filter(F.col("status").isNotNull())


def duplicate_content(object_bytes: DataFrame) -> DataFrame:
    """Groups of keys whose latest non-null content is identical (by MD5 and length)."""
    present = object_bytes.filter(F.col("content").isNotNull()).select(
        "bucket", "key", "fetched_at",
        F.md5("content").alias("md5"), F.octet_length("content").cast("long").alias("length"),
    )
    latest = present.groupBy("bucket", "key").agg(
        F.max_by(F.struct("md5", "length"), "fetched_at").alias("__f")
    ).select("bucket", "key", "__f.*")
    groups = latest.groupBy("md5", "length").agg(
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_list(F.concat(F.col("bucket"), F.lit("/"), F.col("key")))).alias("keys"),
    )
    return groups.filter(F.col("copies") >= 2).select("md5", "length", "copies", "keys")
