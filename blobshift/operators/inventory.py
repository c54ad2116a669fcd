"""The object inventory: listing snapshots merged into current state, and reports on it.

Listing snapshots overlap and repeat; the latest ``listed_at`` row of a key is
its current state. Keys are compared as exact bytes (Spark's binary string
collation), so case, trailing spaces and Unicode form all distinguish keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blobshift.functions import naming
from blobshift.settings import DEFAULT_PART_SIZE, MAX_PARTS, MIB, SIZE_LIMIT

INVENTORY_COLUMNS = [
    "bucket", "key", "size", "etag", "last_modified", "storage_class",
    "listed_at", "first_listed", "times_listed",
]


LISTING_FIELDS = ("size", "etag", "last_modified", "storage_class")


def current_objects(listing: DataFrame, fields=LISTING_FIELDS, history: bool = True) -> DataFrame:
    """One row per (bucket, key): the latest listing's ``fields`` and ``listed_at``,
    plus the first sighting and the number of listings when ``history`` is on.

    A single hash aggregation keyed by (bucket, key), with map-side partial
    aggregation; exact repeats collapse because the set of listing times is
    a set. Naming only the fields a caller needs keeps the others out of the
    scan, since a struct inside an aggregate is not pruned by the optimizer.
    """
    fields = list(fields)
    # One scalar max_by per field: rows tied on listed_at are identical copies,
    # so each picks the same row, and fixed-width fields keep the buffers
    # fixed-width, which lets Spark use hash (not sort) aggregation.
    aggs = [F.max_by(f, "listed_at").alias(f) for f in fields] + [F.max("listed_at").alias("listed_at")]
    if history:
        aggs += [
            F.min("listed_at").alias("first_listed"),
            F.size(F.collect_set("listed_at")).cast("long").alias("times_listed"),
        ]
    out = listing.groupBy("bucket", "key").agg(*aggs)
    cols = ["bucket", "key", *fields, "listed_at"] + (["first_listed", "times_listed"] if history else [])
    return out.select(*cols)


def drop_markers(objects: DataFrame, key: str = "key") -> DataFrame:
    """Objects whose key does not end in '_SUCCESS' (plain suffix match)."""
    return objects.filter(~naming.is_marker(F.col(key)))


def listing_changes(listing: DataFrame) -> DataFrame:
    """Consecutive listings of a key whose size or ETag differ."""
    distinct = listing.repartition("bucket", "key").dropDuplicates(["bucket", "key", "listed_at"])
    w = Window.partitionBy("bucket", "key").orderBy("listed_at")
    paired = distinct.select(
        "bucket", "key", "listed_at",
        F.lag("size").over(w).alias("old_size"), F.col("size").alias("new_size"),
        F.lag("etag").over(w).alias("old_etag"), F.col("etag").alias("new_etag"),
        F.lag("listed_at").over(w).alias("__prev"),
    )
    changed = F.col("__prev").isNotNull() & (
        ~F.col("old_size").eqNullSafe(F.col("new_size")) | ~F.col("old_etag").eqNullSafe(F.col("new_etag"))
    )
    return paired.filter(changed).drop("__prev")


def prefix_rollup(current: DataFrame) -> DataFrame:
    """Object count and bytes for every directory level of every bucket ('' = bucket)."""
    exploded = current.select(
        "bucket", "size",
        F.explode(F.array_distinct(F.concat(F.array(F.lit("")), naming.key_prefixes(F.col("key"))))).alias("prefix"),
    )
    return exploded.groupBy("bucket", "prefix").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size").cast("long").alias("bytes")
    )


def size_class(size) -> F.Column:
    """-1 for 0 bytes, else floor(log2(size)), computed exactly from the bit length."""
    return F.when(size == 0, F.lit(-1)).otherwise(F.length(F.bin(size)) - 1).cast("int")


def size_histogram(current: DataFrame) -> DataFrame:
    return current.groupBy("bucket", size_class(F.col("size")).alias("size_class")).agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size").cast("long").alias("bytes")
    )


def largest_objects(current: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` objects per bucket by size, then key.

    ``row_number() <= k`` lets Spark insert a partial per-partition group
    limit before the shuffle, so a hot bucket ships at most ``k`` rows per
    map task.
    """
    w = Window.partitionBy("bucket").orderBy(F.col("size").desc(), F.col("key").asc())
    return (
        current.select("bucket", "key", "size", F.row_number().over(w).alias("rank"))
        .filter(F.col("rank") <= k)
        .select("bucket", F.col("rank").cast("int").alias("rank"), "key", "size")
    )


def approx_size_quantiles(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per bucket p50/p90/p99 sizes from a mergeable quantile sketch (rank error 1/accuracy)."""
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return current.groupBy("bucket").agg(F.count(F.lit(1)).alias("objects"), q.alias("__q")).select(
        "bucket", "objects",
        F.col("__q")[0].cast("long").alias("p50"),
        F.col("__q")[1].cast("long").alias("p90"),
        F.col("__q")[2].cast("long").alias("p99"),
    )


def approx_distinct_dirs(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per bucket exact object count and HyperLogLog++ estimate of distinct folders."""
    return current.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("objects"),
        F.approx_count_distinct(naming.folder_of(F.col("key")), rsd).cast("long").alias("dirs"),
    )


def choose_part_size(current: DataFrame) -> DataFrame:
    """Part size keeping an upload within 10,000 parts: at least 64 MiB, whole MiB."""
    size = F.col("size")
    per_part_mib = F.floor((size + F.lit(MAX_PARTS * MIB - 1)) / F.lit(MAX_PARTS * MIB)).cast("long")
    chosen = F.greatest(F.lit(DEFAULT_PART_SIZE).cast("long"), per_part_mib * F.lit(MIB))
    ok = chosen < F.lit(SIZE_LIMIT)
    return (
        current.filter(size > 0)
        .withColumn("__p", chosen)
        .select(
            "bucket", "key", "size",
            F.when(ok, F.col("__p")).alias("part_size"),
            F.when(ok, F.floor((size + F.col("__p") - 1) / F.col("__p")).cast("long")).alias("parts"),
        )
    )


def part_folder_health(current: DataFrame) -> DataFrame:
    """Store folders of uploaded part objects: marker present, part numbers missing from 1."""
    names = current.select(
        "bucket", "key",
        naming.folder_of(F.col("key")).alias("folder"),
        naming.name_of(F.col("key")).alias("name"),
    )
    parts = names.filter(naming.is_part_file_name(F.col("name"))).select(
        "bucket", "folder", naming.part_number_of(F.col("name")).alias("n")
    )
    stats = parts.groupBy("bucket", "folder").agg(
        F.count_distinct("n").alias("parts"),
        F.max("n").alias("max_number"),
        F.count_distinct(F.when((F.col("n") >= 1), F.col("n"))).alias("__in_range"),
    )
    markers = (
        current.filter(F.col("key").endswith("/_SUCCESS"))
        .select("bucket", F.expr("substring(key, 1, char_length(key) - 9)").alias("folder"))
        .distinct()
        .withColumn("has_marker", F.lit(True))
    )
    out = stats.join(markers, ["bucket", "folder"], "left").select(
        "bucket", "folder", "parts", "max_number",
        (F.greatest(F.col("max_number"), F.lit(0)) - F.col("__in_range")).cast("long").alias("missing"),
        F.coalesce(F.col("has_marker"), F.lit(False)).alias("has_marker"),
    )
    return out.withColumn(
        "status",
        F.when(F.col("has_marker") & (F.col("missing") == 0), "complete").otherwise("incomplete"),
    )
