"""Transfer requests: validation, routing, source classification and planning.

A request names a source and a destination URL. Only s3 -> hdfs (download)
and hdfs -> s3 (upload) are transfers; everything else is rejected with the
first failing check. Downloads are then classified against the current
inventory as a directory prefix, a single object, or missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blobshift.functions import naming, urls
from blobshift.operators.inventory import drop_markers
from blobshift.operators.ranges import block_count, number_within, range_count, split_ranges
from blobshift.settings import DEFAULT_BLOCK_SIZE, DEFAULT_PART_SIZE, SIZE_LIMIT

ROUTE_COLUMNS = [
    "request_id", "direction", "bucket", "key", "fs_url",
    "part_size", "block_size", "staging_url", "error",
]


def route(requests: DataFrame) -> DataFrame:
    """Validate and route every request.

    Returns the ``ROUTE_COLUMNS`` plus ``concat``, ``src``, ``dst`` and
    ``submitted_at`` as typed, for the operators downstream. Checks run in
    order: bad_url, unsupported_schemes, missing_key, bad_size,
    not_multiple; with an error every derived column is null.
    """
    src, dst = F.col("src"), F.col("dst")
    well_formed = urls.is_well_formed(src) & urls.is_well_formed(dst)
    s_scheme, d_scheme = urls.scheme(src), urls.scheme(dst)
    is_down = (s_scheme == "s3") & (d_scheme == "hdfs")
    is_up = (s_scheme == "hdfs") & (d_scheme == "s3")
    s3_url = F.when(is_down, src).otherwise(dst)
    fs_url = F.when(is_down, dst).otherwise(src)
    key = urls.object_key(urls.path(s3_url))
    part = F.coalesce(F.col("part_size"), F.lit(DEFAULT_PART_SIZE).cast("long"))
    block = F.coalesce(F.col("block_size"), F.lit(DEFAULT_BLOCK_SIZE).cast("long"))
    sizes_ok = (part > 0) & (part < F.lit(SIZE_LIMIT)) & (block > 0) & (block < F.lit(SIZE_LIMIT))
    error = (
        F.when(~well_formed, "bad_url")
        .when(~(is_down | is_up), "unsupported_schemes")
        .when(key == "", "missing_key")
        .when(~sizes_ok, "bad_size")
        .when(F.pmod(part, block) != 0, "not_multiple")
    )
    ok = error.isNull()
    routed = requests.select(
        "request_id", "src", "dst", "concat", "submitted_at",
        error.alias("error"),
        F.when(ok, F.when(is_down, "download").otherwise("upload")).alias("direction"),
        F.when(ok, urls.authority(s3_url)).alias("bucket"),
        F.when(ok, key).alias("key"),
        F.when(ok, fs_url).alias("fs_url"),
        F.when(ok, part).alias("part_size"),
        F.when(ok, block).alias("block_size"),
    )
    staging = F.when(
        (F.col("direction") == "download") & F.col("concat"), F.concat(F.col("fs_url"), F.lit(".parts"))
    )
    return routed.withColumn("staging_url", staging)


def accepted_downloads(routed: DataFrame) -> DataFrame:
    return routed.filter(F.col("direction") == "download")


def accepted_uploads(routed: DataFrame) -> DataFrame:
    return routed.filter(F.col("direction") == "upload")


def dedupe_resubmissions(requests: DataFrame) -> DataFrame:
    """Link each resubmitted request to the first request with the same fields.

    The group's first request comes from a hash aggregation (partial per
    map task) and is joined back, so a hot group never lands in one window.
    """
    keys = [
        F.col("src"), F.col("dst"), F.col("concat"),
        F.coalesce(F.col("part_size"), F.lit(DEFAULT_PART_SIZE).cast("long")).alias("__p"),
        F.coalesce(F.col("block_size"), F.lit(DEFAULT_BLOCK_SIZE).cast("long")).alias("__b"),
    ]
    keyed = requests.select("request_id", "submitted_at", *keys)
    group = ["src", "dst", "concat", "__p", "__b"]
    first = keyed.groupBy(*group).agg(
        F.min(F.struct("submitted_at", "request_id")).alias("__first")
    )
    joined = keyed.join(first, [keyed[c].eqNullSafe(first[c]) for c in group]).select(
        keyed["request_id"], keyed["submitted_at"], "__first"
    )
    return joined.filter(F.col("request_id") != F.col("__first.request_id")).select(
        "request_id",
        F.col("__first.request_id").alias("first_request_id"),
        F.floor(
            (F.unix_micros("submitted_at") - F.unix_micros(F.col("__first.submitted_at"))) / F.lit(1_000_000)
        ).cast("long").alias("seconds_after"),
    )


def requested_depths(downloads: DataFrame) -> list[int]:
    """Distinct segment counts of the requested keys.

    At most one value per possible key depth, so the list is tiny whatever
    the number of requests; it lets listing keys emit only the prefixes that
    can match a request.
    """
    rows = downloads.select(naming.key_depth(F.col("key")).alias("d")).distinct().collect()
    return sorted(r["d"] for r in rows if r["d"] is not None)


def under_prefix(downloads: DataFrame, current: DataFrame, with_markers: bool, depths=None) -> DataFrame:
    """(request, object) pairs for every current key under ``key + '/'``.

    Each listed key is exploded into those of its '/'-prefixes whose depth
    some request has, and equi-joined with the requested (bucket, key);
    there is no limit on how many keys match. Adds ``rel_name`` (the key
    relative to the prefix). ``depths`` may be passed in (any superset works,
    e.g. those of all accepted downloads) so that filtered request sets need
    not be computed just to find them.
    """
    objs = current if with_markers else drop_markers(current)
    if depths is None:
        depths = requested_depths(downloads)
    klass = F.col("storage_class") if "storage_class" in objs.columns else F.lit(None).cast("string")
    exploded = objs.select(
        F.col("bucket").alias("__obucket"), F.col("key").alias("__obj"), F.col("size").alias("__size"),
        klass.alias("__class"),
        F.explode(naming.key_prefixes(F.col("key"), depths)).alias("__prefix"),
    )
    j = downloads.join(
        exploded, (F.col("bucket") == F.col("__obucket")) & (F.col("key") == F.col("__prefix"))
    ).drop("__obucket", "__prefix")
    return j.withColumn("rel_name", naming.relative_to(F.col("__obj"), F.col("key")))


def classify_sources(downloads: DataFrame, current: DataFrame, depths=None) -> DataFrame:
    """Directory prefix, single object or missing, with object count and bytes.

    Directory statistics come from a pre-aggregated roll-up of non-marker
    keys by (bucket, prefix), so the join sees one row per prefix.
    """
    if depths is None:
        depths = requested_depths(downloads)
    dirs = (
        drop_markers(current)
        .select(
            F.col("bucket").alias("__dbucket"), "size",
            F.explode(naming.key_prefixes(F.col("key"), depths)).alias("__prefix"),
        )
        .groupBy("__dbucket", "__prefix")
        .agg(F.count(F.lit(1)).alias("__dir_objects"), F.sum("size").cast("long").alias("__dir_bytes"))
    )
    files = current.select(
        F.col("bucket").alias("__fbucket"), F.col("key").alias("__fkey"), F.col("size").alias("__fsize")
    )
    j = downloads.join(
        dirs, (F.col("bucket") == F.col("__dbucket")) & (F.col("key") == F.col("__prefix")), "left"
    )
    j = j.join(files, (F.col("bucket") == F.col("__fbucket")) & (F.col("key") == F.col("__fkey")), "left")
    kind = (
        F.when(F.col("__dir_objects").isNotNull(), "dir")
        .when(F.col("__fkey").isNotNull(), "file")
        .otherwise("missing")
    )
    return (
        j.withColumn("source_kind", kind)
        .withColumn(
            "objects",
            F.when(F.col("source_kind") == "dir", F.col("__dir_objects"))
            .when(F.col("source_kind") == "file", F.lit(1))
            .otherwise(F.lit(0))
            .cast("long"),
        )
        .withColumn(
            "bytes",
            F.when(F.col("source_kind") == "dir", F.col("__dir_bytes"))
            .when(F.col("source_kind") == "file", F.col("__fsize"))
            .otherwise(F.lit(0))
            .cast("long"),
        )
        .drop("__dbucket", "__prefix", "__dir_objects", "__dir_bytes", "__fbucket", "__fkey", "__fsize")
    )


def list_objects(downloads: DataFrame, current: DataFrame) -> DataFrame:
    """Every current key under the prefix (markers included), else the key itself."""
    under = under_prefix(downloads, current, with_markers=True).select(
        "request_id", F.col("__obj").alias("key"), F.col("__size").alias("size"),
        F.lit(True).alias("under_prefix"),
    )
    has_under = under.select("request_id").distinct()
    single = (
        downloads.join(has_under, "request_id", "left_anti")
        .join(current.select("bucket", "key", "size"), ["bucket", "key"])
        .select("request_id", "key", "size", F.lit(False).alias("under_prefix"))
    )
    return under.unionByName(single)


def dir_objects(dir_requests: DataFrame, current: DataFrame, depths=None) -> DataFrame:
    """Non-marker objects of each directory request, numbered in key byte order.

    Adds ``obj_key``, ``size``, ``rel_name``, ``ordinal`` (dense, 0-based),
    ``offset`` (bytes of all earlier objects) and ``group_rows``.
    """
    pairs = under_prefix(dir_requests, current, with_markers=False, depths=depths).withColumnRenamed(
        "__obj", "obj_key"
    ).withColumnRenamed("__size", "size").withColumnRenamed("__class", "storage_class")
    return number_within(pairs, ["request_id"], ["obj_key"], size="size")


def number_parts(dir_requests: DataFrame, current: DataFrame, depths=None) -> DataFrame:
    return dir_objects(dir_requests, current, depths).select(
        "request_id", F.col("obj_key").alias("key"), "ordinal", "size", "offset"
    )


def name_parts(classified: DataFrame, current: DataFrame, depths=None) -> DataFrame:
    """Output names: 'part-NNNNN' by ordinal, or the relative source name."""
    files = classified.filter(F.col("source_kind") == "file")
    file_names = split_ranges(files, F.col("bytes"), F.col("part_size")).select(
        "request_id", F.col("part_index").alias("ordinal"),
        naming.part_name(F.col("part_index")).alias("name"),
    )
    dirs = dir_objects(classified.filter(F.col("source_kind") == "dir"), current, depths)
    dir_names = dirs.select(
        "request_id", "ordinal",
        F.when(F.col("concat"), naming.part_name(F.col("ordinal"))).otherwise(F.col("rel_name")).alias("name"),
    )
    return file_names.unionByName(dir_names)


def check_concat_layout(dir_requests: DataFrame, current: DataFrame, depths=None) -> DataFrame:
    """Whether a directory's objects can be joined block-aligned.

    All objects but the last must have the first object's size, and that
    size must be a multiple of the block size; a lone object always passes.
    """
    return with_layout(dir_requests, current, depths).select(
        "request_id", F.col("__objects").alias("objects"), F.col("__first").alias("first_size"), "passes"
    )


def with_layout(dir_requests: DataFrame, current: DataFrame, depths=None, **more: Column) -> DataFrame:
    """Directory requests with ``passes``, the layout check, and ``more`` aggregates over their objects.

    Objects are summed up once per prefix, not per request, so requests for the
    same large prefixes cost no more than one. Requests without objects are dropped.
    """
    if depths is None:
        depths = requested_depths(dir_requests)
    below = drop_markers(current).withColumn("__prefix", F.explode(naming.key_prefixes(F.col("key"), depths)))
    folders = below.groupBy(F.col("bucket").alias("__dbucket"), "__prefix").agg(
        F.count(F.lit(1)).alias("__objects"),
        F.min_by("size", "key").alias("__first"), F.max_by("size", "key").alias("__last"),
        F.min("size").alias("__lo"), F.max("size").alias("__hi"), F.sum("size").alias("__sum"),
        *[column.alias(name) for name, column in more.items()],
    )
    first, last, n = F.col("__first"), F.col("__last"), F.col("__objects")
    # no size lies outside those of the first and the last object, so the sum shows whether all others equal the first
    even = (
        (F.col("__lo") == F.least(first, last)) & (F.col("__hi") == F.greatest(first, last))
        & (F.col("__sum") - last == first.cast("decimal(19,0)") * (n - 1).cast("decimal(19,0)"))
    )
    passes = (n == 1) | (even & (F.pmod(first, F.col("block_size")) == 0))
    return dir_requests.join(
        folders, (F.col("bucket") == F.col("__dbucket")) & (F.col("key") == F.col("__prefix"))
    ).withColumn("passes", passes).drop("__dbucket", "__prefix")


def plan_transfers(classified: DataFrame, current: DataFrame, depths=None) -> DataFrame:
    """Bytes, parallel tasks and output blocks of each file or directory download."""
    p, b = F.col("part_size"), F.col("block_size")
    files = classified.filter(F.col("source_kind") == "file")
    size = F.col("bytes")
    full = F.floor(size / p).cast("long")
    rest = size - full * p
    file_plan = files.select(
        "request_id", "source_kind", "bytes",
        range_count(size, p).alias("tasks"),
        F.when(F.col("concat"), block_count(size, b))
        .otherwise(full * block_count(p, b) + block_count(rest, b))
        .alias("blocks"),
    )
    dirs = classified.filter(F.col("source_kind") == "dir")
    objs = under_prefix(dirs, current, with_markers=False, depths=depths)
    per_dir = objs.groupBy("request_id").agg(
        F.sum(block_count(F.col("__size"), F.col("block_size"))).cast("long").alias("__obj_blocks")
    )
    dir_plan = dirs.join(per_dir, "request_id", "left").select(
        "request_id", "source_kind", "bytes",
        F.col("objects").alias("tasks"),
        F.when(F.col("concat"), block_count(size, b))
        .otherwise(F.coalesce(F.col("__obj_blocks"), F.lit(0)))
        .cast("long")
        .alias("blocks"),
    )
    return file_plan.unionByName(dir_plan)


def archived_sources(classified: DataFrame, current: DataFrame, storage_class: str = "GLACIER",
                     depths=None) -> DataFrame:
    """Source objects of file/dir downloads that sit in archive storage."""
    files = (
        classified.filter(F.col("source_kind") == "file")
        .join(current.select("bucket", "key", "size", "storage_class"), ["bucket", "key"])
        .select("request_id", "key", "size", "storage_class")
    )
    dirs = under_prefix(
        classified.filter(F.col("source_kind") == "dir"), current, with_markers=False, depths=depths
    ).select(
        "request_id", F.col("__obj").alias("key"), F.col("__size").alias("size"),
        F.col("__class").alias("storage_class"),
    )
    return (
        files.unionByName(dirs)
        .filter(F.col("storage_class") == storage_class)
        .select("request_id", "key", "size")
    )


MODES = (
    "download_file_parts", "download_file_concat", "download_dir_files",
    "download_dir_concat", "upload_parts", "upload_concat",
)


def dispatch(routed: DataFrame, classified: DataFrame) -> DataFrame:
    """Transfer mode of every request (null when rejected or the source is missing)."""
    kinds = classified.select("request_id", "source_kind")
    j = routed.join(kinds, "request_id", "left")
    down_mode = F.concat(
        F.lit("download_"), F.col("source_kind"), F.when(F.col("concat"), "_concat").otherwise(
            F.when(F.col("source_kind") == "file", "_parts").otherwise("_files")
        )
    )
    mode = (
        F.when(F.col("error").isNotNull(), F.lit(None))
        .when(F.col("direction") == "upload", F.when(F.col("concat"), "upload_concat").otherwise("upload_parts"))
        .when(F.col("source_kind").isin("file", "dir"), down_mode)
    )
    return j.select("request_id", "direction", "source_kind", mode.cast("string").alias("mode"), "error")
