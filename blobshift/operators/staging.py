"""Files on the cluster filesystem: part folders, staging leftovers, block usage,
and the source files of uploads.

``staged_files`` rows are files with their bytes; only the operators that
need bytes keep the ``content`` column, the rest work on metadata so the
payload never enters a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blobshift.functions import naming
from blobshift.operators.ranges import block_count, number_within, slice_bytes, split_ranges


def with_names(staged: DataFrame) -> DataFrame:
    return staged.withColumn("folder", naming.folder_of(F.col("path"))).withColumn(
        "name", naming.name_of(F.col("path"))
    )


def select_part_files(staged: DataFrame) -> DataFrame:
    """Files whose name starts with 'part-' (case matters), at any depth."""
    return with_names(staged.select("path", "length")).filter(F.col("name").startswith("part-")).select(
        "path", "folder", "name", "length"
    )


def staged_folder_health(staged: DataFrame) -> DataFrame:
    """Folders of downloaded part files: marker present, numbers missing from 0, empty parts."""
    named = with_names(staged.select("path", "length"))
    parts = named.filter(naming.is_part_file_name(F.col("name"))).withColumn(
        "n", naming.part_number_of(F.col("name"))
    )
    stats = parts.groupBy("folder").agg(
        F.count_distinct("n").alias("parts"),
        F.max("n").alias("max_number"),
        F.count_if(F.col("length") == 0).alias("empty"),
    )
    markers = (
        named.filter(F.col("name") == "_SUCCESS").select("folder").distinct().withColumn("has_marker", F.lit(True))
    )
    out = stats.join(markers, "folder", "left").select(
        "folder", "parts", "max_number",
        (F.col("max_number") + 1 - F.col("parts")).cast("long").alias("missing"),
        F.col("empty").cast("long").alias("empty"),
        F.coalesce("has_marker", F.lit(False)).alias("has_marker"),
    )
    return out.withColumn(
        "status", F.when(F.col("has_marker") & (F.col("missing") == 0), "complete").otherwise("incomplete")
    )


def hdfs_block_usage(staged: DataFrame) -> DataFrame:
    named = staged.select(
        naming.folder_of(F.col("path")).alias("folder"), "length", "block_size", "replication"
    )
    return named.groupBy("folder").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").cast("long").alias("bytes"),
        F.sum(block_count(F.col("length"), F.col("block_size"))).cast("long").alias("blocks"),
        F.sum(F.col("length") * F.col("replication")).cast("long").alias("raw_bytes"),
    )


def find_stale_staging(staged: DataFrame) -> DataFrame:
    """Leftover '.parts' staging folders and '_temporary' areas, reported only."""
    named = staged.select("path", "length", "modified_at", naming.folder_of(F.col("path")).alias("folder"))
    temporary = F.col("path").contains("/_temporary/")
    staging = F.col("folder").endswith(".parts")
    leftovers = named.filter(temporary | staging).select(
        F.when(temporary, F.substring_index(F.col("path"), "/_temporary/", 1)).otherwise(F.col("folder")).alias(
            "area"
        ),
        F.when(temporary, "temporary").otherwise("staging").alias("kind"),
        "length", "modified_at",
    )
    return leftovers.groupBy("area", "kind").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").cast("long").alias("bytes"),
        F.max("modified_at").alias("newest"),
    )


def staging_parts(staged: DataFrame) -> DataFrame:
    """Part files inside '.parts' staging folders, with their number."""
    named = with_names(staged)
    return named.filter(F.col("folder").endswith(".parts") & naming.is_part_file_name(F.col("name"))).withColumn(
        "n", naming.part_number_of(F.col("name"))
    )


def upload_sources(uploads: DataFrame, staged: DataFrame, with_content: bool = False) -> DataFrame:
    """Source files of each upload: the file at ``src``, else its direct children.

    Names starting with '_' or '.' are skipped. Adds ``path`` and ``length``
    (and ``content`` when asked) to each upload row. Files are found by their
    names and lengths alone; the content then joins once, by path, so a folder
    with many files spreads over many tasks.
    """
    files = with_names(staged.select("path", "length")).filter(~F.col("name").rlike(r"^[_.]"))
    req = uploads.select("request_id", "fs_url", "bucket", "key", "part_size", "block_size", "concat")
    exact = req.join(files.drop("folder", "name"), req["fs_url"] == files["path"])
    children = req.join(files.drop("name"), req["fs_url"] == files["folder"]).drop("folder")
    has_exact = exact.select("request_id").distinct()
    found = exact.unionByName(children.join(has_exact, "request_id", "left_anti"))
    if with_content:
        return found.join(staged.select("path", "content"), "path")
    return found


def drop_empty_parts(sources: DataFrame) -> DataFrame:
    """Only source files holding at least one byte."""
    return sources.filter(F.col("length") > 0)


def scan_parts(sources_with_content: DataFrame) -> DataFrame:
    """Cut each source file into ranges of the request's part size, with digests.

    Parts never span files: each file is split on its own.
    """
    ranges = split_ranges(sources_with_content, F.col("length"), F.col("part_size"))
    return ranges.withColumn(
        "md5", F.md5(slice_bytes(F.col("content"), F.col("part_start"), F.col("part_size")))
    )


def numbered_upload_parts(parts: DataFrame) -> DataFrame:
    """Number the parts of each upload 1, 2, ... in (path, part_start) order."""
    numbered = number_within(parts, ["request_id"], ["path", "part_start"])
    return numbered.withColumn("part_number", F.col("ordinal") + 1)
