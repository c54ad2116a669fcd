"""Checking copies: destination bytes against source bytes.

Bytes are compared through per-file or per-range SHA-256 digests and lengths
computed where the bytes live, so only digests travel through joins and no
file is ever concatenated in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blobshift.functions import naming, urls
from blobshift.operators.fetched import latest_fetch
from blobshift.operators.ranges import number_within, slice_bytes, split_ranges
from blobshift.operators.requests import under_prefix
from blobshift.operators.staging import upload_sources


def _sha(c):
    return F.sha2(c, 256)


def fetch_digests(object_bytes: DataFrame) -> DataFrame:
    """Latest fetch per object: length, md5 and sha256 (null when gone)."""
    dig = object_bytes.select(
        "bucket", "key", "fetched_at",
        F.octet_length("content").cast("long").alias("length"),
        F.md5("content").alias("md5"),
        _sha(F.col("content")).alias("sha"),
    )
    return dig.groupBy("bucket", "key").agg(
        F.max_by(F.struct("length", "md5", "sha"), "fetched_at").alias("__f")
    ).select("bucket", "key", "__f.*")


def read_objects(dir_requests: DataFrame, current: DataFrame, object_bytes: DataFrame, depths=None) -> DataFrame:
    """Each directory object's fetched length and md5, checked against the listing."""
    objs = under_prefix(dir_requests, current, with_markers=False, depths=depths).select(
        "request_id", "bucket", F.col("__obj").alias("key"), F.col("__size").alias("size")
    )
    fetched = fetch_digests(object_bytes)
    j = objs.join(fetched, ["bucket", "key"], "left")
    return j.select(
        "request_id", "key", "length", "md5",
        F.coalesce(F.col("length") == F.col("size"), F.lit(False)).alias("matches_listing"),
    )


def found_under(requests: DataFrame, staged: DataFrame, root_col: str, root_depths=None) -> DataFrame:
    """Staged files under each request's ``root_col`` + '/', named by the rest of the path.

    With ``root_depths`` (the '/'-segment counts of the roots, or a superset),
    each path emits only the prefixes that can equal a root.
    """
    files = staged.select(
        "path", "length", _sha(F.col("content")).alias("__sha"),
        F.explode(naming.key_prefixes(F.col("path"), root_depths)).alias("__under"),
    )
    j = requests.select("request_id", root_col).join(files, F.col(root_col) == F.col("__under"))
    return j.withColumn("name", naming.relative_to(F.col("path"), F.col(root_col))).drop("__under")


def verify_copy(dir_requests: DataFrame, current: DataFrame, object_bytes: DataFrame, staged: DataFrame,
                depths=None, root_depths=None) -> DataFrame:
    reqs = dir_requests.withColumn("__root", urls.strip_trailing_slash(F.col("fs_url")))
    expected = under_prefix(reqs, current, with_markers=False, depths=depths).select(
        "request_id", "bucket", F.col("__obj").alias("__key"), F.col("rel_name").alias("name")
    )
    fetched = fetch_digests(object_bytes).select(
        "bucket", F.col("key").alias("__key"), F.col("sha").alias("__src_sha")
    )
    expected = expected.join(fetched, ["bucket", "__key"], "left").select("request_id", "name", "__src_sha")
    found = found_under(reqs, staged, "__root", root_depths)
    ignored = (
        (F.col("name") == "_SUCCESS")
        | naming.name_of(F.col("name")).startswith(".")
        | F.col("name").startswith("_temporary/")
        | F.col("name").contains("/_temporary/")
    )
    found = found.filter(~ignored).select("request_id", "name", F.lit(True).alias("__found"), "__sha")
    j = expected.withColumn("__exp", F.lit(True)).join(found, ["request_id", "name"], "full_outer")
    status = (
        F.when(F.col("__exp").isNull(), "extra")
        .when(F.col("__found").isNull(), "missing")
        .when(F.col("__src_sha").isNull(), "unknown")
        .when(F.col("__src_sha") == F.col("__sha"), "equal")
        .otherwise("different")
    )
    return j.select("request_id", "name", status.alias("status"))


def verify_download(file_requests: DataFrame, object_bytes: DataFrame, staged: DataFrame,
                    root_depths=None) -> DataFrame:
    """Destination files of single-object downloads against the source bytes.

    A part file is 'extra' where the download has no range of its number. One
    that only spells the number of a range in another way is left out.
    """
    latest = latest_fetch(object_bytes).filter(F.col("content").isNotNull())
    reqs = file_requests.join(latest.select("bucket", "key", "content", "length"), ["bucket", "key"])
    reqs = reqs.withColumn("__root", urls.strip_trailing_slash(F.col("fs_url")))
    staged_dig = staged.select("path", _sha(F.col("content")).alias("__sha"))

    whole = reqs.filter(F.col("concat")).select(
        "request_id", F.col("__root").alias("path"), _sha(F.col("content")).alias("__exp_sha")
    )
    whole = whole.join(staged_dig, "path", "left").select(
        "request_id", "path", F.lit(None).cast("long").alias("part_index"),
        F.when(F.col("__sha").isNull(), "missing")
        .when(F.col("__sha") == F.col("__exp_sha"), "equal")
        .otherwise("different")
        .alias("status"),
    )

    split = reqs.filter(~F.col("concat"))
    ranges = split_ranges(split, F.col("length"), F.col("part_size")).select(
        "request_id", "__root", "part_index",
        F.concat(F.col("__root"), F.lit("/"), naming.part_name(F.col("part_index"))).alias("path"),
        _sha(slice_bytes(F.col("content"), F.col("part_start"), F.col("part_size"))).alias("__exp_sha"),
    )
    found = (
        found_under(split.select("request_id", "__root"), staged, "__root", root_depths)
        .filter(naming.is_part_file_name(F.col("name")))
        .select("request_id", "path", "__sha", F.lit(True).alias("__found"))
    )
    number = naming.part_number_of(naming.name_of(F.col("path")))
    count = F.ceil(F.col("length") / F.col("part_size")).alias("__ranges")
    spelt = F.endswith(F.col("path"), F.concat(F.lit("/"), naming.part_name(number)))
    found = found.join(split.select("request_id", count), "request_id").where(
        F.coalesce(spelt | (number >= F.col("__ranges")), F.lit(True))
    ).drop("__ranges")
    j = ranges.join(found, ["request_id", "path"], "full_outer")
    status = (
        F.when(F.col("__exp_sha").isNull(), "extra")
        .when(F.col("__found").isNull(), "missing")
        .when(F.col("__sha") == F.col("__exp_sha"), "equal")
        .otherwise("different")
    )
    parts = j.select("request_id", "path", F.col("part_index").cast("long").alias("part_index"), status.alias("status"))
    return whole.unionByName(parts)


def round_trip_check(uploads: DataFrame, file_downloads: DataFrame, object_bytes: DataFrame, staged: DataFrame) -> DataFrame:
    """Do an upload's source files, joined in path order, equal an earlier download's source?

    Each uploaded file is compared with the slice of the original at the
    file's offset in the joined order, so nothing is concatenated.
    """
    latest = latest_fetch(object_bytes).filter(F.col("content").isNotNull())
    downs = file_downloads.join(latest.select("bucket", "key", "content", "length"), ["bucket", "key"]).select(
        F.col("request_id").alias("download_request_id"), F.col("dst").alias("__dst"),
        F.col("content").alias("__orig"), F.col("length").alias("original_length"),
    )
    pairs = uploads.select(F.col("request_id").alias("upload_request_id"), F.col("src").alias("__src")).join(
        downs, F.col("__src") == F.col("__dst")
    )
    files = upload_sources(uploads, staged, with_content=True).filter(F.col("length") > 0)
    numbered = number_within(
        files.select("request_id", "path", "length", _sha(F.col("content")).alias("__sha")),
        ["request_id"], ["path"], size="length",
    )
    per_file = numbered.join(
        pairs.select("upload_request_id", "download_request_id", "__orig", "original_length"),
        numbered["request_id"] == pairs["upload_request_id"],
    ).select(
        "upload_request_id", "download_request_id", "length",
        (
            (F.col("offset") + F.col("length") <= F.col("original_length"))
            & (_sha(slice_bytes(F.col("__orig"), F.col("offset"), F.col("length"))) == F.col("__sha"))
        ).alias("__ok"),
    )
    agg = per_file.groupBy("upload_request_id", "download_request_id").agg(
        F.sum("length").cast("long").alias("__up"), F.min(F.col("__ok").cast("int")).alias("__all_ok")
    )
    out = pairs.select("upload_request_id", "download_request_id", "original_length").join(
        agg, ["upload_request_id", "download_request_id"], "left"
    )
    uploaded = F.coalesce(F.col("__up"), F.lit(0)).cast("long")
    equal = (F.col("__all_ok") == 1) & (uploaded == F.col("original_length"))
    return out.select(
        "upload_request_id", "download_request_id", "original_length",
        uploaded.alias("uploaded_length"),
        F.when(equal, "equal").otherwise("different").alias("status"),
    )


def receipt_etag_check(concat_uploads: DataFrame, expected_parts: DataFrame, resolved: DataFrame) -> DataFrame:
    """Receipts of each upload against the digests of the parts it should have sent.

    ``expected_parts`` has (request_id, part_number, part_size, md5).
    """
    uploads = resolved.select("upload_id", "request_id").distinct().join(
        concat_uploads.select("request_id"), "request_id", "left_semi"
    )
    expected = uploads.join(expected_parts, "request_id").select(
        "upload_id", F.col("part_number").cast("int").alias("part_number"),
        F.col("part_size").alias("__exp_size"), F.col("md5").alias("__exp_md5"),
    )
    got = resolved.join(uploads.select("upload_id"), "upload_id", "left_semi").select(
        "upload_id", F.col("part_number").cast("int").alias("part_number"),
        F.col("part_size").alias("__got_size"), F.col("etag").alias("__etag"),
    )
    j = expected.withColumn("__e", F.lit(True)).join(
        got.withColumn("__g", F.lit(True)), ["upload_id", "part_number"], "full_outer"
    )
    status = (
        F.when(F.col("__g").isNull(), "missing_receipt")
        .when(F.col("__e").isNull(), "no_source")
        .when((F.col("__etag") == F.col("__exp_md5")) & (F.col("__got_size") == F.col("__exp_size")), "match")
        .otherwise("mismatch")
    )
    return j.select("upload_id", "part_number", status.alias("status"))


def root_depths(downloads: DataFrame) -> list[int]:
    """Distinct '/'-segment counts of the downloads' destination roots."""
    rows = downloads.select(
        naming.key_depth(urls.strip_trailing_slash(F.col("fs_url"))).alias("d")
    ).distinct().collect()
    return sorted(r["d"] for r in rows if r["d"] is not None)


def sync_plan(dir_requests: DataFrame, current: DataFrame, staged: DataFrame, depths=None) -> DataFrame:
    """Objects of each directory download whose destination is missing or of another size."""
    objs = under_prefix(dir_requests, current, with_markers=False, depths=depths).select(
        "request_id", F.col("__obj").alias("key"), F.col("__size").alias("size"),
        F.concat(urls.strip_trailing_slash(F.col("fs_url")), F.lit("/"), F.col("rel_name")).alias("target"),
    )
    found = staged.select(F.col("path").alias("target"), F.col("length").alias("__len"))
    j = objs.join(found, "target", "left")
    reason = F.when(F.col("__len").isNull(), "missing").when(F.col("__len") != F.col("size"), "size")
    return j.select("request_id", "key", "target", reason.alias("reason")).filter(F.col("reason").isNotNull())
