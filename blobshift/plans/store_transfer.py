"""One transfer between mounted stores: ``transfer(spark, store, src, dst, ...)``.

The source is listed by a Spark task and read range by range inside the
tasks that write the destination, so bytes go from source to destination
without becoming rows, without a shuffle and without passing the driver.
The request is validated like any submitted request, and the six modes,
their checks and their all-or-nothing publishing are those of the batch
jobs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobshift.functions import naming
from blobshift.operators import requests as req_ops
from blobshift.operators.ranges import number_within, split_ranges
from blobshift.plans.transfers import TransferResult, _run_id, _write_and_publish
from blobshift.settings import MAX_PARTS, MIN_PART_SIZE
from blobshift.sinks import files as sink
from blobshift.sinks.store import Store, apart_from_folders, public_url
from blobshift.sources.files import list_under


class TransferError(RuntimeError):
    """A request that was refused before any byte moved, or that could not be written or published."""


def _route_one(spark, request_id, src, dst, concat, part_size, block_size):
    df = spark.createDataFrame(
        [(request_id, src, dst, concat, part_size, block_size)],
        "request_id long, src string, dst string, concat boolean, part_size long, block_size long",
    ).withColumn("submitted_at", F.current_timestamp())
    row = req_ops.route(df).first()
    if row["error"] is not None:
        raise TransferError(f"request {request_id} rejected: {row['error']}")
    return row


def _exists(store: Store, url: str, request_id: int) -> bool:
    return os.path.exists(store.path(url, request_id))


def transfer(
    spark: SparkSession,
    store: Store,
    src: str,
    dst: str,
    *,
    concat: bool = False,
    part_size: int | None = None,
    block_size: int | None = None,
    request_id: int = 0,
    overwrite: bool = False,
    source: Store | None = None,
    verify: bool = True,
    md5: bool = False,
) -> TransferResult:
    """Copy ``src`` to ``dst`` (s3 -> hdfs or hdfs -> s3) through mounted stores.

    ``store`` holds the destination and, unless ``source`` is given, the
    source. With ``verify``, every range is read back from the published files and compared with what was
    read from the source, by many tasks for a large file. Returns the written files and, for a request that is refused or fails, raises ``TransferError``.
    ``md5`` asks for the files' MD5s, for which one task reads each file from start to end; otherwise they are null.
    A destination that exists is refused unless ``overwrite`` is on. A folder
    is then replaced whole, and the former one kept under ``replaced://``.
    """
    source = source or store
    r = _route_one(spark, request_id, src, dst, concat, part_size, block_size)
    p, b = r["part_size"], r["block_size"]
    s3_url = f"s3://{r['bucket']}/{r['key']}"
    run = _run_id()
    target = r["fs_url"] if r["direction"] == "download" else s3_url
    if not overwrite and _exists(store, target.removesuffix("/"), request_id):
        raise TransferError(f"request {request_id}: destination {target} exists")
    if r["direction"] == "download":
        fs_url = r["fs_url"]
        root = fs_url[:-1] if fs_url.endswith("/") else fs_url
        return _download(spark, store, source, request_id, s3_url, root, concat, p, b, run, overwrite, (verify, md5))
    return _upload(spark, store, source, request_id, r["fs_url"], r["bucket"], r["key"], concat, p, run, overwrite, (verify, md5))


def _listing(spark, source: Store, request_id: int, url: str, recursive: bool) -> DataFrame:
    roots = spark.createDataFrame([(request_id, url)], "request_id long, url string")
    return list_under(roots, source, recursive)


def spread_ranges(plan: DataFrame, n: int | None = None) -> DataFrame:
    """One range per copy task, like one task per range on a cluster.

    Ranges are generated next to their object, so an object's ranges start
    in a single partition. The plan holds only metadata, so moving it
    round-robin into as many partitions as there are ranges is cheap, and
    each task then copies one range.
    """
    n = plan.count() if n is None else n
    if n <= 1:
        return plan
    return plan.repartition(n)


def _compare_ranges(written: DataFrame, store: Store) -> None:
    """Raise if a range reads back from its published file in another way than it was read from the source."""
    at = ["request_id", "out_url", "write_offset"]
    back = sink.range_digests(written.withColumnRenamed("written", "part_size"), store).select(*at, F.col("md5").alias("back"))
    wrong = written.join(back, at).where(~F.col("md5").eqNullSafe(F.col("back"))).first()
    if wrong:
        raise TransferError(f"request {wrong['request_id']}: {wrong['out_url']} differs from its source at {wrong['write_offset']}")


def _finish(store, plan, manifest, scope, staging, markers, overwrite, source, checks, n_ranges=None, parts=None):
    verify, md5 = checks
    plan = spread_ranges(plan, n_ranges)
    complete, ranges_written, failed = _write_and_publish(
        plan, manifest, store, scope, staging, markers, overwrite, source
    )
    stopped = failed.first()
    if stopped:
        raise TransferError(f"request {stopped['request_id']}: {stopped['reason']}, {stopped['error']}")
    if verify:
        _compare_ranges(ranges_written, store)
    outs = manifest.join(complete, "request_id", "left_semi").select("request_id", "out_url")
    if markers is not None:
        outs = outs.unionByName(markers.join(complete, "request_id", "left_semi").select("request_id", "out_url"))
    outs, manifest = (d.withColumn("out_url", public_url(F.col("out_url"))) for d in (outs, manifest))
    written_files = sink.read_back(outs, store) if md5 else outs.join(
        manifest.select("request_id", "out_url", "length"), ["request_id", "out_url"], "left"
    ).na.fill(0, ["length"]).withColumn("md5", F.lit(None).cast("string"))
    receipts = None
    if parts is not None:
        # each part's ETag is the MD5 its copy task computed while writing it
        receipts = parts.select("request_id", "part_number", F.col("offset").alias("write_offset")).join(
            ranges_written.select("request_id", "write_offset", F.col("md5").alias("etag")),
            ["request_id", "write_offset"],
        ).join(complete, "request_id", "left_semi").select(
            "request_id", F.col("part_number").cast("int").alias("part_number"), "etag"
        )
    files = written_files.select("request_id", F.col("out_url").alias("path"), "length", "md5")
    return TransferResult(files, failed, receipts)


def _download(spark, store, source, rid, s3_url, root, concat, p, b, run, overwrite, checks):
    listing = _listing(spark, source, rid, s3_url, recursive=True)
    member = (F.col("rel") != "") & ~naming.is_marker(F.col("rel"))
    ranges_of = F.floor((F.col("size") + F.lit(p) - 1) / F.lit(p))
    summary = listing.agg(
        F.count_if(member).alias("objects"),
        F.count_if(F.col("rel") == "").alias("files"),
        F.coalesce(F.sum(F.when(member, ranges_of)), F.lit(0)).alias("dir_ranges"),
        F.coalesce(F.sum(F.when(F.col("rel") == "", ranges_of)), F.lit(0)).alias("file_ranges"),
    ).first()
    objects = listing.filter(member)
    is_dir = summary["objects"] > 0
    if not is_dir and summary["files"] == 0:
        raise TransferError(f"request {rid}: source {s3_url} is missing")
    n_ranges = int(summary["dir_ranges"] if is_dir else summary["file_ranges"])
    scope = spark.createDataFrame([(rid,)], "request_id long")
    if not is_dir:
        obj = listing.filter(F.col("rel") == "")
        ranges = split_ranges(obj, "size", p)
        if concat:
            staging_url = f"{root}.parts/{run}"
            staged = f"{staging_url}/{root.rsplit('/', 1)[-1]}"
            plan = ranges.select("request_id", F.col("url").alias("src_url"), F.col("part_start").alias("src_offset"),
                                 "part_size", F.lit(root).alias("out_url"), F.lit(staged).alias("staged_url"),
                                 F.col("part_start").alias("write_offset"))
            manifest = obj.select("request_id", F.lit(root).alias("out_url"), F.lit(staged).alias("staged_url"),
                                  F.col("size").alias("length"))
            staging = scope.select("request_id", F.lit(staging_url).alias("staging_url"))
            return _finish(store, plan, manifest, scope, staging, None, overwrite, source, checks, n_ranges)
        tmp = f"{root}.parts/{run}"
        name = naming.part_name(F.col("part_index"))
        plan = ranges.select("request_id", F.col("url").alias("src_url"), F.col("part_start").alias("src_offset"),
                             "part_size", F.concat(F.lit(root + "/"), name).alias("out_url"),
                             F.concat(F.lit(tmp + "/"), name).alias("staged_url"), F.lit(0).cast("long").alias("write_offset"))
        manifest = plan.select("request_id", "out_url", "staged_url", F.col("part_size").alias("length"))
        staging = scope.select("request_id", F.lit(tmp).alias("staging_url"))
        markers = scope.select("request_id", F.lit(root + "/_SUCCESS").alias("out_url"))
        return _finish(store, plan, manifest, scope, staging, markers, overwrite, source, checks, n_ranges)

    numbered = number_within(objects, ["request_id"], ["rel"], size="size")
    if concat:
        not_last = F.col("ordinal") < F.col("group_rows") - 1
        lay = numbered.agg(
            F.count(F.lit(1)).alias("n"), F.min_by("size", "ordinal").alias("first"),
            F.min(F.when(not_last, F.col("size"))).alias("lo"), F.max(F.when(not_last, F.col("size"))).alias("hi"),
        ).first()
        if not (lay["n"] == 1 or (lay["lo"] == lay["first"] == lay["hi"] and lay["first"] % b == 0)):
            raise TransferError(f"request {rid}: objects under {s3_url} cannot be joined block-aligned")
        staging_url = f"{root}.parts/{run}"
        staged = f"{staging_url}/{root.rsplit('/', 1)[-1]}"
        ranges = split_ranges(numbered, "size", p)
        plan = ranges.select("request_id", F.concat_ws("/", "url", "rel").alias("src_url"),
                             F.col("part_start").alias("src_offset"), "part_size", F.lit(root).alias("out_url"),
                             F.lit(staged).alias("staged_url"), (F.col("offset") + F.col("part_start")).alias("write_offset"))
        manifest = numbered.groupBy("request_id").agg(F.sum("size").cast("long").alias("length")).select(
            "request_id", F.lit(root).alias("out_url"), F.lit(staged).alias("staged_url"), "length")
        staging = scope.select("request_id", F.lit(staging_url).alias("staging_url"))
        return _finish(store, plan, manifest, scope, staging, None, overwrite, source, checks, n_ranges)
    tmp = f"{root}.parts/{run}"
    numbered = apart_from_folders(numbered, "rel")
    ranges = split_ranges(numbered, "size", p)
    plan = ranges.select("request_id", F.concat_ws("/", "url", public_url(F.col("rel"))).alias("src_url"),
                         F.col("part_start").alias("src_offset"), "part_size",
                         F.concat(F.lit(root + "/"), F.col("rel")).alias("out_url"),
                         F.concat(F.lit(tmp + "/"), F.col("rel")).alias("staged_url"), F.col("part_start").alias("write_offset"))
    manifest = numbered.select("request_id", F.concat(F.lit(root + "/"), F.col("rel")).alias("out_url"),
                               F.concat(F.lit(tmp + "/"), F.col("rel")).alias("staged_url"), F.col("size").alias("length"))
    staging = scope.select("request_id", F.lit(tmp).alias("staging_url"))
    markers = scope.select("request_id", F.lit(root + "/_SUCCESS").alias("out_url"))
    return _finish(store, plan, manifest, scope, staging, markers, overwrite, source, checks, n_ranges)


def _upload(spark, store, source, rid, fs_url, bucket, key, concat, p, run, overwrite, checks):
    listing = _listing(spark, source, rid, fs_url, recursive=False)
    files = listing.filter(~naming.name_of(F.col("rel")).rlike(r"^[_.]") & (F.col("size") > 0))
    files = files.withColumn("src_url", F.when(F.col("rel") == "", F.col("url")).otherwise(F.concat_ws("/", "url", "rel")))
    ranges = split_ranges(files, "size", p).select("request_id", "src_url", "part_start", "part_size")
    parts = number_within(ranges, ["request_id"], ["src_url", "part_start"], size="part_size").withColumn(
        "part_number", F.col("ordinal") + 1
    ).checkpoint(eager=True)
    scope = spark.createDataFrame([(rid,)], "request_id long")
    area = f"staging://upload-{run}/{rid}"
    staging = scope.select("request_id", F.lit(area).alias("staging_url"))
    if concat:
        st = parts.agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if((F.col("part_number") < F.col("group_rows")) & (F.col("part_size") < MIN_PART_SIZE)).alias("small"),
            F.sum("part_size").alias("length"),
        ).first()
        if st["n"] > MAX_PARTS:
            raise TransferError(f"request {rid}: too_many_parts")
        if st["small"] > 0:
            raise TransferError(f"request {rid}: part_too_small")
        if st["n"] == 0:
            raise TransferError(f"request {rid}: no_parts")
        out = f"s3://{bucket}/{key}"
        plan = parts.select("request_id", "src_url", F.col("part_start").alias("src_offset"), "part_size",
                            F.lit(out).alias("out_url"), F.lit(area + "/object").alias("staged_url"),
                            F.col("offset").alias("write_offset"))
        manifest = scope.select("request_id", F.lit(out).alias("out_url"), F.lit(area + "/object").alias("staged_url"),
                                F.lit(int(st["length"])).cast("long").alias("length"))
        return _finish(store, plan, manifest, scope, staging, None, overwrite, source, checks, int(st["n"]), parts)
    name = naming.part_name(F.col("part_number"))
    plan = parts.select("request_id", "src_url", F.col("part_start").alias("src_offset"), "part_size",
                        F.concat(F.lit(f"s3://{bucket}/{key}/"), name).alias("out_url"),
                        F.concat(F.lit(area + "/"), name).alias("staged_url"), F.lit(0).cast("long").alias("write_offset"))
    manifest = plan.select("request_id", "out_url", "staged_url", F.col("part_size").alias("length"))
    markers = scope.select("request_id", F.lit(f"s3://{bucket}/{key}/_SUCCESS").alias("out_url"))
    return _finish(store, plan, manifest, scope, staging, markers, overwrite, source, checks)
