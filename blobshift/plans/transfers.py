"""The six transfer modes as Spark jobs, plus joining leftover staging folders.

Every mode follows the same shape:

1. validate requests and sources on metadata only (no byte moves for a
   request that will fail: bad layout, changed source, existing target);
2. plan ranges and let tasks write them with positional writes into staged
   files (one Spark job);
3. keep requests whose every range was written and publish their files by
   renaming staged files into place (one Spark job); a folder is completed
   elsewhere, marker included, and put in place by one rename;
4. remove the staging this run created and read the published files back
   to report their lengths and MD5s.

An error of a filesystem concerns one request and never stops the others: a
request that can't be written loses its staging, one that can't be published
keeps it, and both are reported in ``failed`` with the error.

Sources are DataFrames of object bytes (``bucket, key, content``) for
downloads and of cluster files (``path, content``) for uploads; outputs go
through a :class:`~blobshift.sinks.store.Store`.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blobshift.functions import naming, urls
from blobshift.operators import requests as req_ops
from blobshift.operators.fetched import latest_fetch
from blobshift.operators.ranges import number_within, slice_bytes, split_ranges
from blobshift.operators.staging import staging_parts, upload_sources
from blobshift.settings import MAX_PARTS, MIN_PART_SIZE
from blobshift.sinks import files as sink
from blobshift.sinks.store import Store, apart_from_folders, public_url


@dataclass
class TransferResult:
    """Rows describing what a transfer wrote, the requests that failed (request_id,
    reason, error), and for single-object uploads the part receipts (request_id,
    part_number, etag).

    A reason with an ``error`` is ``write_failed`` or ``target_failed``; the others were refused before writing."""

    written: DataFrame
    failed: DataFrame
    receipts: DataFrame | None = None


def _run_id() -> str:
    return uuid.uuid4().hex[:12]


def _with_source(file_requests: DataFrame, object_bytes: DataFrame) -> DataFrame:
    """Flag each single-object request whose latest fetch is gone or has another
    length than listed. Only lengths travel here (content is joined in once,
    by the write job, :func:`_attach_content`), so the modes checkpoint this
    metadata once and every later step reads it instead of re-deriving it."""
    latest = latest_fetch(object_bytes, with_content=False).select(
        "bucket", "key", F.col("length").alias("__len")
    )
    j = file_requests.join(latest, ["bucket", "key"], "left")
    changed = F.col("__len").isNull() | (F.col("__len") != F.col("bytes"))
    return j.withColumn("__reason", F.when(changed, F.lit("source_changed")))


def _attach_content(rows: DataFrame, object_bytes: DataFrame, key_col: str) -> DataFrame:
    """Add ``__content``, the latest fetched bytes of (bucket, ``key_col``)."""
    wanted = rows.select("bucket", F.col(key_col).alias("key")).distinct()
    latest = latest_fetch(object_bytes.join(wanted, ["bucket", "key"], "left_semi")).select(
        F.col("bucket").alias("__cbucket"), F.col("key").alias("__ckey"), F.col("content").alias("__content")
    )
    j = rows.join(latest, (F.col("bucket") == F.col("__cbucket")) & (F.col(key_col) == F.col("__ckey")))
    return j.drop("__cbucket", "__ckey")


def _existing_targets(reqs: DataFrame, url_col: str, store: Store) -> DataFrame:
    probe = reqs.select("request_id", F.col(url_col).alias("url")).distinct()
    return sink.existing(probe, store).filter("exists").select("request_id")


def _complete_requests(written: DataFrame, outputs: DataFrame, scope: DataFrame) -> DataFrame:
    """Requests in ``scope`` each of whose output files received exactly its
    length in written bytes (an empty file needs none)."""
    got = written.groupBy("request_id", "out_url").agg(F.sum("written").alias("__got"))
    files = outputs.select("request_id", "out_url", "length").join(got, ["request_id", "out_url"], "left")
    short = files.filter(F.coalesce("__got", F.lit(0)) != F.col("length")).select("request_id")
    return scope.select("request_id").distinct().join(short, "request_id", "left_anti")


def _write_and_publish(
    plan: DataFrame,
    outputs: DataFrame,
    store: Store,
    scope: DataFrame,
    staging: DataFrame,
    markers: DataFrame | None = None,
    overwrite: bool = False,
    source: Store | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write ``plan``'s ranges, then publish the ``outputs`` of complete requests.

    ``markers`` (request_id, out_url) are given where requests write folders.
    Each folder then appears at once and complete, and with ``overwrite`` one
    that was there before is kept whole under ``replaced://``.

    ``scope`` lists the request_ids taking part (a request may have no
    ranges, e.g. an empty object); ``outputs`` has (request_id, out_url,
    staged_url, length) per output file; ``staging`` has (request_id,
    staging_url) folders this run owns: removed when writing fails (abort)
    and after publishing, but kept when publishing itself fails. With a
    ``source`` store the plan names source ranges (``src_url``,
    ``src_offset``, ``part_size``) that tasks copy directly; otherwise it
    carries the bytes in ``data``. Returns the checkpointed ids of published
    requests, the written ranges, and the failed requests as in
    :class:`TransferResult`.
    """
    try:
        if source is not None:
            written = sink.copy_ranges(plan, source, store).checkpoint(eager=True)
        else:
            written = sink.write_ranges(plan, store).checkpoint(eager=True)
        whole = _complete_requests(written, outputs, scope).checkpoint(eager=True)
    except BaseException:
        # the job itself failed: abort, discarding the staged ranges of this run
        sink.remove_staging(staging, store)
        raise
    to_publish = outputs.select("request_id", "out_url", "staged_url", "length").join(whole, "request_id", "left_semi")
    if markers is None:
        steps = [sink.publish(to_publish, store, overwrite=overwrite, report=True).checkpoint(eager=True)]
    else:
        folder = F.regexp_replace("out_url", "/[^/]*$", "")
        folders = (
            markers.join(whole, "request_id", "left_semi").join(staging.distinct(), "request_id")
            .select("request_id", folder.alias("root"), F.concat("staging_url", F.lit(".new")).alias("new_url"))
            .checkpoint(eager=True)
        )
        inside = F.concat("new_url", F.substr("out_url", F.length("root") + 1))
        moved = to_publish.join(folders, "request_id").withColumn("out_url", inside)
        marks = folders.select("request_id", F.concat("new_url", F.lit("/_SUCCESS")).alias("out_url"))
        former = F.concat(F.lit(f"replaced://{_run_id()}/"), F.col("request_id").cast("string"))
        steps = [sink.publish(moved, replace(store, read_only=frozenset()), report=True).checkpoint(eager=True)]
        steps.append(sink.write_markers(_without_errors(marks, steps), store).checkpoint(eager=True))
        placed = _without_errors(folders, steps).select("request_id", "new_url", F.col("root").alias("out_url"), former.alias("former_url"))
        steps.append(sink.publish_folders(placed, store, overwrite).checkpoint(eager=True))
    unpublished = _first_errors(steps, "target_failed")
    unwritten = scope.select("request_id").distinct().join(whole, "request_id", "left_anti").join(
        _first_errors([written], "write_failed"), "request_id", "left"
    ).select("request_id", F.lit("write_failed").alias("reason"), "error")
    failed = unpublished.unionByName(unwritten).checkpoint(eager=True)
    # what could not be published stays staged, for inspection or another try
    kept = failed.where("reason = 'target_failed'")
    sink.remove_staging(staging.join(kept, "request_id", "left_anti"), store)
    return whole.join(kept, "request_id", "left_anti").checkpoint(eager=True), written, failed


def _first_errors(steps: list[DataFrame], reason: str) -> DataFrame:
    """One row (request_id, reason, error) per request with an error in any of ``steps``."""
    errors = reduce(DataFrame.union, [s.select("request_id", "error") for s in steps]).where("error is not null")
    return errors.groupBy("request_id").agg(F.lit(reason).alias("reason"), F.min("error").alias("error"))


def _without_errors(rows: DataFrame, steps: list[DataFrame]) -> DataFrame:
    return rows.join(_first_errors(steps, ""), "request_id", "left_anti")


def _refused(decision: DataFrame) -> DataFrame:
    """The requests that were refused, as rows of ``TransferResult.failed``."""
    return decision.where("reason is not null").select("request_id", "reason", F.lit(None).cast("string").alias("error"))


def _decide(candidates: DataFrame, reason: F.Column) -> DataFrame:
    """Freeze each request's refusal reason (null = go) before any byte moves.

    The decision is checkpointed so that it is not re-evaluated after the
    outputs exist; it holds ids and reasons only, never payload bytes.
    """
    return candidates.select("request_id", reason.alias("reason")).distinct().checkpoint(eager=True)


# -- downloads --------------------------------------------------------------

def _file_decisions(src: DataFrame, store: Store, overwrite: bool) -> DataFrame:
    """Refuse requests with a ``__reason``, and those whose ``__root`` exists unless ``overwrite`` is on."""
    exists = _existing_targets(src, "__root", store).withColumn("__exists", F.lit("destination_exists"))
    j = src.join(exists, "request_id", "left")
    reason = F.coalesce(F.col("__reason"), F.lit(None) if overwrite else F.col("__exists"))
    return _decide(j, reason)


def download_file_parts(spark, file_requests: DataFrame, object_bytes: DataFrame, store: Store,
                        overwrite: bool = False) -> TransferResult:
    """Single objects -> a folder of 'part-NNNNN' files (from 0) and an empty '_SUCCESS'.

    A request is refused, writing nothing, when its content is gone or its
    length differs from the listing, or its destination exists and
    ``overwrite`` is off.
    """
    run = _run_id()
    src = _with_source(file_requests, object_bytes).withColumn(
        "__root", urls.strip_trailing_slash(F.col("fs_url"))
    ).checkpoint(eager=True)
    decision = _file_decisions(src, store, overwrite)
    go = decision.filter(F.col("reason").isNull())
    ok = src.join(go, "request_id", "left_semi")
    ranges = split_ranges(ok, F.col("__len"), F.col("part_size")).withColumn(
        "__name", naming.part_name(F.col("part_index"))
    )
    tmp = F.concat(F.col("__root"), F.lit(f".parts/{run}"))
    out_url = F.concat_ws("/", "__root", "__name").alias("out_url")
    staged_url = F.concat_ws("/", tmp, F.col("__name")).alias("staged_url")
    plan = _attach_content(ranges, object_bytes, "key").select(
        "request_id", out_url, staged_url, F.lit(0).cast("long").alias("write_offset"),
        slice_bytes(F.col("__content"), F.col("part_start"), F.col("part_size")).alias("data"),
    )
    manifest = ranges.select(
        "request_id", out_url, staged_url, F.col("part_size").alias("length"), "part_index", "part_start", "part_size"
    ).checkpoint(eager=True)
    roots = ok.select("request_id", "__root")
    staging = roots.select("request_id", tmp.alias("staging_url"))
    markers = roots.select("request_id", F.concat(F.col("__root"), F.lit("/_SUCCESS")).alias("out_url"))
    complete, _, failed = _write_and_publish(plan, manifest, store, go, staging, markers, overwrite)
    files = manifest.join(complete, "request_id", "left_semi").select(
        "request_id", "out_url", "part_index", "part_start", "part_size"
    )
    marker_rows = markers.join(complete, "request_id", "left_semi").select(
        "request_id", "out_url", F.lit(None).cast("long").alias("part_index"),
        F.lit(None).cast("long").alias("part_start"), F.lit(0).cast("long").alias("part_size"),
    )
    listing = files.unionByName(marker_rows)
    back = sink.read_back(listing.select("request_id", "out_url"), store)
    written = listing.join(back.drop("length"), ["request_id", "out_url"]).select(
        "request_id", F.col("out_url").alias("path"), "part_index", "part_start", "part_size", "md5"
    )
    return TransferResult(written, _refused(decision).unionByName(failed))


def download_file_concat(spark, file_requests: DataFrame, object_bytes: DataFrame, store: Store,
                         overwrite: bool = False) -> TransferResult:
    """Single objects -> one identical file, ranges written in parallel into staging.

    Ranges land at their offsets in '<dst>.parts/<run>/<name>'; once all
    are written the file is renamed onto the destination and the run's
    staging removed ('<dst>.parts' too when nothing else is in it). A failed
    request leaves nothing at the destination.
    """
    run = _run_id()
    src = _with_source(file_requests, object_bytes).withColumn(
        "__root", urls.strip_trailing_slash(F.col("fs_url"))
    ).checkpoint(eager=True)
    decision = _file_decisions(src, store, overwrite)
    go = decision.filter(F.col("reason").isNull())
    ok = src.join(go, "request_id", "left_semi").withColumn(
        "__staging", F.concat(F.col("__root"), F.lit(f".parts/{run}"))
    ).withColumn("__staged", F.concat(F.col("__staging"), F.lit("/"), naming.name_of(F.col("__root"))))
    ranges = split_ranges(ok, F.col("__len"), F.col("part_size"))
    plan = _attach_content(ranges, object_bytes, "key").select(
        "request_id", F.col("__root").alias("out_url"), F.col("__staged").alias("staged_url"),
        F.col("part_start").alias("write_offset"),
        slice_bytes(F.col("__content"), F.col("part_start"), F.col("part_size")).alias("data"),
    )
    manifest = ok.select(
        "request_id", F.col("__root").alias("out_url"), F.col("__staged").alias("staged_url"),
        F.col("__len").alias("length"), F.col("__staging").alias("staging_url"),
        F.floor((F.col("__len") + F.col("part_size") - 1) / F.col("part_size")).cast("long").alias("parts"),
    ).checkpoint(eager=True)
    staging = manifest.select("request_id", "staging_url")
    complete, _, failed = _write_and_publish(plan, manifest, store, go, staging, None, overwrite)
    back = sink.read_back(manifest.join(complete, "request_id", "left_semi"), store)
    written = back.join(manifest.select("request_id", "parts"), "request_id").select(
        "request_id", F.col("out_url").alias("path"), "length", "parts", "md5"
    )
    return TransferResult(written, _refused(decision).unionByName(failed))


def check_dirs(dir_requests: DataFrame, current: DataFrame, object_bytes: DataFrame, joined: F.Column, depths=None) -> DataFrame:
    """Directory requests with the ``__reason`` to refuse them: 'bad_layout' where their
    objects can't be ``joined``, or 'source_changed' where any object's latest fetch is
    gone or has another length. Only requests without one need their objects listed."""
    latest = latest_fetch(object_bytes, with_content=False).select("bucket", "key", F.col("length").alias("__len"))
    changed = F.max(F.col("__len").isNull() | (F.col("__len") != F.col("size")))
    checked = req_ops.with_layout(dir_requests, current.join(latest, ["bucket", "key"], "left"), depths, __changed=changed)
    reason = F.when(joined & ~F.col("passes"), "bad_layout").when(F.col("__changed"), "source_changed")
    return checked.select(
        "request_id", "bucket", "key", "fs_url", "concat", "part_size", reason.alias("__reason"),
        urls.strip_trailing_slash(F.col("fs_url")).alias("__root"),
    )


def download_dir_files(spark, dir_requests: DataFrame, current: DataFrame, object_bytes: DataFrame,
                       store: Store, overwrite: bool = False, depths=None) -> TransferResult:
    """Every object under a prefix -> files under the destination by relative name, then '_SUCCESS'.

    All listed keys take part, however many. A request whose objects are
    not all fetched with their listed length, or whose destination exists
    while ``overwrite`` is off, is refused and writes nothing. An object whose
    name is also a folder of others is kept inside that folder.
    """
    run = _run_id()
    dirs = check_dirs(dir_requests, current, object_bytes, F.lit(False), depths).checkpoint(eager=True)
    decision = _file_decisions(dirs, store, overwrite)
    go = decision.filter(F.col("reason").isNull())
    tmp = F.concat(F.col("__root"), F.lit(f".parts/{run}"))
    objs = req_ops.under_prefix(dirs.join(go, "request_id", "left_semi"), current, False, depths).select(
        "request_id", "bucket", F.col("__obj").alias("obj_key"), F.col("__size").alias("size"), "rel_name", "part_size", "__root"
    ).checkpoint(eager=True)
    ok = apart_from_folders(objs, "rel_name").withColumn(
        "__out", F.concat(F.col("__root"), F.lit("/"), F.col("rel_name"))
    ).withColumn("__staged", F.concat(tmp, F.lit("/"), F.col("rel_name")))
    ranges = split_ranges(ok, F.col("size"), F.col("part_size"))
    plan = _attach_content(ranges, object_bytes, "obj_key").select(
        "request_id", F.col("__out").alias("out_url"), F.col("__staged").alias("staged_url"),
        F.col("part_start").alias("write_offset"),
        slice_bytes(F.col("__content"), F.col("part_start"), F.col("part_size")).alias("data"),
    )
    manifest = ok.select(
        "request_id", F.col("__out").alias("out_url"), F.col("__staged").alias("staged_url"),
        F.col("size").alias("length"), "__root",
    ).checkpoint(eager=True)
    roots = manifest.select("request_id", "__root").distinct()
    staging = roots.select("request_id", tmp.alias("staging_url"))
    markers = roots.select("request_id", F.concat(F.col("__root"), F.lit("/_SUCCESS")).alias("out_url"))
    complete, _, failed = _write_and_publish(plan, manifest, store, go, staging, markers, overwrite)
    files = manifest.join(complete, "request_id", "left_semi")
    listing = files.select("request_id", public_url(F.col("out_url")).alias("out_url")).unionByName(
        markers.join(complete, "request_id", "left_semi")
    )
    written = sink.read_back(listing, store).select("request_id", F.col("out_url").alias("path"), "length", "md5")
    return TransferResult(written, _refused(decision).unionByName(failed))


def download_dir_concat(spark, dir_requests: DataFrame, current: DataFrame, object_bytes: DataFrame,
                        store: Store, overwrite: bool = False, depths=None) -> TransferResult:
    """Every object under a prefix, in key order -> one file, after the layout check.

    The layout check runs on listing sizes before any byte moves; each
    object's ranges are written at the object's offset in the joined file,
    staged in '<dst>.parts/<run>/'.
    """
    run = _run_id()
    dirs = check_dirs(dir_requests, current, object_bytes, F.lit(True), depths).checkpoint(eager=True)
    decision = _file_decisions(dirs, store, overwrite)
    go = decision.filter(F.col("reason").isNull())
    objs = req_ops.dir_objects(dirs.join(go, "request_id", "left_semi"), current, depths)
    ok = objs.checkpoint(eager=True).withColumn(
        "__staging", F.concat(F.col("__root"), F.lit(f".parts/{run}"))
    ).withColumn("__staged", F.concat(F.col("__staging"), F.lit("/"), naming.name_of(F.col("__root"))))
    ranges = split_ranges(ok, F.col("size"), F.col("part_size"))
    plan = _attach_content(ranges, object_bytes, "obj_key").select(
        "request_id", F.col("__root").alias("out_url"), F.col("__staged").alias("staged_url"),
        (F.col("offset") + F.col("part_start")).alias("write_offset"),
        slice_bytes(F.col("__content"), F.col("part_start"), F.col("part_size")).alias("data"),
    )
    manifest = ok.groupBy("request_id", "__root", "__staged", "__staging").agg(
        F.sum("size").cast("long").alias("length")
    ).select(
        "request_id", F.col("__root").alias("out_url"), F.col("__staged").alias("staged_url"), "length",
        F.col("__staging").alias("staging_url"),
    ).checkpoint(eager=True)
    staging = manifest.select("request_id", "staging_url")
    complete, _, failed = _write_and_publish(plan, manifest, store, go, staging, None, overwrite)
    back = sink.read_back(manifest.join(complete, "request_id", "left_semi"), store)
    failed = _refused(decision).unionByName(failed)
    written = decision.select("request_id").join(failed, "request_id", "left").join(back, "request_id", "left").select(
        "request_id",
        F.coalesce(F.col("reason"), F.lit("done")).alias("status"),
        F.col("out_url").alias("path"), "length", "md5",
    )
    return TransferResult(written, failed)


# -- uploads ----------------------------------------------------------------

def upload_parts_plan(uploads: DataFrame, staged: DataFrame) -> DataFrame:
    """Parts of each upload: non-hidden, non-empty source files cut at the part
    size, numbered 1, 2, ... in (path, part_start) order; parts never span files."""
    files = upload_sources(uploads, staged).filter(F.col("length") > 0)
    ranges = split_ranges(files, F.col("length"), F.col("part_size"))
    meta = ranges.select("request_id", "path", "part_start", "part_size")
    numbered = number_within(meta, ["request_id"], ["path", "part_start"], size="part_size")
    numbered = numbered.withColumn("part_number", F.col("ordinal") + 1)
    # the content joins last, by path, and is sliced where it arrives
    named = numbered.join(uploads.select("request_id", "bucket", "key"), "request_id")
    return named.join(staged.select("path", "content"), "path")


def _upload_decisions(uploads: DataFrame, reason: F.Column, store: Store, overwrite: bool) -> DataFrame:
    target = F.concat(F.lit("s3://"), F.col("bucket"), F.lit("/"), F.col("key"))
    return _file_decisions(uploads.withColumn("__root", target).withColumn("__reason", reason), store, overwrite)


def upload_parts(spark, uploads: DataFrame, staged: DataFrame, store: Store, overwrite: bool = False) -> TransferResult:
    """Cluster file or folder -> objects 'key/part-00001'... and an empty 'key/_SUCCESS'.

    Source names are not kept; a request with no parts writes only the marker.
    One whose destination exists is refused unless ``overwrite`` is on.
    """
    run = _run_id()
    decision = _upload_decisions(uploads, F.lit(None).cast("string"), store, overwrite)
    uploads = uploads.join(decision.where("reason is null"), "request_id", "left_semi")
    parts = upload_parts_plan(uploads, staged).withColumn(
        "__obj", F.concat(F.col("key"), F.lit("/"), naming.part_name(F.col("part_number")))
    ).withColumn("__url", F.concat(F.lit("s3://"), F.col("bucket"), F.lit("/"), F.col("__obj")))
    area = F.concat(F.lit(f"staging://upload-{run}/"), F.col("request_id").cast("string"))
    staged_url = F.concat(area, F.lit("/"), naming.part_name(F.col("part_number"))).alias("staged_url")
    plan = parts.select(
        "request_id", F.col("__url").alias("out_url"), staged_url, F.lit(0).cast("long").alias("write_offset"),
        slice_bytes(F.col("content"), F.col("part_start"), F.col("part_size")).alias("data"),
    )
    manifest = parts.select(
        "request_id", "bucket", F.col("__obj").alias("object_key"), "part_number",
        F.col("__url").alias("out_url"), staged_url, F.col("part_size").alias("length"),
    ).checkpoint(eager=True)
    scope = uploads.select("request_id")
    staging = uploads.select("request_id", area.alias("staging_url"))
    marker_rows = uploads.select(
        "request_id", "bucket", F.concat(F.col("key"), F.lit("/_SUCCESS")).alias("object_key"),
        F.lit(None).cast("long").alias("part_number"),
        F.concat(F.lit("s3://"), F.col("bucket"), F.lit("/"), F.col("key"), F.lit("/_SUCCESS")).alias("out_url"),
    )
    complete, _, failed = _write_and_publish(
        plan, manifest, store, scope, staging, marker_rows.select("request_id", "out_url"), overwrite
    )
    listing = manifest.select("request_id", "bucket", "object_key", "part_number", "out_url").unionByName(
        marker_rows
    ).join(complete, "request_id", "left_semi")
    back = sink.read_back(listing.select("request_id", "out_url"), store)
    written = listing.join(back, ["request_id", "out_url"]).select(
        "request_id", "bucket", "object_key", "part_number", F.col("length").alias("size"), "md5"
    )
    return TransferResult(written, _refused(decision).unionByName(failed))


def upload_concat(
    spark, uploads: DataFrame, staged: DataFrame, store: Store, overwrite: bool = False
) -> tuple[TransferResult, DataFrame]:
    """Cluster file or folder -> one object that appears only if every part succeeds.

    Refuses before sending when there are more than 10,000 parts, a part
    other than the last below 5 MiB, no parts at all, or an object there
    already while ``overwrite`` is off. Parts are written at
    their offsets into a pending object that is published whole or
    discarded. Returns the result and the part receipts (request_id,
    part_number, etag = MD5 of the part), ordered by part number.
    """
    run = _run_id()
    parts = upload_parts_plan(uploads, staged)
    stats = parts.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("__n"),
        F.count_if((F.col("part_number") < F.col("group_rows")) & (F.col("part_size") < MIN_PART_SIZE)).alias("__small"),
        F.sum("part_size").cast("long").alias("__len"),
    )
    checked = uploads.join(stats, "request_id", "left").withColumn(
        "status",
        F.when(F.coalesce("__n", F.lit(0)) > MAX_PARTS, "too_many_parts")
        .when(F.coalesce("__small", F.lit(0)) > 0, "part_too_small")
        .when(F.coalesce("__n", F.lit(0)) == 0, "no_parts")
        .otherwise("done"),
    )
    decision = _upload_decisions(checked, F.when(F.col("status") != "done", F.col("status")), store, overwrite)
    checked = checked.join(decision, "request_id").withColumn("status", F.coalesce("reason", "status")).drop("reason")
    go = decision.filter(F.col("reason").isNull())
    area = F.concat(F.lit(f"staging://upload-{run}/"), F.col("request_id").cast("string"))
    manifest = checked.join(go, "request_id", "left_semi").select(
        "request_id", F.concat(F.lit("s3://"), F.col("bucket"), F.lit("/"), F.col("key")).alias("out_url"),
        F.concat(area, F.lit("/object")).alias("staged_url"), F.col("__len").alias("length"),
        area.alias("staging_url"), F.col("__n").alias("parts"),
    ).checkpoint(eager=True)
    ok_parts = parts.join(manifest.select("request_id", "out_url", "staged_url"), "request_id")
    plan = ok_parts.select(
        "request_id", "out_url", "staged_url", F.col("offset").alias("write_offset"),
        slice_bytes(F.col("content"), F.col("part_start"), F.col("part_size")).alias("data"),
    )
    complete, sent, failed = _write_and_publish(
        plan, manifest, store, go, manifest.select("request_id", "staging_url"), None, overwrite
    )
    back = sink.read_back(manifest.join(complete, "request_id", "left_semi"), store)
    stopped = checked.join(failed.select("request_id", "reason"), "request_id", "left")
    summary = stopped.select("request_id", "bucket", "key", F.coalesce("reason", "status").alias("status")).join(
        back.join(manifest.select("request_id", "parts"), "request_id"), "request_id", "left"
    )
    written = summary.select(
        "request_id", "bucket", "key", "status", F.col("parts").cast("long").alias("parts"), "length", "md5"
    )
    numbers = ok_parts.select("request_id", F.col("offset").alias("write_offset"), F.col("part_number").cast("int").alias("part_number"))
    receipts = numbers.join(complete, "request_id", "left_semi").join(
        sent.select("request_id", "write_offset", F.col("md5").alias("etag")), ["request_id", "write_offset"]
    ).select("request_id", "part_number", "etag").orderBy("request_id", "part_number")
    return TransferResult(written, _refused(decision).unionByName(failed)), receipts


# -- staging recovery -------------------------------------------------------

def concat_parts(spark, staged: DataFrame, store: Store) -> DataFrame:
    """Join the part files of each '.parts' staging folder, in part-number order,
    into the file the download should have produced, and publish it.

    The joined file is assembled in a staging area of this run and renamed
    onto the target only when every part was written; that area is then
    removed. The '.parts' folders themselves are left as found (removing
    them is a separate, approved step). Markers, checksum side files and
    other names are ignored.
    """
    run = _run_id()
    parts = staging_parts(staged).select(
        F.xxhash64("folder").alias("request_id"), "folder", "path", "n", "length", "content"
    )
    numbered = number_within(parts.drop("content"), ["request_id", "folder"], ["n", "path"], size="length")
    area = F.concat(F.lit(f"staging://concat-{run}/"), F.col("request_id").cast("string"))
    numbered = numbered.withColumn("__target", F.regexp_replace(F.col("folder"), r"\.parts$", "")).withColumn(
        "__staged", F.concat(area, F.lit("/joined"))
    ).withColumn("__area", area)
    plan = numbered.join(parts.select("path", "content"), "path").filter(F.col("length") > 0).select(
        "request_id", F.col("__target").alias("out_url"), F.col("__staged").alias("staged_url"),
        F.col("offset").alias("write_offset"), F.col("content").alias("data"),
    )
    manifest = numbered.groupBy("request_id", "folder", "__target", "__staged", "__area").agg(
        F.count(F.lit(1)).alias("parts"), F.sum("length").cast("long").alias("length")
    ).select(
        "request_id", "folder", F.col("__target").alias("out_url"), F.col("__staged").alias("staged_url"),
        "length", "parts", F.col("__area").alias("staging_url"),
    ).checkpoint(eager=True)
    complete, _, _ = _write_and_publish(
        plan, manifest, store, manifest.select("request_id"), manifest.select("request_id", "staging_url"),
        None, overwrite=True,
    )
    back = sink.read_back(manifest.join(complete, "request_id", "left_semi"), store)
    return manifest.join(back.drop("length"), ["request_id", "out_url"]).select(
        "folder", F.col("out_url").alias("target"), F.col("parts").cast("long").alias("parts"), "length", "md5"
    )
