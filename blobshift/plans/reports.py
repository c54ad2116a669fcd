"""Read-only jobs over the service's tables.

Each job takes a ``SparkSession`` and the folder holding the tables and
returns a DataFrame with a fixed schema. None of them writes anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobshift.operators import destinations, fetched, inventory, receipts, requests, staging, tasklog, usage, verify
from blobshift.operators.ranges import split_ranges
from blobshift.settings import DEFAULT_PART_SIZE
from blobshift.sources.tables import Tables


def _routed(t: Tables) -> DataFrame:
    return requests.route(t.transfer_requests)


def _current(t: Tables, fields=("size",)) -> DataFrame:
    """Current state of every object. Fixed-width fields keep the aggregation a
    hash aggregation; string fields (storage class) force a sort-based one, so
    they are only carried where a report needs them."""
    return inventory.current_objects(t.object_listing, fields, history=False)


def _depths(t: Tables) -> list[int]:
    """Key depths of all accepted downloads, found from the requests alone."""
    return requests.requested_depths(requests.accepted_downloads(_routed(t)))


def _classified(t: Tables, depths=None) -> DataFrame:
    return requests.classify_sources(requests.accepted_downloads(_routed(t)), _current(t), depths)


# -- requests ---------------------------------------------------------------

def route_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every request; derive direction, bucket, key, sizes and staging URL."""
    return _routed(Tables(spark, tables_dir)).select(*requests.ROUTE_COLUMNS)


def dedupe_resubmissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link resubmitted requests to the first identical request."""
    return requests.dedupe_resubmissions(Tables(spark, tables_dir).transfer_requests)


def classify_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory prefix, single object or missing, for each accepted download."""
    return _classified(Tables(spark, tables_dir)).select(
        "request_id", "bucket", "key", "source_kind", "objects", "bytes"
    )


def list_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current key under each download's prefix, or the object itself."""
    t = Tables(spark, tables_dir)
    return requests.list_objects(requests.accepted_downloads(_routed(t)), _current(t))


def number_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense ordinal and output offset of each directory object in key order."""
    t = Tables(spark, tables_dir)
    depths = _depths(t)
    dirs = _classified(t, depths).filter(F.col("source_kind") == "dir")
    return requests.number_parts(dirs, _current(t), depths)


def name_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output file names of every download."""
    t = Tables(spark, tables_dir)
    depths = _depths(t)
    return requests.name_parts(_classified(t, depths), _current(t), depths)


def check_concat_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Can each directory download be joined block-aligned?"""
    t = Tables(spark, tables_dir)
    depths = _depths(t)
    dirs = _classified(t, depths).filter(F.col("source_kind") == "dir")
    return requests.check_concat_layout(dirs, _current(t), depths)


def plan_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes, tasks and output blocks of every file or directory download."""
    t = Tables(spark, tables_dir)
    depths = _depths(t)
    return requests.plan_transfers(_classified(t, depths), _current(t), depths)


def archived_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Download sources in archive storage that need a restore first."""
    t = Tables(spark, tables_dir)
    depths = _depths(t)
    return requests.archived_sources(_classified(t, depths), _current(t, ("size", "storage_class")), depths=depths)


def split_ranges_of_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current object cut into ranges of the default part size."""
    cur = _current(Tables(spark, tables_dir)).select("bucket", "key", "size")
    return split_ranges(cur, F.col("size"), DEFAULT_PART_SIZE).select(
        "bucket", "key", "part_index", "part_start", "part_size"
    )


# -- inventory --------------------------------------------------------------

def drop_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current listing without success markers."""
    return inventory.drop_markers(_current(Tables(spark, tables_dir))).select("bucket", "key", "size")


def listing_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects whose size or ETag changed between consecutive listings."""
    return inventory.listing_changes(Tables(spark, tables_dir).object_listing)


def prefix_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects and bytes for every directory level of every bucket."""
    return inventory.prefix_rollup(_current(Tables(spark, tables_dir)))


def size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object counts and bytes per power-of-two size class and bucket."""
    return inventory.size_histogram(_current(Tables(spark, tables_dir)))


def largest_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest current objects of each bucket."""
    return inventory.largest_objects(_current(Tables(spark, tables_dir)))


def approx_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated p50/p90/p99 object size per bucket."""
    return inventory.approx_size_quantiles(_current(Tables(spark, tables_dir)))


def approx_distinct_dirs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct folders per bucket."""
    return inventory.approx_distinct_dirs(_current(Tables(spark, tables_dir)))


def choose_part_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A part size per object that keeps its upload within 10,000 parts."""
    return inventory.choose_part_size(_current(Tables(spark, tables_dir)))


def part_folder_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store folders of part objects: marker and missing part numbers."""
    return inventory.part_folder_health(_current(Tables(spark, tables_dir)))


# -- fetched bytes ----------------------------------------------------------

def source_changed_after_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects whose fetched bytes disagree with the current listing."""
    t = Tables(spark, tables_dir)
    return fetched.source_changed_after_listing(t.object_bytes, _current(t))


def duplicate_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of objects holding identical bytes."""
    return fetched.duplicate_content(Tables(spark, tables_dir).object_bytes)


def part_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetched object cut into 1 KiB parts with their MD5."""
    return fetched.part_digests(Tables(spark, tables_dir).object_bytes, 1024)


def read_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 4 KiB ranges of every fetched object, read in parallel."""
    latest = fetched.latest_content(Tables(spark, tables_dir).object_bytes)
    ranges = split_ranges(latest.select("bucket", "key", "length"), F.col("length"), 4096).drop("length")
    return fetched.read_ranges(ranges, latest, 4096)


def read_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each directory download's objects read whole and checked against the listing."""
    t = Tables(spark, tables_dir)
    depths = _depths(t)
    dirs = _classified(t, depths).filter(F.col("source_kind") == "dir")
    return verify.read_objects(dirs, _current(t), t.object_bytes, depths)


# -- cluster files ----------------------------------------------------------

def select_part_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Part files of cluster folders, picked by name."""
    return staging.select_part_files(Tables(spark, tables_dir).staged_files)


def staged_folder_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster part folders: marker and missing part numbers from zero."""
    return staging.staged_folder_health(Tables(spark, tables_dir).staged_files)


def hdfs_block_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, bytes, blocks and replicated bytes per cluster folder."""
    return staging.hdfs_block_usage(Tables(spark, tables_dir).staged_files)


def find_stale_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leftover staging and temporary folders (report only, nothing is deleted)."""
    return staging.find_stale_staging(Tables(spark, tables_dir).staged_files)


def _upload_sources(t: Tables, with_content: bool) -> DataFrame:
    return staging.upload_sources(requests.accepted_uploads(_routed(t)), t.staged_files, with_content)


def drop_empty_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload source files holding at least one byte."""
    t = Tables(spark, tables_dir)
    return staging.drop_empty_parts(_upload_sources(t, False)).select("request_id", "path", "length")


def scan_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every upload source cut into part-size ranges with their MD5."""
    t = Tables(spark, tables_dir)
    return staging.scan_parts(_upload_sources(t, True)).select(
        "request_id", "path", "part_start", "part_size", "md5"
    )


def sync_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects a directory download still has to copy."""
    t = Tables(spark, tables_dir)
    depths = _depths(t)
    dirs = _classified(t, depths).filter((F.col("source_kind") == "dir") & ~F.col("concat"))
    return verify.sync_plan(dirs, _current(t), t.staged_files, depths)


# -- receipts ---------------------------------------------------------------

def collect_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered part receipts that complete each multipart upload."""
    resolved = receipts.resolve_receipts(Tables(spark, tables_dir).upload_receipts)
    return receipts.collect_receipts(resolved)


def check_multipart_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Can each multipart upload be completed?"""
    resolved = receipts.resolve_receipts(Tables(spark, tables_dir).upload_receipts)
    return receipts.check_multipart_completion(resolved)


def multipart_etag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ETag each completable upload will have."""
    resolved = receipts.resolve_receipts(Tables(spark, tables_dir).upload_receipts)
    return receipts.multipart_etags(resolved)


def receipt_etag_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts against the digests of the source parts."""
    t = Tables(spark, tables_dir)
    uploads = requests.accepted_uploads(_routed(t)).filter(F.col("concat"))
    parts = staging.scan_parts(
        staging.upload_sources(uploads, t.staged_files, with_content=True).filter(F.col("length") > 0)
    )
    expected = staging.numbered_upload_parts(parts.drop("content")).select(
        "request_id", "part_number", "part_size", "md5"
    )
    resolved = receipts.resolve_receipts(t.upload_receipts)
    return verify.receipt_etag_check(uploads, expected, resolved)


# -- task log ---------------------------------------------------------------

def request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished or stopped, ranges done and bytes copied, per request."""
    return tasklog.request_outcomes(Tables(spark, tables_dir).task_events)


def transfer_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wall time and MiB/s of every finished run."""
    return tasklog.transfer_throughput(Tables(spark, tables_dir).task_events)


def straggler_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task attempts slower than three times their run's median."""
    return tasklog.straggler_tasks(Tables(spark, tables_dir).task_events)


def retry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Starts, failures, retries and failure rate per executor."""
    return tasklog.retry_report(Tables(spark, tables_dir).task_events)


def executor_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each run per executor and the executor's share."""
    return tasklog.executor_load(Tables(spark, tables_dir).task_events)


def slow_executors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Executors whose median copy rate is under half the overall median."""
    return tasklog.slow_executors(Tables(spark, tables_dir).task_events)


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late task events arrive, per day."""
    return tasklog.late_event_report(Tables(spark, tables_dir).task_events)


def daily_transfer_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes copied per day and direction."""
    t = Tables(spark, tables_dir)
    return tasklog.daily_transfer_volume(t.task_events, _routed(t))


def endpoint_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes per bucket or filesystem, and whether it is registered."""
    t = Tables(spark, tables_dir)
    return tasklog.endpoint_traffic(t.task_events, _routed(t), t.store_endpoints)


def resume_stopped_transfer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of stopped single-object downloads that still need copying."""
    t = Tables(spark, tables_dir)
    events = t.task_events
    files = _classified(t).filter(F.col("source_kind") == "file").join(
        tasklog.stopped_requests(events), "request_id", "left_semi"
    )
    ranges = split_ranges(files.select("request_id", "bytes", "part_size"), F.col("bytes"), F.col("part_size"))
    todo = ranges.join(tasklog.ended_ranges(events), ["request_id", "part_index"], "left_anti")
    return todo.select("request_id", "part_index", "part_start", "part_size")


# -- verification -----------------------------------------------------------

def verify_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory download destinations against their sources, by relative name."""
    t = Tables(spark, tables_dir)
    depths = _depths(t)
    roots = verify.root_depths(requests.accepted_downloads(_routed(t)))
    dirs = _classified(t, depths).filter((F.col("source_kind") == "dir") & ~F.col("concat"))
    return verify.verify_copy(dirs, _current(t), t.object_bytes, t.staged_files, depths, roots)


def verify_download(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-object download destinations against the source bytes."""
    t = Tables(spark, tables_dir)
    depths = _depths(t)
    roots = verify.root_depths(requests.accepted_downloads(_routed(t)))
    files = _classified(t, depths).filter(F.col("source_kind") == "file")
    return verify.verify_download(files, t.object_bytes, t.staged_files, roots)


def round_trip_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads of earlier download outputs against the original objects."""
    t = Tables(spark, tables_dir)
    routed = _routed(t)
    files = requests.classify_sources(requests.accepted_downloads(routed), _current(t)).filter(
        F.col("source_kind") == "file"
    )
    return verify.round_trip_check(requests.accepted_uploads(routed), files, t.object_bytes, t.staged_files)


def run_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: hosts, tasks copying at once, and the copy rate of each host."""
    return usage.run_scaling(Tables(spark, tables_dir).task_events)


def transfer_cost_by_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and task-seconds per month, source bucket and storage class."""
    t = Tables(spark, tables_dir)
    depths = _depths(t)
    return usage.transfer_cost(t.task_events, _classified(t, depths), _current(t, ("size", "storage_class")), depths)


def destination_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted requests whose destinations coincide or lie inside one another."""
    return destinations.destination_conflicts(_routed(Tables(spark, tables_dir)))


def endpoint_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks and raw bytes of each download by its filesystem's own defaults."""
    t = Tables(spark, tables_dir)
    depths = _depths(t)
    return destinations.endpoint_defaults(_classified(t, depths), t.transfer_requests, _current(t), t.store_endpoints, depths).select(
        "request_id", "authority", "block_size", "replication", "bytes", "blocks", "raw_bytes"
    )
