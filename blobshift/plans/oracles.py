"""Reference SQL (DuckDB dialect) that states what the report jobs return.

The statements live beside the jobs as ``sql/<name>.sql`` and read the
service's tables as views named after them. They are a second, independent
statement of each report, used to check the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

from blobshift.plans import dispatch, reports, transfer_jobs
from blobshift.streaming import receipts, replication

REPORT_JOBS = {
    "route_requests": reports.route_requests,
    "dedupe_resubmissions": reports.dedupe_resubmissions,
    "classify_sources": reports.classify_sources,
    "drop_markers": reports.drop_markers,
    "listing_changes": reports.listing_changes,
    "prefix_rollup": reports.prefix_rollup,
    "size_histogram": reports.size_histogram,
    "largest_objects": reports.largest_objects,
    "choose_part_size": reports.choose_part_size,
    "split_ranges": reports.split_ranges_of_listing,
    "part_folder_health": reports.part_folder_health,
    "source_changed_after_listing": reports.source_changed_after_listing,
    "duplicate_content": reports.duplicate_content,
    "part_digests": reports.part_digests,
    "select_part_files": reports.select_part_files,
    "staged_folder_health": reports.staged_folder_health,
    "hdfs_block_usage": reports.hdfs_block_usage,
    "find_stale_staging": reports.find_stale_staging,
    "collect_receipts": reports.collect_receipts,
    "check_multipart_completion": reports.check_multipart_completion,
    "multipart_etag": reports.multipart_etag,
    "request_outcomes": reports.request_outcomes,
    "transfer_throughput": reports.transfer_throughput,
    "straggler_tasks": reports.straggler_tasks,
    "retry_report": reports.retry_report,
    "executor_load": reports.executor_load,
    "slow_executors": reports.slow_executors,
    "late_event_report": reports.late_event_report,
    "daily_transfer_volume": reports.daily_transfer_volume,
    "list_objects": reports.list_objects,
    "number_parts": reports.number_parts,
    "name_parts": reports.name_parts,
    "check_concat_layout": reports.check_concat_layout,
    "plan_transfers": reports.plan_transfers,
    "archived_sources": reports.archived_sources,
    "read_objects": reports.read_objects,
    "read_ranges": reports.read_ranges,
    "sync_plan": reports.sync_plan,
    "verify_copy": reports.verify_copy,
    "verify_download": reports.verify_download,
    "resume_stopped_transfer": reports.resume_stopped_transfer,
    "drop_empty_parts": reports.drop_empty_parts,
    "scan_parts": reports.scan_parts,
    "receipt_etag_check": reports.receipt_etag_check,
    "endpoint_traffic": reports.endpoint_traffic,
    "round_trip_check": reports.round_trip_check,
    "run_scaling": reports.run_scaling,
    "transfer_cost_by_bucket": reports.transfer_cost_by_bucket,
    "destination_conflicts": reports.destination_conflicts,
    "endpoint_defaults": reports.endpoint_defaults,
}


# Jobs that write files, read them back, and report what they wrote.
TRANSFER_JOBS = {
    "download_file_parts": transfer_jobs.download_file_parts,
    "download_file_concat": transfer_jobs.download_file_concat,
    "download_dir_files": transfer_jobs.download_dir_files,
    "download_dir_concat": transfer_jobs.download_dir_concat,
    "upload_parts": transfer_jobs.upload_parts,
    "upload_concat": transfer_jobs.upload_concat,
    "concat_parts": transfer_jobs.concat_parts,
}

# Jobs that maintain tables (inventory, validated listing, abort list, dispatch).
TABLE_JOBS = {
    "run_requests": dispatch.run_requests,
}

# Structured Streaming jobs, run over everything available.
STREAM_JOBS = {
    "receipts_upsert_stream": receipts.receipts_upsert_stream,
    "replicate_buckets_stream": replication.replicate_buckets_stream,
}

ALL_JOBS = {**REPORT_JOBS, **TRANSFER_JOBS, **TABLE_JOBS, **STREAM_JOBS}


SQL_PACKAGES = ("blobshift.plans", "blobshift.streaming")


def _sql_files() -> dict:
    found = {}
    for pkg in SQL_PACKAGES:
        folder = resources.files(pkg).joinpath("sql")
        for p in folder.iterdir():
            if p.name.endswith(".sql"):
                found[p.name[:-4]] = p
    return found


def sql_text(name: str) -> str:
    return _sql_files()[name].read_text()


def available() -> list[str]:
    return sorted(_sql_files())


REPORT_SQL = {name: sql_text(name) for name in available() if name in REPORT_JOBS}
TRANSFER_SQL = {name: sql_text(name) for name in available() if name in TRANSFER_JOBS}
TABLE_SQL = {name: sql_text(name) for name in available() if name in TABLE_JOBS}
STREAM_SQL = {name: sql_text(name) for name in available() if name in STREAM_JOBS}
ALL_SQL = {**REPORT_SQL, **TRANSFER_SQL, **TABLE_SQL, **STREAM_SQL}
