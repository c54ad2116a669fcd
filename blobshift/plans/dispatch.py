"""The entry point of the transfer service: validate, quarantine, dispatch, run.

Every submitted request is validated and routed; rejected requests go to a
quarantine table with their error, which the transfer modes never read.
Accepted downloads are classified against the current inventory, and each
accepted request is dispatched to one of the six modes, which then run as
Spark jobs writing their own result tables. Resubmissions run again under
their own request id.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobshift.operators import inventory, requests
from blobshift.plans import transfers
from blobshift.settings import new_run_dir, shared_dir
from blobshift.sinks import tables
from blobshift.sinks.store import Store
from blobshift.sources.tables import Tables


def dispatch_requests(transfer_requests: DataFrame, listing: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(routed, classified downloads, dispatch table) for a batch of requests."""
    routed = requests.route(transfer_requests)
    current = inventory.current_objects(listing, ("size",), history=False)
    shared_dir(transfer_requests.sparkSession)
    # every mode picks its requests from this one copy
    classified = requests.classify_sources(requests.accepted_downloads(routed), current).checkpoint(eager=True)
    return routed, classified, requests.dispatch(routed, classified)


def run_all(spark: SparkSession, t: Tables, root: str, read_only: frozenset[str] = frozenset()) -> DataFrame:
    """Validate, quarantine, dispatch and run every request; returns the dispatch table.

    Nothing is published on the filesystems in ``read_only`` (see :class:`Store`). Each mode's results are a table
    under ``results``, and its failed requests, with reason and error, one under ``failed``.
    """
    routed, classified, plan = dispatch_requests(t.transfer_requests, t.object_listing)
    plan_path = os.path.join(root, "dispatch")
    tables.write_version(plan, plan_path)
    plan = tables.read_latest(spark, plan_path)
    rejected = routed.filter(F.col("error").isNotNull()).select(
        "request_id", "src", "dst", "concat", "submitted_at", "error"
    )
    tables.write_version(rejected, os.path.join(root, "quarantine"))

    store = Store(os.path.join(root, "store"), per_request=True, read_only=read_only)
    depths = requests.requested_depths(requests.accepted_downloads(routed))
    inventory_path = os.path.join(root, "inventory")
    tables.write_version(inventory.current_objects(t.object_listing, ("size",), history=False), inventory_path)
    current = tables.read_latest(spark, inventory_path)
    accepted = routed.filter(F.col("error").isNull())

    def of_mode(df: DataFrame, mode: str) -> DataFrame:
        return df.join(plan.filter(F.col("mode") == mode).select("request_id"), "request_id", "left_semi")

    joined, receipts = transfers.upload_concat(spark, of_mode(accepted, "upload_concat"), t.staged_files, store)
    tables.write_version(receipts, os.path.join(root, "receipts"))
    results = {
        "download_file_parts": transfers.download_file_parts(
            spark, of_mode(classified, "download_file_parts"), t.object_bytes, store),
        "download_file_concat": transfers.download_file_concat(
            spark, of_mode(classified, "download_file_concat"), t.object_bytes, store),
        "download_dir_files": transfers.download_dir_files(
            spark, of_mode(classified, "download_dir_files"), current, t.object_bytes, store, depths=depths),
        "download_dir_concat": transfers.download_dir_concat(
            spark, of_mode(classified, "download_dir_concat"), current, t.object_bytes, store, depths=depths),
        "upload_parts": transfers.upload_parts(spark, of_mode(accepted, "upload_parts"), t.staged_files, store),
        "upload_concat": joined,
    }
    for mode, result in results.items():
        tables.write_version(result.written, os.path.join(root, "results", mode))
        tables.write_version(result.failed, os.path.join(root, "failed", mode))
    return plan


#: The column of each mode's result that holds the length of a published file.
LENGTHS = {
    "download_file_parts": "part_size",
    "download_file_concat": "length",
    "download_dir_files": "length",
    "download_dir_concat": "length",
    "upload_parts": "size",
    "upload_concat": "length",
}


def outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One row per request that ``run_all`` ran in ``root``: its mode, status, and the files and bytes it published.

    ``refused`` requests were never written; the reason is in their mode's ``failed`` table. ``write_failed`` and
    ``target_failed`` ones met an error of a filesystem, and published nothing.
    """
    tables_of = lambda kind: {mode: tables.read_latest(spark, os.path.join(root, kind, mode)) for mode in LENGTHS}
    published = [
        df.where(F.col(LENGTHS[mode]).isNotNull()).select("request_id", F.col(LENGTHS[mode]).alias("length"))
        for mode, df in tables_of("results").items()
    ]
    written = reduce(DataFrame.union, published).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")
    )
    failed = reduce(DataFrame.union, [df.select("request_id", "reason", "error") for df in tables_of("failed").values()])
    status = F.when(F.col("error").isNotNull(), F.col("reason")).otherwise("refused").alias("status")
    plan = tables.read_latest(spark, os.path.join(root, "dispatch")).where("mode is not null")
    return (
        plan.join(failed.select("request_id", status), "request_id", "left").join(written, "request_id", "left")
        .select(
            "request_id", "mode", F.coalesce("status", F.lit("done")).alias("status"),
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("files", "bytes")],
        )
    )


def run_despite_outage(spark: SparkSession, tables_dir: str, filesystem: str = "hdfs://hacluster") -> DataFrame:
    """Run every request while ``filesystem`` takes no new files: only downloads to it fail, and stay staged."""
    root = new_run_dir(spark, "run-despite-outage", mounted=True)
    run_all(spark, Tables(spark, tables_dir), root, frozenset([filesystem]))
    return outcomes(spark, root)


def run_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry point: run every submitted request and return how each was dispatched."""
    return run_all(spark, Tables(spark, tables_dir), new_run_dir(spark, "run-requests", mounted=True)).select(
        "request_id", "direction", "source_kind", "mode", "error"
    )
