"""Transfer jobs over the service's tables.

Each job selects the requests of one mode, copies their bytes through a
:class:`~blobshift.sinks.store.Store` rooted in a fresh folder under the
session's ``spark.checkpoint.dir`` (one folder per request, as if each
request ran as its own job), reads every written file back, and returns
what was written with lengths and MD5s.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobshift.operators import inventory, requests
from blobshift.plans import transfers
from blobshift.settings import new_run_dir
from blobshift.sinks import tables
from blobshift.sinks.store import Store
from blobshift.sources.tables import Tables


def _store(spark: SparkSession, job: str) -> Store:
    return Store(new_run_dir(spark, job, mounted=True), per_request=True)


def _current(t: Tables) -> DataFrame:
    return inventory.current_objects(t.object_listing, ("size",), history=False)


def _classified(t: Tables) -> DataFrame:
    downloads = requests.accepted_downloads(requests.route(t.transfer_requests))
    return requests.classify_sources(downloads, _current(t), requests.requested_depths(downloads))


def _depths(t: Tables) -> list[int]:
    return requests.requested_depths(requests.accepted_downloads(requests.route(t.transfer_requests)))


def _mode(t: Tables, kind: str, concat: bool) -> DataFrame:
    c = F.col("concat") if concat else ~F.col("concat")
    return _classified(t).filter((F.col("source_kind") == kind) & c)


def _uploads(t: Tables, concat: bool) -> DataFrame:
    c = F.col("concat") if concat else ~F.col("concat")
    return requests.accepted_uploads(requests.route(t.transfer_requests)).filter(c)


def download_file_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy requested single objects into folders of numbered part files.

    The requests that failed, with the reason, are the table ``failed`` next to the files.
    """
    t = Tables(spark, tables_dir)
    store = _store(spark, "download-file-parts")
    result = transfers.download_file_parts(spark, _mode(t, "file", False), t.object_bytes, store)
    tables.write_version(result.failed, f"{store.root}/failed")
    return result.written


def download_file_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy requested single objects into one identical file each."""
    t = Tables(spark, tables_dir)
    store = _store(spark, "download-file-concat")
    return transfers.download_file_concat(spark, _mode(t, "file", True), t.object_bytes, store).written


def download_dir_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy every object under requested prefixes, keeping relative names."""
    t = Tables(spark, tables_dir)
    store = _store(spark, "download-dir-files")
    dirs = _mode(t, "dir", False)
    return transfers.download_dir_files(spark, dirs, _current(t), t.object_bytes, store, depths=_depths(t)).written


def download_dir_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join every object under requested prefixes into one file, after the layout check."""
    t = Tables(spark, tables_dir)
    store = _store(spark, "download-dir-concat")
    dirs = _mode(t, "dir", True)
    return transfers.download_dir_concat(spark, dirs, _current(t), t.object_bytes, store, depths=_depths(t)).written


def upload_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload cluster files or folders as numbered part objects plus a marker."""
    t = Tables(spark, tables_dir)
    return transfers.upload_parts(spark, _uploads(t, False), t.staged_files, _store(spark, "upload-parts")).written


def upload_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload cluster files or folders as one object each, all-or-nothing.

    The receipts of all parts, in order, are the table ``receipts`` next to the objects.
    """
    t = Tables(spark, tables_dir)
    store = _store(spark, "upload-concat")
    result, receipts = transfers.upload_concat(spark, _uploads(t, True), t.staged_files, store)
    tables.write_version(receipts, f"{store.root}/receipts")
    return result.written


def concat_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join the part files of leftover '.parts' staging folders into their target files."""
    t = Tables(spark, tables_dir)
    return transfers.concat_parts(spark, t.staged_files, Store(new_run_dir(spark, "concat-parts", mounted=True)))
