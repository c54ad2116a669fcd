"""Helpers that turn files in a test store back into the service's tables,
so one transfer's output can feed the next."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import functions as F

from blobshift.operators import inventory, requests
from blobshift.sinks.store import Store

NOW = dt.datetime(2026, 10, 1, 12, 0, 0)


def put_object(store: Store, bucket: str, key: str, data: bytes) -> None:
    path = store.path(f"s3://{bucket}/{key}")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def read_url(store: Store, url: str) -> bytes:
    with open(store.path(url), "rb") as fh:
        return fh.read()


def _walk(base: str):
    for folder, _, files in os.walk(base):
        for name in files:
            full = os.path.join(folder, name)
            yield os.path.relpath(full, base).replace(os.sep, "/"), full


def object_tables(spark, store: Store, bucket: str):
    """(object_listing, object_bytes) for every object of ``bucket`` in the store."""
    base = os.path.dirname(store.path(f"s3://{bucket}/x"))
    listing, fetched = [], []
    for key, full in _walk(base):
        data = open(full, "rb").read()
        etag = '"' + hashlib.md5(data).hexdigest() + '"'
        listing.append((bucket, key, len(data), etag, NOW, NOW, "STANDARD"))
        fetched.append((bucket, key, bytearray(data), NOW))
    lst = spark.createDataFrame(
        listing, "bucket string, key string, size long, etag string, last_modified timestamp, "
        "listed_at timestamp, storage_class string")
    byt = spark.createDataFrame(fetched, "bucket string, key string, content binary, fetched_at timestamp")
    return lst, byt


def staged_table(spark, store: Store, authority: str):
    """staged_files rows for every file under hdfs://<authority>/ in the store."""
    base = os.path.dirname(store.path(f"hdfs://{authority}/x"))
    rows = []
    for rel, full in _walk(base):
        data = open(full, "rb").read()
        rows.append((f"hdfs://{authority}/{rel}", len(data), 8 << 20, 1, NOW, bytearray(data)))
    return spark.createDataFrame(
        rows, "path string, length long, block_size long, replication int, modified_at timestamp, content binary")


def request(spark, request_id, src, dst, concat, part_size=None, block_size=None):
    df = spark.createDataFrame(
        [(request_id, src, dst, concat, part_size, block_size)],
        "request_id long, src string, dst string, concat boolean, part_size long, block_size long",
    ).withColumn("submitted_at", F.lit(NOW).cast("timestamp"))
    return requests.route(df)


def classified(spark, routed, listing):
    return requests.classify_sources(requests.accepted_downloads(routed), inventory.current_objects(listing))
