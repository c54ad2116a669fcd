"""A batch of requests run from submission to result tables, and part files checked by number."""

import hashlib
import os
from types import SimpleNamespace

from blobshift.operators import requests as operators
from blobshift.operators.verify import verify_download
from blobshift.plans.dispatch import outcomes, run_all
from tests.chain import NOW

REQUEST = (
    "request_id long, submitted_at timestamp, submitted_by string, src string, dst string, concat boolean, "
    "part_size long, block_size long"
)
OBJECT = "bucket string, key string, size long, etag string, last_modified timestamp, listed_at timestamp, storage_class string"
FETCHED = "bucket string, key string, content binary, fetched_at timestamp"
STAGED = "path string, length long, block_size long, replication int, modified_at timestamp, content binary"


def test_objects_are_listed_only_for_folders_that_will_be_copied(spark, scratch, monkeypatch):
    """Refused requests for a large folder must not cost a row for each of its objects."""
    listed, under_prefix = [], operators.under_prefix

    def recorded(downloads, *args, **kwargs):
        listed.extend(r.request_id for r in downloads.select("request_id").collect())
        return under_prefix(downloads, *args, **kwargs)

    monkeypatch.setattr(operators, "under_prefix", recorded)
    folders = {1: ("gone", False), 2: ("gone", True), 3: ("uneven", True), 4: ("whole", False), 5: ("whole", True)}
    sizes = {"gone/a": 4, "gone/b": 4, "uneven/a": 4, "uneven/b": 8, "uneven/c": 4, "whole/a": 4, "whole/b": 4, "whole/c": 1}
    t = SimpleNamespace(
        transfer_requests=spark.createDataFrame(
            [(i, NOW, None, f"s3://b/{k}", f"hdfs://n:1/{i}", c, 4, 4) for i, (k, c) in folders.items()], REQUEST),
        object_listing=spark.createDataFrame([("b", k, n, '"e"', NOW, NOW, "STANDARD") for k, n in sizes.items()], OBJECT),
        object_bytes=spark.createDataFrame([("b", k, bytearray(n), NOW) for k, n in sizes.items() if k != "gone/b"], FETCHED),
        staged_files=spark.createDataFrame([], STAGED),
    )
    run_all(spark, t, scratch)
    assert {(r.request_id, r.status, r.files, r.bytes) for r in outcomes(spark, scratch).collect()} == {
        (1, "refused", 0, 0), (2, "refused", 0, 0), (3, "refused", 0, 0), (4, "done", 4, 9), (5, "done", 1, 9)}
    assert sorted(listed) == [4, 5]


def test_a_part_is_extra_only_without_a_range_of_its_number(spark):
    requests = spark.createDataFrame(
        [(1, "b", "k", "hdfs://n:1/out", False, 2)],
        "request_id long, bucket string, key string, fs_url string, concat boolean, part_size long")
    fetched = spark.createDataFrame([("b", "k", bytearray(b"abcd"), NOW)], FETCHED)
    files = {"part-00000": b"ab", "part-0": b"ab", "part-00001": b"xx", "part-00002": b"old"}
    staged = spark.createDataFrame(
        [(f"hdfs://n:1/out/{n}", len(c), 1 << 26, 3, NOW, bytearray(c)) for n, c in files.items()], STAGED)
    got = {(r["path"].rsplit("/", 1)[1], r["status"]) for r in verify_download(requests, fetched, staged).collect()}
    assert got == {("part-00000", "equal"), ("part-00001", "different"), ("part-00002", "extra")}
