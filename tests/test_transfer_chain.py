"""Transfers through a real folder: a download/upload chain, part and block
sizes, and a directory of unequal files. Payloads are seeded random bytes."""

import os
import random

import pytest

from blobshift.operators import inventory
from blobshift.plans import transfers
from blobshift.sinks.store import Store
from tests.chain import NOW, classified, object_tables, put_object, read_url, request, staged_table

MIB = 1 << 20
BKT = "bkt"
NN = "nn:8020"


def payload(n, seed):
    return random.Random(seed).randbytes(n)


@pytest.fixture
def store(scratch):
    return Store(os.path.join(scratch, "store"))


def download(spark, store, rid, src_key, dst, concat, mode, part=8 * MIB, block=8 * MIB, overwrite=False):
    listing, fetched = object_tables(spark, store, BKT)
    routed = request(spark, rid, f"s3://{BKT}/{src_key}", f"hdfs://{NN}/{dst}", concat, part, block)
    c = classified(spark, routed, listing)
    cur = inventory.current_objects(listing)
    if mode == "download_file_parts":
        return transfers.download_file_parts(spark, c, fetched, store)
    if mode == "download_file_concat":
        return transfers.download_file_concat(spark, c, fetched, store, overwrite=overwrite)
    if mode == "download_dir_files":
        return transfers.download_dir_files(spark, c, cur, fetched, store)
    return transfers.download_dir_concat(spark, c, cur, fetched, store)


def upload(spark, store, rid, src, dst_key, concat, part=8 * MIB, block=8 * MIB):
    staged = staged_table(spark, store, NN)
    routed = request(spark, rid, f"hdfs://{NN}/{src}", f"s3://{BKT}/{dst_key}", concat, part, block)
    if concat:
        return transfers.upload_concat(spark, routed, staged, store)
    return transfers.upload_parts(spark, routed, staged, store)


def test_single_objects_are_split_into_sized_parts(spark, store):
    big = payload(20 * MIB, 1)
    put_object(store, BKT, "big_file", big)
    put_object(store, BKT, "small_file", payload(8 * MIB, 2))
    res = download(spark, store, 1, "big_file", "big", False, "download_file_parts")
    rows = sorted((r["part_index"], r["part_size"]) for r in res.written.collect() if r["part_index"] is not None)
    assert rows == [(0, 8 * MIB), (1, 8 * MIB), (2, 4 * MIB)]
    joined = b"".join(read_url(store, f"hdfs://{NN}/big/part-{i:05d}") for i in range(3))
    assert joined == big
    assert read_url(store, f"hdfs://{NN}/big/_SUCCESS") == b""
    res = download(spark, store, 2, "small_file", "small", False, "download_file_parts")
    assert sorted(r["part_index"] for r in res.written.collect() if r["part_index"] is not None) == [0]


def test_round_trip_chain(spark, store):
    big = payload(20 * MIB, 3)
    put_object(store, BKT, "big_file", big)
    download(spark, store, 1, "big_file", "step1", True, "download_file_concat")
    assert read_url(store, f"hdfs://{NN}/step1") == big
    result, receipts = upload(spark, store, 2, "step1", "step2", True)
    assert [r["status"] for r in result.written.collect()] == ["done"]
    assert [r["part_number"] for r in receipts.orderBy("part_number").collect()] == [1, 2, 3]
    upload(spark, store, 3, "step1", "step3", False)
    assert sorted(os.listdir(os.path.dirname(store.path(f"s3://{BKT}/step3/x")))) == [
        "_SUCCESS", "part-00001", "part-00002", "part-00003"]
    download(spark, store, 4, "step2", "step4", True, "download_file_concat")
    assert read_url(store, f"hdfs://{NN}/step4") == big
    download(spark, store, 5, "step3", "step5", True, "download_dir_concat")
    assert read_url(store, f"hdfs://{NN}/step5") == big
    download(spark, store, 6, "step3", "step6", False, "download_dir_files")
    upload(spark, store, 7, "step6", "step7", True)
    download(spark, store, 8, "step7", "step8", True, "download_file_concat")
    assert read_url(store, f"hdfs://{NN}/step8") == big
    download(spark, store, 9, "step2", "step9", False, "download_file_parts")
    upload(spark, store, 10, "step9", "step10", False)
    download(spark, store, 11, "step10", "step11", True, "download_dir_concat")
    assert read_url(store, f"hdfs://{NN}/step11") == big
    leftovers = [d for d, _, _ in os.walk(store.root) if d.endswith(".parts") or "_temporary" in d]
    assert leftovers == []


@pytest.mark.parametrize("part_mib,block_mib", [(8, 8), (8, 4), (4, 4), (6, 3)])
def test_part_and_block_sizes(spark, store, part_mib, block_mib):
    big = payload(20 * MIB, 4)
    put_object(store, BKT, "big_file", big)
    p, b = part_mib * MIB, block_mib * MIB
    download(spark, store, 1, "big_file", "whole", True, "download_file_concat", p, b)
    assert read_url(store, f"hdfs://{NN}/whole") == big
    res = download(spark, store, 2, "big_file", "split", False, "download_file_parts", p, b)
    n = len([r for r in res.written.collect() if r["part_index"] is not None])
    assert n == -(-len(big) // p)
    assert b"".join(read_url(store, f"hdfs://{NN}/split/part-{i:05d}") for i in range(n)) == big


def test_uneven_directory(spark, store):
    files = {name: payload(size * MIB, 10 + i) for i, (name, size) in enumerate([("0", 5), ("1", 6), ("2", 7)])}
    for name, data in files.items():
        put_object(store, BKT, f"uneven/{name}", data)
    res = download(spark, store, 1, "uneven", "joined", True, "download_dir_concat")
    assert [r["status"] for r in res.written.collect()] == ["bad_layout"]
    assert not os.path.exists(store.path(f"hdfs://{NN}/joined"))
    assert not os.path.exists(store.path(f"hdfs://{NN}/joined.parts"))
    download(spark, store, 2, "uneven", "files", False, "download_dir_files")
    for name, data in files.items():
        assert read_url(store, f"hdfs://{NN}/files/{name}") == data
    result, _ = upload(spark, store, 3, "files", "one", True)
    assert [r["status"] for r in result.written.collect()] == ["done"]
    assert read_url(store, f"s3://{BKT}/one") == files["0"] + files["1"] + files["2"]
    upload(spark, store, 4, "files", "parts", False)
    for i, name in enumerate(["0", "1", "2"], start=1):
        assert read_url(store, f"s3://{BKT}/parts/part-{i:05d}") == files[name]


def test_existing_destination_is_refused_unless_overwriting(spark, store):
    put_object(store, BKT, "obj", payload(3 * MIB, 5))
    target = store.path(f"hdfs://{NN}/taken")
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "wb") as fh:
        fh.write(b"old")
    res = download(spark, store, 1, "obj", "taken", True, "download_file_concat")
    assert res.written.count() == 0
    assert [r["reason"] for r in res.failed.collect()] == ["destination_exists"]
    assert read_url(store, f"hdfs://{NN}/taken") == b"old"


def test_failed_task_publishes_nothing(spark, store):
    data = payload(3 * MIB, 6)
    put_object(store, BKT, "obj", data)
    # a file squatting on the staging folder's place makes the writing task fail
    blocker = store.path(f"hdfs://{NN}/out.parts")
    os.makedirs(os.path.dirname(blocker), exist_ok=True)
    with open(blocker, "wb") as fh:
        fh.write(b"not ours")
    res = download(spark, store, 1, "obj", "out", True, "download_file_concat")
    (failed,) = res.failed.collect()
    assert (failed.request_id, failed.reason) == (1, "write_failed") and "out.parts" in failed.error
    assert res.written.count() == 0
    assert not os.path.exists(store.path(f"hdfs://{NN}/out"))
    with open(blocker, "rb") as fh:
        assert fh.read() == b"not ours"


def test_failed_publish_keeps_the_staged_file(spark, store):
    data = payload(2 * MIB, 7)
    put_object(store, BKT, "obj", data)
    # a non-empty folder where the joined file must appear makes publishing fail
    target = store.path(f"hdfs://{NN}/dest")
    os.makedirs(os.path.join(target, "occupied"))
    res = download(spark, store, 1, "obj", "dest", True, "download_file_concat", 1 * MIB, 1 * MIB, overwrite=True)
    (failed,) = res.failed.collect()
    assert (failed.request_id, failed.reason) == (1, "target_failed") and failed.error
    assert res.written.count() == 0
    staging = store.path(f"hdfs://{NN}/dest.parts")
    staged = [os.path.join(d, n) for d, _, names in os.walk(staging) for n in names]
    assert len(staged) == 1
    with open(staged[0], "rb") as fh:
        assert fh.read() == data


def test_earlier_staging_is_left_alone(spark, store):
    data = payload(2 * MIB, 8)
    put_object(store, BKT, "obj", data)
    # staging left by an earlier, stopped run of the same destination
    earlier = store.path(f"hdfs://{NN}/again.parts/part-00000")
    os.makedirs(os.path.dirname(earlier))
    with open(earlier, "wb") as fh:
        fh.write(b"earlier run")
    download(spark, store, 1, "obj", "again", True, "download_file_concat", 1 * MIB, 1 * MIB)
    assert read_url(store, f"hdfs://{NN}/again") == data
    assert sorted(os.listdir(os.path.dirname(earlier))) == ["part-00000"]


def test_an_object_named_as_a_folder_is_kept_beside_a_good_request(spark, store):
    when = NOW
    objects = {"d/x": b"file", "d/x/y": b"inner", "good/z": b"fine"}
    listing = spark.createDataFrame(
        [(BKT, k, len(v), '"e"', when, when, "STANDARD") for k, v in objects.items()],
        "bucket string, key string, size long, etag string, last_modified timestamp, listed_at timestamp, storage_class string")
    fetched = spark.createDataFrame(
        [(BKT, k, bytearray(v), when) for k, v in objects.items()],
        "bucket string, key string, content binary, fetched_at timestamp")
    routed = request(spark, 1, f"s3://{BKT}/d", f"hdfs://{NN}/d", False).unionByName(
        request(spark, 2, f"s3://{BKT}/good", f"hdfs://{NN}/good", False))
    res = transfers.download_dir_files(
        spark, classified(spark, routed, listing), inventory.current_objects(listing), fetched, store)
    assert {(r["request_id"], r["path"], r["length"]) for r in res.written.collect()} == {
        (1, f"hdfs://{NN}/d/x", 4), (1, f"hdfs://{NN}/d/x/y", 5), (1, f"hdfs://{NN}/d/_SUCCESS", 0),
        (2, f"hdfs://{NN}/good/z", 4), (2, f"hdfs://{NN}/good/_SUCCESS", 0)}
