"""The chain through all transfer modes, listing by many tasks, and checks by range."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from blobshift.plans.store_transfer import TransferError, transfer
from blobshift.plans.transfer_chain import CHAIN, rehearse
from blobshift.sinks import files as sink
from blobshift.sinks.store import Store
from blobshift.sources.files import list_under
from blobshift.sources.tables import SCHEMAS
from tests.chain import NOW, put_object, read_url

MIB = 1 << 20


def test_every_step_keeps_the_bytes(spark, scratch):
    draw = random.Random(3)
    contents = {("b", "é"): draw.randbytes(3 * MIB), ("b", "a/b"): draw.randbytes(2 * MIB + 1), ("B", "z"): b"", ("c", "gone"): None}
    rows = [(bucket, key, data and bytearray(data), NOW) for (bucket, key), data in contents.items()]
    store = Store(os.path.join(scratch, "store"))
    files = rehearse(spark, spark.createDataFrame(rows, SCHEMAS["object_bytes"]), store).collect()
    whole = (contents["b", "a/b"] + contents["b", "é"]) * 4
    assert 16 * MIB < len(whole) < 22 * MIB
    parts = [whole[i : i + 8 * MIB] for i in range(0, len(whole), 8 * MIB)]
    etag = hashlib.md5(b"".join(hashlib.md5(p).digest() for p in parts)).hexdigest() + f"-{len(parts)}"
    digest = lambda data: (len(data), hashlib.md5(data).hexdigest())
    want = {(0, "load 0 % 样本", *digest(whole), None)}
    for step, _, side, joined in CHAIN:
        top = f"load {step} % 样本"
        if joined:
            want.add((step, top, *digest(whole), etag if side == "s3" else None))
        else:
            # numbers start at 1 in an upload, and a folder keeps the names it had there
            first = 0 if step == 9 else 1
            want |= {(step, f"{top}/part-{i:05d}", *digest(p), None) for i, p in enumerate(parts, first)}
            want.add((step, f"{top}/_SUCCESS", *digest(b""), None))
    assert {tuple(f) for f in files} == want and len(files) == len(want)
    assert rehearse(spark, spark.createDataFrame([], SCHEMAS["object_bytes"]), store).count() == 0


def test_many_folders_are_listed_by_many_tasks(spark, scratch):
    store = Store(scratch)
    names = {f"{i % 40}/{i}/file" for i in range(200)} | {"top", "a/b/c/d/e"}
    for name in names:
        put_object(store, "b", f"p/{name}", name.encode())
    roots = spark.createDataFrame([(1, "s3://b/p"), (1, "s3://b/p/top"), (1, "s3://b/none")], "request_id long, url string")
    for folders in (3, 1000):
        found = list_under(roots, store, folders=folders)
        assert {(r.url, r.rel, r["size"]) for r in found.collect()} == {("s3://b/p", n, len(n)) for n in names} | {("s3://b/p/top", "", 3)}
        tasks = found.select(F.spark_partition_id()).distinct().count()
        assert tasks > 10 if folders == 3 else tasks <= 3
    assert {r.rel for r in list_under(roots, store, recursive=False).collect()} == {"top", ""}


def test_a_range_that_reads_back_differently_is_an_error(spark, scratch, monkeypatch):
    store = Store(scratch)
    data = random.Random(1).randbytes(3 * MIB)
    put_object(store, "b", "big", data)
    result = transfer(spark, store, "s3://b/big", "hdfs://n/good", concat=True, part_size=MIB, block_size=MIB)
    assert [(r.path, r.length, r.md5) for r in result.written.collect()] == [("hdfs://n/good", len(data), None)]
    assert read_url(store, "hdfs://n/good") == data
    asked = transfer(spark, store, "s3://b/big", "hdfs://n/asked", concat=True, part_size=MIB, block_size=MIB, md5=True)
    assert [r.md5 for r in asked.written.collect()] == [hashlib.md5(data).hexdigest()]
    read = sink.range_digests
    damaged = lambda ranges, at: read(ranges, at).withColumn("md5", F.when(F.col("write_offset") != MIB, F.col("md5")))
    monkeypatch.setattr(sink, "range_digests", damaged)
    with pytest.raises(TransferError, match=f"differs from its source at {MIB}"):
        transfer(spark, store, "s3://b/big", "hdfs://n/bad", concat=True, part_size=MIB, block_size=MIB)
