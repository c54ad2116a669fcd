"""transfer() between mounted stores: the chain of downloads and uploads,
refusals before any byte moves, and listings beyond 1,000 keys.
Payloads are seeded random bytes."""

import os
import random

import pytest

from blobshift.plans.store_transfer import TransferError, transfer
from blobshift.sinks.store import Store
from tests.chain import put_object, read_url

MIB = 1 << 20
S3 = "s3://bkt"
FS = "hdfs://nn:8020"


def payload(n, seed):
    return random.Random(seed).randbytes(n)


@pytest.fixture
def store(scratch):
    return Store(os.path.join(scratch, "store"))


def test_chain_through_the_store(spark, store):
    big = payload(20 * MIB, 21)
    put_object(store, "bkt", "big_file", big)
    kw = dict(part_size=8 * MIB, block_size=8 * MIB)
    transfer(spark, store, f"{S3}/big_file", f"{FS}/step1", concat=True, **kw)
    assert read_url(store, f"{FS}/step1") == big
    transfer(spark, store, f"{FS}/step1", f"{S3}/step2", concat=True, **kw)
    out = transfer(spark, store, f"{FS}/step1", f"{S3}/step3", concat=False, **kw)
    assert sorted(r["path"].rsplit("/", 1)[1] for r in out.written.collect()) == [
        "_SUCCESS", "part-00001", "part-00002", "part-00003"]
    transfer(spark, store, f"{S3}/step2", f"{FS}/step4", concat=True, **kw)
    assert read_url(store, f"{FS}/step4") == big
    transfer(spark, store, f"{S3}/step3", f"{FS}/step5", concat=True, **kw)
    assert read_url(store, f"{FS}/step5") == big
    transfer(spark, store, f"{S3}/step3", f"{FS}/step6", concat=False, **kw)
    transfer(spark, store, f"{FS}/step6", f"{S3}/step7", concat=True, **kw)
    transfer(spark, store, f"{S3}/step7", f"{FS}/step8", concat=True, **kw)
    assert read_url(store, f"{FS}/step8") == big
    res = transfer(spark, store, f"{S3}/step2", f"{FS}/step9", concat=False, **kw)
    assert len(res.written.collect()) == 4
    transfer(spark, store, f"{FS}/step9", f"{S3}/step10", concat=False, **kw)
    transfer(spark, store, f"{S3}/step10", f"{FS}/step11", concat=True, **kw)
    assert read_url(store, f"{FS}/step11") == big


def test_refusals_leave_nothing_behind(spark, store):
    for i, size in enumerate([5, 6, 7]):
        put_object(store, "bkt", f"uneven/{i}", payload(size * MIB, 30 + i))
    with pytest.raises(TransferError, match="block-aligned"):
        transfer(spark, store, f"{S3}/uneven", f"{FS}/joined", concat=True, part_size=8 * MIB, block_size=8 * MIB)
    assert not os.path.exists(store.path(f"{FS}/joined"))
    with pytest.raises(TransferError, match="unsupported_schemes"):
        transfer(spark, store, f"{S3}/uneven", f"{S3}/copy")
    with pytest.raises(TransferError, match="missing"):
        transfer(spark, store, f"{S3}/nothing-here", f"{FS}/x")
    transfer(spark, store, f"{S3}/uneven", f"{FS}/files", concat=False)
    with pytest.raises(TransferError, match="part_too_small"):
        transfer(spark, store, f"{FS}/files", f"{S3}/small-parts", concat=True, part_size=2 * MIB, block_size=MIB)
    assert not os.path.exists(store.path(f"{S3}/small-parts"))


def test_more_than_a_thousand_keys_and_odd_names(spark, store):
    names = [f"k{i:04d}" for i in range(1001)] + ["_meta", ".hidden", "empty", "x_SUCCESS", "_SUCCESS", "sub/inner"]
    for i, n in enumerate(names):
        put_object(store, "bkt", f"many/{n}", b"" if n == "empty" else bytes([i % 251]) * (i % 7 + 1))
    res = transfer(spark, store, f"{S3}/many", f"{FS}/many")
    paths = {r["path"] for r in res.written.collect()}
    kept = [n for n in names if not n.endswith("_SUCCESS")]
    assert paths == {f"{FS}/many/{n}" for n in kept} | {f"{FS}/many/_SUCCESS"}
    for n in kept:
        assert read_url(store, f"{FS}/many/{n}") == read_url(store, f"{S3}/many/{n}")


def test_files_made_by_ordinary_means(spark, store):
    long_key = "k" * 900
    names = ["my file.txt", "100%.txt", "a%20b", "文" * 30, "é", "x" * 255]
    folder = os.path.join(store.root, "s3", "bkt", "plain")
    os.makedirs(folder)
    for n in names:
        with open(os.path.join(folder, n), "wb") as fh:
            fh.write(n.encode())
    put_object(store, "bkt", f"plain/{long_key}", b"long")
    res = transfer(spark, store, f"{S3}/plain", f"{FS}/plain")
    assert {r["path"] for r in res.written.collect()} == {f"{FS}/plain/{n}" for n in [*names, long_key, "_SUCCESS"]}
    for n in names:
        with open(os.path.join(store.root, "hdfs", "nn:8020", "plain", n), "rb") as fh:
            assert fh.read() == n.encode()
    assert read_url(store, f"{FS}/plain/{long_key}") == b"long"


@pytest.mark.parametrize("name", ["", ".", "..", "%~=", "%~+x", "a\0b", "%00" * 200, "文" * 300, "a/../../b", "a//b", "a/"])
def test_every_name_stays_inside_and_reads_back(store, name):
    base, path = store.path("s3://b/k"), store.path(f"s3://b/k/{name}")
    assert os.path.normpath(path) == path and path.startswith(base + os.sep)
    assert all(len(os.fsencode(part)) <= 255 for part in path.split(os.sep))
    assert store.relative_name(base, path) == name


def test_a_shorter_second_upload_leaves_no_old_parts(spark, store):
    for name, size in [("long", 5), ("short", 2)]:
        target = store.path(f"{FS}/{name}")
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(payload(size * MIB, size))
    kw = dict(part_size=MIB, block_size=MIB)
    transfer(spark, store, f"{FS}/long", f"{S3}/out", **kw)
    with pytest.raises(TransferError, match="exists"):
        transfer(spark, store, f"{FS}/short", f"{S3}/out", **kw)
    assert len(os.listdir(store.path(f"{S3}/out"))) == 6
    transfer(spark, store, f"{FS}/short", f"{S3}/out", overwrite=True, **kw)
    assert sorted(os.listdir(store.path(f"{S3}/out"))) == ["_SUCCESS", "part-00001", "part-00002"]
    former = [names for _, _, names in os.walk(os.path.join(store.root, "replaced")) if names]
    assert [len(names) for names in former] == [6]
