"""Publishing staged files can be repeated, as lost executors make Spark repeat tasks."""

import hashlib
import os
import tracemalloc
from types import SimpleNamespace

import pyarrow as pa
import pytest

from blobshift.sinks.files import publish, run, write_ranges
from blobshift.sinks.store import Store

FILES = "request_id bigint, out_url string, staged_url string, length bigint"


@pytest.mark.parametrize("overwrite", [False, True])
def test_a_repeated_publish_keeps_the_files(spark, scratch, overwrite):
    store = Store(scratch)
    staged, out, empty = "hdfs://h:1/run/x", "hdfs://h:1/out/x", "hdfs://h:1/out/none"
    os.makedirs(os.path.dirname(store.path(staged, 1)))
    with open(store.path(staged, 1), "wb") as fh:
        fh.write(b"payload!")
    files = spark.createDataFrame([(1, out, staged, 8), (1, empty, None, 0)], FILES)
    for _ in range(2):
        run(publish(files, store, overwrite))
        with open(store.path(out, 1), "rb") as fh:
            assert fh.read() == b"payload!"
        assert os.path.getsize(store.path(empty, 1)) == 0


def test_a_missing_staged_file_is_an_error(spark, scratch):
    files = spark.createDataFrame([(1, "hdfs://h:1/out/y", "hdfs://h:1/run/y", 8)], FILES)
    with pytest.raises(Exception, match="missing"):
        run(publish(files, Store(scratch), True))


def test_contents_are_written_without_copies_in_memory(scratch):
    size, url = 1 << 22, "hdfs://h:1/run/z"
    batch = pa.record_batch({
        "request_id": [1, 1], "out_url": [url, url], "staged_url": [url, url], "write_offset": [0, size],
        "data": pa.array([b"a" * size, b"b" * size], "binary"),
    })
    task = lambda function, schema: list(function(iter([batch])))
    plan = SimpleNamespace(select=lambda *columns: SimpleNamespace(mapInArrow=task, mapInPandas=task))
    tracemalloc.start()
    (done,) = write_ranges(plan, Store(scratch))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < size
    assert done["written"].to_pylist() == [size, size] and done["error"].null_count == 2
    assert done["md5"].to_pylist() == [hashlib.md5(c * size).hexdigest() for c in (b"a", b"b")]
    with open(Store(scratch).path(url, 1), "rb") as fh:
        assert fh.read() == b"a" * size + b"b" * size
