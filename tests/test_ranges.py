"""Range splitting and in-group numbering against brute force."""

import random

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from blobshift.operators.ranges import RANGE_CHUNK, number_within, split_ranges
from blobshift.operators.tasklog import lower_median

P = 64 << 20


def ranges_of(spark, sizes, part_size):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(sizes)], "id long, size long")
    out = split_ranges(df, "size", part_size).select("id", "part_index", "part_start", "part_size")
    return sorted(tuple(r) for r in out.collect())


def test_boundaries_of_the_default_part_size(spark):
    got = ranges_of(spark, [P, P - 1, P + 1, 1, 5 * P // 2, 0], P)
    assert got == [
        (0, 0, 0, P),
        (1, 0, 0, P - 1),
        (2, 0, 0, P), (2, 1, P, 1),
        (3, 0, 0, 1),
        (4, 0, 0, P), (4, 1, P, P), (4, 2, 2 * P, P // 2),
    ]


def test_ranges_cross_chunk_boundaries(spark):
    size = (RANGE_CHUNK + 3) * 1024 + 7
    got = ranges_of(spark, [size], 1024)
    assert len(got) == RANGE_CHUNK + 4
    assert [r[1] for r in got] == list(range(RANGE_CHUNK + 4))
    assert sum(r[3] for r in got) == size
    assert got[-1][3] == 7


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=5000), min_size=1, max_size=8),
       st.integers(min_value=1, max_value=700))
def test_ranges_tile_each_object(spark, sizes, part_size):
    got = ranges_of(spark, sizes, part_size)
    for i, size in enumerate(sizes):
        mine = [r for r in got if r[0] == i]
        assert sum(r[3] for r in mine) == size
        pos = 0
        for k, (_, idx, start, n) in enumerate(mine):
            assert idx == k and start == pos and 0 < n <= part_size
            pos += n
        assert all(r[3] == part_size for r in mine[:-1])


def test_number_within_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    # one group holds most rows; names include odd bytes and nested paths
    for g, n in [(1, 3000), (2, 5), (3, 1), (4, 400)]:
        for i in range(n):
            rows.append((g, f"k/{rng.randrange(10**6):06d}/é\t{i}", rng.randrange(0, 5000)))
    df = spark.createDataFrame(rows, "g long, name string, size long")
    got = number_within(df, ["g"], ["name"], size="size", num_partitions=7)
    got = got.select("g", "name", "ordinal", "offset", "group_rows").toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "name", "size"])
    pdf["b"] = pdf["name"].map(lambda s: s.encode())
    pdf = pdf.sort_values(["g", "b"], kind="stable")
    pdf["ordinal"] = pdf.groupby("g").cumcount()
    pdf["offset"] = pdf.groupby("g")["size"].cumsum() - pdf["size"]
    pdf["group_rows"] = pdf.groupby("g")["g"].transform("size")
    want = sorted(map(tuple, pdf[["g", "name", "ordinal", "offset", "group_rows"]].values.tolist()))
    assert sorted(map(tuple, got.values.tolist())) == want


def test_lower_median(spark):
    rows = [("a", float(v)) for v in [5, 1, 4, 2, 3]] + [("b", float(v)) for v in [10, 20, 30, 40]] + [("c", 7.0)]
    df = spark.createDataFrame(rows, "run string, v double")
    got = {r["run"]: r["median"] for r in lower_median(df, ["run"], "v").collect()}
    assert got == {"a": 3.0, "b": 20.0, "c": 7.0}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.binary(min_size=0, max_size=3000), min_size=1, max_size=5), st.integers(min_value=1, max_value=900))
def test_read_ranges_then_join_is_identity(spark, blobs, part_size):
    from pyspark.sql import functions as F

    from blobshift.operators.fetched import read_ranges

    objects = spark.createDataFrame(
        [("b", f"k{i}", bytearray(blob)) for i, blob in enumerate(blobs)], "bucket string, key string, content binary"
    )
    ranges = split_ranges(objects.withColumn("n", F.octet_length("content")), "n", part_size).select(
        "bucket", "key", "part_index", "part_start", "part_size"
    )
    parts = read_ranges(ranges, objects, part_size).collect()
    for i, blob in enumerate(blobs):
        mine = sorted((r["part_index"], bytes(r["content"])) for r in parts if r["key"] == f"k{i}")
        assert b"".join(c for _, c in mine) == blob
        assert all(0 < len(c) <= part_size for _, c in mine)


def test_read_ranges_rejects_ranges_past_the_end(spark):
    import pytest

    from blobshift.operators.fetched import read_ranges

    objects = spark.createDataFrame([("b", "k", bytearray(b"abcdef"))], "bucket string, key string, content binary")
    bad = spark.createDataFrame([("b", "k", 0, 4, 4)], "bucket string, key string, part_index long, part_start long, part_size long")
    with pytest.raises(Exception, match="invalid range"):
        read_ranges(bad, objects, 4).collect()
