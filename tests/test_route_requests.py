"""Routing and validation of transfer requests."""

from pyspark.sql import functions as F

from blobshift.operators.requests import route

MIB64 = 64 << 20


def routed(spark, rows):
    df = spark.createDataFrame(
        rows, "request_id long, src string, dst string, concat boolean, part_size long, block_size long"
    ).withColumn("submitted_at", F.current_timestamp())
    return {r["request_id"]: r.asDict() for r in route(df).collect()}


def test_schemes(spark):
    got = routed(spark, [
        (1, "s3://bucket/data/file.bin", "hdfs://nn:8020/dest", False, None, None),
        (2, "hdfs://nn:8020/a", "hdfs://nn:8020/b", False, None, None),
        (3, "s3://bucket/a", "s3://bucket/b", False, None, None),
        (4, "hdfs://nn:8020/a", "s3://bucket/up/", True, None, None),
        (5, "S3://bucket/a", "hdfs://nn/b", False, None, None),
        (6, "s3a://bucket/a", "hdfs://nn/b", False, None, None),
    ])
    assert got[1]["direction"] == "download" and got[1]["error"] is None
    assert (got[1]["bucket"], got[1]["key"], got[1]["fs_url"]) == ("bucket", "data/file.bin", "hdfs://nn:8020/dest")
    assert got[1]["part_size"] == MIB64 and got[1]["block_size"] == MIB64 and got[1]["staging_url"] is None
    for i in (2, 3, 5, 6):
        assert got[i]["error"] == "unsupported_schemes" and got[i]["direction"] is None
    assert got[4]["direction"] == "upload" and got[4]["key"] == "up" and got[4]["fs_url"] == "hdfs://nn:8020/a"


def test_bad_urls_keys_and_sizes(spark):
    got = routed(spark, [
        (1, " s3://bucket/a", "hdfs://nn/b", False, None, None),
        (2, "", "hdfs://nn/b", False, None, None),
        (3, "s3://bucket", "hdfs://nn/b", False, None, None),
        (4, "s3://bucket/", "hdfs://nn/b", False, None, None),
        (5, "hdfs:/missing-authority", "s3://b/k", False, None, None),
        (6, "s3://b/k", "hdfs://nn/x", False, 0, None),
        (7, "s3://b/k", "hdfs://nn/x", False, 1 << 31, 1 << 20),
        (8, "s3://b/k", "hdfs://nn/x", False, 3 << 20, 2 << 20),
        (9, "s3://b/k//x/", "hdfs://nn/x", True, 4 << 20, 2 << 20),
        (10, "file:///tmp/local.bin", "hdfs://nn/x", False, None, None),
    ])
    assert [got[i]["error"] for i in range(1, 11)] == [
        "bad_url", "bad_url", "missing_key", "missing_key", "bad_url", "bad_size", "bad_size",
        "not_multiple", None, "bad_url",
    ]
    assert got[9]["key"] == "k//x" and got[9]["staging_url"] == "hdfs://nn/x.parts"
    assert all(got[i]["bucket"] is None and got[i]["part_size"] is None for i in (1, 6, 8))
