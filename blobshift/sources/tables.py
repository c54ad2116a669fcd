"""Declared schemas of the transfer service's tables and a reader for them.

Every table is read with its declared schema rather than an inferred one, so
a file with a drifted column type fails loudly instead of flowing on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "store_endpoints": (
        "endpoint_id bigint, scheme string, authority string, region string, "
        "default_block_size bigint, replication int, added_at timestamp"
    ),
    "transfer_requests": (
        "request_id bigint, submitted_at timestamp, src string, dst string, "
        "concat boolean, part_size bigint, block_size bigint, submitted_by string"
    ),
    "object_listing": (
        "bucket string, key string, size bigint, etag string, last_modified timestamp, "
        "listed_at timestamp, storage_class string"
    ),
    "object_bytes": "bucket string, key string, content binary, fetched_at timestamp",
    "staged_files": (
        "path string, length bigint, block_size bigint, replication int, "
        "modified_at timestamp, content binary"
    ),
    "upload_receipts": (
        "upload_id string, request_id bigint, bucket string, key string, part_number int, "
        "part_size bigint, etag string, attempt int, received_at timestamp"
    ),
    "task_events": (
        "event_id bigint, run_id string, request_id bigint, part_index bigint, attempt int, "
        "executor string, kind string, bytes bigint, event_time timestamp, "
        "ingested_at timestamp, message string"
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)
