"""Streaming upsert of multipart part receipts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobshift.functions.digests import normalise_etag
from blobshift.settings import new_run_dir
from blobshift.sinks import tables
from blobshift.sources.tables import SCHEMAS
from blobshift.streaming.source import run_to_end, table_stream

RECEIPT_COLUMNS = ["upload_id", "part_number", "bucket", "key", "part_size", "etag", "attempt", "received_at"]


def _best(df: DataFrame) -> DataFrame:
    row = F.struct(*[c for c in RECEIPT_COLUMNS if c not in ("upload_id", "part_number")])
    return df.groupBy("upload_id", "part_number").agg(
        F.max_by(row, F.struct("attempt", "received_at")).alias("__r")
    ).select("upload_id", "part_number", "__r.*")


def upsert_receipts(batch: DataFrame, table: str) -> None:
    """Merge a batch into the receipts table: per (upload_id, part_number) the
    highest attempt wins, then the latest arrival. The merge is a maximum, so
    replaying a batch or merging batches in any order gives the same table.
    All parts of an upload share a slice."""
    incoming = _best(batch.withColumn("etag", normalise_etag(F.col("etag"))).select(*RECEIPT_COLUMNS))
    tables.upsert_slices(incoming, table, ["upload_id"], _best)


def read_receipts(spark: SparkSession, table: str) -> DataFrame:
    return tables.read_slices(spark, table, SCHEMAS["upload_receipts"]).select(*RECEIPT_COLUMNS)


def track_receipts(stream: DataFrame, table: str, checkpoint: str) -> None:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_receipts(batch, table)

    run_to_end(stream.writeStream.foreachBatch(write_batch), checkpoint)


def receipts_upsert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts table kept current from the stream of part receipts."""
    root = new_run_dir(spark, "receipts")
    table = os.path.join(root, "receipts")
    track_receipts(table_stream(spark, tables_dir, "upload_receipts"), table, os.path.join(root, "checkpoint"))
    return read_receipts(spark, table)
