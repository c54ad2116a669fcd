"""Keeping a cluster copy of every object that the listings report.

Each batch of listings is merged with the objects still pending from earlier
ones. Those whose fetched content has the listed length are copied, the others
wait for the next batch. What has been copied is a table in slices, and a batch
rewrites only the slices of the objects it copies.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blobshift.operators.fetched import latest_fetch
from blobshift.operators.inventory import current_objects, drop_markers
from blobshift.settings import new_run_dir
from blobshift.sinks import files as sink
from blobshift.sinks import tables
from blobshift.sinks.store import INSIDE, Store
from blobshift.sources.tables import read_table
from blobshift.streaming.source import run_to_end, table_stream

OBJECT = ["bucket", "key"]
LISTED = "bucket string, key string, size bigint, etag string, listed_at timestamp"
COPIED = LISTED + ", length bigint, md5 string"


def copy_url(bucket: Column, key: Column) -> Column:
    """Where an object's copy is: in a folder of its own, so that keys can be files and folders at once."""
    return F.concat(F.lit("hdfs://replica/"), bucket, F.lit("/"), key, F.lit(INSIDE))


def _copy(objects: DataFrame, object_bytes: DataFrame, store: Store, batch_id: int) -> DataFrame:
    """Copy each object's latest content; returns those that arrived, with ``length`` and ``md5`` as read back."""
    named = objects.withColumn("request_id", F.lit(batch_id).cast("long")).withColumn("out_url", copy_url(F.col("bucket"), F.col("key")))
    staged = named.withColumn("staged_url", F.concat(F.lit(f"staging://replica-{batch_id}/"), F.sha2("out_url", 256)))
    content = latest_fetch(object_bytes.join(objects.select(*OBJECT), OBJECT, "left_semi")).select(*OBJECT, F.col("content").alias("data"))
    plan = staged.join(content, OBJECT).withColumn("write_offset", F.lit(0).cast("long"))
    written = sink.write_ranges(plan, store).checkpoint(eager=True)
    ready = staged.join(written.where("error is null").select("out_url"), "out_url").withColumn("length", F.col("size"))
    placed = sink.publish(ready, store, overwrite=True, report=True).where("error is null").checkpoint(eager=True)
    there = sink.read_back(placed, store).select("out_url", "length", "md5")
    return named.join(there, "out_url").where("length = size").select(*[c.split()[0] for c in COPIED.split(", ")])


def replicate_batch(batch: DataFrame, batch_id: int, object_bytes: DataFrame, store: Store, root: str) -> None:
    """Copy what is new or changed in a batch of listings, and what earlier ones left pending.

    Everything is derived from the tables as the earlier batches left them, so a batch can be repeated.
    """
    spark = batch.sparkSession
    copied, pending = os.path.join(root, "copied"), os.path.join(root, "pending")
    last = next(iter(tables.committed_batches(spark, pending, batch_id)), None)
    waiting = spark.createDataFrame([], LISTED) if last is None else spark.read.schema(LISTED).parquet(f"{pending}/batch={last}")
    columns = waiting.columns
    listed = drop_markers(batch).select(*columns).unionByName(waiting)
    wanted = current_objects(listed, ("size", "etag"), history=False).withColumn("slice", tables.slice_of(*OBJECT)).checkpoint(eager=True)

    touched = [r["slice"] for r in wanted.select("slice").distinct().collect()]
    known = tables.read_slices(spark, copied, COPIED, batch_id, touched)
    before = known.select(*OBJECT, *[F.col(c).alias(f"known_{c}") for c in ("size", "etag", "listed_at", "length", "md5")])
    todo = wanted.join(before, OBJECT, "left").where("known_listed_at is null or listed_at > known_listed_at")
    same = F.coalesce((F.col("size") == F.col("known_size")) & (F.col("etag") == F.col("known_etag")), F.lit(False))
    relisted = todo.where(same).select(*columns, F.col("known_length").alias("length"), F.col("known_md5").alias("md5"))
    changed = todo.where(~same).select(*columns).checkpoint(eager=True)

    lengths = latest_fetch(object_bytes, with_content=False).select(*OBJECT, "length")
    ready = changed.join(lengths, OBJECT).where("length = size").select(*columns).checkpoint(eager=True)
    news = _copy(ready, object_bytes, store, batch_id).unionByName(relisted).checkpoint(eager=True)
    new_slices = [r["slice"] for r in news.select(tables.slice_of(*OBJECT).alias("slice")).distinct().collect()]
    kept = known.where(tables.slice_of(*OBJECT).isin(new_slices)).join(news, OBJECT, "left_anti")
    tables.write_slices(kept.unionByName(news).withColumn("slice", tables.slice_of(*OBJECT)), copied, batch_id)
    tables.append_batch(changed.join(news, OBJECT, "left_anti"), pending, batch_id)


def replicas(spark: SparkSession, root: str) -> DataFrame:
    """Every object listed so far: its latest listing, and its copy if that has been made."""
    last = tables.committed_batches(spark, os.path.join(root, "pending"))
    if not last:
        waiting = spark.createDataFrame([], LISTED)
    else:
        waiting = spark.read.schema(LISTED).parquet(f"{root}/pending/batch={last[0]}")
    copies = tables.read_slices(spark, os.path.join(root, "copied"), COPIED).join(waiting, OBJECT, "left_anti")
    status = lambda text: F.lit(text).alias("status")
    return copies.select(*OBJECT, "listed_at", status("copied"), "length", "md5").unionByName(
        waiting.select(*OBJECT, "listed_at", status("pending")), allowMissingColumns=True
    )


def replicate(listings: DataFrame, object_bytes: DataFrame, store: Store, root: str) -> None:
    """Follow ``listings`` to their end. Called again with the same ``root``, it goes on where it stopped."""
    copy = lambda batch, batch_id: replicate_batch(batch, batch_id, object_bytes, store, root)
    run_to_end(listings.writeStream.foreachBatch(copy), os.path.join(root, "checkpoint"))


def replicate_buckets_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of all objects in the listings, kept by a stream over them."""
    root = new_run_dir(spark, "replicate-buckets", mounted=True)
    listings = table_stream(spark, tables_dir, "object_listing")
    replicate(listings, read_table(spark, tables_dir, "object_bytes"), Store(os.path.join(root, "store")), root)
    return replicas(spark, root)
