"""A rehearsal before production use: one large object goes through every transfer mode, and its bytes must survive.

The object is assembled from table rows by many tasks, each writing at the
offset where its row's bytes belong. Every later transfer starts from what an
earlier one wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobshift.functions.digests import multipart_etag
from blobshift.operators.fetched import latest_fetch
from blobshift.operators.ranges import number_within
from blobshift.plans.store_transfer import transfer
from blobshift.settings import MIB, new_run_dir
from blobshift.sinks import files as sink
from blobshift.sinks import tables
from blobshift.sinks.store import Store
from blobshift.sources.files import list_under
from blobshift.sources.tables import read_table

#: Each transfer: its number, the one whose output it copies (0 is the object itself), the side it writes to, and whether it joins.
CHAIN = [
    (1, 0, "hdfs", True), (2, 1, "s3", True), (3, 1, "s3", False), (4, 2, "hdfs", True), (5, 3, "hdfs", True), (6, 3, "hdfs", False),
    (7, 6, "s3", True), (8, 7, "hdfs", True), (9, 2, "hdfs", False), (10, 9, "s3", False), (11, 10, "hdfs", True),
]
PART_SIZE = 8 * MIB
ROOTS = {"s3": "s3://rehearsal", "hdfs": "hdfs://rehearsal"}


def assemble(object_bytes: DataFrame, store: Store, url: str, longer_than: int) -> int:
    """Write all objects' latest content, joined by bucket and key, to ``url``. Returns the length.

    The whole is repeated until it is longer than ``longer_than`` bytes. Without any bytes nothing is written.
    """
    fetched = object_bytes.where("content is not null")
    sizes = latest_fetch(fetched, with_content=False).select("bucket", "key", "length", F.lit(0).cast("long").alias("request_id"))
    placed = number_within(sizes.where("length > 0"), ["request_id"], ["bucket", "key"], size="length").checkpoint(eager=True)
    total = placed.agg(F.sum("length")).first()[0]
    if not total:
        return 0
    times = longer_than // total + 1
    staged = f"{url}.parts/object"
    again = placed.select("*", F.explode(F.sequence(F.lit(0), F.lit(times - 1))).alias("round"))
    plan = again.join(latest_fetch(fetched).select("bucket", "key", "content"), ["bucket", "key"]).select(
        "request_id", F.lit(url).alias("out_url"), F.lit(staged).alias("staged_url"),
        (F.col("offset") + F.col("round") * F.lit(total)).alias("write_offset"), F.col("content").alias("data"),
    )
    failed = sink.write_ranges(plan, store).checkpoint(eager=True).where("error is not null").first()
    if failed:
        raise OSError(failed["error"])
    whole = placed.select("request_id").distinct().select(
        "request_id", F.lit(url).alias("out_url"), F.lit(staged).alias("staged_url"), F.lit(total * times).alias("length"))
    sink.run(sink.publish(whole, store))
    sink.remove_staging(whole.select("request_id", F.lit(f"{url}.parts").alias("staging_url")), store)
    return total * times


def rehearse(spark: SparkSession, object_bytes: DataFrame, store: Store, name: str = "load {} % 样本", longer_than: int = 2 * PART_SIZE) -> DataFrame:
    """Run the chain; ``name`` says what its object and outputs are called.

    Returns every file there is at the end: (step, path, length, md5, etag), the ETag for joined uploads only. Their
    receipts, in order, are the table ``receipts`` in the store's folder.
    """
    urls = {0: f"{ROOTS['s3']}/{name.format(0)}"}
    if not assemble(object_bytes, store, urls[0], longer_than):
        return spark.createDataFrame([], "step int, path string, length bigint, md5 string, etag string")
    receipts = []
    for step, source, side, joined in CHAIN:
        urls[step] = f"{ROOTS[side]}/{name.format(step)}"
        done = transfer(spark, store, urls[source], urls[step], concat=joined, part_size=PART_SIZE, block_size=PART_SIZE, request_id=step)
        if joined and side == "s3":
            receipts.append(done.receipts.select(F.lit(step).alias("step"), "part_number", "etag"))
    ordered = receipts[0].unionByName(receipts[1]).orderBy("step", "part_number")
    tables.write_version(ordered, f"{store.root}/receipts")
    lists = tables.read_latest(spark, f"{store.root}/receipts").groupBy("step").agg(
        F.array_sort(F.collect_list(F.struct("part_number", "etag"))).alias("parts")
    )
    etags = lists.select("step", multipart_etag(F.transform("parts", lambda p: p["etag"]), F.size("parts")).alias("etag"))

    sides = spark.createDataFrame([(i, root) for i, root in enumerate(ROOTS.values())], "request_id long, url string")
    found = list_under(sides, store).select("request_id", F.concat("url", F.lit("/"), "rel").alias("out_url"), F.col("rel").alias("path"))
    steps = spark.createDataFrame([(i, name.format(i)) for i in urls], "step int, top string")
    named = found.join(steps, F.substring_index("path", "/", 1) == F.col("top"), "left")
    digests = sink.read_back(found, store)
    return named.join(digests, ["request_id", "out_url"]).join(etags, "step", "left").select("step", "path", "length", "md5", "etag")


def transfer_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chain over all fetched objects joined to one."""
    store = Store(new_run_dir(spark, "transfer-chain", mounted=True))
    return rehearse(spark, read_table(spark, tables_dir, "object_bytes"), store)
