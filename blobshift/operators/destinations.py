"""Where transfers write: destinations that get in each other's way, and the blocks they take on their filesystem."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blobshift.functions import naming, urls
from blobshift.operators.requests import plan_transfers
from blobshift.settings import DEFAULT_BLOCK_SIZE


def destination_conflicts(routed: DataFrame) -> DataFrame:
    """Per accepted request, how many others write to the ``same`` place, to one ``above`` it and to ones ``below`` it.

    A resubmission is expected to write to the same place and isn't counted there. Places are counted first, and each is
    then looked up by the folders above it, so no two requests are compared.
    """
    place = urls.strip_trailing_slash(F.col("dst")).alias("place")
    asked = ["src", "dst", "concat", "part_size", "block_size"]
    accepted = routed.where("error is null").select("request_id", place, *asked)
    places = accepted.groupBy("place").agg(F.count(F.lit(1)).alias("here"))
    again = accepted.groupBy(*[F.col(c).alias(f"same_{c}") for c in asked]).agg(F.count(F.lit(1)).alias("again"))
    folders = places.select(F.col("place").alias("inner"), F.col("here").alias("inner_here"), F.explode(naming.key_prefixes(F.col("place"))).alias("place"))
    nested = folders.join(places, "place")
    above = nested.groupBy(F.col("inner").alias("place")).agg(F.sum("here").alias("above"))
    below = nested.groupBy("place").agg(F.sum("inner_here").alias("below"))
    counted = places.join(above, "place", "left").join(below, "place", "left").na.fill(0)
    same_request = [F.col(c).eqNullSafe(F.col(f"same_{c}")) for c in asked]
    return (
        accepted.join(again, same_request).select("request_id", "place", "again").join(counted, "place")
        .select("request_id", "place", (F.col("here") - F.col("again")).alias("same"), "above", "below")
        .where("same + above + below > 0")
    )


def endpoint_defaults(classified: DataFrame, requests: DataFrame, current: DataFrame, endpoints: DataFrame, depths=None) -> DataFrame:
    """The blocks and raw bytes of each download, with the block size and replication of the filesystem it writes to.

    A block size that the request names stays. Without one, and where the filesystem has none, it is 64 MiB.
    """
    known = endpoints.where("scheme = 'hdfs'").groupBy("authority").agg(
        F.max_by(F.struct("default_block_size", "replication"), F.struct("added_at", "endpoint_id")).alias("endpoint")
    )
    asked = requests.select("request_id", F.col("block_size").alias("asked"))
    own = F.when(F.col("endpoint.default_block_size") > 0, F.col("endpoint.default_block_size"))
    sized = (
        classified.withColumn("authority", urls.authority(F.col("fs_url"))).join(asked, "request_id").join(known, "authority", "left")
        .withColumn("block_size", F.coalesce("asked", own, F.lit(DEFAULT_BLOCK_SIZE)).cast("long"))
        .withColumn("replication", F.when(F.col("endpoint.replication") > 0, F.col("endpoint.replication")))
        .drop("asked", "endpoint")
    )
    plan = plan_transfers(sized, current, depths).select("request_id", "bytes", "blocks")
    return sized.select("request_id", "authority", "block_size", "replication").join(plan, "request_id").withColumn(
        "raw_bytes", F.col("bytes") * F.col("replication")
    )
