"""How transfer runs use their cluster, and what the copies of each bucket's objects take."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blobshift.functions.times import utc_date
from blobshift.operators.ranges import number_within
from blobshift.operators.requests import dir_objects
from blobshift.operators.tasklog import MIB_F, host_of, unique_events

MICROS = 1_000_000.0
ATTEMPT = ["part_index", "attempt"]


def _attempts(events: DataFrame, *keys: str) -> DataFrame:
    """Per attempt of a task its ``start`` and ``end`` in microseconds, each null if not logged, and the ``bytes`` it copied."""
    keys = [*keys, *ATTEMPT]
    at = lambda *kinds: F.when(F.col("kind").isin(*kinds), F.unix_micros("event_time"))
    return events.dropna(subset=keys).groupBy(*keys).agg(
        F.min(at("task_start")).alias("start"),
        F.max(at("task_end", "task_failed")).alias("end"),
        F.sum(F.when(F.col("kind") == "task_end", F.col("bytes"))).alias("bytes"),
    )


def run_scaling(events: DataFrame) -> DataFrame:
    """Per run: its attempts, the most at one time, the mean, the hosts, and what each host copied per second.

    An attempt without an end lasts to the run's last event; one that doesn't end after it starts is left out. Starts and
    ends are put in order of time, and the most attempts at one time is the largest running sum over them. The order
    is kept across tasks, so a run with most of the log's events is not gathered in one.
    """
    events = unique_events(events)
    last = events.groupBy("run_id").agg(F.max(F.unix_micros("event_time")).alias("last"))
    attempts = (
        _attempts(events, "run_id").where("start is not null").join(last, "run_id")
        .withColumn("end", F.coalesce("end", "last")).where("end > start").drop("last").checkpoint(eager=True)
    )
    steps = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("more")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("more"))))
    changes = attempts.select("run_id", steps.alias("step")).groupBy("run_id", "step.at").agg(F.sum("step.more").alias("more"))
    running = number_within(changes, ["run_id"], ["at"], size="more")
    peaks = running.groupBy("run_id").agg(F.max(F.col("offset") + F.col("more")).alias("peak_tasks"))
    hosts = (
        events.where("executor is not null").select("run_id", *ATTEMPT, host_of(F.col("executor")).alias("host")).distinct()
        .join(attempts.select("run_id", *ATTEMPT), ["run_id", *ATTEMPT]).select("run_id", "host").distinct()
        .groupBy("run_id").agg(F.count(F.lit(1)).alias("hosts"))
    )
    runs = attempts.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        ((F.max("end") - F.min("start")) / F.lit(MICROS)).alias("seconds"),
        (F.sum(F.col("end") - F.col("start")) / F.lit(MICROS)).alias("busy"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"),
    )
    return runs.join(peaks, "run_id").join(hosts, "run_id", "left").select(
        "run_id", "attempts", "peak_tasks", "seconds", (F.col("busy") / F.col("seconds")).alias("mean_tasks"),
        F.coalesce("hosts", F.lit(0)).cast("long").alias("hosts"),
        (F.col("bytes") / F.lit(MIB_F) / F.col("seconds") / F.col("hosts")).alias("mib_per_s_per_host"),
    )


def transfer_cost(events: DataFrame, classified: DataFrame, current: DataFrame, depths=None) -> DataFrame:
    """Bytes and task-seconds per UTC month, source bucket and storage class of downloads.

    Every copy costs, so failed, repeated and restarted ones count. A copied range belongs to the object that the download
    read: the source itself, or the one of that number in a folder. ``storage_class`` is null where none is listed.
    """
    events = unique_events(events).join(classified.select("request_id"), "request_id", "left_semi")
    month = lambda micros: F.trunc(utc_date(F.timestamp_micros(micros)), "month").alias("month")
    copied = events.where("kind = 'task_end'").groupBy("request_id", "part_index", month(F.unix_micros("event_time"))).agg(
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"), F.lit(0).cast("long").alias("micros")
    )
    worked = _attempts(events, "request_id", "run_id").where("start is not null and end is not null").groupBy(
        "request_id", "part_index", month(F.col("end"))
    ).agg(F.lit(0).cast("long").alias("bytes"), F.sum(F.col("end") - F.col("start")).alias("micros"))
    numbered = dir_objects(classified.where("source_kind = 'dir'"), current, depths).select(
        "request_id", F.col("ordinal").alias("part_index"), F.col("storage_class").alias("member_class")
    )
    # summed per request before it meets the requests, so that one with most of the log's events is a few rows by then
    used = copied.unionByName(worked).join(numbered, ["request_id", "part_index"], "left").groupBy(
        "request_id", "month", "member_class"
    ).agg(F.sum("bytes").alias("bytes"), F.sum("micros").alias("micros"))
    single = classified.where("source_kind = 'file'").join(current, ["bucket", "key"]).select("request_id", F.col("storage_class").alias("own_class"))
    sources = classified.select("request_id", "bucket").join(single, "request_id", "left")
    return used.join(sources, "request_id").groupBy(
        "month", "bucket", F.coalesce("own_class", "member_class").alias("storage_class")
    ).agg(F.sum("bytes").alias("bytes"), (F.sum("micros") / F.lit(MICROS)).alias("task_seconds"))
