"""The transfer task log: outcomes, throughput, stragglers, executors and lateness.

Events may repeat exactly (same ``event_id``), arrive late, or belong to
runs that stopped; every report first keeps each event once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blobshift.functions.times import seconds_between, utc_date
from blobshift.operators.ranges import number_within

MIB_F = 1048576.0


def unique_events(events: DataFrame) -> DataFrame:
    """Each event once (rows with equal event_id are copies)."""
    return events.dropDuplicates(["event_id"])


def request_outcomes(events: DataFrame) -> DataFrame:
    ev = unique_events(events)
    ends = (
        ev.filter((F.col("kind") == "task_end") & F.col("part_index").isNotNull())
        .groupBy("request_id", "part_index")
        .agg(F.max("bytes").alias("__b"))
        .groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("parts_done"), F.sum(F.coalesce("__b", F.lit(0))).cast("long").alias("bytes_done"))
    )
    summary = ev.groupBy("request_id").agg(
        F.count_distinct("run_id").alias("runs"),
        F.max((F.col("kind") == "job_end").cast("int")).alias("__finished"),
        F.count_if(F.col("kind") == "task_failed").alias("failures"),
        F.max("event_time").alias("last_event"),
    )
    return summary.join(ends, "request_id", "left").select(
        "request_id", "runs",
        F.when(F.col("__finished") == 1, "finished").otherwise("stopped").alias("status"),
        F.coalesce("parts_done", F.lit(0)).cast("long").alias("parts_done"),
        F.coalesce("bytes_done", F.lit(0)).cast("long").alias("bytes_done"),
        F.col("failures").cast("long").alias("failures"),
        "last_event",
    )


def transfer_throughput(events: DataFrame) -> DataFrame:
    ev = unique_events(events)
    per_run = ev.groupBy("run_id").agg(
        F.min("request_id").alias("request_id"),
        F.min(F.when(F.col("kind") == "job_start", F.col("event_time"))).alias("__start"),
        F.max(F.when(F.col("kind") == "job_end", F.col("event_time"))).alias("__end"),
        F.sum(F.when(F.col("kind") == "task_end", F.col("bytes"))).cast("long").alias("bytes"),
        F.count_if((F.col("kind") == "task_end") & F.col("bytes").isNotNull()).alias("tasks"),
    )
    seconds = seconds_between(F.col("__end"), F.col("__start"))
    return per_run.filter(F.col("__start").isNotNull() & F.col("__end").isNotNull()).select(
        "run_id", "request_id", seconds.alias("seconds"),
        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"),
        F.col("tasks").cast("long").alias("tasks"),
        F.when(seconds > 0, F.coalesce("bytes", F.lit(0)) / F.lit(MIB_F) / seconds).alias("mib_per_s"),
    )


def task_attempts(events: DataFrame) -> DataFrame:
    """(run_id, part_index, attempt) with a start and an end: duration and ending executor."""
    ev = unique_events(events).filter(F.col("kind").isin("task_start", "task_end"))
    per = ev.groupBy("run_id", "part_index", "attempt").agg(
        F.min(F.when(F.col("kind") == "task_start", F.col("event_time"))).alias("__start"),
        F.max(F.when(F.col("kind") == "task_end", F.col("event_time"))).alias("__end"),
        F.max_by(
            F.when(F.col("kind") == "task_end", F.struct("executor", "bytes")),
            F.when(F.col("kind") == "task_end", F.col("event_time")),
        ).alias("__endrow"),
    )
    return per.filter(F.col("__start").isNotNull() & F.col("__end").isNotNull()).select(
        "run_id", "part_index", "attempt",
        F.col("__endrow.executor").alias("executor"),
        F.col("__endrow.bytes").alias("bytes"),
        seconds_between(F.col("__end"), F.col("__start")).alias("seconds"),
    )


def lower_median(df: DataFrame, group: list[str], value: str, name: str = "median") -> DataFrame:
    """Exact lower median of ``value`` per group: the smallest value with at
    least half the rows at or below it.

    Rows are numbered in value order with a range-partitioned sort, so a
    group holding a large share of all rows is spread over many tasks
    instead of being gathered into one.
    """
    numbered = number_within(df.select(*group, value), group, [value])
    pick = F.ceil(F.col("group_rows") / F.lit(2.0)).cast("long") - 1
    return numbered.filter(F.col("ordinal") == pick).select(*group, F.col(value).alias(name))


def straggler_tasks(events: DataFrame, factor: float = 3.0) -> DataFrame:
    attempts = task_attempts(events)
    med = lower_median(attempts, ["run_id"], "seconds")
    return attempts.join(med, "run_id").filter(F.col("seconds") > F.lit(factor) * F.col("median")).select(
        "run_id", "part_index", F.col("attempt").cast("int").alias("attempt"), "executor", "seconds", "median"
    )


def host_of(executor: Column) -> Column:
    """The host in an executor's name, which is what follows its first '@', or all of it."""
    return F.when(executor.contains("@"), F.regexp_extract(executor, r"(?s)^[^@]*@(.*)$", 1)).otherwise(executor)


def retry_report(events: DataFrame) -> DataFrame:
    ev = unique_events(events).filter(F.col("executor").isNotNull())
    stats = ev.groupBy("executor").agg(
        F.count_if(F.col("kind") == "task_start").alias("starts"),
        F.count_if(F.col("kind") == "task_failed").alias("failures"),
        F.count_if((F.col("kind") == "task_start") & (F.col("attempt") > 1)).alias("retries"),
    )
    return stats.select(
        "executor",
        host_of(F.col("executor")).alias("host"),
        F.col("starts").cast("long").alias("starts"),
        F.col("failures").cast("long").alias("failures"),
        F.col("retries").cast("long").alias("retries"),
        F.when(F.col("starts") > 0, F.col("failures") / F.col("starts")).alias("failure_rate"),
    )


def executor_load(events: DataFrame) -> DataFrame:
    ends = unique_events(events).filter(F.col("kind") == "task_end")
    per = ends.groupBy("run_id", "executor").agg(
        F.count(F.lit(1)).alias("tasks"), F.sum("bytes").cast("long").alias("bytes")
    )
    totals = ends.groupBy("run_id").agg(F.sum("bytes").cast("long").alias("__total"))
    return per.join(totals, "run_id").select(
        "run_id", "executor", "tasks", F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"),
        F.when(F.coalesce("__total", F.lit(0)) != 0, F.coalesce("bytes", F.lit(0)) / F.col("__total")).alias(
            "share"
        ),
    )


def slow_executors(events: DataFrame, fraction: float = 0.5) -> DataFrame:
    attempts = (
        task_attempts(events)
        .filter(F.col("bytes").isNotNull() & (F.col("seconds") > 0))
        .withColumn("rate", F.col("bytes") / F.col("seconds"))
    )
    per_exec = lower_median(attempts, ["executor"], "rate", "median_rate")
    counts = attempts.groupBy("executor").agg(F.count(F.lit(1)).alias("attempts"))
    # one row: the median over all attempts
    overall = lower_median(attempts.withColumn("__all", F.lit(0)), ["__all"], "rate", "overall")
    return (
        per_exec.join(counts, "executor")
        .withColumn("__all", F.lit(0))
        .join(F.broadcast(overall), "__all")
        .filter(F.col("median_rate") < F.col("overall") * F.lit(fraction))
        .select("executor", "attempts", "median_rate", "overall")
    )


def late_event_report(events: DataFrame, late_seconds: float = 60.0) -> DataFrame:
    ev = unique_events(events).withColumn("__delay", seconds_between(F.col("ingested_at"), F.col("event_time")))
    stats = ev.groupBy(utc_date(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("__delay") > late_seconds).alias("late"),
        F.max("__delay").alias("max_delay"),
    )
    return stats.select(
        "day", "events", F.col("late").cast("long").alias("late"), "max_delay",
        (F.col("late") / F.col("events")).alias("late_share"),
    )


def daily_transfer_volume(events: DataFrame, routed: DataFrame) -> DataFrame:
    ends = unique_events(events).filter((F.col("kind") == "task_end") & F.col("bytes").isNotNull())
    directions = routed.select("request_id", F.col("direction").alias("__dir"))
    per_req_day = ends.groupBy("request_id", utc_date(F.col("event_time")).alias("day")).agg(
        F.sum("bytes").alias("__b"), F.count(F.lit(1)).alias("__n")
    )
    j = per_req_day.join(directions, "request_id", "left")
    return j.groupBy("day", F.coalesce(F.col("__dir"), F.lit("unknown")).alias("direction")).agg(
        F.sum("__b").cast("long").alias("bytes"), F.sum("__n").cast("long").alias("tasks")
    )


def ended_ranges(events: DataFrame) -> DataFrame:
    """(request_id, part_index) that have a task_end in any run or attempt."""
    return (
        events.filter((F.col("kind") == "task_end") & F.col("part_index").isNotNull())
        .select("request_id", "part_index")
        .distinct()
    )


def stopped_requests(events: DataFrame) -> DataFrame:
    """Requests with events but no job_end in any run."""
    return events.groupBy("request_id").agg(
        F.max((F.col("kind") == "job_end").cast("int")).alias("__done")
    ).filter(F.col("__done") == 0).select("request_id")


def endpoint_traffic(events: DataFrame, routed: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Traffic per store endpoint (bucket or filesystem), registered or not.

    Each accepted request touches two endpoints, its source and its
    destination (``scheme://authority``); bytes are the request's task_end
    bytes, each event once. Registered endpoints without traffic appear with
    zeros, unregistered ones with ``registered`` false.
    """
    from blobshift.functions import urls

    copied = (
        unique_events(events)
        .filter((F.col("kind") == "task_end") & F.col("bytes").isNotNull())
        .groupBy("request_id")
        .agg(F.sum("bytes").alias("__bytes"))
    )
    accepted = routed.filter(F.col("error").isNull()).select("request_id", "src", "dst")
    sides = accepted.select(
        "request_id",
        F.explode(
            F.array(
                F.struct(F.lit("source").alias("role"), urls.scheme(F.col("src")).alias("scheme"),
                         urls.authority(F.col("src")).alias("authority")),
                F.struct(F.lit("destination").alias("role"), urls.scheme(F.col("dst")).alias("scheme"),
                         urls.authority(F.col("dst")).alias("authority")),
            )
        ).alias("side"),
    ).select("request_id", "side.*")
    traffic = sides.join(copied, "request_id", "left").groupBy("scheme", "authority").agg(
        F.count_if(F.col("role") == "source").alias("requests_as_source"),
        F.count_if(F.col("role") == "destination").alias("requests_as_destination"),
        F.coalesce(F.sum("__bytes"), F.lit(0)).cast("long").alias("bytes_copied"),
    )
    known = endpoints.select("scheme", "authority", F.lit(True).alias("registered"))
    j = traffic.join(known, ["scheme", "authority"], "full_outer")
    return j.select(
        F.concat(F.col("scheme"), F.lit("://"), F.col("authority")).alias("endpoint"),
        "scheme", "authority",
        F.coalesce("registered", F.lit(False)).alias("registered"),
        F.coalesce("requests_as_source", F.lit(0)).cast("long").alias("requests_as_source"),
        F.coalesce("requests_as_destination", F.lit(0)).cast("long").alias("requests_as_destination"),
        F.coalesce("bytes_copied", F.lit(0)).cast("long").alias("bytes_copied"),
    )
