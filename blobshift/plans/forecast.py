"""Predicting task durations and forecasting when unfinished runs complete.

``predict_task_seconds`` fits a Spark ML regression of a task attempt's
duration on its size, executor host and hour of day, learned from finished
attempts, and scores the attempts left running in stopped runs.
``forecast_run_completion`` extrapolates each unfinished run's range rate to
the ranges its request still lacks.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobshift.functions.times import seconds_between
from blobshift.operators import inventory, requests, tasklog
from blobshift.operators.ranges import range_count, split_ranges
from blobshift.sources.tables import Tables

FEATURES = ["log_bytes", "host_vec", "hour_vec"]


def _host(executor: F.Column) -> F.Column:
    return F.when(executor.contains("@"), F.regexp_extract(executor, r"(?s)^[^@]*@(.*)$", 1)).otherwise(
        F.coalesce(executor, F.lit("unknown"))
    )


def finished_attempts(events: DataFrame) -> DataFrame:
    """Finished task attempts with their features and duration in seconds."""
    ev = tasklog.unique_events(events)
    per = ev.filter(F.col("kind").isin("task_start", "task_end")).groupBy("run_id", "part_index", "attempt").agg(
        F.min(F.when(F.col("kind") == "task_start", F.col("event_time"))).alias("started_at"),
        F.max(F.when(F.col("kind") == "task_end", F.col("event_time"))).alias("ended_at"),
        F.max_by(F.when(F.col("kind") == "task_end", F.struct("executor", "bytes")),
                 F.when(F.col("kind") == "task_end", F.col("event_time"))).alias("__end"),
    )
    done = per.filter(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull() & F.col("__end.bytes").isNotNull())
    return done.select(
        "run_id", "part_index", "attempt",
        F.col("__end.executor").alias("executor"),
        F.col("__end.bytes").alias("bytes"),
        F.hour("started_at").alias("hour"),
        seconds_between(F.col("ended_at"), F.col("started_at")).alias("seconds"),
    ).filter(F.col("seconds") >= 0)


def with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("host", _host(F.col("executor"))).withColumn(
        "log_bytes", F.log1p(F.greatest(F.col("bytes"), F.lit(0)).cast("double"))
    ).withColumn("hour_str", F.col("hour").cast("string"))


def fit_task_model(attempts: DataFrame) -> PipelineModel:
    """Linear model of log(1 + seconds) on log(1 + bytes), host and hour (one-hot)."""
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="host", outputCol="host_idx", handleInvalid="keep"),
            StringIndexer(inputCol="hour_str", outputCol="hour_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["host_idx", "hour_idx"], outputCols=["host_vec", "hour_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0),
        ]
    )
    train = with_features(attempts).withColumn("label", F.log1p(F.col("seconds")))
    return pipeline.fit(train)


def predict_seconds(model: PipelineModel, tasks: DataFrame) -> DataFrame:
    scored = model.transform(with_features(tasks))
    return scored.withColumn("predicted_seconds", F.greatest(F.expm1(F.col("prediction")), F.lit(0.0)))


def running_in_stopped_runs(events: DataFrame, routed: DataFrame, current: DataFrame) -> DataFrame:
    """Attempts with a start but no end or failure, in runs that have no job_end.

    Their size is the range's size: the part size, or less for the last
    range of a listed single object.
    """
    ev = tasklog.unique_events(events)
    stopped = ev.groupBy("run_id").agg(F.max((F.col("kind") == "job_end").cast("int")).alias("__done")).filter(
        F.col("__done") == 0
    )
    per = ev.filter(F.col("part_index").isNotNull()).groupBy("run_id", "request_id", "part_index", "attempt").agg(
        F.min(F.when(F.col("kind") == "task_start", F.col("event_time"))).alias("started_at"),
        F.max(F.col("kind").isin("task_end", "task_failed").cast("int")).alias("__closed"),
        F.max_by(F.when(F.col("kind") == "task_start", F.col("executor")),
                 F.when(F.col("kind") == "task_start", F.col("event_time"))).alias("executor"),
    )
    open_ = per.filter(F.col("started_at").isNotNull() & (F.col("__closed") == 0)).join(stopped, "run_id", "left_semi")
    sizes = routed.select("request_id", "bucket", "key", "part_size").join(
        current.select("bucket", "key", F.col("size").alias("__size")), ["bucket", "key"], "left"
    )
    j = open_.join(sizes.select("request_id", "part_size", "__size"), "request_id", "left")
    start = F.col("part_index") * F.col("part_size")
    bytes_ = F.when(F.col("__size").isNotNull(), F.greatest(F.least(F.col("part_size"), F.col("__size") - start), F.lit(0))).otherwise(
        F.col("part_size")
    )
    return j.select(
        "run_id", "request_id", "part_index", "attempt", "executor", "started_at",
        F.coalesce(bytes_, F.lit(0)).cast("long").alias("bytes"), F.hour("started_at").alias("hour"),
    )


def pending_ranges(events: DataFrame, routed: DataFrame, current: DataFrame) -> DataFrame:
    """Ranges of stopped single-object downloads that no run has finished yet."""
    ev = tasklog.unique_events(events)
    stopped = ev.groupBy("run_id").agg(
        F.min("request_id").alias("request_id"),
        F.max((F.col("kind") == "job_end").cast("int")).alias("__done"),
        F.max("event_time").alias("__last"),
    ).filter(F.col("__done") == 0)
    latest_stop = stopped.groupBy("request_id").agg(F.max_by("run_id", "__last").alias("run_id"), F.max("__last").alias("__last"))
    files = requests.classify_sources(requests.accepted_downloads(routed), current).filter(
        F.col("source_kind") == "file"
    ).join(tasklog.stopped_requests(ev), "request_id", "left_semi")
    ranges = split_ranges(files.select("request_id", "bytes", "part_size"), F.col("bytes"), F.col("part_size"))
    todo = ranges.join(tasklog.ended_ranges(ev), ["request_id", "part_index"], "left_anti")
    return todo.join(latest_stop, "request_id").select(
        "run_id", "request_id", "part_index", F.lit(None).cast("int").alias("attempt"),
        F.lit(None).cast("string").alias("executor"), F.col("part_size").alias("bytes"),
        F.hour("__last").alias("hour"),
    )


def predict_task_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted copy seconds of the work left in stopped runs.

    ``state`` is 'running' for attempts started but never ended or failed,
    and 'pending' for ranges of a stopped download that no run finished
    (what a restart must still copy, on an unknown host).
    """
    t = Tables(spark, tables_dir)
    events = t.task_events
    model = fit_task_model(finished_attempts(events))
    routed = requests.route(t.transfer_requests)
    current = inventory.current_objects(t.object_listing, ("size",), history=False)
    running = running_in_stopped_runs(events, routed, current).select(
        "run_id", "request_id", "part_index", "attempt", "executor", "bytes", "hour", F.lit("running").alias("state")
    )
    pending = pending_ranges(events, routed, current).join(
        running.select("request_id", "part_index"), ["request_id", "part_index"], "left_anti"
    ).withColumn("state", F.lit("pending"))
    tasks = running.unionByName(pending)
    return predict_seconds(model, tasks).select(
        "run_id", "request_id", "part_index", F.col("attempt").cast("int").alias("attempt"), "state", "executor",
        "host", "hour", "bytes", "predicted_seconds",
    )


def forecast_runs(events: DataFrame, routed: DataFrame, current: DataFrame) -> DataFrame:
    """ETA of each unfinished run from its rate of completed ranges.

    Total ranges come from the request and the current listing (a single
    object's range count, or a directory's object count); ranges ended in
    any run of the request count as done. The rate is the run's distinct
    ended ranges over its elapsed time; the forecast is the run's last event
    plus the remaining ranges at that rate (null when the rate is 0 or the
    total is unknown).
    """
    ev = tasklog.unique_events(events)
    runs = ev.groupBy("run_id").agg(
        F.min("request_id").alias("request_id"),
        F.max((F.col("kind") == "job_end").cast("int")).alias("__done"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count_distinct(F.when(F.col("kind") == "task_end", F.col("part_index"))).alias("run_ranges_done"),
    ).filter(F.col("__done") == 0)
    done = tasklog.ended_ranges(ev).groupBy("request_id").agg(F.count(F.lit(1)).alias("ranges_done"))
    downloads = requests.accepted_downloads(routed)
    classified = requests.classify_sources(downloads, current)
    totals = classified.select(
        "request_id",
        F.when(F.col("source_kind") == "file", range_count(F.col("bytes"), F.col("part_size")))
        .when(F.col("source_kind") == "dir", F.col("objects"))
        .alias("total_ranges"),
    )
    j = runs.join(done, "request_id", "left").join(totals, "request_id", "left")
    elapsed = seconds_between(F.col("last_event"), F.col("first_event"))
    rate = F.when(elapsed > 0, F.col("run_ranges_done") / elapsed)
    remaining = F.greatest(F.col("total_ranges") - F.coalesce(F.col("ranges_done"), F.lit(0)), F.lit(0))
    eta_seconds = F.when(remaining == 0, F.lit(0.0)).when(rate > 0, remaining / rate)
    return j.select(
        "run_id", "request_id", "total_ranges",
        F.coalesce(F.col("ranges_done"), F.lit(0)).cast("long").alias("ranges_done"),
        rate.alias("ranges_per_second"), "last_event",
        F.when(eta_seconds.isNotNull(),
               F.timestamp_micros((F.unix_micros("last_event") + eta_seconds * F.lit(1_000_000)).cast("long")))
        .alias("forecast_done_at"),
    )


def forecast_run_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each unfinished run will have copied all its ranges."""
    t = Tables(spark, tables_dir)
    current = inventory.current_objects(t.object_listing, ("size",), history=False)
    return forecast_runs(t.task_events, requests.route(t.transfer_requests), current)
