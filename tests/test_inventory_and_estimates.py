"""Inventory upserts are idempotent and order-free; estimates stay within bounds;
the task-time model beats a constant on held-out tasks; forecasts match a
direct computation."""

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from blobshift.operators import inventory, requests
from blobshift.plans import forecast, reports
from blobshift.sources.tables import SCHEMAS, Tables


def _current_pdf(spark, tables_dir):
    return inventory.current_objects(Tables(spark, tables_dir).object_listing).select("bucket", "key", "size").toPandas()


def test_size_quantiles_within_rank_tolerance(spark, sf001):
    cur = _current_pdf(spark, sf001)
    got = reports.approx_size_quantiles(spark, sf001).toPandas().set_index("bucket")
    for bucket, g in cur.groupby("bucket"):
        sizes = np.sort(g["size"].to_numpy())
        n = len(sizes)
        assert got.loc[bucket, "objects"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got.loc[bucket, col]
            ranks = np.flatnonzero(sizes == v) + 1
            assert len(ranks) > 0
            target = math.ceil(q * n)
            assert np.min(np.abs(ranks - target)) <= 0.01 * n + 1e-9


def test_distinct_folders_within_five_percent(spark, sf001):
    cur = _current_pdf(spark, sf001)
    cur["folder"] = cur["key"].map(lambda k: k.rsplit("/", 1)[0] if "/" in k else "")
    got = reports.approx_distinct_dirs(spark, sf001).toPandas().set_index("bucket")
    for bucket, g in cur.groupby("bucket"):
        exact = g["folder"].nunique()
        assert got.loc[bucket, "objects"] == len(g)
        assert abs(got.loc[bucket, "dirs"] - exact) <= 0.05 * exact


def test_task_model_beats_a_constant_on_held_out_tasks(spark, data_root):
    events = Tables(spark, f"{data_root}/sf0.1").task_events
    attempts = forecast.finished_attempts(events).withColumn("__h", F.abs(F.xxhash64("run_id", "part_index", "attempt")) % 5)
    train, test = attempts.filter("__h <> 0"), attempts.filter("__h = 0")
    model = forecast.fit_task_model(train)
    scored = forecast.predict_seconds(model, test).select("seconds", "predicted_seconds").toPandas()
    mean_log = train.select(F.avg(F.log1p("seconds"))).first()[0]
    err_model = np.mean((np.log1p(scored["predicted_seconds"]) - np.log1p(scored["seconds"])) ** 2)
    err_const = np.mean((mean_log - np.log1p(scored["seconds"])) ** 2)
    assert len(scored) > 50
    assert err_model < err_const


def test_forecast_matches_direct_computation(spark, sf001):
    t = Tables(spark, sf001)
    got = forecast.forecast_run_completion(spark, sf001).toPandas()
    ev = t.task_events.toPandas().drop_duplicates("event_id")
    cls = requests.classify_sources(
        requests.accepted_downloads(requests.route(t.transfer_requests)), inventory.current_objects(t.object_listing)
    ).toPandas().set_index("request_id")
    for _, row in got.iterrows():
        run = ev[ev["run_id"] == row["run_id"]]
        assert not (run["kind"] == "job_end").any()
        rid = row["request_id"]
        ended = ev[(ev["request_id"] == rid) & (ev["kind"] == "task_end")]["part_index"].dropna().nunique()
        assert row["ranges_done"] == ended
        c = cls.loc[rid]
        total = -(-int(c["bytes"]) // int(c["part_size"])) if c["source_kind"] == "file" else int(c["objects"])
        assert row["total_ranges"] == total
        elapsed = (run["event_time"].max() - run["event_time"].min()).total_seconds()
        rate = run[run["kind"] == "task_end"]["part_index"].nunique() / elapsed
        assert math.isclose(row["ranges_per_second"], rate, rel_tol=1e-9)
        eta = run["event_time"].max() + pd.Timedelta(seconds=max(total - ended, 0) / rate)
        assert abs((pd.Timestamp(row["forecast_done_at"]) - eta).total_seconds()) < 1e-3


def test_a_run_that_finished_nothing_has_no_forecast(spark):
    at = dt.datetime(2026, 10, 1)
    events = spark.createDataFrame(
        [(1, "r", 1, None, "job_start", at), (2, "r", 1, 0, "task_start", at + dt.timedelta(seconds=9))],
        "event_id bigint, run_id string, request_id bigint, part_index bigint, kind string, event_time timestamp",
    )
    request = spark.createDataFrame(
        [(1, at, "s3://b/k", "hdfs://hacluster/k", False, None, None, "me")], SCHEMAS["transfer_requests"]
    )
    listed = spark.createDataFrame([("b", "k", 5)], "bucket string, key string, size bigint")
    row = forecast.forecast_runs(events, requests.route(request), listed).first()
    assert (row["total_ranges"], row["ranges_done"], row["ranges_per_second"], row["forecast_done_at"]) == (1, 0, 0, None)


def test_predictions_cover_unfinished_work(spark, sf001):
    got = forecast.predict_task_seconds(spark, sf001)
    stats = got.groupBy("state").agg(F.count("*").alias("n"), F.min("predicted_seconds").alias("lo")).collect()
    assert all(r["lo"] >= 0 for r in stats)
    pending = reports.resume_stopped_transfer(spark, sf001).count()
    assert sum(r["n"] for r in stats) >= pending


def test_a_key_that_starts_with_a_slash_counts_once_in_the_bucket(spark):
    keys = spark.createDataFrame([("b", "/a", 5), ("b", "x/y", 7)], "bucket string, key string, size bigint")
    got = {tuple(r) for r in inventory.prefix_rollup(keys).collect()}
    assert got == {("b", "", 2, 12), ("b", "x", 1, 7)}
