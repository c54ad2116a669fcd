"""Reports on runs, costs and destinations against results worked out by hand."""

import datetime as dt
import os

import pytest

from blobshift.operators import destinations, requests, usage
from blobshift.sources.tables import SCHEMAS

DAY = dt.datetime(2026, 10, 31, 23, 59, 0, tzinfo=dt.timezone.utc)


def events(spark, rows):
    """Rows of (run, request, part, attempt, executor, kind, bytes, second); each event is logged twice."""
    full = [
        (i, run, request, part, attempt, executor, kind, size, DAY + dt.timedelta(seconds=at), DAY, None)
        for i, (run, request, part, attempt, executor, kind, size, at) in enumerate(rows)
    ]
    return spark.createDataFrame(full + full, SCHEMAS["task_events"])


def asked(spark, *rows):
    """Routed requests from (id, source, destination)."""
    return requests.route(spark.createDataFrame([(i, DAY, s, d, False, None, None, None) for i, s, d in rows], SCHEMAS["transfer_requests"]))


def test_most_tasks_at_one_time(spark):
    mib = 1 << 20
    log = events(spark, [
        ("r", 1, 0, 1, "1@a", "task_start", None, 0), ("r", 1, 0, 1, "1@a", "task_end", 8 * mib, 10),
        ("r", 1, 1, 1, "2@a", "task_start", None, 5), ("r", 1, 1, 1, "2@a", "task_failed", None, 8),
        ("r", 1, 1, 2, "b", "task_start", None, 10), ("r", 1, 1, 2, "b", "task_end", 12 * mib, 20),
        ("r", 1, 2, 1, None, "task_start", None, 12), ("r", 1, None, None, None, "job_end", None, 22),
        ("r", 1, 3, 1, "c", "task_start", None, 22),
        ("idle", 2, 0, 1, "d", "task_start", None, 3),
    ])
    (run,) = usage.run_scaling(log).collect()
    # the third task has no end, so it lasts to second 22; the fourth starts there and lasts no time
    assert (run.run_id, run.attempts, run.peak_tasks, run.seconds, run.hosts) == ("r", 4, 2, 22.0, 2)
    assert run.mean_tasks == pytest.approx((10 + 3 + 10 + 10) / 22) and run.mib_per_s_per_host == pytest.approx(20 / 22 / 2)


def test_costs_go_to_the_month_and_class_of_the_object(spark):
    routed = asked(spark, (1, "s3://b/one", "hdfs://n/one"), (2, "s3://b/dir", "hdfs://n/dir"), (3, "hdfs://n/x", "s3://c/x"))
    current = spark.createDataFrame(
        [("b", "one", 5, "COLD"), ("b", "dir/0", 5, None), ("b", "dir/1", 5, "WARM")], "bucket string, key string, size long, storage_class string")
    downloads = requests.classify_sources(requests.accepted_downloads(routed), current)
    log = events(spark, [
        ("r", 1, 7, 1, "a", "task_start", None, 0), ("r", 1, 7, 1, "a", "task_end", 5, 90),
        ("s", 2, 0, 1, "a", "task_start", None, 0), ("s", 2, 0, 1, "a", "task_failed", None, 2),
        ("s", 2, 1, 1, "a", "task_end", 4, 3), ("s", 2, 9, 1, "a", "task_end", None, 3),
        ("t", 3, 0, 1, "a", "task_end", 100, 3),
    ])
    october, november = dt.date(2026, 10, 1), dt.date(2026, 11, 1)
    assert {tuple(r) for r in usage.transfer_cost(log, downloads, current).collect()} == {
        (november, "b", "COLD", 5, 90.0), (october, "b", "WARM", 4, 0.0), (october, "b", None, 0, 2.0)}


def test_destinations_that_touch(spark):
    routed = asked(
        spark, (1, "s3://b/k", "hdfs://n/x/a"), (2, "s3://b/k", "hdfs://n/x/a"), (3, "s3://b/k", "hdfs://n/x/a/"),
        (4, "s3://b/k", "hdfs://n/x/ab"), (5, "s3://b/k", "hdfs://n/x/a/b/c"), (6, "s3://b/k", "hdfs://n/X/a"), (7, "hdfs://n/x/a", "s3://n/x/a"))
    got = {r.request_id: (r.place, r.same, r.above, r.below) for r in destinations.destination_conflicts(routed).collect()}
    at = "hdfs://n/x/a"
    assert got == {1: (at, 1, 0, 1), 2: (at, 1, 0, 1), 3: (at, 2, 0, 1), 5: (at + "/b/c", 0, 3, 0)}
