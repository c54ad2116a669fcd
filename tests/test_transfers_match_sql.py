"""Each transfer job writes files whose read-back digests equal its DuckDB statement."""

import pytest

from blobshift.plans import oracles
from tests.frames import assert_same_rows, duckdb_rows, spark_rows

TABLES = ["transfer_requests", "object_listing", "object_bytes", "staged_files", "upload_receipts", "task_events"]


@pytest.mark.parametrize("name", sorted(oracles.TRANSFER_SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_transfer_matches_sql(spark, data_root, name, scale):
    tables_dir = f"{data_root}/{scale}"
    df = oracles.TRANSFER_JOBS[name](spark, tables_dir)
    cols, got = spark_rows(df)
    want = duckdb_rows(oracles.TRANSFER_SQL[name], tables_dir, TABLES, cols)
    assert_same_rows(got, want, name)
