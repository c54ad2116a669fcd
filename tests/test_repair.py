"""Repairing download destinations: against what the download statements expect, and again on its own result."""

import os

import duckdb
import pytest

from blobshift.operators import inventory
from blobshift.plans import oracles, repair
from blobshift.sinks.store import Store
from tests.chain import NOW, classified, read_url, request

MODES = ["download_file_parts", "download_file_concat", "download_dir_files", "download_dir_concat"]


def expected_actions(tables_dir):
    con = duckdb.connect()
    for t in ("transfer_requests", "object_listing", "object_bytes", "staged_files"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    files = {}
    for mode in MODES:
        rows = con.execute(oracles.sql_text(mode)).df()
        rows = rows[rows["path"].notna()]
        for r in rows.to_dict("records"):
            files.setdefault(r["request_id"], {})[r["path"]] = (int(r.get("length", r.get("part_size"))), r["md5"])
    dst = dict(con.execute("SELECT request_id, regexp_replace(dst, '/$', '') FROM transfer_requests").fetchall())
    staged = con.execute("SELECT path, md5(content) FROM staged_files").fetchall()
    want = set()
    for rid, own in files.items():
        found = {p: m for p, m in staged if p == dst[rid] or p.startswith(dst[rid] + "/")}
        for path, (length, md5) in own.items():
            action = "copied" if path not in found else "kept" if found[path] == md5 else "replaced"
            want.add((rid, path, action, length, md5))
        for path in set(found) - set(own):
            if not path.rsplit("/", 1)[-1].startswith(".") and "/_temporary/" not in path[len(dst[rid]) :]:
                want.add((rid, path, "set_aside", None, None))
    return want


def test_a_repaired_folder_needs_no_repair(spark, scratch):
    store = Store(os.path.join(scratch, "store"))
    objects = {"d/a": b"first", "d/b/c": b"second", "d/empty": b""}
    listing = spark.createDataFrame(
        [("b", k, len(v), '"e"', NOW, NOW, "STANDARD") for k, v in objects.items()],
        "bucket string, key string, size long, etag string, last_modified timestamp, listed_at timestamp, storage_class string")
    fetched = spark.createDataFrame(
        [("b", k, bytearray(v), NOW) for k, v in objects.items()],
        "bucket string, key string, content binary, fetched_at timestamp")
    downloads = classified(spark, request(spark, 1, "s3://b/d", "hdfs://n/out", False, 2, 2), listing)
    expected = repair.expected_files(downloads, inventory.current_objects(listing), fetched)
    at = "hdfs://n/out"
    for name, data in {"a": b"fXrst", "b/c": b"second", "b/old": b"stale", ".a.crc": b"sum", "_temporary/0/x": b"busy"}.items():
        path = store.path(f"{at}/{name}")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as out:
            out.write(data)
    kept = os.stat(store.path(f"{at}/b/c")).st_ino
    actions = lambda: {r.path[len(at) + 1 :]: r.action for r in repair.repair(downloads, expected, fetched, store).collect()}
    assert actions() == {"a": "replaced", "b/c": "kept", "b/old": "set_aside", "empty": "copied", "_SUCCESS": "copied"}
    assert read_url(store, f"{at}/a") == b"first" and os.stat(store.path(f"{at}/b/c")).st_ino == kept
    assert read_url(store, f"{at}/.a.crc") == b"sum" and read_url(store, f"{at}/_temporary/0/x") == b"busy"
    aside = [os.path.join(d, f) for d, _, files in os.walk(os.path.join(store.root, "quarantine")) for f in files]
    assert [open(f, "rb").read() for f in aside] == [b"stale"]
    assert set(actions().values()) == {"kept"}
