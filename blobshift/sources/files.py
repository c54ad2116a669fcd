"""Objects and files in a mounted store, listed by Spark tasks.

A task walks part of a tree. It hands back the folders that it doesn't get to,
and these are dealt out again, so a prefix with many folders is listed by many
tasks. Nothing is listed on the driver, and nothing is truncated.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blobshift.settings import shared_dir
from blobshift.sinks.store import Store


#: Files that a listing task holds at a time, and folders that it lists below each one it is given.
ROWS, FOLDERS = 10_000, 100

LISTED = "request_id long, url string, rel string, size long, folder string"


def list_under(roots: DataFrame, store: Store, recursive: bool = True, folders: int = FOLDERS) -> DataFrame:
    """Files at or under each (request_id, url) root.

    Returns (request_id, url, rel, size): ``rel`` is '' when the root itself
    is a file, else the decoded path below the root. With ``recursive`` off
    only the root's direct children are listed. Empty files are kept.
    """

    def walk(start: str) -> Iterator[tuple[str, int | None]]:
        """Files with their sizes, and folders left for others with None."""
        if os.path.isfile(start):
            yield start, os.path.getsize(start)
            return
        waiting = deque([start] if os.path.isdir(start) else [])
        for _ in range(folders):
            if not waiting:
                return
            with os.scandir(waiting.popleft()) as entries:
                for entry in entries:
                    if entry.is_file():
                        yield entry.path, entry.stat().st_size
                    elif recursive and entry.is_dir(follow_symlinks=False):
                        waiting.append(entry.path)
        yield from ((folder, None) for folder in waiting)

    def list_folders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for given in batches:
            for rid, url, folder in given[["request_id", "url", "folder"]].itertuples(index=False):
                base = store.path(url, rid)
                for found in batched(walk(folder or base), ROWS):
                    yield pd.DataFrame({
                        "request_id": rid, "url": url,
                        "rel": [None if size is None else "" if path == base else store.relative_name(base, path) for path, size in found],
                        "size": pd.array([size for _, size in found], dtype="Int64"),
                        "folder": [path if size is None else None for path, size in found],
                    })

    shared_dir(roots.sparkSession)
    tasks = 4 * roots.sparkSession.sparkContext.defaultParallelism
    waiting, listed = roots.select("request_id", "url", F.lit(None).cast("string").alias("folder")), []
    while True:
        found = waiting.mapInPandas(list_folders, LISTED).checkpoint(eager=True)
        listed.append(found.where("folder is null"))
        waiting = found.where("folder is not null")
        if waiting.isEmpty():
            return reduce(DataFrame.union, listed).drop("folder")
        waiting = waiting.repartition(tasks)
