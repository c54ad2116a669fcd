"""Constants of the transfer model and small session helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

MIB = 1 << 20

# Default part size and block size of a transfer: 64 MiB.
DEFAULT_PART_SIZE = 64 * MIB
DEFAULT_BLOCK_SIZE = 64 * MIB

# Part and block sizes must stay below 2 GiB (one range is read into one buffer).
SIZE_LIMIT = 1 << 31

# Object-store multipart limits: at most 10,000 parts, every part but the last
# at least 5 MiB.
MAX_PARTS = 10_000
MIN_PART_SIZE = 5 * MIB

# Task-log event kinds.
JOB_KINDS = ("job_start", "job_end")
TASK_KINDS = ("task_start", "task_end", "task_failed")


def shared_dir(spark) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate tables, stream checkpoints or transfer
    outputs place them under this folder, which must be visible to every
    executor, and DataFrame checkpoints land there too. The folder is read
    from the session. Only when it is unset and the session runs in local
    mode (one machine, so a local folder is shared by every executor) is a
    fresh folder created and set; on a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors before running jobs that write"
            )
        path = tempfile.mkdtemp(prefix="blobshift-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path


def new_run_dir(spark, job: str, mounted: bool = False) -> str:
    """A new folder for one run of ``job`` under the shared folder, made by the first write to it.

    With ``mounted``, tasks use it with ordinary file calls, so a shared
    folder that isn't on a mounted filesystem is refused.
    """
    shared = shared_dir(spark)
    if mounted and not os.path.isabs(shared):
        raise ValueError(f"{job} needs a spark.checkpoint.dir that every node mounts as a folder, not {shared}")
    return f"{shared}/blobshift-runs/{job}-{uuid.uuid4().hex[:12]}"
