"""Writing byte ranges into files from Spark tasks, then publishing them.

A write plan is a DataFrame of ranges: ``request_id``, ``out_url`` (the
published file), ``staged_url`` (where the bytes go first), ``write_offset``
and ``data``. Tasks write each range with a positional write, so many tasks
can fill one file in parallel and a retried task rewrites the same bytes at
the same place. Nothing is visible at ``out_url`` until :func:`publish`
renames the staged file there, and only for requests whose every range was
written. Payload bytes never pass through the driver.

Where a filesystem refuses to read or write for one request, its rows return
the ``error`` and all other requests go on.
"""

from __future__ import annotations

import hashlib
import os
import shutil
import uuid
from collections.abc import Callable

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from blobshift.sinks.store import Store

_CHUNK = 8 << 20


def attempt(step: Callable, *args) -> str | None:
    """Take one request's step. A filesystem's error is returned as text, so that it stops no other request."""
    try:
        step(*args)
    except OSError as error:
        return f"{type(error).__name__}: {error}"


def _pwrite_all(fd: int, data: bytes, offset: int) -> None:
    view = memoryview(data)
    while view:
        n = os.pwrite(fd, view, offset)
        view = view[n:]
        offset += n


def _pread_all(fd: int, size: int, offset: int) -> bytes:
    """Exactly ``size`` bytes at ``offset``."""
    parts = []
    while size:
        data = os.pread(fd, size, offset)
        if not data:
            raise OSError(f"nothing to read at {offset}: the file is shorter than listed")
        parts.append(data)
        size, offset = size - len(data), offset + len(data)
    return b"".join(parts)


def write_ranges(plan: DataFrame, store: Store) -> DataFrame:
    """Write every range of ``plan`` into its staged file; one row per range written.

    The result has ``request_id``, ``out_url``, ``staged_url``, ``write_offset``,
    ``written`` (bytes), ``md5`` (of the range's bytes, null where writing failed)
    and ``error``. It is lazy: an action on it performs the writes.

    Bytes go to the file from the batch that Spark hands over, whose size is
    limited, and are never copied, as several tasks share an executor's memory.
    """

    def put(local: str, data: pa.Buffer, offset: int) -> None:
        os.makedirs(os.path.dirname(local), exist_ok=True)
        fd = os.open(local, os.O_WRONLY | os.O_CREAT, 0o644)
        try:
            _pwrite_all(fd, data, offset)
        finally:
            os.close(fd)

    def write(batches):
        for batch in batches:
            rows = []
            for rid, out, staged, offset, data in zip(*[batch[c].to_pylist() for c in names], batch["data"]):
                content = data.as_buffer()
                error = attempt(put, store.path(staged, rid), content, int(offset))
                done = (0, None) if error else (content.size, hashlib.md5(content).hexdigest())
                rows.append((rid, out, staged, int(offset), *done, error))
            yield pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(types.values())], names=list(types))

    names = ["request_id", "out_url", "staged_url", "write_offset"]
    types = dict(zip([*names, "written", "md5", "error"], ["int64", "string", "string", "int64", "int64", "string", "string"]))
    return plan.select(*names, "data").mapInArrow(
        write, "request_id long, out_url string, staged_url string, write_offset long, written long, md5 string, error string"
    )


def publish(
    files: DataFrame, store: Store, overwrite: bool = False, report: bool = False, inside_folders: bool = False
) -> DataFrame:
    """Move staged files into place, one task per slice of files.

    ``files`` has ``request_id``, ``out_url``, ``staged_url`` (null for a
    file that has no bytes) and ``length``. Each staged file is truncated to
    ``length`` and renamed onto ``out_url``; an empty output, which has no
    ranges, is created. Returns (request_id, out_url, error). Errors raise
    unless ``report`` is on. A file whose name is taken by a folder is an error,
    or goes inside that folder (see ``Store.file``) with ``inside_folders``.

    A task can run again after it has renamed files. It leaves a note beside
    each staged file first, so the second run knows its own output and accepts
    it. A staged file that is missing without a note raises.
    """

    def place(rid: int, out: str, staged: str | None, length: int) -> None:
        store.check_open(out)
        staged_path = store.path(staged, rid) if isinstance(staged, str) else None
        target = store.file(out, rid) if inside_folders else store.path(out, rid)
        _publish_one(staged_path, target, int(length), overwrite)

    def move(batches):
        for pdf in batches:
            rows = pdf[["request_id", "out_url", "staged_url", "length"]].itertuples(index=False)
            errors = [attempt(place, *row) if report else place(*row) for row in rows]
            yield pdf[["request_id", "out_url"]].assign(error=pd.Series(errors, dtype=object))

    return files.select("request_id", "out_url", "staged_url", "length").mapInPandas(
        move, "request_id long, out_url string, error string"
    )


def _publish_one(staged: str | None, target: str, length: int, overwrite: bool) -> None:
    there = os.path.isfile(target) and os.path.getsize(target) == length
    note = staged and os.path.join(os.path.dirname(staged), hashlib.md5(os.fsencode(staged)).hexdigest() + ".publishing")
    if staged is None or not os.path.exists(staged):
        if there and (length == 0 or (note and os.path.exists(note))):
            return
        if length:
            raise FileNotFoundError(f"{staged} is missing and {target} was not published from it")
    if os.path.isfile(target) and not overwrite:
        raise FileExistsError(target)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    if staged is None or not os.path.exists(staged):
        staged = os.path.join(os.path.dirname(target), f".{uuid.uuid4().hex}.empty")
        open(staged, "wb").close()
    else:
        open(note, "wb").close()
    try:
        os.truncate(staged, length)
        os.replace(staged, target)
    except FileNotFoundError:
        # another attempt at this task renamed it meanwhile
        if not (os.path.isfile(target) and os.path.getsize(target) == length):
            raise
    except OSError:
        if note and os.path.exists(note):
            os.remove(note)
        raise


def publish_folders(folders: DataFrame, store: Store, overwrite: bool = False) -> DataFrame:
    """Put finished folders in place, each by one rename, so that a reader never sees a mix of old and new.

    ``folders`` has ``request_id``, ``new_url``, ``out_url`` and ``former_url``.
    What is at ``out_url`` already is an error, or with ``overwrite`` moves to
    ``former_url`` as it is. A task can run again after it has placed a folder.
    Returns (request_id, error); an action on it moves the folders.
    """

    def place(rid: int, new: str, out: str, former: str) -> None:
        store.check_open(out)
        _place_folder(*[store.path(u, rid) for u in (new, out, former)], overwrite)

    def move(batches):
        for pdf in batches:
            rows = pdf[["request_id", "new_url", "out_url", "former_url"]].itertuples(index=False)
            yield pdf[["request_id"]].assign(error=pd.Series([attempt(place, *row) for row in rows], dtype=object))

    return folders.mapInPandas(move, "request_id long, error string")


def _place_folder(new: str, target: str, former: str, overwrite: bool) -> None:
    if not os.path.isdir(new):
        if os.path.isdir(target):
            return
        raise FileNotFoundError(f"{new} is missing and nothing was published at {target}")
    if os.path.exists(target):
        if not overwrite:
            raise FileExistsError(target)
        os.makedirs(os.path.dirname(former), exist_ok=True)
        os.rename(target, former)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    os.rename(new, target)


def write_markers(markers: DataFrame, store: Store) -> DataFrame:
    """Create an empty marker file at each (request_id, out_url). Returns (request_id, error), lazily."""

    def touch(local: str) -> None:
        os.makedirs(os.path.dirname(local), exist_ok=True)
        open(local, "wb").close()

    def write(batches):
        for pdf in batches:
            errors = [attempt(touch, store.path(out, rid)) for rid, out in zip(pdf["request_id"], pdf["out_url"])]
            yield pdf[["request_id"]].assign(error=pd.Series(errors, dtype=object))

    return markers.select("request_id", "out_url").mapInPandas(write, "request_id long, error string")


def remove_staging(folders: DataFrame, store: Store) -> None:
    """Remove the run-specific staging folders of (request_id, staging_url) rows.

    Each folder was created by this run. Its parent ('_temporary' or a
    '.parts' folder) is removed too, but only when nothing else is left in
    it, so staging from other runs is never touched.
    """

    def rm(batches):
        for pdf in batches:
            for rid, url in zip(pdf["request_id"], pdf["staging_url"]):
                path = store.path(url, rid)
                if os.path.isdir(path):
                    shutil.rmtree(path)
                parent = os.path.dirname(path)
                name = os.path.basename(parent)
                if (name == "_temporary" or name.endswith(".parts")) and os.path.isdir(parent):
                    try:
                        os.rmdir(parent)
                    except OSError:
                        pass
            yield pdf[["request_id"]]

    folders.select("request_id", "staging_url").distinct().mapInPandas(rm, "request_id long").write.format(
        "noop"
    ).mode("overwrite").save()


def existing(urls: DataFrame, store: Store) -> DataFrame:
    """(request_id, url, exists) for each (request_id, url) row."""

    def probe(batches):
        for pdf in batches:
            ex = [os.path.exists(store.path(u, r)) for r, u in zip(pdf["request_id"], pdf["url"])]
            yield pd.DataFrame({"request_id": pdf["request_id"], "url": pdf["url"], "exists": pd.Series(ex, dtype=bool)})

    return urls.select("request_id", "url").mapInPandas(probe, "request_id long, url string, exists boolean")


def read_back(files: DataFrame, store: Store) -> DataFrame:
    """Length and MD5 of each published file, read from disk in 8 MiB chunks.

    ``files`` has (request_id, out_url); a missing file gives null length
    and md5.
    """

    def digest(batches):
        for pdf in batches:
            lengths, sums = [], []
            for rid, out in zip(pdf["request_id"], pdf["out_url"]):
                p = store.file(out, rid)
                if not os.path.isfile(p):
                    lengths.append(None)
                    sums.append(None)
                    continue
                h = hashlib.md5()
                n = 0
                with open(p, "rb") as fh:
                    while True:
                        block = fh.read(_CHUNK)
                        if not block:
                            break
                        h.update(block)
                        n += len(block)
                lengths.append(n)
                sums.append(h.hexdigest())
            yield pd.DataFrame(
                {
                    "request_id": pdf["request_id"],
                    "out_url": pdf["out_url"],
                    "length": pd.Series(lengths, dtype="Int64"),
                    "md5": pd.Series(sums, dtype=object),
                }
            )

    return files.select("request_id", "out_url").mapInPandas(
        digest, "request_id long, out_url string, length long, md5 string"
    )


def range_digests(ranges: DataFrame, store: Store) -> DataFrame:
    """The MD5 of each range of published files, read in parallel with positional reads.

    ``ranges`` has (request_id, out_url, write_offset, part_size); ``md5`` is
    null where that range can't be read in full.
    """

    def digest(path: str, offset: int, size: int, into) -> None:
        fd = os.open(path, os.O_RDONLY)
        try:
            for done in range(0, size, _CHUNK):
                into.update(_pread_all(fd, min(_CHUNK, size - done), offset + done))
        finally:
            os.close(fd)

    def read(batches):
        for pdf in batches:
            sums = []
            for rid, out, offset, size in pdf.itertuples(index=False):
                md5 = hashlib.md5()
                error = attempt(digest, store.file(out, rid), int(offset), int(size), md5)
                sums.append(None if error else md5.hexdigest())
            yield pdf.assign(md5=pd.Series(sums, dtype=object))

    return ranges.select("request_id", "out_url", "write_offset", "part_size").mapInPandas(
        read, "request_id long, out_url string, write_offset long, part_size long, md5 string"
    )


def set_aside(files: DataFrame, store: Store) -> DataFrame:
    """Move each file from ``out_url`` to ``aside_url``. Returns (request_id, out_url, error), lazily.

    A task can run again after it has moved a file.
    """

    def put(rid: int, out: str, aside: str) -> None:
        source, target = store.file(out, rid), store.path(aside, rid)
        if not os.path.exists(source) and os.path.exists(target):
            return
        os.makedirs(os.path.dirname(target), exist_ok=True)
        os.rename(source, target)

    def move(batches):
        for pdf in batches:
            errors = [attempt(put, *row) for row in pdf.itertuples(index=False)]
            yield pdf[["request_id", "out_url"]].assign(error=pd.Series(errors, dtype=object))

    return files.select("request_id", "out_url", "aside_url").mapInPandas(
        move, "request_id long, out_url string, error string"
    )


def run(df: DataFrame) -> None:
    """Execute ``df`` for its side effects without collecting anything."""
    df.write.format("noop").mode("overwrite").save()


def copy_ranges(plan: DataFrame, source: Store, target: Store) -> DataFrame:
    """Copy ranges between stores inside tasks, never materialising them as rows.

    ``plan`` has ``request_id``, ``src_url``, ``src_offset``, ``part_size``,
    ``out_url``, ``staged_url`` and ``write_offset``. Each task reads its
    ranges with positional reads in 8 MiB chunks and writes them at their
    offsets into the staged files; a short read is an error. Returns
    (request_id, out_url, staged_url, write_offset, written, md5, error) per range,
    the MD5 being that of the range's bytes (a multipart part's ETag).
    """

    def copy_one(src: str, start: int, size: int, local: str, offset: int, digest) -> None:
        os.makedirs(os.path.dirname(local), exist_ok=True)
        rfd = os.open(src, os.O_RDONLY)
        try:
            wfd = os.open(local, os.O_WRONLY | os.O_CREAT, 0o644)
            try:
                for done in range(0, size, _CHUNK):
                    chunk = _pread_all(rfd, min(_CHUNK, size - done), start + done)
                    _pwrite_all(wfd, chunk, offset + done)
                    digest.update(chunk)
            finally:
                os.close(wfd)
        finally:
            os.close(rfd)

    def copy(batches):
        for pdf in batches:
            sums, errors = [], []
            for rid, src, start, size, staged, offset in zip(
                pdf["request_id"], pdf["src_url"], pdf["src_offset"], pdf["part_size"],
                pdf["staged_url"], pdf["write_offset"],
            ):
                digest = hashlib.md5()
                paths = source.file(src, rid), target.path(staged, rid)
                errors.append(attempt(copy_one, paths[0], int(start), int(size), paths[1], int(offset), digest))
                sums.append(None if errors[-1] else digest.hexdigest())
            failed = pd.Series(errors, dtype=object)
            yield pdf[["request_id", "out_url", "staged_url"]].assign(
                write_offset=pdf["write_offset"].astype("int64"),
                written=pdf["part_size"].astype("int64").where(failed.isna(), 0),
                md5=pd.Series(sums, dtype=object), error=failed,
            )

    cols = ["request_id", "src_url", "src_offset", "part_size", "out_url", "staged_url", "write_offset"]
    return plan.select(*cols).mapInPandas(
        copy, "request_id long, out_url string, staged_url string, write_offset long, written long, md5 string, error string"
    )
