"""Web archives (WARC): write, normalise to one gzip member per record with an offset index, read back.

Many tools write an archive as one long gzip stream, which can only be read
from its start. The normaliser inflates such a file once, from start to end,
writes each record as a gzip member of its own and lists the members' offsets
in a file beside the archive. After that any record can be read alone.

Files are opened through ``pyarrow.fs``, in the tasks. Every attempt at a task
writes files under new names, and only those that a finished task reports are
read later, so lost executors and repeated tasks do no harm.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blobshift.llm.frames import save
from blobshift.settings import shared_dir

CHUNK = 1 << 20
END = b"\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LISTED = "archive string, record_id string, record_type string, start bigint, length bigint"
RECORD = "record_id string, url string, record_type string, refers_to string, payload_bytes bigint, payload_digest string"


def record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One response, or with ``refers_to`` a revisit that leaves the payload out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to else http + payload
    fields = [
        ("WARC-Type", "revisit" if refers_to else "response"),
        ("WARC-Record-ID", f"<{record_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", re.sub(r"\s", lambda m: "%%%02X" % ord(m[0]), url) if url else None),
        ("WARC-Payload-Digest", "sha256:" + hashlib.sha256(payload).hexdigest()),
        ("WARC-Refers-To", f"<{refers_to}>" if refers_to else None),
        ("WARC-Profile", PROFILE if refers_to else None),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None)
    return head.encode() + b"\r\n" + block + END


def headers_of(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def inflate(stream) -> Iterator[bytes]:
    """What a gzip file holds, piece by piece, whether in one member or many."""
    unzip = zlib.decompressobj(31)
    while data := stream.read(CHUNK):
        while data:
            yield unzip.decompress(data, CHUNK)
            data = unzip.unconsumed_tail
            if unzip.eof:
                data, unzip = unzip.unused_data, zlib.decompressobj(31)
    yield unzip.flush()


def split_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the whole bytes of every record; no more than one record is held at a time."""
    held, need, headers = bytearray(), None, {}
    for piece in pieces:
        held += piece
        while True:
            if need is None:
                stop = held.find(END)
                if stop < 0:
                    break
                headers = headers_of(bytes(held[:stop]))
                need = stop + len(END) + int(headers["content-length"]) + len(END)
            if len(held) < need:
                break
            yield headers, bytes(held[:need])
            del held[:need]
            need = None
    if held:
        raise ValueError(f"archive ends within a record, {len(held)} bytes after the last whole one")


def write_archives(records: DataFrame, folder: str, date: str) -> DataFrame:
    """Write every partition of ``records`` as one archive, a single gzip stream; returns their paths.

    ``records`` has ``record_id``, ``url``, ``payload`` (binary) and ``refers_to``.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(folder)
        path, out = f"{root}/{uuid.uuid4().hex}.warc.gz", None
        for rows in batches:
            if len(rows) and out is None:
                files.create_dir(root)
                raw = files.open_output_stream(path, compression=None)
                out = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=6, mtime=0)
            for r in rows.astype(object).where(rows.notna(), None).itertuples():
                out.write(record(r.record_id, r.url, r.payload, r.refers_to, date))
        if out is not None:
            out.close()
            raw.close()
            yield pd.DataFrame({"archive": [path]})

    columns = records.select("record_id", "url", "payload", "refers_to")
    return columns.mapInPandas(write, "archive string")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each file of ``archives`` with one gzip member per record and an index beside it.

    Returns ``archive`` and ``index``, the paths of the new files. A line of
    the index is a JSON object with ``record_id``, ``record_type``, ``start``
    and ``length`` of the member.
    """

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = fs.FileSystem.from_uri(folder)
        for rows in batches:
            for source in rows["archive"]:
                files.create_dir(root)
                path = f"{root}/{uuid.uuid4().hex}.warc.gz"
                at = 0
                with (
                    files.open_input_stream(source, compression=None) as stream,
                    files.open_output_stream(path, compression=None) as out,
                    files.open_output_stream(f"{path}.idx", compression=None) as index,
                ):
                    for headers, whole in split_records(inflate(stream)):
                        member = gzip.compress(whole, compresslevel=6, mtime=0)
                        out.write(member)
                        entry = {"record_id": headers["warc-record-id"].strip("<>"), "record_type": headers["warc-type"]}
                        index.write((json.dumps(entry | {"start": at, "length": len(member)}) + "\n").encode())
                        at += len(member)
                yield pd.DataFrame({"archive": [path], "index": [f"{path}.idx"]})

    return archives.mapInPandas(rewrite, "archive string, index string")


def list_records(archives: DataFrame, folder: str) -> DataFrame:
    """The index entries of all ``archives``."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, _ = fs.FileSystem.from_uri(folder)
        for rows in batches:
            for archive, index in zip(rows["archive"], rows["index"], strict=True):
                with files.open_input_stream(index, compression=None) as stream:
                    lines = io.TextIOWrapper(stream, "utf-8")
                    while entries := [json.loads(x) for _, x in zip(range(10_000), lines)]:
                        yield pd.DataFrame(entries).assign(archive=archive)[["archive", "record_id", "record_type", "start", "length"]]

    return archives.mapInPandas(read, LISTED)


def read_records(listed: DataFrame, folder: str) -> DataFrame:
    """Fetch each listed record by its offset alone.

    The digest and length of a response are those of the payload read; a
    revisit has the ones it recorded.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, _ = fs.FileSystem.from_uri(folder)
        for rows in batches:
            out = []
            for archive, own in rows.groupby("archive"):
                with files.open_input_file(archive) as source:
                    for r in own.itertuples():
                        source.seek(r.start)
                        out.append(parse(gzip.decompress(source.read(r.length))))
            yield pd.DataFrame(out, columns=[x.split()[0] for x in RECORD.split(", ")])

    return listed.mapInPandas(fetch, RECORD)


def parse(whole: bytes) -> tuple:
    """The fields of ``RECORD`` from the bytes of one record."""
    head, _, block = whole.partition(END)
    headers = headers_of(head)
    http, _, payload = block[: int(headers["content-length"])].partition(END)
    if headers["warc-type"] == "revisit":
        size, digest = int(headers_of(http)["content-length"]), headers["warc-payload-digest"].removeprefix("sha256:")
    else:
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    refers_to = headers.get("warc-refers-to")
    return (
        headers["warc-record-id"].strip("<>"), headers.get("warc-target-uri"), headers["warc-type"],
        refers_to and refers_to.strip("<>"), size, digest,
    )


def archive_pages(pages: DataFrame, date: str = "2000-01-01T00:00:00Z", min_bytes: int = 100) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) and read the archives back by their index.

    Of pages with equal payloads of at least ``min_bytes``, the one with the
    smallest ``page_id`` is stored and the others refer to it. ``date`` is
    what the records give as their time. Returns the columns of ``RECORD``
    and ``page_id`` and ``refers_to_page``, one row per page; a null html is
    an empty payload. Rows that repeat the smallest ``page_id`` are all stored.
    """
    folder = f"{shared_dir(pages.sparkSession)}/warc-{uuid.uuid4().hex}"
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    rows = rows.withColumn("digest", F.when(F.length("payload") >= min_bytes, F.sha2("payload", 256)))
    copies = (
        rows.where("digest is not null").groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    )
    name = lambda page: F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("")))
    records = rows.join(copies, "digest", "left").select(
        name(F.col("page_id")).alias("record_id"), "url", "payload",
        F.when(F.col("n").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id")), name(F.col("first"))).alias("refers_to"),
    )
    written = save(write_archives(records, f"{folder}/streams", date), "warc-streams")
    normal = save(normalise_archives(_one_per_task(written), f"{folder}/records"), "warc-records")
    listed = list_records(_one_per_task(normal), folder)
    page = lambda c: F.nullif(F.regexp_replace(c, "^urn:page:", ""), F.lit("")).cast("long")
    return read_records(listed, folder).withColumns({"page_id": page("record_id"), "refers_to_page": page("refers_to")})


def _one_per_task(files: DataFrame) -> DataFrame:
    """Spread a short table of file names, so that each file has a task of its own."""
    return files.repartition(max(1, files.count()))
