"""Where transfer URLs live on disk.

A :class:`Store` maps ``scheme://authority/path`` URLs onto a filesystem
root that every executor mounts (a shared POSIX filesystem, or the local
disk in tests). Names are kept as they are, so a store can be filled and read
by any other program: ``s3://data/my file.txt`` is ``ROOT/s3/data/my file.txt``.

Only names that a filesystem cannot hold are written differently: empty ones,
``.`` and ``..``, names over 255 bytes, and names that start like the ones
written differently. They become one or more names that start with ``%~``, and
listing turns those back.

With ``per_request=True`` every request writes under its own folder, as if
each request ran as its own job against its own destination; batch runs
over many requests (including resubmissions of the same destination) use
this so that one request never sees another's output.
"""

from __future__ import annotations

import errno
import os
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_URL = re.compile(r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/]+)(.*)$", re.S)

#: How names written differently start: more of the name follows in the next folder, or this is its end.
MORE, END = "%~+", "%~="
LONGEST_NAME, PIECE = 255, 60

#: Stands behind the URL of a file whose name is also a folder's. Such a file is kept inside that folder.
INSIDE = "/\0"


def _on_disk(name: str) -> list[str]:
    plain = name not in ("", ".", "..") and not name.startswith(MORE[:2]) and "\0" not in name
    if plain and len(os.fsencode(name)) <= LONGEST_NAME:
        return [name]
    pieces = [name[i : i + PIECE].replace("%", "%25").replace("\0", "%00") for i in range(0, len(name) or 1, PIECE)]
    return [MORE + p for p in pieces[:-1]] + [END + pieces[-1]]


def _from_disk(names: list[str]) -> str:
    out, begun = [], ""
    for name in names:
        if name.startswith((MORE, END)):
            begun += name[len(END) :].replace("%00", "\0").replace("%25", "%")
            if name.startswith(MORE):
                continue
            name, begun = begun, ""
        out.append(name)
    return "/".join(out)


@dataclass(frozen=True)
class Store:
    """See the module. ``read_only`` names filesystems (``scheme://authority``) where nothing may be published for
    now, as during maintenance. Reading from them and staging on them still works."""

    root: str
    per_request: bool = False
    read_only: frozenset[str] = frozenset()

    def check_open(self, url: str) -> None:
        """Raise if nothing may be published at ``url``."""
        filesystem = "://".join(_URL.match(url).groups()[:2])
        if filesystem in self.read_only:
            raise OSError(errno.EROFS, "read-only filesystem", filesystem)

    def path(self, url: str, request_id: int | None = None) -> str:
        """Where ``url`` is written. No URL leads outside ``root``."""
        m = _URL.match(url)
        if not m:
            raise ValueError(f"not a transfer URL: {url!r}")
        scheme, authority, rest = m.groups()
        own = [f"request-{int(request_id)}"] if self.per_request and request_id is not None else []
        names = [scheme, authority, *rest.split("/")[1:]]
        return os.path.join(self.root, *own, *[part for name in names for part in _on_disk(name)])

    def file(self, url: str, request_id: int | None = None) -> str:
        """Where the file ``url`` is read from, which is inside the folder of the same name if there is one."""
        path = self.path(url, request_id)
        return self.path(url + INSIDE, request_id) if os.path.isdir(path) else path

    def relative_name(self, base_path: str, path: str) -> str:
        """The '/'-joined names of the file ``path`` below ``base_path``, '' for the file named as the folder."""
        name = "/" + _from_disk(os.path.relpath(path, base_path).split(os.sep))
        return name.removesuffix(INSIDE)[1:]


def apart_from_folders(files: DataFrame, name: str) -> DataFrame:
    """``files`` with ``INSIDE`` behind each ``name`` that is also a folder of its request's files.

    Object stores allow ``a`` next to ``a/b``; filesystems don't.
    """
    steps = F.split(F.col(name), "/", -1)
    above = F.transform(F.sequence(F.lit(1), F.size(steps) - 1), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))
    folders = files.where(F.size(steps) > 1).select("request_id", F.explode(above).alias(name)).distinct()
    found = files.join(folders.withColumn("__folder", F.lit(True)), ["request_id", name], "left")
    return found.withColumn(name, F.when(F.col("__folder"), F.concat(name, F.lit(INSIDE))).otherwise(F.col(name))).drop("__folder")


def public_url(url: F.Column) -> F.Column:
    """``url`` as users know it, without ``INSIDE``."""
    return F.when(F.endswith(url, F.lit(INSIDE)), F.left(url, F.length(url) - len(INSIDE))).otherwise(url)
