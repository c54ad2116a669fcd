"""Parsing of transfer URLs as typed: ``scheme://authority/path``.

No URL decoding happens: ``?``, ``#``, ``%`` and spaces inside a key are
part of the key, and keys compare as exact bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme, then '://', a non-empty authority without '/', then the path (may be empty).
URL_PATTERN = r"(?s)^([A-Za-z][A-Za-z0-9+.\-]*)://([^/]+)(.*)$"
EDGE_SPACE_PATTERN = r"(?s)^\s|\s$"


def is_well_formed(url: Column) -> Column:
    """True when ``url`` is scheme://authority[path] with no white space at either end."""
    return F.coalesce(url.rlike(URL_PATTERN) & ~url.rlike(EDGE_SPACE_PATTERN), F.lit(False))


def scheme(url: Column) -> Column:
    return F.regexp_extract(url, URL_PATTERN, 1)


def authority(url: Column) -> Column:
    return F.regexp_extract(url, URL_PATTERN, 2)


def path(url: Column) -> Column:
    return F.regexp_extract(url, URL_PATTERN, 3)


def object_key(url_path: Column) -> Column:
    """Object key of an s3 path: without its first '/' and without one trailing '/'."""
    return F.regexp_replace(F.regexp_replace(url_path, r"^/", ""), r"/$", "")


def strip_trailing_slash(c: Column) -> Column:
    """Remove exactly one trailing '/'."""
    return F.regexp_replace(c, r"/$", "")
