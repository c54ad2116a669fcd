"""Names of part files, folders and relative names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PART_FILE_PATTERN = r"^part-[0-9]+\z"


def part_name(ordinal: Column) -> Column:
    """'part-' + ordinal zero-padded to at least five digits, never truncated."""
    return F.format_string("part-%05d", ordinal.cast("long"))


def folder_of(path: Column) -> Column:
    """Everything before the last '/' ('' when there is none)."""
    return F.regexp_extract(path, r"(?s)^(.*)/[^/]*$", 1)


def name_of(path: Column) -> Column:
    """Everything after the last '/' (the whole value when there is none)."""
    return F.substring_index(path, "/", -1)


def is_part_file_name(name: Column) -> Column:
    """'part-' followed by digits only."""
    return name.rlike(PART_FILE_PATTERN)


def part_number_of(name: Column) -> Column:
    """The number of a 'part-NNNNN' name as a long (null for other names)."""
    digits = F.substr(name, F.lit(6), F.char_length(name))
    return F.when(is_part_file_name(name), digits.try_cast("decimal(38,0)").try_cast("bigint"))


def relative_to(key: Column, prefix: Column) -> Column:
    """``key`` with ``prefix`` and the '/' after it removed."""
    return F.substr(key, F.char_length(prefix) + F.lit(2), F.char_length(key))


def is_marker(key: Column) -> Column:
    """The transfers' marker rule: a plain suffix match on '_SUCCESS'."""
    return key.endswith("_SUCCESS")


def key_prefixes(key: Column, depths=None) -> Column:
    """Every leading part of ``key`` that ends just before a '/'.

    'a/b/c' gives ['a', 'a/b']; 'a//b' gives ['a', 'a/']; 'a/b/' gives
    ['a', 'a/b']. A key without '/' gives an empty array. With ``depths``,
    only prefixes made of that many '/'-separated segments are produced.
    """
    parts = F.split(key, "/", -1)
    levels = F.sequence(F.lit(1), F.size(parts) - 1)
    if depths is not None:
        wanted = F.array(*[F.lit(int(d)) for d in depths]) if depths else F.array().cast("array<int>")
        levels = F.filter(levels, lambda i: F.array_contains(wanted, i))
    prefixes = F.transform(levels, lambda i: F.array_join(F.slice(parts, F.lit(1), i), "/"))
    return F.when(F.size(parts) > 1, prefixes).otherwise(F.array().cast("array<string>"))


def key_depth(key: Column) -> Column:
    """Number of '/'-separated segments of a key ('a/b' has 2)."""
    return F.size(F.split(key, "/", -1))
