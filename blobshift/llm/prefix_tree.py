"""The tree of beginnings that conversations share, and what caching them would save.

Conversations that open with the same turns share a path from the root, so
their common beginnings need to be read by a model only once. Each conversation
becomes a path of fixed-size turn codes. Sorted paths are cut into ranges, and
each range builds a ternary search tree: a node has a turn, the nodes of smaller
and of greater turns beside it, and those of the turns that follow. Only nodes
on the first and last path of a range can occur in others too; these few are
merged at the end.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blobshift.llm.frames import save

#: Bytes of a turn's code: an MD5 digest of role and text, then the text's length.
CODE = 20

#: Turns that one range holds in memory, about.
RANGE_TURNS = 500_000

NODE = (
    "node binary, parent binary, depth bigint, edge boolean, conv_id bigint, parent_conv_id bigint, chars bigint, "
    "n_convs bigint, n_children bigint, n_leaves bigint, saved_chars bigint"
)
COLUMNS = [c.split()[0] for c in NODE.split(", ")]
SUMS = COLUMNS[-3:]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``path``, the codes of its turns one after the other.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` adds a ``conv_id`` without turns. Turns
    are ordered by number, null first, and those of one number by their codes. A null role or text is an empty one.
    Rows without ``conv_id`` take no part.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    code = F.concat(digest, F.lpad(F.hex(F.length(text)), 2 * (CODE - 16), "0"))
    coded = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", code.alias("code")).alias("said"))
    if conversations is not None:
        coded = coded.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    said = F.transform(F.sort_array(F.collect_list("said")), lambda turn: turn["code"])
    return coded.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(said, "")).alias("path"))


class SearchTree:
    """A ternary search tree over paths. Node 0 is the root; as a link, 0 means that there is no node."""

    def __init__(self, codes: list[bytes]):
        self.codes = codes
        self.turn, self.below, self.above, self.down = [-1], [0], [0], [0]
        self.up, self.depth, self.node = [0], [0], [hashlib.md5(b"").digest()]
        self.n_convs, self.conv_id = [0], [None]

    def walk(self, path: bytes, turns: list[int]) -> list[int]:
        """The nodes along ``path``, given also as the numbers of its turns; missing ones are made."""
        nodes, digest = [0], None
        for depth, turn in enumerate(turns, 1):
            links, at = self.down, nodes[-1]
            while links[at] and self.turn[links[at]] != turn:
                at, links = links[at], self.below if turn < self.turn[links[at]] else self.above
            if not links[at]:
                links[at] = len(self.turn)
                digest = digest or hashlib.md5(path[: CODE * (depth - 1)])
                digest.update(self.codes[turn])
                for column, value in (
                    (self.turn, turn), (self.below, 0), (self.above, 0), (self.down, 0), (self.up, nodes[-1]),
                    (self.depth, depth), (self.node, digest.digest()), (self.n_convs, 0), (self.conv_id, None),
                ):
                    column.append(value)
            nodes.append(links[at])
        return nodes

    def rows(self, edge: set[int]) -> Iterator[tuple]:
        """A row of ``NODE`` for every node. Those in ``edge`` get sums over what lies below them outside ``edge``.

        Nodes are made after those above them, so one pass from the last to the first adds everything up.
        """
        count = len(self.turn)
        children, leaves, saved = [0] * count, [0] * count, [0] * count
        for i in range(count - 1, -1, -1):
            up, chars = self.up[i], int.from_bytes(self.codes[self.turn[i]][16:]) if i else 0
            if i not in edge:
                leaves[i] = leaves[i] or 1
                saved[i] += (self.n_convs[i] - 1) * chars
                children[up] += 1
                leaves[up] += leaves[i]
                saved[up] += saved[i]
            if i:
                self.n_convs[up] += self.n_convs[i]
                self.conv_id[up] = min(self.conv_id[i], self.conv_id[up] if self.conv_id[up] is not None else self.conv_id[i])
        for i in range(count):
            up, chars = self.up[i], int.from_bytes(self.codes[self.turn[i]][16:]) if i else 0
            above = None if up in edge else self.conv_id[up]
            parent = self.node[up] if i else None
            yield (
                self.node[i], parent, self.depth[i], i in edge, self.conv_id[i], above, chars,
                self.n_convs[i], children[i], leaves[i], saved[i],
            )


def medians_first(count: int) -> Iterator[int]:
    """The numbers below ``count``, each range's middle before its halves, which keeps a search tree balanced."""
    ranges = [(0, count)]
    for start, stop in ranges:
        if start < stop:
            middle = (start + stop) // 2
            yield middle
            ranges += [(start, middle), (middle + 1, stop)]


def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes of one range of sorted paths."""
    paths = []
    rows = chain.from_iterable(zip(b["path"], b["conv_id"], strict=True) for b in batches)
    for path, own in groupby(rows, key=lambda r: bytes(r[0])):
        count, first = 0, None
        for _, conv_id in own:
            count, first = count + 1, conv_id if first is None else min(first, conv_id)
        paths.append((path, count, first))
    if not paths:
        return
    split = lambda path: [path[i : i + CODE] for i in range(0, len(path), CODE)]
    codes = sorted({code for path, *_ in paths for code in split(path)})
    numbers = {code: i for i, code in enumerate(codes)}
    tree, edge = SearchTree(codes), set()
    for i in medians_first(len(paths)):
        path, count, first = paths[i]
        nodes = tree.walk(path, [numbers[code] for code in split(path)])
        tree.n_convs[nodes[-1]], tree.conv_id[nodes[-1]] = count, first
        if i in (0, len(paths) - 1):
            edge.update(nodes)
    yield from _frames(tree.rows(edge))


def _frames(rows: Iterator[tuple]) -> Iterator[pd.DataFrame]:
    """``rows`` of ``NODE`` in frames of bounded size."""
    out = []
    for row in rows:
        out.append(row)
        if len(out) == 10_000:
            yield pd.DataFrame(out, columns=COLUMNS, dtype=object)
            out = []
    yield pd.DataFrame(out, columns=COLUMNS, dtype=object)


def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Complete the sums of merged nodes, which come deepest first, by those of the merged nodes below them."""
    below: dict[bytes, list[int]] = defaultdict(lambda: [0, 0, 0])

    def complete(row: tuple) -> tuple:
        *rest, chars, n_convs, children, leaves, saved = row
        more = below.pop(bytes(row[0]), (0, 0, 0))
        children, leaves = children + more[0], leaves + more[1] or 1
        saved += more[2] + (n_convs - 1) * chars
        if row[1] is not None:
            into = below[bytes(row[1])]
            into[:] = into[0] + 1, into[1] + leaves, into[2] + saved
        return *rest, chars, n_convs, children, leaves, saved

    yield from _frames(complete(row) for b in batches for row in b[COLUMNS].itertuples(index=False, name=None))


def prefix_tree(paths: DataFrame) -> DataFrame:
    """One row for every distinct beginning of the ``paths`` that ``conversation_paths`` returns, the empty one included.

    ``node`` is the MD5 digest of the beginning's codes, ``parent`` that of the node above, ``depth`` its number of turns
    and ``chars`` the length of the last one's text. ``conv_id`` is the smallest of the ``n_convs`` conversations that begin so,
    ``parent_conv_id`` the same for the node above. ``n_leaves`` counts the nodes without children from here on, this one included.
    ``saved_chars`` is what these conversations need not repeat from here on: for each node its text, once less than it is used.
    Without conversations there are no nodes.

    Conversations that are all alike are spread over several ranges. The nodes merged in one task lie on two paths a range.
    """
    paths = save(paths, "paths")
    turns = paths.agg(F.sum(F.length("path") / CODE + 1)).first()[0] or 0
    ranges = max(int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(turns // RANGE_TURNS) + 1)
    order = ["path", "conv_id"]
    nodes = save(paths.repartitionByRange(ranges, *order).sortWithinPartitions(*order).mapInPandas(grow, NODE), "nodes")
    same = [F.first(c).alias(c) for c in ("parent", "depth", "edge")]
    merged = save(
        nodes.where("edge").groupBy("node").agg(
            *same, F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"),
            F.first("chars").alias("chars"), *[F.sum(c).alias(c) for c in ("n_convs", *SUMS)],
        ),
        "merged-nodes",
    )
    completed = merged.repartition(1).sortWithinPartitions(F.desc("depth")).mapInPandas(add_up, NODE)
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    inside = nodes.where("not edge")
    next_to_edge = inside.where("parent_conv_id is null").unionByName(completed).drop("parent_conv_id")
    return (
        inside.where("parent_conv_id is not null")
        .unionByName(next_to_edge.join(above, "parent", "left"))
        .drop("edge")
    )
