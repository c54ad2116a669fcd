"""Groups of near-duplicate documents by MinHash (DartMinHash with equal weights) and exact checks.

A text is the set of its runs of five words. Every run is a region into which
hashed darts fall at random ranks, the same for every text that has it. A
text's signature keeps, for each of its coordinates, the dart that fell
earliest. Two texts agree in a coordinate with the probability of their Jaccard
similarity, so texts that agree in a whole band of coordinates are worth
comparing. How often a run repeats counts neither here nor in the exact check.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blobshift.llm.frames import hash_pair, save

WORDS = 5
#: 20 bands of 5: texts of similarity 0.8 share a band with a probability of 0.9995.
BANDS, ROWS = 20, 5
#: Darts a text gets on average; with 6.5 for each coordinate one in 700 stays without.
DARTS = 6.5 * BANDS * ROWS
#: Buckets up to this size are compared in full at once; in larger ones all are first compared with the ``HUBS`` best connected.
FULL, HUBS = 8, 2
#: Members of a large bucket that one task compares with each other, or with as many others.
BLOCK = 500

SKETCH = "id bigint, node binary, bands array<bigint>, runs binary"
GOLD = np.uint64(0x9E3779B97F4A7C15)
SPACE = re.compile(rb"[\x00-\x20]+")


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs_of(words: bytes) -> np.ndarray:
    """The sorted hashes of the distinct runs of ``WORDS`` words; fewer words are one run.

    ``words`` are separated and followed by one space each.
    """
    data = np.frombuffer(words, dtype="uint8")
    stops = np.flatnonzero(data == 32)
    if not len(stops):
        return np.zeros(0, dtype="uint64")
    starts = np.concatenate([[0], stops[:-1] + 1])
    place = np.arange(len(data)) - np.repeat(starts, stops - starts + 1)
    power = np.multiply.accumulate(np.full(int(place.max()) + 1, GOLD))
    word = mix(np.add.reduceat((data.astype("uint64") + np.uint64(1)) * power[place], starts))
    width = min(WORDS, len(word))
    run = np.zeros(len(word) - width + 1, dtype="uint64")
    for j in range(width):
        run = mix(run + word[j : j + len(run)] + GOLD)
    return np.unique(run)


def signature(runs: np.ndarray) -> np.ndarray:
    """The value of the earliest dart of each coordinate, 0 where none fell.

    ``runs`` are distinct. Darts fall into the region of each one after the
    other, an exponential distance apart.
    """
    region = mix(runs)
    limit = DARTS / len(runs)
    many = int(limit) + 1
    ranks, values, rank, thrown = [], [], np.zeros(len(region)), 0
    while len(region):
        number = np.arange(thrown + 1, thrown + many + 1).astype("uint64")
        dart = mix(region[:, None] + GOLD * number)
        rank = rank[:, None] - np.log(((dart >> np.uint64(11)) + np.uint64(1)) * 2.0**-53).cumsum(axis=1)
        hit = rank <= limit
        ranks.append(rank[hit])
        values.append(dart[hit])
        on = hit[:, -1]
        region, rank, thrown = region[on], rank[on, -1], thrown + many
    rank, value = np.concatenate(ranks), np.concatenate(values)
    late_first = np.argsort(-rank)
    value = value[late_first]
    out = np.zeros(BANDS * ROWS, dtype="uint64")
    out[(mix(value) % np.uint64(len(out))).astype("int64")] = value
    return out


def bands_of(runs: np.ndarray) -> np.ndarray:
    """A hash for each band of the signature; bands that miss a coordinate are left out."""
    parts = signature(runs).reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype="uint64")
    for j in range(ROWS):
        key = mix(key * GOLD + parts[:, j])
    return key[(parts != 0).all(axis=1)].view("int64")


def sketch(docs: DataFrame, id: Column, text: Column) -> DataFrame:
    """Per row: ``node`` (equal for texts with the same words), band hashes, and the distinct runs."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for key, own in zip(rows["id"], rows["text"], strict=True):
                words = SPACE.sub(b" ", own.lower().encode()).strip() + b" "
                runs = runs_of(words if words != b" " else b"")
                distinct = np.unique(runs >> np.uint64(32)).astype("uint32")
                node = hashlib.blake2b(words, digest_size=16).digest()
                out.append((key, node, bands_of(runs) if len(runs) else [], distinct.tobytes()))
            yield pd.DataFrame(out, columns=["id", "node", "bands", "runs"])

    return docs.select(id.cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text")).mapInPandas(read, SKETCH)


def buckets(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For each node that shares a band with others: the nodes to compare it with ``first``, and ``then``.

    Nodes that share a band are a bucket. In one of up to ``FULL`` nodes each
    is compared with each. In a larger one each is compared with the ``HUBS``
    nodes that share bands with the most others, which is where a text that
    many copies derive from stands out; ``then`` has the next best connected,
    for nodes that match none of those. That joins most of a large group with
    few pairs; ``rest`` compares what it leaves apart. Also returns the members
    (``node``, ``band``) of the larger buckets.
    """
    members = nodes.select("node", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = save(members.join(sizes, "band"), "band-members")
    fame = shared.groupBy("node").agg(F.sum("n").alias("fame"))
    order = Window.partitionBy("band").orderBy(F.desc("fame"), "node")
    best = (
        shared.join(fame, "node").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= FULL)
        .groupBy("band").agg(F.sort_array(F.collect_list(F.struct("rank", "node"))).alias("best"))
    )
    at_first = F.when(F.col("n") <= FULL, FULL).otherwise(HUBS)
    met = shared.join(best, "band").select(
        "node", F.slice("best.node", F.lit(1), at_first).alias("first"), F.slice("best.node", at_first + 1, F.lit(FULL)).alias("then")
    )
    together = lambda c: F.array_distinct(F.flatten(F.collect_set(c))).alias(c)
    return save(met.groupBy("node").agg(together("first"), together("then")), "buckets"), shared.where(F.col("n") > FULL)


def similar(runs: DataFrame, buckets: DataFrame, others: str, least: float) -> DataFrame:
    """The pairs (``a``, ``b``) of a node and one of its ``others`` whose distinct runs overlap enough."""
    pairs = buckets.select("node", F.explode(others).alias("other")).where("node != other")
    pairs = pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    compared = pairs.join(runs.select(F.col("node").alias("a"), F.col("runs").alias("runs_a")), "a").join(
        runs.select(F.col("node").alias("b"), F.col("runs").alias("runs_b")), "b"
    )
    return save(compared.where(F.pandas_udf(_jaccard, "double")("runs_a", "runs_b") >= least).select("a", "b"), "similar")


def _jaccard(a: pd.Series, b: pd.Series) -> pd.Series:
    out = np.empty(len(a))
    for i, (x, y) in enumerate(zip(a, b, strict=True)):
        x, y = np.frombuffer(x, dtype="uint32"), np.frombuffer(y, dtype="uint32")
        both = np.concatenate([x, y])
        both.sort()
        common = int((both[1:] == both[:-1]).sum())
        out[i] = common / max(1, len(both) - common)
    return pd.Series(out)


def rest(runs: DataFrame, large: DataFrame, roots: DataFrame, least: float) -> DataFrame:
    """Links (``a``, ``b``) between members of ``large`` buckets that are alike but have different ``roots`` so far.

    Every two members are considered. A bucket is cut into blocks, and each pair
    of blocks is a group of its own, so that no task holds a whole large bucket.
    Buckets with the same members count once.
    """
    members = large.join(roots, "node", "left").select("node", "band", F.coalesce("root", "node").alias("root"))
    k1, k2 = hash_pair(F.col("node"))
    apart = members.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(k1).alias("k1"), F.bit_xor(k2).alias("k2"), F.min("root").alias("low"), F.max("root").alias("high")
    ).where("low != high").groupBy("n", "k1", "k2").agg(F.min("band").alias("band"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = members.join(apart.select("band", blocks.alias("blocks")), "band").withColumn("own", F.expr("pmod(xxhash64(node), blocks)").cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "node", "root"
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        side = rows["own"].to_numpy() if rows["i"].iloc[0] != rows["j"].iloc[0] else np.arange(len(rows))
        found = joining([np.frombuffer(r, dtype="uint32") for r in rows["runs"]], pd.factorize(rows["root"])[0], side, least)
        node = rows["node"].to_numpy()
        return pd.DataFrame([(node[a], node[b]) for a, b in found], columns=["a", "b"])

    return save(met.join(runs, "node").groupBy("band", "i", "j").applyInPandas(compare, "a binary, b binary"), "rest")


def joining(sets: list[np.ndarray], group: np.ndarray, side: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Pairs of similar ``sets`` of different ``side`` that join all groups which any such pair connects.

    With the values of all sets in one order, the rarest first, two sets of
    similarity ``least`` share one of the first values that either could do
    without, and one more. So only sets that meet there are compared, and none is missed.
    """
    size = np.array([len(s) for s in sets])
    start = np.concatenate([[0], size.cumsum()])
    own = np.repeat(np.arange(len(sets)), size)
    _, value, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    value = value[np.lexsort((value, often[value], own))]
    head = np.arange(len(value)) - start[own] <= size[own] - np.ceil(least * size[own] - 1e-9)
    head &= often[value] > 1
    by_value = np.lexsort((own[head], value[head]))
    holders = own[head][by_value]
    ends = np.searchsorted(value[head][by_value], np.arange(len(often) + 1))
    group, has, found = group.copy(), np.zeros(len(often), dtype=bool), []
    for a in range(len(sets)):
        mine = value[start[a] : start[a + 1]]
        first = mine[head[start[a] : start[a + 1]]]
        near = np.unique(np.concatenate([holders[:0], *[holders[ends[v] : ends[v + 1]] for v in first]]))
        near = near[(near > a) & (side[near] != side[a]) & (group[near] != group[a])]
        near = near[np.minimum(size[near], size[a]) >= least * np.maximum(size[near], size[a]) - 1e-9]
        has[mine] = True
        for b in near.tolist():
            if group[b] != group[a]:
                common = int(np.count_nonzero(has[value[start[b] : start[b + 1]]]))
                if common / (size[a] + size[b] - common) >= least:
                    found.append((a, b))
                    group[group == group[b]] = group[a]
        has[mine] = False
    return found


def connect(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is linked with over any number of ``links`` (``a``, ``b``).

    Every node takes the smallest root among its neighbours', then that root's
    own root, so that long chains take few rounds. Links and roots stay in
    shared files; only the number of changes comes to the driver.
    """
    both = save(links.select("a", "b").union(links.select("b", "a")), "links")
    roots = save(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("root")), "roots")
    while True:
        near = both.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        nearer = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        further = roots.select(F.col("node").alias("root"), F.col("root").alias("further"))
        after = save(nearer.join(further, "root").select("node", "old", F.least("root", "further").alias("root")), "roots")
        if after.where("old != root").isEmpty():
            return after.select("node", "root")
        roots = after.select("node", "root")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """One row for every row of ``docs``: ``id`` and ``class_id``, the smallest id among its near copies.

    Two documents are linked where the Jaccard similarity of their distinct
    runs of five words is ``least`` or more, and a class is all that links
    connect. Case and the kind of white space don't matter. Texts with the
    same words are one node, however many there are; so are all texts without
    words (null, empty). Documents of fewer than five words match as a whole.
    Rows may repeat an id; a row without one never names a class unless all
    its copies lack one too.
    """
    rows = save(sketch(docs, F.col(id), F.col(text)), "sketches")
    nodes = rows.select("node", "bands").dropDuplicates(["node"])
    met, large = buckets(nodes)
    # always by a shuffle, so that the job takes the same way at every size
    runs = save(rows.select("node", "runs").join(met.select("node").hint("merge"), "node", "left_semi").dropDuplicates(["node"]), "runs")
    links = similar(runs, met, "first", least)
    linked = links.select(F.col("a").alias("node")).union(links.select("b"))
    links = links.union(similar(runs, met.join(linked, "node", "left_anti"), "then", least))
    links = links.union(rest(runs, large, connect(links), least))
    grouped = rows.select("id", "node").join(connect(links), "node", "left").select("id", F.coalesce("root", "node").alias("root"))
    classes = grouped.groupBy("root").agg(F.min("id").alias("class_id"))
    return grouped.join(classes, "root").select(F.col("id").alias(id), "class_id")


def keep_one(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without all but one row of each class of near copies."""
    rows = save(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("id")), "documents")
    found = near_duplicates(rows.select("id", "row.text"), id="id", **options)
    return rows.join(found.where("id = class_id"), "id", "left_semi").select("row.*")
