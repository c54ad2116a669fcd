"""Packing token sequences into as few training sequences of fixed length as possible.

Documents are cut into pieces no longer than a sequence. How pieces share
sequences depends on their lengths alone, so the whole plan is made from the
histogram of lengths, which has at most as many entries as a sequence has
tokens, whatever the size of the corpus. The plan solves the configuration
linear program (how often to use each way of filling a sequence) by
multiplicative weights: lengths that lag behind get dearer, and a knapsack
dynamic program finds the fillings worth most at the current prices.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blobshift.llm.frames import save
from blobshift.operators.ranges import number_within

#: How a byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

PIECE = "piece int, start bigint, length bigint, ids_crc32 bigint"

#: Pieces of up to a capacity's ``SAND``-th part first fill the gaps that longer ones leave.
SAND = 2

#: A task sends on what it has cut once it holds this many tokens.
SENT_TOKENS = 500_000

#: Rounds of pricing, and how strongly a length that lags behind gets dearer.
ROUNDS, RATE = 60, 0.2


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


_encoders: dict[str, object] = {}


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2, keep_ids: bool = False) -> DataFrame:
    """The tokens of every document and ``end_id``, in pieces of at most ``capacity``.

    ``docs`` has ``doc_id`` and ``text`` (null: empty). Only longer documents
    are cut, so that all pieces but the first are full. Returns ``doc_id`` and
    the columns of ``PIECE``: ``start`` counts the document's tokens before the
    piece, ``ids_crc32`` is taken over its ids as little-endian 32-bit numbers.
    ``keep_ids`` adds them as ``ids``. ``vocabulary`` is a ``.tiktoken`` file,
    read on the driver; the text ``<|endoftext|>`` is the id after the last rank.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    name = os.path.basename(vocabulary)

    def encoder():
        if name not in _encoders:
            import tiktoken

            _encoders[name] = tiktoken.Encoding(
                name, pat_str=SPLIT, mergeable_ranks=ranks.value, special_tokens={END_OF_TEXT: len(ranks.value)}
            )
        return _encoders[name]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, rows, tokens, waiting = encoder().encode_to_numpy, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(encode(text.as_py() or "", allowed_special="all"), end_id).astype("<u4")
                stops = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece, stop in enumerate(stops):
                    start = max(0, stop - capacity) if piece else 0
                    own = ids[start:stop]
                    rows.append((doc_id.as_py(), piece, start, len(own), zlib.crc32(own.tobytes())))
                    waiting += len(own)
                    if keep_ids:
                        tokens.append(own.copy())
                    if waiting >= SENT_TOKENS:
                        yield _piece_batch(rows, tokens if keep_ids else None)
                        rows, tokens, waiting = [], [], 0
        yield _piece_batch(rows, tokens if keep_ids else None)

    kept = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return kept.mapInArrow(cut, f"doc_id bigint, {PIECE}" + ", ids array<int>" * keep_ids)


def _piece_batch(rows: list[tuple], tokens: list[np.ndarray] | None) -> pa.RecordBatch:
    """Pieces as one batch; ``tokens`` become slices of one flat array."""
    types = {"doc_id": "int64", "piece": "int32", "start": "int64", "length": "int64", "ids_crc32": "int64"}
    columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types.values())]
    if tokens is None:
        return pa.record_batch(columns, names=list(types))
    offsets = np.cumsum([0, *map(len, tokens)], dtype="int32")
    flat = np.concatenate(tokens).view("int32") if tokens else np.empty(0, "int32")
    return pa.record_batch([*columns, pa.ListArray.from_arrays(offsets, flat)], names=[*types, "ids"])


def knapsack(price: np.ndarray, room: int) -> np.ndarray:
    """For every room from 0 to ``room``, the length to put in first for the greatest total price.

    Lengths without a price are not used; -1 marks room that is best left empty.
    """
    lengths = np.flatnonzero(price[: room + 1] > 0)
    worth, first = np.zeros(room + 1), np.full(room + 1, -1)
    for r in range(1, room + 1):
        worth[r] = worth[r - 1]
        fits = lengths[: np.searchsorted(lengths, r, side="right")]
        if len(fits):
            total = worth[r - fits] + price[fits]
            best = int(total.argmax())
            if total[best] > worth[r]:
                worth[r], first[r] = total[best], fits[best]
    return first


def fill(length: int, first: np.ndarray, left: np.ndarray, capacity: int) -> Counter:
    """One sequence that holds ``length`` and the best of what is ``left``."""
    filling, room = Counter([length]), capacity - length
    while room > 0:
        n = int(first[room])
        if n > 0 and left[n] <= filling[n]:
            n = next((int(m) for m in np.flatnonzero(left[1 : room + 1])[::-1] + 1 if left[m] > filling[m]), 0)
            if not n:
                break
        if n > 0:
            filling[n] += 1
            room -= n
        else:
            room -= 1
    return filling


def learn_prices(counts: np.ndarray, capacity: int) -> np.ndarray:
    """What room in a sequence is worth to each length: the dual of the configuration program.

    Every round owes each length the same share of its pieces and pays it in
    the fillings that are worth most, so that lengths which fill gaps well are
    used ahead of their share. Their prices fall; those of the others rise.
    A token is worth slightly more in a long piece than in a short one, which
    keeps short pieces for gaps that nothing else fits.
    """
    lengths = np.flatnonzero(counts)
    size = np.arange(capacity + 1)
    plain = size * (1 + 20 * size / capacity**2)
    weight, owed, endless = np.ones(capacity + 1), np.zeros(capacity + 1), np.where(counts > 0, np.inf, 0)
    for _ in range(ROUNDS):
        share = counts / ROUNDS
        owed += share
        first = knapsack(np.where(counts > 0, plain * weight, 0), capacity)
        for n in lengths[::-1]:
            if owed[n] > 0:
                filling = fill(int(n), first, endless, capacity)
                times = owed[n] / filling[int(n)]
                for m, k in filling.items():
                    owed[m] -= k * times
        weight[lengths] *= np.exp(RATE * np.clip(owed[lengths] / share[lengths], -1, 1))
        weight /= weight[lengths].max()
    return plain * weight


def plan_fillings(counts: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Ways to fill a sequence and how often to use each, so that every piece has one place.

    ``counts[n]`` is the number of pieces of length n, from 1 to ``capacity``.
    A filling is a mapping from length to how many pieces of it share a
    sequence. From the longest length down, the filling worth most at the
    learnt prices is used as often as whole pieces last. Pieces longer than
    half a sequence go first, as no two of them share one; shorter ones fill
    their gaps by best fit, and the others get fillings of their own.
    """
    left = counts.astype("int64")
    if not left.any():
        return []
    price = learn_prices(left, capacity)
    sand, small = left.copy(), capacity // SAND
    sand[small + 1 :] = 0
    fillings = _longest_first(left - sand, price, capacity)
    fillings = _best_fit(fillings, sand, capacity)
    fillings += _longest_first(sand, price, capacity)
    used = Counter()
    for filling, times in fillings:
        used[tuple(sorted(filling.items(), reverse=True))] += times
    return [(dict(f), n) for f, n in used.items()]


def _longest_first(left: np.ndarray, price: np.ndarray, capacity: int) -> list[tuple[Counter, int]]:
    out = []
    for n in range(capacity, 0, -1):
        while left[n] > 0:
            first = knapsack(np.where(left > 0, price, 0), capacity - n)
            filling = fill(n, first, left, capacity)
            times = int(min(left[m] // k for m, k in filling.items()))
            out.append((filling, times))
            for m, k in filling.items():
                left[m] -= k * times
    return out


def _best_fit(fillings: list[tuple[Counter, int]], sand: np.ndarray, capacity: int) -> list[tuple[Counter, int]]:
    """Put pieces of ``sand`` where they leave the least room; what fits nowhere stays in ``sand``."""
    by_room: dict[int, list[tuple[Counter, int]]] = {r: [] for r in range(capacity + 1)}
    for filling, times in fillings:
        by_room[capacity - sum(m * k for m, k in filling.items())].append((filling, times))
    for n in np.flatnonzero(sand)[::-1].tolist():
        for room in range(n, capacity + 1):
            while sand[n] and by_room[room]:
                filling, times = by_room[room].pop()
                now = min(times, int(sand[n]))
                if now < times:
                    by_room[room].append((filling, times - now))
                by_room[room - n].append((filling + Counter([n]), now))
                sand[n] -= now
    return [x for group in by_room.values() for x in group]


def places(fillings: list[tuple[dict[int, int], int]]) -> pd.DataFrame:
    """Where the pieces of each length go: the ``ordinal`` from which a filling's sequences take them.

    From there on, each sequence from ``sequence`` takes ``each`` pieces, the first at ``offset``.
    """
    rows, taken, sequence = [], Counter(), 0
    for filling, times in fillings:
        offset = 0
        for n, each in filling.items():
            rows.append((n, taken[n], sequence, each, offset))
            taken[n] += each * times
            offset += n * each
        sequence += times
    return pd.DataFrame(rows, columns=["length", "ordinal", "sequence", "each", "offset"]).sort_values(["length", "ordinal"])


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every row of ``pieces`` its ``sequence_id`` and ``offset`` in it.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``).
    No sequence holds more than ``capacity`` tokens, and its pieces follow each
    other from offset 0 without a gap. Rows that repeat are packed one by one.
    Other columns stay as they are; they are joined back once at the end.

    The driver sees the number of pieces of each length. The plan it sends
    back has a few rows for each length, however many pieces there are.
    """
    pieces = save(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    keys = pieces.select("row", "doc_id", "piece", "length")
    counts = np.zeros(capacity + 1, dtype="int64")
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    where = pieces.sparkSession.sparkContext.broadcast(places(plan_fillings(counts, capacity)))
    numbered = number_within(keys, ["length"], ["doc_id", "piece", "row"]).select("row", "length", "ordinal")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        plan = where.value
        shift = 1 << 48  # orders by length, then ordinal
        starts = plan["length"].to_numpy() * shift + plan["ordinal"].to_numpy()
        for rows in batches:
            own = plan.iloc[np.searchsorted(starts, rows["length"] * shift + rows["ordinal"], side="right") - 1]
            nth = rows["ordinal"].to_numpy() - own["ordinal"].to_numpy()
            each = own["each"].to_numpy()
            yield rows[["row"]].assign(
                sequence_id=own["sequence"].to_numpy() + nth // each,
                offset=own["offset"].to_numpy() + nth % each * rows["length"].to_numpy(),
            )

    placed = numbered.mapInPandas(place, "row bigint, sequence_id bigint, offset bigint")
    return pieces.join(placed, "row").drop("row")
