"""Toxicity scores from the most similar labelled examples.

A document is compared with labelled ones by the cosine of their TF-IDF
vectors. The nearest vote on it, each with the weight of its similarity, and
are returned as evidence.

The examples are held in an inverted index. The lists of rare terms are short and
are read first. Those of common terms are cut into blocks: the largest weight
that each has in a block bounds what it can add to an example there. Blocks that
can't hold one of the nearest are left out, and the nearest are still exact.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blobshift.llm.near_duplicates import GOLD

WORD = re.compile(r"\w+")

#: Labelled documents to learn from, telling terms among their words, and neighbours that vote.
EXAMPLES, TELLING, NEIGHBOURS = 5_000, 500, 25
#: Telling terms are beginnings of words, so that endings and compounds count as one: the first 3 to 6 letters.
STEMS = (3, 4, 5, 6)
#: A term is telling if its link with the label is beyond chance (chi-squared of 25: one in a million)
#: and toxic examples are this many times as common where it occurs.
LEAST_CHI2, LEAST_LIFT = 25, 3
#: How much more a telling term weighs than another as rare.
EMPHASIS = 30
#: Votes that the overall share of toxic examples has beside the neighbours'.
PRIOR_WEIGHT = 0.2

#: Entries in a block, blocks that are read before the others' bounds are checked, and how many terms count as common.
BLOCK, FIRST, COMMON = 64, 4, 512
#: Documents that are compared at once.
TOGETHER = 64
COUNTS = np.dtype([("term", "<i4"), ("n", "<i4")])
SCORE = "score double, evidence array<struct<example: bigint, toxic: double, similarity: double>>"


def word_letters() -> np.ndarray:
    """For every code point, whether it belongs to words."""
    letters = np.zeros(sys.maxunicode + 1, dtype=bool)
    for run in WORD.finditer("".join(map(chr, range(len(letters))))):
        letters[run.start() : run.end()] = True
    return letters


def hashed_words(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word of ``text`` starts and stops, and a hash of it."""
    code = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    inside = letters[code]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    start, stop = edges[::2], edges[1::2]
    if not len(start):
        return start, stop, np.zeros(0, dtype="uint64")
    size = stop - start
    first = size.cumsum() - size
    power = np.multiply.accumulate(np.full(int(size.max()), GOLD))
    place = np.arange(size.sum()) - np.repeat(first, size)
    return start, stop, np.add.reduceat((code[inside] + np.uint64(1)) * power[place], first)


@dataclass
class Lexicon:
    """The terms of texts: first the telling beginnings of words, then the examples' other words, the commonest first."""

    stems: dict[str, int]  # the telling beginnings, the most telling first
    openings: set[str]  # their first letters, so that few words need to be looked up in ``stems``
    keys: np.ndarray  # sorted hashes of the examples' words, and the largest number there is
    numbers: np.ndarray  # the terms of these words
    letters: np.ndarray

    def telling(self, word: str) -> int:
        """The most telling of a word's beginnings, or -1."""
        if word[: STEMS[0]] not in self.openings:
            return -1
        return min((self.stems[s] for k in STEMS if (s := word[:k]) in self.stems), default=-1)

    def counts_of(self, text: str | None) -> np.ndarray:
        """How often each term occurs, as an array of ``COUNTS`` in the order of terms.

        Words that no example has count if they begin in a telling way.
        """
        text = (text or "").lower()
        start, stop, key = hashed_words(text, self.letters)
        key, at, often = np.unique(key, return_index=True, return_counts=True)
        known = np.searchsorted(self.keys, key)
        term = np.where(self.keys[known] == key, self.numbers[known], -1)
        for i in np.flatnonzero(term < 0).tolist():
            term[i] = self.telling(text[start[at[i]] : stop[at[i]]])
        term, place = np.unique(term, return_inverse=True)
        out = np.empty(len(term), dtype=COUNTS)
        out["term"], out["n"] = term, np.bincount(place, often, minlength=len(term))
        return out[term >= 0]


def lexicon(stems: list[str], words: list[str]) -> Lexicon:
    """``stems`` start with the most telling, ``words`` with the commonest."""
    found = Lexicon({s: i for i, s in enumerate(stems)}, {s[: STEMS[0]] for s in stems}, *[np.zeros(0)] * 2, word_letters())
    term = np.array([found.telling(w) for w in words], dtype="int64")
    term[term < 0] = len(stems) + np.arange((term < 0).sum())
    key = np.concatenate([np.zeros(0, dtype="uint64"), *[hashed_words(" ".join(w), found.letters)[2] for w in batched(words, 10_000)]])
    order = np.argsort(key)
    found.keys = np.append(key[order], np.uint64(2**64 - 1))
    found.numbers = np.append(term[order], -1)
    return found


def _ranges(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """All numbers from each ``start`` up to its ``stop``, one range after the other."""
    sizes = stop - start
    return np.repeat(stop - sizes.cumsum(), sizes) + np.arange(sizes.sum())


@dataclass
class Index(Lexicon):
    """Examples by term. Examples with equal counts of all terms are one entry, with their mean label and number."""

    idf: np.ndarray
    ids: np.ndarray  # an entry's smallest doc_id
    toxic: np.ndarray
    copies: np.ndarray
    first: np.ndarray  # by term: where its list starts; those of common terms are empty here
    entry: np.ndarray
    weight: np.ndarray
    common: np.ndarray  # by term: its column in the next two, or -1
    lists: np.ndarray  # by block, entry in it and column: the weight
    most: np.ndarray  # by column and block: the largest weight
    prior: float
    without_terms: float

    def vector(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        terms = counts["term"].astype("int64")
        weights = (1 + np.log(counts["n"])) * self.idf[terms]
        return terms, weights / np.sqrt(weights @ weights)

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each vector the ``k`` most similar entries and their cosines.

        The most promising blocks are read first; of the others, only those whose bound reaches a kth cosine by then.
        """
        cosines = np.zeros((len(vectors), self.lists.shape[0] * BLOCK), dtype="float32")
        common = np.zeros((len(vectors), len(self.most)), dtype="float32")
        for i, (terms, weights) in enumerate(vectors):
            column = self.common[terms]
            common[i, column[column >= 0]] = weights[column >= 0]
            start, stop = self.first[terms[column < 0]], self.first[terms[column < 0] + 1]
            at = _ranges(start, stop)
            cosines[i] = np.bincount(self.entry[at], np.repeat(weights[column < 0], stop - start) * self.weight[at], minlength=cosines.shape[1])
        by_block = cosines.reshape(len(vectors), -1, BLOCK)
        bounds = (by_block.max(axis=2) + common @ self.most) * (1 + 1e-5)
        done = np.zeros(bounds.shape[1], dtype=bool)

        def read(blocks: np.ndarray) -> None:
            lists = self.lists[blocks]
            by_block[:, blocks] += (common @ lists.reshape(-1, common.shape[1]).T).reshape(len(vectors), -1, BLOCK)
            done[blocks] = True

        read(np.unique(np.argsort(-bounds, axis=1, kind="stable")[:, :FIRST]))
        if not done.all():
            seen = by_block[:, done].reshape(len(vectors), -1)
            kth = np.partition(seen, -k, axis=1)[:, -k] if seen.shape[1] >= k else np.zeros(len(vectors))
            read(np.flatnonzero((bounds >= kth[:, None]).any(axis=0) & ~done))
            by_block[:, ~done] = 0
        out = []
        for row in cosines:
            least = np.partition(row, -k)[-k] if len(row) > k else 0
            found = np.flatnonzero((row >= least) & (row > 0))
            found = found[np.lexsort((found, -row[found]))[:k]]
            out.append((found, row[found].astype(float)))
        return out

    def score(self, counts: list[np.ndarray]) -> list[tuple[float, list[dict]]]:
        """The score of each document and its evidence."""
        known = [i for i, c in enumerate(counts) if len(c)]
        out: list[tuple[float, list[dict]]] = [(self.without_terms, [])] * len(counts)
        for some in batched(known, TOGETHER):
            for i, (entries, cosines) in zip(some, self.nearest([self.vector(counts[i]) for i in some], NEIGHBOURS), strict=True):
                votes = cosines**2 * np.minimum(self.copies[entries], NEIGHBOURS)
                score = (votes @ self.toxic[entries] + PRIOR_WEIGHT * self.prior) / (votes.sum() + PRIOR_WEIGHT)
                out[i] = float(score), [
                    {"example": int(self.ids[e]), "toxic": float(self.toxic[e]), "similarity": float(c)}
                    for e, c in zip(entries[:3], cosines[:3], strict=True)
                ]
        return out


def _build(examples: pd.DataFrame, terms: Lexicon, idf: np.ndarray) -> Index:
    """``examples`` has doc_id, toxic and counts, arrays of ``COUNTS`` in the order of terms or their bytes."""
    groups: dict[bytes, list] = {}
    for doc_id, toxic, counts in examples.itertuples(index=False):
        groups.setdefault(bytes(counts), []).append((doc_id, toxic))
    prior = float(examples["toxic"].mean()) if len(examples) else 0.0
    plain = [toxic for _, toxic in groups.pop(b"", [])]
    index = Index(*vars(terms).values(), idf, *[np.zeros(0)] * 9, prior=prior, without_terms=(sum(plain) + prior) / (len(plain) + 1))

    def place(group: tuple[bytes, list]) -> tuple[int, bytes, int]:
        terms, weights = index.vector(np.frombuffer(group[0], COUNTS))
        return terms[np.argmax(weights)], terms.astype("int32").tobytes(), group[1][0][0]

    entries = sorted(groups.items(), key=place)  # alike ones share a block
    index.ids = np.array([min(i for i, _ in found) for _, found in entries], dtype="int64")
    index.toxic = np.array([np.mean([t for _, t in found]) for _, found in entries])
    index.copies = np.array([len(found) for _, found in entries], dtype="int64")
    lengths = np.array([len(key) // COUNTS.itemsize for key, _ in entries], dtype="int64")
    entry = np.repeat(np.arange(len(entries), dtype="int32"), lengths)
    term, weight = np.empty(len(entry), dtype="int32"), np.empty(len(entry), dtype="float32")
    for (key, _), stop, length in zip(entries, lengths.cumsum(), lengths, strict=True):
        term[stop - length : stop], weight[stop - length : stop] = index.vector(np.frombuffer(key, COUNTS))
    size = np.bincount(term, minlength=len(idf))
    often = np.argsort(-size, kind="stable")[:COMMON]
    index.common = np.full(len(idf), -1)
    index.common[often] = np.arange(len(often))
    blocks = -(-len(entries) // BLOCK)
    long = index.common[term] >= 0
    lists = np.zeros((blocks * BLOCK, len(often)), dtype="float32")
    lists[entry[long], index.common[term[long]]] = weight[long]
    index.lists = lists.reshape(blocks, BLOCK, len(often))
    index.most = index.lists.max(axis=1).T
    term, entry, weight = term[~long], entry[~long], weight[~long]
    order = np.lexsort((entry, term))
    index.entry, index.weight = entry[order], weight[order]
    index.first = np.searchsorted(term[order], np.arange(len(idf) + 1))
    return index


def learn(docs: DataFrame, labels: DataFrame) -> Index:
    """An index of labelled examples to score any text with.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``toxic`` (0 or 1) and holds only what may be learnt from. At most
    ``EXAMPLES`` labelled documents are used, picked by a hash of their id.
    All their words are terms. Up to ``TELLING`` beginnings of words that point
    to toxic examples weigh more. In how many documents a term occurs is
    counted over all of ``docs``.

    Null labels are left out; of repeated ones the largest counts. Without
    labels every text scores 0.
    """
    spark = docs.sparkSession
    chosen = (
        labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES)
    )
    # EXAMPLES bounds what is broadcast, and no text moves to find them
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).repartition(F.col("doc_id")).persist()

    @F.pandas_udf("array<string>")
    def words_of(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(set(WORD.findall((t or "").lower()))) for t in texts])

    words = known.select("toxic", words_of("text").alias("words")).persist()
    stems = F.array_distinct(F.flatten(F.transform("words", lambda w: F.array(*[F.left(w, F.lit(k)) for k in STEMS]))))
    by_stem = words.select("toxic", F.explode(stems).alias("stem")).groupBy("stem").agg(
        F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("bad")
    )
    total = known.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("toxic"), F.lit(0.0)).alias("bad")).first()
    n, bad, size, all_bad = F.col("n"), F.col("bad"), F.lit(float(total["n"])), F.lit(total["bad"])
    apart = size * F.pow(bad * size - n * all_bad, 2) / (n * (size - n) * all_bad * (size - all_bad))
    telling = (
        by_stem.where((n < size) & (all_bad < size) & (bad * size >= LEAST_LIFT * n * all_bad) & (bad > 0)).withColumn("chi2", apart)
        .where(F.col("chi2") >= LEAST_CHI2).orderBy(F.desc("chi2"), "stem").limit(TELLING)
    )
    by_word = words.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).toArrow()
    by_word = by_word.sort_by([("n", "descending"), ("word", "ascending")])
    terms = lexicon([r["stem"] for r in telling.select("stem").collect()], by_word["word"].to_pylist())
    beginnings = len(terms.stems)
    size_of = max(beginnings, int(terms.numbers.max()) + 1)
    shared = spark.sparkContext.broadcast(vars(terms))  # plain values, as workers may have no copy of this package to unpickle others with

    def count_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        having, own = np.zeros(size_of, dtype="int64"), Lexicon(**shared.value)
        for rows in batches:
            for text in rows["text"]:
                having[own.counts_of(text)["term"]] += 1
        there = np.flatnonzero(having)
        yield pd.DataFrame({"term": there, "n": having[there]})

    @F.pandas_udf("binary")
    def counted(texts: pd.Series) -> pd.Series:
        own = Lexicon(**shared.value)
        return pd.Series([own.counts_of(t).tobytes() for t in texts], dtype=object)

    in_docs = docs.select("text").mapInPandas(count_documents, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    having = np.zeros(size_of)
    having[in_docs["term"].to_numpy()] = in_docs["n"].to_numpy()
    idf = np.log((1 + docs.count()) / (1 + having)) + 1
    idf[:beginnings] *= EMPHASIS
    examples = known.select("doc_id", "toxic", counted("text").alias("counts")).orderBy("doc_id").toPandas()
    words.unpersist()
    known.unpersist()
    return _build(examples, terms, idf)


def toxicity(index: Index, docs: DataFrame) -> Column:
    """A column for ``docs``: the ``score`` from 0 to 1 of ``text``, and as ``evidence`` the nearest examples."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(index))

    @F.pandas_udf(SCORE)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index = Index(**shared.value)
        for texts in batches:
            yield pd.DataFrame(index.score([index.counts_of(t) for t in texts]), columns=["score", "evidence"])

    return score("text")
