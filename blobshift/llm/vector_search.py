"""Exact search for the vectors with the greatest inner products, by vector-approximation files.

A page of the file holds some thousand vectors with one byte per component: the
number of the cell that it lies in. A search multiplies queries with the cells'
middles, which gives every score up to a known error. Exact vectors are read in
the order of these bounds: first the k most promising ones of each query, then
only those that can still beat the kth.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blobshift.llm.frames import save

#: Cells per component; a cell's number fits in a byte.
CELLS = 256

PAGE = "v int, ids binary, low binary, width binary, cells binary"
QUERIES = "q int, ids binary, vectors binary"
BOUNDS = "query_id bigint, vec_id bigint, least double, most double"


def whole_units(embedding: Column, units: int = 64) -> Column:
    """Every component as a whole number of 1/``units``, rounded down."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * units).cast("long"))


def is_finite(embedding: Column) -> Column:
    """Whether a vector has only finite components, and at least one."""
    whole = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(embedding) > 0) & whole, F.lit(False))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def approximate(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per dimension the lowest value and the width of its ``CELLS`` cells, and the cell of every component."""
    low = data.min(axis=0)
    width = (data.max(axis=0) - low) / CELLS
    cells = (data - low) / np.where(width > 0, width, 1)
    return low, width, np.minimum(cells, CELLS - 1).astype("uint8")


def promising(queries: np.ndarray, low: np.ndarray, width: np.ndarray, cells: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Which vectors may be among the ``k`` best for which query: (query, vector, least score, greatest score).

    The greatest possible score of all others is below the least possible one of ``k`` vectors.
    """
    scores = (queries * width) @ cells.T.astype("float64") + (queries @ (low + width / 2))[:, None]
    error = np.abs(queries) @ width / 2 * (1 + 1e-9) + 1e-9 * (1 + np.abs(scores).max())
    kth = np.partition(scores, -k, axis=1)[:, -k] if k < len(cells) else np.full(len(queries), -np.inf)
    q, v = np.nonzero(scores >= (kth - 2 * error)[:, None])
    return q, v, scores[q, v] - error[q], scores[q, v] + error[q]


def search(vectors: DataFrame, is_query: Column, k: int = 20, block: int = 8192) -> DataFrame:
    """The ``k`` vectors with the greatest inner product for each query vector.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers;
    ``is_query`` picks the rows to search for. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``, ties ranked by the smaller ``vec_id``;
    a query never finds its own id. Rows whose id or vector is null take no
    part, and rows that repeat count once. Missing components of shorter vectors count as 0. Scores are exact
    below 2^53.

    Queries and approximations are cut into pages of about ``block`` rows, and every
    pair of pages is one unit of work. Which page a vector is in doesn't depend on its content. Of vectors
    that are all alike only the ``k`` + 1 smallest ids can be found, so only these are searched.
    """
    kept = save(
        vectors.where("vec_id is not null and vector is not null")
        .select(F.col("vec_id").cast("long").alias("vec_id"), "vector", F.coalesce(is_query, F.lit(False)).alias("asks"))
        .distinct(),
        "vectors",
    )
    size = kept.agg(
        F.count(F.lit(1)).alias("all"), F.count(F.when(F.col("asks"), 1)).alias("asked"), F.max(F.size("vector")).alias("width")
    ).first()
    width, vector_pages, query_pages = size["width"] or 1, -(-size["all"] // block) or 1, -(-size["asked"] // block) or 1
    dealt = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(n)).cast("int")
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    alike = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    found = save(kept.withColumn("alike", alike).where(F.col("alike") <= k + 1).select("vec_id", "vector"), "searched")

    def to_page(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        parts = approximate(_matrix(rows["vector"], width))
        return pd.DataFrame([(key[0], rows["vec_id"].to_numpy("int64").tobytes(), *[p.tobytes() for p in parts])], columns=["v", "ids", "low", "width", "cells"])

    def to_queries(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        exact = _matrix(rows["vector"], width)
        return pd.DataFrame([(key[0], rows["vec_id"].to_numpy("int64").tobytes(), exact.tobytes())], columns=["q", "ids", "vectors"])

    def compare(asking: pd.DataFrame, pages: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "least": [], "most": []})]
        for page in pages.itertuples():
            ids, cells = np.frombuffer(page.ids, "int64"), np.frombuffer(page.cells, "uint8").reshape(-1, width)
            for few in asking.itertuples():
                own, exact = np.frombuffer(few.ids, "int64"), np.frombuffer(few.vectors).reshape(-1, width)
                for start in range(0, len(own), 256):
                    # one more than k, as a query may find itself
                    q, v, least, most = promising(exact[start : start + 256], np.frombuffer(page.low), np.frombuffer(page.width), cells, k + 1)
                    out.append(pd.DataFrame({"query_id": own[q + start], "vec_id": ids[v], "least": least, "most": most}))
        return pd.concat(out)

    pages = found.groupBy(dealt(vector_pages, 2).alias("v")).applyInPandas(to_page, PAGE).select("*", every(query_pages, "q"))
    asking = kept.where("asks").groupBy(dealt(query_pages, 1).alias("q")).applyInPandas(to_queries, QUERIES).select("*", every(vector_pages, "v"))
    bounds = asking.groupBy("q", "v").cogroup(pages.groupBy("q", "v")).applyInPandas(compare, BOUNDS).where("query_id != vec_id")
    by_bound = Window.partitionBy("query_id").orderBy(F.desc("most"), "vec_id")
    bounds = save(bounds.withColumn("place", F.row_number().over(by_bound)), "bounds")

    queries = kept.where("asks").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("asked"))
    product = F.aggregate(
        F.zip_with("asked", "vector", lambda a, b: F.coalesce(a * b, F.lit(0)).cast("long")), F.lit(0).cast("long"), lambda total, x: total + x
    )
    read = lambda chosen: chosen.join(found, "vec_id").join(queries, "query_id").select("query_id", "vec_id", product.alias("score"))
    first = save(read(bounds.where(F.col("place") <= k)), "first-read")
    certain = first.groupBy("query_id").agg(F.min("score").alias("kth"))
    more = read(bounds.where(F.col("place") > k).join(certain, "query_id").where("most >= kth"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = first.unionByName(more).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
