"""Exact top-k search by inner product, on an impact-ordered index.

Vectors are integers. The index of a block of vectors keeps, for each dimension,
its vectors sorted by their component and cut into segments of nearly equal
components. For a query, a segment's impact is the largest amount that it can
add to a score (or the least that it takes away). Segments are processed by
falling impact, each adding its bound to the scores of its vectors. The sum of
what the remaining segments could still add limits every score from above; once
few enough vectors can still reach the k-th best exact score known so far, the
search is proven complete, and exactly those vectors are scored exactly.

Queries and vectors meet block by block, so no task holds more than one block
of each, and the k best of every block are merged at the end.

Defined results: vectors that are null or hold a null, infinite or undefined
component take no part, neither as queries nor as answers; missing components
of shorter vectors count as 0; ties go to the smaller id; a query is no answer
to itself; with fewer than k other vectors, all are returned. Repeated rows count
once. If an id has several vectors, it is one query and one answer, with the best
score that any of them reaches. Scores must fit 64-bit integers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from roofatlas.llm import tables

K = 5
SCALE = 256
QUERY_EVERY = 50
#: Vectors and queries in a block.
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 1024
#: Segments in each dimension of a block.
LEVELS = 12


class ImpactIndex:
    """Segments of a block of integer vectors, by dimension and level of the component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.members, dims, low, high = [], [], [], []
        cuts = np.linspace(0, len(ids), LEVELS + 1).astype(int)
        for d in range(vectors.shape[1]):
            column = self.vectors[:, d]
            by = np.argsort(column, kind="stable")
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    self.members.append(by[a:b])
                    dims.append(d)
                    low.append(column[by[a]])
                    high.append(column[by[b - 1]])
        self.dims, self.low, self.high = np.array(dims, int), np.array(low), np.array(high)

    def search(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors, without the vector ``own``."""
        weight = query[self.dims]
        most = np.maximum(weight * self.low, weight * self.high)  # no member adds more than this
        order = np.argsort(-np.abs(most), kind="stable")
        # what the segments left could add at most to any one vector: the best of each dimension
        steps = np.linspace(0, len(order), 9).astype(int)[1:]
        bound = np.zeros(len(self.ids), "int64")
        known = np.full(0, np.iinfo("int64").min)
        tried = np.empty(0, "int64")
        at = 0
        for end in steps:
            for s in order[at:end]:
                bound[self.members[s]] += most[s]
            at = end
            left = np.zeros(len(query), "int64")
            np.maximum.at(left, self.dims[order[at:]], most[order[at:]])
            rest = left.sum()
            if at * 2 < len(order):
                continue
            if not len(tried):  # exact scores of the most promising vectors set the mark to reach
                top = min(len(bound), 4 * k + 1)
                tried = np.argpartition(-bound, top - 1)[:top]
                tried = tried[self.ids[tried] != own]
                known = np.sort(self.vectors[tried] @ query)[::-1]
            mark = known[k - 1] if len(known) >= k else np.iinfo("int64").min
            possible = np.flatnonzero(bound + rest >= mark)
            if len(possible) <= len(bound) // 16 or at == len(order):
                break
        possible = possible[self.ids[possible] != own]
        scores = self.vectors[possible] @ query
        best = np.lexsort((self.ids[possible], -scores))[:k]
        return self.ids[possible][best], scores[best]


def padded(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), "int64")
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def top_k(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score`` of each query's k best vectors.

    Both tables have a ``vec_id`` and an ``array<bigint>`` column ``vector``.
    """
    blocks = lambda table, size: 1 + table.count() // size
    n, m = blocks(vectors, BLOCK_VECTORS), blocks(queries, BLOCK_QUERIES)
    part = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    all_of = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    queries, vectors = (t.select("vec_id", "vector").distinct() for t in (queries, vectors))
    left = queries.select(part(m).alias("q"), all_of(n).alias("v"), "vec_id", "vector")
    right = vectors.select(all_of(m).alias("q"), part(n).alias("v"), "vec_id", "vector")

    def search(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if len(asked) and len(there):
            found = []
            width = max(asked["vector"].map(len).max(), there["vector"].map(len).max())
            index = ImpactIndex(there["vec_id"].to_numpy(), padded(there["vector"], width))
            most = k * max([1, *there["vec_id"].value_counts()[:1]])  # holds k different ids
            for own, query in zip(asked["vec_id"], padded(asked["vector"], width)):
                ids, scores = index.search(query, own, most)
                found.append(pd.DataFrame({"query_id": own, "vec_id": ids, "score": scores}))
            best = pd.concat(found).sort_values("score", ascending=False, kind="stable")
            return best[~best.duplicated(["query_id", "vec_id"]) | best["vec_id"].isna()]
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    pairs = left.groupBy("q", "v").cogroup(right.groupBy("q", "v"))
    best = pairs.applyInPandas(search, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def integer_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Finite vectors with every component x as floor(scale * x)."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = embeddings.where(F.col("embedding").isNotNull() & ~F.exists("embedding", odd))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return usable.select("vec_id", whole.alias("vector"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The best matches of every fiftieth vector among all others."""
    vectors = integer_vectors(tables.read(spark, base, "embeddings"))
    return top_k(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
