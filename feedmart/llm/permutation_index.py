"""Approximate nearest neighbours by permutations of pivots.

Every vector is represented by the order in which it sees a fixed set of pivot vectors, nearest first:
vectors close to each other see them in a similar order.  The index posts each vector in the inverted
files of its nearest pivots.  A search reads the files of the query's nearest pivots, ranks what it
finds there by footrule distance (the sum of differences between pivot ranks), and reranks the best
by their true inner product.  Equal vectors are indexed as one, so that many copies of a vector
neither crowd out others nor are lost themselves; pivots are drawn from distinct vectors.

The index is dealt over blocks of vectors, each with inverted files of its own, and the queries,
also in blocks, visit every block; the best finds of all blocks are then merged.

Vectors that are NULL, zero, of another length than most vectors, or hold NULL or non-finite components take no part.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 128
POSTED = 16  # nearest pivots in whose files a vector is posted, and which a query reads
RERANKED_SHARE, LEAST_RERANKED = 0.1, 400
BLOCK_VECTORS, BLOCK_QUERIES = 8_192, 1_024


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is whole, finite and not zero, as arrays of doubles."""
    values = F.col("vector").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.select("id", values.alias("vector")).where("id is not null").where(finite & F.exists(values, lambda x: x != 0))


def _ranks(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Rank of every pivot in each vector's order, 0 for the nearest."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
    ranks = np.empty(order.shape, np.int16)
    np.put_along_axis(ranks, order, np.arange(order.shape[1], dtype=np.int16)[None], axis=1)
    return ranks


class PermutationIndex:
    """Inverted files of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray):
        vectors = np.ascontiguousarray(vectors + 0.0)  # -0.0 equals 0.0
        rows = vectors.view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel()
        _, first, number, self.copies = np.unique(rows, return_index=True, return_inverse=True, return_counts=True)
        self.ids = ids[np.lexsort((ids, number))]  # those of one vector stand together
        self.starts = np.cumsum(self.copies) - self.copies
        self.vectors, self.pivots = vectors[first], pivots
        self.ranks = _ranks(self.vectors, pivots)
        self.files = [np.flatnonzero(column < POSTED) for column in self.ranks.T]

    def search(self, query_id: int, query: np.ndarray, ranks: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``count`` nearest vectors found, other than the query's own."""
        posted = np.zeros(len(self.vectors), bool)
        for pivot in np.flatnonzero(ranks < POSTED):
            posted[self.files[pivot]] = True
        if self.copies[posted].sum() <= count:
            posted[:] = True  # too few to choose from
        found = np.flatnonzero(posted)
        reranked = max(LEAST_RERANKED, count + 1, round(RERANKED_SHARE * len(self.ids)))
        if len(found) > reranked:
            footrule = np.abs(self.ranks[found] - ranks).sum(axis=1, dtype=np.int32)
            found = found[np.argsort(footrule, kind="stable")[:reranked]]
        products = np.einsum("ij,j->i", self.vectors[found], query)

        # The vectors that can hold a place, each with its smallest ids; one more than asked for, as the query's own may be there.
        order = np.argsort(-products, kind="stable")
        last = np.searchsorted(np.cumsum(self.copies[found[order]]), count + 1)
        near = products >= products[order[min(last, len(order) - 1)]]
        found, products = found[near], products[near]
        held = np.minimum(self.copies[found], count + 1)
        ids = np.concatenate([self.ids[start : start + n] for start, n in zip(self.starts[found], held, strict=True)])
        products = np.repeat(products, held)
        best = np.lexsort((ids, -products))
        best = best[ids[best] != query_id][:count]
        return ids[best], products[best]


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` nearest vectors found for each query, by largest inner product.

    Both tables have columns ``id`` and ``vector``.  Returns ``query_id``, ``rank`` from 1, ``id`` and
    ``score``; equal scores are ranked by id.  A vector with the query's own id is no candidate.
    Vectors of another length than the commonest one have no inner product with it and take no part.
    """
    vectors, queries = _usable(vectors), _usable(queries)
    lengths = vectors.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = lengths["width"] if lengths else 0
    vectors, queries = vectors.where(F.size("vector") == width), queries.where(F.size("vector") == width)
    digest = F.xxhash64("vector")
    digests = [row[0] for row in vectors.select(digest.alias("digest")).distinct().orderBy("digest").limit(PIVOTS).collect()]
    drawn = vectors.where(digest.isin(digests)).select("vector").distinct().orderBy(digest).collect()
    if not drawn:
        return queries.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), "id", F.lit(0.0).alias("score")).limit(0)
    pivots = np.array([row["vector"] for row in drawn])

    blocks = -(-vectors.count() // BLOCK_VECTORS)
    query_blocks = -(-queries.count() // BLOCK_QUERIES)
    block_of = lambda n: F.pmod(F.xxhash64("id"), F.lit(max(1, n))).cast("int")
    visits = queries.select("id", "vector", block_of(query_blocks).alias("visit"), F.explode(F.sequence(F.lit(0), F.lit(max(1, blocks) - 1))).alias("block"))
    visited = vectors.select("id", "vector", F.explode(F.sequence(F.lit(0), F.lit(max(1, query_blocks) - 1))).alias("visit"), block_of(blocks).alias("block"))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            index = PermutationIndex(held["id"].to_numpy(), np.stack(held["vector"]), pivots)
            wanted = np.stack(asked["vector"])
            for query_id, query, ranks in zip(asked["id"], wanted, _ranks(wanted, pivots), strict=True):
                ids, products = index.search(query_id, query, ranks, count)
                found.append(pd.DataFrame({"query_id": query_id, "id": ids, "score": products}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    hits = visits.groupBy("visit", "block").cogroup(visited.groupBy("visit", "block")).applyInPandas(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "id", "score")
