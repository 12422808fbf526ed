"""Exact search for the nearest vectors by inner product, pruned by blocks.

Components are the terms of a vector. Blocks of vectors with neighbouring ids
keep the largest and smallest weight of each term; the sum of the best a query
could get from them bounds its scores in the block. A query visits the blocks
in the order of their bounds and stops when the next one is below the k-th
score it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.session import materialize

SCHEMA = "query_id long, query long, vec_id long, score long"


class Search:
    """The best ``k`` of the vectors seen so far, for every query of a block."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray, k: int):
        self.ids, self.weights, self.k = ids, weights, k
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.zeros((len(ids), k), np.int64)

    def visit(self, ids: np.ndarray, weights: np.ndarray, block_rows: int) -> None:
        order = np.argsort(ids, kind="stable")
        ids, weights = ids[order], weights[order]
        starts = np.arange(0, len(ids), block_rows)
        most, least = np.maximum.reduceat(weights, starts), np.minimum.reduceat(weights, starts)
        bounds = np.maximum(self.weights, 0) @ most.T + np.minimum(self.weights, 0) @ least.T
        turns, left = np.argsort(-bounds, axis=1, kind="stable"), np.arange(len(self.ids))
        for turn in turns.T:
            left = left[bounds[left, turn[left]] >= self.scores[left, -1]]
            for block in np.unique(turn[left]):
                at = slice(starts[block], starts[block] + block_rows)
                self.score(left[turn[left] == block], ids[at], weights[at])

    def score(self, queries: np.ndarray, ids: np.ndarray, weights: np.ndarray) -> None:
        scores = np.where(self.ids[queries, None] == ids, -np.inf, self.weights[queries] @ weights.T)
        better = (scores >= self.scores[queries, -1:]).any(1)
        queries, scores = queries[better], np.concatenate([self.scores[queries[better]], scores[better]], 1)
        found = np.concatenate([self.found[queries], np.broadcast_to(ids, (len(queries), len(ids)))], 1)
        best = np.lexsort((found, -scores), axis=1)[:, : self.k]
        self.scores[queries], self.found[queries] = np.take_along_axis(scores, best, 1), np.take_along_axis(found, best, 1)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding", query_rows: int = 8192, block_rows: int = 256) -> DataFrame:
    """The ``k`` highest inner products of each query with the vectors of other
    ids: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Components become ``floor(scale * x)`` and scores are exact integers up to
    2^53. Equal scores go by the smaller id. Rows without an id, vectors that
    are null or empty or hold null or non-finite components take no part. A query
    is compared with the vectors of its own length. Repeated rows of one id are candidates one by one;
    repeated queries are answered once. The queries are sent to all tasks in
    blocks of ``query_rows``, one scan of the vectors for each block.
    """

    def whole(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("x"))
        finite = F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
        return rows.where(F.col("id").isNotNull() & (F.size("x") > 0) & finite).select("id", F.transform("x", lambda x: F.floor(x * scale).cast("double")).alias("x"))

    spark, candidates = vectors.sparkSession, whole(vectors)
    asked = whole(queries).dropDuplicates(["id", "x"])
    blocks = -(-asked.count() // query_rows)
    results = [spark.createDataFrame([], SCHEMA)]
    for block in range(blocks):
        mine = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        found = candidates.mapInArrow(searcher(by_length(mine), block, k, block_rows), SCHEMA)
        results.append(materialize(found, "nearest") if blocks > 1 else found)
    every = results[0]
    for found in results[1:]:
        every = every.union(found)
    best = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def by_length(rows: pa.Table | pa.RecordBatch) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and components of the vectors of each length."""
    sizes = pc.list_value_length(rows["x"])
    parts = {n: rows.filter(pc.equal(sizes, n)) for n in pc.unique(sizes).to_pylist()}
    return {n: (part["id"].to_numpy(), pc.list_flatten(part["x"]).to_numpy().reshape(-1, n)) for n, part in parts.items()}


def searcher(queries: dict[int, tuple[np.ndarray, np.ndarray]], block: int, k: int, block_rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = {n: Search(ids, weights, k) for n, (ids, weights) in queries.items()}
        for batch in batches:
            for n, (ids, weights) in by_length(batch).items():
                if n in searches:
                    searches[n].visit(ids, weights, block_rows)
        first = block << 32
        for search in searches.values():
            query, place = np.nonzero(search.scores > -np.inf)
            columns = (search.ids[query], query + first, search.found[query, place], search.scores[query, place].astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "query", "vec_id", "score"])
            first += len(search.ids)

    return run
