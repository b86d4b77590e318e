"""Exact nearest vectors by inner product, computed in tiles.

Queries and candidates are dealt to tiles of bounded size; each tile is one
matrix product, from which every query's best are selected.  The short lists of
the tiles are then merged in a tree, so that no task sees more than a few lists
of a query at once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEVELS = 256
TILE_COMPONENTS = 4_000_000
QUERY_BLOCK = 256
MERGED_LISTS = 16
LEAST_SHARD = 256


def whole_numbers(vectors: np.ndarray, levels: int) -> np.ndarray:
    """``floor(levels * x)`` of each component, as floats that hold whole numbers."""
    return np.floor(levels * vectors.astype(np.float64))


def products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products: in extended precision where doubles would round."""
    largest = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * queries.shape[1]
    if largest >= 2.0**53:
        queries, candidates = queries.astype(np.longdouble), candidates.astype(np.longdouble)
    return queries @ candidates.T


def best_of_tile(query_ids, queries, ids, candidates, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, candidate ids and scores of each query's ``k`` best in the tile.

    ``ids`` ascend, so of equal scores the first columns are the smaller ids.
    """
    found = []
    for at in range(0, len(query_ids), QUERY_BLOCK):
        block = query_ids[at : at + QUERY_BLOCK]
        scores = products(queries[at : at + QUERY_BLOCK], candidates)
        scores[block[:, None] == ids[None, :]] = -np.inf
        if scores.shape[1] > k:
            least = np.partition(scores, -k, axis=1)[:, -k]
        else:
            least = np.full(len(block), -np.inf)
        row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        value = scores[row, column]
        order = np.lexsort((column, -value, row))
        row, column, value = row[order], column[order], value[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        kept = place < k
        found.append((block[row[kept]], ids[column[kept]], value[kept]))
    return tuple(np.concatenate(c) for c in zip(*found))


def _matrix(table: pa.Table, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids, ascending and each once, and their vectors."""
    table = table.combine_chunks()
    ids = table.column("id").to_numpy()
    flat = pa.concat_arrays([c.flatten() for c in table.column("vector").chunks]).to_numpy(zero_copy_only=False)
    vectors = whole_numbers(flat.reshape(len(ids), -1), levels)
    order = np.argsort(ids, kind="stable")
    if len(ids) > 1 and (np.diff(ids[order]) == 0).any():
        order = np.lexsort((*vectors.T[::-1], ids))
        order = order[np.r_[True, np.diff(ids[order]) != 0]]
    return ids[order], vectors[order]


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``(id, vector, dims)`` of rows with an id and only finite components."""
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(id_column).isNotNull() & (F.size(vector_column) > 0) & finite).select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).alias("vector"),
        F.size(vector_column).alias("dims"),
    )


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    levels: int = LEVELS,
) -> DataFrame:
    """Each query's ``k`` candidates of highest score: ``query_id, rank, vec_id, score``.

    The score is the inner product of the vectors scaled to ``levels`` steps and
    rounded down; ties go to the smaller id; a query's own id is left out.  Rows
    without an id, empty vectors and vectors with null or non-finite components
    take no part, and only vectors of one length are compared.  Of rows that
    share an id one counts (the smallest vector).  Other columns are ignored.
    """
    queries, candidates = (usable(t, id_column, vector_column) for t in (queries, candidates))
    size = [t.agg(F.count("*"), F.coalesce(F.max("dims"), F.lit(1))).first() for t in (queries, candidates)]
    (n_queries, _), (n_candidates, dims) = size
    per_tile = max(1, TILE_COMPONENTS // dims)
    tasks = candidates.sparkSession.sparkContext.defaultParallelism
    tiles = max(1, math.ceil(n_queries / per_tile))
    shards = max(1, math.ceil(n_candidates / per_tile), min(4 * tasks, n_candidates // LEAST_SHARD))

    def dealt(table: DataFrame, own: str, n: int, other: str, others: int):
        spread = F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(own)
        return table.select("*", spread).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({n: pa.array([], t) for n, t in fields})
        found = best_of_tile(*_matrix(left, levels), *_matrix(right, levels), k)
        shard = np.full(len(found[0]), right.column("shard")[0].as_py())
        scores = np.clip(found[2], -(2.0**63), np.nextafter(2.0**63, 0)).astype(np.int64)
        return pa.table([*found[:2], scores, shard.astype(np.int32)], names=[n for n, _ in fields])

    fields = [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64()), ("shard", pa.int32())]
    key = ["tile", "shard", "dims"]
    lists = (
        dealt(queries, "tile", tiles, "shard", shards)
        .groupBy(*key)
        .cogroup(dealt(candidates, "shard", shards, "tile", tiles).groupBy(*key))
        .applyInArrow(search, "query_id long, vec_id long, score long, shard int")
    )
    while True:
        shards = math.ceil(shards / MERGED_LISTS)
        lists = lists.withColumn("shard", F.floor(F.col("shard") / MERGED_LISTS).cast("int"))
        best_first = Window.partitionBy("query_id", "shard").orderBy(F.desc("score"), "vec_id")
        lists = lists.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
        if shards == 1:
            return lists.select("query_id", "rank", "vec_id", "score")
