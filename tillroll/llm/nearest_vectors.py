"""Nearest vectors by inner product, from a blocked product of int8 codes.

Vectors are dealt into blocks, and each task multiplies one block of queries
with one block of candidates, a tile at a time. The product of the int8 codes
and the known length of what rounding took away bound every inner product from
both sides. A candidate whose upper bound lies below the best lower bounds found
so far is out; the few that remain are computed in double precision from the
original vectors and go to a heap for each query. The best of every block meet in
a last ranking, with k rows for each query and block.

Queries grow with the table, and so does the number of block pairs; a task's
memory doesn't. Vectors that are null, zero, empty, or hold a null, NaN or
infinite component take no part. Vectors of different lengths aren't compared.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.groups import map_whole_groups, runs

TILE = 2048


def is_usable(vector: str) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, id_column: str, vector_column: str, is_query: Column, k: int = 20, block_values: int = 1 << 20) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row, other than itself: ``query_id``, ``rank``, ``id``, ``score``.

    Ties go to the smaller id. ``block_values`` is the number of components in a block of candidates.
    """
    # Floats stay as small as they are; any other numbers keep their precision as doubles.
    kind = "array<float>" if vectors.schema[vector_column].dataType.simpleString() == "array<float>" else "array<double>"
    usable = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast(kind).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    ).where(F.col("id").isNotNull() & is_usable("vector"))
    rows, queries, width = usable.agg(F.count(F.lit(1)), F.count_if("asks"), F.max(F.size("vector"))).first()
    block = max(1, block_values // (width or 1))
    candidate_blocks, query_blocks = 1 + rows // block, 1 + queries // max(1, block // 8)
    own = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n))
    pair = F.xxhash64(F.size("vector"), "query_block", "candidate_block")
    candidates = usable.withColumn("candidate_block", own(candidate_blocks, 1)).withColumn(
        "query_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long")))
    )
    asking = usable.where("asks").withColumn("query_block", own(query_blocks, 2)).withColumn(
        "candidate_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(candidate_blocks - 1).cast("long")))
    )
    both = candidates.select(pair.alias("pair"), "id", "vector", F.lit(False).alias("asks")).unionByName(
        asking.select(pair.alias("pair"), "id", "vector", F.lit(True).alias("asks"))
    )

    def search(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        ids, asks = table.column("id").to_numpy(), table.column("asks").to_numpy()
        vector = table.column("vector").combine_chunks()
        values, offsets = vector.values.to_numpy(), vector.offsets.to_numpy()
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        bounds = runs(table.column("pair").to_numpy())
        for a, b in zip(bounds, bounds[1:]):
            block_vectors = values[offsets[a] : offsets[b]].reshape(b - a, -1)
            q = asks[a:b]
            if q.any() and not q.all():
                found += _nearest(ids[a:b][q], block_vectors[q], ids[a:b][~q], block_vectors[~q], k)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["query_id", "id", "score"])

    best = map_whole_groups(both, "pair", search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


class _Codes:
    """int8 codes of vectors, their scale, and the lengths of the coded vectors and of what rounding took away."""

    def __init__(self, vectors: np.ndarray):
        exact = vectors.astype(np.float64)
        self.scale = np.abs(exact).max(1) / 127
        codes = np.rint(exact / self.scale[:, None])
        self.codes = codes.astype(np.int8)
        coded = codes * self.scale[:, None]
        self.length = np.sqrt((coded**2).sum(1))
        self.lost = np.sqrt(((exact - coded) ** 2).sum(1))


def _nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The best ``k`` candidates of a block for each query of a block."""
    coded = _Codes(queries)
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    # Sums of int8 products stay exact in single precision up to this many components.
    kind = np.float32 if queries.shape[1] <= (1 << 24) // 127**2 else np.float64
    left = coded.codes.astype(kind)
    reach = (coded.length + coded.lost)[:, None]
    floor = np.full(len(query_ids), -np.inf)
    for start in range(0, len(ids), TILE):
        tile, tile_ids = vectors[start : start + TILE], ids[start : start + TILE]
        codes = _Codes(tile)
        about = (left @ codes.codes.astype(kind).T) * (coded.scale[:, None] * codes.scale)
        error = (reach * codes.lost + coded.lost[:, None] * codes.length) * (1 + 1e-9) + 1e-12 * reach * codes.length
        own = query_ids[:, None] == tile_ids
        low = np.where(own, -np.inf, about - error)
        if low.shape[1] >= k:
            floor = np.maximum(floor, np.partition(low, -k, 1)[:, -k])
        row, column = np.nonzero((about + error >= floor[:, None]) & ~own)
        score = np.concatenate(
            [np.einsum("ij,ij->i", queries[row[i : i + 65536]].astype(np.float64), tile[column[i : i + 65536]].astype(np.float64)) for i in range(0, len(row), 65536)]
            or [np.zeros(0)]
        )
        order = np.lexsort((tile_ids[column], -score, row))
        row, column, score = row[order], column[order], score[order]
        first = np.searchsorted(row, np.arange(len(query_ids)))
        top = np.arange(len(row)) - first[row] < k
        for r, other, s in zip(row[top].tolist(), (-tile_ids[column[top]]).tolist(), score[top].tolist()):
            if len(heaps[r]) < k:
                heapq.heappush(heaps[r], (s, other))
            elif (s, other) > heaps[r][0]:
                heapq.heapreplace(heaps[r], (s, other))
        floor = np.maximum(floor, [h[0][0] if len(h) == k else -np.inf for h in heaps])
    return [
        (np.full(len(h), q), np.array([-i for _, i in h], np.int64), np.array([s for s, _ in h])) for q, h in zip(query_ids, heaps) if h
    ]
