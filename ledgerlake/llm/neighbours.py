"""Exact nearest neighbours by inner product: small-integer block products first, then the survivors in full."""

from __future__ import annotations

import heapq
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a block of queries and of a block of candidates; a task multiplies one of each.
QUERY_ROWS, CANDIDATE_ROWS = 4_096, 16_384
KINDS = (pa.int64(), pa.int32(), pa.int64(), pa.float64())
FOUND = "query_id long, ids array<bigint>, scores array<double>"


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """id and vector (array<float>) of the rows that can be compared.

    Leaves out null ids and vectors, vectors that hold a null, NaN or
    infinity, and those of only zeros. Of rows that share an id the smallest
    vector stays.
    """
    rows = table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<float>").alias("vector"))
    infinite = F.lit(float("inf"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == infinite))
    rows = rows.where("id IS NOT NULL AND vector IS NOT NULL").where(~odd & F.exists("vector", lambda x: x != 0))
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids ascending, and their vectors in double precision."""
    rows = rows.sort_by("id").combine_chunks()
    vectors = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return rows["id"].to_numpy(), vectors.reshape(len(rows), -1).astype(np.float64)


def _quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Components as whole numbers from -127 to 127, each vector's step, and the length of what rounding lost."""
    step = np.abs(vectors).max(axis=1) / 127
    small = np.rint(vectors / step[:, None]).astype(np.int8)
    return small, step, np.linalg.norm(vectors - small * step[:, None], axis=1)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product of int8 matrices: sums of up to 1,024 terms are whole numbers that a float32 holds."""
    total = np.zeros((len(a), len(b)), np.float32 if a.shape[1] <= 1_024 else np.float64)
    for k in range(0, a.shape[1], 1_024):
        total += a[:, k : k + 1_024].astype(np.float32) @ b[:, k : k + 1_024].astype(np.float32).T
    return total


def _nearest_in_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` nearest of one block, by exact score."""
    kind = pa.schema([("query_id", pa.int64()), ("ids", pa.list_(pa.int64())), ("scores", pa.list_(pa.float64()))])
    if not len(queries) or not len(candidates):
        return kind.empty_table()
    query_ids, q = _matrix(queries)
    ids, x = _matrix(candidates)
    (q8, q_step, q_lost), (x8, x_step, x_lost) = _quantised(q), _quantised(x)
    x_small = np.linalg.norm(x8.astype(np.float32), axis=1) * x_step
    out = []
    for a in range(0, len(q), 256):
        rows = slice(a, a + 256)
        near = _product(q8[rows], x8) * q_step[rows, None] * x_step
        # |qx - near| <= |q| |x lost| + |q lost| |x small|, and a little for rounding in floats.
        q_norm = np.linalg.norm(q[rows], axis=1)[:, None]
        error = q_norm * x_lost + q_lost[rows, None] * x_small + 1e-5 * q_norm * (x_small + x_lost)
        near[query_ids[rows, None] == ids] = -np.inf
        if len(ids) > k:
            least = np.partition(near - error, len(ids) - k, axis=1)[:, len(ids) - k]
        else:
            least = np.full(len(near), -np.inf)
        hopeful = (near + error >= least[:, None]) & (near > -np.inf)
        for row, query_id in enumerate(query_ids[rows]):
            left = np.flatnonzero(hopeful[row])
            scores = np.concatenate([(x[part] * q[a + row]).sum(axis=1) for part in np.array_split(left, len(left) // 8_192 + 1)])
            best = np.lexsort((ids[left], -scores))[:k]
            if len(best):
                out.append({"query_id": int(query_id), "ids": ids[left][best].tolist(), "scores": scores[best].tolist()})
    return pa.Table.from_pylist(out, kind)


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 20, query_rows: int = QUERY_ROWS, candidate_rows: int = CANDIDATE_ROWS
) -> DataFrame:
    """The ``k`` candidates of largest inner product with each query, ties to the smaller id.

    Both tables have id and vector as from ``usable_vectors``. A query is not
    its own neighbour, and only vectors of one length are compared. With
    fewer than ``k`` candidates all are returned, with none the query is
    missing.

    Both sides are dealt into blocks by a hash of the id, and every pair of
    blocks is multiplied as small integers. The rounding error is bounded for
    each pair of vectors, so what cannot be among the nearest is known; the
    rest is scored in double precision. The blocks' lists are then merged.

    Returns query_id, rank (from 1), id and score.
    """
    query_blocks = -(-max(1, queries.count()) // query_rows)
    blocks = -(-max(1, candidates.count()) // candidate_rows)

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        others = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other)
        return rows.select("id", "vector", F.size("vector").alias("width"), F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int").alias(own), others)

    def merge(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        for query_id, lists in groupby(rows, itemgetter("query_id")):
            ordered = heapq.merge(*(zip([-s for s in row["scores"]], row["ids"], strict=True) for row in lists))
            best = list(islice(ordered, k))
            columns = [[query_id] * len(best), range(1, len(best) + 1), [i for _, i in best], [-s for s, _ in best]]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, KINDS, strict=True)], ["query_id", "rank", "id", "score"])

    keys = ["query_block", "block", "width"]
    left = dealt(queries, "query_block", query_blocks, "block", blocks).groupBy(keys)
    right = dealt(candidates, "block", blocks, "query_block", query_blocks).groupBy(keys)
    found = left.cogroup(right).applyInArrow(lambda q, x: _nearest_in_block(q, x, k), FOUND)
    by_query = found.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInArrow(merge, "query_id long, rank int, id long, score double")


def every_twentieth_neighbours(embeddings: DataFrame) -> DataFrame:
    """The 20 nearest neighbours of each vector whose vec_id is divisible by 20, among all vectors.

    Returns query_id, rank, vec_id and score.
    """
    vectors = usable_vectors(embeddings, "vec_id", "embedding")
    found = nearest_neighbours(vectors.where("id % 20 = 0"), vectors, 20)
    return found.withColumnRenamed("id", "vec_id")
