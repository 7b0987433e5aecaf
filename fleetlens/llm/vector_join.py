"""Nearest neighbours by inner product: a block matrix join with exact results.

Vectors are gathered in blocks.  Each pair of a query block and a candidate
block is one matrix product of int8 codes, which gives every inner product
with a bound on its error.  Pairs that can still be among the nearest are
computed again in double precision.

Candidate blocks are dealt into a few groups.  The blocks of a group pass each
query block one after the other, which keeps the nearest found so far and
passes them on once, so that results grow with the queries alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.storage import materialize

#: Queries in a block, which meets all candidates.
QUERY_BLOCK = 2048
#: Candidates in a block.
BLOCK = 1024
#: Groups of candidate blocks; each gives its own nearest to every query.
GROUPS = 4
#: Dimensions in one product of codes: so many squares of 127 add up exactly in single precision.
_EXACT_DIMS = 1024

_BLOCKS = "ids binary, vectors binary, dims int"


def _blocks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Blocks of the usable vectors: not null, not zero, all components finite; one length per block."""
    held: dict[int, list[tuple[int, np.ndarray]]] = {}

    def block(dims: int) -> pa.RecordBatch:
        rows = held.pop(dims)
        ids, vectors = np.array([i for i, _ in rows], np.int64), np.stack([v for _, v in rows])
        return pa.record_batch([pa.array([ids.tobytes()]), pa.array([vectors.tobytes()]), pa.array([dims], pa.int32())], ["ids", "vectors", "dims"])

    for batch in batches:
        for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if vec_id is None or not vector.is_valid or vector.values.null_count:
                continue
            v = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
            if np.isfinite(v).all() and v.any():
                held.setdefault(len(v), []).append((vec_id, v))
                if len(held[len(v)]) == size:
                    yield block(len(v))
    for dims in list(held):
        yield block(dims)


def _codes(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes (held as floats, in which their products are exact), scale per row and the sum of absolute values."""
    scale = np.abs(x).max(axis=1) / 127
    codes = np.rint(x / scale[:, None])
    return codes.astype(np.float32), scale, np.abs(x).sum(axis=1)


def nearest_in_block(q_ids: np.ndarray, q: np.ndarray, c_ids: np.ndarray, c: np.ndarray, k: int, reached: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query's row, candidate id, inner product) of the ``k`` nearest candidates of each query, ties to smaller ids.

    Candidates below what a query has ``reached`` elsewhere may be left out.
    """
    reached = np.full(len(q), -np.inf) if reached is None else reached
    q_codes, q_scale, q_sum = _codes(q)
    c_codes, c_scale, c_sum = _codes(c)
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for at in range(0, len(q), 256):
        s = slice(at, at + 256)
        products = sum(q_codes[s, d : d + _EXACT_DIMS] @ c_codes[:, d : d + _EXACT_DIMS].T.astype(np.float32) for d in range(0, q.shape[1], _EXACT_DIMS))
        about = products * q_scale[s, None] * c_scale
        # Each code is off by half a step at most, on either side of the product; a little more covers rounding.
        error = 0.5 * (q_scale[s, None] * c_sum + c_scale * q_sum[s, None]) + 0.25 * q.shape[1] * q_scale[s, None] * c_scale
        error = error * (1 + 1e-5) + np.abs(about) * 1e-5
        own = q_ids[s, None] == c_ids
        low = np.where(own, -np.inf, about - error)
        n = min(k + 1, len(c))
        least = np.partition(low, len(c) - min(k, n), axis=1)[:, len(c) - min(k, n)]
        least = np.maximum(least, reached[s])
        rows, columns = np.nonzero((about + error >= least[:, None]) & ~own)
        exact = np.empty(len(rows))
        for i in range(0, len(rows), 1 << 16):
            part = slice(i, i + (1 << 16))
            exact[part] = (q[s][rows[part]] * c[columns[part]]).sum(axis=1)
        order = np.lexsort((c_ids[columns], -exact, rows))
        rank = np.arange(len(order)) - np.searchsorted(rows[order], rows[order], "left")
        order = order[rank < k]
        out.append((rows[order] + at, c_ids[columns[order]], exact[order]))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


class _Nearest:
    """The ``k`` nearest candidates found so far for each query of a block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.reached = np.full(len(ids), -np.inf)
        self.found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        new = nearest_in_block(self.ids, self.vectors, ids, vectors, self.k, self.reached)
        rows, candidates, scores = (np.concatenate(x) for x in zip(self.found, new, strict=True))
        order = np.lexsort((candidates, -scores, rows))
        rank = np.arange(len(order)) - np.searchsorted(rows[order], rows[order], "left")
        last = order[rank == self.k - 1]
        self.reached[rows[last]] = scores[last]
        order = order[rank < self.k]
        self.found = rows[order], candidates[order], scores[order]

    def batch(self) -> pa.RecordBatch:
        rows, candidates, scores = self.found
        return pa.record_batch([pa.array(self.ids[rows]), pa.array(candidates), pa.array(scores)], ["query_id", "vec_id", "score"])


def _joined(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The rows of a pair of query block and group follow each other, the query block first."""
    pair, nearest = None, None
    for batch in batches:
        for row in range(batch.num_rows):
            name, is_candidate, ids, vectors, dims = (column[row].as_py() for column in batch.columns)
            block = np.frombuffer(ids, np.int64), np.frombuffer(vectors).reshape(-1, dims)
            if not is_candidate:
                if nearest is not None:
                    yield nearest.batch()
                pair, nearest = name, _Nearest(*block, k)
            elif name == pair:
                nearest.meet(*block)
    if nearest is not None:
        yield nearest.batch()


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries`` (both vec_id, embedding).

    Returns query_id, rank (from 1), vec_id and score in double precision; ties
    go to the smaller vec_id, and a row is no neighbour of its own id.

    Rows without an id and vectors that are null, zero or hold null or
    non-finite components take no part; vectors of different lengths never
    meet.  Repeated ids count once per query.  Empty tables give no rows.
    """

    def blocks(df: DataFrame, size: int) -> DataFrame:
        rows = df.select(F.col("vec_id").cast("long"), "embedding").dropDuplicates(["vec_id"])
        return rows.mapInArrow(lambda b: _blocks(b, size), _BLOCKS)

    asked = materialize(blocks(queries, QUERY_BLOCK).withColumn("block", F.xxhash64("ids")), "query-blocks")
    given = materialize(blocks(vectors, BLOCK).withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(GROUPS))), "vector-blocks")
    # Query blocks go to every group, candidate blocks to every query block of their length.
    pair = F.struct("block", "group").alias("pair")
    own = asked.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(GROUPS - 1)).cast("array<bigint>")))
    others = given.join(asked.select("block", "dims"), "dims")
    rows = own.select(pair, F.lit(False).alias("is_candidate"), "ids", "vectors", "dims").unionByName(
        others.select(pair, F.lit(True).alias("is_candidate"), "ids", "vectors", "dims")
    )
    rows = rows.withColumn("pair", F.xxhash64("pair")).repartition("pair").sortWithinPartitions("pair", "is_candidate")
    found = rows.mapInArrow(lambda b: _joined(b, k), "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
