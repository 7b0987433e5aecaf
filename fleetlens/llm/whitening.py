"""Whitening of vectors: uncorrelated components of variance one, strongest first.

Means and centred products are added up per partition, then over a tree of
tasks.  One task splits the covariance into its components, and the result,
which is as small as the covariance, goes to every task for the projection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from fleetlens.llm.spectral import leading_eigenpairs

#: Tasks that add up the partitions' sums before one task adds up theirs.
_MERGERS = 16
#: Vectors turned into one matrix at a time.
_ROWS = 4096
_SUMS = "dims int, n long, sums binary"


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``n`` vectors: sum per dimension, total variance, and the components with their variances."""

    n: int
    total: np.ndarray
    trace: float
    variances: np.ndarray
    components: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.total / self.n


def matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix of the usable vectors: not null, not empty, all entries finite; one length at a time."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    first = np.cumsum(lengths) - lengths
    for dims in np.unique(lengths[lengths > 0]).tolist():
        same = np.flatnonzero(lengths == dims)
        for at in range(0, len(same), _ROWS):
            rows = same[at : at + _ROWS]
            x = values[first[rows][:, None] + np.arange(dims)]
            usable = np.isfinite(x).all(axis=1)
            if usable.any():
                yield rows[usable], x[usable]


def _emit(found: dict[int, list]) -> Iterator[pa.RecordBatch]:
    for dims, (n, sums) in found.items():
        yield pa.record_batch([pa.array([dims], pa.int32()), pa.array([n], pa.int64()), pa.array([sums.tobytes()], pa.binary())], ["dims", "n", "sums"])


def _sums(batches: Iterable[pa.RecordBatch], of: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    found: dict[int, list] = {}
    for batch in batches:
        for _, x in matrices(batch.column(0)):
            held = found.setdefault(x.shape[1], [0, 0.0])
            held[0] += len(x)
            held[1] = held[1] + of(x)
    yield from _emit(found)


def _merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[int, list] = {}
    for batch in batches:
        for dims, n, sums in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            held = found.setdefault(dims, [0, 0.0])
            held[0] += n
            held[1] = held[1] + np.frombuffer(sums)
    yield from _emit(found)


def _total(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """One row per vector length: the number of vectors and the sum of ``of`` over their matrices."""
    sums = vectors.select("embedding").mapInArrow(lambda b: _sums(b, of), _SUMS)
    for tasks in (_MERGERS, 1):
        sums = sums.repartition(tasks).mapInArrow(_merged, _SUMS)
    return sums


def _centred_products(means: dict[int, np.ndarray]) -> Callable[[np.ndarray], np.ndarray]:
    def products(x: np.ndarray) -> np.ndarray:
        centred = x - means[x.shape[1]]
        return (centred.T @ centred).ravel()

    return products


def vector_sums(vectors: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """Number of usable vectors and sum per dimension, by vector length."""
    return {r["dims"]: (r["n"], np.frombuffer(r["sums"])) for r in _total(vectors, lambda x: x.sum(axis=0)).collect()}


def covariances(vectors: DataFrame, sums: dict[int, tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """Covariance (divisor n) by vector length; vectors are centred before they are multiplied."""
    products = _centred_products({dims: total / n for dims, (n, total) in sums.items()})
    return {r["dims"]: np.frombuffer(r["sums"]).reshape(r["dims"], -1) / r["n"] for r in _total(vectors, products).collect()}


def _solved(batches: Iterable[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dims, n, sums in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            covariance = np.frombuffer(sums).reshape(dims, dims) / n
            variances, components = leading_eigenpairs(covariance, count)
            solid = variances > dims * np.finfo(np.float64).eps * max(np.trace(covariance), 0.0)
            columns = [[dims], [float(np.trace(covariance))], [variances[solid].tobytes()], [components[solid].tobytes()]]
            types = [pa.int32(), pa.float64(), pa.binary(), pa.binary()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["dims", "trace", "variances", "components"])


def fit_whitening(vectors: DataFrame, components: int = 8) -> dict[int, Whitening]:
    """Learn the strongest ``components`` from all rows of ``vectors`` (embedding: array of numbers), by vector length.

    Vectors that are null or empty or hold null or non-finite entries take no
    part; repeated rows count each time.  Directions without variance are no
    components, so few or equal vectors give fewer of them or none.  An empty
    table gives an empty result.
    """
    sums = vector_sums(vectors)
    products = _centred_products({dims: total / n for dims, (n, total) in sums.items()})
    # Solved in a task, where linear algebra has one thread, from one row per vector length.
    solved = _total(vectors, products).mapInArrow(
        lambda b: _solved(b, components), "dims int, trace double, variances binary, components binary"
    )
    return {
        r["dims"]: Whitening(*sums[r["dims"]], r["trace"], np.frombuffer(r["variances"]), np.frombuffer(r["components"]).reshape(-1, r["dims"]))
        for r in solved.collect()
    }


def _projected(batches: Iterable[pa.RecordBatch], at: int, fitted: dict[int, Whitening]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: list = [None] * batch.num_rows
        for rows, x in matrices(batch.column(at)):
            if (w := fitted.get(x.shape[1])) is not None:
                white = (x - w.mean) @ w.components.T / np.sqrt(w.variances)
                for row, values in zip(rows.tolist(), white, strict=True):
                    out[row] = values
        yield pa.record_batch([*batch.columns, pa.array(out, pa.list_(pa.float64()))], [*batch.schema.names, "whitened"])


def whiten(vectors: DataFrame, fitted: dict[int, Whitening]) -> DataFrame:
    """All rows and columns of ``vectors`` with the array ``whitened`` added, in place of a column of that name.

    ``whitened`` is null for vectors that can take no part in the fit or whose
    length was not seen there.
    """
    kept = vectors.select(*[F.col(f"`{c}`") for c in vectors.columns if c != "whitened"])
    schema, at = StructType([*kept.schema.fields, StructField("whitened", ArrayType(DoubleType()))]), kept.columns.index("embedding")
    return kept.mapInArrow(lambda b: _projected(b, at, fitted), schema)
