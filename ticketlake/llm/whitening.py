"""Whiten embeddings: project centred vectors on their principal components and give each one variance 1.

The components come from a shifted Cholesky QR factorisation of the centred rows X. Each pass sums up the small Gram
matrix of the rows over the cluster, takes its Cholesky factor R and continues with X R^-1, through a triangular solve in
every task. A tiny shift of the diagonal keeps the factor real even if dimensions depend on one another. After three
passes the rows are orthonormal, X = Q (R3 R2 R1), and the singular values and right vectors of that small product are
those of X. The squared condition of a covariance matrix is never met, so small components are as exact as large ones.

Entries are first rounded down to steps of `1 / steps`, as whole numbers, so that sums and deviations are exact and do
not depend on the order of rows.

Left out: null and empty vectors, and vectors with null, non-finite or huge entries (2^40 steps and more). If vectors differ in
length, those of the most frequent length are used (the longest of these on a tie). Components without variance are
left out too, so a table of equal vectors has no result rows. Repeated rows count as often as they occur; rows without
an id are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.tasks import settle

STEPS = 64
COMPONENTS = 32
PASSES = 3
LARGEST = 2.0**40


def whole_vectors(column: pa.Array, steps: int, size: int | None = None) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Rows of a batch that hold usable vectors, as whole steps: indices of all of them, and vectors per length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.asarray(pc.fill_null(pc.list_value_length(column), 0))
    values = np.asarray(column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False), dtype=np.float64)
    steps_of = np.floor(values * steps)
    good = np.abs(steps_of) < LARGEST
    starts = np.cumsum(lengths) - lengths
    bad = np.concatenate([[0], np.cumsum(~good)])
    usable = (lengths > 0) & (bad[starts + lengths] == bad[starts])
    sizes = np.unique(lengths[usable]) if size is None else [size]
    rows = {int(n): np.flatnonzero(usable & (lengths == n)) for n in sizes}
    return np.concatenate([np.zeros(0, np.int64), *rows.values()]), {
        n: steps_of[starts[at][:, None] + np.arange(n)].astype(np.int64) for n, at in rows.items()
    }


@dataclass
class Centre:
    """Number of vectors, and the exact sum of each dimension in steps."""

    count: int
    sums: np.ndarray
    steps: int

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return vectors - self.sums.astype(np.float64) / self.count

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Sum over dimensions of (count * x - sum)^2, exact; null if it is too large for 64 bits."""
        apart = vectors * np.int64(self.count) - self.sums
        rough = (self.centred(vectors) ** 2).sum(axis=1) * float(self.count) ** 2
        return pa.array((apart * apart).sum(axis=1), mask=rough >= 2.0**63)


def find_centre(rows: DataFrame, vector: str, steps: int) -> Centre | None:
    """Sum up each dimension of the vectors of the most frequent length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        counts: dict[int, int] = {}
        for batch in batches:
            for size, vectors in whole_vectors(batch.column(vector), steps)[1].items():
                totals[size] = totals.get(size, 0) + vectors.sum(axis=0)
                counts[size] = counts.get(size, 0) + len(vectors)
        for size, total in totals.items():
            yield pa.RecordBatch.from_pydict({
                "size": np.full(size, size), "dimension": np.arange(size), "count": np.full(size, counts[size]), "total": total,
            })

    parts = rows.select(vector).mapInArrow(run, "size long, dimension long, count long, total long")
    sums = settle(parts.groupBy("size", "dimension").agg(F.sum("count").alias("count"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    best = sums.where("dimension = 0").orderBy(F.desc("count"), F.desc("size")).limit(1).collect()
    if not best:
        return None
    chosen = sums.where(F.col("size") == best[0].size).orderBy("dimension").collect()
    return Centre(best[0]["count"], np.array([int(row.total) for row in chosen], dtype=np.int64), steps)


def gram_matrix(rows: DataFrame, vector: str, centre: Centre, solves: list[np.ndarray]) -> np.ndarray:
    """Gram matrix of the centred rows after multiplying them by the inverse of each factor in `solves`."""
    size = len(centre.sums)
    width = solves[-1].shape[1] if solves else size
    upper = np.triu_indices(width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            part = centre.centred(whole_vectors(batch.column(vector), centre.steps, size)[1][size])
            for factor in solves:
                part = np.linalg.solve(factor.T, part.T).T
            total += part.T @ part
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(upper[0])), "value": total[upper]})

    cells = rows.select(vector).mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    matrix = np.zeros((width, width))
    for row in cells:
        matrix[upper[0][row.cell], upper[1][row.cell]] = row.value
    return np.triu(matrix) + np.triu(matrix, 1).T


@dataclass
class Components:
    """Principal components (unit vectors, one per column) and the variance along each, largest first."""

    axes: np.ndarray
    variances: np.ndarray
    total: float

    def whitened(self, centred: np.ndarray) -> np.ndarray:
        return centred @ self.axes / np.sqrt(self.variances)


def find_components(rows: DataFrame, vector: str, centre: Centre, most: int) -> Components:
    """Shifted Cholesky QR of the centred rows, then a singular value decomposition of the triangular factor."""
    size, tiny = len(centre.sums), np.finfo(np.float64).eps
    factors: list[np.ndarray] = []
    product = np.eye(size)
    for _ in range(PASSES):
        gram = gram_matrix(rows, vector, centre, factors)
        largest = max(np.linalg.norm(gram, 2), np.finfo(np.float64).tiny)
        shift = 11 * size * (size + 1) * tiny * largest if not factors else size * tiny * largest
        factors.append(np.linalg.cholesky(gram + shift * np.eye(size)).T)
        product = factors[-1] @ product
    _, spread, axes = np.linalg.svd(product)
    # The shifts alone leave a trace of this size in dimensions without variance.
    real = spread > spread[0] * 1e-12 * size if spread[0] > 1e-100 else np.zeros(size, dtype=bool)
    variances = spread**2 / centre.count
    kept = np.flatnonzero(real)[:most]
    return Components(axes[kept].T, variances[kept], float(variances[real].sum()))


def identity_error(rows: DataFrame, vector: str, centre: Centre, found: Components) -> float:
    """Largest entry of the whitened rows' covariance minus the identity, measured over all rows."""
    size, width = len(centre.sums), len(found.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width))
        for batch in batches:
            part = found.whitened(centre.centred(whole_vectors(batch.column(vector), centre.steps, size)[1][size]))
            total += np.vstack([part.T @ part, part.sum(axis=0)])
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.reshape(-1)})

    cells = rows.select(vector).mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").collect()
    total = np.array([row.value for row in cells]).reshape(width + 1, width) / centre.count
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(width)).max())


SCHEMA = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", steps: int = STEPS, most: int = COMPONENTS) -> DataFrame:
    """One row per vector and component, the component of greatest variance first.

    `deviation` is the squared distance from the mean times the squared number of vectors, in steps; `explained` is the
    component's share of the whole variance; `identity_error` tells how far the whitened vectors' covariance, measured
    over all rows, is from the identity.
    """
    rows = rows.select(F.col(key).cast("long").alias(key), F.col(vector).cast("array<double>").alias(vector))
    schema = f"{key} long, {SCHEMA}"
    centre = find_centre(rows, vector, steps)
    found = find_components(rows, vector, centre, most) if centre else None
    if found is None or not len(found.variances):
        return rows.sparkSession.createDataFrame([], schema)
    error, size, width = identity_error(rows, vector, centre, found), len(centre.sums), len(found.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, vectors = whole_vectors(batch.column(vector), steps, size)
            vectors, count = vectors[size], len(at)
            again = pa.array(np.repeat(np.arange(count), width))
            yield pa.RecordBatch.from_pydict({
                key: batch.column(key).take(pa.array(at)).take(again),
                "component": pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), count)),
                "n": pa.array(np.full(count * width, centre.count)),
                "deviation": centre.deviations(vectors).take(again),
                "whitened": pa.array(found.whitened(centre.centred(vectors)).reshape(-1)),
                "explained": pa.array(np.tile(found.variances / found.total, count)),
                "identity_error": pa.array(np.full(count * width, error)),
            })

    return rows.mapInArrow(run, schema)
