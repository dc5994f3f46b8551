"""Compute the leading eigenpairs of a tall matrix's Gram matrix by block iteration.

The tall matrix is a DataFrame of sparse rows, with indices in `columns` and entries in `values`.
One scan multiplies a block of vectors by the Gram matrix and shuffles only each task's partial
result. Compute and memory therefore scale linearly, not quadratically, with the number of columns.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Up to this many columns, the Gram matrix takes at most 2 MB and is computed in a single scan.
MAX_DENSE_SIZE = 512

_MAX_CHUNK_CELLS = 1 << 22
_BLOCK_SIZE = 24
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-7
_ROUNDING_EPSILON = 1e-15

MatrixOperator = Callable[[np.ndarray], np.ndarray]


def _iter_dense_chunks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[np.ndarray]:
    """Yield the rows as dense matrices of bounded size, filling missing cells with 0."""
    rows_per_chunk = max(1, _MAX_CHUNK_CELLS // max(1, size))
    for batch in batches:
        for start in range(0, len(batch), rows_per_chunk):
            columns, values = batch.slice(start, rows_per_chunk).columns
            chunk = np.zeros((len(columns), size))
            rows = np.repeat(np.arange(len(chunk)), columns.value_lengths().to_numpy())
            chunk[rows, columns.flatten().to_numpy()] = values.flatten().to_numpy()
            yield chunk


def _make_distributed_operator(matrix: DataFrame) -> MatrixOperator:
    def multiply(vectors: np.ndarray) -> np.ndarray:
        def multiply_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(vectors.shape)
            for chunk in _iter_dense_chunks(batches, len(vectors)):
                total += chunk.T @ (chunk @ vectors)
            cells = np.flatnonzero(total)
            yield pa.record_batch({"cell": cells, "value": total.flat[cells]})

        partial_products = matrix.mapInArrow(
            multiply_partition, "cell bigint, value double"
        )
        cells, values = partial_products.groupBy("cell").sum("value").toArrow().columns
        result = np.zeros(vectors.shape)
        result.flat[cells.to_numpy()] = values.to_numpy()
        return result

    return multiply


def _find_next_eigenpair(
    multiply: MatrixOperator, converged: np.ndarray, guesses: np.ndarray, atol: float
) -> tuple[float, np.ndarray]:
    """Find the largest eigenvalue in the subspace orthogonal to `converged`.

    Returns the eigenvalue and the Ritz vectors, with its eigenvector first. Each iteration searches
    the span of the current block of vectors, their residuals and the previous block (Knyazev's
    locally optimal block iteration).
    """
    previous = guesses[:, _BLOCK_SIZE : 2 * _BLOCK_SIZE]
    for _ in range(_MAX_ITERATIONS):
        basis = np.linalg.qr(np.hstack([converged, guesses])).Q[:, converged.shape[1] :]
        products = multiply(basis)
        products -= converged @ (converged.T @ products)
        values, rotation = (
            part[..., ::-1] for part in np.linalg.eigh(basis.T @ products)
        )
        vectors = basis @ rotation
        residuals = products @ rotation - vectors * values
        if np.linalg.norm(residuals[:, 0]) <= _TOLERANCE * abs(values[0]) + atol:
            return values[0], vectors
        guesses = np.hstack(
            [vectors[:, :_BLOCK_SIZE], residuals[:, :_BLOCK_SIZE], previous]
        )
        previous = vectors[:, :_BLOCK_SIZE]
    raise ArithmeticError(f"no eigenvector was found in {_MAX_ITERATIONS} steps")


def leading_eigenpairs(
    matrix: DataFrame, size: int, count: int, max_dense: int = MAX_DENSE_SIZE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gram matrix's top `min(count, size)` eigenvalues and orthonormal eigenvectors.

    `size` is the number of matrix columns. Each eigenvector is computed orthogonally to the
    previous ones (deflation), so a dominant eigenvalue doesn't reduce the accuracy of the rest, and
    zero eigenvalues still get a vector. `max_dense` only controls whether products are computed on
    the driver or the executors.
    """
    multiply = _make_distributed_operator(matrix.select("columns", "values"))
    if size <= max_dense:
        multiply = multiply(np.eye(size)).dot
    guesses = np.random.default_rng(0).normal(size=(size, 3 * _BLOCK_SIZE + count))
    values, converged = [], np.empty((size, 0))
    for _ in range(min(count, size)):
        value, vectors = _find_next_eigenpair(
            multiply, converged, guesses, _ROUNDING_EPSILON * max(values, default=0)
        )
        values.append(value)
        converged = np.hstack([converged, vectors[:, :1]])
        guesses = np.roll(vectors, -1, axis=1)
    return np.array(values), converged
