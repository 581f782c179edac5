"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

The covariance matrix is never materialised. :mod:`eigenpairs` only needs its product with a few vectors. Each product
takes one pass, in which every task centres its rows ``X``, computes ``X.T @ (X @ V)`` and emits a small partial sum. No
embeddings are shuffled or collected, and memory scales with width times components rather than width squared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StructField,
    StructType,
)

from tractwise.llm.documents import stored
from tractwise.llm.eigenpairs import largest_eigenpairs
from tractwise.llm.passes import TreeAggregator
from tractwise.llm.vectors import (
    compute_vector_stats,
    iter_matrices,
    vectors_to_matrix,
    packed,
    unpacked,
    filter_valid_vectors,
    matrix_to_vectors,
)
from tractwise.runtime import scratch_scope

# Number of entries a task centres at a time, small enough to stay in the CPU cache for both multiplications.
_ENTRIES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class Whitening:
    """A fitted PCA whitening model. All variances are population variances (divided by the vector count).

    Attributes:
        mean: The mean vector.
        components: Unit eigenvectors of the covariance as columns, each with its largest-magnitude entry positive.
        variances: The corresponding eigenvalues, in descending order.
        total_variance: The trace of the covariance matrix.
        residuals: The residual norm of each eigenpair, relative to the largest eigenvalue.
    """

    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    residuals: np.ndarray


def choose_compact_encoding(
    entry_type: DataType, min_value: float, max_value: float
) -> tuple[float, np.dtype]:
    """Return an offset and the smallest dtype that stores each entry minus that offset as precisely as a double."""
    if (
        isinstance(entry_type, IntegralType)
        and max_value - min_value < 1 << 32
        and max(max_value, -min_value) < 1 << 53
    ):
        return float(min_value), np.min_scalar_type(max_value - min_value)
    return 0.0, np.dtype(np.float32 if isinstance(entry_type, FloatType) else float)


class _Covariance:
    """Matrix-free covariance of valid vectors, backed by a compactly encoded copy because every pass reads it."""

    def __init__(self, vectors: DataFrame):
        count, width, min_value, max_value = compute_vector_stats(vectors)
        offset, dtype = choose_compact_encoding(
            vectors.schema["embedding"].dataType.elementType, min_value, max_value
        )

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, matrix in iter_matrices(batches, width):
                yield pa.record_batch(
                    {"vector": packed((matrix.astype(float) - offset).astype(dtype))}
                )

        def sum_moments(centred: np.ndarray) -> np.ndarray:
            return np.stack([centred.sum(axis=0), np.square(centred).sum(axis=0)])

        self._passes = TreeAggregator(
            stored(vectors.mapInArrow(pack_batches, "vector binary"))
        )
        self._count, self._dtype = max(count, 1), dtype
        approx_mean = self._average(
            lambda entries: entries.sum(axis=0), np.zeros(width), width
        )
        # Without this correction, rounding error in the mean would show up as spurious variance.
        correction, mean_squares = self._average(sum_moments, approx_mean, (2, width))
        self._centre = approx_mean + correction
        self.mean = offset + self._centre
        self.trace = max(0.0, float((mean_squares - correction**2).sum()))

    def times(self, vectors: np.ndarray) -> np.ndarray:
        return self._average(
            lambda centred: centred.T @ (centred @ vectors), self._centre, vectors.shape
        )

    def _average(
        self,
        sum_fn: Callable[[np.ndarray], np.ndarray],
        centre: np.ndarray,
        shape: int | tuple[int, ...],
    ) -> np.ndarray:
        """Subtract ``centre`` from every row, aggregate with ``sum_fn`` and divide by the row count, in one pass."""
        dtype = self._dtype
        chunk_size = max(1, _ENTRIES_PER_BATCH // max(len(centre), 1))

        def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
            matrix = unpacked(batch["vector"], dtype)
            return sum(
                sum_fn(matrix[start : start + chunk_size] - centre)
                for start in range(0, len(matrix), chunk_size)
            )

        return self._passes.sum(sum_batch, shape) / self._count


def fit_whitening(vectors: DataFrame, num_components: int) -> Whitening:
    """Fit the top ``num_components`` principal components of the valid vectors; see :mod:`vectors` for edge cases.

    Zero-variance directions cannot be whitened, so low-rank input may yield fewer components, and constant or empty
    input yields none. For repeated eigenvalues, the components are an arbitrary orthonormal basis of the eigenspace.
    """
    if num_components < 1:
        raise ValueError("Ask for at least one component.")
    with scratch_scope(vectors.sparkSession):
        covariance = _Covariance(filter_valid_vectors(vectors))
        width = len(covariance.mean)
        if not covariance.trace:
            return Whitening(
                covariance.mean, np.zeros((width, 0)), np.zeros(0), 0.0, np.zeros(0)
            )
        variances, components = largest_eigenpairs(
            covariance.times, width, num_components
        )
        components = components * np.sign(
            components[abs(components).argmax(axis=0), np.arange(len(variances))]
        )
        residuals = (
            np.linalg.norm(
                covariance.times(components) - components * variances, axis=0
            )
            / variances[:1]
        )
    return Whitening(
        covariance.mean, components, variances, covariance.trace, residuals
    )


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and the ``whitened`` coordinates of every valid row, without a shuffle.

    The vectors can differ from those the model was fitted on. Entries beyond the fitted width are ignored.
    """
    valid_df = filter_valid_vectors(vectors)
    projection = model.components / np.sqrt(model.variances)

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = (
                vectors_to_matrix(batch["embedding"], len(model.mean)) - model.mean
            )
            yield batch.append_column(
                "whitened", matrix_to_vectors(centred @ projection)
            )

    return valid_df.mapInArrow(
        project_batches,
        StructType(
            [*valid_df.schema, StructField("whitened", ArrayType(DoubleType()))]
        ),
    )


def identity_error(whitened: DataFrame) -> float:
    """Return the maximum absolute difference between the ``whitened`` covariance and the identity, or 0 if empty."""
    with scratch_scope(whitened.sparkSession):
        covariance = _Covariance(whitened.selectExpr("vec_id", "whitened AS embedding"))
        identity = np.eye(len(covariance.mean))
        return float(abs(covariance.times(identity) - identity).max(initial=0))
