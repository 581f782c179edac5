"""Helpers for reading and validating embedding tables, and for converting vectors to matrices within tasks.

All vector operators take a DataFrame with ``vec_id`` (an integer) and ``embedding`` (a numeric array), and handle edge
cases the same way:

- A vector that is null, or contains a null, NaN or infinite entry, is invalid and produces no output.
- A vector shorter than the longest, including an empty one, is zero-padded.
- A null ``vec_id`` is allowed and sorts last. Rows with duplicate ids or vectors are not deduplicated.
- A table with no valid vectors produces an empty result with the usual schema.
- Other columns are not read, so their names cannot collide with an operator's internal or output columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tractwise.llm.blocks import TextBlock, binary_array, list_array

# Upper bound on quantised entries, leaving headroom to add an offset without overflow.
_MAX_ENTRY_MAGNITUDE = 2.0**62


def read_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``embeddings`` table, whose vectors may be stored in single or double precision."""
    return spark.read.parquet(f"{input_dir}/embeddings.parquet")


def _all_below(bound: float) -> Column:
    """Check that every entry's magnitude is below ``bound``. The NaN check evaluates to null if an entry is null.

    These built-in functions support code generation, whereas a lambda would be interpreted for each entry.
    """
    entries = F.col("embedding").cast("array<double>")
    magnitude = F.greatest(
        F.array_max("embedding").cast("double"),
        -F.array_min("embedding").cast("double"),
    )
    return ~F.array_contains(entries, np.nan) & (F.zeroifnull(magnitude) < bound)


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for the rows with a valid vector."""
    return vectors.select(F.col("vec_id").cast("bigint"), "embedding").filter(
        _all_below(np.inf)
    )


def filter_valid_integer_vectors(vectors: DataFrame) -> DataFrame:
    """Like :func:`filter_valid_vectors`, for exact arithmetic. Floating-point vectors raise ``TypeError``."""
    if not isinstance(vectors.schema["embedding"].dataType.elementType, IntegralType):
        raise TypeError("This operator needs vectors of integers; see quantised().")
    return filter_valid_vectors(vectors).withColumn(
        "embedding", F.col("embedding").cast("array<bigint>")
    )


def quantise_vectors(vectors: DataFrame, scale: float, offset: int = 0) -> DataFrame:
    """Return the valid rows, with each entry ``x`` quantised to the integer ``floor(scale * x) + offset``.

    An entry that would exceed 62 bits after scaling is treated as infinite, so its row is dropped.
    """
    quantised = F.transform(
        "embedding", lambda entry: F.floor(scale * entry.cast("double")) + offset
    )
    return vectors.filter(_all_below(_MAX_ENTRY_MAGNITUDE / scale)).select(
        "vec_id", quantised.alias("embedding")
    )


def compute_vector_stats(vectors: DataFrame) -> tuple[int, int, float, float]:
    """Return the vector count, the maximum length, and the minimum and maximum entry after zero-padding."""
    length = F.size("embedding")
    min_max_exprs = (
        F.min(length),
        F.max(length),
        F.min(F.array_min("embedding")),
        F.max(F.array_max("embedding")),
    )
    count, min_length, width, min_value, max_value = vectors.agg(
        F.count("*"), *map(F.zeroifnull, min_max_exprs)
    ).first()
    return (
        (count, width, min_value, max_value)
        if min_length == width
        else (count, width, min(min_value, 0), max(max_value, 0))
    )


def vectors_to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert a column of non-null vectors to a matrix with one row each, truncated or zero-padded to ``width``."""
    entries = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    if (lengths == width).all():
        return entries.reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), max(width, lengths.max())), entries.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = entries
    return matrix[:, :width]


def matrix_to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array; the inverse of :func:`vectors_to_matrix`."""
    return list_array(matrix.shape[1] * np.arange(len(matrix) + 1), matrix.ravel())


def packed(matrix: np.ndarray) -> pa.Array:
    """Serialise each row to bytes. Spark passes bytes to a task in one copy, but converts arrays entry by entry."""
    return binary_array(
        matrix[:1].nbytes * np.arange(len(matrix) + 1), matrix.tobytes()
    )


def unpacked(column: pa.Array, dtype: np.dtype | type) -> np.ndarray:
    """Deserialise the output of :func:`packed` into a matrix. Requires at least one row."""
    return np.frombuffer(TextBlock.of(column).content, dtype).reshape(len(column), -1)


def iter_matrices(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the ids and the embedding matrix for each non-empty batch of valid rows."""
    return (
        (batch["vec_id"], vectors_to_matrix(batch["embedding"], width))
        for batch in batches
        if len(batch)
    )
