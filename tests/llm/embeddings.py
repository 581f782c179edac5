"""Helpers for building small test tables of synthetic embeddings."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.runtime import create_literal_table

# Column names the operators use internally, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = "vector whitened serial shard group query rank score cluster distance entry dimension n a.b".split()


def vectors(
    spark: SparkSession,
    rows: Iterable[Sequence],
    element_type: str = "bigint",
    tasks: int = 3,
) -> DataFrame:
    """Build an embeddings DataFrame from ``(id, vector)`` rows and add ``CONFLICTING_COLUMNS``."""
    df = create_literal_table(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    ).repartition(tasks)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("other")))


def write_embeddings(
    spark: SparkSession, directory: Path, rows: Iterable[Sequence]
) -> str:
    vectors(spark, rows, "float").write.parquet(str(directory / "embeddings.parquet"))
    return str(directory)


def make_edge_case_rows(dim: int) -> list[tuple]:
    """Return valid vectors followed by edge cases: invalid vectors, null/duplicate/extreme ids, ties and a zero vector."""
    valid_vectors = np.random.default_rng(dim).normal(0, 0.125, (45, dim)).tolist()
    invalid_vectors = [
        [value, *valid_vectors[0][1:]]
        for value in (None, math.nan, math.inf, -math.inf)
    ]
    return [
        *enumerate(valid_vectors[:41]),
        *zip(range(100, 200, 20), [None, *invalid_vectors]),
        (None, None),
        (None, valid_vectors[41]),
        *[(200, valid_vectors[42])] * 2,
        *((vec_id, valid_vectors[20]) for vec_id in range(201, 231)),
        (-(2**63), valid_vectors[43]),
        (2**63 - 1, valid_vectors[44]),
        (-20, [0.0] * dim),
    ]


def read_quantised_rows(input_dir: str, scale: int, offset: int = 0) -> list[tuple]:
    """Read the valid embeddings in ``input_dir`` and quantise them to Python integers."""
    table = pq.read_table(
        f"{input_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
    )
    return [
        (vec_id, [math.floor(scale * value) + offset for value in vector])
        for vec_id, vector in zip(*table.to_pydict().values())
        if vector is not None
        and all(value is not None and math.isfinite(value) for value in vector)
    ]


def make_clustered_vectors(
    count: int, dim: int, centres: int, spread: float
) -> np.ndarray:
    rng = np.random.default_rng(count)
    assigned_centroids = rng.normal(0, 100, (centres, dim))[
        rng.integers(centres, size=count)
    ]
    return (assigned_centroids + rng.normal(0, spread, (count, dim))).astype(np.int64)
