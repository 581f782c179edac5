import hashlib

import numpy as np
import pytest

from tests.llm.embeddings import (
    make_clustered_vectors,
    make_edge_case_rows,
    read_quantised_rows,
    vectors,
    write_embeddings,
)
from tests.support import assert_rows, data_dir, get_physical_plan
from tractwise.llm.clustering import (
    ApproximationFile,
    CentroidAssigner,
    QuantisationGrid,
    cluster_vectors,
)
from tractwise.llm.embedding_queries import embedding_clusters


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def squared_distances(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.square(matrix[:, None] - centroids).sum(axis=2)


def brute_force(
    rows: list[tuple], num_clusters: int, num_iterations: int, seed: int
) -> list[tuple]:
    if not rows:
        return []
    rows = sorted(rows, key=lambda row: (row[0] is None, sha256(f"{seed}:{row[0]}")))
    matrix = np.array([vector for _, vector in rows])
    centroids = matrix[:num_clusters].copy()
    for _ in range(num_iterations):
        nearest = squared_distances(matrix, centroids).argmin(axis=1)
        for cluster in set(nearest):
            centroids[cluster] = (
                matrix[nearest == cluster].sum(axis=0) // (nearest == cluster).sum()
            )
    nearest, min_distances = squared_distances(matrix, centroids).argmin(
        axis=1
    ), squared_distances(matrix, centroids).min(axis=1)
    checksums = [
        sha256(",".join(map(str, centroid))) for centroid in centroids.tolist()
    ]
    return [
        (
            vec_id,
            cluster,
            distance,
            int(min_distances[nearest == cluster].sum()),
            int(min_distances.sum()),
            checksums[cluster],
        )
        for (vec_id, _), cluster, distance in zip(
            rows, nearest.tolist(), min_distances.tolist()
        )
    ]


@pytest.mark.parametrize("bits", [1, 3, 8])
def test_bounds_contain_exact_distances_and_never_assign_wrong_centroid(bits):
    rng = np.random.default_rng(bits)
    boundaries = np.sort(rng.integers(0, 41, (11, 2**bits + 1)))
    boundaries[:, 0], boundaries[:, -1] = 0, 40
    grid = QuantisationGrid(np.zeros(11, int), boundaries, bits)
    matrix = rng.integers(0, 40, (2_000, 11))
    centroids = np.vstack([rng.integers(-10, 50, (4, 11)), matrix[0], matrix[0]])
    approximations = grid.approximate(matrix)
    assigner = CentroidAssigner(grid, centroids)
    assert approximations.shape == (2_000, 2 * bits)

    exact = squared_distances(matrix, centroids) - squared_distances(
        matrix, np.sort(centroids, axis=0)[3:4]
    )
    lower_bounds, upper_bounds = assigner.intervals(grid.cells(approximations))
    assignments = assigner.certain(grid.cells(approximations))
    assert (lower_bounds <= exact).all() and (exact <= upper_bounds).all()
    assert ((assignments < 0) | (assignments == exact.argmin(axis=1))).all()


def test_well_separated_clusters_fetch_few_full_vectors(spark):
    rows = list(
        enumerate(make_clustered_vectors(1_500, 20, centres=12, spread=15).tolist())
    )
    _, assignments_df = cluster_vectors(
        vectors(spark, rows), clusters=5, rounds=4, seed=1
    )
    assert_rows(
        assignments_df.drop("overlapped"),
        [row[:3] for row in brute_force(rows, 5, 4, 1)],
    )
    assert assignments_df.filter(
        "overlapped"
    ).count() < 150 and "Exchange" not in get_physical_plan(assignments_df)


def test_ties_duplicates_and_short_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [
        (n, rng.integers(-3, 0, n % 4).tolist() if n % 3 else [-1, -1])
        for n in range(300)
    ]
    padded_rows = [
        (vec_id, vector + [0] * (3 - len(vector))) for vec_id, vector in rows
    ]
    _, assignments_df = cluster_vectors(
        vectors(spark, rows, "int"), clusters=9, rounds=5, bits=1
    )
    assert_rows(
        assignments_df.drop("overlapped"),
        [row[:3] for row in brute_force(padded_rows, 9, 5, 0)],
    )


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(64), make_edge_case_rows(64)[:3], []], ids=len
)
def test_job_matches_brute_force_on_edge_cases(spark, tmp_path, rows):
    input_dir = write_embeddings(
        spark, tmp_path, [*rows, (300, []), (301, [0.5] * 63), (302, [0.5] * 65)]
    )
    valid_rows = [
        row for row in read_quantised_rows(input_dir, 1_024) if len(row[1]) == 64
    ]
    assert_rows(embedding_clusters(spark, input_dir), brute_force(valid_rows, 8, 10, 3))


def test_job_matches_brute_force(spark):
    result_df = embedding_clusters(spark, data_dir("sf0.1"))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert_rows(
        result_df, brute_force(read_quantised_rows(data_dir("sf0.1"), 1_024), 8, 10, 3)
    )


def test_rejects_distances_that_overflow_int64(spark):
    with pytest.raises(ValueError, match="64 bits"):
        ApproximationFile(vectors(spark, [(1, [2**62]), (2, [-(2**62)])]))
