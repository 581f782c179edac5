import numpy as np
import pytest

from tests.support import assert_rows
from tractwise.operators import peers
from tractwise.operators.peers import find_nearest_peers
from tractwise.operators.point_search import (
    KDTreePartitioner,
    Points,
    find_nearest_neighbours,
)

SCHEMA = "id bigint, group string, point array<double>"


def brute_force(coordinates: np.ndarray, groups: np.ndarray, k: int) -> list[tuple]:
    sq_distances = np.square(coordinates[:, None] - coordinates).sum(axis=2)
    return [
        (query, rank, int(neighbour), float(np.sqrt(sq_distances[query, neighbour])))
        for query, order in enumerate(np.argsort(sq_distances, axis=1, kind="stable"))
        for rank, neighbour in enumerate(
            order[groups[order] != groups[query]][:k], start=1
        )
    ]


def generate_points(distribution: str, count: int) -> Points:
    rng = np.random.default_rng(count)
    coordinates = rng.standard_t(3, (count, 3))
    groups = rng.integers(1, 30, count)
    if distribution == "ties":
        coordinates = coordinates.round()
        coordinates[::3] = 0
    elif distribution == "hot group apart":
        coordinates[::3], groups[::3] = 0.1 * coordinates[::3] + 50, 0
    elif distribution == "few others":
        groups[2:] = 0
    return Points(coordinates, groups)


DISTRIBUTIONS = ["heavy tails", "ties", "hot group apart", "few others"]


@pytest.mark.parametrize("kind", DISTRIBUTIONS)
def test_local_neighbour_search_matches_brute_force(kind):
    points = generate_points(kind, 1_500)
    neighbours, sq_distances = find_nearest_neighbours(points, points, 4)
    actual = [
        (*idx, neighbours[idx], np.sqrt(sq_distances[idx]))
        for idx in zip(*np.nonzero(np.isfinite(sq_distances)))
    ]
    assert [(query, rank + 1, *rest) for query, rank, *rest in actual] == brute_force(
        *points, 4
    )


def test_candidate_cells_contain_all_points_within_radius():
    coordinates = generate_points("ties", 400).coordinates
    partitioner = KDTreePartitioner(coordinates[:64], depth=4)
    candidate_pairs = set(zip(*partitioner.within(coordinates, np.full(400, 2.0))))
    cell_ids = partitioner.homes(coordinates)
    queries, neighbours = np.nonzero(
        np.square(coordinates[:, None] - coordinates).sum(axis=2) <= 2
    )
    assert set(zip(queries, cell_ids[neighbours])) <= candidate_pairs


@pytest.mark.parametrize("kind", DISTRIBUTIONS[1:])
def test_peers_match_brute_force_with_bounded_cell_visits(table, monkeypatch, kind):
    original_search = peers._search_cells
    visit_dfs = []
    monkeypatch.setattr(
        peers,
        "_search_cells",
        lambda df, *args: visit_dfs.append(df) or original_search(df, *args),
    )
    points = generate_points(kind, 900)
    rows = [
        (n, f"g{group}", point)
        for n, (point, group) in enumerate(
            zip(points.coordinates.tolist(), points.groups)
        )
    ]
    assert_rows(
        find_nearest_peers(table(SCHEMA, rows), 3, cell_points=6),
        brute_force(*points, 3),
    )
    assert sum(df.count() for df in visit_dfs) < 40 * len(rows)


@pytest.mark.parametrize(
    "rows", [[], [(1, "a", [0.0]), (2, "a", [1.0])]], ids=["no points", "one group"]
)
def test_returns_no_peers_without_other_groups(table, rows):
    assert_rows(find_nearest_peers(table(SCHEMA, rows), 5), [])
