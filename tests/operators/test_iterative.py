"""Test the iterative operators against brute-force implementations, in both single-block and multi-block runs."""

import random
from collections import defaultdict

import pytest

from tests.support import assert_rows
from tractwise.operators.graphs import connected_components, find_nearest_roots
from tractwise.operators.raking import rake

EDGE_SCHEMA = "source string, target string"


def random_edges(num_nodes: int, num_edges: int, seed: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (f"n{rng.randrange(num_nodes)}", f"n{rng.randrange(num_nodes)}")
        for _ in range(num_edges)
    ]


def shortest_paths(edges, roots) -> dict[str, tuple[int, str]]:
    best = {root: (0, root) for root in roots}
    for _ in edges:
        for source, target in edges:
            if source in best:
                path = (best[source][0] + 1, best[source][1])
                best[target] = min(best.get(target, path), path)
    return best


@pytest.mark.parametrize("plain_passes", [0, 1000])
def test_find_nearest_roots(table, plain_passes):
    edges = random_edges(70, 130, seed=3)
    roots = ["n1", "n2", "n30", "isolated"]
    result_df = find_nearest_roots(
        table(EDGE_SCHEMA, edges),
        table("node string", [[root] for root in roots]),
        plain_passes,
    )
    assert_rows(
        result_df,
        [(node, *path) for node, path in shortest_paths(edges, roots).items()],
    )


def test_find_nearest_roots_has_no_depth_limit(table):
    chain = [(f"{step:05d}", f"{step + 1:05d}") for step in range(5000)]
    result_df = find_nearest_roots(
        table(EDGE_SCHEMA, chain), table("node string", [["00000"]]), plain_passes=2
    )
    assert_rows(result_df, [(f"{step:05d}", step, "00000") for step in range(5001)])


@pytest.mark.parametrize("block_edges", [40, 10_000])
def test_connected_components(table, block_edges):
    chain_nodes = [f"c{number}" for number in random.Random(4).sample(range(150), 150)]
    star_edges = [("hub", f"s{number}") for number in range(100)]
    edges = [
        *random_edges(200, 110, seed=5),
        *zip(chain_nodes, chain_nodes[1:]),
        *star_edges,
        ("loop", "loop"),
    ]
    expected = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = [group for group in expected if group & edge]
        expected = [group for group in expected if not group & edge] + [
            edge.union(*overlapping)
        ]

    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        table(EDGE_SCHEMA, edges), block_edges
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


@pytest.mark.parametrize("max_cells_per_task", [0, 20, 1000])
def test_raking(table, max_cells_per_task):
    rng = random.Random(6)
    cells = [
        (
            name,
            f"row {row}",
            f"column {column}",
            rng.randrange(1, 50),
            100 + 7 * row,
            200 + 31 * column + num_rows,
        )
        for name, num_rows in (("large", 12), ("small", 3), ("single", 1))
        for row in range(num_rows)
        for column in range(4)
        if rng.random() < 0.8
    ]
    estimates = [cell[3] for cell in cells]
    for key_idx, target_idx in [(1, 4), (2, 5)] * 3:
        marginals = defaultdict(float)
        for cell, estimate in zip(cells, estimates):
            marginals[cell[0], cell[key_idx]] += estimate
        estimates = [
            estimate * cell[target_idx] / marginals[cell[0], cell[key_idx]]
            for cell, estimate in zip(cells, estimates)
        ]

    schema = "`table` string, row string, `column` string, seed bigint, row_target bigint, column_target bigint"
    fitted_df = rake(
        table(schema, cells), sweeps=3, max_cells_per_task=max_cells_per_task
    )
    assert_rows(
        fitted_df, [(*cell[:4], estimate) for cell, estimate in zip(cells, estimates)]
    )


def test_distributed_raking_has_no_column_limit(spark):
    cells_df = spark.range(20_002).selectExpr(
        "'t' table",
        "id % 2 row",
        "id DIV 2 column",
        "1 seed",
        "1 + 2 * row row_target",
        "8 column_target",
    )
    fitted_df = rake(cells_df, sweeps=1, max_cells_per_task=0)
    assert_rows(fitted_df.groupBy("row").avg("estimate"), [(0, 2.0), (1, 6.0)])
