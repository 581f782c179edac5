"""Graph algorithms on edge list DataFrames."""

from __future__ import annotations

from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.operators import kernels
from tractwise.operators.joins import join_lookup
from tractwise.runtime import materialize_to_parquet

BLOCK_EDGES = 250_000
# A search that has not converged after this many passes is probably traversing long chains.
_SINGLE_HOP_PASSES = 16
# Cap jumps at 2 ** _MAX_DOUBLINGS hops, so that depths cannot overflow on a cycle.
_MAX_DOUBLINGS = 24


def _materialize_sorted(edges: DataFrame) -> DataFrame:
    return materialize_to_parquet(
        edges.repartitionByRange("source", "target").sortWithinPartitions(
            "source", "target"
        )
    )


def _select_successor_edges(edges: DataFrame) -> DataFrame:
    """Select each node's edge to the target with the lowest in-degree, which in a chain is the next node."""
    in_degrees = materialize_to_parquet(edges.groupBy("target").count())
    min_degree_target = F.min(F.struct("count", "target")).alias("to")
    successors = (
        join_lookup(edges, in_degrees, ["target"])
        .groupBy("source")
        .agg(min_degree_target)
    )
    return successors.select("source", "to.target", F.lit(1).alias("steps"))


def _double_jumps(jumps: DataFrame) -> DataFrame:
    """Compose each pair of consecutive jumps into one (pointer jumping). Assumes at most one jump per node."""
    first = jumps.toDF("source", "stop", "first_steps")
    second = jumps.toDF("stop", "target", "steps")
    return join_lookup(first, second, ["stop"]).selectExpr(
        "source", "target", "first_steps + steps AS steps"
    )


def find_nearest_roots(
    edges: DataFrame, roots: DataFrame, plain_passes: int = _SINGLE_HOP_PASSES
) -> DataFrame:
    """Find each node's nearest root with a multi-source breadth-first search of unlimited depth.

    Each pass joins the frontier to the edges and materialises only the nodes that are new or have a better path. Long
    searches also use pointer jumping: each further pass adds jumps of twice the length along the successor edges, so a
    chain needs only O(log n) passes. Jumps represent real paths, so they change the pass count but never the result.

    Args:
        edges: Directed edges, with node ids in ``source`` and ``target``.
        roots: The root ids, in a ``node`` column.
        plain_passes: The number of single-hop passes before pointer jumping starts.

    Returns:
        Each reachable ``node``, its minimum ``depth``, and the smallest ``root`` that reaches it at that depth.
    """
    edges = materialize_to_parquet(
        edges.select("source", "target").distinct().withColumn("steps", F.lit(1))
    )
    initial_path = F.struct(F.lit(0).alias("depth"), F.col("node").alias("root"))
    frontiers = [
        materialize_to_parquet(roots.select("node", initial_path.alias("path")))
    ]
    jumps = None
    for iteration in count():
        visited = reduce(DataFrame.union, frontiers)
        if frontiers[-1].isEmpty():
            return (
                visited.groupBy("node")
                .agg(F.min("path").alias("path"))
                .select("node", "path.*")
            )
        if iteration == plain_passes:
            jumps = materialize_to_parquet(_select_successor_edges(edges))
        if plain_passes <= iteration < plain_passes + _MAX_DOUBLINGS:
            jumps = materialize_to_parquet(_double_jumps(jumps))
            edges = edges.union(jumps)
        extended_path = F.struct(
            (F.col("path.depth") + F.col("steps")).alias("depth"), "path.root"
        )
        frontier_edges = edges.join(
            frontiers[-1].withColumnRenamed("node", "source"), "source"
        )
        candidates = frontier_edges.groupBy(F.col("target").alias("node")).agg(
            F.min(extended_path).alias("path")
        )
        not_improved = (F.col("node") == F.col("known_node")) & (
            F.col("path") >= F.col("known_path")
        )
        frontiers.append(
            materialize_to_parquet(
                candidates.join(
                    visited.toDF("known_node", "known_path"), not_improved, "anti"
                )
            )
        )


def _find_representatives(edges: DataFrame, seed: int, block_edges: int) -> DataFrame:
    """Map each node to a representative: the node with the lowest seeded hash connected to it within any one block."""
    ranked = edges.withColumns(
        {
            f"{endpoint}_rank": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in ("source", "target")
        }
    )
    id_type = edges.schema["source"].dataType.simpleString()
    contract_blocks = partial(kernels.in_blocks, kernels.contract_block, block_edges)
    candidates = ranked.mapInArrow(
        contract_blocks, f"node {id_type}, leader {id_type}, rank bigint"
    )
    return candidates.groupBy("node").agg(F.min_by("leader", "rank").alias("leader"))


def _relabel_nodes(df: DataFrame, col: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in ``col`` with its representative, if it has one."""
    joined = join_lookup(df, representatives.toDF(col, "_leader"), [col], "left")
    return joined.withColumn(col, F.coalesce("_leader", col)).select(df.columns)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    return _materialize_sorted(
        edges.select("source", "target")
        .filter(F.col("source") != F.col("target"))
        .distinct()
    )


def connected_components(edges: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Label each ``node`` that has an edge to another node with ``component``, an arbitrary node id from its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020): every
    pass merges each node into a pseudo-randomly chosen connected node. The graph shrinks by a constant factor per
    pass, so even a long chain spread across all blocks needs only O(log n) passes.

    Edges are stored sorted, so related nodes usually share a block, and each pass fully contracts every block.
    """
    edges = _simplify_edges(edges)
    pass_mappings = []
    while not edges.isEmpty():
        representatives = materialize_to_parquet(
            _find_representatives(edges, len(pass_mappings), block_edges)
        )
        pass_mappings.append(representatives)
        edges = _simplify_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "source", representatives),
                "target",
                representatives,
            )
        )

    # Compose the mappings in reverse order, so that each one is joined to a smaller table.
    components = pass_mappings.pop() if pass_mappings else edges
    for representatives in reversed(pass_mappings):
        components = _relabel_nodes(representatives, "leader", components)
    return components.toDF("node", "component")
