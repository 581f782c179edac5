"""Kernels for the iterative operators, each processing one Arrow block of bounded size.

Running many iterations on a block in memory avoids a Spark pass over the data per iteration. This module is pickled by
value, so executors need NumPy and PyArrow but not this package.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def in_blocks(
    kernel: Callable[[pa.Table], pa.Table],
    block_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply ``kernel`` to a partition in consecutive blocks of at most ``block_rows`` rows."""
    buffer = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
        while len(buffer) >= block_rows:
            yield from kernel(buffer[:block_rows]).to_batches()
            buffer = buffer[block_rows:]
    if buffer:
        yield from kernel(buffer).to_batches()


def _dictionary_encode(*columns: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Concatenate and dictionary-encode the columns, returning the indices and the dictionary of distinct values."""
    encoded = pa.concat_arrays(
        [chunk for column in columns for chunk in column.chunks]
    ).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def union_components(roots: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Merge the components connected by the given edges (union-find) and return the updated roots.

    ``roots`` maps each node to the lowest node in its component. ``endpoints`` has two rows and one column per edge.
    """
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        endpoint_roots = roots[endpoints]
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def contract_block(edges: pa.Table) -> pa.Table:
    """Map each ``node`` in ``edges`` to its ``leader``, the node with the lowest ``rank`` in its connected component."""
    endpoints, nodes = _dictionary_encode(edges["source"], edges["target"])
    ranks = np.empty(len(nodes), np.int64)
    ranks[endpoints] = np.concatenate([edges["source_rank"], edges["target_rank"]])
    rank_order = np.argsort(ranks)
    nodes = nodes.take(rank_order)
    ranks = ranks[rank_order]
    endpoints = np.argsort(rank_order)[endpoints].reshape(2, -1)

    roots = union_components(np.arange(len(nodes)), endpoints)
    return pa.table({"node": nodes, "leader": nodes.take(roots), "rank": ranks[roots]})


def rake_table(cells: pa.Table, num_iterations: int) -> pa.Table:
    """Run iterative proportional fitting on one complete two-way table and add the ``estimate`` for each cell."""
    margins = [
        (_dictionary_encode(cells[axis])[0], cells[f"{axis}_target"].to_numpy())
        for axis in ("row", "column")
    ]
    estimate = cells["seed"].to_numpy().astype(float)
    for _ in range(num_iterations):
        for margin_indices, target in margins:
            estimate *= target / np.bincount(margin_indices, estimate)[margin_indices]
    return cells.select(["table", "row", "column", "seed"]).append_column(
        "estimate", pa.array(estimate)
    )
