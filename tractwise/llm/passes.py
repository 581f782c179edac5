"""Tree aggregation for iterative algorithms. Each pass sums a fixed-shape array: a gradient, product or cluster totals."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Kernel = Callable[[pa.RecordBatch], np.ndarray]

_SCHEMA = "total binary"


def _sum_partition(
    kernel: Kernel, dtype: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batch_results = (kernel(batch) for batch in batches if len(batch))
    if (first := next(batch_results, None)) is not None:
        yield pa.record_batch(
            {"total": [sum(batch_results, first).astype(dtype).tobytes()]}
        )


def _merge_partial_sums(dtype: np.dtype, batch: pa.RecordBatch) -> np.ndarray:
    return sum(
        np.frombuffer(partial_sum.as_buffer(), dtype) for partial_sum in batch["total"]
    )


class TreeAggregator:
    """Computes array sums over a materialised DataFrame.

    Partial sums are merged on the executors, so the driver receives at most ``fan_in`` arrays and each task receives
    roughly as many.
    """

    def __init__(self, df: DataFrame, fan_in: int = 64):
        self.rows = df
        self._tasks = df.rdd.getNumPartitions()
        self._fan_in = fan_in

    def sum(
        self, kernel: Kernel, shape: int | tuple[int, ...], dtype: type = np.float64
    ) -> np.ndarray:
        """Return the sum of ``kernel`` over all record batches, or zeros if there are no rows."""
        partial_sums_df, num_partitions = (
            self.rows.mapInArrow(partial(_sum_partition, kernel, dtype), _SCHEMA),
            self._tasks,
        )
        while num_partitions > self._fan_in:
            num_partitions = -(-num_partitions // self._fan_in)
            partial_sums_df = partial_sums_df.repartition(num_partitions).mapInArrow(
                partial(_sum_partition, partial(_merge_partial_sums, dtype), dtype),
                _SCHEMA,
            )
        partial_sums = (
            np.frombuffer(row.total, dtype).reshape(shape)
            for row in partial_sums_df.collect()
        )
        return sum(partial_sums, np.zeros(shape, dtype))
