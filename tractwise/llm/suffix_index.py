"""A sharded, incremental suffix array index based on the logarithmic method (Bentley and Saxe, 1980).

Level ``n`` is either empty or holds the suffixes of ``2 ** n`` batches. Each new batch gets its own suffix array, which
is merge-scanned against every level for long matches and then inserted as level 0. As in a binary counter, two levels
of equal rank merge into the next, so each suffix is rewritten O(log batches) times. Levels are tables in shared
storage. They are co-partitioned into shards by anchor hash, and each task processes the same shard of every level.

A hot anchor, such as one in a line shared by a third of the corpus, would skew its shard. Its suffixes are therefore
salted into groups of bounded size, and each group's distinct windows are sharded by the hash of the entire window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm import suffix_arrays as arrays
from tractwise.llm.blocks import (
    TextBlock,
    binary_array,
    batch_by_size,
    mix64,
    run_start_mask,
    iter_text_blocks,
)
from tractwise.llm.documents import DOCUMENT_KEY, stored
from tractwise.runtime import create_literal_table

_SUFFIX_CHUNK_SIZE = 2_048
_MAX_BUFFERED_SUFFIXES = 50_000
_SUFFIXES_PER_ROW = 32
# Flipping the sign bit makes the byte-wise order of signed integers match their numeric order.
_SIGN_BIT = np.uint64(1 << 63)
_ROWS_SCHEMA = "shard bigint, suffixes binary"
_LEVELS_SCHEMA = f"{_ROWS_SCHEMA}, level int"
_SETTINGS_SCHEMA = (
    "window int, shards bigint, hot_anchors array<bigint>, levels array<int>"
)
_RESULT_SCHEMA = f"{_ROWS_SCHEMA}, id bigint, tie bigint, start bigint, stop bigint"


def _iter_suffix_chunks(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the sampled suffixes of the passages and their anchor hashes, in chunks of bounded size."""
    for block, texts in iter_text_blocks(batches):
        for segment in arrays.find_anchors(texts, window):
            for offset in range(0, len(segment.owners), _SUFFIX_CHUNK_SIZE):
                anchors = arrays.Anchors(
                    *(
                        values[offset : offset + _SUFFIX_CHUNK_SIZE]
                        for values in segment
                    )
                )
                suffixes = arrays.extract_suffixes(texts, anchors, window)
                for name in DOCUMENT_KEY:
                    suffixes[name] = (
                        block[name].to_numpy().view(np.uint64)[anchors.owners]
                        ^ _SIGN_BIT
                    )
                suffixes["start"] = (
                    anchors.places
                    + (block["start"].to_numpy() - texts.bounds[:-1])[anchors.owners]
                )
                yield suffixes, anchors.hashes


def _concat_suffixes(chunks: Iterable[np.ndarray], window: int) -> np.ndarray:
    return np.frombuffer(
        b"".join(chunk.tobytes() for chunk in chunks), arrays.suffix_dtype(window)
    )


def _with_window_hashes(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bounds = windows["after"].shape[1] * np.arange(len(windows) + 1)
    return windows, TextBlock(windows["after"].tobytes(), bounds).hashes(
        bounds[:-1], bounds[1:]
    )


def _route_suffixes(
    batches: Iterator[pa.RecordBatch], window: int, hot: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield suffixes with the hashes that determine their shards.

    Hot suffixes from the same bounded group of input share a salt, so those with the same anchor are co-located. Only
    the earliest occurrence of each window in a group then needs to be compared with other groups.
    """
    window_buffer = _concat_suffixes([], window)
    hot_counts = np.zeros(len(hot), np.int64)
    salt = np.uint64(0)
    for suffixes, hashes in _iter_suffix_chunks(batches, window):
        hot_indices = np.searchsorted(hot, hashes)
        is_hot = np.searchsorted(hot, hashes, "right") > hot_indices
        if not len(window_buffer):
            salt = suffixes["tie"][0] ^ suffixes["start"][0]
        yield suffixes, np.where(is_hot, mix64(hashes + salt), hashes)
        if is_hot.any():
            distinct_suffixes = arrays.deduplicate_suffixes(
                arrays.build_suffix_array(arrays.take(suffixes, is_hot))
            )
            window_buffer = arrays.merge(
                window_buffer,
                arrays.build_suffix_array(arrays.expand_to_windows(distinct_suffixes)),
            )
            np.add.at(hot_counts, hot_indices[is_hot], 1)
            if (
                max(len(window_buffer), hot_counts[hot_indices[is_hot]].max())
                > _MAX_BUFFERED_SUFFIXES
            ):
                yield _with_window_hashes(window_buffer)
                window_buffer, hot_counts[:] = _concat_suffixes([], window), 0
    yield _with_window_hashes(window_buffer)


def _rows(shards: np.ndarray, suffixes: np.ndarray) -> pa.RecordBatch:
    """Pack consecutive suffixes of the same shard into rows of at most ``_SUFFIXES_PER_ROW`` suffixes."""
    row_starts = np.flatnonzero(
        run_start_mask(shards) | (np.arange(len(shards)) % _SUFFIXES_PER_ROW == 0)
    )
    packed = binary_array(
        np.append(row_starts, len(shards)) * suffixes.itemsize, suffixes.tobytes()
    )
    return pa.record_batch(
        {"shard": shards[row_starts].astype(np.int64), "suffixes": packed}
    )


def _partition_suffixes(
    window: int, shards: int, hot: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunks in batch_by_size(
        _route_suffixes(batches, window, hot),
        _MAX_BUFFERED_SUFFIXES,
        lambda chunk: len(chunk[0]),
    ):
        suffixes, hashes = zip(*chunks)
        shard_ids = np.concatenate(hashes) % np.uint64(shards)
        order = np.argsort(shard_ids, kind="stable")
        yield _rows(
            shard_ids[order], arrays.take(_concat_suffixes(suffixes, window), order)
        )


def _unpack_suffixes(rows: pa.ChunkedArray, window: int) -> np.ndarray:
    return np.frombuffer(
        TextBlock.of(rows.combine_chunks()).content, arrays.suffix_dtype(window)
    )


def _matches_to_table(matches: arrays.Matches) -> pa.Table:
    key_columns = {
        name: (matches.suffixes[name] ^ _SIGN_BIT).view(np.int64)
        for name in DOCUMENT_KEY
    }
    start = matches.suffixes["start"].astype(np.int64)
    return pa.table(
        {**key_columns, "start": start - matches.before, "stop": start + matches.after}
    )


def _add_to_shard(
    window: int, target_level: int, shard_id: int, batch: pa.Table, levels: pa.Table
) -> pa.Table:
    """Merge a shard's batch and lower levels into ``target_level``. Return that level's rows, then the matches."""
    new_suffixes = arrays.build_suffix_array(
        _unpack_suffixes(batch["suffixes"], window)
    )
    matches = list(map(_matches_to_table, arrays.find_matches(new_suffixes)))
    merged = new_suffixes = arrays.deduplicate_suffixes(new_suffixes)
    for level in sorted(pc.unique(levels["level"]).to_pylist()):
        # Each row starts with its first suffix, so sorting the rows restores the suffix array's order.
        level_suffixes = _unpack_suffixes(
            levels.filter(pc.field("level") == level)["suffixes"].sort(), window
        )
        matches += map(
            _matches_to_table, arrays.merge_scan(level_suffixes, new_suffixes)
        )
        if level < target_level:
            merged = arrays.merge(level_suffixes, merged)
    level_rows = pa.table(_rows(np.full(len(merged), shard_id), merged))
    return pa.concat_tables([level_rows, *matches], promote_options="default")


class SuffixIndex:
    """An index of all substrings of ``window`` bytes in the batches added so far.

    Args:
        window: Minimum match length, in bytes.
        shards: Number of shards per level. Each task holds one shard, using about five bytes per byte of its text.
        hot_anchors: Hashes of anchors too frequent for one shard. They affect load balancing only, never the result.
    """

    def __init__(self, window: int, shards: int, hot_anchors: Iterable[int] = ()):
        self._window, self._shards = window, shards
        self._hot = np.sort(np.array(list(hot_anchors), np.int64).view(np.uint64))
        self.levels: dict[int, DataFrame] = {}

    def add(self, passages: DataFrame) -> DataFrame:
        """Index a batch and return the byte ranges found to duplicate an earlier occurrence.

        A passage consists of a document key, a ``start`` byte offset (0 for whole documents) and the ``text`` from that
        offset. Occurrences are ordered by key and then offset, so batches can be added in any order: a duplicate that
        arrives first is reported once its original is added. Ranges (key, ``start``, ``stop``) may overlap or be
        reported more than once. A passage that is added twice does not match itself.
        """
        window = self._window
        target_level = next(level for level in count() if level not in self.levels)
        # Sort so that a retried task assigns its suffixes to the same shards.
        sorted_df = passages.select(
            *DOCUMENT_KEY, F.col("start").cast("bigint"), "text"
        ).sortWithinPartitions(*DOCUMENT_KEY, "start")
        batch_df = sorted_df.mapInArrow(
            partial(_partition_suffixes, window, self._shards, self._hot), _ROWS_SCHEMA
        )

        def add_to_shard(
            key: tuple[pa.Scalar], new_rows: pa.Table, existing_rows: pa.Table
        ) -> pa.Table:
            return _add_to_shard(
                window, target_level, key[0].as_py(), new_rows, existing_rows
            )

        by_shard = batch_df.groupBy("shard").cogroup(
            self._all_levels(passages.sparkSession).groupBy("shard")
        )
        result_df = stored(by_shard.applyInArrow(add_to_shard, _RESULT_SCHEMA))
        self.levels = {
            level: level_df
            for level, level_df in self.levels.items()
            if level > target_level
        }
        self.levels[target_level] = result_df.filter(F.isnotnull("shard")).select(
            "shard", "suffixes"
        )
        return result_df.filter(F.isnull("shard")).select(
            *DOCUMENT_KEY, "start", "stop"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the index as Parquet, so that later crawls can be deduplicated against it without the original texts.

        The path must not already contain an index. Settings are written last, so a partial write cannot be loaded.
        """
        self._all_levels(spark).write.parquet(
            f"{path}/levels", partitionBy="level", compression="zstd"
        )
        settings = (
            self._window,
            self._shards,
            self._hot.view(np.int64).tolist(),
            sorted(self.levels),
        )
        create_literal_table(spark, [settings], _SETTINGS_SCHEMA).write.parquet(
            f"{path}/settings"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SuffixIndex:
        """Restore a saved index to resume indexing. Adding batches does not modify the saved files."""
        window, shards, hot_anchors, levels = (
            spark.read.schema(_SETTINGS_SCHEMA).parquet(f"{path}/settings").first()
        )
        levels_df = spark.read.schema(_LEVELS_SCHEMA).parquet(f"{path}/levels")
        index = cls(window, shards, hot_anchors)
        index.levels = {
            level: levels_df.filter(F.col("level") == level).drop("level")
            for level in levels
        }
        return index

    def _all_levels(self, spark: SparkSession) -> DataFrame:
        level_dfs = (
            level_df.withColumn("level", F.lit(level))
            for level, level_df in self.levels.items()
        )
        return reduce(
            DataFrame.union, level_dfs, create_literal_table(spark, [], _LEVELS_SCHEMA)
        )
