"""64-bit word shingle hashes, and a global shingle ordering that sorts rare shingles first."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tractwise.llm.blocks import (
    NON_SPACE_TABLE,
    TextBlock,
    hash_to_bucket,
    batch_by_size,
    list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    iter_text_blocks,
)
from tractwise.llm.documents import text_or_empty

# The frequency table holds the word hash buckets, followed by the shingle hash buckets.
_WORD_BITS, _SHINGLE_BITS = 19, 22
_WORD_BUCKETS = 1 << _WORD_BITS
_TOTAL_BUCKETS = _WORD_BUCKETS + (1 << _SHINGLE_BITS)
# Buckets are assigned to slices round-robin to avoid skew, since word buckets are much denser than shingle buckets.
_NUM_SLICES = 256
_SHINGLE_BATCH_SIZE = 2_000_000


class Shingles(NamedTuple):
    """The shingles of a block of texts, including duplicates. The shingles of text ``i`` start at ``offsets[i]``.

    Each text's ``words`` are zero-padded, so a non-blank text with fewer than ``width`` words still has one shingle.
    """

    words: np.ndarray
    firsts: np.ndarray
    width: int
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBlock, width: int) -> Shingles:
        texts = texts.lower()
        word_spans = texts.runs(NON_SPACE_TABLE)
        counts = np.diff(word_spans.offsets)
        padded_offsets = word_spans.offsets + (width - 1) * np.arange(len(texts) + 1)
        word_hashes = np.zeros(padded_offsets[-1], np.uint64)
        word_hashes[concat_ranges(padded_offsets[:-1], counts)] = texts.hashes(
            word_spans.starts, word_spans.stops
        )
        rolling_hashes = mix64(word_hashes)
        for step in range(1, width):
            rolling_hashes = mix64(rolling_hashes[:-1] + word_hashes[step:])
        counts = np.maximum(counts - width + 1, counts > 0)
        shingle_starts = concat_ranges(padded_offsets[:-1], counts)
        return cls(
            word_hashes,
            shingle_starts,
            width,
            rolling_hashes[shingle_starts],
            lengths_to_offsets(counts),
        )

    def mean_of_words(self, table: np.ndarray) -> np.ndarray:
        """Return, for each shingle, the mean of its words' entries in the uint8 ``table``, scaled by 4."""
        prefix_sums = lengths_to_offsets(table[hash_to_bucket(self.words, _WORD_BITS)])
        return (
            4
            * (prefix_sums[self.width :] - prefix_sums[: -self.width])[self.firsts]
            // self.width
        )

    def distinct(self, values: np.ndarray) -> list[np.ndarray]:
        """Return the sorted, deduplicated shingle ``values`` of each text."""
        sorted_per_text = (
            np.sort(values[start:stop])
            for start, stop in zip(self.offsets, self.offsets[1:])
        )
        return [
            text_values[run_start_mask(text_values)] for text_values in sorted_per_text
        ]


def _log_scale_counts(counts: np.ndarray) -> np.ndarray:
    return (4 * np.log2(1 + counts, dtype=np.float32)).astype(np.uint8)


def _count_frequent(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's counts of all words and of repeated shingles made of rare words, grouped by table slice."""
    counts = np.zeros(_TOTAL_BUCKETS, np.int32)
    blocks = (Shingles.of(texts, width) for _, texts in iter_text_blocks(batches))
    for block_batch in batch_by_size(
        blocks, _SHINGLE_BATCH_SIZE, lambda block: len(block.words)
    ):
        for block in block_batch:
            np.add.at(counts, hash_to_bucket(block.words, _WORD_BITS), np.int32(1))
        word_table = _log_scale_counts(counts[:_WORD_BUCKETS])
        scores = np.concatenate(
            [block.mean_of_words(word_table).astype(np.int16) for block in block_batch]
        )
        if len(scores):
            rare_hashes = np.sort(
                np.concatenate([block.hashes for block in block_batch])[
                    scores <= np.median(scores)
                ]
            )
            np.add.at(
                counts,
                _WORD_BUCKETS
                + hash_to_bucket(
                    rare_hashes[~run_start_mask(rare_hashes)], _SHINGLE_BITS
                ),
                np.int32(1),
            )
    slice_ids, positions = np.nonzero(counts.reshape(-1, _NUM_SLICES).T)
    buckets = (positions * _NUM_SLICES + slice_ids).astype(np.int32)
    slice_starts = np.flatnonzero(run_start_mask(slice_ids))
    offsets = np.append(slice_starts, len(buckets))
    list_cols = {
        "cells": list_array(offsets, buckets),
        "counts": list_array(offsets, counts[buckets]),
    }
    yield pa.record_batch(
        {"slice": slice_ids[slice_starts].astype(np.int32), **list_cols}
    )


def _sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_TOTAL_BUCKETS, np.int64)
    slice_ids = set()
    for batch in batches:
        np.add.at(
            counts,
            batch["cells"].flatten().to_numpy(),
            batch["counts"].flatten().to_numpy().astype(np.int64),
        )
        slice_ids.update(batch["slice"].to_pylist())
    for slice_id in slice_ids:
        slice_counts = counts[slice_id::_NUM_SLICES]
        yield pa.record_batch(
            {
                "slice": [slice_id],
                "magnitudes": [_log_scale_counts(slice_counts).tobytes()],
            }
        )


def build_frequency_table(docs: DataFrame, width: int) -> np.ndarray:
    """Build a fixed-size table (under 5 MB) of approximate log-scaled frequencies across all texts.

    :func:`rarity_keys` gives a valid ordering with any table; an accurate one sorts common phrases and boilerplate last.
    """
    texts_df = docs.select(text_or_empty().alias("text"))
    counts_df = texts_df.mapInArrow(
        partial(_count_frequent, width),
        "slice int, cells array<int>, counts array<int>",
    )
    table = np.zeros(_TOTAL_BUCKETS, np.uint8)
    slices_df = counts_df.repartition("slice").mapInArrow(
        _sum_slices, "slice bigint, magnitudes binary"
    )
    for slice_id, log_counts in slices_df.collect():
        table[slice_id::_NUM_SLICES] = np.frombuffer(log_counts, np.uint8)
    # Subtract the median, which is the collision noise from hashing a large corpus into a small table.
    shingle_table = table[_WORD_BUCKETS:]
    shingle_table[:] = (
        shingle_table - np.minimum(shingle_table, int(np.median(shingle_table)))
    ) // 4
    return table


def rarity_keys(shingles: Shingles, table: np.ndarray) -> np.ndarray:
    """Return a sort key for each shingle that orders by shingle frequency, then mean word frequency, then hash."""
    shingle_freqs = table[
        _WORD_BUCKETS + hash_to_bucket(shingles.hashes, _SHINGLE_BITS)
    ].astype(np.int64)
    return (
        shingle_freqs << 57
        | shingles.mean_of_words(table) << 47
        | hash_to_bucket(shingles.hashes, 47)
    )
