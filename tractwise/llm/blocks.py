"""Vectorised tokenising and hashing of text blocks with NumPy, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tractwise.functions.columns import quoted
from tractwise.llm.documents import text_or_empty

T = TypeVar("T")

# Small enough for a block's intermediate arrays to fit in the CPU cache.
BLOCK_BYTES = 1 << 18

# Byte-to-class lookup table for :meth:`TextBlock.runs`. Class 0 marks delimiters.
NON_SPACE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so every bit of the uint64 result depends on every input bit."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to one of ``2 ** bits`` buckets."""
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(offsets: np.ndarray, content: bytes) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class ByteSpans:
    """Byte ranges within a block, such as tokens. Text ``i`` has the spans ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class TextBlock:
    """The concatenated UTF-8 bytes of several texts. Text ``i`` is ``content[bounds[i]:bounds[i + 1]]``."""

    content: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBlock:
        """Build a block from a string or binary column without nulls."""
        _, offsets, content = (column := column.cast(pa.large_binary())).buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            content[bounds[0] : bounds[-1]].to_pybytes() if content else b"",
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lower(self) -> TextBlock:
        """Return a copy with only the ASCII letters lowercased."""
        return TextBlock(self.content.lower(), self.bounds)

    def classes(self, lookup_table: bytes | None = None) -> np.ndarray:
        """Map each byte through ``lookup_table``, or return the raw bytes if no table is given."""
        return np.frombuffer(
            self.content.translate(lookup_table) if lookup_table else self.content,
            np.uint8,
        )

    def runs(self, lookup_table: bytes) -> ByteSpans:
        """Return the maximal runs of bytes with the same non-zero class. Runs never cross text boundaries."""
        classes = self.classes(lookup_table)
        is_boundary = np.append(run_start_mask(classes), True)
        is_boundary[self.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        token_runs = np.flatnonzero(classes[boundaries[:-1]])
        starts = boundaries[token_runs]
        return ByteSpans(
            starts, boundaries[token_runs + 1], np.searchsorted(starts, self.bounds)
        )

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each full byte range, reading it in 8-byte chunks."""
        chunks = np.ndarray(
            len(self.content) + 1, "<u8", self.content + bytes(8), strides=1
        )
        lengths = stops - starts
        hashes = (
            mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        long_spans = np.flatnonzero(lengths > 8)
        if len(long_spans):
            tail_counts = (lengths[long_spans] - 1) // 8
            span_ids = np.repeat(long_spans, tail_counts)
            byte_offsets = 8 * concat_ranges(1, tail_counts)
            tail_chunks = (
                chunks[starts[span_ids] + byte_offsets]
                & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
            )
            hashes[long_spans] += np.add.reduceat(
                mix64(tail_chunks ^ mix64(byte_offsets)),
                lengths_to_offsets(tail_counts)[:-1],
            )
        return hashes


def batch_by_size(
    items: Iterable[T], limit: int, size_fn: Callable[[T], int] = len
) -> Iterator[list[T]]:
    """Group consecutive items into batches, yielding each as soon as its total size reaches ``limit``."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size_fn(item)
        if total_size >= limit:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """Split batches with a ``text`` column into blocks of whole rows, each at most ``block_bytes`` plus one text."""
    for batch in batches:
        starts = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        boundaries = [
            *np.flatnonzero(run_start_mask(starts // block_bytes)),
            len(batch),
        ]
        for start, stop in zip(boundaries, boundaries[1:]):
            block = batch[start:stop]
            yield block, TextBlock.of(block["text"])


def map_texts(
    docs: DataFrame,
    kernel: Callable[[TextBlock], Mapping],
    schema: str,
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Apply ``kernel`` to each text block and return ``keep_cols`` plus the computed ``schema`` columns for each row.

    A computed column replaces a passthrough column of the same name. No shuffle is needed.
    """
    computed_schema = StructType.fromDDL(schema)
    passthrough_cols = [
        quoted(name) for name in keep_cols if name.lower() not in computed_schema.names
    ]
    input_df = docs.select(
        text_or_empty().alias("text"), F.struct(*passthrough_cols).alias("_row")
    )
    output_schema = StructType([input_df.schema["_row"], *computed_schema])
    arrow_schema = to_arrow_schema(output_schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in iter_text_blocks(batches):
            yield pa.RecordBatch.from_pydict(
                {"_row": block["_row"], **kernel(texts)}, arrow_schema
            )

    return input_df.mapInArrow(apply_kernel, output_schema).select(
        "_row.*", *computed_schema.names
    )
