"""Exact substring deduplication (Lee et al., "Deduplicating Training Data Makes Language Models Better", 2022).

Most of a corpus is not duplicated, so a first pass counts the anchors of all windows. Only passages whose anchors occur
at least twice are added, in batches, to the :class:`SuffixIndex`, which finds the exact matches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tractwise.llm.blocks import (
    TextBlock,
    binary_array,
    batch_by_size,
    list_array,
    mix64,
    lengths_to_offsets,
    run_start_mask,
    iter_text_blocks,
)
from tractwise.llm.documents import (
    DOCUMENT_KEY,
    with_document_key,
    get_shuffle_partitions,
    stored,
    materialise_result,
)
from tractwise.llm.suffix_arrays import MAX_WINDOW, MIN_WINDOW, find_anchors
from tractwise.llm.suffix_index import SuffixIndex

_MAX_HOT_ANCHORS = 250_000
_RESULT_SCHEMA = "n_bytes bigint, n_removed bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary"
# A byte range is packed into one 64-bit integer: start in the high 32 bits, stop in the low 32 bits.
_HALF_BITS = 32
_LOW_HALF_MASK = (1 << _HALF_BITS) - 1


def _merge_ranges(
    text_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping ranges per text. Return each merged range's first input index and its stop."""
    order = np.argsort(text_indices << _HALF_BITS | starts)
    running_max_stop = np.maximum.accumulate(
        (text_indices << _HALF_BITS | stops)[order]
    )
    is_first = np.ones(len(order), bool)
    is_first[1:] = (text_indices << _HALF_BITS | starts)[order[1:]] > running_max_stop[
        :-1
    ]
    return order[is_first], running_max_stop[np.roll(is_first, -1)] & _LOW_HALF_MASK


def _drop_consecutive_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the first of each run of rows with the same document key within a batch."""
    for batch in batches:
        yield batch.filter(
            run_start_mask(batch["tie"].to_numpy())
            | run_start_mask(batch["id"].to_numpy())
        )


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[np.ndarray]:
    """Yield arrays with one row per anchor: its hash, its text's index and ``tie``, and its windows' byte range."""
    text_offset = 0
    for block, texts in iter_text_blocks(_drop_consecutive_duplicates(batches)):
        for anchors in find_anchors(texts, window):
            text_keys = (
                text_offset + anchors.owners,
                block["tie"].to_numpy()[anchors.owners],
            )
            offsets = texts.bounds[anchors.owners]
            yield np.column_stack(
                [
                    anchors.hashes.view(np.int64),
                    *text_keys,
                    anchors.starts - offsets,
                    anchors.stops - offsets,
                ]
            )
        text_offset += len(texts)


def _count_anchors(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate anchors in chunks: one row per distinct anchor, with its ``count`` and one occurrence's ``range``.

    Anchors that repeat within a chunk are already known duplicates and need not be co-located, so their ranges are
    emitted under synthetic anchors with count 0. This keeps a hot anchor from skewing the shuffle.
    """
    for chunk in batch_by_size(_extract_anchors(batches, window), 500_000):
        anchors, text_indices, ties, starts, stops = np.concatenate(chunk).T
        order = np.argsort(anchors)
        run_starts = np.flatnonzero(run_start_mask(anchors[order]))
        counts = np.diff(run_starts, append=len(order))
        unique_indices = order[run_starts]
        packed_ranges = starts[unique_indices] << _HALF_BITS | stops[unique_indices]
        yield pa.record_batch(
            {
                "anchor": anchors[unique_indices],
                "count": counts,
                "tie": ties[unique_indices],
                "range": packed_ranges,
            }
        )

        duplicates = order[np.repeat(counts > 1, counts)]
        first_indices, merged_stops = _merge_ranges(
            text_indices[duplicates], starts[duplicates], stops[duplicates]
        )
        ties = ties[duplicates[first_indices]]
        packed_ranges = starts[duplicates[first_indices]] << _HALF_BITS | merged_stops
        synthetic_anchors = mix64(ties + packed_ranges).view(np.int64)
        yield pa.record_batch(
            {
                "anchor": synthetic_anchors,
                "count": np.zeros_like(packed_ranges),
                "tie": ties,
                "range": packed_ranges,
            }
        )


def _find_shared_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Return the :func:`_count_anchors` rows of anchors that repeat in the corpus, with their ``total`` count."""
    # Sort so that a retried task emits the same rows.
    sorted_df = texts.select(*DOCUMENT_KEY, "text").sortWithinPartitions(DOCUMENT_KEY)
    counts_df = sorted_df.mapInArrow(
        partial(_count_anchors, window), "anchor long, count long, tie long, range long"
    )
    totals_df = counts_df.withColumn(
        "total", F.sum("count").over(Window.partitionBy("anchor"))
    )
    return stored(totals_df.filter((F.col("count") == 0) | (F.col("total") > 1)))


def _with_ranges(
    texts: DataFrame, ranges_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    return texts.join(
        ranges_df.groupBy(*join_keys).agg(F.collect_set("range").alias("ranges")),
        list(join_keys),
        "left",
    )


def _merged_spans(
    block: pa.RecordBatch, texts: TextBlock, whole_characters: bool = False
) -> tuple[np.ndarray, ...]:
    """Merge the block's ``ranges`` and return the text index, start and stop of each span, in sorted order."""
    text_indices = pc.list_parent_indices(block["ranges"]).to_numpy()
    packed_ranges = block["ranges"].flatten().to_numpy()
    offsets = texts.bounds[text_indices]
    sizes = np.diff(texts.bounds)[text_indices]
    starts = np.minimum(packed_ranges >> _HALF_BITS, sizes)
    stops = np.minimum(packed_ranges & _LOW_HALF_MASK, sizes)
    if whole_characters:
        is_continuation = np.append(texts.classes() & 0xC0 == 0x80, False)
        is_continuation[texts.bounds] = False
        for _ in range(3):
            starts = starts - is_continuation[offsets + starts]
            stops = stops + is_continuation[offsets + stops]
    first_indices, stops = _merge_ranges(text_indices, starts, stops)
    return text_indices[first_indices], starts[first_indices], stops


def _concat_slices(texts: TextBlock, starts: np.ndarray, stops: np.ndarray) -> bytes:
    return b"".join(
        texts.content[start:stop]
        for start, stop in zip(starts.tolist(), stops.tolist())
    )


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, texts in iter_text_blocks(_drop_consecutive_duplicates(batches)):
        text_indices, starts, stops = _merged_spans(block, texts)
        offsets = texts.bounds[text_indices]
        passages = binary_array(
            lengths_to_offsets(stops - starts),
            _concat_slices(texts, offsets + starts, offsets + stops),
        )
        yield pa.record_batch(
            {
                **{name: block[name].take(text_indices) for name in DOCUMENT_KEY},
                "start": starts,
                "text": passages,
            }
        )


def _remove_spans(
    whole_characters: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, texts in iter_text_blocks(batches):
        text_indices, starts, stops = _merged_spans(block, texts, whole_characters)
        offsets = texts.bounds[text_indices]
        sizes = np.diff(texts.bounds)
        n_removed = np.bincount(text_indices, stops - starts, len(texts)).astype(
            np.int64
        )
        remaining_bytes = _concat_slices(
            texts,
            np.append(0, offsets + stops),
            np.append(offsets + starts, len(texts.content)),
        )
        spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
        yield pa.record_batch(
            {
                "row": block["row"],
                "n_bytes": sizes,
                "n_removed": n_removed,
                "spans": list_array(
                    np.searchsorted(text_indices, np.arange(len(texts) + 1)), spans
                ),
                "kept": binary_array(
                    lengths_to_offsets(sizes - n_removed), remaining_bytes
                ),
            }
        )


def _find_repeated_ranges(
    texts: DataFrame, window: int, batches: int, shard_suffixes: int
) -> DataFrame:
    shared_anchors_df = _find_shared_anchors(texts, window)
    n_suffixes = shared_anchors_df.agg(F.zeroifnull(F.sum("count"))).first()[0]
    n_partitions = get_shuffle_partitions(texts.sparkSession)
    target_shard_size = min(shard_suffixes, max(n_suffixes / n_partitions, 1_000))
    hot_anchors_df = (
        shared_anchors_df.filter(F.col("total") > 2 * target_shard_size)
        .select("anchor", "total")
        .distinct()
    )
    hot_counts = dict(
        hot_anchors_df.orderBy(F.desc("total"), "anchor")
        .limit(_MAX_HOT_ANCHORS)
        .collect()
    )
    index = SuffixIndex(
        window,
        max(
            n_partitions,
            (n_suffixes + sum(hot_counts.values()) * window // 2) // shard_suffixes,
        ),
        hot_counts,
    )

    candidates_df = _with_ranges(texts.drop("row"), shared_anchors_df, ["tie"]).filter(
        F.isnotnull("ranges")
    )
    passages_df = stored(
        candidates_df.mapInArrow(
            _extract_passages, "id bigint, tie bigint, start bigint, text binary"
        )
    )
    match_dfs = [
        index.add(passages_df.filter(F.pmod("tie", batches) == batch_id))
        for batch_id in range(batches)
    ]
    return reduce(DataFrame.union, match_dfs).select(
        *DOCUMENT_KEY, (F.shiftleft("start", _HALF_BITS) + F.col("stop")).alias("range")
    )


def remove_repeats(
    docs: DataFrame,
    window: int = 100,
    whole_characters: bool = False,
    keep: Sequence[str] = ("doc_id",),
    batches: int = 4,
    shard_suffixes: int = 50_000,
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id`` (nulls last), then by offset within the document. Matches never cross document
    boundaries, may overlap, and are computed on the original input. Null text is treated as empty. Duplicate rows count
    as one document, so they do not match each other and all get the same result.

    Args:
        docs: The corpus.
        window: Minimum match length, in UTF-8 bytes.
        whole_characters: Extend removed spans to character boundaries, so that the remaining text is valid UTF-8.
        keep: Columns to pass through. Names that collide with a result column are ignored.
        batches: Number of batches used to build the index. More batches reduce peak local disk usage.
        shard_suffixes: Approximate number of suffixes per task. Each takes twice ``window`` bytes.

    Returns:
        One row per input row, with the ``keep`` columns, ``n_bytes``, ``n_removed``, ``spans`` (``start`` and ``stop``
        of each maximal removed span) and ``kept`` (the remaining bytes).
    """
    if not MIN_WINDOW <= window <= MAX_WINDOW:
        raise ValueError(f"The window must be {MIN_WINDOW} to {MAX_WINDOW} bytes long.")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    texts = with_document_key(
        docs, [name for name in keep if name.lower() not in result_schema.names]
    )
    ranges_df = materialise_result(
        docs.sparkSession,
        partial(_find_repeated_ranges, texts, window, batches, shard_suffixes),
    )
    joined_df = _with_ranges(texts, ranges_df, DOCUMENT_KEY).drop(*DOCUMENT_KEY)
    result_df = joined_df.mapInArrow(
        partial(_remove_spans, whole_characters),
        StructType([texts.schema["row"], *result_schema]),
    )
    return result_df.select("row.*", *result_schema.names)
