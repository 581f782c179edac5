"""Best-fit bin packing of pieces into sequences, preceded by the reduction procedure of Martello and Toth (1990).

The reduction fixes a sequence whenever a set of one to three pieces dominates, meaning it provably fills the sequence
at least as well as any other set containing its longest piece. Best-fit decreasing then packs the remaining pieces.

Pieces of equal length are interchangeable, so both steps operate on the length histogram, whose size depends on the
capacity rather than the corpus. They produce packing patterns, each used for a number of sequences. Spark assigns row
numbers in length order, and the row number alone determines a piece's placement. The packing is global, so
partitioning does not reduce its efficiency.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions.columns import (
    constant_array,
    count_at_most,
    evaluate_once,
    quoted,
)
from tractwise.llm.documents import stored, materialise_result
from tractwise.operators.ordering import number_rows


class PackingPattern(NamedTuple):
    """A layout shared by a number of ``sequences``. ``contents`` holds its (piece length, piece count) pairs."""

    sequences: int
    contents: tuple[tuple[int, int], ...]


def _find_dominant_set(candidates: np.ndarray, free_space: int) -> list[int] | None:
    """Return lengths that fill ``free_space`` at least as well as any others, or None if dominance cannot be proven.

    ``candidates`` holds the lengths that fit, in ascending order, with one entry per piece and at most three per length.
    """
    if not len(candidates):
        return []
    longest = int(candidates[-1])
    rest = candidates[:-1]
    if (
        longest == free_space
        or len(candidates) == 1
        or candidates[:2].sum() > free_space
    ):
        return [longest]
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None

    # At most two pieces fit. Pair each candidate with the longest earlier candidate that fits alongside it.
    pair_indices = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    if (candidates + candidates[pair_indices])[pair_indices >= 0].max() <= longest:
        return [longest]
    if pair_indices[-1] < 0:
        return None
    second = int(rest[pair_indices[-1]])
    longer = candidates[candidates > second]
    return (
        [longest, second] if len(longer) < 2 or longer[:2].sum() > free_space else None
    )


def reduce_instance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], dict[int, int]]:
    """Return patterns that belong to some optimal packing, and the length histogram of the remaining pieces.

    Removing pieces only removes alternatives, so a dominant set is applied as many times as the piece counts allow.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed_patterns, previous_count = [], -1
    while previous_count < len(fixed_patterns):
        previous_count = len(fixed_patterns)
        for length in np.flatnonzero(counts)[::-1].tolist():
            feasible_lengths = np.arange(capacity - length + 1)
            while counts[length]:
                candidates = np.repeat(
                    feasible_lengths,
                    np.minimum(
                        counts[feasible_lengths] - (feasible_lengths == length), 3
                    ),
                )
                dominant_set = _find_dominant_set(candidates, capacity - length)
                if dominant_set is None:
                    break
                contents = Counter([length, *dominant_set])
                num_sequences = int(
                    min(
                        counts[piece_length] // per_sequence
                        for piece_length, per_sequence in contents.items()
                    )
                )
                counts[list(contents)] -= num_sequences * np.array(
                    list(contents.values())
                )
                fixed_patterns.append(
                    PackingPattern(num_sequences, tuple(contents.items()))
                )
    return fixed_patterns, {
        length: int(counts[length]) for length in np.flatnonzero(counts).tolist()
    }


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each piece, longest first, to the sequence with the least free space that can hold it.

    That sequence remains the best fit for this length until no more fit, so identical sequences are filled in one step.
    """
    bins = [(capacity, PackingPattern(sum(histogram.values()), ()))]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, pattern = bins.pop(bisect_left(bins, (length,)))
            per_sequence = min(free_space // length, remaining)
            num_filled = min(pattern.sequences, remaining // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    PackingPattern(
                        num_filled, (*pattern.contents, (length, per_sequence))
                    ),
                ),
            )
            if num_filled < pattern.sequences:
                insort(
                    bins,
                    (
                        free_space,
                        PackingPattern(
                            pattern.sequences - num_filled, pattern.contents
                        ),
                    ),
                )
            remaining -= num_filled * per_sequence
    return [pattern for _, pattern in bins if pattern.contents]


def _assign_slots(patterns: list[PackingPattern]) -> tuple[list[int], list[list[int]]]:
    """Assign runs of piece row numbers, in ascending length order, to the patterns.

    Returns:
        The first row number of each run, and one slot per run: its first row number, first sequence id, pieces per
        sequence and starting offset.
    """
    runs, first_sequence = [], 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in pattern.contents:
            runs.append(
                (length, first_sequence, per_sequence, offset, pattern.sequences)
            )
            offset += length * per_sequence
        first_sequence += pattern.sequences
    slots, row_number = [], 0
    for _, first_sequence, per_sequence, offset, num_sequences in sorted(runs):
        slots.append([row_number, first_sequence, per_sequence, offset])
        row_number += per_sequence * num_sequences
    return [slot[0] for slot in slots], slots


def _compute_placements(df: DataFrame, capacity: int) -> DataFrame:
    """Return the ``sequence_id`` and ``offset`` for each ``handle`` (row id)."""
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )
    fixed_patterns, remaining = reduce_instance(histogram, capacity)
    run_starts, slots = _assign_slots(
        fixed_patterns + best_fit_decreasing(remaining, capacity)
    )

    numbered_df = number_rows(df, ["length", "doc_id", "piece"], "number", start=0)
    slot = F.get(
        constant_array(slots, "array<bigint>"),
        count_at_most(run_starts, "bigint", F.col("number")) - 1,
    )
    return numbered_df.withColumn("slot", evaluate_once(slot)).selectExpr(
        "handle",
        "slot[1] + (number - slot[0]) DIV slot[2] AS sequence_id",
        "slot[3] + (number - slot[0]) % slot[2] * length AS offset",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both contiguous from 0, to pieces with ``doc_id``, ``piece`` and ``length``.

    Existing columns with those two names are replaced. All others are passed through, materialised once and shuffled
    once: only the piece keys are sorted. Pieces of equal length are placed in id order, nulls last, and each duplicate
    row gets its own placement. A length that is null or outside 1 to ``capacity`` raises an error.
    """
    payload = F.struct(
        *(
            quoted(name)
            for name in pieces.columns
            if name.lower() not in ("sequence_id", "offset")
        )
    )
    row_id = F.monotonically_increasing_id().alias("handle")
    keyed_df = stored(
        pieces.select(row_id, "length", "doc_id", "piece", payload.alias("row"))
    )
    placements_df = materialise_result(
        pieces.sparkSession, lambda: _compute_placements(keyed_df.drop("row"), capacity)
    )
    return (
        keyed_df.select("handle", "row")
        .join(placements_df, "handle")
        .select("row.*", "sequence_id", "offset")
    )


def build_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its pieces' concatenated ``ids`` and arrays of ``doc_ids`` and ``lengths``.

    A null ``doc_id`` is kept as null, and a piece with null ``ids`` makes the whole sequence's ``ids`` null. Duplicate
    rows are included once per occurrence. Other columns are ignored, and empty input produces no sequences.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences_df.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )
