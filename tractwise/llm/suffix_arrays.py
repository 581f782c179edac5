"""Build, merge and scan sampled suffix arrays (Grabowski and Raniszewski, 2015) within a single task.

A window's anchor is its minimizer: the short substring with the smallest hash. Identical windows have identical anchors
at the same offset, so only suffixes that start at an anchor need indexing, about one in forty. Each suffix is truncated
at the end of its last window and also stores its left context, reversed, back to the start of its first window. Entries
can therefore be compared without the source texts. Hashes only determine where a suffix is routed, never whether it
matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tractwise.llm.blocks import (
    GOLDEN_GAMMA,
    TextBlock,
    mix64,
    concat_ranges,
    run_start_mask,
)

_SEGMENT_WINDOWS = 1 << 15
_POSITION_MASK = np.uint64((1 << 16) - 1)
MIN_WINDOW, MAX_WINDOW = 9, 1_024


def anchor_bytes(window: int) -> int:
    return 8 * min(max(window // 32, 1), 3)


def suffix_dtype(window: int) -> np.dtype:
    """Return the dtype of an entry. As raw bytes, entries sort by suffix, then left context, then corpus order."""
    text_fields = [
        ("after", "u1", (window,)),
        ("before", "u1", (window - anchor_bytes(window),)),
    ]
    return np.dtype(
        [
            *text_fields,
            ("n_after", ">u2"),
            ("n_before", ">u2"),
            ("id", ">u8"),
            ("tie", ">u8"),
            ("start", ">u4"),
        ]
    )


class Anchors(NamedTuple):
    """Each anchor's text index, hash and position, plus the start of its first window and the end of its last."""

    owners: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


class Matches(NamedTuple):
    """Matched suffixes, with the number of bytes before and from the start of each that occur earlier in the corpus."""

    suffixes: np.ndarray
    before: np.ndarray
    after: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def find_anchors(texts: TextBlock, window: int) -> Iterator[Anchors]:
    """Yield the anchors of all windows contained in a single text, in bounded segments. Positions are block-relative."""
    anchor_len = anchor_bytes(window)
    total_windows = len(texts.content) - window + 1
    breakpoints = np.concatenate([texts.bounds, texts.bounds - window + 1])
    for base in range(0, total_windows, _SEGMENT_WINDOWS):
        num_windows = min(_SEGMENT_WINDOWS, total_windows - base)
        num_substrings = num_windows + window - anchor_len
        chunk_hashes = (
            np.ndarray(num_substrings + anchor_len - 8, "<u8", texts.content, base, 1)
            * GOLDEN_GAMMA
        )
        chunk_hashes ^= chunk_hashes >> np.uint64(32)
        hashes = np.zeros(num_substrings, np.uint64)
        for offset in range(0, anchor_len, 8):
            hashes += chunk_hashes[offset : offset + num_substrings]
            hashes *= GOLDEN_GAMMA
        minimizers = _sliding_minimum(
            hashes & ~_POSITION_MASK | np.arange(num_substrings, dtype=np.uint64),
            window - anchor_len + 1,
        )

        is_run_start = run_start_mask(minimizers)
        is_run_start[
            breakpoints[(breakpoints >= base) & (breakpoints < base + num_windows)]
            - base
        ] = True
        starts = np.flatnonzero(is_run_start)
        positions = (minimizers[starts] & _POSITION_MASK).astype(np.int64)
        stops = np.append(starts[1:], num_windows) + window - 1
        text_ids = np.searchsorted(texts.bounds, base + starts, "right") - 1
        in_bounds = base + stops <= texts.bounds[text_ids + 1]
        anchor_fields = (
            text_ids,
            mix64(hashes[positions]),
            base + positions,
            base + starts,
            base + stops,
        )
        yield Anchors(*(values[in_bounds] for values in anchor_fields))


def extract_suffixes(texts: TextBlock, anchors: Anchors, window: int) -> np.ndarray:
    """Build entries for consecutive anchors, filling the text fields but not ``id``, ``tie`` or ``start``."""
    suffixes = np.zeros(len(anchors.places), suffix_dtype(window))
    base, padding = anchors.starts[0], bytes(window)
    padded = np.frombuffer(
        padding + texts.content[base : anchors.stops[-1]] + padding, np.uint8
    )
    positions = anchors.places - base + window
    context_len = suffixes["before"].shape[1]
    sides = {
        "after": (
            sliding_window_view(padded, window)[positions],
            anchors.stops - anchors.places,
        ),
        "before": (
            sliding_window_view(padded, context_len)[positions - context_len, ::-1],
            anchors.places - anchors.starts,
        ),
    }
    for side, (rows, lengths) in sides.items():
        suffixes[side] = rows * (
            np.arange(rows.shape[1], dtype=np.int16) < lengths.astype(np.int16)[:, None]
        )
        suffixes[f"n_{side}"] = lengths
    return suffixes


def expand_to_windows(suffixes: np.ndarray) -> np.ndarray:
    """Expand sampled entries into the equivalent unsampled ones, with one suffix at the start of each window."""
    window = suffixes["after"].shape[1]
    context_len = suffixes["before"].shape[1]
    n_before = suffixes["n_before"].astype(np.int64)
    window_counts = n_before + suffixes["n_after"] - window + 1
    source_idx = np.repeat(np.arange(len(suffixes)), window_counts)
    shifts = concat_ranges(-n_before, window_counts)
    expanded = take(suffixes, source_idx)
    full_text = np.hstack([suffixes["before"][:, ::-1], suffixes["after"]])
    expanded["after"], expanded["n_after"] = (
        sliding_window_view(full_text, window, axis=1)[
            source_idx, context_len + shifts
        ],
        window,
    )
    expanded["before"], expanded["n_before"], expanded["start"] = (
        0,
        0,
        expanded["start"] + shifts,
    )
    return expanded


def _as_bytes(
    suffixes: np.ndarray, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """View each entry, or a byte range of it, as a single byte string."""
    width = (stop or suffixes.itemsize) - start
    layout = {
        "names": ["bytes"],
        "formats": [f"S{width}"],
        "offsets": [start],
        "itemsize": suffixes.itemsize,
    }
    return suffixes.view(layout)["bytes"]


def _field_offset(suffixes: np.ndarray, field: str) -> int:
    return suffixes.dtype.fields[field][1]


def take(suffixes: np.ndarray, indexer: np.ndarray) -> np.ndarray:
    """Return ``suffixes[indexer]``, copying whole records instead of field by field."""
    return _as_bytes(suffixes)[indexer].view(suffixes.dtype)


def build_suffix_array(suffixes: np.ndarray) -> np.ndarray:
    return take(suffixes, np.argsort(_as_bytes(suffixes), kind="stable"))


def _first_occurrence_mask(suffix_array: np.ndarray) -> np.ndarray:
    """Return a mask selecting the earliest entry in each group of entries with identical text."""
    return run_start_mask(_as_bytes(suffix_array, 0, _field_offset(suffix_array, "id")))


def deduplicate_suffixes(suffix_array: np.ndarray) -> np.ndarray:
    return take(suffix_array, _first_occurrence_mask(suffix_array))


def _merge_suffix_arrays(
    older: np.ndarray, newer: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted merge of two suffix arrays and a mask of the entries that came from ``newer``."""
    is_newer = np.zeros(len(older) + len(newer), bool)
    is_newer[
        np.searchsorted(_as_bytes(older), _as_bytes(newer)) + np.arange(len(newer))
    ] = True
    merged = np.empty(len(is_newer), newer.dtype)
    _as_bytes(merged)[is_newer], _as_bytes(merged)[~is_newer] = _as_bytes(
        newer
    ), _as_bytes(older)
    return merged, is_newer


def merge(older: np.ndarray, newer: np.ndarray) -> np.ndarray:
    return deduplicate_suffixes(_merge_suffix_arrays(older, newer)[0])


def _anchor_group_ids(suffix_array: np.ndarray) -> np.ndarray:
    return np.cumsum(
        run_start_mask(
            _as_bytes(suffix_array, 0, anchor_bytes(suffix_array["after"].shape[1]))
        )
    )


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the length in bytes of the longest common prefix (LCP) of each row and the previous row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    mismatches[1:, :-1] = rows[1:] != rows[:-1]
    return mismatches.argmax(axis=1)


def _find_partial_matches(entries: np.ndarray) -> Matches:
    """Find duplicate windows among entries whose text is not fully identical.

    Two windows that start the same distance before their anchors are equal if their entries share a long enough common
    prefix both in suffix order and in reversed left-context order. All windows of an entry overlap, so the first and
    last duplicate windows determine the matched span.
    """
    group_ids = _anchor_group_ids(entries)
    entries = take(entries, np.bincount(group_ids)[group_ids] > 1)
    window = entries["after"].shape[1]
    context_len = entries["before"].shape[1]
    context_order = np.argsort(_as_bytes(entries, window, window + context_len))
    lcp_after = _common_prefix_lengths(entries["after"])
    lcp_before = _common_prefix_lengths(entries["before"][context_order])
    corpus_order = np.argsort(_as_bytes(entries, _field_offset(entries, "id")))
    context_ranks = np.argsort(context_order)[corpus_order]
    entries = take(entries, corpus_order)
    corpus_ranks = np.cumsum(
        run_start_mask(_as_bytes(entries, _field_offset(entries, "id")))
    )
    n_before = entries["n_before"].astype(np.int16)
    n_after = entries["n_after"].astype(np.int16)

    matched_before, matched_after = np.zeros((2, len(entries)), np.int64)
    for anchor_offset in range(context_len + 1):
        candidates = np.flatnonzero(
            (n_before >= anchor_offset) & (n_after >= window - anchor_offset)
        )
        window_keys = (
            np.cumsum(lcp_after < window - anchor_offset)[corpus_order[candidates]]
            << 32
        )
        window_keys |= np.cumsum(lcp_before < anchor_offset)[context_ranks[candidates]]
        _, first_idx, window_keys = np.unique(
            window_keys, return_index=True, return_inverse=True
        )
        duplicates = candidates[
            corpus_ranks[candidates] > corpus_ranks[candidates[first_idx[window_keys]]]
        ]
        matched_before[duplicates], matched_after[duplicates] = (
            anchor_offset,
            np.maximum(matched_after[duplicates], window - anchor_offset),
        )
    return Matches(
        take(entries, matched_after > 0),
        matched_before[matched_after > 0],
        matched_after[matched_after > 0],
    )


def find_matches(suffix_array: np.ndarray) -> list[Matches]:
    """Find every window that also occurs in an earlier entry. An entry passed in twice does not match itself."""
    is_first = _first_occurrence_mask(suffix_array)
    locations = _as_bytes(suffix_array, _field_offset(suffix_array, "id"))
    duplicates = take(suffix_array, ~is_first & run_start_mask(locations))
    return [
        Matches(duplicates, duplicates["n_before"], duplicates["n_after"]),
        _find_partial_matches(take(suffix_array, is_first)),
    ]


def merge_scan(older: np.ndarray, newer: np.ndarray) -> list[Matches]:
    """Merge two suffix arrays and run :func:`find_matches` on the entries whose anchor occurs in both."""
    merged, is_newer = _merge_suffix_arrays(older, newer)
    group_ids = _anchor_group_ids(merged)
    newer_counts = np.bincount(group_ids, is_newer)
    total_counts = np.bincount(group_ids)
    return find_matches(
        take(merged, ((newer_counts > 0) & (newer_counts < total_counts))[group_ids])
    )
