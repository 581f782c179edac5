"""Feature extraction for the toxicity classifier: split texts into overlapping passages of hashed terms."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tractwise.llm.blocks import (
    TextBlock,
    binary_array,
    hash_to_bucket,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
)

TERM_BITS = 22
TERMS = 1 << TERM_BITS
# A term that occurs once in a full-length passage has strength 1. Strength scales with the square root of frequency.
PASSAGE_WORDS = 300

_WORD_BYTE_MASK = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_STEM_BYTES = 6
_PASSAGE_STRIDE = PASSAGE_WORDS // 2
_ENTRY_DTYPE = np.dtype([("passage", "<i4"), ("term", "<i4"), ("strength", "<f4")])


def _hash_word_terms(texts: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word and stem term ids of each lowercased word, their presence mask, and each text's word offset."""
    raw_texts = (
        texts.content[start:stop] for start, stop in zip(texts.bounds, texts.bounds[1:])
    )
    texts = TextBlock.of(
        pa.array(
            [raw_text.decode(errors="replace").lower() for raw_text in raw_texts],
            pa.string(),
        )
    )
    words = texts.runs(_WORD_BYTE_MASK)
    terms = np.zeros((len(words.starts), 2), np.int64)
    is_present = np.ones((len(words.starts), 2), bool)
    is_present[:, 1] = words.stops - words.starts >= _STEM_BYTES
    stem_starts = words.starts[is_present[:, 1]]
    terms[:, 0] = hash_to_bucket(texts.hashes(words.starts, words.stops), TERM_BITS)
    terms[is_present[:, 1], 1] = hash_to_bucket(
        mix64(texts.hashes(stem_starts, stem_starts + _STEM_BYTES)), TERM_BITS
    )
    return terms, is_present, words.offsets


@dataclass(frozen=True)
class Passages:
    """A sparse passage-term matrix, stored as the parallel arrays ``passages``, ``terms`` and ``strengths``.

    Text ``i`` has the passages from ``offsets[i]`` up to ``offsets[i + 1]``, and always has at least one.
    """

    offsets: np.ndarray
    passages: np.ndarray
    terms: np.ndarray
    strengths: np.ndarray

    @classmethod
    def of(cls, texts: TextBlock, vocabulary: np.ndarray | None = None) -> Passages:
        """Extract words, and stems of longer words, from passages with 50% overlap.

        A text's last passage ends at its last word and is as long as the others. A short text forms a single passage.
        If a sorted ``vocabulary`` is given, only its terms are kept, and each is encoded as its index in that array.
        """
        terms, is_present, word_offsets = _hash_word_terms(texts)
        if vocabulary is not None:
            is_present &= np.isin(terms, vocabulary, kind="table")
        positions = np.flatnonzero(is_present)
        terms = (
            terms.take(positions)
            if vocabulary is None
            else np.searchsorted(vocabulary, terms.take(positions))
        )

        text_lengths = np.diff(word_offsets)
        passage_lengths = np.minimum(text_lengths, PASSAGE_WORDS)
        passage_counts = 1 + -(-(text_lengths - passage_lengths) // _PASSAGE_STRIDE)
        text_ids = offsets_to_segment_ids(lengths_to_offsets(passage_counts))
        passage_starts = word_offsets[text_ids] + np.minimum(
            _PASSAGE_STRIDE * concat_ranges(0, passage_counts),
            (text_lengths - passage_lengths)[text_ids],
        )
        starts, stops = np.searchsorted(
            positions,
            [2 * passage_starts, 2 * (passage_starts + passage_lengths[text_ids])],
        )

        occurrences = (
            offsets_to_segment_ids(lengths_to_offsets(stops - starts)) << TERM_BITS
            | terms[concat_ranges(starts, stops - starts)]
        )
        entries, counts = np.unique(occurrences, return_counts=True)
        strengths = np.sqrt(
            counts * PASSAGE_WORDS / passage_lengths[text_ids][entries >> TERM_BITS]
        )
        return cls(
            lengths_to_offsets(passage_counts),
            entries >> TERM_BITS,
            entries & (TERMS - 1),
            strengths,
        )

    def packed(self) -> pa.Array:
        """Serialise each text's entries to bytes. Empty passages are omitted, so most texts serialise identically."""
        entry_offsets = np.searchsorted(self.passages, self.offsets)
        dense_ranks = np.cumsum(run_start_mask(self.passages))
        entries = np.rec.fromarrays(
            [
                dense_ranks
                - dense_ranks[entry_offsets[offsets_to_segment_ids(entry_offsets)]],
                self.terms,
                self.strengths,
            ],
            _ENTRY_DTYPE,
        )
        return binary_array(entry_offsets * _ENTRY_DTYPE.itemsize, entries.tobytes())

    @classmethod
    def unpacked(cls, column: pa.Array) -> Passages:
        texts = TextBlock.of(column)
        entries = np.frombuffer(texts.content, _ENTRY_DTYPE)
        text_ids = offsets_to_segment_ids(texts.bounds // _ENTRY_DTYPE.itemsize)
        passage_counts = np.bincount(
            text_ids[run_start_mask(text_ids << 32 | entries["passage"])],
            minlength=len(texts),
        )
        offsets = lengths_to_offsets(np.maximum(passage_counts, 1))
        return cls(
            offsets,
            offsets[text_ids] + entries["passage"],
            entries["term"].astype(np.int64),
            entries["strength"],
        )

    def worst(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum passage score (weighted sum of strengths) and a mask of the passages with it."""
        scores = np.bincount(
            self.passages, weights.take(self.terms) * self.strengths, self.offsets[-1]
        )
        max_scores = np.maximum.reduceat(scores, self.offsets[:-1])
        return max_scores, scores == max_scores[offsets_to_segment_ids(self.offsets)]

    def of_first(
        self, passage_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text ids, terms and strengths of the entries in each text's first passage in ``passage_mask``."""
        candidates = np.flatnonzero(passage_mask)
        first_passages = candidates[
            run_start_mask(offsets_to_segment_ids(self.offsets)[candidates])
        ]
        starts, stops = np.searchsorted(
            self.passages, [first_passages, first_passages + 1]
        )
        entry_indices = concat_ranges(starts, stops - starts)
        return (
            offsets_to_segment_ids(lengths_to_offsets(stops - starts)),
            self.terms[entry_indices],
            self.strengths[entry_indices],
        )

    def strongest(
        self, passage_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each distinct (text, term) in the selected passages with its maximum strength, quantised to 1/1024."""
        text_term_keys = (
            offsets_to_segment_ids(self.offsets)[self.passages] << TERM_BITS
            | self.terms
        )
        keys = np.sort(
            (text_term_keys << 16 | (1_024 * self.strengths).astype(np.int64))[
                passage_mask[self.passages]
            ]
        )
        keys = keys[np.roll(run_start_mask(keys >> 16), -1)]
        return keys >> 16 + TERM_BITS, keys >> 16 & (TERMS - 1), (keys & 0xFFFF) / 1_024
