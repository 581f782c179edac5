"""Repetition-based quality filters, which measure the fraction of a text's characters in repeated n-grams and lines.

The metrics follow Rae et al., "Scaling Language Models" (2021). Each word position has a rolling hash that is extended
one word at a time. An n-gram can only repeat if its first n - 1 words do, so each length only checks the candidates
left from the previous one. Ordinary prose has almost none beyond three words. Words and lines are compared by 64-bit
hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions.columns import column
from tractwise.llm.blocks import (
    NON_SPACE_TABLE,
    ByteSpans,
    TextBlock,
    map_texts,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
)

_SYMBOL_BYTE_MASK = bytes(byte in b"#*$%&|<>" for byte in range(256))
_NON_NEWLINE_MASK = bytes(byte != ord("\n") for byte in range(256))
_UTF8_CONTINUATION_MASK = bytes(0x80 <= byte < 0xC0 for byte in range(256))
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for rejecting a text. A share is a fraction of the characters in the text's words.

    Attributes:
        min_words: Minimum word count (base rule).
        max_repeat_percent: Maximum percentage of words in repeated windows of ``window`` words (base rule).
        max_ngram_shares: Maximum share in n-grams that occur more than once, keyed by n. First occurrences count too,
            so the defaults are twice the published thresholds for duplicates.
        max_line_share: Maximum share in lines that duplicate an earlier line.
        max_stutter_share: Maximum share in words that repeat the previous word.
        max_symbols_per_word: Maximum ratio of ``#*$%&|<>`` characters to words.
    """

    min_words: int = 20
    window: int = 8
    max_repeat_percent: int = 30
    max_ngram_shares: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.30, 6: 0.28, 7: 0.26, 8: 0.24, 9: 0.22, 10: 0.20}
    )
    max_line_share: float = 0.20
    max_stutter_share: float = 0.20
    max_symbols_per_word: float = 0.10


def _find_repeated_ngrams(
    word_hashes: np.ndarray, words: ByteSpans, max_n: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n up to ``max_n`` with the start word indices of the n-grams that repeat within the same text."""
    text_ids = offsets_to_segment_ids(words.offsets)
    starts = np.arange(len(word_hashes))
    rolling_hashes = mix64(text_ids)
    for n in range(1, max_n + 1):
        in_bounds = starts + n <= words.offsets[text_ids[starts] + 1]
        starts = starts[in_bounds]
        rolling_hashes = mix64(rolling_hashes[in_bounds]) + word_hashes[starts + n - 1]
        _, group_ids, counts = np.unique(
            rolling_hashes, return_inverse=True, return_counts=True
        )
        is_repeated = counts[group_ids] > 1
        starts = starts[is_repeated]
        rolling_hashes = rolling_hashes[is_repeated]
        yield n, starts
        extendable_idx = np.flatnonzero(np.diff(starts) == 1)
        starts = starts[extendable_idx]
        rolling_hashes = rolling_hashes[extendable_idx]


def _find_duplicate_lines(
    texts: TextBlock, words: ByteSpans
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index ranges of non-blank lines that duplicate an earlier line of the same text."""
    lines = texts.runs(_NON_NEWLINE_MASK)
    starts, stops = np.searchsorted(words.starts, [lines.starts, lines.stops])
    line_keys = mix64(texts.hashes(lines.starts, lines.stops)) + mix64(
        offsets_to_segment_ids(lines.offsets)
    )
    is_duplicate = stops > starts
    is_duplicate[np.unique(line_keys, return_index=True)[1]] = False
    return starts[is_duplicate], stops[is_duplicate]


def _compute_metrics(rules: RepetitionRules, texts: TextBlock) -> dict[str, np.ndarray]:
    words = texts.runs(NON_SPACE_TABLE)
    word_hashes = texts.hashes(words.starts, words.stops)
    text_ids = offsets_to_segment_ids(words.offsets)
    continuation_word_idx = np.searchsorted(
        words.stops, np.flatnonzero(texts.classes(_UTF8_CONTINUATION_MASK)), "right"
    )
    char_offsets = lengths_to_offsets(
        words.stops
        - words.starts
        - np.bincount(continuation_word_idx, minlength=len(word_hashes))
    )
    word_chars = np.diff(char_offsets[words.offsets])

    def sum_per_text(
        word_idx: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids[word_idx], weights, len(texts)).astype(np.int64)

    def compute_char_share(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return sum_per_text(
            starts, char_offsets[stops] - char_offsets[starts]
        ) / np.maximum(word_chars, 1)

    line_starts, line_stops = _find_duplicate_lines(texts, words)
    repeated_word_idx = 1 + np.flatnonzero(
        (word_hashes[1:] == word_hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    )
    metrics = {
        "n_words": np.diff(words.offsets),
        "word_chars": word_chars,
        "n_symbols": np.diff(
            np.searchsorted(
                np.flatnonzero(texts.classes(_SYMBOL_BYTE_MASK)), texts.bounds
            )
        ),
        "n_dup_lines": sum_per_text(line_starts),
        "dup_line_share": compute_char_share(line_starts, line_stops),
        "stutter_share": compute_char_share(repeated_word_idx, repeated_word_idx + 1),
    }
    for n, ngram_starts in _find_repeated_ngrams(
        word_hashes, words, max([rules.window, *rules.max_ngram_shares])
    ):
        # Clip each n-gram to the end of the previous one to avoid double counting overlaps.
        starts, stops = (
            np.maximum(ngram_starts, np.append(0, ngram_starts + n)[:-1]),
            ngram_starts + n,
        )
        if n == rules.window:
            metrics["n_repeat_words"] = sum_per_text(starts, stops - starts)
        if n in rules.max_ngram_shares:
            metrics[f"dup_{n}gram_share"] = compute_char_share(starts, stops)
    return metrics


def check_repetition(
    docs: DataFrame,
    rules: RepetitionRules = RepetitionRules(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute repetition metrics for each text and check them against ``rules``, in one pass without a shuffle.

    Words are split on ASCII whitespace. A null or empty text scores zero on every metric and fails as too short.
    Rows are evaluated independently, regardless of their ids or of duplicate rows.

    Returns:
        The ``keep`` columns, plus ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
        ``base_failed``, ``kept``, ``reason`` (the first failed rule, or null) and the share columns. These replace
        any ``keep`` columns of the same name.
    """
    thresholds = {
        "dup_line_share": rules.max_line_share,
        "stutter_share": rules.max_stutter_share,
        **{
            f"dup_{n}gram_share": threshold
            for n, threshold in rules.max_ngram_shares.items()
        },
    }
    passthrough_cols = [
        name for name in keep if name.lower() not in ("base_failed", "kept", "reason")
    ]
    schema = ", ".join(
        [
            *(f"{name} bigint" for name in _COUNT_COLUMNS),
            *(f"{name} double" for name in thresholds),
        ]
    )
    metrics_df = map_texts(
        docs, partial(_compute_metrics, rules), schema, passthrough_cols
    )

    n_words = F.col("n_words")
    violations = {
        "too_short": n_words < rules.min_words,
        "repeated_windows": 100 * F.col("n_repeat_words")
        > rules.max_repeat_percent * n_words,
        **{name: F.col(name) > threshold for name, threshold in thresholds.items()},
        "symbols": F.col("n_symbols") > rules.max_symbols_per_word * n_words,
    }
    reason = F.coalesce(
        *(F.when(condition, name) for name, condition in violations.items())
    )
    return metrics_df.select(
        *(column(name) for name in metrics_df.columns if name not in thresholds),
        (violations["too_short"] | violations["repeated_windows"]).alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        *thresholds,
    )
