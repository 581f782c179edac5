"""Tokenization of texts into pieces that fit in a training sequence.

A byte-level tokenizer pre-tokenizes text into words and encodes each independently. Since most words recur, each task
splits its texts at guaranteed pre-tokenizer boundaries, encodes each distinct fragment once, and concatenates the ids
in NumPy. The result is identical to encoding the whole text. All other tokenizers receive whole texts.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.llm.blocks import (
    TextBlock,
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    iter_text_blocks,
)
from tractwise.llm.documents import text_or_empty

ID_BYTES = 4
_BLOCK_BYTES = 1 << 21
_MAX_CACHE_BYTES = 48 << 20
_CACHE_ENTRY_BYTES = 120
_FRAGMENT_BATCH_SIZE = 4_096

_UNSURE, _SPACE, _NEWLINE, _PUNCTUATION, _ALPHANUMERIC, _OTHER_INK = range(6)


def _byte_class(byte: int) -> int:
    # Every non-ASCII whitespace character starts with one of these UTF-8 lead bytes.
    if byte in b"\xc2\xe1\xe2\xe3":
        return _UNSURE
    if byte >= 0x80:
        return _OTHER_INK
    if chr(byte).isalnum():
        return _ALPHANUMERIC
    return {0x20: _SPACE, 0x0A: _NEWLINE}.get(
        byte, _PUNCTUATION if 0x20 < byte < 0x7F else _UNSURE
    )


_BYTE_CLASSES = bytes(map(_byte_class, range(256)))


def _uses_standard_pretokenizer(config: dict) -> bool:
    """Return whether standard byte-level pre-tokenization is the tokenizer's only preprocessing step."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return (
        is_standard
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
    )


class _Encoder:
    """Encodes blocks of texts using a size-bounded cache of encoded fragments."""

    def __init__(self, tokenizer_json: str, split_words: bool):
        # Imported lazily because no other operator needs this package.
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = split_words
        self._added = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def _cuts(self, texts: TextBlock) -> np.ndarray:
        """Return the byte offsets of fragment boundaries, including the boundaries between texts.

        Word splitting adds a boundary before a space and on both sides of a newline when non-whitespace follows, and
        between an alphanumeric character and following punctuation.
        """
        is_boundary = np.zeros(len(texts.content) + 1, bool)
        is_boundary[texts.bounds] = True
        if self._by_words:
            classes = texts.classes(_BYTE_CLASSES)
            current_class = classes[:-1]
            next_class = classes[1:]
            before_non_space = (next_class >= _PUNCTUATION) & ~is_boundary[1:-1]
            is_line_break = (current_class == _NEWLINE) & before_non_space
            is_boundary[:-2] |= (
                is_line_break | (current_class == _SPACE) & before_non_space
            )
            is_boundary[1:-1] |= is_line_break | (current_class == _ALPHANUMERIC) & (
                next_class == _PUNCTUATION
            )
            # Added tokens are matched before pre-tokenization, so a text that contains one is not split.
            for token in (token for token in self._added if token in texts.content):
                for start, stop in zip(texts.bounds, texts.bounds[1:]):
                    if texts.content.find(token, start, stop) >= 0:
                        is_boundary[start + 1 : stop] = False
        return np.flatnonzero(is_boundary)

    def _learn(self, fragments: list[bytes]) -> None:
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        uncached = [fragment for fragment in fragments if fragment not in self._known]
        for batch_start in range(0, len(uncached), _FRAGMENT_BATCH_SIZE):
            batch = uncached[batch_start : batch_start + _FRAGMENT_BATCH_SIZE]
            words = [fragment.decode(errors="replace") for fragment in batch]
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, "<u4").tobytes()
            offsets = (
                ID_BYTES * np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            ).tolist()
            self._known.update(
                zip(
                    batch,
                    (ids[start:stop] for start, stop in zip(offsets, offsets[1:])),
                )
            )
            self._known_bytes += (
                len(ids) + sum(map(len, batch)) + _CACHE_ENTRY_BYTES * len(batch)
            )

    def encode(self, texts: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        boundaries = self._cuts(texts)
        fragments = binary_array(boundaries, texts.content).dictionary_encode()
        distinct_fragments = fragments.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        self._learn(distinct_fragments)
        encoded = TextBlock.of(
            pa.array(list(map(self._known.get, distinct_fragments)), pa.large_binary())
        )
        token_offsets = encoded.bounds // ID_BYTES
        fragment_indices = fragments.indices.to_numpy()
        token_counts = np.diff(token_offsets)[fragment_indices]
        ids = np.frombuffer(encoded.content, "<u4")[
            concat_ranges(token_offsets[fragment_indices], token_counts)
        ]
        return (
            ids,
            lengths_to_offsets(token_counts)[np.searchsorted(boundaries, texts.bounds)],
        )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, capacity: int, end_id: int
) -> pa.RecordBatch:
    ids = np.insert(ids, offsets[1:], end_id)
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    stops = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(0, stops - capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": stops - starts,
            "ids": binary_array(
                ID_BYTES * lengths_to_offsets(stops - starts), ids.tobytes()
            ),
        }
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0
) -> DataFrame:
    """Tokenize each row's text, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. The tokenizer file is read on the driver and
    broadcast to the executors. Null or empty text produces only ``end_id``. Every row is tokenized, including
    duplicates, regardless of its id.

    Returns:
        ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset within the document), ``length`` and ``ids``
        (little-endian unsigned 32-bit integers).
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    split_words = _uses_standard_pretokenizer(json.loads(tokenizer_json))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for block, texts in iter_text_blocks(batches, _BLOCK_BYTES):
            encoder = encoder or _Encoder(tokenizer_broadcast.value, split_words)
            yield _split_into_pieces(
                block["doc_id"], *encoder.encode(texts), capacity, end_id
            )

    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    return texts_df.mapInArrow(
        tokenize_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )
