import os
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_rows
from tractwise.llm.packing import (
    PackingPattern,
    best_fit_decreasing,
    build_sequences,
    pack_pieces,
    reduce_instance,
)
from tractwise.llm.queries import default_tokenizer
from tractwise.llm.tokens import tokenize_into_pieces


@cache
def fewest_bins(
    lengths: tuple[int, ...], capacity: int, rooms: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(rooms)
    candidates = [
        (*rooms[:i], free_space - lengths[0], *rooms[i + 1 :])
        for i, free_space in enumerate((*rooms, capacity))
    ]
    return min(
        fewest_bins(lengths[1:], capacity, tuple(sorted(residuals)))
        for residuals in candidates
        if min(residuals) >= 0
    )


def expand_patterns(patterns: list[PackingPattern]) -> list[list[int]]:
    return [
        list(Counter(dict(pattern.contents)).elements())
        for pattern in patterns
        for _ in range(pattern.sequences)
    ]


def test_reduction_preserves_optimal_sequence_count():
    rng, fixed_bin_sizes = random.Random(9), Counter()
    for _ in range(1_500):
        lengths = rng.choices(
            range(rng.randint(1, 7), rng.randint(9, 25)), k=rng.randint(0, 9)
        )
        patterns, remaining_counts = reduce_instance(Counter(lengths), 24)
        fixed_bins, remaining_lengths = expand_patterns(patterns), sorted(
            Counter(remaining_counts).elements(), reverse=True
        )
        assert sorted(sum(fixed_bins, remaining_lengths)) == sorted(lengths) and all(
            sum(items) <= 24 for items in fixed_bins
        )
        assert len(fixed_bins) + fewest_bins(
            tuple(remaining_lengths), 24
        ) == fewest_bins(tuple(sorted(lengths, reverse=True)), 24)
        fixed_bin_sizes.update(map(len, fixed_bins))
    assert set(fixed_bin_sizes) == {1, 2, 3}


def test_histogram_best_fit_matches_per_piece_best_fit():
    rng = random.Random(2)
    for _ in range(100):
        lengths, loads = (
            rng.choices(range(1, rng.randint(2, 51)), k=rng.randint(0, 200)),
            [],
        )
        for length in sorted(lengths, reverse=True):
            best_fit_load = max(
                (load for load in loads if load + length <= 50), default=0
            )
            loads = [
                *(Counter(loads) - Counter([best_fit_load])).elements(),
                best_fit_load + length,
            ]
        assert sorted(
            map(sum, expand_patterns(best_fit_decreasing(Counter(lengths), 50)))
        ) == sorted(loads)


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piece_token_ids_match_full_text_tokenization(spark, vocabulary):
    rng = random.Random(5)
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    fragments = [
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
        "'",
        "'s",
        "ll",
        "a",
        "B",
        "7",
        ".",
        "!?",
    ]
    fragments += ["é", "語", *"\xa0\u2003\x85\x1f¿…"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 150)))) for n in range(500)
    ]
    rows += [*EDGE_CASE_ROWS, (950, "before <|endoftext|> after")]
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        stops = range(len(token_ids), 0, -64)[::-1]
        for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected.append(
                (doc_id, piece, start, stop - start, token_ids[start:stop].tobytes())
            )
    assert_rows(
        tokenize_into_pieces(make_documents_df(spark, rows), path, 64), expected
    )


def test_sequences_contain_every_piece_once_without_gaps(spark, many_partitions):
    rows = (
        [(n, generate_text(n, n % 70)) for n in range(400)]
        + [(7, "one row, repeated")] * 200
        + EDGE_CASE_ROWS
    )
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, rows), default_tokenizer(), 256
    )
    packed_df = pack_pieces(
        pieces_df.withColumn("offset", pieces_df.start).withColumn(
            "row", pieces_df.start
        ),
        256,
    )
    assert_rows(packed_df.select(pieces_df.columns), pieces_df.collect())

    sequences = {
        row.sequence_id: row.ids for row in build_sequences(packed_df).collect()
    }
    token_counts = defaultdict(int)
    for piece in packed_df.orderBy("offset").collect():
        assert piece.offset == token_counts[piece.sequence_id]
        assert sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        token_counts[piece.sequence_id] += piece.length
    assert (
        sorted(token_counts) == list(range(len(token_counts)))
        and max(token_counts.values()) <= 256
    )
    assert len(token_counts) <= sum(token_counts.values()) / 256 + 2


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_pieces_with_invalid_length(table, length):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack_pieces(
            table("doc_id int, piece int, length int", [(1, 0, 8), (2, 0, length)]), 8
        )


def test_build_sequences_handles_edge_cases_and_empty_input(table):
    schema = "sequence_id bigint, offset bigint, doc_id bigint, length bigint, ids binary, pieces string"
    rows = [
        (0, 1, None, 1, b"b", "x"),
        (0, 0, 7, 1, b"a", "x"),
        (1, 0, 8, 1, None, "x"),
    ]
    rows += [(2, 0, 9, 1, b"c", "x")] * 2
    expected = [
        (0, b"ab", [7, None], [1, 1]),
        (1, None, [8], [1]),
        (2, b"cc", [9, 9], [1, 1]),
    ]
    assert_rows(build_sequences(table(schema, rows)), expected)
    assert_rows(build_sequences(table(schema, [])), [])
