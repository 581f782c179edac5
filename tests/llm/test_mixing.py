import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, split_words
from tests.support import assert_rows
from tractwise.llm.mixing import (
    MAX_LANDING_UNITS,
    apply_mix,
    run_flight_phase,
    run_landing_phase,
    plan_mix,
)


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = rng.integers(0, 9, 60).astype(float) ** 2
    inclusion_probs = rng.uniform(0.1, 0.9, 60)
    samples = np.array(
        [run_flight_phase(inclusion_probs, sizes, rng) for _ in range(1_500)]
    )
    assert np.allclose(samples.sum(axis=1), inclusion_probs.sum()) and np.allclose(
        samples @ sizes, inclusion_probs @ sizes
    )
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() <= MAX_LANDING_UNITS
    assert abs(samples.mean(axis=0) - inclusion_probs).max() < 0.05


def test_landing_phase_selects_sample_closest_to_target():
    assert (
        run_landing_phase(
            np.array([1, 0.5, 0.5, 0.5, 0.5, 0]), np.array([9.0, 10, 7, 4, 1, 9])
        )
        @ [0, 10, 7, 4, 1, 0]
        == 11
    )


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    # Weights 3, 1, 2, 3 split 1,500 words. "B" is capped at 20, then the null source at 580, leaving 900 for the rest.
    rows = [
        (1, "w " * 10, "B"),
        (2, "w " * 300, "a"),
        (3, "w " * 400, "é"),
        (4, "w " * 290, None),
    ]
    plan_df = plan_mix(make_documents_df(spark, rows), [3, 1, 2], budget=1.5)
    assert_rows(
        plan_df.select("source_size", "target"),
        [(10, 20.0), (300, 300.0), (400, 600.0), (290, 580.0)],
    )


def test_skewed_source_is_balanced_across_blocks_and_plan_is_deterministic(spark):
    rng = random.Random(3)
    rows = [
        (n, "w " * rng.randint(1, 99), "hot" if n % 3 else f"s{n % 4}")
        for n in range(900)
    ]
    rows += [(5, "one row, repeated", "hot")] * 450
    weights = {"hot": 6, "s0": 1, "s1": 0.25, "s2": 0.5}
    plan_rows = plan_mix(
        make_documents_df(spark, rows), weights, budget=1.2, block_units=100
    ).collect()
    for source in {row.stratum for row in plan_rows}:
        source_rows = [row for row in plan_rows if row.stratum == source]
        sampling_rate = source_rows[0].target / source_rows[0].source_size
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) < 5
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            <= 1
        )
        assert all(abs(row.copies - sampling_rate) < 1 for row in source_rows)
    assert sum(row.taken for row in plan_rows) == pytest.approx(
        1.2 * sum(row.size for row in plan_rows), abs=10
    )
    assert_rows(
        plan_mix(
            make_documents_df(spark, rows[::-1], tasks=5),
            weights,
            budget=1.2,
            block_units=100,
        ),
        plan_rows,
    )


def test_plan_covers_edge_case_rows_and_mix_matches_plan(spark):
    rows = [*EDGE_CASE_ROWS, (1, None, "wordless"), (2, "a b", ""), (2, "a b", "null")]
    docs_df = make_documents_df(spark, rows)
    plan_df = plan_mix(docs_df, [3, 1, 2], budget=1.5)
    assert_rows(
        plan_df.select("doc_id", "size"),
        [(row[0], len(split_words(row[1]))) for row in rows],
    )
    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    planned_counts = Counter(
        (row.doc_id, row.size) for row in plan_df.collect() for _ in range(row.copies)
    )
    assert (
        Counter((row.doc_id, len(split_words(row.text))) for row in mixed_df.collect())
        == planned_counts
    )


@pytest.mark.parametrize("budget", [1, 1.5, 2])
def test_preserves_rows_that_differ_only_in_extra_columns(table, budget):
    extra_values = [
        ("en", None),
        ("fr", None),
        (None, "fr"),
        ("fr", None),
        (None, None),
        ("null", None),
    ]
    rows = [(1, "a b", "web", *values) for values in extra_values]
    docs_df = table(
        "doc_id bigint, text string, source string, lang string, rows string", rows
    )
    mixed_counts = Counter(
        map(tuple, apply_mix(docs_df, plan_mix(docs_df, [1], budget)).collect())
    )
    assert mixed_counts.total() == budget * len(rows) and set(mixed_counts) == set(rows)
    assert all(
        abs(mixed_counts[row] - budget * count) < 1
        for row, count in Counter(rows).items()
    )


def brute_force_targets(
    sizes: list[int], weights: list[int], budget: Fraction
) -> list[Fraction]:
    targets = [budget * sum(sizes) * weight / sum(weights) for weight in weights]
    while excess := sum(
        max(0, target - 2 * size) for target, size in zip(targets, sizes)
    ):
        targets = [min(target, 2 * size) for target, size in zip(targets, sizes)]
        uncapped_weights = [
            weight * (target < 2 * size)
            for weight, target, size in zip(weights, targets, sizes)
        ]
        targets = [
            target + excess * weight / sum(uncapped_weights)
            for target, weight in zip(targets, uncapped_weights)
        ]
    return targets


@pytest.mark.parametrize("sources", [1, 7, 40])
def test_targets_match_exact_iterative_redistribution(spark, sources):
    rng = random.Random(sources)
    sizes = [int(20 * rng.paretovariate(1)) - 19 for _ in range(sources)]
    rows = [
        (n, "w " * size, f"s{n:02}" if n < sources - 1 else None)
        for n, size in enumerate(sizes)
    ]
    targets = brute_force_targets(
        sizes, [(3, 1, 2)[n % 3] for n in range(sources)], Fraction(3, 2)
    )
    plan_df = plan_mix(make_documents_df(spark, rows), [3, 1, 2], budget=1.5)
    assert_rows(plan_df.select("doc_id", "target"), enumerate(map(float, targets)))
