import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    connect_duckdb_corpus,
    generate_text,
    split_words,
)
from tests.support import assert_matches_sql, assert_rows, data_dir
from tractwise.duckdb_sql import build_statement
from tractwise.llm import count_tree
from tractwise.llm.blocks import TextBlock
from tractwise.llm.count_tree import CountTree, cluster_similar_sets
from tractwise.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from tractwise.llm.queries import near_duplicate_groups
from tractwise.llm.shingles import Shingles
from tractwise.operators.joins import HOT_KEY_SETTING


def brute_force_components(sets: list[set], threshold_percent: int) -> list[int]:
    roots = list(range(len(sets)))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        overlap = len(a & b)
        if (
            overlap
            and 100 * overlap >= threshold_percent * (len(a) + len(b) - overlap)
            and roots[i] != roots[j]
        ):
            new_root, old_root = sorted((roots[i], roots[j]))
            roots = [new_root if root == old_root else root for root in roots]
    return roots


def brute_force(rows: list[tuple], config: SimilarityConfig) -> list[tuple]:
    rows, shingle_size = (
        sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)),
        config.words,
    )
    word_lists = [split_words(ascii_lower(text)) for _, text in rows]
    sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in word_lists
    ]
    roots = brute_force_components(sets, config.percent)
    return [
        (doc_id, len(shingles), rows[root][0])
        for (doc_id, _), shingles, root in zip(rows, sets, roots)
    ]


def make_near_duplicate_chains(
    seed: int, num_groups: int, variants_per_group: int
) -> list[tuple]:
    """Generate each variant by editing an earlier text in its group, giving transitive matches and many near-threshold pairs."""
    rng, texts = random.Random(seed), []
    for group in range(num_groups):
        versions = [split_words(generate_text(group, 140 - 17 * group))]
        for _ in range(variants_per_group):
            words = list(rng.choice(versions))
            for _ in range(rng.randint(0, 3)):
                pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
                words[pos : pos + rng.randint(0, 2)] = split_words(
                    generate_text(rng.randrange(10**6), rng.randint(0, 4))
                )
            versions.append(words)
        texts += map(" ".join, versions)
    return list(zip(rng.sample(range(len(texts)), len(texts)), texts))


def test_count_tree_returns_exactly_the_pairs_whose_upper_bound_meets_threshold():
    rng = np.random.default_rng(1)
    points = (
        rng.poisson(2, (12, 16)).repeat(25, axis=0) + rng.poisson(0.3, (300, 16))
    ).astype(np.uint8)
    sizes = points.sum(axis=1, dtype=np.int64)
    bounds = np.minimum(points[:, None], points).sum(axis=2, dtype=np.int64)
    expected = np.argwhere(
        np.triu(100 * bounds >= 80 * (sizes[:, None] + sizes - bounds), 1)
    ).tolist()
    actual = np.hstack(list(CountTree(points, sizes).surviving_pairs(80)))
    assert sorted(np.sort(actual.T).tolist()) == expected and expected


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_set_clusters_match_brute_force(percent):
    rng = random.Random(percent)
    for count in (1, 2, 9, 70, 200):
        sets = [set(rng.sample(range(14), rng.randint(1, 9))) for _ in range(count)]
        roots = cluster_similar_sets(
            [np.array(sorted(items), np.uint64) * np.uint64(4) for items in sets],
            percent,
        )
        assert roots.tolist() == brute_force_components(sets, percent)


@pytest.mark.parametrize("percent", [1, 50, 80, 90, 100])
def test_prefixes_of_similar_sets_overlap_enough_when_unshared_shingles_are_rarest(
    percent,
):
    config = SimilarityConfig(3, percent)
    left_sizes, right_sizes = (
        sizes.ravel() for sizes in np.meshgrid(np.arange(1, 700), np.arange(1, 700))
    )
    min_overlap = -(-percent * (left_sizes + right_sizes) // (100 + percent))
    prefix_overlap = np.minimum(
        *(
            config.listed(sizes) - (sizes - min_overlap)
            for sizes in (left_sizes, right_sizes)
        )
    )
    is_feasible = min_overlap <= np.minimum(left_sizes, right_sizes)
    assert (prefix_overlap >= config.needed(left_sizes))[
        is_feasible
    ].all() and config.needed(left_sizes).min() == 1


@pytest.mark.parametrize("similarity", [SimilarityConfig(3, 90), SimilarityConfig()])
def test_groups_match_brute_force(spark, similarity):
    letters = "a b c d e f g h i j k l"
    edge_cases = ["ONE", "one two", "One\ttwo ", "two one", "É", "é"]
    edge_cases += [letters, letters[:-2], letters[4:], generate_text(901, 60)]
    rows = [
        *make_near_duplicate_chains(1, 8, 40),
        *enumerate(edge_cases, 800),
        *EDGE_CASE_ROWS,
        (950, generate_text(907, 49_000)),
    ]
    groups_df = near_duplicates(make_documents_df(spark, rows), similarity)
    assert_rows(
        groups_df.select("doc_id", "n_shingles", "component_id"),
        brute_force(rows, similarity),
    )


def test_pairs_match_at_threshold_but_not_one_word_below(spark):
    # Word counts per pair: (shared, only in the first text, only in the second text).
    word_counts = [
        (9, 1, 0),
        (9, 2, 0),
        (63, 0, 7),
        (63, 0, 8),
        (1_152, 128, 0),
        (1_152, 64, 64),
        (1_152, 64, 65),
    ]
    rows = [
        (
            2 * pair + side,
            " ".join(
                f"{pair}-{n}" if n < num_shared else f"{pair}-{n}-{side}"
                for n in range(num_shared + num_unique)
            ),
        )
        for pair, (num_shared, *unique_counts) in enumerate(word_counts)
        for side, num_unique in enumerate(unique_counts)
    ]
    groups_df = near_duplicates(make_documents_df(spark, rows), SimilarityConfig(1, 90))
    assert_rows(
        groups_df.filter("doc_id != component_id").select("doc_id"),
        [(1,), (5,), (9,), (11,)],
    )


def test_skewed_blocks_are_split_without_losing_matches(
    spark, configure, many_partitions
):
    configure(HOT_KEY_SETTING, 20)
    rows = make_near_duplicate_chains(2, 2, 150)
    rows += [(1_000 + n, rows[5][1]) for n in range(150)]
    groups_df = near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(3, 90), part_bytes=12_000
    )
    assert_rows(
        groups_df.select("doc_id", "n_shingles", "component_id"),
        brute_force(rows, SimilarityConfig(3, 90)),
    )


def make_templated_docs(count: int, vocab_size: int = 10**9) -> list[tuple]:
    """Generate documents from one 200-word template, replacing four words in each so all pairs are near the threshold."""
    rng, rows = random.Random(count), []
    for doc_id in range(count):
        replacements = {
            pos: f"new{rng.randrange(vocab_size)}" for pos in rng.sample(range(200), 4)
        }
        rows.append(
            (doc_id, " ".join(replacements.get(pos, f"w{pos}") for pos in range(200)))
        )
    return rows


@pytest.mark.parametrize(
    "vocabulary, part_bytes",
    [(10**9, 4 << 20), (2, 300_000)],
    ids=["one part", "many parts"],
)
def test_templated_docs_match_brute_force(spark, vocabulary, part_bytes):
    rows = make_templated_docs(600, vocabulary)
    expected = brute_force(rows, SimilarityConfig())
    groups_df = near_duplicates(make_documents_df(spark, rows), part_bytes=part_bytes)
    assert_rows(groups_df.select("doc_id", "n_shingles", "component_id"), expected)
    assert 100 < len({component for _, _, component in expected}) < len(rows)


@pytest.mark.parametrize(
    "percent, share", [(80, 0.4), (50, 0.1)], ids=["loose", "crowd"]
)
def test_count_tree_prunes_most_pairs_of_templated_docs(monkeypatch, percent, share):
    shingles = Shingles.of(
        TextBlock.of(pa.array([text for _, text in make_templated_docs(2_000)])), 5
    )
    original_summed_minima = count_tree._summed_minima
    comparison_counts = []

    def spy_summed_minima(points: np.ndarray, corners: np.ndarray) -> np.ndarray:
        comparison_counts.append(len(points))
        return original_summed_minima(points, corners)

    monkeypatch.setattr(count_tree, "_summed_minima", spy_summed_minima)
    cluster_similar_sets(shingles.distinct(shingles.hashes), percent)
    assert sum(comparison_counts) < share * 2_000**2 / 2


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 100)
    docs_df = make_documents_df(
        spark,
        [
            (3, text),
            (2, text + " more"),
            (2, text + " more"),
            (None, text),
            (4, None),
            (5, ""),
        ],
    )
    docs_df = docs_df.withColumn("notes", F.create_map("label", "n_chars"))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(2, text + " more"), (4, None), (5, "")],
    )


def test_job_matches_reference_sql(spark):
    groups_df = near_duplicate_groups(spark, data_dir("sf0.01"))
    assert_matches_sql(
        groups_df,
        connect_duckdb_corpus(data_dir("sf0.01")),
        build_statement("near_duplicate_groups"),
    )
