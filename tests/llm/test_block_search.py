import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from tests.llm.embeddings import (
    make_clustered_vectors,
    make_edge_case_rows,
    read_quantised_rows,
    vectors,
    write_embeddings,
)
from tests.support import assert_matches_sql, assert_rows, data_dir, get_physical_plan
from tractwise.duckdb_sql import build_statement
from tractwise.llm.block_search import (
    BlockIndex,
    ScoreThresholds,
    Shard,
    build_index,
    build_blocks,
    load_shard,
    search,
    search_shard,
    iter_shard_batches,
)
from tractwise.llm.embedding_queries import best_matches


def brute_force(
    documents: list[tuple], queries: list[tuple], k: int, skip_own: bool
) -> list[tuple]:
    expected = []
    for query_id, query in queries:
        candidates = [
            row
            for row in documents
            if not skip_own or query_id is None or row[0] != query_id
        ]
        hits = [
            (vec_id, sum(a * b for a, b in zip(query, vector)))
            for vec_id, vector in candidates
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        expected += [
            (query_id, rank, *hit) for rank, hit in enumerate(hits[:k], start=1)
        ]
    return expected


def make_shard(matrix: np.ndarray, block_size: int) -> Shard:
    rows = pa.table(
        {
            "shard": [0] * len(matrix),
            "vec_id": np.arange(len(matrix)),
            "embedding": matrix.tolist(),
        }
    )
    layout = matrix.shape[1], block_size, np.int16
    return load_shard(build_blocks(rows, *layout), *layout)[0]


def check_search_and_get_scored_fraction(
    matrix: np.ndarray, queries: np.ndarray, k: int, block_size: int
) -> float:
    """Search one shard, check the hits against a full sort, and return the fraction of query-vector pairs scored."""
    shard = make_shard(matrix, block_size)
    hits, num_scored = search_shard(
        shard, queries.astype(float), k, np.zeros((len(queries), 2), int)
    )
    assert (
        hits.ranks.tolist()
        == np.argsort(-queries @ matrix.T, axis=1, kind="stable")[:, :k]
        .ravel()
        .tolist()
    )
    return num_scored / (len(queries) * len(shard.ranks))


@pytest.mark.parametrize("block_size", [1, 7, 32])
@pytest.mark.parametrize("k", [1, 20, 600])
def test_pruning_preserves_top_k_with_many_ties(k, block_size):
    matrix = np.random.default_rng(k).integers(-2, 3, (500, 3))
    assert (
        check_search_and_get_scored_fraction(
            matrix, np.vstack([matrix[:40], np.zeros(3, int)]), k, block_size
        )
        <= 1
    )


def test_prunes_most_blocks_of_clustered_vectors():
    matrix = make_clustered_vectors(8_000, 16, centres=20, spread=5)
    assert check_search_and_get_scored_fraction(matrix, matrix[:100], 10, 16) < 0.15


def test_prunes_duplicates_of_top_vector():
    assert (
        check_search_and_get_scored_fraction(
            np.ones((3_200, 4), int), np.ones((1, 4), int), 20, 32
        )
        == 0.01
    )


def test_thresholds_from_other_shards_reduce_work_without_losing_hits():
    matrix = make_clustered_vectors(16_000, 8, centres=20, spread=20)
    shard = make_shard(matrix[:1_000], 8)
    queries = matrix[:100]
    no_exclusions = np.zeros((100, 2), int)
    thresholds = np.sort(queries @ matrix[1_000:].T)[:, -10]
    baseline_hits, baseline_num_scored = search_shard(shard, queries, 10, no_exclusions)
    hits, num_scored = search_shard(
        shard, queries, 10, no_exclusions, ScoreThresholds(thresholds, np.zeros(100))
    )
    above_threshold = np.argwhere(queries @ matrix[:1_000].T > thresholds[:, None])
    assert (
        sorted(np.column_stack([hits.queries, hits.ranks]).tolist())
        == above_threshold.tolist()
    )
    assert (
        0 < len(hits.ranks) < len(baseline_hits.ranks) / 8
        and num_scored < baseline_num_scored
    )


@pytest.mark.parametrize(
    "shards, first, count", [(1, 5, 1), (5, 5, 1), (6, 5, 2), (1_000_000, 1, 8)]
)
def test_shard_batches_cover_each_shard_exactly_once(shards, first, count):
    batches = list(iter_shard_batches(shards, first))
    assert len(batches) == count and [
        shard for batch in batches for shard in batch
    ] == list(range(shards))


@pytest.mark.parametrize("k", [1, 4, 60, 400])
def test_batched_search_preserves_order_of_ties_null_ids_and_duplicates(spark, k):
    rng = np.random.default_rng(k)
    ids = [None if n % 3 == 0 else int(rng.integers(-40, 40)) for n in range(300)]
    rows = [
        *zip(ids, rng.integers(-1, 2, (300, 2)).tolist()),
        (-(2**63), [1, 1]),
        (2**63 - 1, [1, 1]),
    ]
    index = build_index(vectors(spark, rows), block_size=2, shard_entries=30)
    queries = [*rows[:20], (99, [0, 0])]
    assert len(list(iter_shard_batches(index.shards, 2))) == 3
    assert_rows(
        search(index, vectors(spark, queries), k, skip_own=True),
        brute_force(rows, queries, k, skip_own=True),
    )


@pytest.mark.parametrize(
    "rows", [[(1, [300, -2]), (None, [5]), (2, [0, 7]), (2, [0, 7])], []], ids=len
)
def test_saved_index_round_trips_and_rejects_overwrite(spark, tmp_path, rows):
    path = str(tmp_path / "index")
    queries = [(8, [1, 1]), (9, [-1, 3])]
    index = build_index(vectors(spark, rows), block_size=2, shard_entries=4)
    index.save(spark, path)
    with pytest.raises(AnalysisException, match="already exists"):
        index.save(spark, path)
    assert_rows(
        search(BlockIndex.load(spark, path), vectors(spark, queries), 3),
        brute_force(rows, queries, 3, False),
    )


@pytest.mark.parametrize(
    "scale, skip_own", [(1, True), (10**5 + 1, False), (10**8 + 1, True)]
)
def test_many_shards_and_groups_match_brute_force(
    spark, many_partitions, scale, skip_own
):
    rng = np.random.default_rng(3)
    rows = [
        (n - 50, (scale * rng.integers(-4, 5, rng.integers(7)) + n % 2).tolist())
        for n in range(200)
    ]
    rows += [(7, [4 * scale] * 6)] * 100 + [
        (None, [5 * scale]),
        (None, [0, -5 * scale]),
        (8, [-5 * scale]),
    ]
    queries = [*rows[::9], *rows[-3:], (500, [1] * 9)]
    index = build_index(
        vectors(spark, [*rows, (1, None), (2, [1, None])]),
        block_size=4,
        shard_entries=300,
    )
    hits_df = search(
        index, vectors(spark, [*queries, (3, None)]), 5, skip_own, group_entries=100
    )
    assert_rows(hits_df, brute_force(rows, queries, 5, skip_own))
    assert "Join" not in get_physical_plan(
        hits_df
    ) and "Cartesian" not in get_physical_plan(hits_df)
    shard_sizes = (
        index.blocks.selectExpr("shard", "size(ids) AS size")
        .groupBy("shard")
        .sum("size")
        .collect()
    )
    assert max(size for _, size in shard_sizes) < 75


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(64), make_edge_case_rows(3)[:2], [(0, []), (1, [])], []],
    ids=len,
)
def test_job_matches_brute_force_on_edge_cases(spark, tmp_path, rows):
    input_dir = write_embeddings(spark, tmp_path, rows)
    documents = read_quantised_rows(input_dir, 64)
    queries = [row for row in documents if row[0] is not None and row[0] % 20 == 0]
    assert_rows(
        best_matches(spark, input_dir),
        brute_force(documents, queries, 20, skip_own=True),
    )


def test_job_matches_duckdb_sql(spark):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir('sf0.1')}/embeddings.parquet").create_view(
        "embeddings"
    )
    assert (
        assert_matches_sql(
            best_matches(spark, data_dir("sf0.1")),
            connection,
            build_statement("best_matches"),
        )
        > 0
    )


def test_rejects_float_vectors_and_score_overflow(spark):
    with pytest.raises(TypeError, match="integers"):
        build_index(vectors(spark, [(1, [0.5])], "float"))
    overflow_df = vectors(spark, [(1, [2**32])])
    with pytest.raises(ValueError, match="64 bits"):
        search(build_index(overflow_df), overflow_df, 1)
