import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_rows
from tractwise.llm.sharding import assign_shards, write_shards


def brute_force_min_capacity(sizes: list[int], num_shards: int) -> int:
    """Return the minimum size of the largest shard, using dynamic programming over all contiguous partitions."""
    prefix_sums = np.cumsum([0, *sizes])
    best = prefix_sums.copy()
    for _ in range(num_shards - 1):
        best = np.array(
            [
                np.maximum(best, total - prefix_sums)[: stop + 1].min()
                for stop, total in enumerate(prefix_sums)
            ]
        )
    return int(best[-1])


def make_skewed_rows(count: int) -> list[tuple]:
    rng = random.Random(count)
    return [
        (n, f"{n % (count * 9 // 10)}é" * int(rng.paretovariate(1.5)))
        for n in range(count)
    ]


@pytest.mark.parametrize(
    "rows, shards",
    [
        (make_skewed_rows(9_000), 5),
        (make_skewed_rows(600), 24),
        (make_skewed_rows(600) + [(7, "one row, repeated")] * 300, 24),
        ([(n, f"{n:02}") for n in range(25)], 24),
        (EDGE_CASE_ROWS, 24),
        (make_skewed_rows(50), 1),
    ],
    ids=["many groups", "many shards", "hot group", "ties", "odd rows", "one shard"],
)
def test_assign_shards_minimises_largest_shard(spark, many_partitions, rows, shards):
    assigned_rows = assign_shards(
        make_documents_df(spark, rows), shards, keep=["doc_id", "text", "slot"]
    ).collect()
    assert Counter((row.doc_id, row.text) for row in assigned_rows) == Counter(rows)

    group_sizes = Counter()
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shard_by_digest = {}
    for row in assigned_rows:
        content = (row.text or "").encode()
        digest = hashlib.sha256(content).hexdigest()
        assert (
            row.size == len(content) + 8
            and shard_by_digest.setdefault(digest, row.shard) == row.shard
        )
        group_sizes[digest] += row.size
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert [shard_by_digest[digest] for digest in sorted(shard_by_digest)] == sorted(
        shard_by_digest.values()
    )
    assert sorted(shard_sizes) == list(range(min(shards, len(group_sizes))))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert max(shard_sizes.values()) == brute_force_min_capacity(
        [group_sizes[digest] for digest in sorted(group_sizes)], shards
    )


def test_trailing_shards_are_not_underfilled(spark):
    assigned_df = assign_shards(
        make_documents_df(spark, [(n, f"{n:02}") for n in range(49)]), 24
    )
    assert Counter(
        count for _, count in assigned_df.groupBy("shard").count().collect()
    ) == {2: 23, 3: 1}


def test_hot_group_keeps_other_shards_balanced(spark):
    rows = [(n, f"{n:04}") for n in range(2_000)] + [(n, "copy") for n in range(1_000)]
    shard_sizes = sorted(
        size
        for _, size in assign_shards(make_documents_df(spark, rows), 12)
        .groupBy("shard")
        .sum("size")
        .collect()
    )
    assert shard_sizes[-1] == 12_000 and shard_sizes[-2] <= 24_000 / 10


@pytest.mark.parametrize(
    "rows", [make_skewed_rows(600) + EDGE_CASE_ROWS, []], ids=["odd rows", "empty"]
)
def test_write_shards_writes_all_rows_in_slot_order(
    spark, many_partitions, tmp_path, rows
):
    docs_df = make_documents_df(spark, rows)
    output_dir = tmp_path / "shards"
    summary_df = write_shards(docs_df, str(output_dir), 2)
    files_by_shard = [
        sorted(output_dir.glob(f"shard={shard}/*.parquet"))
        for shard in range(2 if rows else 0)
    ]
    shards = [
        [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
        for files in files_by_shard
    ]
    assert all(
        pq.read_metadata(file).num_rows < len(rows) / 5
        for files in files_by_shard
        for file in files
    )
    assert Counter(
        (row["doc_id"], row["text"]) for shard_rows in shards for row in shard_rows
    ) == Counter(rows)
    assert all(
        row[f"{name} (2)"] == "other"
        for shard_rows in shards
        for row in shard_rows
        for name in ("size", "shard", "slot")
    )
    assert all(
        [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        for shard_rows in shards
    )
    assert_rows(
        summary_df,
        [
            (shard, len(shard_rows), sum(row["size"] for row in shard_rows))
            for shard, shard_rows in enumerate(shards)
        ],
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(docs_df, str(output_dir), 2)
