from types import SimpleNamespace

import pytest

from tests.support import assert_rows, get_physical_plan
from tractwise import runtime
from tractwise.sources.filesystem import StoragePath


def test_broadcasts_only_small_tables(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(runtime.BROADCAST_LIMIT_SETTING, 500)
    for length, is_broadcast in ((1, True), (100, False)):
        lookup_df = spark.range(10).selectExpr("id", f"repeat('x', {length}) AS text")
        joined_df = spark.range(99).join(runtime.broadcast_if_small(lookup_df), "id")
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(3), 3, "ids")) == 3
    with pytest.raises(ValueError, match="more than 2 ids"):
        runtime.collect_bounded(spark.range(3), 2, "ids")


def test_intermediate_results_are_written_to_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        shared_dir in file
        for file in runtime.materialize_to_parquet(spark.range(3)).inputFiles()
    )
    assert_rows(runtime.materialize(spark.range(2)), [[0], [1]])
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def exists(df) -> bool:
        return StoragePath(spark, df.inputFiles()[0]).exists()

    unscoped_df = runtime.materialize_to_parquet(spark.range(1))
    with runtime.scratch_scope(spark):
        outer_df = runtime.materialize_to_parquet(spark.range(1))
        with pytest.raises(KeyError), runtime.scratch_scope(spark):
            inner_df = runtime.materialize_to_parquet(spark.range(1))
            raise KeyError
        assert exists(outer_df) and not exists(inner_df)
    assert (
        exists(unscoped_df)
        and not exists(outer_df)
        and exists(runtime.materialize_to_parquet(spark.range(1)))
    )


def test_shared_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_actions_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("team", "statistics")
    assert runtime.run_concurrently(
        spark, [lambda: context.getLocalProperty("team"), lambda: 2]
    ) == ["statistics", 2]
