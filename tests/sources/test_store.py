from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_rows
from tractwise.operators.joins import upsert
from tractwise.sources.outputs import JobFolder
from tractwise.sources.store import StoredTable, publish_table

EDGE_CASE_TEXT = st.none() | st.text(alphabet=" \t\r\n,\"'\\#0aÑ€", max_size=6)


@pytest.mark.parametrize("fmt", ["parquet", "tsv", "csv"])
def test_publish_preserves_types_and_leading_zeros(table, tmp_path, fmt):
    rows = [
        (
            "08",
            2021,
            "001",
            0.1 + 0.2,
            2**60,
            True,
            datetime(2023, 3, 12, 2, 30, 0, 123456),
        ),
        ("a/b=%41", 2022, None, None, None, None, None),
        (None, None, "1e3", 1e-300, -1, False, None),
    ]
    schema = "province string, year int, `Code ~ a.b` string, x double, n bigint, flag boolean, t timestamp_ntz"
    df = table(schema, rows)
    published_df = publish_table(df, tmp_path, fmt, ["province", "year"])
    assert published_df.dtypes == df.dtypes
    assert_rows(published_df, rows)
    assert_rows(
        StoredTable(df.sparkSession, tmp_path).read(["a/b=%41", None, "absent"]),
        rows[1:],
    )


@given(st.lists(st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT), min_size=100, max_size=200))
@example([(None, None), ("", ""), ("#", " "), ("a\r\nb", "\r"), ("null", "\\N")])
def test_arbitrary_text_round_trips_through_tsv(table, tmp_path, rows):
    assert_rows(publish_table(table("a string, b string", rows), tmp_path, "tsv"), rows)


def test_republish_replaces_rows_without_deleting_files(spark, table, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("not part of the table")
    previous_df = publish_table(
        table("p int, v int", [(1, 1), (2, 2)]), tmp_path, partition_by=["p"]
    )
    assert_rows(
        publish_table(table("p int, v int", [(1, 3)]), tmp_path, partition_by=["p"]),
        [(1, 3)],
    )
    assert_rows(previous_df, [(1, 1), (2, 2)])
    assert unrelated_file.exists()
    (superseded_dir,) = StoredTable(spark, tmp_path).superseded_folders()
    assert all(superseded_dir in file for file in previous_df.inputFiles())


def test_empty_partitioned_table_preserves_schema(table, tmp_path):
    published_df = publish_table(
        table("p string, v array<int>", []), tmp_path, partition_by=["p"]
    )
    assert published_df.dtypes == [("p", "string"), ("v", "array<int>")]
    assert published_df.isEmpty()


def test_staged_rows_are_not_visible_to_readers(spark, tmp_path):
    stored_table = StoredTable(spark, tmp_path)
    stored_table.stage(spark.range(3))
    assert not stored_table.is_complete()
    with pytest.raises(FileNotFoundError):
        stored_table.read()


def test_merge_rewrites_only_affected_partitions(spark, table, tmp_path):
    stored_table = StoredTable(spark, tmp_path)
    stored_table.replace(
        table("p int, k int, v int", [(1, 1, 1), (2, 2, 2), (2, 3, 3)]),
        partition_by=["p"],
    )
    unaffected_files = stored_table.read([1]).inputFiles()
    updates_df = table("p int, k int, v int", [(2, 2, 9), (3, 4, 4)])
    assert sorted(
        stored_table.merge(
            updates_df, "p", lambda old, new: upsert(old, new, ["k"]), "first"
        )
    ) == ["2", "3"]
    assert_rows(stored_table.read(), [(1, 1, 1), (2, 2, 9), (2, 3, 3), (3, 4, 4)])
    assert stored_table.read([1]).inputFiles() == unaffected_files
    assert stored_table.merged_batches() == ["first"]


def test_replace_partitions_rejects_partition_or_schema_mismatch(
    spark, table, tmp_path
):
    stored_table = StoredTable(spark, tmp_path)
    stored_table.replace(table("p int, v int", [(1, 1)]), partition_by=["p"])
    with pytest.raises(ValueError, match="not among"):
        stored_table.replace_partitions(table("p int, v int", [(1, 5)]), "p", [2])
    with pytest.raises(ValueError, match="columns and types"):
        stored_table.replace_partitions(table("p int, v string", [(1, "x")]), "p", [1])
    with pytest.raises(ValueError, match="not in folders by"):
        stored_table.replace_partitions(table("p int, v int", [(1, 5)]), "v", [5])
    assert_rows(stored_table.read(), [(1, 1)])


def test_failed_report_leaves_job_output_incomplete(spark, tmp_path):
    job_output = JobFolder(spark, "job", tmp_path)
    failing_df = spark.range(1).select(F.raise_error("made to fail").cast("int"))
    with pytest.raises(Exception, match="made to fail"):
        job_output.publish(spark.range(3), reports={"bad": failing_df})
    assert not job_output.table.is_complete()


def test_job_output_defaults_to_unique_path_in_shared_dir(spark):
    first, second = (Path(JobFolder(spark, "job").path) for _ in range(2))
    assert first != second
    assert first.parent == Path(spark.conf.get("spark.checkpoint.dir"))
