import os

import pytest
from pyspark.errors import StreamingQueryException

from tests.landed import write_export
from tests.support import assert_matches_sql, assert_rows, connect_duckdb
from tractwise.duckdb_sql import build_statement
from tractwise.sources.outputs import JobFolder
from tractwise.sources.scans import scan_tsv
from tractwise.sources.store import StoredTable
from tractwise.sources.typed_scans import scan_typed
from tractwise.streaming.files import (
    start_file_stream,
    read_file_path_stream,
    stream_census_files,
)


@pytest.fixture
def folder(spark, tmp_path) -> JobFolder:
    return JobFolder(spark, "lines", str(tmp_path / "out"))


@pytest.fixture
def catch_up(spark, tmp_path, folder):
    """Return a function that streams all new files in ``in`` and returns the file count of each micro-batch."""

    def run_stream(files_per_batch: int = 10) -> list[int]:
        batch_sizes = []

        def scan_files(files):
            batch_sizes.append(len(files))
            return scan_typed(
                spark,
                files,
                "\t",
                ["Code", "Total"],
                kinds={"Code": "text", "Total": "integer"},
            )

        start_file_stream(
            read_file_path_stream(spark, str(tmp_path / "in"), files_per_batch),
            scan_files,
            folder,
        ).awaitTermination()
        return batch_sizes

    return run_stream


def test_reads_only_new_files_regardless_of_name_age_or_layout(
    tmp_path, folder, catch_up
):
    write_export(tmp_path / "in" / "a1.tsv", "Code;Total", "01;1.000", "01;1.000")
    assert catch_up() == [1] and catch_up() == []
    for i, name in enumerate(["a[1].tsv", "a*.tsv", "deeper/{año} 100%41?.tsv"]):
        write_export(tmp_path / "in" / name, "Total;Other;Code", f"{i};x;02")
        os.utime(tmp_path / "in" / name, (1e9, 1e9))
    assert catch_up(files_per_batch=2) == [2, 1]
    assert_rows(
        folder.table.read(),
        [("01", 1_000), ("01", 1_000), ("02", 0), ("02", 1), ("02", 2)],
    )


def test_writes_exactly_once_on_failure_before_or_after_commit(
    tmp_path, folder, catch_up, stop_at_commit, monkeypatch
):
    write_export(tmp_path / "in" / "a.tsv", "Code;Total", "01;1")
    with stop_at_commit(folder.table, 1):
        catch_up()
    original_commit = StoredTable.commit

    def commit_then_fail(table, version):
        original_commit(table, version)
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(StoredTable, "commit", commit_then_fail)
        catch_up()
    assert catch_up() == []
    assert_rows(folder.table.read(), [("01", 1)])


def test_schema_mismatch_fails_the_stream(spark, tmp_path, folder, catch_up):
    write_export(tmp_path / "in" / "a.tsv", "Code;Total", "01;1")
    catch_up()
    write_export(tmp_path / "in" / "b.tsv", "Other", "x")
    query = start_file_stream(
        read_file_path_stream(spark, str(tmp_path / "in")),
        lambda files: scan_tsv(spark, files),
        folder,
    )
    with pytest.raises(StreamingQueryException, match="columns and types"):
        query.awaitTermination()
    assert_rows(folder.table.read(), [("01", 1)])


def test_directory_source_matches_file_table_source(
    spark, awkward_dir, folder_of_files
):
    lines_df = stream_census_files(spark, folder_of_files)
    assert (
        assert_matches_sql(
            lines_df,
            connect_duckdb(awkward_dir),
            build_statement("stream_census_files"),
        )
        > 0
    )
