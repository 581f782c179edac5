from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession

from tests.awkward_tables import EDGE_CASE_TABLES
from tests.landed import write_tables
from tractwise import build_session
from tractwise.runtime import create_literal_table
from tractwise.sources.store import StoredTable, TableVersion

# Each Hypothesis example launches Spark jobs, so use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        local_cores=8,
        settings={
            "spark.driver.memory": "6g",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "2",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Results must not depend on the session time zone, so test in one far from both UTC and Spain.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[[str, Iterable[Sequence]], DataFrame]:
    """Return a factory that builds a small DataFrame from a DDL schema and rows."""
    return lambda schema, rows: create_literal_table(spark, rows, schema)


@pytest.fixture
def configure(spark: SparkSession):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key)
        if value is not None:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable AQE partition coalescing so that groups span multiple shuffle partitions."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 7)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def folder_of_files(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write each edge-case ``export_files`` row to its own file and return the root directory."""
    root = tmp_path_factory.mktemp("files")
    for file in EDGE_CASE_TABLES["export_files"]:
        path = (
            root
            / "export_files"
            / file["dataset"]
            / f"table_no={file['table_no']}"
            / f"{file['export_id']}.txt"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes((file["content"] or "").encode())
    return str(root)


@pytest.fixture
def stop_at_commit(monkeypatch: pytest.MonkeyPatch):
    """Return a context manager that fails a job after its n-th write to the target table, just before the commit."""

    @contextmanager
    def inject_commit_failure(target: StoredTable, nth: int) -> Iterator[None]:
        original_commit = StoredTable.commit
        attempts = itertools.count(1)

        def commit_or_fail(table: StoredTable, version: TableVersion) -> None:
            if table.path == target.path and next(attempts) == nth:
                raise RuntimeError("stopped by the test")
            original_commit(table, version)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(StoredTable, "commit", commit_or_fail)
            yield

    return inject_commit_failure
