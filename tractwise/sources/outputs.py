"""Output directory management for a job's main table, quarantined input and reports."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tractwise.runtime import run_concurrently, new_scratch_path
from tractwise.sources.filesystem import StoragePath
from tractwise.sources.store import StoredTable, TableVersion

# Pass a callable if building the DataFrame triggers Spark jobs, so that they run concurrently with the other writes.
LazyTable = DataFrame | Callable[[], DataFrame]
NamedTables = Mapping[str, LazyTable] | None


def _resolve_table(table: LazyTable) -> DataFrame:
    return table if isinstance(table, DataFrame) else table()


class JobFolder:
    """The output directory ``<output_dir>/<job>``, containing ``table``, ``quarantine/<name>`` and ``reports/<name>``.

    If ``output_dir`` is not set, a new directory in the cluster's shared scratch space is used.
    """

    def __init__(self, spark: SparkSession, job: str, output_dir: str | None = None):
        self.spark = spark
        self.path = (
            f"{output_dir}/{job}" if output_dir else new_scratch_path(spark, job)
        )
        self.table = StoredTable(spark, f"{self.path}/table")

    def side_table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/{name}")

    def quarantine(self, name: str) -> StoredTable:
        return self.side_table(f"quarantine/{name}")

    def report(self, name: str) -> StoredTable:
        return self.side_table(f"reports/{name}")

    def findings(self) -> dict[str, int]:
        """Return the row count of each committed quarantine and report table."""
        names = [
            f"{subdir}/{name}"
            for subdir in ("quarantine", "reports")
            for name in StoragePath(self.spark, f"{self.path}/{subdir}").children()
        ]
        return {
            name: self.side_table(name).read().count()
            for name in names
            if self.side_table(name).is_complete()
        }

    def record(
        self, *, quarantine: NamedTables = None, reports: NamedTables = None
    ) -> None:
        """Write the quarantine and report tables."""
        run_concurrently(self.spark, self._side_writes(quarantine, reports))

    def publish(
        self,
        table: LazyTable,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        *,
        rebalance: bool = True,
        quarantine: NamedTables = None,
        reports: NamedTables = None,
    ) -> DataFrame:
        """Write the job's main table and side tables, then read back and return the main table.

        The main table is committed last, so its commit guarantees that the whole job finished.
        """

        def stage_table() -> TableVersion:
            return self.table.stage(
                _resolve_table(table), file_format, partition_by, rebalance=rebalance
            )

        version, *_ = run_concurrently(
            self.spark, [stage_table, *self._side_writes(quarantine, reports)]
        )
        self.table.commit(version)
        return self.table.read_version(version)

    def _side_writes(
        self, quarantine: NamedTables, reports: NamedTables
    ) -> list[Callable[[], None]]:
        def write(target: StoredTable, table: LazyTable) -> None:
            target.replace(_resolve_table(table))

        return [
            *(
                partial(write, self.quarantine(name), table)
                for name, table in (quarantine or {}).items()
            ),
            *(
                partial(write, self.report(name), table)
                for name, table in (reports or {}).items()
            ),
        ]
