"""Versioned table storage with atomic commits, so readers never see a partial write.

Spark writes the rows to a new folder under ``data/``. Once that succeeds, a JSON manifest under ``versions/`` records
the schema and the folders that make up the table. If a job fails midway, the previous version stays current. Reads
never infer the schema, so codes keep their leading zeros. Nothing is overwritten or deleted. Concurrent writers are
not supported.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tractwise.functions.columns import column, quoted
from tractwise.runtime import create_literal_table
from tractwise.sources.filesystem import StoragePath

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_TEXT_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_TEXT_WRITE_OPTIONS = {
    **_TEXT_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Cap the file size: values may contain line breaks, so the files are not splittable.
    "maxRecordsPerFile": 1_000_000,
}
# With a null sentinel that never occurs in the data, an empty field reads as null and a quoted one as an empty string.
_TEXT_READ_OPTIONS = {
    **_TEXT_OPTIONS,
    "multiLine": True,
    "mode": "FAILFAST",
    "nullValue": "\x00null\x00",
}
_WRITE_OPTIONS = {
    "parquet": {"format": "parquet"},
    "tsv": {"format": "csv", "sep": "\t", **_TEXT_WRITE_OPTIONS},
    "csv": {"format": "csv", "sep": ",", **_TEXT_WRITE_OPTIONS},
}
_READ_OPTIONS = {
    "parquet": {"format": "parquet"},
    "tsv": {"format": "csv", "sep": "\t", **_TEXT_READ_OPTIONS},
    "csv": {"format": "csv", "sep": ",", **_TEXT_READ_OPTIONS},
}


@dataclasses.dataclass(frozen=True)
class TableVersion:
    """The manifest of one table snapshot."""

    fmt: str
    schema: dict
    partition_by: list[str]
    # Maps each value of the first partition column to its folder. An unpartitioned table has one entry per write.
    folders: dict[str, str]
    # The names of the batches merged so far.
    batches: Sequence[str] = ()

    def including(self, batch_name: str | None) -> TableVersion:
        return dataclasses.replace(
            self, batches=sorted({*self.batches, batch_name} - {None})
        )


def _format_partition_value(value: object) -> str:
    return _NULL_PARTITION if value in (None, "") else str(value)


class StoredTable:
    """A versioned table stored as Parquet, TSV or CSV files under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def is_complete(self) -> bool:
        """Return whether the table has a committed version."""
        return self._current_number() > 0

    def merged_batches(self) -> Sequence[str]:
        """Return the names of the batches included in the current version."""
        return self._current().batches if self.is_complete() else ()

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current version, optionally pruned to the given values of its first partition column."""
        return self.read_version(self._current(), partitions)

    def read_version(
        self, version: TableVersion, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        """Read a staged or committed version."""
        schema = StructType.fromJson(version.schema)
        keys = (
            version.folders.keys()
            if partitions is None
            else set(map(_format_partition_value, partitions))
        )
        paths = [
            f"{self.path}/data/{folder}"
            for key, folder in version.folders.items()
            if key in keys
        ]
        if not paths:
            return create_literal_table(self.spark, [], schema)
        df = self.spark.read.load(
            paths,
            schema=schema,
            basePath=f"{self.path}/data",
            **_READ_OPTIONS[version.fmt],
        )
        return df.selectExpr(*map(quoted, schema.names))

    def stage(
        self,
        df: DataFrame,
        fmt: str = "parquet",
        partition_by: Sequence[str] = (),
        *,
        rebalance: bool = True,
        **writer_options: object,
    ) -> TableVersion:
        """Write ``df`` as a staged version, which is not visible to readers until committed.

        With ``rebalance`` the rows are shuffled first, so a small partition gets one file and a skewed one is split
        across tasks. The shuffle is not worthwhile if there are few partitions or rows are already clustered by them.
        """
        if fmt not in _WRITE_OPTIONS:
            raise ValueError(
                f"Unknown format {fmt!r}; choose from {sorted(_WRITE_OPTIONS)}."
            )
        if partition_by and rebalance:
            df = df.hint("rebalance", *map(column, partition_by))
        write_folder = f"write_id={uuid.uuid4()}"
        target_path = f"{self.path}/data/{write_folder}"
        df.write.save(
            target_path,
            partitionBy=list(partition_by),
            **(_WRITE_OPTIONS[fmt] | writer_options),
        )
        folders = {write_folder: write_folder}
        if partition_by:
            partition_folders = [
                child
                for child in StoragePath(self.spark, target_path).children()
                if "=" in child
            ]
            folders = {
                unquote(child.partition("=")[2]): f"{write_folder}/{child}"
                for child in partition_folders
            }
        return TableVersion(
            fmt, df.schema.toNullable().jsonValue(), list(partition_by), folders
        )

    def commit(self, version: TableVersion) -> None:
        """Commit a staged version as the current version."""
        self._version_file(self._current_number() + 1).create_text(
            json.dumps(dataclasses.asdict(version))
        )

    def replace(
        self, df: DataFrame, fmt: str = "parquet", partition_by: Sequence[str] = ()
    ) -> None:
        """Replace the table's contents with ``df``."""
        self.commit(self.stage(df, fmt, partition_by))

    def append(
        self, df: DataFrame, batch_name: str | None = None, **writer_options: object
    ) -> None:
        """Append ``df`` to an unpartitioned Parquet table, creating the table if it does not exist."""
        staged = self.stage(df, **writer_options)
        previous = self._current() if self.is_complete() else staged
        self.commit(
            dataclasses.replace(
                previous, folders=previous.folders | staged.folders
            ).including(batch_name)
        )

    def replace_partitions(
        self,
        df: DataFrame,
        partition_column: str,
        partition_values: Iterable[object],
        batch_name: str | None = None,
        *,
        rebalance: bool = True,
    ) -> None:
        """Replace the partitions in ``partition_values`` with ``df``, leaving other partitions' files untouched."""
        current = self._current() if self.is_complete() else None
        if current and current.partition_by != [partition_column]:
            raise ValueError(
                f"{self.path} is not in folders by {partition_column!r} alone."
            )
        if current and df.dtypes != self.read_version(current, ()).dtypes:
            raise ValueError(
                f"The new rows do not have the columns and types of {self.path}."
            )
        staged = self.stage(
            df,
            current.fmt if current else "parquet",
            [partition_column],
            rebalance=rebalance,
        )
        replaced_partitions = set(map(_format_partition_value, partition_values))
        if unexpected_partitions := staged.folders.keys() - replaced_partitions:
            raise ValueError(
                f"Rows for partitions {sorted(unexpected_partitions)} are not among those being replaced."
            )
        previous = current or dataclasses.replace(staged, folders={})
        unchanged_folders = {
            key: folder
            for key, folder in previous.folders.items()
            if key not in replaced_partitions
        }
        self.commit(
            dataclasses.replace(
                previous, folders=unchanged_folders | staged.folders
            ).including(batch_name)
        )

    def merge(
        self,
        updates: DataFrame,
        partition_column: str,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_name: str | None = None,
        *,
        rebalance: bool = True,
    ) -> list[str]:
        """Rewrite the partitions affected by ``updates`` as ``merge_fn(existing, updates)`` and return their values.

        A missing table is treated as empty. If the table exists, ``updates`` is read twice and should be materialized.
        """
        if not self.is_complete():
            initial = self.stage(
                merge_fn(updates.limit(0), updates),
                partition_by=[partition_column],
                rebalance=rebalance,
            )
            self.commit(initial.including(batch_name))
            return list(initial.folders)
        # The manifest lists every partition anyway, so this collects no more than the commit will contain.
        affected_partitions = [
            _format_partition_value(value)
            for (value,) in updates.select(quoted(partition_column))
            .distinct()
            .collect()
        ]
        merged = merge_fn(self.read(affected_partitions), updates)
        self.replace_partitions(
            merged,
            partition_column,
            affected_partitions,
            batch_name,
            rebalance=rebalance,
        )
        return affected_partitions

    def data_folders(self) -> list[str]:
        """Return the current version's data folders, for use by external readers."""
        return [
            f"{self.path}/data/{folder}" for folder in self._current().folders.values()
        ]

    def superseded_folders(self) -> list[str]:
        """Return data folders the current version does not reference, for a retention job to delete between runs."""
        referenced_folders = {
            folder.split("/")[0] for folder in self._current().folders.values()
        }
        all_folders = StoragePath(self.spark, f"{self.path}/data").children()
        return [
            f"{self.path}/data/{name}"
            for name in all_folders
            if name not in referenced_folders
        ]

    def _current_number(self) -> int:
        name = StoragePath(self.spark, f"{self.path}/versions").last_child("*.json")
        return int(name.removesuffix(".json")) if name else 0

    def _version_file(self, version_number: int) -> StoragePath:
        return StoragePath(
            self.spark, f"{self.path}/versions/{version_number:010d}.json"
        )

    def _current(self) -> TableVersion:
        version_number = self._current_number()
        if version_number == 0:
            raise FileNotFoundError(f"No complete table is stored at {self.path}.")
        return TableVersion(
            **json.loads(self._version_file(version_number).read_text())
        )


def publish_table(
    df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or replace the table at ``path`` with ``df``, then read it back and return it."""
    table = StoredTable(df.sparkSession, path)
    table.replace(df, fmt, partition_by)
    return table.read()
