"""Definitions and helpers shared by the six datasets."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.places import geographic_level
from tractwise.operators.projection import rename_columns
from tractwise.operators.reshape import unpivot_indicators
from tractwise.sources.outputs import JobFolder
from tractwise.sources.store import StoredTable
from tractwise.vocabulary import KEY_HEADERS

HEADERS = tuple(KEY_HEADERS.values())
# Indicator columns must not use these names.
RESERVED_KEY_NAMES = (*KEY_HEADERS, *HEADERS)

LEVEL_KEYS = {
    "Municipality": ("Municipality code",),
    "Districts": ("Municipality code", "District code"),
    "Sections": ("Municipality code", "District code", "Section code"),
}


@dataclass(frozen=True)
class Dataset:
    """A table that is built once from the input directory and then read from storage.

    Attributes:
        name: The dataset's subdirectory within the output directory.
        build: Publishes the table, given the session, the input directory and the dataset's :class:`JobFolder`.
        levels: Returns the stored table as one wide table per administrative level.
        rows: Returns the stored table in long format, with a schema that does not depend on the data.
    """

    name: str
    build: Callable[..., object]
    levels: Callable[[StoredTable], dict[str, DataFrame]]
    rows: Callable[[StoredTable], DataFrame]

    def stored(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None,
        **options: object,
    ) -> StoredTable:
        """Return the stored table, building it first with ``options`` if it is missing or partially written."""
        output = JobFolder(spark, self.name, output_dir)
        if not output.table.is_complete():
            self.build(spark, input_dir, output, **options)
        return output.table


def rename_keys_to_headers(df: DataFrame) -> DataFrame:
    """Give the key columns the headers of the delivered tables, such as ``Municipality code``."""
    return rename_columns(df, KEY_HEADERS)


def rename_headers_to_keys(df: DataFrame) -> DataFrame:
    """Restore the key column names, reversing :func:`rename_keys_to_headers`."""
    return rename_columns(df, dict(zip(HEADERS, KEY_HEADERS)))


def unpivot_by_level(
    wide_df: DataFrame, dtype: str, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot a stored wide table to rows of ``level``, the keys, ``name`` and ``value``, dropping null values."""
    return rename_headers_to_keys(
        unpivot_indicators(wide_df, [*HEADERS, *extra_keys], dtype)
    ).select(geographic_level(), "*")
