"""Join the numbered tables of a publication in a single aggregation.

A publication has several tables per *scope*: per province for the atlas, per year for the census. Within a scope the
tables are inner-joined on the place key, and an indicator present in several tables is taken from the first. Pivoting
each table and joining the results would shuffle every row more than once, with a query plan that grows with the number
of scopes. Instead, a first scan discovers the publication's *layout*, and a second groups the rows by place, populating
all columns and tracking which tables are present. The layout is never collected to the driver, so it can be any size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from copy import copy
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractwise.operators.aggregation import dedupe_observations
from tractwise.operators.joins import join_lookup
from tractwise.operators.reshape import collect_pivot_labels, pivot_slots, with_slots
from tractwise.runtime import run_concurrently, is_small, materialize

# Values per pack. This many take about as much space as their shared place key, so sparse packs add little overhead.
_PACK_SLOTS = 16


class TableSet:
    """A publication's long-format rows and its layout.

    Args:
        lines: Rows with the ``scope`` column, ``table_no``, the ``dimensions`` and ``value``.
        scope: The column that groups the tables to be joined. Must not be null.
        dimensions: The columns that identify what a row measures.
        add_name: Adds the indicator ``name`` column from the dimensions. Applied to the layout only, not to every row.
        extra_aggs: Additional aggregates to compute for each layout row.

    Attributes:
        layout: One row per distinct scope, ``table_no`` and dimensions, with the indicator ``name`` and an ``owns``
            flag that is true if this table is the first in its scope to contain that name.
    """

    def __init__(
        self,
        lines: DataFrame,
        scope: str,
        dimensions: Sequence[str],
        add_name: Callable[[DataFrame], DataFrame],
        extra_aggs: Sequence[Column] = (),
    ):
        layout_keys = [scope, "table_no", *dimensions]
        # Use a struct as the join key: unlike plain columns, struct fields compare null-safely.
        self._kind = F.struct(*layout_keys).alias("_kind")
        self._lines = lines.select("*", self._kind)
        self._scope = scope
        is_owner = F.col("table_no") == F.min("table_no").over(
            Window.partitionBy(scope, "name")
        )
        layout_df = lines.groupBy(layout_keys).agg(self._kind, *extra_aggs)
        table_rank = (
            F.dense_rank().over(Window.partitionBy(scope).orderBy("table_no")) - 1
        )
        self.layout = materialize(
            add_name(layout_df)
            .withColumn("_rank", table_rank)
            .withColumn("owns", is_owner)
        )
        tables_df = self.layout.groupBy(scope).agg(
            F.sort_array(F.collect_set("table_no")).alias("_tables")
        )
        max_rank_df = self.layout.agg(F.zeroifnull(F.max("_rank")))
        self._tables, (self._highest_rank,), self._is_small = run_concurrently(
            lines.sparkSession,
            [
                partial(materialize, tables_df),
                max_rank_df.first,
                partial(is_small, self.layout),
            ],
        )

    def names(self, condition: Column | None = None) -> list[str]:
        """Return the layout's sorted indicator names for use as pivot labels, optionally filtered by ``condition``."""
        return collect_pivot_labels(
            self.layout if condition is None else self.layout.filter(condition), "name"
        )

    def named_lines(self, indicators_df: DataFrame) -> DataFrame:
        """Return rows from any table that match a scope and ``name`` pair in ``indicators_df``, with ``name`` added."""
        return self._describe(
            self.layout.join(indicators_df, [self._scope, "name"], "semi").select(
                "_kind", "name"
            )
        )

    def of_places(self, places_df: DataFrame, measured_small: bool = False) -> TableSet:
        """Return a copy whose rows are semi-joined to the materialized ``places_df``. The layout is not filtered."""
        filtered = copy(self)
        filtered._lines = join_lookup(
            self._lines, places_df, places_df.columns, "semi", measured_small
        )
        return filtered

    def outer_join(self, keys: Sequence[str], columns: Mapping[str, str]) -> DataFrame:
        """Return one row per scope and ``keys`` (null-safe), with the sorted ``missing_tables`` that have no match.

        ``columns`` maps the requested indicator names to column names. Each column holds the minimum value from the
        table that owns the name; nulls are never filled from other tables.
        """
        slots_df = with_slots(self.layout, "name", list(columns))
        lookup_df = slots_df.select(
            "_kind", "_rank", F.when(F.col("owns"), F.col("_slot")).alias("_slot")
        )
        # Track which of the scope's tables are present in a bitmask, one bit per table.
        bitmask_words = (
            f"bit_or(IF(_rank DIV 64 = {word_index}, shiftleft(1L, _rank % 64), 0L))"
            for word_index in range(self._highest_rank // 64 + 1)
        )
        place_keys = [self._scope, *keys]
        seen_bitmask = F.expr(f"array({', '.join(bitmask_words)}) AS _seen")
        slotted_df = self._describe(lookup_df).select(
            *place_keys, "_rank", "_slot", "value"
        )
        wide_df = self._with_tables(
            pivot_slots(slotted_df, place_keys, "value", columns, seen_bitmask)
        )
        missing_tables = F.expr(
            "filter(_tables, (number, rank) -> getbit(_seen[rank DIV 64], rank % 64) = 0)"
        )
        return wide_df.withColumn("missing_tables", missing_tables).drop(
            "_tables", "_seen"
        )

    def inner_join(self, keys: Sequence[str], columns: Mapping[str, str]) -> DataFrame:
        """Return the :meth:`outer_join` rows present in every table of their scope, even if with a null value."""
        return (
            self.outer_join(keys, columns)
            .filter(F.size("missing_tables") == 0)
            .drop("missing_tables")
        )

    def entries(self, keys: Sequence[str]) -> DataFrame:
        """Return the :meth:`inner_join` rows with indicators in an array, which supports any number of names.

        Each row has ``entries``: ``name`` and ``value`` structs for its non-null values, sorted by name. A place's
        values from each table are batched into packs before names are joined on, so no task holds every input row.
        """
        place_keys = [self._scope, *keys]
        pack_keys = ["table_no", "_pack"]
        layout_df = self._packed_layout()
        slotted_df = self._describe(layout_df.select("_kind", "_pack", "_slot")).select(
            *place_keys, *pack_keys, "_slot", "value"
        )
        packs_df = dedupe_observations(
            slotted_df, "value", within=place_keys, slots=_PACK_SLOTS
        )
        names_df = layout_df.groupBy(self._scope, *pack_keys).agg(
            F.sort_array(F.collect_set("_name")).alias("_names")
        )
        named_df = join_lookup(
            packs_df, names_df, [self._scope, *pack_keys], "left", self._is_small
        )
        pack_entries = F.arrays_zip(F.col("_names").alias("name"), "value")
        non_null_entries = F.collect_list(
            F.filter(pack_entries, lambda entry: F.isnotnull(entry["value"]))
        )
        places_df = named_df.groupBy(place_keys).agg(
            F.size(F.collect_set("table_no")).alias("_seen"),
            F.sort_array(F.flatten(non_null_entries)).alias("entries"),
        )
        return (
            self._with_tables(places_df)
            .filter(F.col("_seen") == F.size("_tables"))
            .drop("_seen", "_tables")
        )

    def _packed_layout(self) -> DataFrame:
        """Return the layout with a ``_pack`` and ``_slot`` for each ``_name`` a table owns, assigned in name order.

        A table's other rows get a null slot and go in its first pack, so the table still counts as present.
        """
        layout_df = self.layout.withColumn(
            "_name", F.when(F.col("owns"), F.col("name"))
        )
        name_window = Window.partitionBy(self._scope, "table_no").orderBy(
            F.asc_nulls_last("_name")
        )
        name_index = F.when(F.isnotnull("_name"), F.dense_rank().over(name_window) - 1)
        pack_index = F.zeroifnull(F.floor(name_index / _PACK_SLOTS))
        return materialize(
            layout_df.withColumns(
                {"_pack": pack_index, "_slot": name_index % _PACK_SLOTS}
            )
        )

    def _with_tables(self, df: DataFrame) -> DataFrame:
        return join_lookup(
            df, self._tables, [self._scope], measured_small=self._is_small
        )

    def _describe(self, lookup_df: DataFrame) -> DataFrame:
        return join_lookup(
            self._lines, lookup_df, ["_kind"], measured_small=self._is_small
        ).drop("_kind")
