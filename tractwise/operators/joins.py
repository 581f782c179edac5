"""Joins between indicator tables, and to the lookups that describe their codes."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.columns import column, quoted
from tractwise.functions.places import PLACE_KEY
from tractwise.operators.ordering import distinct_in_order
from tractwise.runtime import broadcast_if_small, is_small, materialize

HOT_KEY_SETTING = "spark.tractwise.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 500_000
# Salt only the N most frequent keys: any other key accounts for less than 1/N of the rows.
_MAX_SALTED_KEYS = 10_000


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return ``spark.tractwise.hotKeyRows``, the maximum number of rows per key that one task should process."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    counts: DataFrame,
    how: str = "inner",
    fair_share: float = math.inf,
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting hot keys to mitigate skew.

    ``counts`` holds the ``count`` of ``rows`` for each potentially hot key. A key whose count exceeds
    ``spark.tractwise.hotKeyRows`` or the per-task ``fair_share`` is spread across several tasks, and its ``lookup``
    rows are replicated to each. The salt hashes both the row and its input partition ID, so a key is split whether its
    rows are distinct or duplicated across partitions.
    """
    keys = list(keys)
    rows_per_task = min(fair_share, get_hot_key_threshold(rows.sparkSession))
    hot_key_counts = (
        counts.filter(F.col("count") > rows_per_task)
        .orderBy(F.desc("count"))
        .limit(_MAX_SALTED_KEYS)
    )
    hot_keys = materialize(
        hot_key_counts.select(
            *map(quoted, keys), F.ceil(F.col("count") / rows_per_task).alias("_salts")
        )
    )
    if hot_keys.isEmpty():
        return rows.join(lookup, keys, how)
    hot_keys = broadcast_if_small(hot_keys)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, keys, "left").withColumn("_salt", salt).drop("_salts")

    num_salts = F.coalesce("_salts", F.lit(1))
    hashable_cols = [quoted(name) for name, dtype in rows.dtypes if "map<" not in dtype]
    salted_rows = add_salt(
        rows, F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_cols), num_salts)
    )
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    measured_small: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti join of large, possibly skewed ``rows`` to a materialized ``lookup``.

    A small lookup is broadcast. Otherwise an extra pass over the join keys of ``rows`` finds the hot keys for
    :func:`join_salted`. If the keys of ``rows`` are known to be unique, use a plain join to avoid that pass.
    Set ``measured_small`` to skip the size check when the lookup is a subset of a table already known to be small.
    """
    if measured_small or is_small(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return join_salted(
        rows, lookup, keys, rows.groupBy(*map(quoted, keys)).count(), how
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a null-safe inner, left, semi or anti equi-join, as needed for higher-level rows with null codes."""
    aliases = {key: f"_right_{position}" for position, key in enumerate(keys)}
    condition = F.expr(
        " AND ".join(f"{quoted(key)} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def upsert(existing: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all ``updates`` plus the ``existing`` rows that have no matching key in them."""
    return join_null_safe(
        existing, updates.select(*map(quoted, keys)), keys, "left_anti"
    ).unionByName(updates)


def merge_indicators(tables: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Inner-join wide tables on null-safe ``keys``, taking duplicate columns from the first table that has them."""
    merged, *remaining_tables = tables
    for table in remaining_tables:
        existing_cols = set(merged.columns)
        new_cols = [name for name in table.columns if name not in existing_cols]
        merged = join_null_safe(
            merged, table.selectExpr(*map(quoted, [*keys, *new_cols])), keys
        )
    return merged


def expand_to_provinces(
    df: DataFrame, dimension: DataFrame, key: str = "community_code"
) -> DataFrame:
    """Replicate each community's rows for each of its provinces.

    National rows and rows of unknown communities are kept with a null province. An unmatched province appears once.
    Spark cannot broadcast a full outer join, and a shuffle on nineteen keys would be skewed, so the result is the
    union of a left join and an anti join. ``df`` is read twice.
    """
    expanded = join_lookup(df, dimension, [key], "left")
    unmatched_provinces = dimension.join(
        df.select(quoted(key)).distinct(), key, "left_anti"
    )
    return expanded.unionByName(unmatched_provinces, allowMissingColumns=True)


def attach_neighborhoods(
    df: DataFrame,
    geography: DataFrame,
    keys: Sequence[str] = PLACE_KEY,
    measured_small: bool = False,
) -> DataFrame:
    """Inner-join section rows to ``geography``, dropping sections missing from either side.

    Unless ``measured_small`` is set, the size of ``geography`` is checked before the join, so it should be materialized.
    """
    return join_lookup(df, geography, keys, measured_small=measured_small)


def decode_dimensions(
    df: DataFrame,
    dictionary: DataFrame,
    columns: Sequence[str],
    name_col: str = "desc_dimensio",
    code_col: str = "codi_dimensio",
    label_col: str = "desc_valor_en",
) -> DataFrame:
    """Replace the codes in ``columns`` with their labels from a shared dictionary table.

    If a code has several labels, the minimum is used, so the join never duplicates rows. Unmatched codes are kept.
    """
    entries = dictionary.filter(column(name_col).isin(list(columns)))
    grouped_entries = entries.groupBy(
        column(name_col).alias("_field"), column(code_col).alias("_code")
    )
    labels = materialize(grouped_entries.agg(F.min(quoted(label_col)).alias("_label")))
    can_broadcast = is_small(labels)
    for name in columns:
        column_labels = labels.filter(F.col("_field") == name).drop("_field")
        decoded = join_lookup(
            df.withColumn("_code", column(name)),
            column_labels,
            ["_code"],
            "left",
            can_broadcast,
        )
        df = decoded.withColumn(name, F.coalesce("_label", quoted(name))).drop(
            "_code", "_label"
        )
    return df


def translate_by_position(
    df: DataFrame, col: str, labels: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Map the n-th distinct value of ``col``, in order of first appearance, to the n-th entry of ``labels``.

    ``labels`` has a zero-based ``position`` column and a ``label`` column; both are added to ``df``. Values with no
    label at their position fall back to the original value.
    """
    distinct_values = distinct_in_order(
        df.filter(column(col).isNotNull()), col, order_by
    )
    translations = materialize(
        distinct_values.join(labels.select("position", "label"), "position", "left")
    )
    return join_lookup(df, translations, [col], "left").withColumn(
        "label", F.coalesce("label", quoted(col))
    )
