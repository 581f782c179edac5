"""Mix sources to target weights using balanced sampling with the cube method (Deville and Tillé, 2004).

A source sampled at 1.4 times its size contributes every document once, plus an extra copy with probability 0.4.
Independent draws would miss the target through sampling variance. The cube method's flight phase instead takes a random
walk on the inclusion probabilities, preserving the expected word and document counts, until nearly all are 0 or 1.

The flight phase runs on bounded-size blocks of each source, and undecided units are pooled for another round (Chauvet,
2009), so a skewed source never ends up in a single task. The landing phase resolves the few remaining documents by
enumerating all their outcomes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions.columns import constant_array
from tractwise.llm.blocks import NON_SPACE_TABLE, TextBlock, map_texts
from tractwise.llm.documents import (
    DOCUMENT_KEY,
    deduplicate_by_key,
    key_columns,
    row_hash,
    stored,
)
from tractwise.operators.joins import join_lookup
from tractwise.operators.ordering import number_rows, with_prefix_sum
from tractwise.runtime import create_literal_table

MAX_LANDING_UNITS = 12
_PROBABILITY_TOLERANCE = 1e-9
_REPEAT_CHUNK_SIZE = 10_000


def _undecided_indices(probabilities: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probabilities > 0) & (probabilities < 1))


def run_flight_phase(
    probabilities: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Randomly round probabilities to 0 or 1 until at most ``MAX_LANDING_UNITS`` remain undecided.

    Preserves their sum, their size-weighted sum and the expected value of each. For any three units, the cross product
    of the two constraint rows gives a direction in the constraints' null space. Disjoint triples are updated together,
    each moving until one of its units reaches 0 or 1.
    """
    probabilities = probabilities.copy()
    while len(undecided := _undecided_indices(probabilities)) > MAX_LANDING_UNITS:
        triples = undecided[
            : 3 * min(len(undecided) // 3, len(undecided) - MAX_LANDING_UNITS)
        ].reshape(-1, 3)
        direction = np.cross(sizes[triples], np.ones(3))
        direction[~direction.any(axis=1)] = (1, -1, 0)
        current = probabilities[triples]
        with np.errstate(divide="ignore"):
            max_forward = (
                np.where(direction > 0, 1 - current, current) / abs(direction)
            ).min(axis=1)
            max_backward = (
                np.where(direction > 0, current, 1 - current) / abs(direction)
            ).min(axis=1)
        step = np.where(
            rng.random(len(triples)) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        updated = current + step[:, None] * direction
        probabilities[triples] = np.where(
            abs(updated - updated.round()) < _PROBABILITY_TOLERANCE,
            updated.round(),
            updated,
        )
    return probabilities


def run_landing_phase(probabilities: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Resolve the remaining units by choosing the outcome closest to their expected word count.

    Only outcomes within one of the expected document count are eligible. Ties go to the most likely outcome.
    """
    undecided = _undecided_indices(probabilities)
    outcomes = np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    errors = outcomes - probabilities[undecided]
    sort_keys = (
        (errors**2).sum(axis=1),
        abs(errors @ sizes[undecided]).round(6),
        abs(errors.sum(axis=1)) > 1 - _PROBABILITY_TOLERANCE,
    )
    resolved = probabilities.copy()
    resolved[undecided] = outcomes[np.lexsort(sort_keys)[0]]
    return resolved


def _sample_block(seed: int, block: pa.Table) -> pa.Table:
    """Run the flight phase, largest documents first, then the landing phase if this is the source's only block."""
    block = block.sort_by([("size", "descending"), ("draw", "ascending")])
    sizes = block["size"].to_numpy().astype(float)
    draws = block["draw"].to_numpy().view(np.uint64)
    probabilities = run_flight_phase(
        block["extra"].to_numpy(),
        sizes,
        np.random.default_rng([seed, int(draws.sum())]),
    )
    if block["blocks"][0].as_py() == 1:
        probabilities = run_landing_phase(probabilities, sizes)
    return block.set_column(
        block.column_names.index("extra"), "extra", pa.array(probabilities)
    )


def _balanced_sample(
    units_df: DataFrame, max_blocks: int, block_units: int, seed: int
) -> DataFrame:
    """Resolve each unit's probability ``extra`` to 0 or 1. ``blocks`` is the initial block count of its ``stratum``."""
    fan_in = block_units // MAX_LANDING_UNITS
    decided_dfs = []
    units_df = units_df.withColumn("block", F.pmod("draw", "blocks"))

    def sample_block(block: pa.Table) -> pa.Table:
        return _sample_block(seed, block)

    while True:
        units_df = units_df.groupBy("stratum", "block").applyInArrow(
            sample_block, units_df.schema.toNullable()
        )
        if max_blocks == 1:
            return reduce(DataFrame.union, decided_dfs, units_df)
        units_df = stored(units_df)
        is_decided = F.col("extra").isin(0.0, 1.0)
        decided_dfs.append(units_df.filter(is_decided))
        merged_block_columns = {
            "block": F.floor(F.col("block") / fan_in),
            "blocks": F.ceil(F.col("blocks") / fan_in),
        }
        units_df = units_df.filter(~is_decided).withColumns(merged_block_columns)
        max_blocks = -(-max_blocks // fan_in)


def _stratum_key() -> Column:
    """Return the source as a non-null join key that sorts by code point, with the null source last."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("null")
    ).alias("stratum")


def _with_weights(
    sources_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = create_literal_table(
            sources_df.sparkSession, weights.items(), "source string, weight double"
        )
        return sources_df.join(
            weights_df.select(_stratum_key(), "weight"), "stratum", "left"
        ).fillna({"weight": 0.0})
    weight = F.get(
        constant_array(weights, "double"), (F.col("rank") % len(weights)).cast("int")
    )
    return number_rows(sources_df, ["stratum"], "rank", start=0).withColumn(
        "weight", weight
    )


def _with_targets(sources_df: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add a ``target`` word count proportional to ``weight``, scaled so that the capped targets sum to the budget."""
    cap = (max_copies * F.col("source_size")).cast("double")
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= scale * weight)
        remaining_words = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = sources_df.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale * (1 + 1e-14):
            return sources_df.withColumn("target", F.least(cap, scale * weight))
        scale = next_scale


def _repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times with a zero-based ``repeat`` index. Exploding twice bounds the array size."""
    last_index = F.col(count_col) - 1
    chunks_df = df.filter(last_index >= 0).withColumn(
        "repeat", F.explode(F.sequence(F.lit(0), last_index, F.lit(_REPEAT_CHUNK_SIZE)))
    )
    chunk_indices = F.sequence(
        "repeat", F.least(last_index, F.col("repeat") + (_REPEAT_CHUNK_SIZE - 1))
    )
    return chunks_df.withColumn("repeat", F.explode(chunk_indices))


def _count_words(texts: TextBlock) -> dict[str, np.ndarray]:
    return {"size": np.diff(texts.runs(NON_SPACE_TABLE).offsets)}


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    block_units: int = 2_048,
) -> DataFrame:
    """Compute how many whole copies of each document the mix includes. Deterministic for the same rows and seed.

    Args:
        docs: The corpus, with a ``source`` column. Null is treated as a source of its own.
        weights: A mapping of source to weight, with 0 for unlisted sources; or a list that is cycled over the sorted
            sources, null last.
        budget: Target word count, as a multiple of the corpus total. Words are separated by ASCII whitespace.
        max_copies: Maximum copies per document. A source's shortfall is redistributed among the others by weight.
        seed: Random seed for the balanced sample.
        block_units: Approximate number of documents per flight-phase block.

    Returns:
        One row per input row, including duplicates: the document key, ``stratum``, ``doc_id``, ``size`` (word count; 0
        for null text), ``source_size``, the source's ``target``, ``copies`` and ``taken`` (size times copies). A source
        with no words has a target of 0 and contributes nothing.
    """
    if block_units < 2 * MAX_LANDING_UNITS:
        raise ValueError(
            f"A block must hold at least {2 * MAX_LANDING_UNITS} documents."
        )
    id_columns = [*DOCUMENT_KEY, "stratum", "doc_id"]
    sizes_df = map_texts(
        docs.select(*key_columns(), _stratum_key(), "doc_id", "text"),
        _count_words,
        "size bigint",
        id_columns,
    )
    doc_counts_df = stored(
        sizes_df.groupBy(*id_columns, "size").agg(F.count("*").alias("rows"))
    )
    sources_df = doc_counts_df.groupBy("stratum").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"),
        F.ceil(F.sum("rows") / block_units).alias("blocks"),
    )
    sources_df = _with_targets(
        stored(_with_weights(sources_df, weights)), budget, max_copies
    )
    max_blocks = sources_df.agg(F.max("blocks")).first()[0] or 1

    sampling_rate = F.zeroifnull(F.try_divide("target", "source_size"))
    units_df = _repeat_rows(
        join_lookup(doc_counts_df, sources_df, ["stratum"]), "rows"
    ).select(
        *id_columns,
        "size",
        "source_size",
        "target",
        "blocks",
        F.xxhash64(F.lit(seed), *DOCUMENT_KEY, "repeat").alias("draw"),
        (sampling_rate - F.floor(sampling_rate)).alias("extra"),
    )
    copies = F.floor(sampling_rate) + F.col("extra").cast("bigint")
    return _balanced_sample(units_df, max_blocks, block_units, seed).select(
        *id_columns,
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating the rows of ``docs``, with all columns, as specified by :func:`plan_mix`.

    Rows with the same id, text and source that differ in other columns are preserved and split their copies evenly.
    """
    join_keys = [*DOCUMENT_KEY, "stratum"]
    variant = row_hash(docs).alias("variant")
    variants_df = stored(
        docs.groupBy(*key_columns(), _stratum_key(), variant).agg(
            F.count("*").alias("rows")
        )
    )
    planned_df = plan.groupBy(join_keys).agg(
        F.sum("copies").cast("decimal(19)").alias("planned")
    )
    copies_expr = (
        "planned * (before + rows) DIV total - planned * before DIV total AS copies"
    )
    prefix_sums_df = with_prefix_sum(variants_df, join_keys, "variant", "rows").join(
        planned_df, join_keys
    )
    copies_df = prefix_sums_df.selectExpr(*join_keys, "variant", copies_expr)
    deduplicated_df = deduplicate_by_key(docs, _stratum_key(), variant)
    return _repeat_rows(
        deduplicated_df.join(copies_df, [*join_keys, "variant"]), "copies"
    ).select("row.*")
