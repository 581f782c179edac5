"""Reassemble records with line breaks in quoted fields, while keeping large files splittable.

Spark's CSV reader does not split files in multiline mode, because a task cannot tell whether its split starts inside
quotes. Only lines with an odd number of quotes (*boundary lines*) change the quote state, and the quote placement
usually shows whether they open or close a field. An ambiguous boundary line, such as a lone quote, toggles the previous
state, which is computed with prefix sums. A stray quote therefore corrupts only its own line, not the rest of the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractwise.functions.delimited import (
    closes_multiline_field,
    has_unclosed_quote,
    opens_multiline_field,
)
from tractwise.operators.ordering import with_prefix_sum
from tractwise.runtime import broadcast_if_small, materialize_to_parquet

_LINE_KEYS = ["export_id", "line_no"]


def _classify_quote_marks(lines: DataFrame, separator: str) -> DataFrame:
    """Flag whether each boundary line can close an open field (``closes``) and ends inside one (``ends_inside``)."""
    line = F.col("line")
    quote_flags = opens_multiline_field(line, separator).cast("int").alias(
        "opens"
    ), closes_multiline_field(line, separator).alias("closes")
    boundaries = materialize_to_parquet(
        lines.filter(has_unclosed_quote(line, separator, quoted=True)).select(
            *_LINE_KEYS, *quote_flags
        )
    )
    boundaries = boundaries.withColumn(
        "certain", F.expr("int(opens = 0 OR NOT closes)")
    )
    # A run is an unambiguous boundary line plus the ambiguous ones that follow it.
    runs = with_prefix_sum(boundaries, ["export_id"], "line_no", "certain")
    runs = runs.selectExpr(*_LINE_KEYS, "opens", "closes", "before + certain AS run")
    toggle_counts = with_prefix_sum(runs, ["export_id", "run"], "line_no", "opens")
    return toggle_counts.selectExpr(
        *_LINE_KEYS, "closes", "(before + opens) % 2 = 1 AS ends_inside"
    )


def _find_multiline_spans(boundaries: DataFrame, max_lines: int) -> DataFrame:
    """Return one row per line of each multiline record, with the record's starting line number in ``first``.

    A record ends in the same block of ``max_lines`` lines as it starts, or the next, so each window covers two blocks.
    """
    block = F.expr(f"line_no DIV {max_lines}")
    block_window = Window.partitionBy("export_id", "block").orderBy("line_no")
    replicated = boundaries.withColumn("block", F.explode(F.array(block, block - 1)))
    paired = replicated.withColumn(
        "last", F.lead(F.when(F.col("closes"), F.col("line_no"))).over(block_window)
    )
    spans = paired.filter(F.col("block") == block).filter(
        f"ends_inside AND last - line_no < {max_lines}"
    )
    return spans.selectExpr(
        "export_id", "line_no AS first", "explode(sequence(line_no, last)) AS line_no"
    )


def join_quoted_lines(lines: DataFrame, separator: str, max_lines: int) -> DataFrame:
    """Merge rows of ``export_id``, ``line_no`` and ``line`` into one row per record, numbered by its first line.

    Lines are concatenated with LF, and other columns come from the first line. A quote not closed within ``max_lines``
    lines is treated as a stray quote: the lines are not merged, and the unclosed quote is left in place.
    """
    span_lines = broadcast_if_small(
        materialize_to_parquet(
            _find_multiline_spans(_classify_quote_marks(lines, separator), max_lines)
        )
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"], "\n"
    )
    other_cols = (
        F.min_by(name, "line_no").alias(name)
        for name in lines.columns
        if name not in ("export_id", "line")
    )
    records = (
        lines.join(span_lines, _LINE_KEYS)
        .groupBy("export_id", "first")
        .agg(text.alias("line"), *other_cols)
    )
    return lines.join(span_lines, _LINE_KEYS, "anti").unionByName(records.drop("first"))
