"""Helpers for building small test corpora from synthetic text."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm.documents import DOCUMENTS_SCHEMA, LABELS_SCHEMA
from tractwise.runtime import create_literal_table

_SYLLABLES = "ba ké mi zo lu ñe tra vor qui ß ol 語".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names the operators use internally, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = """id tie row _row document digest size count score kept reason label start length stratum copies
    repeat words ranges shard slot offset position first weight a.b""".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 20 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


# Null ids and texts, blank and very long texts, a duplicate id, duplicate rows, and min/max bigint ids.
EDGE_CASE_ROWS = [
    (None, generate_text(901, 60)),
    (None, None),
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "one"),
    (904, generate_text(904, 50)),
    (904, generate_text(904, 50)),
    (905, generate_text(905, 40)),
    (905, generate_text(906, 45)),
    (907, generate_text(907, 50_000)),
    (908, "x" * 70_000),
    (909, "nul\x00byte \xa0no-break\u2003em\u0085 😀 İK\r\nnul\x00byte"),
    (-(2**63), generate_text(910, 30)),
    (2**63 - 1, generate_text(911, 30)),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], tasks: int = 3
) -> DataFrame:
    """Build a documents DataFrame from ``(id, text[, source])`` rows and add ``CONFLICTING_COLUMNS``."""
    full_rows = [
        (row[0], row[1], None, row[2] if len(row) > 2 else None, len(row[1] or ""))
        for row in rows
    ]
    docs_df = create_literal_table(spark, full_rows, DOCUMENTS_SCHEMA).repartition(
        tasks, "doc_id"
    )
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("other")))


def write_corpus(
    spark: SparkSession,
    directory: Path,
    rows: Iterable[Sequence],
    labels: Iterable[Sequence] = (),
) -> str:
    make_documents_df(spark, rows).write.parquet(str(directory / "documents.parquet"))
    create_literal_table(spark, labels, LABELS_SCHEMA).write.parquet(
        str(directory / "labels.parquet")
    )
    return str(directory)


def connect_duckdb_corpus(input_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM read_parquet('{input_dir}/documents.parquet')"
    )
    return connection
