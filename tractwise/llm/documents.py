"""Corpus table readers, document keys, and materialisation of corpus-sized intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.columns import quoted
from tractwise.runtime import new_scratch_path, scratch_scope

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

# Composite key that identifies and orders documents even with null or duplicate ids. See :func:`with_document_key`.
DOCUMENT_KEY = ["id", "tie"]
MAX_ID = 2**63 - 1

# Spark settings applied while :func:`stored` runs. They affect resource usage only, never results.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{input_dir}/documents.parquet")


def read_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.schema(LABELS_SCHEMA).parquet(f"{input_dir}/labels.parquet")


def text_or_empty(col_name: str = "text") -> Column:
    """Return the column as a string, replacing null with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def key_columns() -> list[Column]:
    """Return the non-null key columns ``id`` (``doc_id``, nulls sorting last) and ``tie`` (a hash of id and text)."""
    doc_id = F.col("doc_id").cast("bigint")
    return [
        F.coalesce(doc_id, F.lit(MAX_ID)).alias("id"),
        F.xxhash64(doc_id, text_or_empty()).alias("tie"),
    ]


def with_document_key(
    docs: DataFrame, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Select the key and :func:`text_or_empty`, nesting ``keep_cols`` in a ``row`` struct to avoid name collisions."""
    return docs.select(
        *key_columns(),
        text_or_empty().alias("text"),
        F.struct(*map(quoted, keep_cols)).alias("row"),
    )


def with_document_struct(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``document`` struct of all columns for operators to pass through unchanged."""
    return docs.select(
        "doc_id", "text", F.struct(*map(quoted, docs.columns)).alias("document")
    )


def row_hash(docs: DataFrame) -> Column:
    """Hash the non-text columns to distinguish rows with the same key. JSON covers map columns and null positions."""
    non_text_cols = [
        (quoted(name), dtype) for name, dtype in docs.dtypes if name != "text"
    ]
    row_json = F.to_json(F.struct(*(name for name, _ in non_text_cols)))
    return F.xxhash64(
        F.isnull("text"),
        row_json,
        *(name for name, dtype in non_text_cols if "map<" not in dtype),
    )


def deduplicate_by_key(docs: DataFrame, *extra_keys: Column) -> DataFrame:
    """Keep one row per key, chosen by hash, with all columns of ``docs`` nested in the ``row`` struct."""
    tiebreaker = F.xxhash64(
        *(
            quoted(name)
            for name, dtype in docs.dtypes
            if name != "text" and "map<" not in dtype
        )
    )
    row = F.min_by(F.struct(*map(quoted, docs.columns)), tiebreaker)
    return docs.groupBy(*key_columns(), *extra_keys).agg(row.alias("row"))


def text_digest() -> Column:
    """Return the first 128 bits of the text's SHA-256 as hex, for grouping identical texts without shuffling them."""
    return F.substring(F.sha2(text_or_empty(), 256), 1, 32)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _apply_step_settings(spark: SparkSession) -> Iterator[None]:
    # A setting that a concurrent step has already changed is left for that step to restore.
    original_conf = {
        key: current
        for key, value in _STEP_SETTINGS.items()
        if (current := spark.conf.get(key)) != value
    }
    for key in original_conf:
        spark.conf.set(key, _STEP_SETTINGS[key])
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with _apply_step_settings(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared scratch directory, where it survives executor loss.

    The upstream shuffle files are never read again, so Spark is configured to delete them immediately rather than at a
    later garbage collection. A multi-step job then only needs enough local disk for its largest step. Arrow batches are
    kept small because both the JVM and Python retain buffers several times the size of the largest batch seen.
    """
    return _write_and_reload(df, new_scratch_path(df.sparkSession, "corpus"))


def materialise_result(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of ``build_fn`` and clean up the intermediate tables that it created."""
    path = new_scratch_path(spark, "corpus")
    with scratch_scope(spark):
        return _write_and_reload(build_fn(), path)
