"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the session, the previous stage's output and the input directory. All stages except the last
preserve the input columns. See :mod:`tractwise.llm` for how edge-case rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm.documents import read_documents, stored, with_document_struct
from tractwise.llm.jaccard import drop_near_duplicates
from tractwise.llm.mixing import apply_mix, plan_mix
from tractwise.llm.queries import MIX_BUDGET, SOURCE_WEIGHTS, packed_tokens
from tractwise.llm.repetition import check_repetition
from tractwise.llm.suffix_dedup import remove_repeats


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null text), too repetitive or too symbol-heavy."""
    return (
        check_repetition(with_document_struct(docs), keep=["document"])
        .filter("kept")
        .select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping a single row with the smallest id from each cluster.

    Documents are linked into a cluster when they share 80% of their five-word shingles.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each 100-byte substring and recompute ``n_chars`` for modified text.

    A document is dropped only if all of its text is removed. Documents with nothing removed pass through unchanged,
    including those with null text.
    """
    deduped_df = remove_repeats(
        with_document_struct(docs), whole_characters=True, keep=["document"]
    )
    text = F.col("kept").cast("string")
    is_unchanged = F.col("n_removed") == 0
    updated_doc = F.col("document").withField("text", text)
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    retained_df = deduped_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_bytes"))
    )
    return retained_df.select(
        F.when(is_unchanged, F.col("document")).otherwise(updated_doc).alias("row")
    ).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights. Copies keep their id."""
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS, MIX_BUDGET))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of every row, including upsampled copies, a position in a sequence of at most 2,048 tokens.

    Chunks keep their token ``ids``, which :func:`tractwise.llm.packing.build_sequences` concatenates.
    """
    return packed_tokens(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
