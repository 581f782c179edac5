"""Corpus jobs, each of which applies one operator to the full ``documents`` table of an input directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm.documents import read_documents, read_labels, stored, text_or_empty
from tractwise.llm.fingerprints import compare_neighbours, fingerprint_documents
from tractwise.llm.jaccard import SimilarityConfig, near_duplicates
from tractwise.llm.licenses import scan_licenses
from tractwise.llm.mixing import plan_mix
from tractwise.llm.packing import pack_pieces
from tractwise.llm.quality import fit_quality, score_quality
from tractwise.llm.repetition import check_repetition
from tractwise.llm.sharding import assign_shards
from tractwise.llm.suffix_dedup import remove_repeats
from tractwise.llm.tokens import tokenize_into_pieces
from tractwise.llm.toxicity import fit_toxicity, score_toxicity, estimate_toxic_prior
from tractwise.llm.training import get_valid_labels

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
SEQUENCE_TOKENS = 2_048


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE vocabulary in the directory set by the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _to_predictions(
    scores_df: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels.

    Toxic training labels are the positive examples. Non-toxic labels are only used to estimate the class prior.
    """
    docs = read_documents(spark, input_dir)
    is_held_out = _in_fold(5, 0)
    labels_df = stored(
        get_valid_labels(
            docs, read_labels(spark, input_dir).filter(~is_held_out), "toxic"
        )
    )
    prior = estimate_toxic_prior(docs, labels_df)
    model = fit_toxicity(docs, labels_df.filter(F.col("label") == 1), prior)
    return _to_predictions(score_toxicity(docs, model), is_held_out, 0.5)


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document for quality, holding out 25% of the labels. Scores of 0.7 or more are classed as good."""
    docs = read_documents(spark, input_dir)
    is_held_out = _in_fold(4, 2)
    model = fit_quality(
        docs,
        get_valid_labels(
            docs, read_labels(spark, input_dir).filter(~is_held_out), "quality"
        ),
    )
    return _to_predictions(score_quality(docs, model), is_held_out, 0.7)


def document_fingerprints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a Merkle tree for each document, so that a later crawl can be compared without the original texts."""
    return fingerprint_documents(read_documents(spark, input_dir))


def edit_report(ring_df: DataFrame) -> DataFrame:
    """Report each text's similarity to its ``edited`` version and to the next in the ring, with the edit's checksum."""
    metadata_cols = {
        "n_chars": F.length("text").cast("bigint"),
        "edited_sha256": F.sha2(text_or_empty("edited"), 256),
    }
    compared_df = compare_neighbours(
        ring_df.withColumns(metadata_cols),
        {"edited": "edited"},
        ["doc_id", *metadata_cols],
    )
    return compared_df.select(
        "doc_id",
        *metadata_cols,
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
        "edited_changed_sections",
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Plan a data mix 1.5 times the size of the corpus, cycling through the source weights 3, 1 and 2."""
    plan_df = plan_mix(read_documents(spark, input_dir), SOURCE_WEIGHTS, MIX_BUDGET)
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "copies")


def license_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label every document with the licenses that it names or quotes."""
    return scan_licenses(read_documents(spark, input_dir))


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier 100-byte substrings, with a checksum of the remaining text."""
    deduped_df = remove_repeats(read_documents(spark, input_dir), window=100)
    n_spans = F.size("spans").cast("bigint")
    checksum = F.sha2("kept", 256)
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        checksum.alias("kept_sha256"),
    )


def repetition_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute repetition metrics for each document and flag whether it passes the filter."""
    return check_repetition(read_documents(spark, input_dir))


def balanced_shards(spark: SparkSession, input_dir: str, shards: int = 24) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, with a checksum for verifying the written shards.

    Changing the shard count recomputes all shard boundaries, so ``grown_shard`` is always null.
    """
    docs = read_documents(spark, input_dir).withColumn(
        "text_crc32", F.crc32(text_or_empty())
    )
    sharded_df = assign_shards(docs, shards, keep=["doc_id", "text_crc32"])
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def packing_plan(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Assign each piece of ``docs`` a position in a 2,048-token sequence, replacing its token ids with a checksum."""
    pieces_df = tokenize_into_pieces(
        docs, tokenizer_path or default_tokenizer(), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Like :func:`packing_plan`, but keep the token ``ids`` and compute their checksum after packing."""
    packed_df = pack_pieces(
        tokenize_into_pieces(
            docs, tokenizer_path or default_tokenizer(), SEQUENCE_TOKENS
        ),
        SEQUENCE_TOKENS,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences using best-fit bin packing."""
    return packing_plan(read_documents(spark, input_dir), tokenizer_path)


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component, at 90% Jaccard similarity of word 3-grams."""
    components_df = near_duplicates(
        read_documents(spark, input_dir), SimilarityConfig(words=3, percent=90)
    )
    return components_df.select("doc_id", "n_shingles", "component_id")
