"""License detection by k-gram diagonal voting, using only built-in Spark functions.

Each word k-gram of a document is hashed and joined to the template k-grams. A match votes for a diagonal: its position
in the document minus its position in the template. An exact copy of a template puts all its votes on one diagonal,
while an inserted or deleted word shifts the remaining votes to an adjacent one. Nearby diagonals are merged into a
span, and spans with enough votes are verified by their edit distance to the template.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractwise.functions.columns import constant_array
from tractwise.llm.documents import DOCUMENT_KEY, with_document_key
from tractwise.llm.license_templates import (
    BASE_PHRASES,
    NOTICES,
    TEMPLATES,
    LicenseTemplate,
)
from tractwise.runtime import broadcast_limit

# Digits, letters and all non-ASCII characters. Java matches named classes several times faster than a list of ranges.
_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"
# Words per k-gram. Exact phrases can be as short as two words, but bigrams from a notice are common in ordinary prose.
_PHRASE_GRAM, _NOTICE_GRAM = 2, 3
# Upper bound on broadcast bytes per template byte: two bytes can form a word, and each word adds a k-gram position row.
_BROADCAST_GROWTH = 32


def _tokenise(text: Column) -> Column:
    return F.regexp_extract_all(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase),
        F.lit(_WORD_PATTERN),
        0,
    )


def _word_kgrams(df: DataFrame) -> DataFrame:
    """Explode ``words`` into k-grams of both sizes, with start position ``place``, ``size`` and hash ``gram``."""
    words_df = df.select("*", F.posexplode("words").alias("place", "word"))
    sized_df = words_df.withColumn(
        "size", F.explode(F.array(F.lit(_PHRASE_GRAM), F.lit(_NOTICE_GRAM)))
    )
    next_words = [
        F.get("words", F.col("place") + offset) for offset in range(1, _NOTICE_GRAM)
    ]
    gram_tail = [
        F.when(F.col("size") > offset, word)
        for offset, word in enumerate(next_words, start=1)
    ]
    complete_df = sized_df.filter(F.col("place") + F.col("size") <= F.size("words"))
    return complete_df.withColumn("gram", F.xxhash64("word", *gram_tail))


def _batch_templates(
    templates: Sequence[LicenseTemplate], max_bytes: int
) -> list[dict[int, LicenseTemplate]]:
    """Split the templates into batches, keyed by template index, that each fit in a broadcast of ``max_bytes``."""
    batches, remaining_bytes = [{}], max_bytes
    for index, template in enumerate(templates):
        size = _BROADCAST_GROWTH * len(f"{template.label} {template.text}".encode())
        if size > max_bytes:
            raise ValueError(
                f"The template of '{template.label}' is too long for a broadcast of {max_bytes:,} bytes."
            )
        if size > remaining_bytes:
            batches.append({})
            remaining_bytes = max_bytes
        batches[-1][index], remaining_bytes = template, remaining_bytes - size
    return batches


def _build_template_table(
    spark: SparkSession, templates: Mapping[int, LicenseTemplate]
) -> DataFrame:
    rows = [
        {"template": index, **asdict(template)} for index, template in templates.items()
    ]
    template_array = constant_array(
        rows, "struct<template: int, label: string, text: string, exact: boolean>"
    )
    templates_df = (
        spark.range(0, 1, 1, 1)
        .select(F.inline(template_array))
        .withColumn("words", _tokenise(F.col("text")))
    )
    length = F.size("words")
    gram_size = (
        F.when(
            length < _PHRASE_GRAM,
            F.raise_error(F.lit("A license template needs at least two words.")),
        )
        .when(F.col("exact") | (length < _NOTICE_GRAM), _PHRASE_GRAM)
        .otherwise(_NOTICE_GRAM)
    )
    return templates_df.select(
        "template",
        "label",
        "exact",
        "words",
        length.alias("length"),
        gram_size.alias("gram_size"),
    )


def _vote_on_diagonals(docs: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Aggregate the matched template positions and document word range per document, template and diagonal.

    The first match in a run carries an ``excerpt`` that starts at that word and is twice the template's length, so
    spans can be verified without shuffling or rereading the full texts.
    """
    previous_word = F.get("words", F.col("place") - 1)
    template_grams_df = _word_kgrams(templates_df).filter(
        F.col("size") == F.col("gram_size")
    )
    template_grams_df = template_grams_df.select(
        "gram",
        "template",
        "length",
        F.col("place").alias("at"),
        previous_word.alias("lead"),
    )
    votes_df = _word_kgrams(
        docs.select(
            *DOCUMENT_KEY, "row.doc_id", _tokenise(F.col("text")).alias("words")
        )
    )
    votes_df = votes_df.join(F.broadcast(template_grams_df), "gram")
    continues_run = F.coalesce(previous_word == F.col("lead"), F.lit(False))
    excerpt = F.when(
        ~continues_run,
        F.array_join(F.slice("words", F.col("place") + 1, 2 * F.col("length")), " "),
    )
    votes_df = votes_df.withColumns(
        {"diagonal": F.col("place") - F.col("at"), "excerpt": excerpt}
    )
    return votes_df.groupBy(*DOCUMENT_KEY, "doc_id", "template", "diagonal").agg(
        F.collect_set("at").alias("voted"),
        F.min(F.struct("place", "excerpt")).alias("opening"),
        F.max(F.col("place") + F.col("size")).alias("stop"),
    )


def _match_spans(
    docs: DataFrame,
    templates: Mapping[int, LicenseTemplate],
    max_drift: int,
    min_vote_share: float,
    min_score: float,
) -> DataFrame:
    templates_df = _build_template_table(docs.sparkSession, templates)
    template_texts_df = templates_df.withColumn(
        "wording", F.array_join("words", " ")
    ).drop("words")
    diagonals_df = _vote_on_diagonals(docs, templates_df).join(
        F.broadcast(template_texts_df.select("template", "exact", "length")), "template"
    )

    # Cap the drift below the template length so that two consecutive copies remain separate spans.
    allowed_drift = F.when(F.col("exact"), 0).otherwise(
        F.least(F.lit(max_drift), F.col("length") / 3)
    )
    window = Window.partitionBy(*DOCUMENT_KEY).orderBy("template", "diagonal")
    is_within_drift = (
        F.col("diagonal") - F.lag("diagonal").over(window) <= allowed_drift
    )
    banded_df = diagonals_df.withColumn(
        "band", F.sum(F.when(is_within_drift, 0).otherwise(1)).over(window)
    )
    bands_df = banded_df.groupBy(*DOCUMENT_KEY, "doc_id", "template", "band").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("voted")))).alias("votes"),
        F.min("opening").alias("opening"),
        F.max("stop").cast("bigint").alias("stop"),
    )

    num_grams = F.col("length") - F.col("gram_size") + 1
    min_votes = F.when(F.col("exact"), num_grams).otherwise(min_vote_share * num_grams)
    candidates_df = bands_df.join(F.broadcast(template_texts_df), "template").filter(
        F.col("votes") >= min_votes
    )
    start = F.col("opening.place").cast("bigint")
    span_text = F.array_join(
        F.slice(
            F.split("opening.excerpt", " "), 1, (F.col("stop") - start).cast("int")
        ),
        " ",
    )
    score = 1 - F.levenshtein(span_text, "wording") / F.greatest(
        F.length(span_text), F.length("wording")
    )
    verified_df = candidates_df.withColumns({"start": start, "score": score})
    verified_df = verified_df.filter(
        F.col("score") >= F.when(F.col("exact"), 1.0).otherwise(min_score)
    )
    return verified_df.select(
        *DOCUMENT_KEY, "doc_id", "template", "label", "start", "stop", "votes", "score"
    )


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    max_drift: int = 6,
    min_vote_share: float = 0.3,
    min_score: float = 0.6,
) -> DataFrame:
    """Return one row per template match in each document. Texts are read once, and only votes are shuffled.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. Null or empty texts produce no
    spans, and duplicate rows produce their spans only once.

    Args:
        docs: The corpus.
        templates: Templates to search for, each at least two words long. They are broadcast in batches that fit
            ``spark.tractwise.maxBroadcastBytes``, by default 2 MB of text. Each additional batch rereads the texts.
        max_drift: Maximum number of words inserted or deleted at any one position of a non-exact template.
        min_vote_share: Minimum fraction of a non-exact template's k-grams that must match before a span is verified.
        min_score: Minimum score for a non-exact match, defined as 1 minus the edit distance per character.

    Returns:
        The document key, ``doc_id``, ``template`` (its index in ``templates``), ``label``, ``start`` and ``stop``
        (zero-based word offsets), ``votes`` and ``score``.
    """
    batches = _batch_templates(templates, broadcast_limit(docs.sparkSession))
    span_dfs = (
        _match_spans(
            with_document_key(docs), batch, max_drift, min_vote_share, min_score
        )
        for batch in batches
    )
    return reduce(DataFrame.union, span_dfs)


def scan_licenses(
    docs: DataFrame,
    base: Sequence[LicenseTemplate] = BASE_PHRASES,
    others: Sequence[LicenseTemplate] = NOTICES,
) -> DataFrame:
    """Summarise the matches from :func:`find_license_spans` for every input row, including duplicates.

    Returns:
        ``doc_id`` and ``n_words``; for the ``base`` templates, ``n_base`` (match count), ``first_word`` and
        ``last_word`` (minimum and maximum start offset, or null) and ``base_labels``; for all templates, ``labels``
        and the highest ``score``. Labels are distinct, sorted and comma-separated. Rows with no match have empty
        labels and a score of 0.
    """
    is_base = F.col("template") < len(base)

    def concat_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    summary_df = (
        find_license_spans(docs, [*base, *others])
        .groupBy(DOCUMENT_KEY)
        .agg(
            F.count_if(is_base).alias("n_base"),
            F.min(F.when(is_base, F.col("start"))).alias("first_word"),
            F.max(F.when(is_base, F.col("start"))).alias("last_word"),
            concat_labels(F.when(is_base, F.col("label"))).alias("base_labels"),
            concat_labels(F.col("label")).alias("labels"),
            F.max("score").alias("score"),
        )
    )
    word_counts_df = with_document_key(docs).select(
        *DOCUMENT_KEY,
        "row.doc_id",
        F.regexp_count("text", F.lit(_WORD_PATTERN)).cast("bigint").alias("n_words"),
    )
    return (
        word_counts_df.join(summary_df, DOCUMENT_KEY, "left")
        .drop(*DOCUMENT_KEY)
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0})
    )
