import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    connect_duckdb_corpus,
)
from tests.support import assert_matches_sql, assert_rows, data_dir, get_physical_plan
from tractwise.duckdb_sql import build_statement
from tractwise.llm.license_templates import NOTICES, LicenseTemplate
from tractwise.llm.licenses import find_license_spans, scan_licenses
from tractwise.llm.queries import license_labels
from tractwise.runtime import BROADCAST_LIMIT_SETTING

BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]
PHRASES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}
# Synthetic license notice with 30 distinct words.
NOTICE = [f"clause{n}" for n in range(10, 40)]


def phrase_matches_at(words: list[str], position: int, phrase: list[str]) -> bool:
    return words[position : position + len(phrase)] == phrase


def brute_force(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (pos, label)
        for label, phrase in PHRASES.items()
        for pos in range(len(words))
        if phrase_matches_at(words, pos, phrase)
    ]
    positions = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def test_base_phrases_match_brute_force(spark):
    rng = random.Random(4)
    fragments = [
        "MIT ",
        "mit-",
        "License\n",
        "license_",
        "Apache ",
        "GENERAL ",
        "public, ",
    ]
    fragments += ["licensé ", "MİT ", "mit", "2"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 120)))) for n in range(200)
    ] + EDGE_CASE_ROWS
    rows += [
        (None, "MIT license"),
        (950, "apache license"),
        (950, "apache license"),
        (950, "a general public license"),
    ]
    result_df = scan_licenses(make_documents_df(spark, rows))
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)
    assert_rows(result_df.select(BASE_COLUMNS), [brute_force(*row) for row in rows])


def test_only_non_alphanumeric_ascii_characters_separate_words(spark):
    code_points = [*range(0x180), 0x2003, 0x2028, 0x212A, 0xFFFD, 0x1F600, 0x10FFFF]
    rows = [(code_point, f"MIT{chr(code_point)}License") for code_point in code_points]
    assert_rows(
        scan_licenses(make_documents_df(spark, rows)).select(BASE_COLUMNS),
        [brute_force(*row) for row in rows],
    )


def test_merges_nearby_alignment_diagonals_and_verifies_spans(spark):
    texts = {
        "whole": ["before", *NOTICE, "after"],
        "inserted": [*NOTICE[:12], "two", "more", *NOTICE[12:]],
        "dropped": [*NOTICE[:12], *NOTICE[15:]],
        "twice": NOTICE * 2,
        "few votes": NOTICE[:8],
        "fails verification": [
            *NOTICE[:8],
            *["somethingcompletelydifferent"] * 14,
            *NOTICE[22:],
        ],
    }
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts.values())))
    spans_df = find_license_spans(docs_df, [LicenseTemplate("own", " ".join(NOTICE))])
    assert_rows(
        spans_df.selectExpr("doc_id", "start", "stop", "votes", "score = 1"),
        [(0, 1, 31, 28, True), (1, 0, 32, 26, False), (2, 0, 27, 23, False)]
        + [(3, 0, 30, 28, True), (3, 30, 60, 28, True)],
    )


def test_labels_every_notice_and_preserves_base_labels(spark):
    rows = [
        (n, f"Apache License.\n{notice.text.upper()}")
        for n, notice in enumerate(NOTICES)
    ]
    for row in scan_licenses(make_documents_df(spark, rows)).collect():
        assert {NOTICES[row.doc_id].label, *row.base_labels.split(",")} <= set(
            row.labels.split(",")
        ) and row.score == 1


def test_rejects_single_word_template(spark):
    with pytest.raises(Exception, match="at least two words"):
        find_license_spans(
            make_documents_df(spark, [(1, "a b")]), [LicenseTemplate("own", "word")]
        ).collect()


def test_job_matches_reference_sql(spark):
    labels_df = license_labels(spark, data_dir("sf0.01")).select(BASE_COLUMNS)
    assert_matches_sql(
        labels_df,
        connect_duckdb_corpus(data_dir("sf0.01")),
        build_statement("license_phrases"),
    )


def test_templates_exceeding_broadcast_limit_are_searched_in_batches(spark, configure):
    rows = [
        (1, "MIT license or Apache license"),
        (2, "the General Public License, the MIT License"),
        (3, None),
    ]
    docs_df = make_documents_df(spark, rows)
    assert "Union" not in get_physical_plan(scan_licenses(docs_df))
    configure(BROADCAST_LIMIT_SETTING, 1_000)
    result_df = scan_licenses(docs_df, others=[])
    assert "Union" in get_physical_plan(result_df)
    assert_rows(result_df.select(BASE_COLUMNS), [brute_force(*row) for row in rows])
    with pytest.raises(ValueError, match="too long for a broadcast"):
        scan_licenses(docs_df)
