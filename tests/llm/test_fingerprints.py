import hashlib
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_rows, get_physical_plan
from tractwise.llm.fingerprints import (
    compare_versions,
    fingerprint_documents,
    locate_edits,
)
from tractwise.llm.queries import edit_report
from tractwise.llm.ring import build_ring, lead_in_ring

PARAGRAPHS = [f"paragraph number {n}" for n in range(100, 200)]


def brute_force_root(text: str | None) -> str:
    def hash_node(node_type: str, content: str) -> str:
        return hashlib.sha256(f"{node_type}:{content}".encode()).hexdigest()

    sections = [[]]
    for paragraph in (text or "").split("\n"):
        sections[-1].append(
            hash_node("paragraph", paragraph)[:32] + str(len(paragraph))
        )
        if not paragraph or sections[-1][-1][0] in "01":
            sections.append([])
    return hash_node(
        "root",
        ",".join(
            hash_node("section", ",".join(leaves)) for leaves in sections if leaves
        ),
    )


def brute_force_chunks(text: str) -> set[str]:
    """Split each clause after every word whose hash is a local minimum. Hashes are ordered as signed, to match Spark."""
    chunks = set()
    for clause in re.split(r"\n|(?<=[!-/:-@\[-`{-~]) ", text):
        words = re.split(
            r"(?<=[\s\u0E00-\u0E7F\u2E80-\u9FFF\uFF00-\uFFEF])(?=\S)",
            clause,
            flags=re.ASCII,
        )
        hashes = [xxhash.xxh64_intdigest(word.encode(), 42) ^ 1 << 63 for word in words]
        start = 0
        for i, word_hash in enumerate(hashes):
            if (
                i == len(words) - 1
                or len(words) >= 3
                and word_hash == min(hashes[max(i - 1, 0) : i + 2])
            ):
                chunks.add("".join(words[start : i + 1]).rstrip(" "))
                start = i + 1
    return chunks


def brute_force_similarity(left_text: str, right_text: str) -> float:
    left = brute_force_chunks(left_text)
    right = brute_force_chunks(right_text)
    shared_size, *total_sizes = (
        sum(len(chunk) + 1 for chunk in chunks)
        for chunks in (left & right, left, right)
    )
    return 1.0 if left_text == right_text else 2 * shared_size / (sum(total_sizes) + 1)


@pytest.mark.parametrize("count", [0, 1, 2, 120])
def test_edit_report_matches_brute_force(spark, count):
    unique_rows = [
        *dict(EDGE_CASE_ROWS[2:]).items(),
        (1, " a, \tb  c. "),
        *((3 * n, generate_text(n // 2, n // 2)) for n in range(108)),
    ]
    rows = sorted(unique_rows[:count], reverse=True)
    texts = [text or "" for _, text in rows]
    expected = []
    for (doc_id, _), text, next_text in zip(rows, texts, texts[1:] + texts[:1]):
        edited = text[: len(text) - len(text) // 2] + next_text[: len(text) // 2]
        checksum = hashlib.sha256(edited.encode()).hexdigest()
        roots = map(brute_force_root, (text, edited))
        similarities = (
            brute_force_similarity(text, other) for other in (edited, next_text)
        )
        expected.append((doc_id, len(text), checksum, *roots, *similarities))

    ring_df = build_ring(make_documents_df(spark, rows)).withColumn(
        "following", lead_in_ring(F.col("text"))
    )
    splice_expr = F.expr(
        "left(text, length(text) - length(text) DIV 2) || left(following, length(text) DIV 2)"
    )
    report_df = edit_report(ring_df.withColumn("edited", splice_expr))
    assert (
        get_physical_plan(report_df).count("hashpartitioning(slice") <= 1
        and get_physical_plan(report_df).count("regexp_extract_all") <= 2
    )
    assert_rows(report_df.drop("edited_changed_sections"), expected)


def test_empty_tables_have_no_fingerprints_and_no_edits(spark):
    empty_df, single_doc_df = (
        fingerprint_documents(make_documents_df(spark, rows))
        for rows in ([], [(1, "abc")])
    )
    assert_rows(empty_df, [])
    assert_rows(locate_edits(empty_df, empty_df), [])
    assert_rows(locate_edits(empty_df, single_doc_df), [(1, True, 0, 0, 3)])


def test_root_hashes_match_brute_force_and_are_unique_per_text(spark):
    rows = [
        *enumerate(
            [
                "a\nb",
                "b\na",
                "a\n\nb",
                "a\nb\n",
                "ab",
                "\n",
                "\n\n",
                generate_text(1, 500),
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    fingerprints_df = fingerprint_documents(make_documents_df(spark, rows))
    assert "Python" not in get_physical_plan(
        fingerprints_df
    ) and "Arrow" not in get_physical_plan(fingerprints_df)
    assert_rows(
        fingerprints_df.drop("tree"),
        [(doc_id, brute_force_root(text)) for doc_id, text in rows],
    )
    assert fingerprints_df.select("fingerprint").distinct().count() == len(
        {text or "" for _, text in rows}
    )


def test_similarity_reflects_shared_paragraphs(table):
    pairs = [
        ("abc\nde", "abc\nde"),
        (None, ""),
        ("abc\nde", "abc\nxy"),
        ("abc", "xyz"),
        ("abc\nde", "de\nabc"),
    ]
    versions_df = table(
        "doc_id int, text string, new string",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    results = compare_versions(versions_df, {"new": "new"}).orderBy("doc_id").collect()
    assert [row.near_new for row in results] == pytest.approx(
        [1, 1, 8 / 15, 0, 14 / 15]
    )
    assert [row.fingerprint == row.new_fingerprint for row in results] == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_similarity_counts_unchanged_chunks_of_edited_paragraph(table):
    pairs = [
        ("Ab cd. Ef gh.", "Ab cd. Xy z."),
        ("ab, cd", "ab,\ncd"),
        ("ab cd", "ab xy"),
    ]
    versions_df = table(
        "doc_id int, text string, new string",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    results = compare_versions(versions_df, {"new": "new"}).orderBy("doc_id").collect()
    assert [row.near_new for row in results] == pytest.approx([14 / 28, 14 / 15, 0])


@pytest.mark.parametrize(
    "words",
    [[f"word{n} " for n in range(1_000, 1_600)], [chr(0x4E00 + n) for n in range(600)]],
    ids=["spaced", "han"],
)
def test_similarity_handles_text_without_punctuation(table, words):
    # Synthetic texts: half replaced, shifted by one word, and unrelated.
    variants = [words[:150] + words[300:450], words[-1:] + words[:300], words[300:]]
    rows = [
        (n, "".join(words[:300]), "".join(variant))
        for n, variant in enumerate(variants)
    ]
    result_df = compare_versions(
        table("doc_id int, text string, new string", rows), {"new": "new"}
    )
    half_replaced, shifted, unrelated = (
        row.near_new for row in result_df.orderBy("doc_id").collect()
    )
    assert (
        half_replaced == pytest.approx(0.5, abs=0.05)
        and 0.95 < shifted < 1
        and unrelated == 0
    )


def test_similarity_detects_partial_overlap_in_repetitive_line(table):
    # Synthetic spam with the second half replaced.
    rows = [
        (n, f"buy{n} now " * 40, f"buy{n} now " * 20 + "other words") for n in range(20)
    ]
    result_df = compare_versions(
        table("doc_id int, text string, new string", rows), {"new": "new"}
    )
    assert all(0 < row.near_new < 1 for row in result_df.collect())


def test_insertion_changes_only_nearby_sections(table):
    edited_text = "\n".join([*PARAGRAPHS[:3], "new", *PARAGRAPHS[3:]])
    versions_df = table(
        "doc_id int, text string, new string", [(1, "\n".join(PARAGRAPHS), edited_text)]
    )
    assert compare_versions(
        versions_df, {"new": "new"}
    ).first().new_changed_sections in (1, 2)


def test_locates_added_and_removed_paragraphs(spark):
    edited_paragraphs = [
        *PARAGRAPHS[:10],
        "added",
        *PARAGRAPHS[10:70],
        "changed",
        *PARAGRAPHS[71:],
    ]
    before_df = make_documents_df(
        spark,
        [(1, "\n".join(PARAGRAPHS)), (2, "same"), (3, None), (4, "gone"), (4, "gone")],
    )
    after_df = make_documents_df(
        spark,
        [(1, "\n".join(edited_paragraphs)), (2, "same"), (3, ""), (None, "no id")],
    )
    edits_df = locate_edits(
        fingerprint_documents(before_df), fingerprint_documents(after_df)
    ).drop("section")
    assert_rows(
        edits_df,
        [
            (1, True, 10, 5),
            (1, False, 70, 20),
            (1, True, 71, 7),
            (4, False, 0, 4),
            (None, True, 0, 5),
        ],
    )
