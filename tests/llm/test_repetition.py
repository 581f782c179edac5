import random
from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    connect_duckdb_corpus,
    generate_text,
    split_words,
)
from tests.support import assert_matches_sql, assert_rows, data_dir
from tractwise.duckdb_sql import build_statement
from tractwise.llm.queries import repetition_verdicts
from tractwise.llm.repetition import RepetitionRules, check_repetition

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def covered_words(words: list[str], n: int) -> list[str]:
    ngrams = list(zip(*(words[offset:] for offset in range(n))))
    counts = Counter(ngrams)
    positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }
    return [words[pos] for pos in positions]


def brute_force(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    line_counts = Counter(
        line for line in (text or "").split("\n") if split_words(line)
    )
    word_chars = len("".join(words))
    num_repeated_words = len(covered_words(words, 8))
    dup_line_chars = sum(
        (count - 1) * len("".join(split_words(line)))
        for line, count in line_counts.items()
    )
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    ratios = [
        size / max(word_chars, 1)
        for size in (
            dup_line_chars,
            *(len("".join(covered_words(words, n))) for n in (5, 10)),
        )
    ]
    return (
        doc_id,
        len(words),
        word_chars,
        num_symbols,
        line_counts.total() - len(line_counts),
        num_repeated_words,
        base_failed,
        *ratios,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "é ", "b\n", "\n", " ", "#| ", "a\r\n"]
    rows = [
        (n, "".join(rng.choices(fragments[: 2 + n % 7], k=rng.randint(0, 150))))
        for n in range(300)
    ] + EDGE_CASE_ROWS
    metrics_df = check_repetition(make_documents_df(spark, rows))
    ratio_columns = ["dup_line_share", "dup_5gram_share", "dup_10gram_share"]
    assert_rows(
        metrics_df.select(*COUNT_COLUMNS, *ratio_columns),
        [brute_force(*row) for row in rows],
    )


def test_reports_failed_rule_as_reason(spark):
    repeated_phrase = "tick tock goes the old clock"
    texts_by_reason = {
        None: generate_text(1, 200),
        "too_short": generate_text(2, 19),
        "repeated_windows": f"{generate_text(3, 30)} " * 2,
        "dup_line_share": "".join(
            f"extraordinarily-long-navigation-menu\n{generate_text(n, 9)}\n"
            for n in range(9)
        ),
        "stutter_share": " ".join(
            f"{word} {word}" for word in split_words(generate_text(4, 40))
        ),
        "dup_5gram_share": " ".join(
            f"{repeated_phrase} {generate_text(n, 4)}" for n in range(9)
        ),
        "symbols": " ".join(f"{word}###" for word in split_words(generate_text(5, 40))),
    }
    result_df = check_repetition(
        make_documents_df(spark, enumerate(texts_by_reason.values()))
    )
    assert_rows(
        result_df.select("doc_id", "reason", "kept"),
        [(n, reason, reason is None) for n, reason in enumerate(texts_by_reason)],
    )


def test_rules_are_configurable_and_results_overwrite_passthrough_columns(spark):
    result_df = check_repetition(
        make_documents_df(spark, [(1, "a b c")]),
        RepetitionRules(min_words=3),
        ["text", "kept", "a.b"],
    )
    assert_rows(result_df.select("text", "kept", "`a.b`"), [("a b c", True, "other")])


def test_job_matches_reference_sql(spark):
    result_df = repetition_verdicts(spark, data_dir("sf0.01")).select(COUNT_COLUMNS)
    assert_matches_sql(
        result_df,
        connect_duckdb_corpus(data_dir("sf0.01")),
        build_statement("repetition_counts"),
    )
