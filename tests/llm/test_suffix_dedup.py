import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_rows, data_dir
from tractwise.llm.documents import with_document_key, read_documents
from tractwise.llm.suffix_dedup import remove_repeats
from tractwise.llm.suffix_index import SuffixIndex


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        content = (text or "").encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - window + 1):
            if content[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\x01" * window
            seen.add(content[start : start + window])
        spans = [list(run.span()) for run in re.finditer(b"\x01+", duplicate_mask)]
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        results[doc_id, text] = (
            doc_id,
            len(content),
            sum(duplicate_mask),
            spans,
            deduplicated,
        )
    return [results[row] for row in rows]


def assert_matches_brute_force(
    docs_df, rows: list[tuple], window: int, **options
) -> None:
    deduplicated_df = remove_repeats(docs_df, window, **options)
    spans = F.expr("transform(spans, span -> array(span.start, span.stop))")
    assert_rows(deduplicated_df.withColumn("spans", spans), brute_force(rows, window))


def test_matches_brute_force_on_spliced_texts_and_edge_cases(spark):
    rng = random.Random(6)
    source_text = generate_text(6, 1_500)

    def sample_excerpt() -> str:
        start = rng.randrange(len(source_text))
        return source_text[start : start + rng.choice([60, 80, 85, 90, 300])]

    rows = [
        (n, "".join(sample_excerpt() for _ in range(n % 6)))
        for n in rng.sample(range(-150, 150), 300)
    ]
    window_text = "".join(rng.choices("abcdefgh", k=100))
    rows += [
        (800, window_text),
        (801, window_text[:99]),
        (802, f"<{window_text}>"),
        (803, window_text[:50]),
        (804, window_text[50:]),
        (None, window_text),
    ]
    rows += [(805, "\x00" * 99), (806, "\x00" * 101), (807, "ab" * 51), *EDGE_CASE_ROWS]
    assert_matches_brute_force(make_documents_df(spark, rows), rows, 100)


def test_matches_brute_force_on_small_alphabet_with_many_near_matches(spark):
    rng = random.Random(7)
    rows = [
        (n, "".join(rng.choices("a\x00", k=rng.randint(0, 120)))) for n in range(300)
    ]
    assert_matches_brute_force(
        make_documents_df(spark, rows), rows, 17, batches=3, shard_suffixes=400
    )


def test_matches_brute_force_on_hot_passages_and_many_duplicates(spark):
    line = generate_text(1, 9)
    passage = generate_text(2, 40)
    rows = [
        (
            n,
            f"{generate_text(n, 9)} {line} {generate_text(n % 50, 6)}{passage[n % 7 :]}",
        )
        for n in range(3_300)
        if n % 3
    ]
    rows += [(n, passage) for n in range(0, 3_300, 3)]
    assert_matches_brute_force(
        make_documents_df(spark, rows), rows, 100, batches=2, shard_suffixes=1_000
    )


def test_matches_brute_force_on_generated_documents(spark):
    docs_df = read_documents(spark, data_dir("sf0.001"))
    assert_matches_brute_force(
        docs_df,
        list(map(tuple, docs_df.select("doc_id", "text").collect())),
        100,
        batches=1,
    )


def test_index_merges_levels_like_binary_counter_and_accepts_out_of_order_batches(
    spark,
):
    index = SuffixIndex(window=100, shards=3)
    passage = generate_text(3, 30)
    levels_per_batch = []
    matches_per_batch = []
    for batch in (
        [(5, passage)],
        [(5, passage)],
        [(8, passage), (9, generate_text(4, 30))],
        [(1, passage)],
    ):
        matches_df = index.add(
            with_document_key(make_documents_df(spark, batch)).withColumn(
                "start", F.lit(0)
            )
        )
        matches_per_batch.append(
            set(
                map(
                    tuple,
                    matches_df.groupBy("id")
                    .agg(F.min("start"), F.max("stop"))
                    .collect(),
                )
            )
        )
        levels_per_batch.append(sorted(index.levels))
    assert levels_per_batch == [[0], [1], [0, 1], [2]]
    assert matches_per_batch[:3] == [set(), set(), {(8, 0, len(passage.encode()))}]
    assert matches_per_batch[3] - matches_per_batch[2] == {
        (5, 0, len(passage.encode()))
    }


def test_saved_index_matches_passages_from_earlier_crawls(spark, tmp_path):
    index = SuffixIndex(window=100, shards=3, hot_anchors=[-5, 7])
    first_text = generate_text(3, 30)
    second_text = generate_text(4, 30)
    for crawl, batch in enumerate(
        [
            [(1, first_text)],
            [(2, second_text)],
            [(3, first_text), (4, second_text), (5, generate_text(5, 30))],
        ]
    ):
        index.save(spark, f"{tmp_path}/{crawl}")
        index = SuffixIndex.load(spark, f"{tmp_path}/{crawl}")
        matches_df = index.add(
            with_document_key(make_documents_df(spark, batch)).withColumn(
                "start", F.lit(0)
            )
        )
    spans_df = matches_df.groupBy("id").agg(F.min("start"), F.max("stop"))
    assert_rows(
        spans_df, [(3, 0, len(first_text.encode())), (4, 0, len(second_text.encode()))]
    )
    assert sorted(index.levels) == [0, 1]


def test_whole_characters_option_preserves_valid_utf8(spark):
    # In UTF-8, "é" and "©" share their second byte, and "ñ" and "ö" share their first byte.
    docs_df = make_documents_df(spark, [(1, "é0123456789abñ"), (2, "<©0123456789abö>")])
    deduplicated_df = remove_repeats(docs_df, 12, whole_characters=True, batches=1)
    assert_rows(
        deduplicated_df.select("doc_id", F.col("kept").cast("string")),
        [(1, "é0123456789abñ"), (2, "<>")],
    )


def test_rejects_window_too_short_to_anchor(spark):
    with pytest.raises(ValueError, match="window"):
        remove_repeats(make_documents_df(spark, []), 8)
