"""The corpus jobs and the pipeline, on odd and empty tables and on planted cases."""

import subprocess
import sys
import zlib
from collections import Counter
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    write_corpus,
)
from tractwise.llm import __main__ as command_line
from tractwise.llm import queries
from tractwise.llm.documents import stored
from tractwise.llm.packing import build_sequences
from tractwise.runtime import run_concurrently

ROW_WISE_JOBS = [
    queries.toxicity_scores,
    queries.source_mix,
    queries.license_labels,
    queries.quality_scores,
    queries.repeated_passages,
    queries.repetition_verdicts,
    queries.balanced_shards,
    queries.near_duplicate_groups,
]
EDGE_CASE_LABELS = [
    (None, 1, 1),
    (903, None, None),
    (904, 0, 1),
    (904, 1, 0),
    (905, 0, 0),
    (12_345, 1, 1),
]
NULLABLE_COLUMNS = {
    "doc_id",
    "component_id",
    "first_word",
    "last_word",
    "reason",
    "grown_shard",
}


@pytest.mark.parametrize(
    "rows, labels",
    [(EDGE_CASE_ROWS, EDGE_CASE_LABELS), ([(None, None)], []), ([], [])],
    ids=["odd", "null", "empty"],
)
def test_every_job_answers_for_every_row(spark, tmp_path, rows, labels):
    folder = write_corpus(spark, tmp_path, rows, labels)

    def check(job) -> None:
        result = job(spark, folder).collect()
        assert {
            name
            for row in result
            for name, value in row.asDict().items()
            if value is None
        } <= NULLABLE_COLUMNS
        if job is not corpus_pipeline.run:
            firsts = [
                row.doc_id
                for row in result
                if job is not queries.packed_pieces or row.piece == 0
            ]
            assert Counter(firsts) == Counter(
                doc_id for doc_id, _ in rows
            ), job.__name__

    run_concurrently(
        spark,
        [
            partial(check, job)
            for job in (corpus_pipeline.run, queries.packed_pieces, *ROW_WISE_JOBS)
        ],
    )


def test_each_stage_alone_takes_odd_rows_and_none(spark):
    def run(stage, rows: list[tuple]) -> list:
        docs = make_documents_df(spark, rows)
        result = stage(spark, docs, "")
        assert stage is corpus_pipeline.pack_sequences or result.dtypes == docs.dtypes
        return result.collect()

    runs = [
        partial(run, stage, rows)
        for rows in (EDGE_CASE_ROWS, [])
        for _, stage in corpus_pipeline.STAGES
    ]
    ruled, unique, cut, mixed, packed, *of_nothing = run_concurrently(spark, runs)
    ruled, unique, cut, mixed = (
        Counter(row[:2] for row in rows) for rows in (ruled, unique, cut, mixed)
    )
    given = Counter(EDGE_CASE_ROWS)
    blank = {(None, None), (900, None), (901, "")}

    assert of_nothing == [[]] * 5
    assert (
        ruled <= given
        and not blank & set(ruled)
        and ruled[EDGE_CASE_ROWS[0]] == 1
        and ruled[EDGE_CASE_ROWS[6]] == 2
    )
    assert unique == Counter(set(given))
    assert given - cut == Counter([(908, "x" * 70_000)]) and cut - given == Counter(
        [(908, "x")]
    )
    assert given <= mixed <= given + given
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert [row.ids for row in packed if row.doc_id in (900, 901)] == [bytes(4)] * 2


def test_only_packing_needs_the_tokenizer_package():
    code = "import sys; sys.modules['tokenizers'] = None; import corpus_pipeline, tractwise.llm.__main__"
    subprocess.run(
        [sys.executable, "-c", code],
        cwd=Path(corpus_pipeline.__file__).parent,
        check=True,
    )


def test_each_stage_acts_on_what_the_last_one_kept(spark):
    clean = [
        (n, f"Text{n} {generate_text(n, 120)} end{n}", f"source{n % 3}")
        for n in range(60)
    ]
    planted = [
        (100, "too short", "source0"),
        (101, f"{generate_text(101, 10)}\n" * 9, "source0"),
        (102, clean[0][1], "source1"),
        (103, clean[1][1] + " and a little more", "source1"),
        (104, f"{generate_text(104, 99)}<{clean[2][1]}>", None),
        (105, clean[3][1][:400], "source2"),
    ]
    docs = make_documents_df(spark, clean + planted + clean[:1])
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stored(stage(spark, docs, ""))
        assert name == "packing" or result.dtypes == docs.dtypes
        docs, outputs[name] = result, result.collect()
    ids = {name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()}

    assert ids["quality_rules"] == Counter([*range(60), 0, 102, 103, 104, 105])
    assert ids["near_duplicates"] == Counter([*range(60), 104, 105])
    shortened = [*clean, (104, f"{generate_text(104, 99)}<>", None)]
    assert (
        sorted(
            (row.doc_id, row.text, row.source) for row in outputs["repeated_passages"]
        )
        == shortened
    )
    assert all(row.n_chars == len(row.text) for row in outputs["repeated_passages"])
    assert set(outputs["source_mix"]) <= set(outputs["repeated_passages"])
    assert (
        ids["source_mix"].total() == pytest.approx(1.5 * 61, abs=2)
        and max(ids["source_mix"].values()) == 2
    )
    assert ids["packing"] == ids["source_mix"]


def test_the_last_stage_delivers_the_tokens_of_every_sequence(spark):
    texts = {n: generate_text(n, 150 * n) for n in range(8)}
    docs = make_documents_df(spark, [*texts.items(), (7, texts[7])])
    packed = stored(corpus_pipeline.pack_sequences(spark, docs, ""))
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in build_sequences(packed).collect()
    }
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    tokens = {
        n: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for n, text in texts.items()
    }
    places = packed.drop("ids").collect()
    for row in places:
        found = sequences[row.sequence_id][row.offset : row.offset + row.length]
        assert found.tolist() == tokens[row.doc_id][row.start : row.start + row.length]
        assert zlib.crc32(found) == row.ids_crc32
    assert Counter(places) == Counter(queries.packing_plan(docs).collect())


def test_the_command_line_stores_a_jobs_result(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(command_line, "build_session", lambda cores: spark)
    folder = write_corpus(spark, tmp_path, EDGE_CASE_ROWS)
    command_line.main(
        ["document_fingerprints", "--input", folder, "--output", str(tmp_path / "out")]
    )
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() == len(
        EDGE_CASE_ROWS
    )
