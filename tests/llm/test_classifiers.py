import random
import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_words,
    write_corpus,
)
from tests.support import assert_rows, data_dir
from tractwise.llm.documents import read_labels
from tractwise.llm.quality import (
    fit_temperature,
    fit_quality,
    score_quality,
    fit_word_vectors,
)
from tractwise.llm.queries import quality_scores, toxicity_scores
from tractwise.llm.toxicity import fit_toxicity, risk_gradient, score_toxicity
from tractwise.llm.training import get_valid_labels, sigmoid

# Synthetic placeholders for abusive words.
INSULTS = ["grobbler", "snarf", "WÜRG", "plonker"]


def make_toxic_text(seed: int) -> str:
    return " ".join(
        [
            generate_text(seed, 30),
            *random.Random(seed).sample(INSULTS, 2),
            generate_text(-seed, 30),
        ]
    )


def make_low_quality_text(seed: int) -> str:
    template = ["{0} |", "{0}***", "{0} {0} {0}"][seed % 3]
    return " ".join(map(template.format, split_words(generate_text(seed, 40))))


def test_toxicity_model_trains_without_negative_labels(spark, table):
    rows = [
        (n, make_toxic_text(n) if n % 5 == 0 else generate_text(n, 60))
        for n in range(600)
    ]
    docs_df = make_documents_df(spark, rows + EDGE_CASE_ROWS)
    positives_df = table(
        "doc_id bigint", [(n,) for n in (*range(0, 600, 15), 0, None, 12_345)]
    )
    scores = score_toxicity(
        docs_df, fit_toxicity(docs_df, positives_df, prior=0.2)
    ).collect()
    assert len(scores) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert {row.doc_id for row in scores if row.score >= 0.5} == set(range(0, 600, 5))


def test_duplicate_toxic_texts_do_not_affect_scores(spark, tmp_path):
    long_text = " ".join(make_toxic_text(seed) for seed in range(1_000, 1_020))
    rows = [
        (0, long_text),
        *(
            (n, make_toxic_text(n) if n % 5 == 0 else generate_text(n, 60))
            for n in range(1, 600)
        ),
    ]
    duplicates = [(n, long_text) for n in range(600, 900)]
    labels = [(n, 1, int(n % 5 == 0 or n >= 600)) for n in range(0, 900, 2)]
    baseline_scores = toxicity_scores(
        spark, write_corpus(spark, tmp_path / "alone", rows, labels)
    ).collect()
    with_duplicates_df = toxicity_scores(
        spark, write_corpus(spark, tmp_path / "copied", rows + duplicates, labels)
    )
    assert {row.doc_id for row in with_duplicates_df.collect() if row.predicted} == {
        *range(0, 600, 5),
        *range(600, 900),
    }
    assert_rows(with_duplicates_df.filter("doc_id < 600"), baseline_scores)


@pytest.mark.parametrize("ending", ["", " copy{}"], ids=["exact", "near"])
def test_heavily_duplicated_long_text_does_not_mask_other_toxic_texts(
    spark, table, ending
):
    # Use synthetic words that appear in no other toxic text.
    long_text = " ".join(f"w{n}" for n in range(3_000))
    rows = [
        (n, make_toxic_text(n) if n % 10 == 0 else generate_text(n, 600))
        for n in range(3_000)
    ]
    duplicates = [(n, long_text + ending.format(n)) for n in range(3_000, 3_200)]
    docs_df = make_documents_df(spark, rows + duplicates)
    toxic_ids = {*range(0, 3_000, 10), *range(3_000, 3_200)}
    positives_df = table("doc_id bigint", [(n,) for n in toxic_ids if n % 3 == 0])
    prior = 500 / 3_200 if ending else 301 / 3_001
    scores = score_toxicity(
        docs_df, fit_toxicity(docs_df, positives_df, prior)
    ).collect()
    assert {row.doc_id for row in scores if row.score >= 0.5} == toxic_ids


def test_detects_toxic_passage_at_any_offset_in_long_text(spark, table):
    docs_df = make_documents_df(
        spark,
        [
            (n, make_toxic_text(n) if n % 5 == 0 else generate_text(n, 60))
            for n in range(600)
        ],
    )
    model = fit_toxicity(
        docs_df, table("doc_id bigint", [(n,) for n in range(0, 600, 15)]), prior=0.2
    )
    toxic_passage = [f"{INSULTS[n % 4]} {generate_text(n, 5)}" for n in range(10)]
    words = split_words(generate_text(1, 20_000))
    offsets = {0, 270, 10_000, 20_000}
    rows = [
        (-1, " ".join(words)),
        *(
            (offset, " ".join(words[:offset] + toxic_passage + words[offset:]))
            for offset in offsets
        ),
    ]
    assert {
        row.doc_id
        for row in score_toxicity(make_documents_df(spark, rows), model).collect()
        if row.score >= 0.5
    } == offsets


@pytest.mark.parametrize("confirmed_logit, sign", [(0.5, 1), (30.0, -1)])
def test_risk_correction_applies_only_when_non_toxic_loss_is_negative(
    confirmed_logit, sign
):
    logits = np.array([confirmed_logit, -1.0, 2.0])
    prior = 0.3
    positive_weights = np.array([1.0, 0, 0])
    unlabelled_weights = np.array([0, 0.5, 0.5])

    def compute_risk(z: np.ndarray) -> float:
        return prior * positive_weights @ np.logaddexp(0, -z) + sign * (
            unlabelled_weights - prior * positive_weights
        ) @ np.logaddexp(0, z)

    numerical_gradient = [
        (compute_risk(logits + step) - compute_risk(logits - step)) / 2e-6
        for step in 1e-6 * np.eye(3)
    ]
    assert risk_gradient(
        logits, positive_weights, unlabelled_weights, prior
    ) == pytest.approx(numerical_gradient, abs=1e-6)


def test_quality_model_generalises_to_unlabelled_texts(spark, table):
    rows = [
        (n, make_low_quality_text(n) if n % 4 == 0 else generate_text(n, 60))
        for n in range(400)
    ]
    docs_df = make_documents_df(spark, rows + EDGE_CASE_ROWS)
    labels_df = table(
        "doc_id bigint, label int", [(n, int(n % 4 > 0)) for n in range(300)]
    )
    scores = score_quality(docs_df, fit_quality(docs_df, labels_df)).collect()
    assert len(scores) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert (
        sum(
            (row.score >= 0.5) == (row.doc_id % 4 > 0)
            for row in scores
            if row.doc_id in range(300, 400)
        )
        >= 98
    )


def test_word_vectors_do_not_depend_on_partitioning(spark):
    rows = [(n, generate_text(n, 80)) for n in range(60)]
    assert np.array_equal(
        fit_word_vectors(make_documents_df(spark, rows, tasks=1)),
        fit_word_vectors(make_documents_df(spark, rows, tasks=4)),
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, rng.random(20_000) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.1)


def test_labels_are_validated_and_deduplicated(spark, table):
    labels_df = table(
        "doc_id bigint, toxic int",
        [(1, 0), (1, 1), (2, None), (3, 7), (None, 1), (4, 0), (4, 0), (9, 1)],
    )
    docs_df = make_documents_df(
        spark, [(doc_id, "") for doc_id in (1, 2, 3, 4, 4, None)]
    )
    assert_rows(get_valid_labels(docs_df, labels_df, "toxic"), [(1, 1), (4, 0)])


@pytest.mark.parametrize(
    "job, label, least",
    [(toxicity_scores, "toxic", 0.9), (quality_scores, "quality", 0.95)],
)
def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, job, label, least
):
    held_out_df = (
        job(spark, data_dir("sf0.1"))
        .filter("held_out")
        .join(read_labels(spark, data_dir("sf0.1")), "doc_id")
    )
    positive_rate_by_label = dict(held_out_df.groupBy(label).avg("predicted").collect())
    assert positive_rate_by_label[1] >= least and positive_rate_by_label[0] <= 0.05


@pytest.mark.parametrize(
    "job, folds, fold", [(toxicity_scores, 5, 0), (quality_scores, 4, 2)]
)
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path, job, folds, fold):
    rows = [
        (n, make_toxic_text(n) if n % 5 == 0 else generate_text(n, 40))
        for n in range(200)
    ]
    true_labels = [(n, int(n % 5 > 0), int(n % 5 == 0)) for n in range(200)]
    held_out_ids = {
        n for n in range(200) if zlib.crc32(str(n).encode()) % folds == fold
    }
    flipped_labels = [
        (n, toxic, quality) if n in held_out_ids else (n, quality, toxic)
        for n, quality, toxic in true_labels
    ]
    scores = job(
        spark, write_corpus(spark, tmp_path / "true", rows, true_labels)
    ).collect()
    assert {row.doc_id for row in scores if row.held_out} == held_out_ids
    assert_rows(
        job(spark, write_corpus(spark, tmp_path / "flipped", rows, flipped_labels)),
        scores,
    )
