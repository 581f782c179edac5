"""Test classifier features, scoring and training against brute-force reference implementations."""

import math
import re
from collections import Counter
from functools import cache

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.llm.test_classifiers import make_toxic_text
from tests.support import assert_rows
from tractwise.llm.blocks import TextBlock, mix64
from tractwise.llm.quality import Network, QualityModel, score_quality, fit_word_vectors
from tractwise.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tractwise.llm.training import minimise_non_negative

ROWS = [
    (n, generate_text(n, num_words))
    for n, num_words in enumerate([1, 7, 299, 300, 301, 450, 451, 9_000])
]
SHORT_EDGE_CASE_ROWS = [row for row in EDGE_CASE_ROWS if row[0] != 907]


@cache
def hashed(word: bytes) -> int:
    offsets = np.array([0, len(word)])
    return int(TextBlock(word, offsets).hashes(offsets[:1], offsets[1:])[0])


@cache
def terms_of(word: bytes) -> list[int]:
    stem_hashes = (
        [int(mix64(np.array([hashed(word[:6])], np.uint64))[0])]
        if len(word) >= 6
        else []
    )
    return [value >> 42 for value in (hashed(word), *stem_hashes)]


def brute_force_logit(
    text: str | None, weights: dict[int, float], bias: float
) -> float:
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").lower().encode())
    passage_scores = []
    for start in (*range(0, len(words) - 300, 150), max(len(words) - 300, 0)):
        passage = words[start : start + 300]
        counts = Counter(term for word in passage for term in terms_of(word))
        passage_scores.append(
            sum(
                weights.get(term, 0) * math.sqrt(300 * n / len(passage))
                for term, n in counts.items()
            )
        )
    return bias + max(passage_scores)


def test_toxicity_score_is_max_over_passages(spark):
    terms = sorted(
        {
            term
            for word in generate_text(7, 400).lower().encode().split()
            for term in terms_of(word)
        }
    )
    model = ToxicityModel(
        np.array(terms), np.random.default_rng(0).uniform(0, 0.03, len(terms)), -2.0
    )
    rows = ROWS + SHORT_EDGE_CASE_ROWS
    weights = dict(zip(terms, model.weights))
    expected = [
        (doc_id, 1 / (1 + math.exp(-brute_force_logit(text, weights, -2))))
        for doc_id, text in rows
    ]
    assert_rows(score_toxicity(make_documents_df(spark, rows), model), expected)


def test_toxicity_fit_approximately_minimises_risk_over_distinct_texts(spark, table):
    texts = [
        make_toxic_text(n) if n % 5 == 0 else generate_text(n, 60) for n in range(450)
    ]
    rows = [*enumerate(texts), *((n, texts[1]) for n in range(1_000, 1_300))]
    positive_ids = range(0, 450, 15)
    # One non-toxic text has many duplicates, three of which are mislabelled as toxic.
    positives_df = table(
        "doc_id bigint", [(n,) for n in (*positive_ids, 1_000, 1_001, 1_002)]
    )
    model = fit_toxicity(make_documents_df(spark, rows), positives_df, prior=0.2)

    def compute_logits(scale: float, bias: float) -> np.ndarray:
        weights = dict(zip(model.terms, scale * model.weights))
        return np.array([brute_force_logit(text, weights, bias) for text in texts])

    def compute_risk(scale: float, bias: float) -> float:
        all_logits = compute_logits(scale, bias)
        weights = scale * model.weights
        positive_logits = all_logits[positive_ids]
        negative_risk = (
            np.logaddexp(0, all_logits).mean()
            - 0.2 * np.logaddexp(0, positive_logits).mean()
        )
        penalty = (0.75 * weights + 0.25 * weights**2).sum() / len(positive_logits)
        corrected_negative_risk = 0.02 * np.logaddexp(
            negative_risk / 0.02, -negative_risk / 0.02
        )
        return (
            0.2 * (np.logaddexp(0, -positive_logits).mean() + penalty)
            + corrected_negative_risk
        )

    assert np.flatnonzero(compute_logits(1, model.bias) >= 0).tolist() == list(
        range(0, 450, 5)
    )
    perturbed_risks = [
        compute_risk(scale, model.bias + shift)
        for scale in (0, 0.5, 0.8, 1.25, 2)
        for shift in (-1, 0, 0.3)
    ]
    assert compute_risk(1, model.bias) < 1.01 * min(perturbed_risks)


def test_optimiser_finds_minimum_on_constraint_boundary():
    rng = np.random.default_rng(0)
    hessian_factor = rng.standard_normal((60, 20))
    optimum = np.maximum(rng.standard_normal(20), 0)
    hessian = hessian_factor.T @ hessian_factor
    linear_coefficients = np.where(optimum > 0, 0, 5.0)

    def compute_loss_and_gradient(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        quadratic_gradients = (points - optimum) @ hessian
        return (
            1
            + (quadratic_gradients * (points - optimum)).sum(axis=1) / 2
            + points @ linear_coefficients,
            quadratic_gradients + linear_coefficients,
        )

    assert minimise_non_negative(
        compute_loss_and_gradient, np.ones(20), np.ones(20), 1e-12
    ) == pytest.approx(optimum, abs=1e-5)


def tokens_of(text: str | None) -> list[int]:
    return list(
        map(
            hashed,
            re.findall(
                rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\s]+",
                (text or "").encode(),
            ),
        )
    )


def brute_force_vectors(texts: list[str | None]) -> np.ndarray:
    context_sums = np.zeros((2**15, 48))
    for tokens in map(tokens_of, texts):
        for left, right in zip(tokens, tokens[1:]):
            for word, neighbour, offset in ((right, left, 0), (left, right, 24)):
                context_sums[word >> 49, offset + neighbour % 2**16 % 24] += 1
                context_sums[word >> 49, offset + (neighbour >> 16) % 2**16 % 24] -= 1
    return context_sums / np.maximum(
        np.linalg.norm(context_sums, axis=1, keepdims=True), 1
    )


def brute_force_quality(
    text: str | None, word_vectors: np.ndarray, network: Network
) -> float:
    token_vectors = [word_vectors[token >> 49] for token in tokens_of(text)]
    count = max(len(token_vectors), 1)
    similarities = [
        left @ right for left, right in zip(token_vectors, token_vectors[1:])
    ]
    mean = sum(token_vectors, np.zeros(48)) / count
    num_repeats = sum(value > 0.99999 for value in similarities)
    pooled = np.array(
        [
            *mean,
            sum(similarities) / count,
            num_repeats / count,
            np.linalg.norm(mean),
            math.log(1 + len(token_vectors)),
        ]
    )
    inputs = (pooled - network.centre) / network.scale
    hidden = [
        max(0, inputs @ weights + bias)
        for weights, bias in zip(network.hidden_weights.T, network.hidden_bias)
    ]
    return 1 / (
        1
        + math.exp(
            -(hidden @ network.output_weights + network.output_bias)
            / network.temperature
        )
    )


def test_word_vectors_pooling_and_network_match_brute_force(spark):
    texts = [*(text for _, text in ROWS + SHORT_EDGE_CASE_ROWS), "ha ha ha"]
    rng = np.random.default_rng(1)
    rows = list(enumerate(texts))
    expected_vectors = brute_force_vectors(texts)
    fitted_vectors = fit_word_vectors(make_documents_df(spark, rows))
    assert abs(fitted_vectors - expected_vectors).max() < 1e-6

    weights = (rng.normal(0, 0.5, shape) for shape in ((52, 5), 5, 5, ()))
    network = Network(
        rng.normal(0, 0.1, 52), rng.uniform(0.5, 2, 52), *weights, temperature=1.5
    )
    scores = dict(
        score_quality(
            make_documents_df(spark, rows), QualityModel(fitted_vectors, network)
        ).collect()
    )
    assert scores == pytest.approx(
        {n: brute_force_quality(text, expected_vectors, network) for n, text in rows},
        abs=1e-5,
    )
