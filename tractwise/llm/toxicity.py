"""Toxicity scoring with non-negative positive-unlabelled (PU) learning (Kiryo et al., 2017).

Moderators confirm toxic texts but rarely non-toxic ones, so the classifier is trained on confirmed positives and the
unlabelled corpus. The loss on non-toxic texts is estimated as the corpus loss minus the toxic texts' contribution. A
negative estimate indicates overfitting, so it is corrected to be non-negative.

Spark aggregates the risk over all distinct texts; only weights and gradients pass through the driver. Weights are
non-negative and L1-regularised, so most are zero. Training uses an active set: one pass over the corpus selects terms
whose weights would reduce the risk, a second materialises the texts using only those terms, and the weights are fitted
in a few dozen passes over that small table. This repeats until no further term is worth adding.

Both training and scoring max-pool over a text's passages, so surrounding non-toxic text does not dilute a toxic one.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.llm.blocks import TextBlock, map_texts, iter_text_blocks
from tractwise.llm.documents import (
    stored,
    materialise_result,
    text_digest,
    text_or_empty,
)
from tractwise.llm.passages import TERMS, Passages
from tractwise.llm.passes import TreeAggregator
from tractwise.llm.training import minimise_non_negative, sigmoid
from tractwise.runtime import broadcast_if_small, scratch_scope

# The correction changes sign smoothly over this fraction of the prior, so the risk is differentiable everywhere.
_CORRECTION_WIDTH = 0.1
# A term is selected once its negative gradient exceeds its penalty by this many standard deviations of the noise, which
# keeps common words out of the training examples. Rare terms are cheap to include, so a small deviation is exempt.
_SIGNIFICANCE, _FREE_DEVIATION = 3, 1.5
# In a large corpus even a weak association is significant. Term selection therefore scales the loss on non-toxic texts
# by this factor, which does not affect terms that occur only in toxic texts, regardless of their prevalence.
_PENALTY_MULTIPLIER = 3
# Fraction of its penalty that applies to a term once it is selected (Meinshausen, "Relaxed Lasso", 2007).
_PENALTY_RELAXATION = 0.25
# Confirmations are treated as label noise if a text's copies are confirmed below this fraction of the toxic-text rate.
_MIN_CREDIBLE_RATE = 0.25
# Number of terms to add per pass. The rest are deferred to the next pass.
_TERM_BATCH_SIZE = 20_000
# Initial weight of a new term. At zero, all passages of a text would tie for the highest score.
_INITIAL_WEIGHT = 1e-3
# Minimum relative reduction in risk required to continue taking optimiser steps and adding terms, respectively.
_STEP_TOLERANCE, _TERM_TOLERANCE = 0.005, 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear classifier over hashed ``terms``, sorted in ascending order. All other terms have weight 0."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float


class _CorpusStats(NamedTuple):
    """The toxic class prior, the number of distinct confirmed texts, and the total number of distinct texts."""

    prior: float
    positives: int
    texts: int

    @property
    def neutral_bias(self) -> float:
        return float(np.log(self.prior / (1 - self.prior)))

    @property
    def one_text(self) -> float:
        """The weight of one confirmed text in the risk, used as the unit for all sums and penalties."""
        return self.prior / self.positives

    def weights_of(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return (
            batch["positive"].to_numpy() / self.positives,
            batch["unlabelled"].to_numpy() / self.texts,
        )


class _FitState(NamedTuple):
    model: ToxicityModel
    risk: float
    correction: float


def _risk_correction(non_toxic_loss: np.ndarray, prior: float) -> np.ndarray:
    return np.tanh(non_toxic_loss / (_CORRECTION_WIDTH * prior))


def risk_gradient(
    logits: np.ndarray,
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    correction: float | None = None,
) -> np.ndarray:
    """Return the gradient of the non-negative PU risk under logistic loss with respect to each example's logit.

    ``positive`` and ``unlabelled`` are the example weights of the two samples, and each sums to 1. When the estimated
    loss on non-toxic texts is negative, its sign is flipped so that gradient descent drives it back to zero. This
    ``correction`` must be passed explicitly when evaluating a subset of the examples.
    """
    non_toxic_weights = unlabelled - prior * positive
    scores = sigmoid(logits)
    if correction is None:
        correction = _risk_correction(
            non_toxic_weights @ np.logaddexp(0, logits), prior
        )
    return prior * positive * (scores - 1) + correction * non_toxic_weights * scores


def _round_to_grid(values: np.ndarray) -> np.ndarray:
    """Round to fixed-point precision so that sums are exact and the fit does not depend on partitioning."""
    return np.round(values * 2.0**20) / 2.0**20


def _compute_risk_terms(
    corpus: _CorpusStats, points: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    """Return the gradient, followed by the value, of the toxic and non-toxic losses at each point.

    A point is a parameter vector: the term weights, followed by the neutral bias minus the model's bias.
    """
    passages, (positive, unlabelled) = Passages.unpacked(
        batch["entries"]
    ), corpus.weights_of(batch)
    risk_terms = np.zeros((len(points), 2, points.shape[1] + 1))
    for point, point_risk_terms in zip(points, risk_terms):
        max_scores, is_max_passage = passages.worst(point)
        text_indices, terms, feature_values = passages.of_first(is_max_passage)
        logits = corpus.neutral_bias - point[-1] + max_scores
        toxic_grad, total_grad = (
            risk_gradient(logits, positive, unlabelled, corpus.prior, correction)
            for correction in (0, 1)
        )
        toxic_loss = corpus.prior * positive * np.logaddexp(0, -logits)
        non_toxic_loss = (unlabelled - corpus.prior * positive) * np.logaddexp(
            0, logits
        )
        for out, (logit_grads, losses) in zip(
            point_risk_terms,
            np.array(
                [[toxic_grad, toxic_loss], [total_grad - toxic_grad, non_toxic_loss]]
            ),
        ):
            out[:-2] = np.bincount(
                terms,
                _round_to_grid(
                    logit_grads[text_indices] * feature_values / corpus.one_text
                ),
                len(point) - 1,
            )
            out[-2:] = _round_to_grid(
                np.array([-logit_grads, losses]) / corpus.one_text
            ).sum(axis=1)
    return risk_terms


def _sum_confirmed_squares(count: int, batch: pa.RecordBatch) -> np.ndarray:
    """Sum each term's squared feature values over the confirmed texts, as a proxy for the risk's curvature."""
    passages = Passages.unpacked(batch["entries"])
    text_indices, terms, feature_values = passages.strongest(
        np.ones(passages.offsets[-1], bool)
    )
    return np.bincount(
        terms, batch["positive"].to_numpy()[text_indices] * feature_values**2, count
    )


def _fit_weights(
    texts: DataFrame,
    corpus: _CorpusStats,
    penalties: Mapping[int, float],
    decay: float,
    previous_model: ToxicityModel,
) -> _FitState:
    """Fit weights for the terms in ``penalties``, grouping texts with identical features into one weighted example."""
    terms = np.array(sorted(penalties))
    l1_penalties = _PENALTY_RELAXATION * np.array([penalties[term] for term in terms])

    def extract_features(block: TextBlock) -> dict[str, pa.Array]:
        return {"entries": Passages.of(block, terms).packed()}

    by_features = map_texts(
        texts, extract_features, "entries binary", ["positive", "unlabelled"]
    ).groupBy("entries")
    aggregator = TreeAggregator(
        stored(
            by_features.agg(
                *(F.sum(name).alias(name) for name in ("positive", "unlabelled"))
            )
        )
    )

    def evaluate(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        risk_terms = aggregator.sum(
            partial(_compute_risk_terms, corpus, points),
            (len(points), 2, len(terms) + 2),
        )
        (toxic, non_toxic), weights = risk_terms.swapaxes(0, 1), points[:, :-1]
        width = _CORRECTION_WIDTH * corpus.positives
        corrections = _risk_correction(non_toxic[:, -1], corpus.positives)
        corrected_loss = width * np.logaddexp(
            non_toxic[:, -1] / width, -non_toxic[:, -1] / width
        )
        gradients = toxic[:, :-1] + corrections[:, None] * non_toxic[:, :-1]
        gradients[:, :-1] += l1_penalties + decay * weights
        return (
            toxic[:, -1]
            + corrected_loss
            + ((l1_penalties + decay / 2 * weights) * weights).sum(axis=1),
            gradients,
            corrections,
        )

    # Terms only add evidence of toxicity, so the bias is bounded such that a text without any scores at most the prior.
    initial_point = np.append(
        np.full(len(terms), _INITIAL_WEIGHT), corpus.neutral_bias - previous_model.bias
    )
    initial_point[np.searchsorted(terms, previous_model.terms)] = previous_model.weights
    curvatures = np.append(
        aggregator.sum(partial(_sum_confirmed_squares, len(terms)), len(terms)),
        corpus.positives,
    )
    solution = minimise_non_negative(
        lambda points: evaluate(points)[:2],
        initial_point,
        1 / (1 + curvatures),
        _STEP_TOLERANCE,
    )
    (risk,), _, (correction,) = evaluate(solution[None])
    nonzero = np.flatnonzero(solution[:-1])
    return _FitState(
        ToxicityModel(
            terms[nonzero], solution[nonzero], float(corpus.neutral_bias - solution[-1])
        ),
        risk,
        correction,
    )


def _sum_term_gradients(
    corpus: _CorpusStats, fit: _FitState, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    neg_gradients, variances = np.zeros((2, TERMS))
    max_confirmations, weights = np.zeros((2, TERMS), np.float32)
    weights[fit.model.terms] = fit.model.weights
    for block, texts in iter_text_blocks(batches):
        passages = Passages.of(texts)
        max_scores, is_max_passage = passages.worst(weights)
        text_indices, terms, feature_values = passages.strongest(is_max_passage)
        logits, (positive, unlabelled) = fit.model.bias + max_scores, corpus.weights_of(
            block
        )
        logit_grads = risk_gradient(
            logits,
            positive,
            unlabelled,
            corpus.prior,
            _PENALTY_MULTIPLIER * max(fit.correction, 0),
        )
        np.add.at(
            neg_gradients,
            terms,
            (-logit_grads / corpus.one_text)[text_indices] * feature_values,
        )
        np.add.at(
            variances,
            terms,
            (unlabelled * sigmoid(logits) / corpus.one_text)[text_indices]
            * feature_values**2,
        )
        if (
            missed_confirmations := block["confirmations"].to_numpy() * (logits < 0)
        ).any():
            np.maximum.at(
                max_confirmations,
                terms,
                missed_confirmations.astype(np.float32)[text_indices],
            )
    seen = np.flatnonzero((neg_gradients != 0) | (variances != 0))
    yield pa.record_batch(
        {
            "term": seen,
            "pull": neg_gradients[seen],
            "variance": variances[seen],
            "vouched": max_confirmations[seen],
        }
    )


def _select_new_terms(
    texts: DataFrame,
    corpus: _CorpusStats,
    fit: _FitState,
    penalties: Mapping[int, float],
    sparsity: float,
) -> list[dict[int, float]]:
    """Return the terms whose negative gradient exceeds the default and the reduced penalty, each mapped to its penalty.

    The default penalty requires several confirmations, to avoid fitting label noise. A false negative with many
    confirmed copies is not noise, so the penalty for its terms is divided by the number of those copies.
    """
    partial_sums_df = texts.mapInArrow(
        partial(_sum_term_gradients, corpus, fit),
        "term long, pull double, variance double, vouched float",
    )
    excess = F.sum("pull") - _SIGNIFICANCE * F.greatest(
        F.sqrt(F.abs(F.sum("variance"))) - _FREE_DEVIATION, F.lit(0)
    )
    reduced_penalty = sparsity / F.greatest(F.max("vouched"), F.lit(1))
    candidates_df = partial_sums_df.groupBy("term").agg(
        excess.alias("excess"),
        reduced_penalty.alias("lowered"),
        F.lit(sparsity).alias("usual"),
    )
    candidates_df = stored(candidates_df.filter(F.col("excess") > F.col("lowered")))

    def select_top_terms(penalty_col: str) -> dict[int, float]:
        ranked_df = (
            candidates_df.filter(F.col("excess") > F.col(penalty_col))
            .orderBy(F.desc("excess"), "term")
            .select("term", penalty_col)
        )
        top_terms = ranked_df.take(len(penalties) + _TERM_BATCH_SIZE)
        return {
            term: penalty
            for term, penalty in top_terms
            if penalty < penalties.get(term, np.inf)
        }

    return [select_top_terms("usual"), select_top_terms("lowered")]


def _minimise_risk(
    texts: DataFrame, corpus: _CorpusStats, decay: float, sparsity: float
) -> ToxicityModel:
    fit = _FitState(
        ToxicityModel(np.zeros(0, np.int64), np.zeros(0), corpus.neutral_bias),
        np.inf,
        1.0,
    )
    penalties, is_improving = {}, True
    while corpus.positives:
        with scratch_scope(texts.sparkSession):
            default_penalties, reduced_penalties = _select_new_terms(
                texts, corpus, fit, penalties, sparsity
            )
            new_penalties = (
                default_penalties
                if default_penalties and is_improving
                else {
                    term: penalty
                    for term, penalty in reduced_penalties.items()
                    if penalty < sparsity
                }
            )
            if not new_penalties:
                break
            penalties |= new_penalties
            previous_fit, fit = fit, _fit_weights(
                texts, corpus, penalties, decay, fit.model
            )
            is_improving = fit.risk < (1 - _TERM_TOLERANCE) * previous_fit.risk
    return fit.model


def _duplicate_or_confirmed_texts(docs: DataFrame, confirmed: DataFrame) -> DataFrame:
    """Return one row per distinct ``text`` that has multiple ``copies`` or any ``confirmations``."""
    hashed_df = docs.select(
        "doc_id", text_digest().alias("digest"), text_or_empty().alias("text")
    )
    confirmed_ids_df = confirmed.select(
        "doc_id", F.lit(1).alias("confirmed")
    ).distinct()
    # Give rows with a null id a synthetic join key to avoid skewing a single partition.
    id_counts_df = (
        hashed_df.groupBy("doc_id", "digest")
        .count()
        .withColumn("key", F.coalesce("doc_id", F.xxhash64("digest")))
    )
    joined_df = id_counts_df.join(
        confirmed_ids_df.withColumnRenamed("doc_id", "key"), "key", "left"
    )
    confirmations = F.count_if(F.isnotnull("confirmed") & F.isnotnull("doc_id")).alias(
        "confirmations"
    )
    text_counts_df = joined_df.groupBy("digest").agg(
        F.sum("count").alias("copies"), confirmations
    )
    flagged_df = stored(
        text_counts_df.filter((F.col("copies") > 1) | (F.col("confirmations") > 0))
    )
    distinct_df = hashed_df.groupBy("digest").agg(F.first("text").alias("text"))
    return distinct_df.join(
        broadcast_if_small(flagged_df.select("digest")), "digest", "left_semi"
    ).join(flagged_df, "digest")


def _weighted_texts(
    docs: DataFrame, confirmed: DataFrame, prior: float
) -> tuple[DataFrame, _CorpusStats]:
    """Return texts with ``positive`` and ``unlabelled`` weights and ``confirmations``, plus the corpus statistics.

    Each input row has an ``unlabelled`` weight of 1. An adjustment row per duplicated or confirmed text cancels out its
    duplicates and carries its ``positive`` weight, so each distinct text counts once and later passes need no join.
    """
    flagged_df = materialise_result(
        docs.sparkSession, partial(_duplicate_or_confirmed_texts, docs, confirmed)
    )
    confirmations = F.col("confirmations")
    extra_copies = F.col("copies") - 1
    n_confirmed, n_duplicates = flagged_df.agg(
        F.count_if(confirmations > 0), F.zeroifnull(F.sum(extra_copies))
    ).first()
    n_distinct = docs.count() - n_duplicates
    confirmation_rate = n_confirmed / max(prior * n_distinct, n_confirmed, 1)
    credible_confirmations = F.when(
        confirmations >= _MIN_CREDIBLE_RATE * confirmation_rate * F.col("copies"),
        confirmations,
    ).otherwise(0)

    unlabelled_df = docs.select(
        text_or_empty(), *(F.lit(weight).cast("bigint") for weight in (0, 1, 0))
    )
    adjustments_df = flagged_df.select(
        "text",
        F.least(credible_confirmations, F.lit(1)),
        -extra_copies,
        credible_confirmations,
    )
    weighted_df = unlabelled_df.union(adjustments_df).toDF(
        "text", "positive", "unlabelled", "confirmations"
    )
    return weighted_df, _CorpusStats(
        prior, flagged_df.filter(credible_confirmations > 0).count(), n_distinct
    )


def estimate_toxic_prior(docs: DataFrame, labels: DataFrame) -> float:
    """Estimate the class prior for :func:`fit_toxicity` as the mean ``label`` over distinct labelled texts."""
    labelled_df = docs.select("doc_id", text_digest().alias("digest")).join(
        labels.select("doc_id", "label"), "doc_id"
    )
    return (
        labelled_df.groupBy("digest")
        .agg(F.avg("label").alias("label"))
        .agg(F.avg("label"))
        .first()[0]
        or 0.0
    )


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    decay: float = 0.5,
    sparsity: float = 3.0,
) -> ToxicityModel:
    """Train a toxicity classifier from the ``confirmed`` toxic documents and the unlabelled corpus ``docs``.

    Args:
        docs: The corpus, used without sampling. Features come from the text only, and duplicate texts count once.
        confirmed: The ``doc_id`` values of a random sample of the toxic documents. Null, duplicate and unknown ids are
            ignored. A heavily duplicated text with very few confirmed copies is treated as unlabelled.
        prior: Estimated fraction of the corpus's distinct texts that are toxic.
        decay: L2 regularisation strength, relative to the loss of one confirmed text.
        sparsity: L1 regularisation strength in the same unit, i.e. the number of confirmations a term needs.

    If there are no confirmed texts or no discriminative terms, emits a warning and returns a constant-score model.
    """
    with scratch_scope(docs.sparkSession):
        model = _minimise_risk(
            *_weighted_texts(docs, confirmed, min(max(prior, 1e-6), 1 - 1e-6)),
            decay,
            sparsity,
        )
    if not len(model.terms):
        warnings.warn(
            "No term sets confirmed texts apart, so all texts get the same toxicity score.",
            stacklevel=2,
        )
    return model


def _score_texts(model: ToxicityModel, texts: TextBlock) -> dict[str, np.ndarray]:
    max_scores, _ = Passages.of(texts, model.terms).worst(model.weights)
    return {"score": sigmoid(model.bias + max_scores)}


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns and ``score``, the highest estimated toxicity probability of its passages.

    The score depends only on the text. Null and empty texts score the same as texts with none of the model's terms.
    """
    return map_texts(docs, partial(_score_texts, model), "score double", keep)
