"""A quality classifier using random-indexing word vectors (Sahlgren, "An Introduction to Random Indexing", 2005).

Every token has a fixed, sparse, random index vector. Its word vector is the sum of its neighbours' index vectors across
the corpus, so training the vectors takes one pass and one aggregation. Document features are pooled from the token
vectors, and a two-layer network maps them to a probability, calibrated by temperature scaling (Guo et al., 2017).
Tokens are words and runs of punctuation, hashed into a fixed-size vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.llm.blocks import (
    NON_SPACE_TABLE,
    TextBlock,
    hash_to_bucket,
    list_array,
    map_texts,
    offsets_to_segment_ids,
    run_start_mask,
    iter_text_blocks,
)
from tractwise.llm.documents import text_or_empty
from tractwise.llm.training import (
    collect_examples,
    minimise_with_adam,
    sample_ids,
    sigmoid,
)

# Byte classes: 0 for whitespace, 1 for word characters and 2 for punctuation.
_TOKEN_CLASSES = bytes(
    NON_SPACE_TABLE[byte] and (1 if byte >= 0x80 or chr(byte).isalnum() else 2)
    for byte in range(256)
)
_VOCABULARY_BITS = 15
_CONTEXT_DIMENSIONS = 24
_DIMENSIONS = 2 * _CONTEXT_DIMENSIONS
_POOLED_DIMENSIONS = _DIMENSIONS + 4
_TOKEN_BATCH_SIZE = 8_192
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class Network:
    """A two-layer network with ReLU hidden units and standardised inputs."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        hidden = np.maximum(
            0,
            (features - self.centre) / self.scale @ self.hidden_weights
            + self.hidden_bias,
        )
        return (hidden @ self.output_weights + self.output_bias) / self.temperature


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    network: Network


def _hash_tokens(texts: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's hash and the index of the text it belongs to."""
    tokens = texts.runs(_TOKEN_CLASSES)
    return texts.hashes(tokens.starts, tokens.stops), offsets_to_segment_ids(
        tokens.offsets
    )


def _sum_context_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute one partition's partial word vectors. Left neighbours fill the first half, right neighbours the second.

    An index vector has one +1 and one -1, at dimensions determined by the token's hash.
    """
    sums = np.zeros((1 << _VOCABULARY_BITS, _DIMENSIONS), np.int32)
    for _, texts in iter_text_blocks(batches):
        hashes, text_ids = _hash_tokens(texts)
        row_offsets = hash_to_bucket(hashes, _VOCABULARY_BITS) * _DIMENSIONS
        bigram_starts = np.flatnonzero(text_ids[1:] == text_ids[:-1])
        for sign, shift in ((1, 0), (-1, 16)):
            dims = (hashes >> np.uint64(shift)).astype(np.uint16) % _CONTEXT_DIMENSIONS
            np.add.at(
                sums.ravel(),
                row_offsets[bigram_starts + 1] + dims[bigram_starts],
                np.int32(sign),
            )
            np.add.at(
                sums.ravel(),
                row_offsets[bigram_starts]
                + _CONTEXT_DIMENSIONS
                + dims[bigram_starts + 1],
                np.int32(sign),
            )
    nonzero_ids = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        {
            "word": nonzero_ids,
            **{f"d{dim}": sums[nonzero_ids, dim] for dim in range(_DIMENSIONS)},
        }
    )


def fit_word_vectors(docs: DataFrame) -> np.ndarray:
    """Fit unit vectors for the hashed vocabulary from all tokens in the corpus. The table has a fixed size of 6 MB."""
    dim_columns = [f"d{dim}" for dim in range(_DIMENSIONS)]
    schema = ", ".join(["word bigint", *(f"{name} int" for name in dim_columns)])
    partial_sums_df = docs.select(text_or_empty().alias("text")).mapInArrow(
        _sum_context_vectors, schema
    )
    sums = (
        partial_sums_df.groupBy("word")
        .agg(*(F.sum(name).cast("float").alias(name) for name in dim_columns))
        .toArrow()
    )
    vectors = np.zeros((1 << _VOCABULARY_BITS, _DIMENSIONS), np.float32)
    vectors[sums["word"].to_numpy()] = np.column_stack(
        [sums[name].to_numpy() for name in dim_columns]
    )
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _pool_features(vectors: np.ndarray, texts: TextBlock) -> np.ndarray:
    """Return each text's mean vector, two adjacent-token similarity statistics, mean vector norm and log length.

    Mean pooling discards word order, so the similarity of adjacent tokens is needed to detect repeated words.
    """
    hashes, text_ids = _hash_tokens(texts)
    token_ids = hash_to_bucket(hashes, _VOCABULARY_BITS)
    has_previous = ~run_start_mask(text_ids)
    previous_ids = np.roll(token_ids, 1)
    sums = np.zeros((len(texts), _DIMENSIONS + 2))
    # Split batches at fixed offsets from each text's start so that its sums do not depend on neighbouring texts.
    positions = (
        np.arange(len(token_ids))
        - np.searchsorted(text_ids, np.arange(len(texts)))[text_ids]
    )
    batch_bounds = [*np.flatnonzero(positions % _TOKEN_BATCH_SIZE == 0), len(token_ids)]
    for start, stop in zip(batch_bounds, batch_bounds[1:]):
        token_vectors = vectors.take(token_ids[start:stop], axis=0)
        similarity = (
            np.einsum(
                "ij,ij->i",
                token_vectors,
                vectors.take(previous_ids[start:stop], axis=0),
            )
            * has_previous[start:stop]
        )
        sums[text_ids[start], :_DIMENSIONS] += token_vectors.sum(axis=0)
        sums[text_ids[start], _DIMENSIONS:] += similarity.sum(), np.count_nonzero(
            similarity > 0.99999
        )
    counts = np.bincount(text_ids, minlength=len(texts))
    means = sums / np.maximum(counts, 1)[:, None]
    return np.column_stack(
        [means, np.linalg.norm(means[:, :_DIMENSIONS], axis=1), np.log1p(counts)]
    )


def _train_network(
    features: np.ndarray, labels: np.ndarray, hidden_units: int, weight_decay: float
) -> Network:
    centre = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-3
    inputs = ((features - centre) / scale).astype(np.float32)
    targets = labels.astype(np.float32)
    rng = np.random.default_rng(0)
    hidden_weights, output_weights = (
        0.1 * rng.standard_normal(size, np.float32)
        for size in ((_POOLED_DIMENSIONS, hidden_units), hidden_units)
    )
    hidden_bias = np.zeros(hidden_units, np.float32)
    output_bias = np.zeros((), np.float32)
    l2_penalty = weight_decay / len(labels)

    def compute_gradients() -> tuple[np.ndarray, ...]:
        hidden = np.maximum(0, inputs @ hidden_weights + hidden_bias)
        errors = (sigmoid(hidden @ output_weights + output_bias) - targets) / len(
            labels
        )
        hidden_grad = np.outer(errors, output_weights) * (hidden > 0)
        return (
            inputs.T @ hidden_grad + l2_penalty * hidden_weights,
            hidden_grad.sum(axis=0),
            errors @ hidden + l2_penalty * output_weights,
            errors.sum(),
        )

    minimise_with_adam(
        [hidden_weights, hidden_bias, output_weights, output_bias],
        compute_gradients,
        steps=400,
        rate=0.03,
    )
    return Network(
        centre, scale, hidden_weights, hidden_bias, output_weights, output_bias
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature (logit divisor) that maximises the likelihood of the labels.

    Labels are smoothed as in Platt scaling, so that a small, perfectly classified sample does not cause overconfidence.
    """
    num_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    candidates = np.geomspace(1 / 8, 8, 121)
    losses = [
        (np.logaddexp(0, logits / temperature) - targets * logits / temperature).sum()
        for temperature in candidates
    ]
    return float(candidates[np.argmin(losses)])


def _fit_calibrated_network(
    features: np.ndarray, labels: np.ndarray, hidden_units: int, weight_decay: float
) -> Network:
    if len(set(labels)) < 2:
        odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        empty = np.zeros(0)
        return Network(
            np.zeros(_POOLED_DIMENSIONS),
            np.ones(_POOLED_DIMENSIONS),
            np.zeros((_POOLED_DIMENSIONS, 0)),
            empty,
            empty,
            np.log(odds),
        )
    is_holdout = np.zeros(len(labels), bool)
    for label in (0, 1):
        is_holdout[
            np.flatnonzero(labels == label)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True
    network = _train_network(
        features[~is_holdout], labels[~is_holdout], hidden_units, weight_decay
    )
    if not is_holdout.any():
        return network
    return replace(
        network,
        temperature=fit_temperature(
            network.logits(features[is_holdout]), labels[is_holdout]
        ),
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    hidden_units: int = 32,
    weight_decay: float = 0.3,
) -> QualityModel:
    """Fit word vectors on all of ``docs`` and train the network on the labelled documents.

    Args:
        docs: The corpus. Features are derived from the text only.
        labels: Rows of ``doc_id`` and ``label`` (1 for good, 0 for poor); see :func:`training.get_valid_labels`.
        max_examples: Maximum number of labelled documents to use. A fifth of each class is held out for calibration.
        hidden_units: Width of the hidden layer.
        weight_decay: L2 regularisation strength, relative to the loss of a single example.

    Unless both classes are present, every text gets the same score: the fraction of good examples, with add-one smoothing.
    """
    vectors = fit_word_vectors(docs)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)

    def extract_features(texts: TextBlock) -> dict[str, pa.Array]:
        return {
            "pooled": list_array(
                _POOLED_DIMENSIONS * np.arange(len(texts) + 1),
                _pool_features(broadcast_vectors.value, texts).ravel(),
            )
        }

    sample = sample_ids(labels.select("doc_id", "label"), max_examples, "quality")
    examples = collect_examples(docs, sample, extract_features, "pooled array<double>")
    features = (
        pc.list_flatten(examples["pooled"]).to_numpy().reshape(-1, _POOLED_DIMENSIONS)
    )
    return QualityModel(
        vectors,
        _fit_calibrated_network(
            features, examples["label"].to_numpy(), hidden_units, weight_decay
        ),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns and ``score``, the calibrated probability that its text is good quality.

    The score depends only on the text. Null, empty and blank texts are scored as an all-zero feature vector.
    """
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(model.vectors)
    network = model.network

    def score_texts(texts: TextBlock) -> dict[str, np.ndarray]:
        return {
            "score": sigmoid(
                network.logits(_pool_features(broadcast_vectors.value, texts))
            ).round(9)
        }

    return map_texts(docs, score_texts, "score double", keep)
