"""Shared classifier training utilities: size-limited sampling and optimisers."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.llm.blocks import TextBlock, map_texts

_STEP_SIZES = 4.0 ** np.arange(1, -5, -1)
_LBFGS_HISTORY_SIZE = 12


def get_valid_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` per labelled ``doc_id`` in ``docs``. Only 0 and 1 are valid, and conflicts resolve to 1."""
    valid = labels.select("doc_id", F.col(label_col).cast("int").alias("label")).filter(
        F.col("label").isin(0, 1)
    )
    deduplicated = valid.groupBy("doc_id").agg(F.max("label").alias("label"))
    return deduplicated.join(docs.select("doc_id").distinct(), "doc_id")


def sample_ids(ids: DataFrame, limit: int, salt: str) -> DataFrame:
    """Sample up to ``limit`` rows from a table with unique ``doc_id``, deterministically for a given ``salt``."""
    return (
        ids.filter(F.isnotnull("doc_id"))
        .orderBy(F.xxhash64(F.lit(salt), "doc_id"), "doc_id")
        .limit(limit)
    )


def collect_examples(
    docs: DataFrame,
    sample: DataFrame,
    feature_fn: Callable[[TextBlock], Mapping],
    schema: str,
) -> pa.Table:
    """Collect a small ``sample`` in id order, with the features of one text per id. Raw text is not collected."""
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    features = map_texts(texts, feature_fn, schema, sample.columns)
    examples = features.groupBy("doc_id").agg(
        F.min(F.struct(*features.columns)).alias("example")
    )
    return examples.select("example.*").toArrow().sort_by("doc_id")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minimise_with_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence],
    steps: int,
    rate: float,
) -> None:
    """Update the parameters in place with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for parameter, gradient, first_moment, second_moment in zip(
            parameters, gradient_fn(), first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _quasi_newton_step(
    gradient: np.ndarray, scales: np.ndarray, history: Sequence[tuple]
) -> np.ndarray:
    """Compute the search direction with the L-BFGS two-loop recursion, over the parameters with a non-zero scale."""
    pairs = [
        (param_delta * (scales > 0), grad_delta * (scales > 0))
        for param_delta, grad_delta in history
    ]
    pairs = [
        (param_delta, grad_delta)
        for param_delta, grad_delta in pairs
        if param_delta @ grad_delta > 0
    ]
    direction, alphas = -gradient, []
    for param_delta, grad_delta in reversed(pairs):
        alphas.append(param_delta @ direction / (param_delta @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    direction = (
        direction
        * scales
        * (pairs[-1][0] @ pairs[-1][1] / (scales @ pairs[-1][1] ** 2) if pairs else 1)
    )
    for (param_delta, grad_delta), alpha in zip(pairs, reversed(alphas)):
        direction = (
            direction
            + (alpha - grad_delta @ direction / (param_delta @ grad_delta))
            * param_delta
        )
    return direction


def minimise_non_negative(
    objective: Callable[[np.ndarray], tuple],
    initial_point: np.ndarray,
    scales: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimise a positive function of non-negative parameters with projected L-BFGS, using few evaluations.

    ``objective`` returns the losses and gradients for a batch of points, so each line search takes one pass over the
    data. ``scales`` are approximate inverse curvatures. The search stops when the relative improvement over three
    steps falls below ``tolerance``, or when even a small gradient descent step does not reduce the loss.
    """
    (loss,), (gradient,) = objective(initial_point[None])
    point = initial_point
    losses = [loss]
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    step_scale = 1.0
    while step_scale > 1e-9 and (
        len(losses) < 4 or losses[-4] - losses[-1] > tolerance * losses[-1]
    ):
        direction = _quasi_newton_step(
            gradient, scales * ((point > 0) | (gradient < 0)), history
        )
        trial_points = np.maximum(
            point + step_scale * np.outer(_STEP_SIZES, direction), 0
        )
        trial_losses, trial_gradients = objective(trial_points)
        if trial_losses[best := trial_losses.argmin()] < losses[-1]:
            history.append(
                (trial_points[best] - point, trial_gradients[best] - gradient)
            )
            point = trial_points[best]
            gradient = trial_gradients[best]
            step_scale = 1.0
            losses.append(trial_losses[best])
        else:
            step_scale *= 1 if history else _STEP_SIZES[-1] / _STEP_SIZES[0]
            history.clear()
    return point
