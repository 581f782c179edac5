"""Feature standardization and principal component analysis (PCA)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions.columns import column


class FeatureStats(NamedTuple):
    """A feature's mean and population standard deviation. The deviation is exactly 0 for a constant feature."""

    name: str
    mean: float | None
    deviation: float

    def score(self) -> Column:
        """Return the feature's z-score, or 0 if the feature is constant."""
        return (
            (column(self.name) - self.mean) / self.deviation
            if self.deviation
            else F.lit(0.0)
        )


def compute_feature_stats(
    df: DataFrame, feature_cols: Sequence[str]
) -> list[FeatureStats]:
    """Compute the mean and standard deviation of finite, non-null features.

    Takes two passes: the first finds scale factors that prevent overflow when values are squared.
    """
    ranges = df.agg(
        *(F.struct(F.min(column(name)), F.max(column(name))) for name in feature_cols)
    ).first()
    scales = [
        2.0 ** (math.frexp(max(-(low or 0), high or 0))[1] - 1) for low, high in ranges
    ]
    scaled_cols = (column(name) / scale for name, scale in zip(feature_cols, scales))
    moments = df.agg(
        *(F.struct(F.avg(value), F.stddev_pop(value)) for value in scaled_cols)
    ).first()
    return [
        (
            FeatureStats(name, low, 0.0)
            if low == high
            else FeatureStats(name, scale * mean, scale * stddev)
        )
        for name, (low, high), scale, (mean, stddev) in zip(
            feature_cols, ranges, scales, moments
        )
    ]


def first_principal_component(
    df: DataFrame, scores: Sequence[Column]
) -> tuple[list[float], float]:
    """Return the unit-norm weights and explained variance of the first principal component of centred ``scores``.

    The covariance matrix is computed in a single aggregation. The sign of the weights is arbitrary.
    """
    covariance_aggs = (
        F.zeroifnull(F.avg(x * y)) for x, y in combinations_with_replacement(scores, 2)
    )
    covariance = np.zeros((len(scores), len(scores)))
    covariance[np.triu_indices(len(scores))] = df.agg(*covariance_aggs).first()
    eigenvalues, eigenvectors = np.linalg.eigh(covariance, "U")
    return eigenvectors[:, -1].tolist(), float(eigenvalues[-1])
