"""Socio-economic clustering and nearest-neighbour search for census sections."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.columns import all_not_null
from tractwise.functions.places import is_section, section_id
from tractwise.operators.peers import find_nearest_peers
from tractwise.operators.scaling import FeatureStats, compute_feature_stats
from tractwise.plans.analysis.figures import pivot_atlas_indicators
from tractwise.plans.datasets.atlas import NET_INCOME
from tractwise.runtime import run_concurrently, materialize
from tractwise.sources.outputs import JobFolder
from tractwise.sources.tables import read_table

FEATURES = {
    "net_income": NET_INCOME,
    "pension_income": "Fuente de ingreso: pensiones",
    "household_size": "Tamaño medio del hogar",
    "single_households": "Porcentaje de hogares unipersonales",
}

_SCORE_COLUMNS = [f"{name}_score" for name in FEATURES]
_SECTIONS_PER_TASK = 250_000
_MIN_TASKS = 4
# K-means can converge to a poor local optimum, so keep the best of several seeded initialisations.
_NUM_INITIALISATIONS = 4


def _load_section_features(spark: SparkSession, input_dir: str, year: int) -> DataFrame:
    """Load the sections that have all four ``FEATURES`` in ``year``."""
    atlas_rows = read_table(spark, input_dir, "atlas_rows").filter(
        F.col("periodo") == f"{year:04d}"
    )
    complete_sections = pivot_atlas_indicators(atlas_rows, FEATURES).filter(
        is_section() & all_not_null(FEATURES)
    )
    return materialize(
        complete_sections.select(section_id(), "municipality_code", *FEATURES)
    )


def _standardise(sections: DataFrame) -> DataFrame:
    """Add each feature's z-score (0 for a constant feature) and assemble the scores into a ``features`` vector.

    K-means samples its initial centroids per partition, so rows are partitioned and sorted deterministically to make
    results reproducible regardless of Spark cluster size.
    """
    z_scores = dict(
        zip(
            _SCORE_COLUMNS,
            map(FeatureStats.score, compute_feature_stats(sections, list(FEATURES))),
        )
    )
    num_partitions = max(_MIN_TASKS, math.ceil(sections.count() / _SECTIONS_PER_TASK))
    partitioned = (
        sections.repartition(num_partitions, "section_id")
        .sortWithinPartitions("section_id")
        .withColumns(z_scores)
    )
    return materialize(
        VectorAssembler(inputCols=_SCORE_COLUMNS, outputCol="features").transform(
            partitioned
        )
    )


def _fit_best_model(scaled: DataFrame, clusters: int) -> KMeansModel:
    estimators = (
        KMeans(k=clusters, seed=seed, maxIter=30, tol=0.01, predictionCol="cluster")
        for seed in range(_NUM_INITIALISATIONS)
    )
    models = run_concurrently(
        scaled.sparkSession,
        [partial(estimator.fit, scaled) for estimator in estimators],
    )
    # Round the cost so that runs converging to the same clusters tie despite floating-point noise.
    return min(models, key=lambda model: float(f"{model.summary.trainingCost:.9g}"))


def section_typology(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    year: int = 2023,
    clusters: int = 6,
) -> DataFrame:
    """Cluster sections by income, pensions and household composition, and return each one's distance to its centroid.

    Cluster sizes and feature means, in their original units, are published as the job's output table.
    """
    scaled = _standardise(_load_section_features(spark, input_dir, year))
    # K-means needs at least two distinct points.
    if scaled.filter(F.greatest(*map(F.abs, _SCORE_COLUMNS)) > 0).isEmpty():
        assignments = scaled.withColumn("cluster", F.lit(0))
    else:
        assignments = _fit_best_model(scaled, clusters).transform(scaled)

    means = (F.avg(name).alias(name) for name in FEATURES)
    profiles = assignments.groupBy("cluster").agg(
        F.count("*").alias("sections"),
        *means,
        F.array(*map(F.avg, _SCORE_COLUMNS)).alias("centre"),
    )
    centroids = (
        JobFolder(spark, "section_typology", output_dir)
        .publish(profiles)
        .select("cluster", "centre")
    )
    squared_diffs = (
        (F.col(name) - F.col("centre")[index]) ** 2
        for index, name in enumerate(_SCORE_COLUMNS)
    )
    distance = F.sqrt(sum(squared_diffs)).alias("distance")
    return assignments.join(F.broadcast(centroids), "cluster").select(
        "section_id", "cluster", distance
    )


def similar_sections(
    spark: SparkSession, input_dir: str, peers: int = 5, year: int = 2023
) -> DataFrame:
    """Find each section's most similar sections in other municipalities, for use as comparison areas.

    Similarity is measured by distance over the four standardised typology features. Ties go to the lowest section ID.
    """
    sections = _load_section_features(spark, input_dir, year)
    # Round the statistics so that floating-point summation order cannot break ties between equidistant peers.
    rounded_stats = (
        FeatureStats(name, *(float(f"{value or 0:.12g}") for value in values))
        for name, *values in compute_feature_stats(sections, list(FEATURES))
    )
    points = sections.select(
        "section_id",
        "municipality_code",
        F.array(*map(FeatureStats.score, rounded_stats)),
    )
    nearest_peers = find_nearest_peers(points.toDF("id", "group", "point"), peers)
    return nearest_peers.toDF("section_id", "peer_rank", "peer_id", "distance")
