"""Embedding jobs, each of which applies one operator to the full ``embeddings`` table of an input directory.

All jobs quantise the vectors to integers so that results are exactly reproducible on any machine.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.columns import constant_array
from tractwise.llm.block_search import build_index, search
from tractwise.llm.clustering import cluster_vectors
from tractwise.llm.documents import stored
from tractwise.llm.vectors import quantise_vectors, read_embeddings
from tractwise.llm.whitening import fit_whitening, identity_error, whiten


def _scaled_squared_deviation(vectors: DataFrame, num_vectors: int) -> Column:
    """Return each vector's squared distance from the mean, scaled by ``num_vectors`` squared to keep it an integer."""
    by_dimension = vectors.select(
        F.posexplode("embedding").alias("dimension", "entry")
    ).groupBy("dimension")
    dimension_sums = constant_array(
        (total for _, total in sorted(by_dimension.agg(F.try_sum("entry")).collect())),
        "bigint",
    )

    def scaled_difference(entry: Column, total: Column) -> Column:
        return F.try_subtract(
            F.try_multiply(F.coalesce(entry, F.lit(0)), F.lit(num_vectors)), total
        )

    differences = F.zip_with("embedding", dimension_sums, scaled_difference)
    return F.aggregate(
        differences,
        F.lit(0).cast("bigint"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )


def whitened_embeddings(
    spark: SparkSession, input_dir: str, components: int = 8
) -> DataFrame:
    """Return each vector's whitened coordinate on every leading component, with that component's explained variance ratio.

    ``deviation`` is the vector's exact squared distance from the mean times ``n`` squared, or null on 64-bit overflow.
    ``identity_error`` measures how far the covariance of the whitened output is from the identity matrix.
    """
    vectors = stored(
        quantise_vectors(read_embeddings(spark, input_dir), 1_024, offset=100_000)
    )
    num_vectors = vectors.count()
    model = fit_whitening(vectors, components)
    whitened = stored(
        whiten(vectors, model).select(
            "vec_id",
            _scaled_squared_deviation(vectors, num_vectors).alias("deviation"),
            "whitened",
        )
    )
    variance_ratios = constant_array(
        (variance / model.total_variance for variance in model.variances), "double"
    )
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "coordinate")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(num_vectors).cast("bigint").alias("n"),
        "deviation",
        F.col("coordinate").alias("whitened"),
        F.get(variance_ratios, "place").alias("explained"),
        F.lit(identity_error(whitened)).alias("identity_error"),
    )


def best_matches(
    spark: SparkSession, input_dir: str, every: int = 20, k: int = 20
) -> DataFrame:
    """For each vector whose id is divisible by ``every``, find the top ``k`` other vectors by inner product."""
    vectors = stored(quantise_vectors(read_embeddings(spark, input_dir), 64))
    return search(
        build_index(vectors),
        vectors.filter(F.col("vec_id") % every == 0),
        k,
        skip_own=True,
    )


def embedding_clusters(
    spark: SparkSession,
    input_dir: str,
    clusters: int = 8,
    rounds: int = 10,
    seed: int = 3,
    width: int = 64,
) -> DataFrame:
    """Cluster the vectors of dimension ``width`` and return their assignments with inertia and a centroid checksum.

    Inertia is null on 64-bit overflow.
    """
    vectors = stored(
        quantise_vectors(
            read_embeddings(spark, input_dir).filter(F.size("embedding") == width),
            1_024,
        )
    )
    centroids, assignments = cluster_vectors(vectors, clusters, rounds, seed)
    assignments = stored(assignments)
    inertia_by_cluster = dict(
        assignments.rollup("cluster").agg(F.try_sum("distance")).collect()
    )
    checksums = (
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids.tolist()
    )
    return assignments.select(
        "vec_id",
        "cluster",
        "distance",
        F.get(
            constant_array(map(inertia_by_cluster.get, range(clusters)), "bigint"),
            "cluster",
        ).alias("cluster_inertia"),
        F.lit(inertia_by_cluster.get(None)).cast("bigint").alias("inertia"),
        F.get(constant_array(checksums, "string"), "cluster").alias("centroid_sha256"),
    )
