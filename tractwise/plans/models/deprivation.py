"""A PCA-based deprivation index for census sections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.places import section_id
from tractwise.operators.scaling import first_principal_component, compute_feature_stats
from tractwise.plans.analysis.figures import section_incomes
from tractwise.plans.loads.files import section_living_conditions
from tractwise.runtime import create_literal_table, materialize
from tractwise.sources.outputs import JobFolder
from tractwise.sources.tables import read_table

# Net income, unemployment rate, share of graduates, share of rented homes and median household electricity use.
FEATURES = ("net_income", "pct_paro", "pct_titulados", "pct_alquiler", "kwh_p50")

# Reference year of the census indicators and the electricity data.
_YEAR = "2021"


def section_deprivation_index(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute a deprivation score per section from income, unemployment, education, renting and electricity use.

    The score is the first principal component of the standardised features, signed so that the income weight is
    non-positive. Sections with all five features are weighted equally. ``explained_share`` is the explained variance
    ratio. The ``weights`` report lists each feature's mean, standard deviation and weight.
    """
    incomes = section_incomes(
        read_table(spark, input_dir, "atlas_rows").filter(F.col("periodo") == _YEAR)
    )
    living_conditions = section_living_conditions(spark, input_dir, output_dir)
    joined = living_conditions.join(
        incomes.select(section_id(), "net_income"), "section_id"
    )
    sections = materialize(joined.select("section_id", *FEATURES).dropna())

    feature_stats = compute_feature_stats(sections, FEATURES)
    weights, variance = first_principal_component(
        sections, [stats.score() for stats in feature_stats]
    )
    if weights[0] > 0:
        weights = [-weight for weight in weights]
    report_rows = ((*stats, weight) for stats, weight in zip(feature_stats, weights))
    report = create_literal_table(
        spark,
        report_rows,
        "feature string, mean double, standard_deviation double, weight double",
    )

    deprivation = sum(
        weight * stats.score() for stats, weight in zip(feature_stats, weights)
    ).alias("deprivation")
    scored = sections.select(
        "section_id",
        deprivation,
        F.lit(variance / len(FEATURES)).alias("explained_share"),
    )
    return JobFolder(spark, "section_deprivation_index", output_dir).publish(
        scored, reports={"weights": report}
    )
