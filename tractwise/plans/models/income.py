"""Income estimation for sections whose income is suppressed in the atlas.

Log income is modelled by a ridge regression on the section's census features, plus municipality and district
effects. The effects are mean residuals, shrunk towards zero for areas with few observations.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.places import (
    DISTRICT_KEY,
    PLACE_YEAR_KEY,
    is_section,
    section_id,
)
from tractwise.operators.aggregation import dedupe_observations
from tractwise.operators.joins import join_lookup
from tractwise.plans.analysis.figures import BOTH_SEXES, section_incomes
from tractwise.plans.analysis.population import age_band_start
from tractwise.plans.datasets.census import SUBGROUPS, parse_census_lines
from tractwise.plans.models.evaluation import compute_error_metrics
from tractwise.runtime import create_literal_table, materialize
from tractwise.sources.outputs import JobFolder
from tractwise.sources.tables import read_table
from tractwise.vocabulary import TOTAL

_FEATURES = (
    "year",
    "log_population",
    "young",
    "elderly",
    "foreign",
    "born_abroad",
    "born_locally",
)
_AREA_EFFECT_KEYS = {
    "municipality_effect": ["municipality_code"],
    "district_effect": list(DISTRICT_KEY),
}
_REGRESSION_SCHEMA = "centres array<double>, weights array<double>, intercept double, lowest double, highest double"
_RIDGE_PENALTY = 0.001
# Shrinkage strength: the number of zero-residual pseudo-observations added to each area.
_PRIOR_SAMPLE_SIZE = 5
# Sections whose ID is a multiple of this are held out as the test set, across all years.
_HOLDOUT_MODULUS = 7
# Approximate national net income per person, in euros per year.
FALLBACK_INCOME = 13_000.0


def build_census_features(census_rows: DataFrame) -> DataFrame:
    """Compute population and subgroup shares per inhabited section-year. A share is null if its table is missing."""
    both_sexes = census_rows.filter(F.isnull("sexo") | (F.col("sexo") == BOTH_SEXES))
    lines = (
        parse_census_lines(both_sexes)
        .filter(is_section())
        .select(*PLACE_YEAR_KEY, *SUBGROUPS, "value")
    )
    age = age_band_start(F.col("edad"))
    subgroups = {
        "young": age < 20,
        "elderly": age >= 65,
        "foreign": F.col("nacionalidad") == "Extranjera",
        "born_abroad": F.col("lugar_nacimiento") == "Extranjero",
        "born_locally": F.col("relacion_nacimiento") == "Mismo municipio",
    }
    count = F.col("value")
    population = F.min(
        F.when((F.col("sexo") == BOTH_SEXES) & (F.col("edad") == TOTAL), count)
    )
    shares = (
        F.try_divide(F.sum(F.when(predicate, count)), population).alias(name)
        for name, predicate in subgroups.items()
    )
    sections = (
        dedupe_observations(lines, "value")
        .groupBy(*PLACE_YEAR_KEY)
        .agg(population.alias("population"), *shares)
    )
    return sections.filter(F.col("population") > 0).withColumn(
        "log_population", F.log("population")
    )


def _centre_features(means: list[float | None]) -> list[Column]:
    """Centre the features on their training means. Nulls become zero, which is equivalent to mean imputation."""
    return [
        F.zeroifnull(F.col(name) - F.lit(mean).cast("double"))
        for name, mean in zip(_FEATURES, means)
    ]


def _predict_with_regression(regression: Row) -> Column:
    terms = (
        weight * feature
        for weight, feature in zip(
            regression.weights, _centre_features(regression.centres)
        )
    )
    return sum(terms, F.lit(regression.intercept))


def _fit_regression(labelled_df: DataFrame) -> Row:
    means_expr = F.array(*map(F.avg, _FEATURES))
    means, min_label, max_label = labelled_df.agg(
        means_expr, F.min("label"), F.max("label")
    ).first()
    centred = labelled_df.withColumns(dict(zip(_FEATURES, _centre_features(means))))
    assembled = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(centred)
    model = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal").fit(assembled)
    weights = model.coefficients.toArray().tolist()
    return Row(
        centres=means,
        weights=weights,
        intercept=model.intercept,
        lowest=min_label,
        highest=max_label,
    )


def fit_income_model(train_df: DataFrame, output: JobFolder) -> None:
    """Fit the model on :func:`build_census_features` rows with a positive ``net_income``, and save it to ``output``."""
    spark = train_df.sparkSession
    labelled_df = train_df.withColumn("label", F.log("net_income"))
    regression = _fit_regression(labelled_df)
    output.side_table("model/regression").replace(
        create_literal_table(spark, [regression], _REGRESSION_SCHEMA)
    )
    residuals = labelled_df.select(
        *DISTRICT_KEY,
        (F.col("label") - _predict_with_regression(regression)).alias("residual"),
    )
    for name, keys in _AREA_EFFECT_KEYS.items():
        effects = output.side_table(f"model/{name}")
        effects.replace(
            residuals.groupBy(keys).agg(
                (F.sum("residual") / (F.count("*") + _PRIOR_SAMPLE_SIZE)).alias(name)
            )
        )
        with_effects = join_lookup(residuals, effects.read(), keys)
        residuals = with_effects.withColumn("residual", F.col("residual") - F.col(name))


def predict_income(sections: DataFrame, output: JobFolder) -> DataFrame:
    """Add a ``predicted`` income column to :func:`build_census_features` rows, using the model saved in ``output``.

    Predictions are clipped to the range of the training incomes.
    """
    regression = output.side_table("model/regression").read().first()
    log_income = _predict_with_regression(regression)
    for name, keys in _AREA_EFFECT_KEYS.items():
        sections = join_lookup(
            sections, output.side_table(f"model/{name}").read(), keys, "left"
        )
        log_income += F.zeroifnull(name)
    clipped = F.greatest(
        F.lit(regression.lowest), F.least(F.lit(regression.highest), log_income)
    )
    # Six significant digits are sufficient, and keep the result independent of Spark's floating-point summation order.
    return sections.withColumn("predicted", F.exp(F.round(clipped, 6))).drop(
        *_AREA_EFFECT_KEYS
    )


def income_estimate_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the income model on census features and predict income for every inhabited section-year.

    A row's ``role`` is ``withheld`` if it has no published income, ``test`` if its section is held out, and otherwise
    ``train``. Test error is reported against a baseline that predicts the training mean. If no training row has a
    positive income, no model is fitted and every prediction is ``FALLBACK_INCOME``.
    """
    features = build_census_features(read_table(spark, input_dir, "census_rows"))
    with_income = features.join(
        section_incomes(read_table(spark, input_dir, "atlas_rows")),
        list(PLACE_YEAR_KEY),
        "left",
    )
    is_holdout = section_id().cast("bigint") % _HOLDOUT_MODULUS == 0
    role = (
        F.when(F.isnull("net_income"), "withheld")
        .when(is_holdout, "test")
        .otherwise("train")
    )
    sections = materialize(with_income.select("*", section_id(), role.alias("role")))
    output_cols = ["section_id", "year", "role", "net_income", "predicted"]

    train_df = sections.filter((F.col("role") == "train") & (F.col("net_income") > 0))
    mean_income = train_df.agg(F.avg("net_income")).first()[0]
    if mean_income is None:
        return sections.withColumn("predicted", F.lit(FALLBACK_INCOME)).select(
            output_cols
        )

    output = JobFolder(spark, "income_estimate_model", output_dir)
    fit_income_model(train_df, output)
    predictions = predict_income(sections, output).select(output_cols)
    test_df = predictions.filter(F.col("role") == "test")
    output.record(
        reports={
            "errors": compute_error_metrics(
                test_df, F.col("net_income"), F.col("predicted"), F.lit(mean_income)
            )
        }
    )
    return predictions
