"""Data quality checks for the raw register records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.columns import evaluate_once
from tractwise.functions.numbers import parse_digits
from tractwise.functions.periods import parse_local_time
from tractwise.plans.datasets.register import POPULATION_SPEC
from tractwise.plans.loads.records import REGISTER_FIELDS, current_records
from tractwise.runtime import broadcast_if_small
from tractwise.sources.documents import parse_datastore_fetches
from tractwise.sources.tables import read_table


def _classify_field_problem() -> Column:
    field, value = F.col("field"), F.col("value")
    return (
        F.when(value.isNull(), "missing")
        .when(field.isin(*POPULATION_SPEC.decode), "unknown_code")
        .when(
            field == "Data_Referencia",
            F.when(parse_local_time(value).isNull(), "bad_time"),
        )
        .when(parse_digits(value).isNull(), "not_integer")
    )


def register_record_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count, per resource, the register values that are null, cannot be parsed or are not in the code dictionary."""
    records = current_records(
        parse_datastore_fetches(
            read_table(spark, input_dir, "resource_docs"), REGISTER_FIELDS
        )
    )
    resource_key = ["municipality_code", "resource_id"]
    # Values have low cardinality, so aggregate first and validate each distinct value once per resource.
    grouped_values = records.unpivot(
        resource_key, list(REGISTER_FIELDS), "field", "value"
    ).groupBy(*resource_key, "field", "value")
    value_counts = grouped_values.agg(F.count("*").alias("records"))
    known_codes = (
        read_table(spark, input_dir, "register_dictionary")
        .filter(
            F.col("desc_dimensio").isin(*POPULATION_SPEC.decode)
            & F.isnotnull("desc_valor_en")
        )
        .select(
            F.col("desc_dimensio").alias("field"), F.col("codi_dimensio").alias("value")
        )
    )
    unmatched_values = value_counts.join(
        broadcast_if_small(known_codes), ["field", "value"], "left_anti"
    )
    classified_values = unmatched_values.select(
        *resource_key,
        "field",
        "value",
        evaluate_once(_classify_field_problem()).alias("problem"),
        "records",
    )
    return classified_values.filter(F.isnotnull("problem"))
