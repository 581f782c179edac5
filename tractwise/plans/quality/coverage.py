"""Census section coverage across data sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.places import section_id
from tractwise.operators.stacking import union_tagged
from tractwise.plans.datasets.atlas import parse_valid_lines
from tractwise.plans.datasets.census import parse_census_lines
from tractwise.plans.datasets.geography import read_geography
from tractwise.sources.tables import read_table


def _count_source_rows(source: str) -> Column:
    return F.count_if(F.col("source") == source)


def section_source_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report section coverage in the atlas, census and city geographies, to show which sections a join would drop."""
    sources = {
        "atlas": parse_valid_lines(read_table(spark, input_dir, "atlas_rows"))
        .select(section_id(), "year")
        .distinct(),
        "census": parse_census_lines(read_table(spark, input_dir, "census_rows"))
        .select(section_id(), "year")
        .distinct(),
        "geography": read_geography(spark, input_dir).select(section_id()),
    }
    return (
        union_tagged(sources, "source")
        .filter(F.isnotnull("section_id"))
        .groupBy("section_id")
        .agg(
            _count_source_rows("atlas").cast("int").alias("atlas_years"),
            _count_source_rows("census").cast("int").alias("census_years"),
            _count_source_rows("geography").alias("geography_records"),
            (F.least(*map(_count_source_rows, sources)) > 0).alias("in_all"),
        )
    )
