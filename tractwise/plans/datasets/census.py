"""The annual census: population by sex, age, nationality and birthplace."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise import vocabulary
from tractwise.functions.numbers import parse_count
from tractwise.functions.places import DISTRICT_KEY, PLACE_KEY, PLACE_YEAR_KEY
from tractwise.operators.aggregation import (
    dedupe_observations,
    repeated_figures,
    rollup_sum,
)
from tractwise.operators.cleaning import (
    decode_location,
    normalise_age_bands,
    recode_labels,
)
from tractwise.operators.joins import join_lookup
from tractwise.operators.levels import build_level_tables
from tractwise.operators.projection import coalesce_hierarchy, move_to_front
from tractwise.operators.reshape import (
    column_names,
    strip_total_subgroups,
    collect_pivot_labels,
    name_indicators,
)
from tractwise.operators.stacking import union_tagged
from tractwise.operators.table_sets import TableSet
from tractwise.plans.datasets.dataset import (
    HEADERS,
    RESERVED_KEY_NAMES,
    LEVEL_KEYS,
    Dataset,
    unpivot_by_level,
    rename_keys_to_headers,
)
from tractwise.runtime import materialize
from tractwise.sources.outputs import JobFolder
from tractwise.sources.store import StoredTable
from tractwise.sources.tables import load_table, read_table
from tractwise.vocabulary import COUNTRY_CODE, FIRST_CENSUS_YEAR

SUBGROUP_TITLES = {
    "Sex": "sexo",
    "Age": "edad",
    "Nationality": "nacionalidad",
    "Place of birth": "lugar_nacimiento",
    "Detailed place of birth": "relacion_nacimiento",
}
SUBGROUPS = tuple(SUBGROUP_TITLES.values())
# Ordered from coarsest to finest. The first edition has only the last column; later editions have the other four.
PLACE_LABEL_COLUMNS = (
    "total_nacional",
    "provincias",
    "municipios",
    "secciones",
    "seccion_censal",
)
# Partition by a copy of the year so that the data files retain all key columns.
YEAR_PARTITION_COLUMN = "year_folder"

_KEY_COLUMNS = ("country_code", "province_code", *PLACE_YEAR_KEY)
_TRANSLATIONS = {
    "sexo": vocabulary.CENSUS_SEXES,
    "nacionalidad": vocabulary.CENSUS_NATIONALITIES,
    "lugar_nacimiento": vocabulary.CENSUS_BIRTHPLACES,
    "relacion_nacimiento": vocabulary.CENSUS_DETAILED_BIRTHPLACES,
}
_UPPER_LEVEL_COLUMNS = {
    "Population": "population",
    "Population ~ Sex:Males": "males",
    "Population ~ Sex:Females": "females",
    "Population ~ Nationality:Foreign": "foreign_nationals",
    "Population ~ Place of birth:Foreign country": "born_abroad",
    "Population ~ Age:>99": "aged_over_99",
}


class InconsistentCensusError(ValueError):
    """Raised when a strict load finds a duplicate observation or an edition with a missing column."""


def parse_locations(df: DataFrame) -> DataFrame:
    """Replace the place labels with the most granular ``location`` and its codes, and parse the count as ``value``."""
    decoded = decode_location(
        coalesce_hierarchy(df, PLACE_LABEL_COLUMNS, "location"), "location"
    )
    return decoded.withColumn("value", parse_count(F.col("total")))


def parse_census_lines(census_rows: DataFrame) -> DataFrame:
    """Parse each line's codes and ``value``, and derive ``year`` from its edition."""
    return parse_locations(census_rows).withColumn(
        "year", F.col("edition") + FIRST_CENSUS_YEAR
    )


def parse_municipal_lines(census_rows: DataFrame) -> DataFrame:
    """Apply :func:`parse_census_lines` and keep the lines at municipality level or below."""
    return parse_census_lines(census_rows).filter(F.isnotnull("municipality_code"))


def translate_subgroups(lines: DataFrame) -> DataFrame:
    """Translate the values of the five subgroup columns to English."""
    return normalise_age_bands(recode_labels(lines, _TRANSLATIONS), "edad")


def name_lines(lines: DataFrame) -> DataFrame:
    """Add each line's column ``name``, such as ``Population ~ Sex:Females ~ Age:0-4``. Totals go unmentioned."""
    translated = translate_subgroups(lines).withColumn("name", F.lit("Population"))
    return strip_total_subgroups(
        name_indicators(translated, ["name"], SUBGROUP_TITLES), "name", SUBGROUP_TITLES
    )


def build_census_tables(lines: DataFrame) -> TableSet:
    """Build a :class:`TableSet` of the census lines, grouped by year."""
    return TableSet(lines, "year", SUBGROUPS, name_lines)


def get_first_year_names(tables: TableSet) -> DataFrame:
    """Return the earliest edition's ``year`` and ``name`` pairs, which define the columns for all years."""
    first_year = tables.layout.agg(F.min("year")).first()[0]
    return (
        tables.layout.filter(F.col("year") == first_year)
        .select("year", "name")
        .distinct()
    )


def get_first_year_columns(tables: TableSet) -> dict[str, str]:
    return column_names(
        collect_pivot_labels(get_first_year_names(tables), "name"), RESERVED_KEY_NAMES
    )


def name_changes(tables: TableSet, expected: DataFrame) -> DataFrame:
    """Detect schema drift from ``expected``, as rows of ``year``, ``name`` and ``change`` (``extra``/``missing``)."""
    years = tables.layout.agg(F.collect_set("year")).scalar()
    expected_by_year = expected.select("name", years.alias("years")).select(
        F.explode("years").alias("year"), "name"
    )
    combined = union_tagged(
        {"extra": tables.layout.select("year", "name"), "missing": expected_by_year},
        "change",
    )
    names = combined.groupBy("year", "name").agg(
        F.min("change").alias("change"), F.max("change").alias("other")
    )
    return names.filter(F.col("change") == F.col("other")).drop("other")


def refuse_missing_names(changes: DataFrame) -> None:
    if example := changes.filter(F.col("change") == "missing").first():
        raise InconsistentCensusError(
            f"Later editions lack columns of the first: {example.year} lacks {example.name}."
        )


def find_duplicate_counts(lines: DataFrame) -> DataFrame:
    """Find observations that appear on more than one line of the same table.

    Duplicates are rare, so candidates are first identified with a single shuffle of only two hashes per line.
    """
    keys = ["year", "table_no", *PLACE_KEY, *SUBGROUPS]
    hashed = lines.withColumn("figure_hash", F.xxhash64(*keys))
    line_hash = F.xxhash64("export_id", "line_no")
    candidates = (
        hashed.groupBy("figure_hash")
        .agg((F.min(line_hash) < F.max(line_hash)).alias("repeats"))
        .filter("repeats")
    )
    return repeated_figures(
        join_lookup(hashed, materialize(candidates), ["figure_hash"], "semi"),
        keys,
        "value",
    )


def refuse_repeated_counts(repeated: DataFrame) -> None:
    if example := repeated.first():
        raise InconsistentCensusError(
            f"Figures are given on more than one line, such as {example.asDict()}."
        )


def pivot_census(tables: TableSet, columns: Mapping[str, str]) -> DataFrame:
    """Pivot to the stored schema: the given ``columns``, with one row per place-year present in all tables of its year.

    The source publishes few districts, so the missing ones are rolled up by summing their sections.
    """
    published = materialize(tables.inner_join(["province_code", *PLACE_KEY], columns))
    wide_df = rollup_sum(
        published,
        ["province_code", *DISTRICT_KEY, "year"],
        "section_code",
        list(columns.values()),
    )
    with_keys = wide_df.withColumns(
        {"country_code": F.lit(COUNTRY_CODE), YEAR_PARTITION_COLUMN: F.col("year")}
    )
    return rename_keys_to_headers(move_to_front(with_keys, _KEY_COLUMNS))


def census_levels(table: StoredTable) -> dict[str, DataFrame]:
    """Split the stored census into ``Municipality``, ``Districts`` and ``Sections`` tables without all-null columns."""
    return build_level_tables(
        table.read().drop(YEAR_PARTITION_COLUMN), LEVEL_KEYS, HEADERS
    )


_STRICT_CHECKS = {
    "name_changes": refuse_missing_names,
    "repeated_figures": refuse_repeated_counts,
}


def _build(
    spark: SparkSession, input_dir: str, folder: JobFolder, strict: bool = False
) -> None:
    census_rows, quarantined = load_table(spark, input_dir, "census_rows")
    lines = parse_municipal_lines(census_rows)
    tables = build_census_tables(lines)
    reports = {
        "name_changes": lambda: name_changes(tables, get_first_year_names(tables)),
        "repeated_figures": lambda: find_duplicate_counts(lines),
    }
    if strict:
        for name, check in _STRICT_CHECKS.items():
            reports[name] = materialize(reports[name]())
            check(reports[name])

    def build_table() -> DataFrame:
        return pivot_census(tables, get_first_year_columns(tables))

    folder.publish(
        build_table,
        "tsv",
        [YEAR_PARTITION_COLUMN],
        rebalance=False,
        quarantine=quarantined,
        reports=reports,
    )


def _rows(table: StoredTable) -> DataFrame:
    return unpivot_by_level(table.read().drop(YEAR_PARTITION_COLUMN), "bigint").select(
        "level", *_KEY_COLUMNS, "name", "value"
    )


CENSUS = Dataset("population_census", _build, census_levels, _rows)


def population_census(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the wide population tables for municipalities, districts and sections, and return them in long format.

    The wide table is stored as TSV and reused by later runs. Duplicate observations (the minimum value is kept) and
    columns added or removed between editions are reported. With ``strict``, duplicates and missing columns raise an
    error instead, even if the table is already stored.
    """
    output = JobFolder(spark, CENSUS.name, output_dir)
    if strict and output.table.is_complete():
        for name, check in _STRICT_CHECKS.items():
            check(output.report(name).read())
    return _rows(CENSUS.stored(spark, input_dir, output_dir, strict=strict))


def census_upper_levels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the published national and provincial census totals, which the main tables exclude."""
    lines = parse_census_lines(read_table(spark, input_dir, "census_rows"))
    is_province = F.isnotnull("province_code") & F.isnull("municipality_code")
    totals = lines.filter((F.col("location") == "Total Nacional") | is_province)
    # Materialize this small subset so that the two passes over it scan the full census only once.
    deduped = dedupe_observations(
        totals.select("year", "table_no", "province_code", *SUBGROUPS, "value"), "value"
    )
    wide_df = build_census_tables(materialize(deduped)).inner_join(
        ["province_code"], _UPPER_LEVEL_COLUMNS
    )
    return wide_df.select(
        F.when(F.isnull("province_code"), "National")
        .otherwise("Province")
        .alias("level"),
        F.lit(COUNTRY_CODE).alias("country_code"),
        "province_code",
        "year",
        *_UPPER_LEVEL_COLUMNS.values(),
    )
