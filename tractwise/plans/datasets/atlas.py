"""The income atlas: yearly income and household indicators per municipality, district and section."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.labels import has_min_length
from tractwise.functions.numbers import parse_number
from tractwise.functions.periods import is_year
from tractwise.functions.places import CODE_SPANS, PLACE_YEAR_KEY, geographic_level
from tractwise.operators.cleaning import recode_labels, slice_codes
from tractwise.operators.levels import build_level_tables
from tractwise.operators.projection import CodeFilter, code_list, filter_codes
from tractwise.operators.reshape import (
    column_names,
    strip_total_subgroups,
    get_label_mapping,
    name_indicators,
    select_indicators,
    relabel,
    unpivot_indicators,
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
    rename_headers_to_keys,
)
from tractwise.sources.outputs import JobFolder
from tractwise.sources.store import StoredTable
from tractwise.sources.tables import load_table, read_table
from tractwise.vocabulary import (
    ATLAS_AGES,
    ATLAS_ENGLISH_INDICATORS,
    ATLAS_NATIONALITIES,
    COUNTRY_CODE,
)

NET_INCOME = "Net income per person"

DIMENSIONS = ("indicator", "sex", "age_ranges", "nationality")
# Composite key of an observation. Lines with the same key are duplicates, though their values may differ.
CELL = ("table_no", *PLACE_YEAR_KEY, *DIMENSIONS)
# Join key for a province's tables. It includes the municipality name as well as the codes.
NAMED_PLACE_YEAR = (
    "municipality_code",
    "municipality_name",
    "district_code",
    "section_code",
    "year",
)

_CODE_SLICES = {
    "province_code": ("municipalities", *CODE_SPANS["province_code"]),
    "municipality_code": ("municipalities", *CODE_SPANS["municipality_code"]),
    "municipality_name": ("municipalities", 7, None),
    "district_code": ("distritos", *CODE_SPANS["district_code"]),
    "section_code": ("secciones", *CODE_SPANS["section_code"]),
}
_SUBGROUP_COLUMNS = {"Sex": "sex", "Nationality": "nationality", "Age": "age_ranges"}
# Partition by a copy of the province code so that the data files retain all key columns.
_PARTITION_COLUMN = "province_folder"
_HEADLINE_INDICATORS = {
    "net_income": NET_INCOME,
    "gross_income": "Gross income per person",
    "low_income": "Low income share",
    "low_income_over_64": "Low income share ~ Age:>64",
    "low_income_foreign": "Low income share ~ Nationality:Foreign",
}


def _build_validation_rules() -> dict[str, Column]:
    """Return validity predicates keyed by rejection reason. They use raw columns and run right after the scan."""
    has_district = has_min_length(F.col("distritos"), CODE_SPANS["district_code"][0])
    has_section = has_min_length(F.col("secciones"), CODE_SPANS["section_code"][0])
    return {
        "no_municipality": F.col("municipalities") != "",
        "no_year": is_year(F.col("periodo")),
        "no_indicator": F.trim("indicator") != "",
        "section_without_district": has_district | ~has_section,
    }


def parse_valid_lines(atlas_rows: DataFrame) -> DataFrame:
    """Filter to lines with a valid place, year and indicator, and parse their codes, ``year`` and ``value``."""
    return slice_codes(
        atlas_rows.filter(reduce(and_, _build_validation_rules().values())),
        _CODE_SLICES,
    ).withColumns(
        {
            "year": F.col("periodo").try_cast("int"),
            "indicator": F.trim("indicator"),
            "value": parse_number(F.col("total")),
        }
    )


def unusable_lines(atlas_rows: DataFrame) -> DataFrame:
    """Return the raw lines that fail validation (footnotes, provisional periods, missing labels) with a ``reason``."""
    reason = F.coalesce(
        *(
            F.when(~rule.eqNullSafe(True), name)
            for name, rule in _build_validation_rules().items()
        )
    )
    return atlas_rows.withColumn("reason", reason).filter(F.isnotnull("reason"))


def hash_cell_key() -> Column:
    """Hash the nine cell key columns so that lines can be pre-filtered before comparing the full key."""
    return F.xxhash64(*CELL).alias("cell_hash")


def name_lines(lines: DataFrame) -> DataFrame:
    """Add each line's pivot column ``name``. The total subgroup is omitted from the name only for sex."""
    translated = recode_labels(
        lines, {"nationality": ATLAS_NATIONALITIES, "age_ranges": ATLAS_AGES}
    )
    return strip_total_subgroups(
        name_indicators(translated, ["indicator"], _SUBGROUP_COLUMNS), "name", ["Sex"]
    )


def build_atlas_tables(atlas_rows: DataFrame) -> TableSet:
    """Build a :class:`TableSet` of the valid atlas lines, grouped by province."""
    return TableSet(
        parse_valid_lines(atlas_rows), "province_code", DIMENSIONS, name_lines
    )


def pivot_atlas(atlas_rows: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """Pivot to one column per indicator and one row per place-year present in all of its province's tables.

    If ``names`` is given, only those columns are computed. The rows and values are unaffected.
    """
    tables = build_atlas_tables(atlas_rows)
    columns = column_names(
        tables.names() if names is None else names, RESERVED_KEY_NAMES
    )
    return tables.inner_join(NAMED_PLACE_YEAR, columns).select(
        F.lit(COUNTRY_CODE).alias("country_code"), "*"
    )


def translate_indicator_names(wide_df: DataFrame) -> DataFrame:
    """Rename the seven indicators published only in Spanish to English. Other columns are unchanged."""
    return relabel(wide_df, RESERVED_KEY_NAMES, ATLAS_ENGLISH_INDICATORS)


def atlas_levels(
    table: StoredTable, municipality_code: CodeFilter = None, english: bool = False
) -> dict[str, DataFrame]:
    """Split the stored atlas into ``Municipality``, ``Districts`` and ``Sections`` tables.

    ``municipality_code`` filters by one code or a list of codes; only the matching province partitions are read. Each
    table keeps the indicator columns that have a non-null value at its level after filtering.
    """
    codes = code_list(municipality_code)
    provinces = None if codes is None else {code[:2] for code in codes}
    wide_df = filter_codes(
        table.read(provinces).drop(_PARTITION_COLUMN), "Municipality code", codes
    )
    return build_level_tables(
        translate_indicator_names(wide_df) if english else wide_df, LEVEL_KEYS, HEADERS
    )


def _build(spark: SparkSession, input_dir: str, folder: JobFolder) -> None:
    atlas_rows, quarantined = load_table(spark, input_dir, "atlas_rows")

    def build_table() -> DataFrame:
        return rename_keys_to_headers(
            pivot_atlas(atlas_rows).withColumn(
                _PARTITION_COLUMN, F.col("province_code")
            )
        )

    folder.publish(
        build_table,
        "tsv",
        [_PARTITION_COLUMN],
        quarantine={**quarantined, "unusable_lines": unusable_lines(atlas_rows)},
    )


def _rows(table: StoredTable) -> DataFrame:
    long_df = unpivot_by_level(table.read().drop(_PARTITION_COLUMN), "double")
    return long_df.select(
        "level", "country_code", "province_code", *NAMED_PLACE_YEAR, "name", "value"
    )


ATLAS = Dataset("income_atlas", _build, atlas_levels, _rows)


def income_atlas(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the wide income tables for municipalities, districts and sections, and return them in long format.

    Duplicate observations resolve to the minimum value. The wide table is stored as TSV and reused by later runs;
    lines that fail validation are quarantined.
    """
    return _rows(ATLAS.stored(spark, input_dir, output_dir))


def income_atlas_municipality(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    municipality_code: CodeFilter = "08019",
) -> DataFrame:
    """Return the headline indicators for the given municipalities from the stored national atlas.

    ``level_columns`` is the number of indicators available for those municipalities at the row's level.
    """
    codes = code_list(municipality_code)
    indicators_by_level = {
        level: wide_df.select(
            *(header for header in wide_df.columns if header in HEADERS),
            *select_indicators(wide_df, HEADERS, _HEADLINE_INDICATORS, "double"),
            F.lit(len(get_label_mapping(wide_df, HEADERS))).alias("level_columns"),
        )
        for level, wide_df in atlas_levels(
            ATLAS.stored(spark, input_dir, output_dir), codes
        ).items()
    }
    combined = rename_headers_to_keys(union_tagged(indicators_by_level, "level"))
    return combined.select(
        "level", *NAMED_PLACE_YEAR, *_HEADLINE_INDICATORS, "level_columns"
    )


def atlas_english_indicators(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the seven Spanish-named atlas indicators in long format under their English names."""
    wide_df = translate_indicator_names(
        pivot_atlas(
            read_table(spark, input_dir, "atlas_rows"), ATLAS_ENGLISH_INDICATORS
        )
    )
    return unpivot_indicators(wide_df, RESERVED_KEY_NAMES, "double").select(
        geographic_level(), *NAMED_PLACE_YEAR, "name", "value"
    )
