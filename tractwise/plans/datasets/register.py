"""City population registers, harmonised according to a declarative specification."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.columns import ColumnFunction, all_not_null, column
from tractwise.functions.numbers import parse_code, parse_digits
from tractwise.functions.periods import parse_local_time, to_utc
from tractwise.operators.aggregation import Aggregate, append_aggregates
from tractwise.operators.cleaning import transform_columns, with_columns_no_pushdown
from tractwise.operators.joins import decode_dimensions
from tractwise.operators.projection import (
    move_to_front,
    project_columns,
    rename_and_concat,
)
from tractwise.plans.datasets.dataset import Dataset
from tractwise.plans.discovery.portals import (
    REGISTER_TITLE,
    get_latest_resources,
    filter_fetches_by_resource,
    load_parsed_catalogs,
    find_register_resources,
)
from tractwise.plans.loads.records import (
    REGISTER_FIELDS,
    current_records,
    extract_record_fields,
)
from tractwise.sources.documents import (
    ParsedPages,
    parse_catalog_fetches,
    parse_datastore_fetches,
    invalid_fetches,
)
from tractwise.sources.outputs import JobFolder
from tractwise.sources.store import StoredTable
from tractwise.sources.tables import read_table

MAX_AGE = 120


@dataclass(frozen=True)
class RegisterSpec:
    """Specification for transforming datastore records into a table. Steps run in attribute order.

    Raises ``ValueError`` on construction if it references an unknown field, column or aggregate.

    Attributes:
        title: The English title of the catalogue dataset to read, or ``None`` for every landed resource.
        fields: The fields to read from each record. ``municipality_code`` is always included.
        parsers: Parsers by field name. A record is rejected if any parser returns null.
        decode: The fields whose codes are replaced by their English dictionary labels.
        columns: Maps each output column to its source fields. Multiple fields are concatenated with ``separator``.
        functions: Transformations to apply to output columns.
        labels: Literal columns that tag the detail rows.
        aggregates: The aggregate rows to append.
    """

    title: str | None
    fields: Sequence[str] = REGISTER_FIELDS
    parsers: Mapping[str, ColumnFunction] = field(default_factory=dict)
    decode: Sequence[str] = ()
    columns: Mapping[str, Sequence[str]] = field(default_factory=dict)
    separator: str = "-"
    functions: Mapping[str, ColumnFunction] = field(default_factory=dict)
    labels: Mapping[str, object] = field(default_factory=dict)
    aggregates: Sequence[Aggregate] = ()

    def __post_init__(self) -> None:
        if not self.columns or not all(self.columns.values()):
            raise ValueError(
                "A specification needs columns, each made of at least one field."
            )
        used_fields = {*self.parsers, *self.decode}.union(*self.columns.values())
        if unknown := used_fields - {"municipality_code", *self.fields}:
            raise ValueError(
                f"Unknown fields {sorted(unknown)}; records have {list(self.fields)}."
            )
        used_columns = set(self.functions).union(
            *({*spec.group_by, *spec.functions} for spec in self.aggregates)
        )
        if unknown := used_columns - set(self.columns):
            raise ValueError(
                f"Unknown columns {sorted(unknown)}; the table has {list(self.columns)}."
            )


POPULATION_SPEC = RegisterSpec(
    title=REGISTER_TITLE,
    parsers={
        "Codi_Districte": parse_code,
        "Codi_Barri": parse_code,
        "Valor": parse_digits,
        "Data_Referencia": parse_local_time,
    },
    decode=["SEXE", "EDAT_1"],
    columns={
        "municipality_code": ["municipality_code"],
        "district_code": ["Codi_Districte"],
        "neighborhood_code": ["Codi_Barri"],
        "sex": ["SEXE"],
        "age": ["EDAT_1"],
        "date_start": ["Data_Referencia"],
        "people": ["Valor"],
    },
    functions={"date_start": to_utc},
    aggregates=[
        Aggregate(
            ["municipality_code", "district_code", "sex", "age", "date_start"],
            {"people": "sum"},
        )
    ],
)


def broad_age_group(age: Column) -> Column:
    """Bucket an age in years into ``0-17``, ``18-64`` or ``65+``; null for other text and sentinels such as 999."""
    years = parse_digits(age, max_digits=3)
    return (
        F.when(years < 18, "0-17")
        .when(years < 65, "18-64")
        .when(years <= MAX_AGE, "65+")
    )


AREAS_AND_AGE_GROUPS_SPEC = RegisterSpec(
    title=None,
    parsers={
        "Codi_Districte": parse_code,
        "Codi_Barri": parse_code,
        "Valor": parse_digits,
    },
    columns={
        "municipality_code": ["municipality_code"],
        "area": ["Codi_Districte", "Codi_Barri"],
        "snapshot": ["Data_Referencia"],
        "sex": ["SEXE"],
        "age_group": ["EDAT_1"],
        "value": ["Valor"],
    },
    functions={"age_group": broad_age_group, "value": lambda col: col.cast("double")},
    labels={"kind": "detail"},
    aggregates=[
        Aggregate(
            ["municipality_code", "area", "snapshot"],
            {"value": "sum"},
            {"kind": "area_sum"},
        ),
        Aggregate(
            ["municipality_code", "sex", "age_group"],
            {"value": "sum"},
            {"kind": "group_sum"},
        ),
        Aggregate(
            ["municipality_code", "snapshot"],
            {"value": "mean"},
            {"kind": "snapshot_mean"},
        ),
    ],
)


def harmonise_records(
    records: DataFrame, dictionary: DataFrame | None, spec: RegisterSpec
) -> DataFrame:
    """Return one harmonised row per valid record. ``dictionary`` is required only if ``spec`` decodes fields."""
    parsed = with_columns_no_pushdown(
        records, {name: parse(column(name)) for name, parse in spec.parsers.items()}
    )
    valid_records = parsed.filter(all_not_null(spec.parsers))
    decoded = (
        decode_dimensions(valid_records, dictionary, spec.decode)
        if spec.decode
        else valid_records
    )
    table = transform_columns(
        rename_and_concat(decoded, spec.columns, spec.separator), spec.functions
    )
    return move_to_front(project_columns(table, spec.labels), list(spec.labels))


def rejected_records(records: DataFrame, spec: RegisterSpec) -> DataFrame:
    """Return the records rejected by :func:`harmonise_records`, listing the unparseable fields in ``bad_fields``."""
    failures = [
        F.when(parse(column(name)).isNull(), name)
        for name, parse in spec.parsers.items()
    ]
    return records.withColumn("bad_fields", F.concat_ws(",", *failures)).filter(
        F.col("bad_fields") != ""
    )


def harmonise_register(
    records: DataFrame,
    dictionary: DataFrame | None,
    spec: RegisterSpec = POPULATION_SPEC,
) -> DataFrame:
    """Harmonise ``records`` and append the aggregate rows defined by ``spec``."""
    return append_aggregates(
        harmonise_records(records, dictionary, spec), spec.aggregates
    )


def repeated_codes(dictionary: DataFrame) -> DataFrame:
    """Return duplicate dictionary codes, with the selected label and a flag for conflicting labels."""
    codes = dictionary.groupBy("desc_dimensio", "codi_dimensio").agg(
        F.count("*").alias("entries"),
        F.min("desc_valor_en").alias("label"),
        (~F.min("desc_valor_en").eqNullSafe(F.max("desc_valor_en"))).alias(
            "conflicting"
        ),
    )
    return codes.filter(F.col("entries") > 1)


def load_register_fetches(
    spark: SparkSession,
    input_dir: str,
    spec: RegisterSpec,
    catalogs: DataFrame | None = None,
) -> DataFrame:
    """Load and parse the fetches for the resources selected by ``spec``. Others are filtered out before parsing."""
    docs = read_table(spark, input_dir, "resource_docs")
    if spec.title is not None:
        catalogs = catalogs or parse_catalog_fetches(
            read_table(spark, input_dir, "catalog_docs")
        )
        docs = filter_fetches_by_resource(
            docs, find_register_resources(get_latest_resources(catalogs), spec.title)
        )
    return parse_datastore_fetches(docs, spec.fields)


def load_neighborhood_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the harmonised population register without district totals."""
    records = current_records(load_register_fetches(spark, input_dir, POPULATION_SPEC))
    return harmonise_records(
        records, read_table(spark, input_dir, "register_dictionary"), POPULATION_SPEC
    )


def register_levels(table: StoredTable) -> dict[str, DataFrame]:
    """Split the stored population register into ``Neighborhoods`` rows and ``Districts`` totals."""
    rows = table.read()
    return {
        "Districts": rows.filter(F.isnull("neighborhood_code")).drop(
            "neighborhood_code"
        ),
        "Neighborhoods": rows.filter(F.isnotnull("neighborhood_code")),
    }


def publish_register(
    spark: SparkSession,
    input_dir: str,
    folder: JobFolder,
    spec: RegisterSpec = POPULATION_SPEC,
) -> None:
    """Publish a harmonised register to ``folder``, with its invalid fetches, rejected records and duplicate code report."""
    catalogs = load_parsed_catalogs(spark, input_dir)
    dictionary = read_table(spark, input_dir, "register_dictionary")
    pages = ParsedPages(load_register_fetches(spark, input_dir, spec, catalogs))
    records = extract_record_fields(pages.current_records())
    folder.publish(
        partial(harmonise_register, records, dictionary, spec),
        quarantine={
            "invalid_catalogs": partial(invalid_fetches, catalogs),
            "invalid_fetches": pages.invalid_fetches,
            "rejected_records": partial(rejected_records, records, spec),
        },
        reports={"repeated_codes": partial(repeated_codes, dictionary)},
    )


REGISTER = Dataset(
    "register_harmonise", publish_register, register_levels, StoredTable.read
)


def register_harmonise(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build every city's population by neighbourhood, sex and age, with English labels, UTC dates and district totals.

    Totals have a null ``neighborhood_code`` and are computed per date, as summing across snapshots would double-count.
    """
    return REGISTER.stored(spark, input_dir, output_dir).read()


def register_custom_spec(
    spark: SparkSession, input_dir: str, spec: RegisterSpec = AREAS_AND_AGE_GROUPS_SPEC
) -> DataFrame:
    """Harmonise the register using a custom specification, which defaults to areas and broad age groups."""
    records = current_records(load_register_fetches(spark, input_dir, spec))
    dictionary = (
        read_table(spark, input_dir, "register_dictionary") if spec.decode else None
    )
    return harmonise_register(records, dictionary, spec)
