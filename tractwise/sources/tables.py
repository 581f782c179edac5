"""Schemas and readers for the tables in an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tractwise.functions.labels import extract_first_match
from tractwise.runtime import materialize_to_parquet
from tractwise.sources import lookups
from tractwise.sources.exports import (
    broken_lines,
    validate_export_files,
    refused_files,
    filter_well_formed_lines,
    parse_export_lines,
)
from tractwise.sources.filesystem import StoragePath
from tractwise.sources.formats import LINE_FORMATS
from tractwise.sources.text_files import (
    FILE_VERSION_COLUMNS,
    FolderFiles,
    TableBackedFiles,
    TextFiles,
)

_LINE_METADATA_SCHEMA = "export_id bigint, line_no bigint, landed_at timestamp_ntz"
SCHEMAS = {
    "atlas_rows": f"""{_LINE_METADATA_SCHEMA}, table_no int, municipalities string, distritos string, secciones string,
        indicator string, sex string, age_ranges string, nationality string, periodo string, total string""",
    "census_rows": f"""{_LINE_METADATA_SCHEMA}, edition int, table_no int, seccion_censal string, total_nacional string,
        provincias string, municipios string, secciones string, sexo string, edad string, nacionalidad string,
        lugar_nacimiento string, relacion_nacimiento string, total string""",
    "rent_rows": f"{_LINE_METADATA_SCHEMA}, total_nacional string, distritos string, tipo_de_dato string, periodo string, total string",
    "house_price_rows": f"""{_LINE_METADATA_SCHEMA}, national_total string, community string, index_type string,
        indices_and_rates string, periodo string, total string""",
    "cpi_rows": f"{_LINE_METADATA_SCHEMA}, clases string, tipo_de_dato string, periodo string, total string",
    "export_files": "export_id bigint, dataset string, table_no int, landed_at timestamp_ntz, content string",
    "index_pages": "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    "catalog_docs": "doc_id bigint, municipality_code string, fetched_at timestamp_ntz, body string",
    "resource_docs": """doc_id bigint, municipality_code string, resource_id string, page_no int,
        fetched_at timestamp_ntz, body string""",
    "register_dictionary": "desc_dimensio string, codi_dimensio string, desc_valor_ca string, desc_valor_en string",
    "provinces": lookups.PROVINCES_SCHEMA,
    "cpi_classes": lookups.CPI_CLASSES_SCHEMA,
}

_BUILT_IN_LOOKUPS = {
    "provinces": lookups.province_dimension,
    "cpi_classes": lookups.cpi_class_dimension,
}
_FILE_COLUMNS = (
    "export_id",
    "line_no",
    "landed_at",
    "edition",
    "table_no",
    *FILE_VERSION_COLUMNS,
)


def get_table_path(input_dir: str, table_name: str) -> str:
    return f"{input_dir}/{table_name}.parquet"


def load_table(
    spark: SparkSession, input_dir: str, table_name: str, by_menus: bool = False
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Read ``<input_dir>/<table_name>.parquet`` with its declared schema. Return it and any quarantine tables by name.

    If the table does not exist, a lookup falls back to the built-in one, and export lines are read from the TSV files
    in ``<input_dir>/<table_name>/``, with malformed lines quarantined. An invalid file, or one whose folder does not
    identify its table and edition, raises ``UnfitExportError``. With ``by_menus``, the caller resolves these from
    the menus, so no such folders are required and invalid files are quarantined too.
    """
    if (
        table_name in _BUILT_IN_LOOKUPS.keys() | LINE_FORMATS.keys()
        and not StoragePath(spark, get_table_path(input_dir, table_name)).exists()
    ):
        return (
            (_BUILT_IN_LOOKUPS[table_name](spark), {})
            if table_name in _BUILT_IN_LOOKUPS
            else _load_folder(spark, input_dir, table_name, by_menus)
        )
    return (
        spark.read.schema(SCHEMAS[table_name]).parquet(
            get_table_path(input_dir, table_name)
        ),
        {},
    )


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Return only the rows from :func:`load_table`, for jobs with no quarantine output."""
    return load_table(spark, input_dir, table_name)[0]


def read_export_lines(files: FolderFiles, table_name: str) -> DataFrame:
    """Return a table's well-formed and malformed lines with their file versions. Raise if any file is invalid."""
    validate_export_files(files, LINE_FORMATS[table_name])
    return parse_export_lines(files, LINE_FORMATS[table_name], _FILE_COLUMNS)


def _load_folder(
    spark: SparkSession, input_dir: str, table_name: str, by_menus: bool
) -> tuple[DataFrame, dict[str, DataFrame]]:
    files = FolderFiles(spark, f"{input_dir}/{table_name}")
    unnumbered_format = LINE_FORMATS[table_name].unnumbered()
    # Parse once and materialize as Parquet, since jobs scan the lines several times and read only a few columns each.
    parsed = (
        parse_export_lines(files, unnumbered_format, _FILE_COLUMNS)
        if by_menus
        else read_export_lines(files, table_name)
    )
    lines = materialize_to_parquet(parsed)
    file_quarantine = (
        {"refused_files": refused_files(files, unnumbered_format)} if by_menus else {}
    )
    valid_rows = filter_well_formed_lines(lines).select(
        StructType.fromDDL(SCHEMAS[table_name]).names
    )
    return valid_rows, {"broken_lines": broken_lines(lines), **file_quarantine}


def has_files(spark: SparkSession, input_dir: str, dataset: str) -> bool:
    """Return whether an input table or folder exists for :func:`read_files`."""
    paths = (
        get_table_path(input_dir, "export_files"),
        f"{input_dir}/export_files/{dataset}",
    )
    return any(StoragePath(spark, path).exists() for path in paths)


def locate_files(
    spark: SparkSession, input_dir: str, dataset: str | None = None
) -> DataFrame | str:
    """Return the ``export_files`` rows for one or all datasets, falling back to the path ``export_files/<dataset>``."""
    if not StoragePath(spark, get_table_path(input_dir, "export_files")).exists():
        return f"{input_dir}/export_files/{dataset or ''}"
    files = read_table(spark, input_dir, "export_files")
    return files if dataset is None else files.filter(F.col("dataset") == dataset)


def read_files(
    spark: SparkSession, input_dir: str, dataset: str | None = None
) -> TextFiles:
    """Read the files found by :func:`locate_files` as numbered lines."""
    files = locate_files(spark, input_dir, dataset)
    if isinstance(files, DataFrame):
        return TableBackedFiles(files)
    return FolderFiles(
        spark,
        files,
        {"dataset": extract_first_match(F.col("path"), ".*/export_files/([^/]+)/")},
    )
