"""Row builders for the landed tables. All locations, values and URLs are synthetic test data."""

from __future__ import annotations

import itertools
import json
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tractwise.sources.tables import SCHEMAS

NET_INCOME = "Net income per person"
REGISTER_TITLE = "Population by sex and age"
GEOGRAPHY_TITLE = "Administrative units of the city"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_line_numbers = itertools.count(2)


def make_timestamp(month: int, day: int = 1, hour: int = 0) -> datetime:
    return datetime(2024, month, day, hour)


def write_parquet_file(path: Path, name: str, rows: Sequence[dict]) -> None:
    """Write rows to a single Parquet file using the schema of table ``name``."""
    fields = (field.split() for field in SCHEMAS[name].split(","))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in fields)
        ),
        path,
    )


def write_tables(directory: Path, **tables: Sequence[dict]) -> str:
    for name, rows in tables.items():
        write_parquet_file(directory / f"{name}.parquet", name, rows)
    return str(directory)


def write_export(path: Path, *lines: str) -> None:
    """Write semicolon-delimited lines as a tab-separated file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(line.replace(";", "\t") + "\n" for line in lines), encoding="utf-8"
    )


def _make_row(values: dict, overrides: dict) -> dict:
    return {
        "export_id": 1,
        "line_no": next(_line_numbers),
        "landed_at": make_timestamp(9),
        "table_no": 1,
        **values,
        **overrides,
    }


def make_atlas_row(
    area_code: str,
    total: str | None,
    year: int | str | None = 2021,
    name: str = "Town",
    **overrides,
) -> dict:
    """Build an atlas row for a municipality (5-digit code), district (7 digits) or section (10 digits)."""
    labels = {
        "municipalities": f"{area_code[:5]} {name}",
        "distritos": f"{area_code[:7]} {name} distrito" if len(area_code) > 5 else None,
        "secciones": f"{area_code} {name} sección" if len(area_code) > 7 else None,
    }
    return _make_row(
        {
            **labels,
            "indicator": NET_INCOME,
            "periodo": year and str(year),
            "total": total,
        },
        overrides,
    )


def make_census_row(
    location: str | None, total: str | None, edition: int = 0, **overrides
) -> dict:
    """Build a census row, defaulting to the total population across all sexes and ages."""
    default_dimensions = {"sexo": "Ambos sexos", "edad": "Total"}
    return _make_row(
        {
            "seccion_censal": location,
            "edition": edition,
            "total": total,
            "export_id": 2,
            **default_dimensions,
        },
        overrides,
    )


def make_nationality_row(
    location: str, nationality: str, total: str | None, edition: int = 0
) -> dict:
    return make_census_row(
        location, total, edition, table_no=2, edad=None, nacionalidad=nationality
    )


def make_rent_row(
    district: str | None, total: str | None, year: int | str = 2022, **overrides
) -> dict:
    district_label = district and f"{district} Town distrito"
    return _make_row(
        {
            "distritos": district_label,
            "tipo_de_dato": "Índice",
            "periodo": str(year),
            "total": total,
        },
        overrides,
    )


def make_house_price_row(
    community: str | None, total: str | None, period: str = "2023QIV", **overrides
) -> dict:
    default_dimensions = {"index_type": "General", "indices_and_rates": "Index"}
    return _make_row(
        {
            "community": community,
            "periodo": period,
            "total": total,
            **default_dimensions,
        },
        overrides,
    )


def make_price_row(
    period: str, total: str | None, clases: str | None = "Índice general", **overrides
) -> dict:
    return _make_row(
        {"clases": clases, "tipo_de_dato": "Índice", "periodo": period, "total": total},
        overrides,
    )


def make_export_file(
    export_id: int, dataset: str, content: str | None, table_no: int = 1
) -> dict:
    """Build the row for a landed export file, converting semicolons in ``content`` to tabs."""
    tsv_content = content and content.replace(";", "\t")
    return {
        "export_id": export_id,
        "dataset": dataset,
        "table_no": table_no,
        "landed_at": make_timestamp(11),
        "content": tsv_content,
    }


def make_page(page_id: int, url: str, *links: str, **overrides) -> dict:
    html = "".join(
        f'<li><a href="{link.replace("&", "&amp;")}">text</a>' for link in links
    )
    return {
        "page_id": page_id,
        "url": url,
        "fetched_at": make_timestamp(9),
        "html": html,
        **overrides,
    }


def _serialize_body(payload: object) -> str | None:
    return (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    )


def make_resource(
    resource_id: str | None, name: str | None = "data", fmt: str | None = "CSV"
) -> dict:
    return {"id": resource_id, "name": name, "format": fmt}


def make_dataset(dataset_id: str | None, title: str | None, *resources: object) -> dict:
    return {
        "id": dataset_id,
        "title_translated": {"en": title},
        "resources": list(resources),
    }


def catalog(doc_id: int, municipality: str, *datasets: object, **overrides) -> dict:
    body = _serialize_body({"result": {"results": list(datasets)}})
    return {
        "doc_id": doc_id,
        "municipality_code": municipality,
        "fetched_at": make_timestamp(9),
        "body": body,
        **overrides,
    }


def record(
    valor: object, district: object = "1", barri: object = "1", **overrides
) -> dict:
    defaults = {"Data_Referencia": "2023-01-01T00:00:00", "SEXE": "1", "EDAT_1": "30"}
    return {
        "Codi_Districte": district,
        "Codi_Barri": barri,
        "Valor": valor,
        **defaults,
        **overrides,
    }


def make_records_response(*records: object) -> dict:
    return {"success": True, "result": {"records": list(records)}}


def make_geography_record(
    district: str | None,
    section: str,
    points: str | None,
    neighborhood: str | None = "01",
) -> dict:
    """Build a geography record. Its field names are deliberately not in alphabetical order."""
    polygon = points and f"POLYGON (({points}))"
    return dict(
        zip(
            "zyxwvuts",
            (
                district,
                section,
                "Centre",
                polygon,
                polygon,
                "Old Town",
                "001",
                neighborhood,
            ),
        )
    )


def make_fetch_row(
    doc_id: int, payload: object, resource_id: str = "r1", page_no: int = 0, **overrides
) -> dict:
    keys = {
        "doc_id": doc_id,
        "municipality_code": "08019",
        "resource_id": resource_id,
        "page_no": page_no,
    }
    return {
        **keys,
        "fetched_at": make_timestamp(9),
        "body": _serialize_body(payload),
        **overrides,
    }


def label(field: str | None, code: str | None, english_label: str | None) -> dict:
    return {
        "desc_dimensio": field,
        "codi_dimensio": code,
        "desc_valor_en": english_label,
    }
