from datetime import UTC, datetime, timedelta
from decimal import Decimal
from zoneinfo import ZoneInfo

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_rows, get_physical_plan
from tractwise.operators import cleaning


@pytest.fixture(scope="module")
def check(table):
    """Return a helper asserting that an operator maps each ``cell`` string to the expected ``output_cols`` values."""

    def assert_outputs(operator, cases, output_cols=("cell",)):
        input_df = table("text string, cell string", [(text, text) for text in cases])
        expected = [
            (text, *(value if isinstance(value, tuple) else (value,)))
            for text, value in cases.items()
        ]
        assert_rows(operator(input_df).select("text", *output_cols), expected)

    return assert_outputs


def test_clean_decimals_parses_spanish_number_format(check):
    valid_cases = {
        "1.234,5": 1234.5,
        "12.340": 12340.0,
        " -0,7 ": -0.7,
        "+3": 3.0,
        "999999999999999": 999999999999999.0,
    }
    invalid_inputs = [".", "..", "n.d.", "nan", "1d", "1e3", "", None]
    invalid_inputs += [
        "1,",
        ",5",
        "1,2,3",
        "0,1234567",
        "1" * 16,
        "7\n",
        "\t7",
        "\N{ARABIC-INDIC DIGIT SEVEN}",
    ]
    check(
        lambda df: cleaning.clean_decimals(df, ["cell"]),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


@given(
    st.lists(
        st.decimals(min_value=-(10**12), max_value=10**12, places=3),
        min_size=40,
        max_size=80,
    )
)
def test_formatted_decimals_round_trip(check, values: list[Decimal]):
    cases = {
        f"{value:,f}".translate(str.maketrans(",.", ".,")): float(value)
        for value in values
    }
    check(lambda df: cleaning.clean_decimals(df, ["cell"]), cases)


def test_clean_counts_accepts_either_thousands_separator(check):
    cases = {
        "1.234.567": 1234567,
        "1,234": 1234,
        " 12 ": 12,
        "-3": -3,
        "..": None,
        "1" * 13: None,
        None: None,
    }
    check(lambda df: cleaning.clean_counts(df, ["cell"]), cases)


@pytest.mark.parametrize("ansi", [True, False])
def test_cast_counts_raises_on_non_integers_in_strict_mode(check, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    check(lambda df: cleaning.cast_counts(df, ["cell"]), {"12": 12, None: None})
    check(
        lambda df: cleaning.cast_counts(df, ["cell"], strict=False),
        {"12": 12, "..": None, "1.5": None},
    )
    with pytest.raises(PySparkException, match="Not an integer: 1.5"):
        check(lambda df: cleaning.cast_counts(df, ["cell"]), {"1.5": None})


def test_pad_codes_zero_pads_without_truncating(check):
    check(
        lambda df: cleaning.pad_codes(df, ["cell"]),
        {"1": "01", "007": "07", "123": "123", "NC": None, None: None},
    )


def test_flag_numeric_accepts_only_finite_decimals(check):
    cases = dict.fromkeys(["007", "2.5e-2", " .5 ", "5.", "-1E+3"], True)
    cases |= dict.fromkeys(
        ["NaN", "Infinity", "1d", "0,31", "1e999", ".", "0x1p3", "", None], False
    )
    check(lambda df: cleaning.flag_numeric(df, "cell", "flag"), cases, ["flag"])


def test_slice_codes_returns_null_for_empty_substring(check):
    slices = {"code": ("cell", 1, 5), "name": ("cell", 7, None)}
    cases = {
        "05019 Ávila": ("05019", "Ávila"),
        "050": ("050", None),
        "": (None, None),
        None: (None, None),
    }
    check(lambda df: cleaning.slice_codes(df, slices), cases, slices)


def test_decode_location_uses_only_leading_digits(check):
    cases = {
        "Total Nacional": (None, None, None, None),
        "08 Barcelona": ("08", None, None, None),
        "08019 A1 234": ("08", "08019", None, None),
        "080190200": ("08", "08019", "02", None),
        "0801902003 sección 02003": ("08", "08019", "02", "003"),
        None: (None, None, None, None),
    }
    code_cols = ["province_code", "municipality_code", "district_code", "section_code"]
    check(lambda df: cleaning.decode_location(df, "cell"), cases, code_cols)


def test_recode_labels_matches_whole_values_and_skips_missing_columns(check):
    mappings = {"cell": {"Mujer": "Females", "Females": "twice"}, "absent": {"a": "b"}}
    check(
        lambda df: cleaning.recode_labels(df, mappings),
        {"Mujer": "Females", "Mujeres": "Mujeres", None: None},
    )


def test_normalise_age_bands(check):
    cases = {
        "De 0 a 4 años": "0-4",
        "100 y más años": ">99",
        "Total": "Total",
        None: None,
    }
    check(lambda df: cleaning.normalise_age_bands(df, "cell"), cases)


def test_split_quarters(check):
    cases = {
        "2023QIV": (2023, 4),
        "2023QI": (2023, 1),
        "2023T4": (2023, None),
        "NoteQI": (None, None),
    }
    check(lambda df: cleaning.split_quarters(df, "cell"), cases, ["year", "quarter"])


def test_split_months(check):
    cases = {
        "2024M01": (2024, 1),
        "2024M13": (None, None),
        "2024M1": (None, None),
        None: (None, None),
    }
    check(lambda df: cleaning.split_months(df, "cell"), cases, ["year", "month"])
    with pytest.raises(PySparkException, match="Not a month"):
        check(
            lambda df: cleaning.split_months(df, "cell", strict=True),
            cases,
            ["year", "month"],
        )


def test_local_to_utc_resolves_dst_transitions_as_standard_time(check):
    cases = {
        "2023-01-01T00:00:00": datetime(2022, 12, 31, 23),
        "2023-07-01T00:00:00": datetime(2023, 6, 30, 22),
        "2023-03-26T02:30:00": datetime(2023, 3, 26, 1, 30),
        "2023-10-29T02:30:00": datetime(2023, 10, 29, 1, 30),
    }
    invalid_inputs = [
        "2023-02-30T00:00:00",
        "2023-01-01T24:00:00",
        "0000-01-01T00:00:00",
        "2023-01-01",
        "01/01/2023",
        None,
    ]
    check(
        lambda df: cleaning.local_to_utc(df, "cell"),
        cases | dict.fromkeys(invalid_inputs),
    )


def test_local_to_utc_matches_zoneinfo_for_full_year(check):
    madrid_tz = ZoneInfo("Europe/Madrid")
    local_times = [
        datetime(2022, 1, 1) + timedelta(minutes=30 * step) for step in range(365 * 48)
    ]
    cases = {}
    for local_time in local_times:
        # For an ambiguous or nonexistent local time, standard time gives the later of the two UTC instants.
        utc_time = max(
            local_time.replace(tzinfo=madrid_tz, fold=fold).astimezone(UTC)
            for fold in (0, 1)
        )
        cases[local_time.isoformat()] = utc_time.replace(tzinfo=None)
    check(lambda df: cleaning.local_to_utc(df, "cell"), cases)


def test_transform_columns_accepts_pandas_udf(check):
    @F.pandas_udf("string")
    def to_upper(texts: pd.Series) -> pd.Series:
        return texts.str.upper()

    check(
        lambda df: cleaning.transform_columns(df, {"cell": to_upper}),
        {"año": "AÑO", None: None},
    )


def test_filter_pushdown_does_not_duplicate_expensive_expression(spark):
    column_exprs = {"digits": F.regexp_extract(F.col("id").cast("string"), "[1-5]+", 0)}
    filtered_df = cleaning.with_columns_no_pushdown(
        spark.range(9), column_exprs
    ).filter("digits > '1' AND digits < '4'")
    assert get_physical_plan(filtered_df).count("regexp_extract") == 1
    assert_rows(filtered_df, [(2, "2"), (3, "3")])
