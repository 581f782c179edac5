import pytest

from tests.support import assert_rows
from tractwise.operators import projection
from tractwise.operators.levels import (
    drop_empty_columns,
    build_level_tables,
    split_levels,
)
from tractwise.operators.stacking import union_aligned, union_all_columns

LEVELS = {
    "Town": ["town"],
    "District": ["town", "district"],
    "Section": ["town", "district", "section"],
}


@pytest.mark.parametrize(
    ("codes", "kept"),
    [
        (None, ["08", "8", None]),
        ("08", ["08"]),
        (["8", "08", "99"], ["08", "8"]),
        ([], []),
    ],
)
def test_filter_codes(table, codes, kept):
    df = table("code string", [["08"], ["8"], [None]])
    assert_rows(projection.filter_codes(df, "code", codes), [[code] for code in kept])


@pytest.mark.parametrize("codes", [8019, [8019], {"08019": 1}, b"08019"])
def test_code_list_rejects_unsupported_types(codes):
    with pytest.raises(TypeError):
        projection.code_list(codes)


def test_rename_columns_is_case_sensitive_and_simultaneous(table):
    df = table("a int, b int, `c.d` int", [])
    assert projection.rename_columns(df, {"a": "b", "b": "a", "C.D": "x"}).columns == [
        "b",
        "a",
        "c.d",
    ]
    with pytest.raises(ValueError, match="c.d"):
        projection.rename_columns(df, {"a": "x", "b": "y"}, strict=True)
    with pytest.raises(ValueError):
        projection.rename_by_position(df, ["x", "y"])


def test_coalesce_hierarchy_applies_only_when_all_columns_exist(table):
    df = table("nation string, town string", [("ES", None), ("ES", "08019")])
    assert_rows(
        projection.coalesce_hierarchy(df, ["nation", "town"], "town"),
        [["ES"], ["08019"]],
    )
    assert (
        projection.coalesce_hierarchy(df, ["nation", "province", "town"], "place") is df
    )


def test_concatenated_key_is_null_if_any_part_is_null(table):
    df = table("a string, b int", [("01", 2), (None, 3)])
    assert_rows(
        projection.rename_and_concat(df, {"key": ["a", "b"], "b": ["b"]}, "-"),
        [("01-2", 2), (None, 3)],
    )


@pytest.fixture
def places(table):
    rows = [
        ("t", None, None, 1, None),
        ("t", "d", None, None, 2),
        ("t", None, "s", 3, 3),
        (None, None, None, 4, 4),
    ]
    return table("town string, district string, section string, `a.x` int, b int", rows)


def test_split_levels_drops_rows_matching_no_level(places):
    level_dfs = split_levels(places, LEVELS)
    assert_rows(level_dfs["Town"], [("t", 1, None)])
    assert_rows(level_dfs["District"], [("t", "d", None, 2)])
    assert_rows(level_dfs["Section"], [])


def test_build_level_tables_drops_empty_non_key_columns_per_level(places):
    level_dfs = build_level_tables(places, LEVELS, ["town", "district", "section"])
    columns = {name: level_df.columns for name, level_df in level_dfs.items()}
    assert columns == {
        "Town": ["town", "a.x"],
        "District": ["town", "district", "b"],
        "Section": LEVELS["Section"],
    }


def test_drop_empty_columns(places):
    districts_df = places.filter("district IS NOT NULL")
    assert drop_empty_columns(districts_df, keep=["section"]).columns == [
        "town",
        "district",
        "section",
        "b",
    ]
    assert (
        drop_empty_columns(districts_df, keep=places.columns).columns == places.columns
    )


def test_unions_align_columns_by_name(table):
    first_df = table("a int, b int", [(1, 2), (1, 2)])
    second_df = table("c int, b int, a int", [(5, 4, 3)])
    assert_rows(
        union_all_columns([first_df, second_df]),
        [(1, 2, None), (1, 2, None), (3, 4, 5)],
    )
    assert_rows(union_aligned([first_df, second_df]), [(1, 2), (1, 2), (3, 4)])
    with pytest.raises(ValueError, match="'c'"):
        union_aligned([second_df, first_df])
