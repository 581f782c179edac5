import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_rows
from tractwise.operators import reshape
from tractwise.operators.joins import merge_indicators
from tractwise.operators.stacking import union_all_columns
from tractwise.operators.table_sets import TableSet
from tractwise.runtime import BROADCAST_LIMIT_SETTING


def test_strips_only_exact_totals_of_given_subgroups(table):
    df = table(
        "what string, sex string, age string",
        [(" Low ", "Total", "Total"), ("Low", "Totally", None)],
    )
    named_df = reshape.name_indicators(df, ["what"], {"Sex": "sex", "Age": "age"})
    names_df = reshape.strip_total_subgroups(named_df, "name", ["Sex"]).select("name")
    assert_rows(names_df, [["Low ~ Age:Total"], ["Low ~ Sex:Totally"]])


def test_pivot_creates_columns_only_for_observed_combinations(table):
    rows = [(None, "a", "F", 1), (None, "b", None, 2), ("p", "a", "F", None)]
    df = table("place string, what string, sex string, v int", rows)
    wide_df = reshape.pivot_indicators(df, ["place"], "v", {"Sex": "sex"})
    assert wide_df.columns == ["place", "a ~ Sex:F", "b"]
    assert_rows(wide_df, [(None, 1, 2), ("p", None, None)])


def test_strict_pivot_rejects_duplicate_cells(table):
    df = table("place string, what string, v int", [("p", "a", 2), ("p", "a", 1)])
    assert_rows(
        reshape.pivot_indicators(df, ["place"], "v", {}, strict=False), [("p", 1)]
    )
    with pytest.raises(PySparkException, match="More than one figure"):
        reshape.pivot_indicators(df, ["place"], "v", {}).collect()


def test_pivot_rejects_null_label(table):
    with pytest.raises(ValueError, match="null"):
        reshape.pivot_series(
            table("k int, label string, v int", [(1, None, 1)]), ["k"], "label", "v"
        )


@pytest.mark.parametrize("width", [3, 200])
def test_pivot_and_unpivot_round_trip_edge_case_labels(table, width):
    labels = [
        "a.b",
        "`",
        "Key",
        "x",
        "X",
        "x (2)",
        "1",
        *(f"class {i}" for i in range(width)),
    ]
    rows = [
        (key, label, position + key)
        for position, label in enumerate(labels)
        for key in range(position % 3 + 1)
    ]
    wide_df = reshape.pivot_series(
        table("key int, name string, value int", rows), ["key"], "name", "value"
    )
    assert len({name.lower() for name in wide_df.columns}) == len(labels) + 1
    assert_rows(reshape.unpivot_indicators(wide_df, ["key"], "int"), rows)


def test_relabel_matches_labels_case_sensitively(table):
    wide_df = reshape.pivot_series(
        table("k int, name string, v int", [(1, "x", 1), (1, "X", 2)]),
        ["k"],
        "name",
        "v",
    )
    assert reshape.relabel(wide_df, ["k"], {"x": "y"}).first().asDict() == {
        "k": 1,
        "X": 2,
        "y": 1,
    }
    with pytest.raises(ValueError):
        reshape.relabel(wide_df, ["k"], {"x": "X"})


def test_wide_table_set_inner_join_requires_key_in_every_table(table):
    rows = [
        ("P", 1, place, f"n{i}", i + offset)
        for place in "ab"
        for i in range(200)
        for offset in (0, 1)
    ]
    long_df = table(
        "scope string, table_no int, place string, name string, value int",
        [*rows, ("P", 2, "a", "n7", -1)],
    )
    table_set = TableSet(long_df, "scope", ["name"], lambda df: df)
    wide_df = table_set.inner_join(["place"], reshape.column_names(table_set.names()))
    expected = [("P", "a", f"n{i}", i) for i in range(200)]
    assert_rows(
        reshape.unpivot_indicators(wide_df, ["scope", "place"], "int"), expected
    )


def test_table_set_supports_more_than_64_tables_per_scope(table):
    rows = [
        ("P", 3 * n, place, "n", n)
        for place in "ab"
        for n in range(70)
        if (place, n) != ("b", 66)
    ]
    long_df = table(
        "scope string, table_no int, place string, name string, value int", rows
    )
    table_set = TableSet(long_df, "scope", ["name"], lambda df: df)
    assert_rows(
        table_set.outer_join(["place"], {"n": "n"}),
        [("P", "a", 0, []), ("P", "b", 0, [198])],
    )
    assert_rows(table_set.entries(["place"]), [("P", "a", [("n", 0)])])


@pytest.mark.parametrize("broadcast_limit", [0, 2**20])
def test_entries_keep_min_value_per_name_across_many_names(
    table, configure, broadcast_limit
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_limit)
    rows = [("P", 1, "a", f"n{i}", i + offset) for i in range(40) for offset in (1, 0)]
    rows += [("P", 2, "a", "n7", -1), ("P", 2, "a", "n70", 70), ("P", 2, "a", None, 3)]
    rows += [("P", 1, "b", "n9", 9), ("P", 1, "b", "n7", None), ("P", 2, "b", "n7", -1)]
    rows += [
        ("P", 1, "c", "n0", None),
        ("P", 2, "c", "n70", None),
        ("P", 1, "d", "n0", 1),
        ("Q", 2, "a", "n7", 5),
    ]
    long_df = table(
        "scope string, table_no int, place string, name string, value int", rows
    )
    expected = [
        ("P", "a", sorted((f"n{i}", i) for i in [*range(40), 70])),
        ("P", "b", [("n9", 9)]),
        ("P", "c", []),
        ("Q", "a", [("n7", 5)]),
    ]
    assert_rows(
        TableSet(long_df, "scope", ["name"], lambda df: df).entries(["place"]), expected
    )


ROW_STRATEGY = st.tuples(
    st.sampled_from("PQ"),
    st.integers(1, 3),
    st.sampled_from([None, "a", "b", "c"]),
    st.sampled_from("wxyz"),
    st.none() | st.integers(0, 9),
)


@given(st.lists(ROW_STRATEGY, min_size=40, max_size=70))
def test_table_set_matches_per_table_pivot_and_join(table, rows):
    long_df = table(
        "scope string, table_no int, place string, what string, value int", rows
    )
    keys = ["scope", "place"]

    def pivot_and_join(scope):
        table_numbers = sorted({row[1] for row in rows if row[0] == scope})
        table_dfs = (
            long_df.filter((F.col("scope") == scope) & (F.col("table_no") == n))
            for n in table_numbers
        )
        return merge_indicators(
            (reshape.pivot_series(df, keys, "what", "value") for df in table_dfs), keys
        )

    table_set = TableSet(
        long_df, "scope", ["what"], lambda df: df.withColumn("name", F.col("what"))
    )
    wide_df = table_set.inner_join(["place"], reshape.column_names(table_set.names()))
    assert_rows(
        wide_df,
        union_all_columns(map(pivot_and_join, {row[0] for row in rows}))
        .select(wide_df.columns)
        .collect(),
    )
