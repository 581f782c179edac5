import io

import numpy as np
import pandas as pd

from tests.landed import write_export
from tests.support import assert_rows, count_rows_per_partition
from tractwise.sources.scans import PART_BYTES_SETTING, Dialect
from tractwise.sources.typed_scans import scan_typed


def test_infers_one_type_per_column_across_files(spark, tmp_path, every_route):
    write_export(
        tmp_path / "a.tsv", "Code;Year;Total", "28079;2021;12.340", "28080;2022;.."
    )
    write_export(tmp_path / "b.tsv", "Total;Code", "1.234,5;08019")
    df = scan_typed(spark, str(tmp_path), Dialect("\t", null_values=[".."])).select(
        "Code", "Year", "Total"
    )
    assert df.dtypes == [("Code", "string"), ("Year", "bigint"), ("Total", "double")]
    assert_rows(
        df, [("28079", 2021, 12340.0), ("28080", 2022, None), ("08019", None, 1234.5)]
    )


def test_overrides_types_by_name_or_position_and_captures_unparsed_values(spark, table):
    landed_df = table(
        "export_id bigint, content string",
        [(7, "a,b,c\n1,2,3\n4,x,5\n6,7,n.d.\n1,2,3,4")],
    )
    audit_columns = {
        "file_column": "file",
        "broken_column": "broken",
        "misfit_column": "misfits",
    }
    df = scan_typed(
        spark,
        landed_df,
        ",",
        kinds={0: "text", "b": "decimal_point"},
        tolerance=0.5,
        **audit_columns,
    )
    assert list(map(tuple, df.orderBy("a").collect())) == [
        ("7", None, None, None, ("1,2,3,4", "too_many_fields"), None),
        ("7", "1", 2.0, 3, None, None),
        ("7", "4", None, 5, None, {"b": "x"}),
        ("7", "6", 7.0, None, None, {"c": "n.d."}),
    ]


def test_large_file_is_parsed_in_parallel_and_types_match_pandas(
    spark, tmp_path, configure, many_partitions, no_broadcasts
):
    configure(PART_BYTES_SETTING, 1_000)
    numbers = np.random.default_rng(0).normal(size=2_000)
    columns = {
        "n": range(-5, 1_995),
        "x": numbers**9,
        "flag": numbers > 0,
        "name": [f"a, {x}" for x in numbers],
    }
    content = pd.DataFrame(columns).to_csv(index=False)
    (tmp_path / "large.csv").write_text(content)
    df = scan_typed(spark, str(tmp_path), ",")
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
    ]
    assert_rows(
        df,
        pd.read_csv(io.StringIO(content), float_precision="round_trip").values.tolist(),
    )
    assert max(count_rows_per_partition(df)) < 2_000 / 2.5
