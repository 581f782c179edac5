"""Test that approximate and model-based jobs stay within their error bounds on the generated tables."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.landed import (
    NET_INCOME,
    make_atlas_row,
    make_census_row,
    make_rent_row,
    write_tables,
)
from tests.support import assert_rows, data_dir, connect_duckdb
from tractwise.duckdb_sql import build_statement
from tractwise.plans.analysis.sketches import (
    approx_indicator_quantiles,
    approx_section_counts,
    estimate_section_counts,
    section_sketches,
)
from tractwise.plans.models.income import income_estimate_model
from tractwise.plans.models.rents import (
    rent_index_forecast,
    forecast_exponential_smoothing,
)
from tractwise.plans.models.typology import FEATURES, section_typology
from tractwise.sources.outputs import JobFolder
from tractwise.sources.tables import SCHEMAS, read_table


@pytest.fixture(scope="module")
def generated() -> str:
    return data_dir("sf0.1")


def run_duckdb_query(input_dir: str, name: str):
    return connect_duckdb(input_dir).sql(build_statement(name))


@pytest.mark.parametrize("tables", ["generated", "awkward_dir"])
def test_quantile_rank_error_is_within_half_percent(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    values_by_key = defaultdict(list)
    for indicator, year, _, value in run_duckdb_query(
        input_dir, "section_indicator_values"
    ).fetchall():
        values_by_key[indicator, year].append(value)
    rows = approx_indicator_quantiles(spark, input_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(group)) for key, group in values_by_key.items()
    )
    for indicator, year, section_count, *estimates in rows:
        group = np.array(values_by_key[indicator, year])
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in group
            assert (group < estimate).sum() <= (quantile + 0.005) * section_count + 1
            assert (group <= estimate).sum() >= (quantile - 0.005) * section_count - 1


def test_section_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    assert_rows(
        approx_section_counts(spark, awkward_dir),
        run_duckdb_query(awkward_dir, "exact_section_counts").fetchall(),
    )


def test_high_cardinality_section_counts_are_accurate_and_ignore_duplicates(spark):
    section_id = F.format_string("%010d", F.col("id") * 9973)
    atlas_df = spark.range(200_000).select(
        *(
            section_id.alias(name)
            for name in ("municipalities", "distritos", "secciones")
        ),
        F.lit(NET_INCOME).alias("indicator"),
        F.lit("2021").alias("periodo"),
        F.lit("1").alias("total"),
    )
    counts_df, counts_with_duplicates_df = (
        estimate_section_counts(section_sketches(df)).drop("figures")
        for df in (atlas_df, atlas_df.union(atlas_df).repartition(3))
    )
    assert counts_df.filter(
        "province_code IS NULL AND year IS NULL"
    ).first().sections == pytest.approx(200_000, rel=0.03)
    assert_rows(counts_with_duplicates_df, counts_df.collect())


def test_income_model_beats_mean_baseline_without_label_leakage(
    spark, generated, tmp_path
):
    scored_df = income_estimate_model(spark, generated, tmp_path / "out")
    inhabited_sections = (
        run_duckdb_query(generated, "inhabited_sections")
        .select("section_id, year, net_income")
        .fetchall()
    )
    assert_rows(
        scored_df.select("section_id", "year", "net_income"), inhabited_sections
    )
    scored_pdf = scored_df.toPandas()
    train = scored_pdf[scored_pdf.role == "train"]
    test = scored_pdf[scored_pdf.role == "test"]
    assert np.isfinite(scored_pdf.predicted).all() and (scored_pdf.predicted > 0).all()
    assert ((scored_pdf.role == "withheld") == scored_pdf.net_income.isna()).all()
    assert len(test) >= 200 and not set(test.section_id) & set(train.section_id)

    mae, baseline_mae = (
        (test.net_income - prediction).abs().mean()
        for prediction in (test.predicted, train.net_income.mean())
    )
    assert mae <= 0.7 * baseline_mae
    report_df = (
        JobFolder(spark, "income_estimate_model", tmp_path / "out")
        .report("errors")
        .read()
    )
    assert_rows(report_df, [(len(test), mae, baseline_mae, mae / baseline_mae)])

    is_test = F.substring("secciones", 1, 10).try_cast("bigint") % 7 == 0
    perturbed_df = read_table(spark, generated, "atlas_rows").withColumn(
        "total", F.when(is_test, "999.999").otherwise(F.col("total"))
    )
    perturbed_df.write.parquet(f"{tmp_path}/atlas_rows.parquet")
    read_table(spark, generated, "census_rows").repartition(3).write.parquet(
        f"{tmp_path}/census_rows.parquet"
    )
    prediction_cols = ["section_id", "year", "predicted"]
    assert_rows(
        income_estimate_model(spark, str(tmp_path)).select(prediction_cols),
        scored_df.select(prediction_cols).collect(),
    )


def test_income_model_handles_small_edge_case_input(spark, awkward_dir):
    scored_df = income_estimate_model(spark, awkward_dir)
    inhabited_sections = (
        run_duckdb_query(awkward_dir, "inhabited_sections")
        .select("section_id, year, net_income")
        .fetchall()
    )
    assert_rows(
        scored_df.filter("predicted BETWEEN 1 AND 1e6").select(
            "section_id", "year", "net_income"
        ),
        inhabited_sections,
    )


def test_income_model_predicts_constant_with_single_training_row(spark, tmp_path):
    section_ids = ["0801901001", "0801901002"]
    tables = {
        "atlas_rows": [make_atlas_row(section_ids[0], "9.000")],
        "census_rows": [
            make_census_row(section_id, "50") for section_id in section_ids
        ],
    }
    scored_df = income_estimate_model(spark, write_tables(tmp_path, **tables))
    assert_rows(
        scored_df.select("role", F.bround("predicted")),
        [("train", 9000.0), ("withheld", 9000.0)],
    )


def test_typology_clusters_are_compact_and_deterministic(
    spark, generated, tmp_path, configure
):
    atlas_pdf = (
        run_duckdb_query(generated, "atlas_lines")
        .filter("year = 2023 AND level = 'Sections'")
        .df()
    )
    features = atlas_pdf.pivot_table("value", "section_id", "indicator", "min")[
        list(FEATURES.values())
    ].dropna()
    clustered_df = section_typology(spark, generated, tmp_path)
    clustered_pdf = clustered_df.toPandas().set_index("section_id").loc[features.index]
    assert clustered_df.count() == len(features)

    z_scores = (features - features.mean()) / features.std(ddof=0)
    distances = np.linalg.norm(
        z_scores - z_scores.groupby(clustered_pdf.cluster).transform("mean"), axis=1
    )
    assert clustered_pdf.distance.to_numpy() == pytest.approx(distances)
    assert set(clustered_pdf.cluster) == set(range(6))
    assert (distances**2).sum() <= 0.35 * z_scores.size

    profiles_df = (
        JobFolder(spark, "section_typology", tmp_path)
        .table.read()
        .select("cluster", "sections", *FEATURES)
    )
    clusters = features.groupby(clustered_pdf.cluster)
    assert_rows(
        profiles_df,
        [
            (int(cluster_id), len(members), *members.mean())
            for cluster_id, members in clusters
        ],
    )
    configure("spark.sql.shuffle.partitions", 13)
    assert_rows(section_typology(spark, generated), clustered_df.collect())


def test_sections_with_equal_features_share_a_cluster(spark, tmp_path):
    rows = [
        make_atlas_row(f"080190100{n}", "0,1", 2023, indicator=name)
        for n in range(3)
        for name in FEATURES.values()
    ]
    clustered_df = section_typology(spark, write_tables(tmp_path, atlas_rows=rows))
    assert_rows(clustered_df, [(f"080190100{n}", 0, 0.0) for n in range(3)])


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_rent_forecast_beats_naive_baseline_without_lookahead(spark, tmp_path, scale):
    forecasts_df = rent_index_forecast(spark, data_dir(scale), tmp_path / "out")
    rents = {
        tuple(key): rent
        for *key, rent in run_duckdb_query(data_dir(scale), "district_rents").fetchall()
    }
    expected_rows = [
        (*key[:2], rent, rents.get((*key[:2], 2023)))
        for key, rent in rents.items()
        if key[2] == 2022 and rent
    ]
    assert_rows(forecasts_df.drop("forecast"), expected_rows)

    forecasts_pdf = forecasts_df.toPandas().dropna()
    mae, baseline_mae = (
        (forecasts_pdf.actual - prediction).abs().mean()
        for prediction in (forecasts_pdf.forecast, forecasts_pdf.last_index)
    )
    assert len(forecasts_pdf) >= 30 and mae <= 0.6 * baseline_mae
    report_df = (
        JobFolder(spark, "rent_index_forecast", tmp_path / "out")
        .report("errors")
        .read()
    )
    assert_rows(
        report_df, [(len(forecasts_pdf), mae, baseline_mae, mae / baseline_mae)]
    )

    history_df = read_table(spark, data_dir(scale), "rent_rows").filter(
        "periodo < '2023'"
    )
    history_df.write.parquet(f"{tmp_path}/rent_rows.parquet")
    assert_rows(
        rent_index_forecast(spark, str(tmp_path)).drop("actual"),
        forecasts_df.drop("actual").collect(),
    )


def test_rent_forecast_extrapolates_constant_growth_despite_gaps_and_duplicates(
    spark, tmp_path
):
    series = {2018: "7", 2020: "100", 2021: "110", 2022: "121"}
    growth_rows = [
        make_rent_row("0801901", total, year) for year, total in series.items()
    ]
    sparse_rows = [
        make_rent_row("0801902", "..", 2021),
        make_rent_row("0801902", "200"),
        make_rent_row("0801903", "0"),
        make_rent_row("0801904", "90", 2021),
    ]
    forecasts_df = rent_index_forecast(
        spark, write_tables(tmp_path, rent_rows=growth_rows * 2 + sparse_rows)
    )
    assert_rows(
        forecasts_df.select("district_code", F.bround("forecast", 2)),
        [("01", 133.1), ("02", 220.0)],
    )


def test_exponential_smoothing_tracks_trend_and_averages_noise():
    assert forecast_exponential_smoothing([]) == 0
    assert forecast_exponential_smoothing([1, 2, 3, 4]) == 4
    assert abs(forecast_exponential_smoothing([0, 1, -1, 1, -1, 1])) < 0.2


@pytest.mark.parametrize(
    "job",
    [
        income_estimate_model,
        section_typology,
        rent_index_forecast,
        approx_indicator_quantiles,
    ],
)
def test_empty_input_returns_empty_result(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path, **dict.fromkeys(SCHEMAS, []))).isEmpty()
