"""Entry points for building and loading the six datasets."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.operators.stacking import union_tagged
from tractwise.plans.datasets.atlas import ATLAS
from tractwise.plans.datasets.census import CENSUS
from tractwise.plans.datasets.consumer_prices import CONSUMER_PRICES
from tractwise.plans.datasets.dataset import Dataset
from tractwise.plans.datasets.house_prices import HOUSE_PRICES
from tractwise.plans.datasets.register import REGISTER
from tractwise.plans.datasets.rents import RENTS, parse_rent_lines
from tractwise.runtime import run_concurrently, new_scratch_path
from tractwise.sources.outputs import JobFolder
from tractwise.sources.tables import read_table

DATASETS = {
    dataset.name: dataset
    for dataset in (ATLAS, CENSUS, HOUSE_PRICES, RENTS, CONSUMER_PRICES, REGISTER)
}


def _get_dataset(name: str) -> Dataset:
    if name not in DATASETS:
        raise ValueError(f"Unknown dataset {name!r}; choose from {list(DATASETS)}.")
    return DATASETS[name]


def build_datasets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    names: Iterable[str] | None = None,
    rebuild: bool = False,
) -> dict[str, bool]:
    """Build the named datasets (all by default) concurrently, each in its own subdirectory of ``output_dir``.

    Complete datasets are skipped, so an interrupted run can be safely restarted. With ``rebuild`` they are rebuilt,
    and the previous version stays readable until the rebuild succeeds. Returns whether each dataset was reused.
    """
    selected = DATASETS.values() if names is None else map(_get_dataset, names)
    outputs = {
        dataset.name: JobFolder(spark, dataset.name, output_dir) for dataset in selected
    }
    reused = {
        name: not rebuild and output.table.is_complete()
        for name, output in outputs.items()
    }
    tasks = [
        partial(DATASETS[name].build, spark, input_dir, outputs[name])
        for name in outputs
        if not reused[name]
    ]
    run_concurrently(spark, tasks)
    return reused


def load_dataset(
    spark: SparkSession, name: str, input_dir: str, output_dir: str, **options
) -> dict[str, DataFrame]:
    """Return a dataset as one wide table per level, building it first if it is not already stored.

    The atlas takes the options ``municipality_code`` and ``english``.
    """
    dataset = _get_dataset(name)
    return dataset.levels(dataset.stored(spark, input_dir, output_dir), **options)


def summarise_datasets(
    spark: SparkSession, output_dir: str, reused: Mapping[str, bool]
) -> DataFrame:
    """Return the stored observation count, year range and reuse flag for each dataset in a run."""

    def summarise(name: str) -> DataFrame:
        rows = DATASETS[name].rows(JobFolder(spark, name, output_dir).table)
        year = F.col("year") if "year" in rows.columns else F.year("date_start")
        return rows.agg(
            F.count("*").alias("result_rows"),
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            F.lit(reused[name]).alias("reused"),
        )

    summaries = run_concurrently(spark, [partial(summarise, name) for name in reused])
    return union_tagged(dict(zip(reused, summaries)), "dataset")


def build_all_datasets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Simulate recovery from an interrupted build in a scratch directory, and summarise the stored datasets.

    The first run completes three datasets and stops during the fourth, the rent index, with only its district lines
    staged. The second run must reuse those three, ignore the partially written files and build the rest.
    """
    output_dir = new_scratch_path(spark, "datasets")
    build_datasets(
        spark, input_dir, output_dir, [ATLAS.name, CENSUS.name, HOUSE_PRICES.name]
    )
    JobFolder(spark, RENTS.name, output_dir).table.stage(
        parse_rent_lines(read_table(spark, input_dir, "rent_rows")), "tsv"
    )
    return summarise_datasets(
        spark, output_dir, build_datasets(spark, input_dir, output_dir)
    )
