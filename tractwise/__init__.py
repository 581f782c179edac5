"""Tractwise turns official-statistics exports and city open data into analysis-ready Spark tables."""

from tractwise.plans.datasets.build import DATASETS, build_datasets, load_dataset
from tractwise.session import build_session

__all__ = ["DATASETS", "build_datasets", "build_session", "load_dataset"]
