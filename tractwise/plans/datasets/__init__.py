"""Pipelines that build the six published datasets from raw exports."""
