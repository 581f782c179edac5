"""Save and load fitted models so they can be reused on later crawls.

A model is stored as a Parquet table with one row per array. Pickle is not used, so loading cannot run arbitrary code.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Mapping
from dataclasses import is_dataclass
from typing import TypeVar, get_type_hints

import numpy as np
from pyspark.sql import SparkSession

from tractwise.llm.quality import QualityModel
from tractwise.llm.toxicity import ToxicityModel
from tractwise.llm.whitening import Whitening
from tractwise.runtime import collect_bounded, create_literal_table

Model = TypeVar("Model", QualityModel, ToxicityModel, Whitening)

_SCHEMA = "name string, content binary"
_MAX_ARRAYS = 100


def _serialize_arrays(name: str, obj: object) -> Iterator[tuple[str, bytes]]:
    if is_dataclass(obj):
        for field, value in vars(obj).items():
            yield from _serialize_arrays(f"{name}.{field}", value)
    else:
        buffer = io.BytesIO()
        np.save(buffer, obj, allow_pickle=False)
        yield name, buffer.getvalue()


def _deserialize_arrays(
    name: str, target_type: type, arrays: Mapping[str, bytes]
) -> object:
    if is_dataclass(target_type):
        return target_type(
            *(
                _deserialize_arrays(f"{name}.{field}", field_type, arrays)
                for field, field_type in get_type_hints(target_type).items()
            )
        )
    if name not in arrays:
        raise ValueError(f"The stored model has no {name}, only {sorted(arrays)}.")
    array = np.load(io.BytesIO(arrays[name]), allow_pickle=False)
    return array if target_type is np.ndarray else target_type(array)


def save_model(
    spark: SparkSession, path: str, model: QualityModel | ToxicityModel | Whitening
) -> None:
    """Write a model to any file system that Spark supports. The path must not already exist."""
    create_literal_table(
        spark, _serialize_arrays(type(model).__name__, model), _SCHEMA
    ).write.parquet(path)


def load_model(spark: SparkSession, path: str, model_class: type[Model]) -> Model:
    """Load a model that scores identically to the saved one. Raises ``ValueError`` if it is not a ``model_class``."""
    arrays = collect_bounded(
        spark.read.schema(_SCHEMA).parquet(path), _MAX_ARRAYS, "arrays of a model"
    )
    return _deserialize_arrays(model_class.__name__, model_class, dict(arrays))
