"""Runtime helpers for running safely on a cluster: reliable materialization and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from tractwise.functions.columns import quoted

T = TypeVar("T")

BROADCAST_LIMIT_SETTING = "spark.tractwise.maxBroadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_scratch_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tractwise-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the current scratch scope, or under the shared directory if there is none."""
    return f"{_scratch_scope_dir.get() or get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Create a directory for this thread's scratch paths and delete it on exit.

    Results needed after the block must be written to a path allocated before entering it.
    """
    scope_dir = spark._jvm.org.apache.hadoop.fs.Path(new_scratch_path(spark, "scope"))
    fs = scope_dir.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(scope_dir)
    token = _scratch_scope_dir.set(scope_dir.toString())
    try:
        yield
    finally:
        _scratch_scope_dir.reset(token)
        fs.delete(scope_dir, True)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint that survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch path as Parquet and read it back.

    Prefer this to :func:`materialize` when downstream steps benefit from column pruning, and for iterative joins: Spark
    knows the actual file sizes, whereas a checkpoint inherits size estimates that multiply with every iteration.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's ``spark.tractwise.maxBroadcastBytes`` (default: 64 MiB)."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` fits within the broadcast limit. This scans ``df``, so it should be cheap to read.

    The size is estimated as 8 bytes per row and per value, plus the byte length of each non-numeric value as a string.
    """
    non_numeric_cols = [
        quoted(field.name)
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    terms = [
        str(8 * (len(df.columns) + 1)),
        *(
            f"coalesce(octet_length(CAST({name} AS string)), 0)"
            for name in non_numeric_cols
        ),
    ]
    size_bytes = df.selectExpr(f"coalesce(sum({' + '.join(terms)}), 0)").first()[0]
    return size_bytes <= broadcast_limit(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` passes :func:`is_small`. Larger DataFrames fall back to a shuffle join."""
    return F.broadcast(df) if is_small(df) else df


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result, such as column labels, raising ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit:,} {description}.")
    return rows


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan, so it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently in the caller's scratch scope and return their results in order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
