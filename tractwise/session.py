"""SparkSession builder and default configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Performance tuning only: job results do not depend on these settings.
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.ui.explainMode": "simple",
}

# Use RocksDB because streaming state grows with the number of places and would not fit in the executor heap.
_CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Use smaller partitions: local inputs compress to a few megabytes, which Spark would otherwise process on one core.
_LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    # Listing local directories on the driver is faster than scheduling a task for each.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if ``local_cores`` is set and on the ``spark-submit`` master otherwise."""
    builder = SparkSession.builder.appName("tractwise").config(map=_SETTINGS)
    if local_cores is None:
        builder = builder.config(map=_CLUSTER_SETTINGS)
    else:
        builder = builder.master(f"local[{local_cores}]").config(map=_LOCAL_SETTINGS)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=dict(settings or {})).getOrCreate()
