"""Spark session creation and configuration."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

# Deduplication state grows with the log, so keep it on disk instead of on the JVM heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Split skewed join partitions even if that introduces an extra shuffle downstream.
SKEW_JOIN_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# Let adaptive query execution choose the partitioning of cached aggregates, as it does for uncached ones.
ADAPTIVE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    **SKEW_JOIN_CONF,
    # Above 2,000 partitions Spark reports shuffle blocks by their mean size, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    **ROCKSDB_STATE_CONF,
    # Capturing the Python call site of each column expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "grantline", overrides: dict[str, str] | None = None
) -> SparkSession:
    """The session for a job. Master, memory and ``spark.checkpoint.dir`` are left to the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SPARK_CONF | (overrides or {}))
        .getOrCreate()
    )


@contextmanager
def setting(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Override session config for work started inside the block, then restore or unset each key on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
