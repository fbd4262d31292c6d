"""Spark session configuration and concurrency helpers."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on a hot title key rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Keep the last value when a JSON object has duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loops and micro-batches repeat the same stages, so compile their generated code only once.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Late reports are never dropped, so streaming state is unbounded and is kept on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partitions are left to ``spark-submit``."""
    conf = DEFAULT_SPARK_CONF | (overrides or {})
    return SparkSession.builder.appName("reeltally").config(map=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the auto-broadcast threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return int(str(size_bytes)) <= conf.autoBroadcastJoinThreshold()


def can_split_skewed_joins(spark: SparkSession) -> bool:
    """Return whether AQE can detect and split skewed join partitions.

    Above 2,000 partitions, Spark reports average block sizes by default, which hides skew.
    """
    get_conf = spark.conf.get
    aqe_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    compression_threshold = int(
        get_conf("spark.shuffle.minNumPartitionsToHighlyCompress", "2000")
    )
    tracks_skewed_blocks = (
        float(get_conf("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0
    )
    has_accurate_sizes = (
        tracks_skewed_blocks or get_shuffle_partitions(spark) <= compression_threshold
    )
    return has_accurate_sizes and all(
        get_conf(key).lower() == "true" for key in aqe_keys
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Every action runs to completion even if another fails; the first failure is then raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
