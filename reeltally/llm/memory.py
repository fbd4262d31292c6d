"""Helpers for limiting executor memory overhead from Arrow buffers and Python workers."""

import ctypes

import pyarrow as pa
from pyspark.sql import SparkSession

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Leaves headroom for the last row, so a batch fits the 4 MB buffers that the JVM pools and reuses.
_BATCH_BYTES = 15 << 18


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless a limit is already configured.

    Spark reads the setting only when a DataFrame is evaluated, so it is left set on the session.
    It does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS so that reused workers do not stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)
