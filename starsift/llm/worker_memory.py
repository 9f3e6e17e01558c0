"""Limit executor memory overhead from off-heap Arrow buffers and Python workers."""

import ctypes
import sys

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless a limit is already configured.

    Each task holds two copies of its batch off-heap and a third in its Python worker. Spark only
    reads the setting at execution time, so it is left set on the session.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, ARROW_BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory to the operating system.

    Spark reuses Python workers, whose allocators would otherwise retain the peak memory of the
    largest task indefinitely.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
