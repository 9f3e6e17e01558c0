"""SparkSession builder and the recommended settings for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Performance and housekeeping settings only; none of them affects results.
RECOMMENDED_SETTINGS = {
    "spark.app.name": "starsift",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Split skewed join partitions, even if it requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Apply top-k limits in each task before the shuffle, even for large k.
    "spark.sql.optimizer.windowGroupLimitThreshold": "100000",
    # Keep checkpoints small and fast to write, and clean them up once unreferenced.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A task counts far more words than Spark's small first-level hash map holds, and collects
    # far more keyword lists than the default threshold (128) for sort-based aggregation.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # Every micro-batch runs the same stages, so cache and reuse their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.config(map=merged_settings).getOrCreate()
