"""Maintenance jobs for an existing summary store.

Documents are overwritten individually and never deleted, so an interrupted job loses no data.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starsift.functions import prompts
from starsift.operators import summaries as summary_ops
from starsift.operators.generation import Model
from starsift.plans.summarize import Summarizer, ingest_latest_files
from starsift.scratch import checkpoint
from starsift.sources import summary_files


def refresh_store(uploads: DataFrame, summarizer: Summarizer, store: str) -> DataFrame:
    """Summarise the uploads whose stored summary is stale or missing.

    Returns the flattened summary and ``action`` of every product with a valid upload. Summaries
    marked ``kept`` are neither rewritten nor sent to the model. Other summaries are not read.
    """
    files = ingest_latest_files(uploads, ["summary_path"], store)
    stored = _snapshot(summary_files.read_by_paths(files, store))
    pending_uploads = summary_ops.find_uploads_to_refresh(files, stored)
    refreshed = summarizer.of_uploads(pending_uploads).select(*stored.columns, "action")
    summary_files.write_to_store(refreshed, store)
    unchanged = stored.join(refreshed, "summary_path", "left_anti")
    return refreshed.unionByName(unchanged.withColumn("action", lit(summary_ops.KEPT)))


def repair_summaries(
    summaries: DataFrame, model: Model, store: str, now: datetime | None = None
) -> DataFrame:
    """Retry the failed pros and cons in flattened ``summaries`` and write all rows to ``store``.

    Returns one row per failed list. Keywords, other lists and the timestamps of summaries that
    weren't repaired are left unchanged.
    """
    retries, merged = _retry_and_merge(summaries, model, now)
    summary_files.write_to_store(merged, store)
    return retries


def repair_store(
    spark: SparkSession, model: Model, store: str, rescan: bool = False
) -> DataFrame:
    """Retry the pros and cons that contain only an API error, and rewrite the repaired files.

    ``store`` may also be a single bucket's folder, as written by the backfill and chain jobs. The
    returned ``summary_path`` is the file's path within it. ``rescan`` lists the folder to
    discover documents added by external writers.
    """
    files = summary_files.read_files(spark, store, rescan)
    stored = files.withColumnRenamed("path", "summary_path")
    has_failed = prompts.has_failed("summary.pros") | prompts.has_failed("summary.cons")
    retries, merged = _retry_and_merge(
        _snapshot(stored.filter(has_failed)), model, None
    )
    summary_files.write_files(merged.filter("repaired"), store, col("summary_path"))
    return retries


def _retry_and_merge(
    summaries: DataFrame, model: Model, now: datetime | None
) -> tuple[DataFrame, ...]:
    """Retry the failed lists; return the results and all summaries with those merged in."""
    retries = checkpoint(summary_ops.retry_failed(summaries, model))
    return retries, summary_ops.merge_repairs(
        summaries, retries, summary_ops.run_timestamp(now)
    )


def _snapshot(stored: DataFrame) -> DataFrame:
    """Flatten and checkpoint stored summaries to isolate them from subsequent writes."""
    return checkpoint(summary_files.flatten(stored))
