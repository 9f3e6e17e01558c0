"""Input loaders shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.generation import RecordedModel
from starsift.sources import summary_files, tables


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review archive, repartitioned as needed for text processing."""
    return _load_repartitioned(spark, data_dir, tables.RAW_REVIEWS)


def load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored pages, repartitioned as needed for parsing."""
    return _load_repartitioned(spark, data_dir, tables.REVIEW_PAGES)


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded files, repartitioned as needed for parsing."""
    return _load_repartitioned(spark, data_dir, tables.RAW_FILES)


def load_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the storage notifications, repartitioned as needed for parsing."""
    return _load_repartitioned(spark, data_dir, tables.NOTIFICATIONS)


def load_stored_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and flatten the stored summaries."""
    return summary_files.flatten(
        _load_repartitioned(spark, data_dir, tables.STORED_SUMMARIES)
    )


def load_stream(spark: SparkSession, data_dir: str, table: tables.Table) -> DataFrame:
    """Load a table as a stream, repartitioned as needed for parsing."""
    return tables.repartition_if_needed(
        table.load_stream(spark, data_dir), backlog=table.load(spark, data_dir)
    )


def load_recorded_model(
    spark: SparkSession, data_dir: str, skip_failures: bool = False
) -> RecordedModel:
    """Return a model that replays logged responses."""
    return RecordedModel(tables.MODEL_REPLIES.load(spark, data_dir), skip_failures)


def _load_repartitioned(
    spark: SparkSession, data_dir: str, table: tables.Table
) -> DataFrame:
    return tables.repartition_if_needed(table.load(spark, data_dir))
