"""Batch and streaming readers for the Parquet input tables, with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor
from pyspark.sql.types import StructType

# Adjacent rows often share a product, so keeping them together improves partial aggregation.
_REPARTITION_CHUNK_ROWS = 64


@dataclass(frozen=True)
class Table:
    """An input table, stored as a single Parquet file or a folder of them."""

    name: str
    schema: str

    def location(self, data_dir: str) -> str:
        """Return the table's location under ``data_dir``."""
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        """Read the table at ``location``, raising if a declared column is missing."""
        require_columns(
            spark.read.parquet(location), *StructType.fromDDL(self.schema).names
        )
        return spark.read.schema(self.schema).parquet(location)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from its location under ``data_dir``."""
        return spark.read.schema(self.schema).parquet(self.location(data_dir))

    def read_stream(
        self, spark: SparkSession, location: str, **options: object
    ) -> DataFrame:
        """Stream the table's files as they arrive, passing ``options`` to Spark's file source."""
        # The file source rejects a single file path, but accepts a glob that matches one.
        parent, slash, name = location.rstrip("/").rpartition("/")
        reader = spark.readStream.schema(self.schema).options(**options)
        return reader.parquet(f"{parent}{slash}{{{name}}}")

    def load_stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Stream the table from its location under ``data_dir``."""
        return self.read_stream(spark, self.location(data_dir))


RAW_REVIEWS = Table(
    "raw_reviews",
    "review_id bigint, product_name string, collected_at timestamp, star_rating string,"
    " review_text string",
)
RAW_FILES = Table(
    "raw_files",
    "upload_id bigint, bucket_name string, object_key string, uploaded_at timestamp, body string",
)
NOTIFICATIONS = Table(
    "notifications", "delivery_id bigint, received_at timestamp, payload string"
)
SCRAPE_RUNS = Table("scrape_runs", "run_id bigint, url string, started_at timestamp")
REVIEW_PAGES = Table(
    "review_pages", "run_id bigint, page_no bigint, fetched_at timestamp, html string"
)
MODEL_REPLIES = Table(
    "model_replies",
    "call_id bigint, product_name string, category string, called_at timestamp, latency_ms int,"
    " response_text string, error_message string",
)
STORED_SUMMARIES = Table(
    "stored_summaries",
    "summary_path string, product_name string, last_updated_utc string,"
    " generation_inputs struct<positive_keywords: array<string>,"
    " negative_keywords: array<string>, neutral_keywords: array<string>>,"
    " summary struct<pros: array<string>, cons: array<string>>",
)
STOP_LISTS = Table("stop_words", "list_name string, word string")

ALL_TABLES = (
    RAW_REVIEWS,
    RAW_FILES,
    NOTIFICATIONS,
    SCRAPE_RUNS,
    REVIEW_PAGES,
    MODEL_REPLIES,
    STORED_SUMMARIES,
    STOP_LISTS,
)


def require_columns(df: DataFrame, *columns: str) -> None:
    """Fail fast if ``df`` is missing any of the required columns."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"The input lacks the columns {missing}; it has {df.columns}.")


def repartition_if_needed(df: DataFrame, backlog: DataFrame | None = None) -> DataFrame:
    """Repartition a Parquet scan across all cores if it would leave at least half of them idle.

    The shuffle pays off before text processing, which is far more expensive. Large tables already
    have enough splits and are returned unchanged. For a stream, the partition count is taken from
    a batch scan of its ``backlog``.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if backlog is None else backlog).rdd.getNumPartitions()
    if 2 * num_partitions > parallelism:
        return df
    partition_id = (
        floor(col("_metadata.row_index") / _REPARTITION_CHUNK_ROWS) % parallelism
    )
    return df.repartitionById(parallelism, partition_id.cast("int"))
