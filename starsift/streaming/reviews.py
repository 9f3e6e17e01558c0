"""Streaming views over pages, uploads and archived reviews."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, window

from starsift.functions.ratings import NEGATIVE, has_sentiment
from starsift.operators import keywords as keyword_ops
from starsift.operators import pages as page_ops
from starsift.operators import uploads as upload_ops
from starsift.operators.uploads import OBJECT_KEYS, UPLOAD_ORDER
from starsift.operators.words import PRODUCT_SENTIMENT_KEYS, count_words, with_sentiment
from starsift.plans.summarize import ingest_latest_files
from starsift.sources.result_tables import TotalsTable, UpsertTable
from starsift.streaming.copies import deduplicate_stream
from starsift.streaming.views import LiveView


@dataclass
class CollectedReviews(LiveView):
    """Deduplicated reviews per run. The earliest page's row is kept, even if it arrives late."""

    schema = "run_id bigint, page_no bigint, position int, star_rating int, review_text string"
    keys = ("run_id", "review_text")

    layout: page_ops.PageLayout = page_ops.DEFAULT_LAYOUT

    def changes(self, pages: DataFrame) -> DataFrame:
        return page_ops.deduplicate_run_reviews(page_ops.containers(pages, self.layout))


class CurrentReviews(LiveView):
    """Records from the latest valid upload of each review file.

    Each file is stored as a single row, as uploaded, so a new version replaces all its records
    atomically. The current version is determined by upload time, not arrival order.
    """

    schema = (
        "bucket_name string, object_key string, uploaded_at timestamp, upload_id bigint,"
        " product_name string, records array<struct<star_rating: string, review_text: string>>"
    )
    keys = OBJECT_KEYS

    @cached_property
    def table(self) -> UpsertTable:
        return UpsertTable(
            f"{self.output}/table", self.schema, self.keys, newest=UPLOAD_ORDER
        )

    def changes(self, uploads: DataFrame) -> DataFrame:
        return uploads

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            ingest_latest_files(batch_df, self.keys, self.output), batch_id
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return with_sentiment(
            upload_ops.explode_review_records(self.table.read(spark))
        ).select(
            *OBJECT_KEYS,
            "record_no",
            "upload_id",
            "product_name",
            "review_text",
            "sentiment",
        )


class CurrentKeywords(LiveView):
    """Keyword lists per product and sentiment, from a table of running word counts.

    The counts are not also kept in Spark's state store, which would grow as large as the table.
    """

    schema = "product_name string, sentiment string, word string, n bigint"
    keys = (*PRODUCT_SENTIMENT_KEYS, "word")

    @cached_property
    def table(self) -> TotalsTable:
        return TotalsTable(f"{self.output}/table", self.schema, self.keys)

    def changes(self, reviews: DataFrame) -> DataFrame:
        return reviews.select("product_name", "star_rating", "review_text")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Sorted counts compress much better, both in the table and during the shuffle.
        self.table.upsert(
            count_words(batch_df).sortWithinPartitions(*self.keys), batch_id
        )

    def read(self, spark: SparkSession) -> DataFrame:
        def build_keyword_lists(counts: DataFrame) -> DataFrame:
            return keyword_ops.concat_keyword_lists(
                keyword_ops.filter_by_max_count(counts)
            )

        return self.table.report(
            spark, PRODUCT_SENTIMENT_KEYS, "word", build_keyword_lists
        )


@dataclass
class NegativeAlerts(LiveView):
    """Alerts for 7-day sliding windows in which at least half of a product's reviews are negative.

    A window needs at least ``min_reviews`` reviews. Every window that meets this minimum is
    stored, so that later reviews can retract its alert.
    """

    schema = (
        "product_name string, window_start timestamp, n_reviews bigint, n_negative bigint,"
        " is_raised boolean"
    )
    keys = ("product_name", "window_start")

    min_reviews: int = 10

    def changes(self, reviews: DataFrame) -> DataFrame:
        sliding_window = window("collected_at", "7 days", "1 day")
        labelled = with_sentiment(reviews).select(
            "review_id", "collected_at", *PRODUCT_SENTIMENT_KEYS
        )
        return (
            deduplicate_stream(labelled, "review_id")
            .groupBy("product_name", sliding_window.start.alias("window_start"))
            .agg(
                count("*").alias("n_reviews"),
                count_if(has_sentiment(NEGATIVE)).alias("n_negative"),
            )
            .filter(col("n_reviews") >= self.min_reviews)
            .withColumn("is_raised", 2 * col("n_negative") >= col("n_reviews"))
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark).filter("is_raised").drop("is_raised")
