"""Job that consolidates reviews from all sources, including overwritten files and aborted runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct

from starsift.functions import ratings, text
from starsift.operators import pages as page_ops
from starsift.operators import uploads as upload_ops
from starsift.operators.pages import DEFAULT_LAYOUT, PAGE_KEYS, PageLayout
from starsift.operators.runs import with_product
from starsift.operators.skew import join_lookup, filter_by_keys
from starsift.plans.summarize import ingest_uploads
from starsift.scratch import checkpoint
from starsift.sources import result_tables, storage

# Listed in order of precedence for occurrences with the same timestamp.
SOURCES = ("archive", "files", "pages")

_LINEAGE_COLUMNS = ("source", "id", "page_no", "position")
_REVIEWS_SCHEMA = (
    "product_name string, review_text string, rating int, first_seen timestamp,"
    " last_seen timestamp, n_archive bigint, n_files bigint, n_pages bigint"
)


def review_table(output: str) -> result_tables.UpsertTable:
    """Return the table of deduplicated reviews. Each run writes a full new generation of it."""
    location = f"{storage.absolute(output)}/reviews"
    keys = ("product_name", "review_text")
    return result_tables.UpsertTable(
        location, _REVIEWS_SCHEMA, keys, batches_per_generation=1
    )


def consolidate_reviews(
    archive: DataFrame,
    uploads: DataFrame,
    runs: DataFrame,
    pages: DataFrame,
    output: str,
    layout: PageLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Upsert one row per product and stripped review text, and return the table.

    Each row has the rating of its earliest occurrence, first and last seen timestamps, and a count
    per source. A rerun recomputes the counts from its inputs and retains stored reviews that are
    no longer in them. Invalid uploads, pages of unknown runs and occurrences without a product name
    are quarantined.
    """
    archive_and_files = _extract_from_archive(archive).union(
        _extract_from_files(uploads, output)
    )
    occurrences = checkpoint(
        archive_and_files.union(_extract_from_pages(runs, pages, output, layout))
    )
    is_unnamed = coalesce("product_name", lit("")) == ""
    result_tables.quarantine(
        occurrences.filter(is_unnamed), output, "sightings", *_LINEAGE_COLUMNS
    )
    merged = (
        occurrences.filter(~is_unnamed & col("review_text").isNotNull())
        .groupBy("product_name", "review_text")
        .agg(
            F.min(struct("seen_at", *_LINEAGE_COLUMNS, "rating")).rating.alias(
                "rating"
            ),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
            *(
                count_if(col("source") == source).alias(f"n_{source}")
                for source in SOURCES
            ),
        )
    )
    table = review_table(output)
    table.upsert(merged, table.next_batch_id())
    return table.read(archive.sparkSession)


def _extract_from_archive(archive: DataFrame) -> DataFrame:
    lineage_cols = (col("review_id"), lit(0), lit(0))
    rating = ratings.rating("star_rating")
    return _normalize_occurrences(
        archive, "archive", lineage_cols, "collected_at", rating
    ).distinct()


def _extract_from_files(uploads: DataFrame, output: str) -> DataFrame:
    valid_uploads = upload_ops.filter_valid(
        ingest_uploads(upload_ops.validate(uploads), output)
    )
    lineage_cols = (col("upload_id"), lit(0), col("record_no"))
    records = upload_ops.explode_review_records(valid_uploads)
    return _normalize_occurrences(
        records, "files", lineage_cols, "uploaded_at", ratings.rating("star_rating")
    )


def _extract_from_pages(
    runs: DataFrame, pages: DataFrame, output: str, layout: PageLayout
) -> DataFrame:
    run_products = with_product(runs).select("run_id", "product_name")
    unknown_run_ids = (
        pages.select("run_id").distinct().join(run_products, "run_id", "left_anti")
    )
    orphan_pages = filter_by_keys(pages, unknown_run_ids, "run_id").distinct()
    result_tables.quarantine(orphan_pages, output, "pages", *PAGE_KEYS)
    page_reviews = page_ops.containers(pages, layout).filter("is_review")
    product_reviews = join_lookup(page_reviews, run_products, ["run_id"], "inner")
    lineage_cols = (col("run_id"), col("page_no"), col("position"))
    return _normalize_occurrences(
        product_reviews, "pages", lineage_cols, "fetched_at", col("star_rating")
    ).distinct()


def _normalize_occurrences(
    df: DataFrame,
    source: str,
    lineage_cols: tuple[Column, ...],
    timestamp_col: str,
    rating: Column,
) -> DataFrame:
    return df.select(
        lit(source),
        *(column.cast("long") for column in lineage_cols),
        timestamp_col,
        "product_name",
        rating,
        text.strip("review_text"),
    ).toDF(*_LINEAGE_COLUMNS, "seen_at", "product_name", "rating", "review_text")
