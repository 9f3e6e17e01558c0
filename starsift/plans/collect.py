"""Jobs that produce review files, from stored pages or from the review archive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from starsift.functions import ratings
from starsift.operators import pages as page_ops
from starsift.operators import runs as run_ops
from starsift.operators.pages import DEFAULT_LAYOUT, PageLayout
from starsift.operators.skew import (
    join_lookup,
    number_sorted_rows,
    sort_into_partitions,
)
from starsift.scratch import checkpoint
from starsift.sources import result_tables, review_files, storage
from starsift.sources.tables import require_columns


@dataclass(frozen=True)
class CollectionResult:
    """Output of :func:`collect_reviews`: one row per written file, and one per written review."""

    files: DataFrame
    reviews: DataFrame

    def numbered_reviews(self) -> DataFrame:
        """Return the reviews with ``review_no``, their position within their file."""
        return number_sorted_rows(self.reviews, ["product_name"], "review_no").select(
            "product_name",
            col("review_no").cast("int"),
            "run_id",
            "star_rating",
            "review_text",
        )


def collect_reviews(
    runs: DataFrame, pages: DataFrame, output: str, layout: PageLayout = DEFAULT_LAYOUT
) -> CollectionResult:
    """Write each product's review file from the latest run that found reviews for it.

    Reviews are deduplicated by text within each run, keeping the first. Empty runs don't overwrite
    existing files, and are recorded at :func:`empty_runs_location`.
    """
    run_reviews = checkpoint(
        page_ops.deduplicate_run_reviews(page_ops.containers(pages, layout))
    )
    runs_with_counts = checkpoint(run_ops.with_review_count(runs, run_reviews))
    files = run_ops.get_latest_nonempty_runs(runs_with_counts)
    latest_reviews = join_lookup(
        run_reviews, files.drop("n_reviews"), ["run_id"], "inner"
    )
    reviews = sort_into_partitions(
        latest_reviews, ["product_name"], ["page_no", "position"]
    )
    review_files.write_sorted(reviews, output)
    empty_runs = runs_with_counts.filter(col("n_reviews") == 0).select(
        *runs.columns, "product_name"
    )
    result_tables.append_new(empty_runs, empty_runs_location(output), ["run_id"])
    return CollectionResult(files, reviews)


def empty_runs_location(output: str) -> str:
    """Return the path of the table of runs that had no reviews at collection time."""
    return f"{storage.absolute(output)}/_reports/empty_runs"


def export_reviews(reviews: DataFrame, output: str) -> None:
    """Write the archive as one file per product, in arrival order, including duplicates."""
    valid_reviews = quarantine_unnamed_reviews(reviews, output)
    rated = valid_reviews.withColumn("star_rating", ratings.rating("star_rating"))
    # Duplicates can go in any order; a partition id tiebreaker spreads a hot review_id across tasks.
    salted = rated.withColumn("split", spark_partition_id())
    review_files.write(salted, output, order=["review_id", "split"])


def quarantine_unnamed_reviews(reviews: DataFrame, output: str) -> DataFrame:
    """Quarantine reviews without a product name, which map to no file, and return the rest."""
    require_columns(reviews, "review_id", "product_name", "star_rating", "review_text")
    is_unnamed = col("product_name").isNull() | (col("product_name") == "")
    if not reviews.filter(is_unnamed).isEmpty():
        result_tables.quarantine(
            reviews.filter(is_unnamed), output, "reviews", "review_id"
        )
    return reviews.filter(~is_unnamed)
