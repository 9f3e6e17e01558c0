"""Derive the product, outcome and review count of each collection run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    max_by,
    nullif,
    sort_array,
    struct,
    when,
)

from starsift.functions import paths, times
from starsift.operators import pages as page_ops
from starsift.operators.pages import DEFAULT_LAYOUT, PageLayout
from starsift.operators.skew import latest_per_group, with_previous

# Fallback product name prefix for URLs without a product. The run's start time is appended.
UNKNOWN_PRODUCT = "unknown-product-"


def with_product(runs: DataFrame) -> DataFrame:
    """Add ``product_name``, ``is_fallback`` and ``shop`` from a URL like /SHOP/PRODUCT/review."""
    slug = paths.extract_url_segment("url", 2)
    fallback = concat(lit(UNKNOWN_PRODUCT), times.compact_utc("started_at"))
    return runs.withColumns(
        {
            "product_name": coalesce(slug, fallback),
            "is_fallback": slug.isNull(),
            "shop": nullif(paths.extract_url_segment("url", 3), lit("")),
        }
    )


def with_review_count(runs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add the product columns and ``n_reviews``, each run's row count in ``reviews``."""
    counts = reviews.groupBy("run_id").agg(count("*").alias("n_reviews"))
    return with_product(runs).join(counts, "run_id", "left").fillna({"n_reviews": 0})


def get_latest_nonempty_runs(runs_with_counts: DataFrame) -> DataFrame:
    """Return each product's latest run that has reviews, from :func:`with_review_count` output."""
    nonempty_runs = runs_with_counts.filter(
        (col("n_reviews") > 0) & (col("product_name") != "")
    )
    latest_runs = latest_per_group(
        nonempty_runs, ["product_name"], ["started_at", "run_id"]
    )
    return latest_runs.select("product_name", "run_id", "n_reviews")


def classify_runs(
    runs: DataFrame, pages: DataFrame, layout: PageLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Classify each run's outcome as ``complete``, ``gaps``, ``broke_off`` or ``no_pages``."""
    is_unfinished = col("has_next") | (col("n_containers") == 0)
    run_stats = (
        page_ops.page_counts(pages, layout)
        .groupBy("run_id")
        .agg(
            count("*").alias("n_pages"),
            F.sum("n_new").alias("n_unique"),
            max_by(is_unfinished, "page_no").alias("broke_off"),
            ((F.min("page_no") != 1) | (F.max("page_no") != count("*"))).alias(
                "has_gaps"
            ),
        )
    )
    outcome = (
        when(col("n_pages") == 0, "no_pages")
        .when(col("broke_off"), "broke_off")
        .when(col("has_gaps"), "gaps")
        .otherwise("complete")
    )
    return (
        runs.join(run_stats, "run_id", "left")
        .fillna({"n_pages": 0, "n_unique": 0})
        .select("run_id", "n_pages", "n_unique", outcome.alias("outcome"))
    )


def product_shops(runs: DataFrame) -> DataFrame:
    """Map each product to the ``shop`` from its latest run that has one."""
    runs_with_shop = with_product(runs).filter(col("shop").isNotNull())
    return latest_per_group(
        runs_with_shop, ["product_name"], ["started_at", "run_id"]
    ).select("product_name", "shop")


def find_name_collisions(runs: DataFrame) -> DataFrame:
    """Find product names shared by multiple shops, whose runs overwrite the same file."""
    order = ["started_at", "run_id"]
    runs_with_shop = (
        with_product(runs)
        .filter((col("product_name") != "") & col("shop").isNotNull())
        .select("product_name", "shop", *order)
    )
    shop_stats = (
        with_previous(
            runs_with_shop, ["product_name"], order, col("shop"), "previous_shop"
        )
        .groupBy("product_name", "shop")
        .agg(
            count("*").alias("n_runs"),
            count_if(col("shop") != col("previous_shop")).alias("n_switches"),
            F.max(struct(*order)).alias("last_run"),
        )
    )
    return (
        shop_stats.groupBy("product_name")
        .agg(
            F.sum("n_runs").alias("n_runs"),
            count("*").alias("n_shops"),
            array_join(sort_array(collect_list("shop")), "/").alias("shops"),
            F.sum("n_switches").alias("n_switches"),
            max_by("shop", "last_run").alias("last_shop"),
        )
        .filter(col("n_shops") > 1)
    )
