"""Extract reviews from stored HTML pages.

Pages are parsed in the scan stage and deduplicated afterwards, so that only the small
parsed results are shuffled, never the raw HTML.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from starsift.functions import markup, ratings, text, times
from starsift.functions.markup import Selector
from starsift.operators.columns import (
    with_columns_evaluated_once,
    explode_with_position,
)
from starsift.operators.skew import with_running_total
from starsift.scratch import checkpoint

PAGE_KEYS = ("run_id", "page_no")


@dataclass(frozen=True)
class PageLayout:
    """Selectors for a review page. The defaults match the marketplace's current markup."""

    container: Selector = Selector("article", "class", "css-15m2bcr")
    text_paragraph: Selector = Selector("p", "data-unify", "Typography")
    text: Selector = Selector("span", "data-testid", "lblItemUlasan")
    rating: Selector = Selector("div", "data-testid", "icnStarRating")
    rating_attribute: str = "aria-label"
    next_button: Selector = Selector("button", "aria-label", "Laman berikutnya")


DEFAULT_LAYOUT = PageLayout()


def containers(pages: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Parse pages into one row per review container.

    A page without containers produces one row with a null ``position``. ``has_text`` and
    ``has_rating`` flag the elements present, ``is_review`` is true if both are, and
    ``has_next`` is true if the page has an enabled next-page button.
    """
    visible_pages = pages.withColumn("html", markup.strip_hidden_content("html"))
    visible_pages = visible_pages.withColumn(
        "button", markup.extract_first_tag("html", layout.next_button)
    )
    next_enabled = (
        col("button").isNotNull() & markup.attribute("button", "disabled").isNull()
    )
    exploded = explode_with_position(
        visible_pages.withColumn("has_next", next_enabled),
        markup.extract_all_inner_html("html", layout.container),
        "position",
        "container",
        keep_empty=True,
    )
    parsed = with_columns_evaluated_once(
        exploded,
        content=markup.extract_first_inner_html(
            "container", layout.text_paragraph, layout.text
        ),
        rating_tag=markup.extract_first_tag("container", layout.rating),
    ).withColumns(
        {
            "encoded": markup.strip_tags("content"),
            "label": markup.attribute("rating_tag", layout.rating_attribute),
        }
    )
    has_text = col("content").isNotNull()
    has_rating = col("rating_tag").isNotNull()
    return parsed.select(
        *pages.drop("html").columns,
        "has_next",
        "position",
        has_text.alias("has_text"),
        has_rating.alias("has_rating"),
        (has_text & has_rating).alias("is_review"),
        ratings.rating_from_label(markup.decode(col("label"))).alias("star_rating"),
        text.strip(markup.decode(col("encoded"))).alias("review_text"),
    )


def extract_reviews(pages: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Extract each review with its page and position, deduplicating pages stored more than once."""
    reviews = containers(pages, layout).filter("is_review")
    return reviews.select(
        *PAGE_KEYS, "position", "star_rating", "review_text"
    ).distinct()


def deduplicate_run_reviews(parsed_containers: DataFrame) -> DataFrame:
    """Keep the first review per run and text, in page order, from :func:`containers` output."""
    occurrence = struct("page_no", "position", "star_rating")
    return (
        parsed_containers.filter("is_review")
        .groupBy("run_id", "review_text")
        .agg(F.min(occurrence).alias("first"))
        .select("run_id", "first.*", "review_text")
    )


def page_counts(pages: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Return each page's ``has_next`` and counts of containers, reviews and texts new to its run."""
    parsed_containers = checkpoint(
        containers(pages, layout)
        .select(
            *PAGE_KEYS,
            "has_next",
            "position",
            when(col("is_review"), text.sha256_digest("review_text")).alias("text_id"),
        )
        .distinct()
    )
    page_totals = parsed_containers.groupBy(*PAGE_KEYS).agg(
        F.max("has_next").alias("has_next"),
        count("position").alias("n_containers"),
        count("text_id").alias("n_reviews"),
    )
    new_text_counts = (
        parsed_containers.filter(col("text_id").isNotNull())
        .groupBy("run_id", "text_id")
        .agg(F.min("page_no").alias("page_no"))
        .groupBy(*PAGE_KEYS)
        .agg(count("*").alias("n_new"))
    )
    return page_totals.join(new_text_counts, list(PAGE_KEYS), "left").fillna(
        {"n_new": 0}
    )


def page_progress(pages: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Return :func:`page_counts` with ``total_unique``, each run's running count of unique texts."""
    counts = page_counts(pages, layout).drop("has_next")
    return with_running_total(
        counts, ["run_id"], ["page_no"], col("n_new"), "total_unique"
    )


def selector_health(pages: DataFrame, layout: PageLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Count selector matches and misses per UTC day. A drop in matches signals a markup change."""
    is_container = col("position").isNotNull()
    is_review = col("is_review")
    container_cols = ["position", "has_text", "has_rating", "is_review", "star_rating"]
    return (
        containers(pages, layout)
        .select(
            *PAGE_KEYS,
            times.utc_date("fetched_at").alias("fetch_date"),
            *container_cols,
        )
        .distinct()
        .groupBy("fetch_date")
        .agg(
            count_if(~is_container | (col("position") == 1)).alias("n_pages"),
            count_if(~is_container).alias("n_blank_pages"),
            count_if(is_container).alias("n_containers"),
            _count_missing("has_text").alias("n_no_text"),
            _count_missing("has_rating").alias("n_no_rating"),
            count_if(is_review).alias("n_extracted"),
            count_if(is_review & col("star_rating").isNull()).alias("n_unreadable"),
        )
    )


def _count_missing(flag_col: str) -> Column:
    return count_if(col("position").isNotNull() & ~col(flag_col))
