"""Queries that turn scrape runs and their stored pages into review files."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import pages, runs
from starsift.plans import collect, consolidate
from starsift.queries import inputs
from starsift.queries.sql_parts import (
    COLLECTED,
    PAGES,
    RUNS,
    UPLOADS,
    rated_cte,
    strip_sql,
    to_utc_sql,
)
from starsift.scratch import new_folder
from starsift.sources import review_files
from starsift.sources.tables import RAW_REVIEWS, SCRAPE_RUNS


def url_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the product and shop from each scrape run's URL."""
    run_products = runs.with_product(SCRAPE_RUNS.load(spark, data_dir))
    return run_products.select("run_id", "product_name", "is_fallback", "shop")


URL_PRODUCT_SQL = (
    f"WITH {RUNS} SELECT run_id, product_name, is_fallback, shop FROM runs"
)


def slug_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product names shared by different shops, whose runs overwrite each other's files."""
    return runs.find_name_collisions(SCRAPE_RUNS.load(spark, data_dir))


SLUG_COLLISIONS_SQL = f"""
WITH {RUNS},
named AS (
    SELECT *, lag(shop) OVER (PARTITION BY product_name ORDER BY started_at, run_id) AS before
    FROM runs WHERE product_name <> '' AND shop IS NOT NULL)
SELECT product_name, count(*) AS n_runs, count(DISTINCT shop) AS n_shops,
    string_agg(DISTINCT shop, '/' ORDER BY shop) AS shops,
    count(*) FILTER (shop <> before) AS n_switches,
    last(shop ORDER BY started_at, run_id) AS last_shop
FROM named GROUP BY 1 HAVING n_shops > 1"""


def page_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text and star rating of every review on the stored pages."""
    return pages.extract_reviews(inputs.load_pages(spark, data_dir))


PAGE_REVIEWS_SQL = f"WITH {PAGES} SELECT * FROM shown"


def page_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count containers and new reviews per page, with a running total of distinct reviews."""
    return pages.page_progress(inputs.load_pages(spark, data_dir))


PAGE_STATS_SQL = f"""
WITH {PAGES},
counted AS (
    SELECT run_id, page_no, len(articles) AS n_containers,
        (SELECT count(*) FROM shown s WHERE s.run_id = p.run_id AND s.page_no = p.page_no)
            AS n_reviews,
        (SELECT count(*) FROM first_shown s WHERE s.run_id = p.run_id AND s.page_no = p.page_no)
            AS n_new
    FROM seen_pages p)
SELECT *, (sum(n_new) OVER (PARTITION BY run_id ORDER BY page_no))::BIGINT AS total_unique
FROM counted"""


def scrape_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify scrape runs by whether they completed or ended with partial results."""
    return runs.classify_runs(
        SCRAPE_RUNS.load(spark, data_dir), inputs.load_pages(spark, data_dir)
    )


SCRAPE_RUN_OUTCOMES_SQL = f"""
WITH {PAGES},
buttons AS (
    SELECT *, regexp_extract(html, '<button[^>]* aria-label="Laman berikutnya"[^>]*>') AS button,
        len(articles) = 0 OR (button <> '' AND NOT regexp_matches(
            regexp_replace(button, '"[^"]*"', '', 'g'), ' disabled[ =>]')) AS unfinished
    FROM seen_pages)
SELECT run_id, count(page_no) AS n_pages,
    (SELECT count(*) FROM first_shown s WHERE s.run_id = r.run_id) AS n_unique,
    CASE WHEN n_pages = 0 THEN 'no_pages'
         WHEN last(unfinished ORDER BY page_no) THEN 'broke_off'
         WHEN list(page_no ORDER BY page_no) <> range(1, n_pages + 1) THEN 'gaps'
         ELSE 'complete' END AS outcome
FROM scrape_runs r LEFT JOIN buttons USING (run_id) GROUP BY run_id"""


def markup_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily selector coverage of the stored markup."""
    return pages.selector_health(inputs.load_pages(spark, data_dir))


MARKUP_HEALTH_SQL = f"""
WITH {PAGES}
SELECT {to_utc_sql("fetched_at")}::DATE AS fetch_date,
    count(DISTINCT (run_id, page_no)) AS n_pages,
    count(*) FILTER (position IS NULL) AS n_blank_pages,
    count(position) AS n_containers,
    n_containers - count(content) AS n_no_text,
    n_containers - count(rating_tag) AS n_no_rating,
    count(content || rating_tag) AS n_extracted,
    count(content || rating_tag) FILTER (star_rating IS NULL) AS n_unreadable
FROM seen_pages LEFT JOIN containers USING (run_id, page_no) GROUP BY 1"""


def collect_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one deduplicated review file per product from the pages; return their reviews."""
    collection = collect.collect_reviews(
        SCRAPE_RUNS.load(spark, data_dir),
        inputs.load_pages(spark, data_dir),
        new_folder(spark, "collected"),
    )
    return collection.numbered_reviews()


COLLECT_REVIEWS_JOB_SQL = f"WITH {COLLECTED} SELECT * FROM collected"


def consolidate_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archive, uploads and pages into one deduplicated review table and return it."""
    return consolidate.consolidate_reviews(
        RAW_REVIEWS.load(spark, data_dir),
        inputs.uploads(spark, data_dir),
        SCRAPE_RUNS.load(spark, data_dir),
        inputs.load_pages(spark, data_dir),
        new_folder(spark, "consolidated"),
    )


CONSOLIDATE_REVIEWS_JOB_SQL = f"""
WITH {RUNS}, {PAGES}, {UPLOADS},
sightings(source, place, seen_at, product_name, star_rating, review_text) AS (
    SELECT DISTINCT 1, [review_id], collected_at, product_name, star_rating, review_text
    FROM raw_reviews
    UNION ALL
    SELECT 2, [upload_id, record_no], uploaded_at, product_name, star_rating, review_text
    FROM usable_records
    UNION ALL
    SELECT 3, [run_id, page_no, position], fetched_at, product_name, star_rating, review_text
    FROM shown JOIN seen_pages USING (run_id, page_no) JOIN runs USING (run_id)),
{rated_cte("sightings")}
SELECT product_name, {strip_sql("review_text")} AS review_text,
    first(rating ORDER BY seen_at, source, place) AS rating,
    min(seen_at) AS first_seen, max(seen_at) AS last_seen,
    count(*) FILTER (source = 1) AS n_archive, count(*) FILTER (source = 2) AS n_files,
    count(*) FILTER (source = 3) AS n_pages
FROM rated WHERE product_name <> '' AND review_text IS NOT NULL GROUP BY 1, 2"""


def write_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the review archive as one JSON file per product, then read the files back."""
    output = new_folder(spark, "exported")
    collect.export_reviews(RAW_REVIEWS.load(spark, data_dir), output)
    return review_files.read_written(spark, output)


WRITE_REVIEW_FILES_SQL = f"""
WITH {rated_cte("raw_reviews")}
SELECT product_name, row_number() OVER (PARTITION BY product_name ORDER BY review_id) AS record_no,
    rating AS star_rating, review_text
FROM rated WHERE product_name <> ''"""
