"""Queries for prompts, model replies and the jobs that write summaries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, size

from starsift.functions import prompts
from starsift.functions.prompts import ERROR_PREFIX, PROMPT_TEMPLATE
from starsift.operators import generation, layering, summaries, uploads
from starsift.operators.generation import REQUEST_KEY, LiveModel
from starsift.operators.offline_model import list_keywords
from starsift.operators.skew import latest_per_group
from starsift.plans import maintain, summarize
from starsift.plans.summarize import Summarizer
from starsift.queries import inputs
from starsift.queries.keywords import keywords_capped
from starsift.queries.sql_parts import (
    ANSWERS,
    COLLECTED,
    PROMPT_WORDS,
    REPLIES,
    STORED,
    UPLOADS,
    drop_nulls_sql,
    summaries_cte,
)
from starsift.scratch import checkpoint, new_folder
from starsift.sources import summary_files
from starsift.sources.summary_files import KEYWORD_LISTS, LINE_LISTS
from starsift.sources.tables import (
    MODEL_REPLIES,
    RAW_REVIEWS,
    SCRAPE_RUNS,
    repartition_if_needed,
)


def summary_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Pros and Cons prompts for each product."""
    return generation.build_requests(keywords_capped(spark, data_dir))


SUMMARY_PROMPTS_SQL = f"""
WITH {PROMPT_WORDS}
SELECT product_name, category, count(*) AS n_keywords,
    printf('{PROMPT_TEMPLATE}', category, string_agg(word, ', ' ORDER BY word), upper(category))
        AS prompt
FROM prompt_words GROUP BY 1, 2"""


def reply_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each logged reply into summary lines; a failed call yields an error line."""
    replies = MODEL_REPLIES.load(spark, data_dir)
    calls = replies.select("call_id", "response_text", "error_message").distinct()
    return generation.explode_summary_lines(calls, "call_id")


REPLY_LINES_SQL = f"""
WITH {REPLIES}
SELECT call_id, generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line, failed
FROM replies"""


def enrich_requests(
    spark: SparkSession, data_dir: str, generate: Callable[[str], str] | None = None
) -> DataFrame:
    """Return each request's reply lines from ``generate`` if given, else from recorded replies."""
    model = (
        LiveModel(generate) if generate else inputs.load_recorded_model(spark, data_dir)
    )
    return generation.explode_summary_lines(
        model.answer(summary_prompts(spark, data_dir)), *REQUEST_KEY
    )


ENRICH_REQUESTS_SQL = f"""
WITH {PROMPT_WORDS}, {ANSWERS},
answered AS (
    SELECT product_name, category, coalesce(lines, ['{ERROR_PREFIX}no reply']) AS lines,
        coalesce(failed, true) AS failed
    FROM (SELECT DISTINCT product_name, category FROM prompt_words)
    LEFT JOIN answers USING (product_name, category))
SELECT product_name, category, generate_subscripts(lines, 1)::INTEGER AS line_no,
    unnest(lines) AS line, failed
FROM answered"""


def generate_pros_cons(
    spark: SparkSession, data_dir: str, generate: Callable[[str], str] = list_keywords
) -> DataFrame:
    """Produce each product's pros and cons with ``generate`` (default: the offline generator)."""
    replies = generation.with_summary_lines(
        LiveModel(generate).answer(summary_prompts(spark, data_dir))
    )
    summary_text = prompts.join_lines("lines").alias("summary_text")
    return replies.select(*REQUEST_KEY, "n_keywords", "failed", summary_text)


def layered_summaries(
    spark: SparkSession, data_dir: str, generate: Callable[[str], str] = list_keywords
) -> DataFrame:
    """Summarize keyword lists too long for one prompt in batches, then merge the results."""
    return layering.summarize_hierarchically(
        keywords_capped(spark, data_dir), LiveModel(generate)
    )


def summarize_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a summary for each product in the review archive."""
    validated_reviews = RAW_REVIEWS.read(spark, RAW_REVIEWS.location(data_dir))
    summaries_df = summarize.summarize_archive(
        repartition_if_needed(validated_reviews),
        Summarizer(inputs.load_recorded_model(spark, data_dir)),
        new_folder(spark, "backfill"),
    )
    return summaries.format_report(summaries_df, "product_name", "n_reviews")


SUMMARIZE_REVIEWS_JOB_SQL = f"""
WITH {summaries_cte("raw_reviews", "product_name")} SELECT * FROM summaries WHERE product_name <> ''"""


def summary_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: build the JSON summary of each product's latest valid upload, as of upload time."""
    valid_uploads = uploads.filter_valid(
        uploads.validate(inputs.uploads(spark, data_dir))
    )
    latest_uploads = checkpoint(
        latest_per_group(valid_uploads, ["summary_path"], uploads.UPLOAD_ORDER)
    )
    model = inputs.load_recorded_model(spark, data_dir)
    summaries_df = summaries.with_pros_and_cons(
        uploads.with_keywords(latest_uploads), model
    )
    documents = summary_files.with_document(
        summaries.with_last_updated(summaries_df, col("uploaded_at"))
    )
    return documents.select("summary_path", "upload_id", "document")


def summarize_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a summary of each product's latest valid upload."""
    summaries_df = summarize.summarize_files(
        inputs.uploads(spark, data_dir),
        Summarizer(inputs.load_recorded_model(spark, data_dir)),
        new_folder(spark, "store"),
    )
    return summaries.format_report(
        summaries_df, "summary_path", "product_name", "upload_id", "n_reviews"
    )


SUMMARIZE_FILES_JOB_SQL = f"""
WITH {UPLOADS}, {summaries_cte("usable_records", "upload_id")}
SELECT summary_path, product_name, summaries.* FROM newest JOIN summaries USING (upload_id)"""


def pages_to_summaries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from stored pages through review files and return the summaries."""
    summaries_df = summarize.summarize_pages(
        SCRAPE_RUNS.load(spark, data_dir),
        inputs.load_pages(spark, data_dir),
        Summarizer(inputs.load_recorded_model(spark, data_dir)),
        new_folder(spark, "chain"),
    )
    return summaries.format_report(summaries_df, "product_name", "run_id", "n_reviews")


PAGES_TO_SUMMARIES_JOB_SQL = f"""
WITH {COLLECTED}, {summaries_cte("collected", "run_id")}
SELECT product_name, summaries.* FROM suppliers JOIN summaries USING (run_id)"""


def refresh_summaries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert summaries of newer uploads into the existing store and return its full contents."""
    store_dir = new_folder(spark, "store")
    existing = inputs.load_stored_summaries(spark, data_dir)
    summary_files.seed_store(existing, store_dir)
    summarizer = Summarizer(inputs.load_recorded_model(spark, data_dir))
    refreshed = maintain.refresh_store(
        inputs.uploads(spark, data_dir), summarizer, store_dir
    )
    unmatched = summary_files.read_by_paths(
        existing.join(refreshed, "summary_path", "left_anti"), store_dir
    )
    unchanged = summary_files.flatten(unmatched).withColumn(
        "action", lit(summaries.KEPT)
    )
    return summaries.format_report(
        refreshed.unionByName(unchanged), "summary_path", "product_name", "action"
    )


_STORED_AS_TEXT = ", ".join(
    [
        f"array_to_string(list_sort({drop_nulls_sql(name)}), ', ') AS {name}"
        for name in KEYWORD_LISTS
    ]
    + [
        f"list_aggregate({name}, 'string_agg', chr(10)) AS {name}"
        for name in LINE_LISTS
    ]
)

REFRESH_SUMMARIES_JOB_SQL = f"""
WITH {UPLOADS}, {summaries_cte("usable_records", "upload_id")}, {STORED},
renewed AS (
    SELECT summary_path, newest.product_name,
        if(stored.product_name IS NULL, 'inserted', 'replaced') AS action,
        summaries.* EXCLUDE (upload_id, n_reviews)
    FROM newest JOIN summaries USING (upload_id) LEFT JOIN stored USING (summary_path)
    WHERE summarized_at IS NULL OR summarized_at < uploaded_at)
SELECT * FROM renewed
UNION ALL
SELECT summary_path, product_name, 'kept', {_STORED_AS_TEXT}
FROM stored ANTI JOIN renewed USING (summary_path)"""


def retry_failed_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry stored pros and cons that contain only an API error and return each outcome."""
    retries = maintain.repair_summaries(
        inputs.load_stored_summaries(spark, data_dir),
        inputs.load_recorded_model(spark, data_dir, skip_failures=True),
        new_folder(spark, "store"),
    )
    return retries.withColumn("summary_text", prompts.join_lines("lines")).drop("lines")


RETRY_FAILED_SUMMARIES_SQL = f"""
WITH {STORED}, {REPLIES},
sides AS (
    SELECT summary_path, product_name, unnest(['Pros', 'Cons']) AS category,
        unnest([pros, cons]) AS old
    FROM stored)
SELECT summary_path, category, product_name, call_id IS NOT NULL AS repaired, call_id,
    coalesce(text, old[1]) AS summary_text
FROM sides LEFT JOIN (SELECT * FROM replies WHERE NOT failed) USING (product_name, category)
WHERE len(old) = 1 AND starts_with(old[1], '{ERROR_PREFIX}')
QUALIFY row_number() OVER (
    PARTITION BY summary_path, category ORDER BY called_at DESC, call_id DESC) = 1"""


def write_summary_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored summaries as JSON documents, then read back and return their lists."""
    store_dir = new_folder(spark, "store")
    summary_files.write_to_store(
        inputs.load_stored_summaries(spark, data_dir), store_dir
    )
    return (
        summary_files.flatten(summary_files.read_store(spark, store_dir))
        .unpivot(
            ["summary_path", "product_name", "last_updated_utc"],
            None,
            "list_name",
            "list",
        )
        .select(
            "summary_path",
            "list_name",
            "product_name",
            "last_updated_utc",
            size("list").alias("n_entries"),
            array_join("list", "|").alias("entries"),
        )
    )


WRITE_SUMMARY_FILES_SQL = f"WITH {STORED}" + " UNION ALL ".join(f"""
SELECT summary_path, '{name}' AS list_name, product_name, last_updated_utc,
    len({drop_nulls_sql(name)})::INTEGER AS n_entries, array_to_string({drop_nulls_sql(name)}, '|') AS entries
FROM stored""" for name in KEYWORD_LISTS + LINE_LISTS)
