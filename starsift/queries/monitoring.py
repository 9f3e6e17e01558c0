"""Monitoring reports for the summary store and model calls."""

from pyspark.sql import DataFrame, SparkSession

from starsift.functions.prompts import ERROR_PREFIX
from starsift.operators import monitoring
from starsift.queries import inputs
from starsift.queries.sql_parts import (
    CATEGORY,
    REPLIES,
    STORED,
    UPLOADS,
    word_counts_cte,
    drop_nulls_sql,
    to_utc_sql,
)
from starsift.sources.tables import MODEL_REPLIES


def summary_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify summaries as fresh, stale, missing or orphaned (no source file)."""
    stored = inputs.load_stored_summaries(spark, data_dir)
    return monitoring.check_freshness(stored, inputs.uploads(spark, data_dir))


SUMMARY_FRESHNESS_SQL = f"""
WITH {UPLOADS}, {STORED}
SELECT summary_path, max(uploaded_at) AS last_uploaded_at, summarized_at,
    count(uploaded_at) FILTER (summarized_at IS NULL OR uploaded_at > summarized_at) AS n_pending,
    CASE WHEN count(stored.product_name) = 0 THEN 'missing'
         WHEN last_uploaded_at IS NULL THEN 'orphan'
         WHEN n_pending > 0 THEN 'stale' ELSE 'fresh' END AS status
FROM usable FULL JOIN stored USING (summary_path) GROUP BY summary_path, summarized_at"""


def summary_keyword_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure keyword drift between each stored summary and the product's latest file."""
    stored = inputs.load_stored_summaries(spark, data_dir)
    return monitoring.measure_keyword_drift(stored, inputs.uploads(spark, data_dir))


SUMMARY_KEYWORD_DRIFT_SQL = f"""
WITH {UPLOADS}, {word_counts_cte("usable_records", "upload_id")}, {STORED},
sides AS (
    SELECT summary_path, upload_id, unnest(['positive', 'neutral', 'negative']) AS sentiment,
        unnest([positive_keywords, neutral_keywords, negative_keywords]) AS listed
    FROM stored JOIN newest USING (summary_path)),
compared AS (
    SELECT summary_path, sentiment, list_distinct({drop_nulls_sql("listed")}) AS old,
        coalesce(found, []) AS new, len(list_intersect(old, new)) AS n_kept,
        len(new) - n_kept AS n_added, len(old) - n_kept AS n_dropped
    FROM sides LEFT JOIN (
        SELECT upload_id, sentiment, list(word) AS found FROM counts WHERE n <= 10 GROUP BY ALL
    ) USING (upload_id, sentiment))
SELECT * EXCLUDE (old, new),
    coalesce(n_kept / nullif(n_kept + n_added + n_dropped, 0), 1) AS overlap
FROM compared"""


def summary_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each generated pro or con is grounded in the prompt's keywords."""
    return monitoring.measure_grounding(inputs.load_stored_summaries(spark, data_dir))


SUMMARY_GROUNDING_SQL = f"""
WITH {STORED},
sides AS (
    SELECT summary_path, unnest(['Pros', 'Cons']) AS category, unnest([pros, cons]) AS lines,
        unnest([positive_keywords, negative_keywords]) AS own,
        unnest([negative_keywords, positive_keywords]) AS opposite
    FROM stored),
termed AS (
    SELECT *, list_distinct([lower(t) FOR t IN regexp_extract_all(line, '[A-Za-z]+')]) AS terms,
        [t FOR t IN terms IF list_contains(own, t) IS NOT TRUE] AS foreign_terms
    FROM (
        SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1)::INTEGER AS line_no
        FROM sides))
SELECT summary_path, category, line_no, len(terms)::INTEGER AS n_terms,
    (n_terms - len(foreign_terms))::INTEGER AS n_own,
    len([t FOR t IN foreign_terms IF list_contains(opposite, t)])::INTEGER AS n_opposite
FROM termed WHERE len(terms) > 0 AND NOT starts_with(line, '{ERROR_PREFIX}')"""


def repeated_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count model calls that are redundant because a re-upload left the keywords unchanged."""
    return monitoring.count_redundant_calls(inputs.uploads(spark, data_dir))


REPEATED_PROMPTS_SQL = f"""
WITH {UPLOADS}, {word_counts_cte("usable_records", "upload_id")},
calls AS (
    SELECT upload_id, {CATEGORY} AS category, list(word ORDER BY word) AS asked
    FROM counts WHERE n <= 10 AND sentiment <> 'neutral' GROUP BY ALL),
ordered AS (
    SELECT *, lag(asked) OVER (
        PARTITION BY summary_path, category ORDER BY uploaded_at, upload_id) AS before
    FROM calls JOIN usable USING (upload_id))
SELECT summary_path, category, count(*) AS n_calls, count(DISTINCT asked) AS n_distinct,
    count(*) FILTER (asked = before) AS n_repeats
FROM ordered GROUP BY ALL"""


def model_call_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volume, failures and latency of model calls."""
    return monitoring.compute_call_metrics(MODEL_REPLIES.load(spark, data_dir))


MODEL_CALL_HEALTH_SQL = f"""
WITH {REPLIES},
calls AS (
    SELECT *, count(error) OVER (PARTITION BY call_date, category, error) AS n_alike
    FROM (
        SELECT *, {to_utc_sql("called_at")}::DATE AS call_date, if(failed, error_message, NULL) AS error
        FROM replies))
SELECT call_date, category, count(*) AS n_calls, count(*) FILTER (failed) AS n_failed,
    first(error ORDER BY n_alike DESC, error) AS top_error,
    list(latency_ms ORDER BY latency_ms NULLS LAST)[(50 * count(latency_ms) + 99) // 100] AS p50_ms,
    list(latency_ms ORDER BY latency_ms NULLS LAST)[(95 * count(latency_ms) + 99) // 100] AS p95_ms
FROM calls GROUP BY 1, 2"""
