"""Streaming queries. Each one runs until all available input has been processed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import summaries
from starsift.plans.summarize import Summarizer
from starsift.queries import inputs
from starsift.queries.keywords import KEYWORD_SETS_SQL
from starsift.queries.sql_parts import (
    DELIVERIES,
    PAGES,
    UPLOADS,
    rated_cte,
    summaries_cte,
)
from starsift.scratch import new_folder
from starsift.sources.tables import NOTIFICATIONS, RAW_FILES, RAW_REVIEWS, REVIEW_PAGES
from starsift.streaming.reviews import (
    CollectedReviews,
    CurrentKeywords,
    CurrentReviews,
    NegativeAlerts,
)
from starsift.streaming.summaries import LiveSummaries
from starsift.streaming.triggers import (
    EventRequests,
    HourlyOutcomes,
    TriggerLag,
    UploadBursts,
)


def stream_summaries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regenerate a product's summary on each upload notification; return the latest summaries."""
    view = LiveSummaries(
        new_folder(spark, "store"),
        partial(inputs.uploads, data_dir=data_dir),
        Summarizer(inputs.load_recorded_model(spark, data_dir)),
    )
    summaries_df = view.catch_up(inputs.load_stream(spark, data_dir, NOTIFICATIONS))
    return summaries.format_report(
        summaries_df,
        "summary_path",
        "product_name",
        "delivery_id",
        "upload_id",
        "n_reviews",
    )


STREAM_SUMMARIES_JOB_SQL = f"""
WITH {DELIVERIES}, {UPLOADS}, {summaries_cte("usable_records", "upload_id")},
found AS (
    SELECT delivery_id, received_at, last(upload_id ORDER BY uploaded_at, upload_id) AS upload_id
    FROM started JOIN raw_files USING (bucket_name, object_key)
    WHERE uploaded_at <= received_at GROUP BY 1, 2)
SELECT summary_path, product_name, delivery_id, summaries.*
FROM found JOIN usable USING (upload_id) JOIN summaries USING (upload_id)
QUALIFY row_number() OVER (
    PARTITION BY summary_path ORDER BY received_at DESC, delivery_id DESC) = 1"""


def stream_dispatch_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one summary request per storage event, deduplicating redeliveries."""
    view = EventRequests(new_folder(spark, "requests"))
    return view.catch_up(inputs.load_stream(spark, data_dir, NOTIFICATIONS))


STREAM_DISPATCH_ONCE_SQL = f"""
WITH {DELIVERIES}
SELECT delivery_id, received_at, input_path, count(*) OVER (PARTITION BY payload) AS n_deliveries
FROM started
QUALIFY row_number() OVER (PARTITION BY payload ORDER BY received_at, delivery_id) = 1"""


def stream_trigger_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count started, skipped and rejected notifications per hour."""
    view = HourlyOutcomes(new_folder(spark, "outcomes"))
    return view.catch_up(inputs.load_stream(spark, data_dir, NOTIFICATIONS))


STREAM_TRIGGER_COUNTERS_SQL = f"""
WITH {DELIVERIES}
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start,
    count(*) FILTER (outcome = 'started') AS n_started,
    count(*) FILTER (outcome = 'skipped') AS n_skipped,
    count(*) FILTER (outcome = 'rejected') AS n_rejected
FROM deliveries GROUP BY 1"""


def stream_upload_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each file's notifications into bursts, which need only one summary each."""
    view = UploadBursts(new_folder(spark, "bursts"))
    return view.catch_up(inputs.load_stream(spark, data_dir, NOTIFICATIONS))


STREAM_UPLOAD_BURSTS_SQL = f"""
WITH {DELIVERIES},
paused AS (
    SELECT *, epoch_us(received_at)
        - epoch_us(lag(received_at) OVER (PARTITION BY input_path ORDER BY received_at)) AS pause
    FROM started),
numbered AS (
    SELECT *, count(*) FILTER (pause > 600000000)
        OVER (PARTITION BY input_path ORDER BY received_at) AS burst_no
    FROM paused)
SELECT input_path, min(received_at) AS first_at, max(received_at) AS last_at,
    count(*) AS n_deliveries
FROM numbered GROUP BY input_path, burst_no"""


def stream_trigger_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join uploads to their notifications to measure lag and detect missed triggers."""
    view = TriggerLag(new_folder(spark, "lag"))
    return view.catch_up(
        inputs.load_stream(spark, data_dir, RAW_FILES),
        inputs.load_stream(spark, data_dir, NOTIFICATIONS),
    )


STREAM_TRIGGER_LAG_SQL = f"""
WITH {DELIVERIES}
SELECT upload_id, delivery_id, (epoch_us(received_at) - epoch_us(uploaded_at)) // 1000 AS lag_ms
FROM raw_files f LEFT JOIN started s
    ON s.bucket_name = f.bucket_name AND s.object_key = f.object_key
    AND epoch_us(received_at) - epoch_us(uploaded_at) BETWEEN 0 AND 3600000000
WHERE starts_with(f.object_key, 'raw-reviews/')
QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY received_at, delivery_id) = 1"""


def stream_current_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current reviews of each product file as new uploads overwrite old ones."""
    view = CurrentReviews(new_folder(spark, "current"))
    return view.catch_up(inputs.load_stream(spark, data_dir, RAW_FILES))


STREAM_CURRENT_REVIEWS_SQL = f"""
WITH {UPLOADS}, {rated_cte("usable_records")}
SELECT bucket_name, object_key, record_no, upload_id, product_name, review_text, sentiment
FROM rated
QUALIFY rank() OVER (
    PARTITION BY bucket_name, object_key ORDER BY uploaded_at DESC, upload_id DESC) = 1"""


def stream_collect_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and deduplicate each scrape run's reviews as its pages arrive."""
    view = CollectedReviews(new_folder(spark, "collected"))
    return view.catch_up(inputs.load_stream(spark, data_dir, REVIEW_PAGES))


STREAM_COLLECT_PAGES_SQL = f"WITH {PAGES} SELECT * FROM first_shown"


def stream_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update keyword lists as reviews arrive, dropping a word once its count exceeds ten."""
    view = CurrentKeywords(new_folder(spark, "keywords"))
    return view.catch_up(inputs.load_stream(spark, data_dir, RAW_REVIEWS))


STREAM_KEYWORDS_SQL = KEYWORD_SETS_SQL


def stream_negative_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on 7-day sliding windows in which at least half of a product's reviews are negative."""
    view = NegativeAlerts(new_folder(spark, "alerts"))
    return view.catch_up(inputs.load_stream(spark, data_dir, RAW_REVIEWS))


STREAM_NEGATIVE_ALERTS_SQL = f"""
WITH {rated_cte("(SELECT DISTINCT * FROM raw_reviews)")}
SELECT product_name,
    to_timestamp((floor(epoch(collected_at) / 86400) - days_back) * 86400) AS window_start,
    count(*) AS n_reviews, count(*) FILTER (sentiment = 'negative') AS n_negative
FROM (SELECT *, unnest(range(7)) AS days_back FROM rated)
GROUP BY 1, 2 HAVING n_reviews >= 10 AND 2 * n_negative >= n_reviews"""
