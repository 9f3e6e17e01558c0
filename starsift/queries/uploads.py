"""Queries over uploaded review files and their storage notifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from starsift.operators import history, notifications, uploads
from starsift.operators.uploads import OBJECT_KEYS
from starsift.plans import dispatch, summarize
from starsift.queries import inputs
from starsift.queries.sql_parts import (
    DELIVERIES,
    OBJECTS,
    UPLOADS,
    product_name_sql,
    rated_cte,
)
from starsift.scratch import new_folder
from starsift.sources.tables import RAW_FILES


def object_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored object's input path, product name, summary path and upload count."""
    objects = (
        RAW_FILES.load(spark, data_dir)
        .groupBy(*OBJECT_KEYS)
        .agg(count("*").alias("n_uploads"))
    )
    return uploads.with_paths(objects).select(
        *OBJECT_KEYS, "input_path", "product_name", "summary_path", "n_uploads"
    )


OBJECT_PATHS_SQL = f"""
WITH {OBJECTS}
SELECT bucket_name, object_key, input_path, product_name, summary_path, count(*) AS n_uploads
FROM objects GROUP BY ALL"""


def read_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of each readable upload, with the product name derived from its path."""
    return uploads.read_records(inputs.uploads(spark, data_dir))


READ_REVIEW_FILES_SQL = f"""
WITH {UPLOADS} SELECT upload_id, record_no, product_name, star_rating, review_text FROM records"""


def file_intake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's validation status and record counts, quarantining invalid uploads."""
    uploads_with_counts = uploads.with_record_counts(
        uploads.validate(inputs.uploads(spark, data_dir))
    )
    audit_df = summarize.ingest_uploads(
        uploads_with_counts, new_folder(spark, "intake")
    )
    return audit_df.select(
        "upload_id", "status", "n_records", "n_unrated", "n_textless"
    )


FILE_INTAKE_AUDIT_SQL = f"""
WITH {UPLOADS}, {rated_cte("usable_records")}
SELECT upload_id, u.status, count(record_no) AS n_records,
    n_records - count(rating) AS n_unrated,
    n_records - count(nullif(review_text, '')) AS n_textless
FROM uploads u LEFT JOIN rated USING (upload_id) GROUP BY 1, 2"""


def upload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews added, removed or re-rated in each upload relative to the previous one."""
    return history.count_changes(inputs.uploads(spark, data_dir))


_VERSIONS = f"""{UPLOADS}, {rated_cte("usable_records")},
versions AS (
    SELECT *, row_number() OVER w AS version, lag(upload_id) OVER w AS previous_id,
        lead(uploaded_at) OVER w AS replaced_at
    FROM usable WINDOW w AS (PARTITION BY bucket_name, object_key ORDER BY uploaded_at, upload_id)),
held AS (
    SELECT upload_id, review_text, first(rating ORDER BY record_no) AS rating
    FROM rated WHERE review_text IS NOT NULL GROUP BY 1, 2)"""

UPLOAD_CHANGES_SQL = f"""
WITH {_VERSIONS}
SELECT v.upload_id, previous_id, count(a.review_text) - count(b.review_text) AS n_added,
    (SELECT count(*) FROM held h WHERE h.upload_id = previous_id) - count(b.review_text)
        AS n_removed,
    count(b.review_text) FILTER (a.rating IS DISTINCT FROM b.rating) AS n_rerated,
    count(b.review_text) - n_rerated AS n_unchanged
FROM versions v LEFT JOIN held a ON a.upload_id = v.upload_id
LEFT JOIN held b ON b.upload_id = previous_id AND b.review_text = a.review_text
GROUP BY 1, 2"""


def review_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the validity periods (SCD Type 2) of each review and its rating within a file."""
    return history.build_validity_periods(inputs.uploads(spark, data_dir))


REVIEW_HISTORY_SQL = f"""
WITH {_VERSIONS},
stretches AS (
    SELECT *, version - row_number() OVER (
        PARTITION BY bucket_name, object_key, review_text, rating ORDER BY version) AS stretch
    FROM held JOIN versions USING (upload_id))
SELECT first(upload_id ORDER BY version) AS first_upload_id, review_text, bucket_name, object_key,
    rating, min(uploaded_at) AS valid_from, last(replaced_at ORDER BY version) AS valid_to
FROM stretches GROUP BY bucket_name, object_key, review_text, rating, stretch"""


def notification_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every object referenced by each notification, not just its first record."""
    return notifications.explode_records(inputs.load_notifications(spark, data_dir))


NOTIFICATION_RECORDS_SQL = f"""
WITH {DELIVERIES}
SELECT delivery_id, record_no, bucket_name, object_key,
    starts_with(object_key, 'raw-reviews/') AS is_raw
FROM announced WHERE bucket_name IS NOT NULL AND object_key IS NOT NULL"""


def notification_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the notifications that can't be dispatched to a dead-letter table and return it."""
    output_dir = new_folder(spark, "rejects")
    return dispatch.record_rejects(
        inputs.load_notifications(spark, data_dir), output_dir
    )


NOTIFICATION_REJECTS_SQL = f"""
WITH {DELIVERIES}
SELECT delivery_id, received_at, reason, payload FROM deliveries WHERE reason IS NOT NULL"""


def dispatch_uploads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch notifications as summary requests and return the outcome of each delivery."""
    output_dir = new_folder(spark, "dispatched")
    outcomes = dispatch.dispatch_uploads(
        inputs.load_notifications(spark, data_dir), output_dir
    )
    return outcomes.select(
        "delivery_id", "outcome", *OBJECT_KEYS, "input_path", "product_name"
    )


DISPATCH_UPLOADS_JOB_SQL = f"""
WITH {DELIVERIES}
SELECT delivery_id, outcome, bucket_name, object_key, input_path,
    {product_name_sql("input_path")} AS product_name
FROM deliveries"""


def upload_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile uploads with started jobs, flagging unprocessed uploads and missing objects."""
    return notifications.reconcile(
        RAW_FILES.load(spark, data_dir), inputs.load_notifications(spark, data_dir)
    )


UPLOAD_RECONCILIATION_SQL = f"""
WITH {DELIVERIES}
SELECT bucket_name, object_key, count(uploaded_at) AS n_uploads, count(received_at) AS n_started,
    max(uploaded_at) AS last_uploaded_at, max(received_at) AS last_started_at,
    CASE WHEN n_uploads = 0 THEN 'no_object' WHEN n_started = 0 THEN 'never_started'
         WHEN last_started_at < last_uploaded_at THEN 'behind' ELSE 'current' END AS status
FROM (
    SELECT bucket_name, object_key, uploaded_at FROM raw_files
    WHERE starts_with(object_key, 'raw-reviews/')
    UNION ALL BY NAME
    SELECT bucket_name, object_key, received_at FROM started)
GROUP BY 1, 2"""
