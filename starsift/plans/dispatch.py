"""Job that converts storage notifications into summary requests."""

from pyspark.sql import DataFrame, SparkSession

from starsift.functions import paths
from starsift.operators import notifications as notification_ops
from starsift.operators.skew import join_lookup
from starsift.operators.uploads import OBJECT_KEYS
from starsift.scratch import checkpoint
from starsift.sources import result_tables, storage


def dispatch_uploads(notifications: DataFrame, output: str) -> DataFrame:
    """Record one request per delivery that refers to a review file, and return all outcomes.

    Other object keys are skipped, so writing a summary never triggers another. Unparseable
    deliveries go to the dead-letter table. Writes to both tables are idempotent per delivery.
    """
    routed = checkpoint(notification_ops.route(notifications).distinct())
    requests = notification_ops.filter_started(routed).select(
        "delivery_id", "received_at", "input_path", "product_name"
    )
    result_tables.append_new(requests, requests_location(output), ["delivery_id"])
    _write_dead_letters(notification_ops.filter_rejected(routed), output)
    return routed


def record_rejects(notifications: DataFrame, output: str) -> DataFrame:
    """Update only the dead-letter table, and return its full contents."""
    rejects = notification_ops.filter_rejected(
        notification_ops.route(notifications)
    ).distinct()
    _write_dead_letters(rejects, output)
    location = storage.literal(result_tables.quarantine_location(output, "deliveries"))
    return notifications.sparkSession.read.schema(rejects.schema).parquet(location)


def filter_requested_uploads(uploads: DataFrame, output: str) -> DataFrame:
    """Return the uploads of objects that :func:`dispatch_uploads` has requested in ``output``."""
    requests = read_requests(uploads.sparkSession, output)
    uploads_with_paths = uploads.withColumn(
        "input_path", paths.build_object_path(*OBJECT_KEYS)
    )
    matched = join_lookup(
        uploads_with_paths,
        requests.select("input_path").distinct(),
        ["input_path"],
        "left_semi",
    )
    return matched.select(*uploads.columns)


def read_requests(spark: SparkSession, output: str) -> DataFrame:
    """Read the requests that :func:`dispatch_uploads` has recorded in ``output``."""
    return spark.read.parquet(storage.literal(requests_location(output)))


def requests_location(output: str) -> str:
    """Return the path of the summary requests table."""
    return f"{storage.absolute(output)}/requests"


def _write_dead_letters(rejects: DataFrame, output: str) -> None:
    result_tables.quarantine(rejects, output, "deliveries", "delivery_id")
