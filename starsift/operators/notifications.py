"""Parse storage event notifications and identify the objects that need a summary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    floor,
    from_json,
    get,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from starsift.functions import json_text, paths
from starsift.operators.columns import (
    with_columns_evaluated_once,
    explode_with_position,
)
from starsift.operators.skew import with_next, with_previous
from starsift.operators.uploads import OBJECT_KEYS

STARTED, SKIPPED, REJECTED = OUTCOMES = ("started", "skipped", "rejected")
DELIVERY_ORDER = ("received_at", "delivery_id")

# Records are parsed individually so that a malformed record doesn't invalidate the others.
PAYLOAD_SCHEMA = StructType().add("Records", ArrayType(StringType()))
RECORD_SCHEMA = "s3 struct<bucket: struct<name: string>, object: struct<key: string>>"


def route(notifications: DataFrame) -> DataFrame:
    """Determine each delivery's ``outcome`` from the first record of its payload.

    A ``rejected`` delivery gets a ``reason``. All others get ``bucket_name`` and the decoded
    ``object_key``; ``started`` deliveries also get ``input_path`` and ``product_name``.
    """
    parsed = with_columns_evaluated_once(
        _with_event(notifications), s3=_parse_s3_entity(get("event.Records", 0))
    )
    rejection_reason = (
        when(col("event").isNull(), "not_json")
        .when(coalesce(array_size("event.Records"), lit(0)) == 0, "no_records")
        .when(col("s3.bucket.name").isNull(), "no_bucket")
        .when(col("s3.object.key").isNull(), "no_key")
    )
    is_accepted = col("reason").isNull()
    is_started = col("outcome") == STARTED
    decoded = with_columns_evaluated_once(
        parsed.withColumn("reason", rejection_reason),
        bucket_name=when(is_accepted, col("s3.bucket.name")),
        object_key=when(is_accepted, paths.decode_key("s3.object.key")),
    )
    outcome = (
        when(~is_accepted, REJECTED)
        .when(paths.is_review_key("object_key"), STARTED)
        .otherwise(SKIPPED)
    )
    return (
        decoded.drop("event", "s3")
        .withColumn("outcome", outcome)
        .withColumn(
            "input_path", when(is_started, paths.build_object_path(*OBJECT_KEYS))
        )
        .withColumn("product_name", paths.product_from_path("input_path"))
    )


def filter_started(routed: DataFrame) -> DataFrame:
    """Return the routed deliveries that trigger a summary job."""
    return routed.filter(col("outcome") == STARTED)


def filter_rejected(routed: DataFrame) -> DataFrame:
    """Return the deliveries that can't be dispatched, as dead-letter records."""
    rejected = routed.filter(col("outcome") == REJECTED)
    return rejected.select("delivery_id", "received_at", "reason", "payload")


def explode_records(notifications: DataFrame) -> DataFrame:
    """Return one row per object record in each delivery, including those :func:`route` ignores."""
    records = explode_with_position(
        _with_event(notifications), "event.Records", "record_no", "record"
    )
    return (
        with_columns_evaluated_once(records, s3=_parse_s3_entity(col("record")))
        .filter(col("s3.bucket.name").isNotNull() & col("s3.object.key").isNotNull())
        .select(
            "delivery_id",
            "record_no",
            col("s3.bucket.name").alias("bucket_name"),
            paths.decode_key("s3.object.key").alias("object_key"),
        )
        .distinct()
        .withColumn("is_raw", paths.is_review_key("object_key"))
    )


def reconcile(uploads: DataFrame, notifications: DataFrame) -> DataFrame:
    """Report whether the jobs started for each review file are up to date with its uploads."""
    upload_stats = (
        uploads.filter(paths.is_review_key("object_key"))
        .groupBy(*OBJECT_KEYS)
        .agg(
            count("*").alias("n_uploads"),
            F.max("uploaded_at").alias("last_uploaded_at"),
        )
    )
    job_stats = (
        filter_started(route(notifications))
        .select(*OBJECT_KEYS, *DELIVERY_ORDER)
        .distinct()
        .groupBy(*OBJECT_KEYS)
        .agg(
            count("*").alias("n_started"), F.max("received_at").alias("last_started_at")
        )
    )
    status = (
        when(col("n_uploads") == 0, "no_object")
        .when(col("n_started") == 0, "never_started")
        .when(col("last_started_at") < col("last_uploaded_at"), "behind")
        .otherwise("current")
    )
    return (
        upload_stats.join(job_stats, list(OBJECT_KEYS), "full")
        .fillna({"n_uploads": 0, "n_started": 0})
        .select(
            *OBJECT_KEYS,
            "n_uploads",
            "n_started",
            "last_uploaded_at",
            "last_started_at",
        )
        .withColumn("status", status)
    )


def build_timeline(uploads: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Union uploads and deliveries into events with object keys, ``at``, ``is_delivery`` and ``id``.

    Sorting by these columns puts an upload before a delivery with the same timestamp. Matching
    adjacent events avoids a many-to-many join between an object's uploads and deliveries.
    """
    return uploads.selectExpr(
        *OBJECT_KEYS, "uploaded_at AS at", "false AS is_delivery", "upload_id AS id"
    ).union(deliveries.selectExpr(*OBJECT_KEYS, "received_at", "true", "delivery_id"))


def match_deliveries_to_uploads(events: DataFrame) -> DataFrame:
    """Match each delivery to its object's latest ``upload_id`` as of that time, if any.

    ``events`` is the output of :func:`build_timeline`.
    """
    upload_id = when(~col("is_delivery"), col("id"))
    matched = with_previous(
        events, OBJECT_KEYS, ["at", "is_delivery", "id"], upload_id, "upload_id"
    )
    return matched.filter("is_delivery").selectExpr(
        "id AS delivery_id", "at AS received_at", *OBJECT_KEYS, "upload_id"
    )


def match_uploads_to_deliveries(events: DataFrame, max_lag_seconds: int) -> DataFrame:
    """Match each upload to its next delivery within ``max_lag_seconds``, with the lag in ms.

    ``events`` is the output of :func:`build_timeline`.
    """
    delivery = when(col("is_delivery"), struct("at", "id"))
    matched = with_next(
        events, OBJECT_KEYS, ["at", "is_delivery", "id"], delivery, "delivery"
    )
    lag_micros = unix_micros("delivery.at") - unix_micros("at")
    is_within_max_lag = lag_micros <= max_lag_seconds * 1_000_000
    return matched.filter(~col("is_delivery")).select(
        col("id").alias("upload_id"),
        when(is_within_max_lag, col("delivery.id")).alias("delivery_id"),
        when(is_within_max_lag, floor(lag_micros / 1000)).alias("lag_ms"),
    )


def _with_event(notifications: DataFrame) -> DataFrame:
    """Add the parsed payload as ``event``, or null if it isn't a single complete JSON object."""
    is_object = json_text.parse_strict(col("payload"), StructType()).isNotNull()
    event = from_json(json_text.mark_quoted_objects("payload"), PAYLOAD_SCHEMA)
    return with_columns_evaluated_once(notifications, event=when(is_object, event))


def _parse_s3_entity(record: Column) -> Column:
    return from_json(when(record.startswith("{"), record), RECORD_SCHEMA).s3
