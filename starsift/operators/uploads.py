"""Path resolution, validation and record extraction for uploaded review files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    lit,
    size,
    when,
    xxhash64,
)

from starsift.functions import paths, ratings
from starsift.operators.columns import explode_with_position
from starsift.operators.keywords import (
    DEFAULT_KEYWORD_RULES,
    KeywordRules,
    with_keywords_by_sentiment,
)
from starsift.operators.skew import latest_per_group
from starsift.sources import object_store, review_files

OBJECT_KEYS = ("bucket_name", "object_key")
UPLOAD_ORDER = ("uploaded_at", "upload_id")

OK = "ok"
SKIPPED = "skipped"
UNNAMED = "unnamed"
EMPTY = "empty"
CORRUPT = "corrupt"
MISSING = "missing"


def with_paths(objects: DataFrame) -> DataFrame:
    """Add an object's ``input_path``, ``product_name`` and ``summary_path``."""
    return objects.withColumn(
        "input_path", paths.build_object_path(*OBJECT_KEYS)
    ).withColumns(
        {
            "product_name": paths.product_from_path("input_path"),
            "summary_path": paths.summary_path("input_path"),
        }
    )


def validate(uploads: DataFrame) -> DataFrame:
    """Add each upload's paths, parsed ``records`` and validation ``status``.

    The ``body`` is retained only for invalid uploads, for debugging.
    """
    parsed = review_files.with_records(with_paths(uploads))
    status = (
        when(~paths.is_review_key("object_key"), SKIPPED)
        .when(col("product_name") == "", UNNAMED)
        .when(array_size("records") > 0, OK)
        .when(col("records").isNotNull() | col("body").rlike(r"\A[ \t\n\r]*+\z"), EMPTY)
        .otherwise(CORRUPT)
    )
    validated = parsed.withColumn("status", status)
    return validated.withColumn("body", when(is_invalid(), col("body")))


def validate_stored(objects: DataFrame, root: str) -> DataFrame:
    """Read objects from storage and :func:`validate` them, marking absent ones as ``missing``.

    ``uploaded_at`` is set to ``received_at``, and ``upload_id`` to a hash of bucket, key and body.
    """
    fetched = object_store.with_bodies(objects, root).withColumns(
        {"upload_id": xxhash64(*OBJECT_KEYS, "body"), "uploaded_at": col("received_at")}
    )
    status = when(col("is_stored"), col("status")).otherwise(MISSING)
    return validate(fetched).withColumn("status", status).drop("is_stored")


def is_invalid() -> Column:
    """Return a predicate matching validated uploads that are corrupt or have no product name."""
    return col("status").isin(CORRUPT, UNNAMED)


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the validated uploads that can be summarised."""
    return validated.filter(col("status") == OK).drop("body", "status")


def filter_invalid(validated: DataFrame) -> DataFrame:
    """Return the uploads to quarantine, with their body and status."""
    return validated.filter(is_invalid()).select(
        *OBJECT_KEYS, *UPLOAD_ORDER, "status", "body"
    )


def explode_review_records(parsed: DataFrame) -> DataFrame:
    """Explode ``records`` to the upload's columns, ``record_no``, ``star_rating`` and ``review_text``."""
    exploded = explode_with_position(parsed, "records", "record_no", "record")
    return exploded.select("*", "record.*").drop("records", "record")


def read_records(uploads: DataFrame) -> DataFrame:
    """Return the records and product name of every parseable upload, regardless of object key."""
    parsed = review_files.with_records(with_paths(uploads))
    return explode_review_records(parsed).select(
        "upload_id", "record_no", "product_name", *review_files.RECORD_SCHEMA.names
    )


def with_record_counts(validated: DataFrame) -> DataFrame:
    """Replace ``records`` with total, missing-rating and missing-text counts for valid uploads."""
    records = when(col("status") == OK, col("records")).otherwise(array())
    unrated = F.filter(
        records, lambda record: ratings.rating(record.star_rating).isNull()
    )
    missing_text = F.filter(
        records, lambda record: coalesce(record.review_text, lit("")) == ""
    )
    records_by_metric = {
        "n_records": records,
        "n_unrated": unrated,
        "n_textless": missing_text,
    }
    counts = {
        name: size(subset).cast("long") for name, subset in records_by_metric.items()
    }
    return validated.withColumns(counts).drop("records")


def drop_superseded(validated: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the latest valid upload per ``keys``, plus all invalid uploads."""
    candidates = validated.filter((col("status") == OK) | is_invalid())
    keyed = candidates.withColumn("_faulty_id", when(is_invalid(), col("upload_id")))
    return latest_per_group(keyed, [*keys, "_faulty_id"], UPLOAD_ORDER).drop(
        "_faulty_id"
    )


def with_keywords(
    files: DataFrame, rules: KeywordRules = DEFAULT_KEYWORD_RULES
) -> DataFrame:
    """Replace the ``records`` of valid uploads with ``n_reviews`` and their keyword lists.

    A file is a single row, so it is cheaper to repartition it once than to shuffle its words twice.
    """
    n_reviews = size("records").cast("long")
    file_metadata = files.withColumn("n_reviews", n_reviews).drop("records")
    reviews = explode_review_records(
        files.select("upload_id", "records").repartition("upload_id")
    )
    return with_keywords_by_sentiment(
        file_metadata, reviews, "upload_id", rules, may_be_hot=False
    )
