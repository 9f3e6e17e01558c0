"""Track review changes across successive uploads of the same object."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, min_by, stack, struct, when

from starsift.functions import ratings
from starsift.operators import uploads as upload_ops
from starsift.operators.skew import with_next, with_previous
from starsift.operators.uploads import OBJECT_KEYS, UPLOAD_ORDER
from starsift.scratch import checkpoint


def count_changes(uploads: DataFrame) -> DataFrame:
    """Count the added, removed, re-rated and unchanged reviews for each valid upload."""
    versions, diff = _compare_versions(uploads)
    current, previous = col("now"), col("before")
    counts = diff.groupBy("upload_id").agg(
        count_if(previous.isNull()).alias("n_added"),
        count_if(current.isNull()).alias("n_removed"),
        count_if(current != previous).alias("n_rerated"),
        count_if(current == previous).alias("n_unchanged"),
    )
    return (
        versions.select("upload_id", "previous_id")
        .join(counts, "upload_id", "left")
        .fillna(0, counts.columns[1:])
    )


def build_validity_periods(uploads: DataFrame) -> DataFrame:
    """Build an SCD Type 2 rating history, with one row per object, review and validity period."""
    versions, diff = _compare_versions(uploads)
    changes = (
        diff.filter(~col("now").eqNullSafe(col("before")))
        .join(versions, "upload_id")
        .select(*OBJECT_KEYS, "review_text", *UPLOAD_ORDER, "now")
    )
    # The review's next change, either a new rating or a removal, closes the validity period.
    periods = with_next(
        changes,
        [*OBJECT_KEYS, "review_text"],
        UPLOAD_ORDER,
        col("uploaded_at"),
        "valid_to",
    )
    return periods.filter(col("now").isNotNull()).select(
        col("upload_id").alias("first_upload_id"),
        "review_text",
        *OBJECT_KEYS,
        "now.rating",
        col("uploaded_at").alias("valid_from"),
        "valid_to",
    )


def _compare_versions(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return valid uploads with their ``previous_id``, and a per-review diff against that upload.

    ``now`` and ``before`` wrap the rating in a struct to distinguish a missing review (null) from
    an unrated one.
    """
    valid_uploads = upload_ops.filter_valid(upload_ops.validate(uploads))
    files = checkpoint(valid_uploads.select(*OBJECT_KEYS, *UPLOAD_ORDER, "records"))
    versions = with_previous(
        files.drop("records"),
        OBJECT_KEYS,
        UPLOAD_ORDER,
        col("upload_id"),
        "previous_id",
    )
    successors = versions.filter(col("previous_id").isNotNull()).select(
        col("previous_id").alias("upload_id"), col("upload_id").alias("next_id")
    )
    records = upload_ops.explode_review_records(
        files.select("upload_id", "records").join(successors, "upload_id", "left")
    ).withColumn("state", struct(ratings.rating("star_rating").alias("rating")))
    # Emit each record twice: as its own upload's current state and the next one's previous state.
    stacked_ids = stack(lit(2), "upload_id", lit(True), "next_id", lit(False))
    is_current = col("is_own")
    record_no = col("record_no")
    diff = (
        records.select(
            stacked_ids.alias("upload_id", "is_own"),
            "review_text",
            "record_no",
            "state",
        )
        .dropna(subset=["upload_id", "review_text"])
        .groupBy("upload_id", "review_text")
        .agg(
            min_by("state", when(is_current, record_no)).alias("now"),
            min_by("state", when(~is_current, record_no)).alias("before"),
        )
    )
    return versions, diff
