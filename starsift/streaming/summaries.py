"""Streaming views that regenerate a product's summary on each notification for its review file.

The source is the notification stream, because a file source would not reprocess an overwritten
file. Each batch looks up only the keys it references in the uploads, the view's own table, the
dead-letter table and the reply log.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, lit, struct, when

from starsift.operators import notifications as notification_ops
from starsift.operators import uploads as upload_ops
from starsift.operators.notifications import DELIVERY_ORDER, OUTCOMES
from starsift.operators.skew import latest_per_group, join_lookup, filter_by_keys
from starsift.operators.uploads import MISSING, OBJECT_KEYS, OK
from starsift.plans.summarize import Summarizer
from starsift.scratch import checkpoint
from starsift.sources import result_tables, summary_files
from starsift.streaming.views import LiveView

_SUMMARY_SCHEMA = (
    "summary_path string, product_name string, received_at timestamp, delivery_id bigint,"
    " n_reviews bigint, positive_keywords array<string>, negative_keywords array<string>,"
    " neutral_keywords array<string>, pros array<string>, cons array<string>"
)


class _EventDrivenSummaries(LiveView):
    """Base view that reports each batch's row counts by outcome in the ``deliveries`` metric."""

    @cached_property
    def table(self) -> result_tables.UpsertTable:
        return result_tables.UpsertTable(
            f"{self.output}/_written", self.schema, self.keys, lookup_key="summary_path"
        )

    def changes(self, notifications: DataFrame) -> DataFrame:
        counters = [count_if(col("outcome") == o).alias(f"n_{o}") for o in OUTCOMES]
        return notification_ops.route(notifications).observe("deliveries", *counters)

    def _quarantine(self, routed: DataFrame, statuses: DataFrame) -> None:
        """Quarantine rejected deliveries and those whose object is missing or invalid."""
        failures = (
            statuses.filter((col("status") == MISSING) | upload_ops.is_invalid())
            .select("delivery_id", col("status").alias("reason"))
            .join(routed.select(*DELIVERY_ORDER, "payload"), "delivery_id")
        )
        dead_letters = notification_ops.filter_rejected(routed).unionByName(failures)
        result_tables.quarantine(dead_letters, self.output, "deliveries", "delivery_id")

    def _not_superseded(self, candidates: DataFrame, existing: DataFrame) -> DataFrame:
        """Drop deliveries that are no newer than the one already processed for the same key."""
        existing = existing.select(
            *self.keys, struct(*DELIVERY_ORDER).alias("written_for")
        )
        is_newer = coalesce(struct(*DELIVERY_ORDER) > col("written_for"), lit(True))
        return (
            candidates.join(existing, list(self.keys), "left")
            .filter(is_newer)
            .drop("written_for")
        )


@dataclass
class LiveSummaries(_EventDrivenSummaries):
    """Maintains the summary store at ``output`` from a table containing every upload's body.

    Each delivery reads its object as of the time the delivery was received. ``read_uploads`` is
    called for every batch to pick up the latest uploads.
    """

    schema = f"{_SUMMARY_SCHEMA}, upload_id bigint"
    keys = ("summary_path",)

    read_uploads: Callable[[SparkSession], DataFrame]
    summarizer: Summarizer

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        routed = checkpoint(batch_df.distinct())
        matches, validated = self._read_objects(notification_ops.filter_started(routed))
        statuses = join_lookup(
            matches, validated.select("upload_id", "status"), ["upload_id"]
        )
        self._quarantine(routed, statuses.fillna({"status": MISSING}))
        valid_files = upload_ops.filter_valid(validated)
        valid_matches = join_lookup(
            matches, valid_files.select("upload_id", *self.keys), ["upload_id"], "inner"
        )
        latest_matches = latest_per_group(valid_matches, self.keys, DELIVERY_ORDER)
        pending_matches = checkpoint(
            self._not_superseded(latest_matches, self.table.find(valid_files))
        )
        pending_uploads = pending_matches.drop(*self.keys).join(
            valid_files, "upload_id"
        )
        summaries = self.summarizer.for_products(valid_files).of_uploads(
            pending_uploads
        )
        # Write the summary files first: if the batch fails before the upsert, replay rewrites them.
        summary_files.write_to_store(summaries, self.output)
        self.table.upsert(summaries, batch_id)

    def _read_objects(self, deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return delivery-to-upload matches and parsed uploads; only matched uploads are parsed."""
        uploads = self.read_uploads(deliveries.sparkSession)
        referenced_uploads = filter_by_keys(uploads, deliveries, "object_key")
        events = notification_ops.build_timeline(referenced_uploads, deliveries)
        matches = checkpoint(
            notification_ops.match_deliveries_to_uploads(events).drop(*OBJECT_KEYS)
        )
        return matches, checkpoint(
            upload_ops.validate(filter_by_keys(uploads, matches, "upload_id"))
        )


@dataclass
class StoredFileSummaries(_EventDrivenSummaries):
    """Reads each notification's file from the storage at ``output`` and publishes its summary there.

    The result has one row per referenced object, with its latest delivery and its ``status``. If
    several valid objects share a summary path, the one with the latest delivery is ``published``.
    """

    schema = f"bucket_name string, object_key string, status string, {_SUMMARY_SCHEMA}, last_updated_utc string"
    keys = OBJECT_KEYS

    summarizer: Summarizer

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        routed = checkpoint(batch_df.distinct())
        deliveries = notification_ops.filter_started(routed).select(
            *OBJECT_KEYS, *DELIVERY_ORDER
        )
        latest_deliveries = latest_per_group(deliveries, OBJECT_KEYS, DELIVERY_ORDER)
        validated = checkpoint(
            upload_ops.validate_stored(latest_deliveries, self.output)
        )
        self._quarantine(
            routed,
            join_lookup(
                deliveries, validated.select(*OBJECT_KEYS, "status"), OBJECT_KEYS
            ),
        )

        existing = self.table.find(validated)
        pending = self._not_superseded(validated, existing).drop("body")
        is_valid = col("status") == OK
        summaries = self.summarizer.for_products(validated).of_uploads(
            pending.filter(is_valid)
        )
        changes = summaries.unionByName(
            pending.filter(~is_valid), allowMissingColumns=True
        )
        changes = changes.select(*existing.columns)
        current = latest_per_group(changes.union(existing), OBJECT_KEYS, DELIVERY_ORDER)
        # Write the summary files first: if the batch fails before the upsert, replay rewrites them.
        summary_files.write_to_store(
            _with_published(current).filter("published"), self.output
        )
        self.table.upsert(changes, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        summary_path = when(col("status") == OK, col("summary_path"))
        return _with_published(self.table.read(spark)).withColumn(
            "summary_path", summary_path
        )


def _with_published(objects: DataFrame) -> DataFrame:
    is_valid = col("status") == OK
    sort_order = [is_valid.desc(), *map(desc, DELIVERY_ORDER)]
    row_number = F.row_number().over(
        Window.partitionBy("summary_path").orderBy(*sort_order)
    )
    return objects.withColumn("published", is_valid & (row_number == 1))
