"""Streaming views over storage notifications."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    inline,
    lag,
    lit,
    struct,
    unix_micros,
    window,
)

from starsift.functions import paths, text, times
from starsift.operators import notifications as notification_ops
from starsift.operators.notifications import DELIVERY_ORDER, OUTCOMES
from starsift.operators.skew import join_lookup
from starsift.operators.uploads import OBJECT_KEYS
from starsift.scratch import checkpoint
from starsift.sources import storage
from starsift.streaming.copies import deduplicate_stream
from starsift.streaming.views import LiveView


class EventRequests(LiveView):
    """One summary request per storage event, deduplicated by payload across redeliveries."""

    schema = (
        "event_id binary, delivery_id bigint, received_at timestamp, input_path string,"
        " n_deliveries bigint"
    )
    keys = ("event_id",)

    def changes(self, notifications: DataFrame) -> DataFrame:
        with_event_id = notifications.withColumn(
            "event_id", text.sha256_digest("payload")
        )
        return (
            _distinct_started_deliveries(with_event_id)
            .groupBy("event_id", "input_path")
            .agg(
                F.min(struct(*DELIVERY_ORDER)).alias("first"),
                count("*").alias("n_deliveries"),
            )
            .select("*", "first.*")
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return super().read(spark).drop("event_id")


class HourlyOutcomes(LiveView):
    """Counts of started, skipped and rejected deliveries per UTC hour."""

    schema = (
        "hour_start timestamp, n_started bigint, n_skipped bigint, n_rejected bigint"
    )
    keys = ("hour_start",)

    def changes(self, notifications: DataFrame) -> DataFrame:
        outcomes = notification_ops.route(notifications).select(
            *DELIVERY_ORDER, "outcome"
        )
        return (
            deduplicate_stream(outcomes, "delivery_id")
            .groupBy(window("received_at", "1 hour").start.alias("hour_start"))
            .agg(*(count_if(col("outcome") == o).alias(f"n_{o}") for o in OUTCOMES))
        )


@dataclass
class UploadBursts(LiveView):
    """Sessionizes each file's deliveries into bursts, splitting on gaps over ``gap`` seconds.

    Spark's session windows must either drop late rows or rewrite everything in each batch.
    This view counts deliveries per time bucket of ``gap`` seconds instead. A bucket never spans
    two bursts, so reads only need to merge buckets, and even a hot file has few of them.
    """

    schema = "input_path string, slot bigint, first_at timestamp, last_at timestamp, n_deliveries bigint"
    keys = ("input_path", "slot")

    gap: int = 10 * times.MINUTE

    def changes(self, notifications: DataFrame) -> DataFrame:
        return (
            _distinct_started_deliveries(notifications)
            .groupBy(
                "input_path", times.time_bucket("received_at", self.gap).alias("slot")
            )
            .agg(
                F.min("received_at").alias("first_at"),
                F.max("received_at").alias("last_at"),
                count("*").alias("n_deliveries"),
            )
        )

    def read(self, spark: SparkSession) -> DataFrame:
        file_window = Window.partitionBy("input_path").orderBy("slot")
        gap_micros = unix_micros("first_at") - unix_micros(
            lag("last_at").over(file_window)
        )
        return (
            self.table.read(spark)
            .withColumn("opens_burst", gap_micros > self.gap * 1_000_000)
            .withColumn("burst_no", count_if("opens_burst").over(file_window))
            .groupBy("input_path", "burst_no")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("n_deliveries").alias("n_deliveries"),
            )
            .drop("burst_no")
        )


@dataclass
class TriggerLag(LiveView):
    """For each review file upload, the first delivery within ``patience`` seconds and its lag.

    A stream-stream join would pair every upload of a hot file with every delivery close in time.
    Instead, both streams are appended to one event log, and each batch recomputes the as-of join
    for only the files and time buckets it affects.
    """

    schema = "upload_id bigint, delivery_id bigint, lag_ms bigint"
    keys = ("upload_id",)

    patience: int = times.HOUR
    slots_per_partition: int = 30 * 24

    def changes(self, uploads: DataFrame, notifications: DataFrame) -> DataFrame:
        events = notification_ops.build_timeline(
            uploads.filter(paths.is_review_key("object_key")),
            notification_ops.filter_started(notification_ops.route(notifications)),
        )
        return events.withColumn(
            "slot", times.time_bucket("at", self.patience)
        ).withColumn("period", floor(col("slot") / self.slots_per_partition))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df.distinct())
        min_slot, max_slot = batch_df.agg(F.min("slot") - 1, F.max("slot") + 1).first()
        if min_slot is None:
            return
        log_path = f"{self.output}/events"
        batch_df.write.mode("append").partitionBy("period").parquet(log_path)
        period_bounds = (
            min_slot // self.slots_per_partition,
            max_slot // self.slots_per_partition,
        )
        event_log = (
            batch_df.sparkSession.read.schema(batch_df.schema)
            .parquet(storage.literal(log_path))
            .filter(
                col("period").between(*period_bounds)
                & col("slot").between(min_slot, max_slot)
            )
        )
        affected_events = join_lookup(
            event_log,
            _affected_time_buckets(batch_df),
            [*OBJECT_KEYS, "slot", "is_delivery"],
            "left_semi",
        )
        matches = notification_ops.match_uploads_to_deliveries(
            affected_events.distinct(), self.patience
        )
        self.table.upsert(matches, batch_id)


def _affected_time_buckets(batch_df: DataFrame) -> DataFrame:
    """Return the time buckets of uploads the batch can affect and of their candidate deliveries."""
    offsets = {False: (-1, 0), True: (-1, 0, 1)}
    time_buckets = [
        struct(
            (col("slot") + offset).alias("slot"), lit(is_delivery).alias("is_delivery")
        )
        for is_delivery in offsets
        for offset in offsets[is_delivery]
    ]
    return batch_df.select(*OBJECT_KEYS, inline(array(*time_buckets))).distinct()


def _distinct_started_deliveries(notifications: DataFrame) -> DataFrame:
    deliveries = notification_ops.filter_started(notification_ops.route(notifications))
    projected = deliveries.select(*notifications.drop("payload").columns, "input_path")
    return deduplicate_stream(projected, "delivery_id")
