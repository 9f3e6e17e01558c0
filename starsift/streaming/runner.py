"""Start streaming queries that can resume from a checkpoint."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starsift.sources import storage

# State never expires, so keep it on disk in RocksDB and upload only its changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_STATIC_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_ADAPTIVE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"


def start(
    changes: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output: str,
    every: str | None,
) -> StreamingQuery:
    """Pass each micro-batch of new or updated rows to ``handler``, checkpointing under ``output``.

    If ``every`` is a trigger interval, such as ``"1 minute"``, the query keeps running. Otherwise
    it processes all available data and stops. A batch may be replayed to ``handler`` after a crash.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        _disable_static_broadcast(batch_df.sparkSession)
        handler(batch_df, batch_id)

    with _temporary_defaults(changes.sparkSession, _STATE_SETTINGS):
        return (
            changes.writeStream.outputMode("update")
            .option("checkpointLocation", f"{storage.absolute(output)}/_progress")
            .trigger(**trigger)
            .foreachBatch(handle_batch)
            .start()
        )


def _disable_static_broadcast(stream_session: SparkSession) -> None:
    """Disable broadcast joins based on size estimates in the stream's cloned session.

    Spark derives every table's size estimate from the batch size, but a few bytes of
    notifications can reference an arbitrary amount of file data.
    """
    conf = stream_session.conf
    if conf.get(_ADAPTIVE_BROADCAST_THRESHOLD_KEY, None) is None:
        conf.set(
            _ADAPTIVE_BROADCAST_THRESHOLD_KEY, conf.get(_STATIC_BROADCAST_THRESHOLD_KEY)
        )
    conf.set(_STATIC_BROADCAST_THRESHOLD_KEY, "-1")


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys, so that a starting query inherits them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
