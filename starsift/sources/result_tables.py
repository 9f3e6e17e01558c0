"""Parquet result tables with append-only, idempotent writes."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from starsift.operators.skew import (
    Transform,
    latest_per_group,
    filter_by_keys,
    apply_per_group,
)
from starsift.sources import storage


def write_committed(df: DataFrame, location: str) -> None:
    """Write a new table with a ``_SUCCESS`` marker, even if the cluster disables markers."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.parquet(location)


def append_new(df: DataFrame, location: str, keys: Sequence[str]) -> None:
    """Append the rows whose ``keys`` are not already in the table at ``location``.

    For small inputs, the scan of the existing table is pruned on the first key column.
    """
    location = storage.absolute(location)
    if storage.exists(location):
        reader = df.sparkSession.read.schema(df.select(*keys).schema)
        existing_keys = filter_by_keys(
            reader.parquet(storage.literal(location)), df, keys[0]
        )
        df = df.join(existing_keys, list(keys), "left_anti").select(*df.columns)
    df.write.mode("append").parquet(location)


def quarantine_location(output: str, name: str) -> str:
    """Return the location of the quarantine table ``name`` under a job's output folder."""
    return f"{storage.absolute(output)}/_quarantine/{name}"


def quarantine(df: DataFrame, output: str, name: str, *keys: str) -> None:
    """Quarantine invalid rows for inspection, skipping ``keys`` that are already quarantined."""
    append_new(df, quarantine_location(output, name), keys)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table for streaming upserts, with one current row per key.

    Each micro-batch writes its changed rows to a separate folder, which is visible only once
    committed. Readers select the latest row per key, ordered by ``newest``, so write cost depends
    only on the changes. To keep reads cheap, the table is compacted into a new numbered generation
    every ``batches_per_generation`` batches. The previous generation is retained for in-flight
    readers, and older folders written by this instance are deleted. Those left by earlier runs
    can be expired separately.

    If ``lookup_key`` is set, rows are sorted by it to enable data skipping in :meth:`find`.
    """

    location: str
    schema: str
    keys: tuple[str, ...]
    newest: tuple[str, ...] = ("batch_id",)
    batches_per_generation: int = 50
    lookup_key: str | None = None
    _own_folders: list[tuple[int, str]] = field(
        default_factory=list, init=False, compare=False
    )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current row for each key."""
        _, batches = self._newest_generation()
        df = self._scan(spark, batches)
        return (self._merge(df) if len(batches) > 1 else df).drop("batch_id")

    def find(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose ``lookup_key`` is in ``keys_df``."""
        _, batches = self._newest_generation()
        df = self._scan(keys_df.sparkSession, batches)
        if batches:
            df = self._merge(filter_by_keys(df, keys_df, self.lookup_key))
        return df.drop("batch_id")

    def next_batch_id(self) -> int:
        """Return the next batch ID, for writes outside a streaming query."""
        return max(self._newest_generation()[1], default=-1) + 1

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch with at most one row per key. Can be passed to ``foreachBatch``."""
        generation, batches = self._newest_generation()
        if batch_id < max(batches, default=0):
            raise ValueError(
                f"{self.location} is already past batch {batch_id}."
                " A stream that starts afresh needs a new output folder."
            )
        if batch_id in batches:
            # A replayed batch is already committed, but must still run to update the streaming state.
            changes.write.format("noop").mode("append").save()
            return
        df = changes.withColumn("batch_id", lit(batch_id).cast("long"))
        df = df.select(*self._stored_schema().names)
        if len(batches) >= self.batches_per_generation:
            generation += 1
            df = self._merge(df.union(self._scan(changes.sparkSession, batches)))
            if self.lookup_key:
                df = df.repartitionByRange(self.lookup_key)
        if self.lookup_key:
            df = df.sortWithinPartitions(self.lookup_key)
        folder = f"{self._folder(generation)}/{batch_id}-{uuid.uuid4().hex}"
        write_committed(df, folder)
        self._own_folders.append((generation, folder))
        self._remove_own_folders_before(generation - 1)

    def _remove_own_folders_before(self, generation: int) -> None:
        while self._own_folders[0][0] < generation:
            _, folder = self._own_folders.pop(0)
            if storage.exists(folder):
                fs, path = storage.resolve_filesystem(folder)
                fs.delete_dir(path)

    def _merge(self, df: DataFrame) -> DataFrame:
        return latest_per_group(df, self.keys, self.newest)

    def _scan(self, spark: SparkSession, batches: dict[int, str]) -> DataFrame:
        folders = map(storage.literal, batches.values())
        return spark.read.schema(self._stored_schema()).parquet(*folders)

    def _stored_schema(self) -> StructType:
        return StructType.fromDDL(f"{self.schema}, batch_id bigint")

    def _folder(self, generation: int) -> str:
        return f"{storage.absolute(self.location)}/{generation}"

    def _newest_generation(self) -> tuple[int, dict[int, str]]:
        """Return the latest generation with a committed batch, and its folders by batch ID."""
        for generation in storage.list_numbered_folders(self.location):
            folder = self._folder(generation)
            if names := storage.list_committed_folders(folder):
                return generation, {
                    int(n.partition("-")[0]): f"{folder}/{n}" for n in names
                }
        return 0, {}


class TotalsTable(UpsertTable):
    """A table of running totals, where each micro-batch writes a delta per key."""

    def report(
        self,
        spark: SparkSession,
        group_keys: Sequence[str],
        text_col: str,
        transform: Transform,
    ) -> DataFrame:
        """Apply ``transform`` to the totals grouped by ``group_keys``, a subset of the table's keys.

        The aggregation and the transform share one shuffle; see
        :func:`starsift.operators.skew.apply_per_group`.
        """
        df = self._scan(spark, self._newest_generation()[1])
        return apply_per_group(
            df,
            group_keys,
            text_col,
            lambda subset_df: transform(self._merge(subset_df).drop("batch_id")),
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        sum_cols = [name for name in df.columns if name not in (*self.keys, "batch_id")]
        totals = df.groupBy(*self.keys).agg(
            F.max("batch_id").alias("batch_id"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        return totals.select(*df.columns)
