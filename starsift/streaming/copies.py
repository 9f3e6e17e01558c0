"""Streaming deduplication."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate the entire stream by ``key``, assuming rows with the same key are identical.

    Streaming ``dropDuplicates`` shuffles every duplicate to the task that owns the key, so a
    heavily redelivered row would create a hot partition. Map-side deduplication limits this skew.
    """
    return df.mapInArrow(_distinct_per_batch, df.schema).dropDuplicates([key])


def _distinct_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([]).to_batches()
