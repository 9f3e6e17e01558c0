"""DataFrame helpers for passing text to NumPy in bounded batches and joining the results back."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.llm import worker_memory
from starsift.llm.arrays import lengths_to_offsets
from starsift.operators.skew import join_lookup
from starsift.scratch import checkpoint

# Text bytes per batch, sized so that the derived arrays fit in the CPU caches.
BATCH_BYTES = 512 << 10

# With only a few numeric columns, this row limit keeps a broadcast well under 100 MB.
MAX_BROADCAST_ROWS = 500_000

ColumnBatch = Mapping[str, np.ndarray | pa.Array | list]


def sanitize_text(name: str = "text") -> Column:
    """Make a text column safe to decode: nulls become empty and invalid UTF-8 is replaced."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def doc_id() -> Column:
    """Cast ``doc_id`` from any integer type to long."""
    return col("doc_id").cast("long").alias("doc_id")


def row_key() -> Column:
    """Return a document join key that also works when ids are null or duplicated."""
    return xxhash64(col("doc_id").cast("long"), col("text").cast("string"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {column.lower() for column in df.columns}
    return next(
        candidate
        for n in itertools.count()
        if (candidate := f"_{name}_{n}") not in existing
    )


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices whose ``sizes`` sum to at most ``max_size``, or that contain a single item."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Group whole texts into slices of at most ``max_bytes``. A longer text gets its own slice."""
    return bounded_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split record batches to limit the number of text bytes per batch."""
    for batch in batches:
        for text_slice in text_slices(batch[column], max_bytes):
            yield batch[text_slice]


def map_partitions(
    df: DataFrame,
    schema: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields mappings of column name to values."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        worker_memory.release_memory()

    worker_memory.limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def with_text_columns(
    df: DataFrame,
    schema: str,
    func: Callable[[pa.Array], ColumnBatch],
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add or overwrite the columns that ``func`` computes from each batch of texts.

    Only the text column is sent to Python, and no shuffle is required.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = [
                pa.RecordBatch.from_pydict(
                    func(texts[text_slice]), arrow_schema
                ).to_struct_array()
                for text_slice in text_slices(texts, max_bytes)
            ]
            yield pa.chunked_array(chunks, pa.struct(arrow_schema)).combine_chunks()
        worker_memory.release_memory()

    worker_memory.limit_arrow_batch_size(df.sparkSession)
    # Mark the UDF nondeterministic so Spark doesn't inline it into a later filter and run it twice.
    compute_udf = arrow_udf(compute_columns, spark_schema).asNondeterministic()
    result_col = unique_column_name(df, "result")
    return (
        df.withColumn(result_col, compute_udf(sanitize_text()))
        .withColumns({name: col(result_col)[name] for name in spark_schema.names})
        .drop(result_col)
    )


def join_numeric_table(
    df: DataFrame, table: DataFrame, key: str, how: str
) -> DataFrame:
    """Join wide rows to a narrow numeric table, broadcasting it when small to avoid a shuffle."""
    table = checkpoint(table)
    if table.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(table), key, how)
    return join_lookup(df, table, [key], how)
