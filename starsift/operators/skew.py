"""Skew-resistant per-group operations that scale even when one group has a third of all rows.

Use these helpers in place of a plain window, which sends an entire group to one task.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from starsift.scratch import checkpoint

SortOrder = Sequence[Column | str]
Transform = Callable[[DataFrame], DataFrame]

MAX_BROADCAST_BYTES = 32 << 20
MAX_LISTED_KEYS = 200

# Word counts take about ten times as much memory as the source text.
TEXT_BYTES_PER_TASK = 16 << 20

# Hot lookup rows are broadcast twice, and a few tens of thousands already match most input rows.
_HOT_ROW_BYTES = 4 << 20

# Hash table overhead per row and per field, excluding string and array contents.
_BYTES_PER_ROW, _BYTES_PER_FIELD = 32, 8


def top_k_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    k: int,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``rank``.

    Spark applies the limit in every task before the shuffle, so a large group shuffles only
    ``k`` rows per task. This holds up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    rank = F.rank() if keep_ties else F.row_number()
    ranked = rows.withColumn(
        "rank", rank.over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col("rank") <= k)


def latest_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row of each group according to the ``order`` columns."""
    return top_k_per_group(rows, keys, [desc(name) for name in order], 1).drop("rank")


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key.

    Adaptive query execution broadcasts a small table and otherwise splits skewed partitions.
    It skips the split when an aggregation before or after the join shares the join's
    partitioning. Adding a hash of the keys as a join key forces a separate shuffle for the join.
    """
    hash_col, existing_cols = "_route", {
        name.lower() for name in rows.columns + table.columns
    }
    while hash_col in existing_cols:
        hash_col += "_"
    rows, table = (df.withColumn(hash_col, xxhash64(*keys)) for df in (rows, table))
    return rows.join(table, [hash_col, *keys], how).drop(hash_col)


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the ``rows`` whose ``key`` is in ``keys_df``, scanning as little data as possible.

    Small key sets use an IN filter for predicate pushdown; larger ones use a semi join.
    """
    keys_df = keys_df.select(key).distinct()
    values = [row[0] for row in keys_df.limit(MAX_LISTED_KEYS + 1).collect()]
    if len(values) <= MAX_LISTED_KEYS:
        return rows.filter(col(key).isin(values))
    return join_lookup(rows, keys_df, [key], "left_semi").select(*rows.columns)


def look_up_by_weight(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    weight: str,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left-join ``rows`` to a lookup ``table`` whose ``weight`` column holds key frequencies.

    A table of at most ``max_bytes`` is broadcast in full. Otherwise only its hot rows are:
    those whose share of the weight is at least their share of a fixed byte budget, so together
    they always fit it. Matching input rows, usually the majority, avoid the shuffle, and the
    remaining rows are no longer skewed.
    """
    table = checkpoint(table)
    row_bytes = _estimate_row_bytes(table)
    table_bytes, total_weight = table.agg(
        zeroifnull(F.sum(row_bytes)), F.sum(weight)
    ).first()
    if table_bytes <= max_bytes:
        return rows.join(broadcast(table), list(keys), "left")
    hot_lookup = broadcast(
        table.filter(
            col(weight) / total_weight >= row_bytes / min(max_bytes, _HOT_ROW_BYTES)
        )
    )
    cold_rows = rows.join(hot_lookup, list(keys), "left_anti")
    return rows.join(hot_lookup, list(keys)).unionByName(
        cold_rows.join(table, list(keys), "left")
    )


@dataclass(frozen=True)
class GroupSizes:
    """Text size in bytes of all groups and of hot groups, plus a predicate matching hot keys."""

    all_bytes: int
    hot_bytes: int
    in_hot_group: Column


def measure_group_sizes(
    rows: DataFrame, keys: Sequence[str], text: str, task_share: float = 1.0
) -> GroupSizes:
    """Eagerly measure the groups' ``text`` sizes in one scan, for :func:`apply_per_group`."""
    group_hash = xxhash64(*keys)
    size = col("size")
    row_bytes = zeroifnull(octet_length(text)) + _BYTES_PER_ROW
    sizes = rows.groupBy(group_hash.alias("group")).agg(F.sum(row_bytes).alias("size"))
    is_hot = size > TEXT_BYTES_PER_TASK * task_share / 4
    all_bytes, hot_bytes, hot_groups = sizes.agg(
        zeroifnull(F.sum(size)),
        zeroifnull(F.sum(when(is_hot, size))),
        collect_list(when(is_hot, col("group"))),
    ).first()
    return GroupSizes(all_bytes, hot_bytes, group_hash.isin(hot_groups))


def apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    text: str,
    transform: Transform,
    colocated_transform: Transform | None = None,
    task_share: float = 1.0,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Apply a ``transform`` that treats groups independently, bounding ``text`` bytes per task.

    Regular groups are partitioned by key, so aggregations and windows within them need no further
    shuffle; ``colocated_transform`` may rely on that. Hot groups are partitioned round-robin and
    always use ``transform``. ``task_share`` scales the default text budget per task.

    Groups are measured eagerly unless their ``sizes``, by all or some of the keys, are provided.
    """
    sizes = sizes or measure_group_sizes(rows, keys, text, task_share)
    if sizes.all_bytes <= TEXT_BYTES_PER_TASK and colocated_transform is None:
        return transform(rows)
    task_bytes = TEXT_BYTES_PER_TASK * task_share
    n_tasks = estimate_num_tasks(rows, (sizes.all_bytes - sizes.hot_bytes) / task_bytes)
    cold_result = (colocated_transform or transform)(
        rows.filter(~sizes.in_hot_group).repartition(n_tasks, *keys)
    )
    if not sizes.hot_bytes:
        return cold_result
    n_tasks = estimate_num_tasks(rows, sizes.hot_bytes / task_bytes)
    return cold_result.unionByName(
        transform(rows.filter(sizes.in_hot_group).repartition(n_tasks))
    )


def estimate_num_tasks(rows: DataFrame, min_tasks: float) -> int:
    """Round ``min_tasks`` up, to at least the default parallelism so that no core is idle."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(min_tasks))


def apply_per_partition(
    rows: DataFrame, function: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply a function to each partition as one Arrow table. Callers must bound partition size."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if nonempty_batches := [batch for batch in batches if batch.num_rows]:
            yield from function(pa.Table.from_batches(nonempty_batches)).to_batches()

    return rows.mapInArrow(process_partition, schema)


def with_running_total(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, value: Column, name: str
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row."""
    aggregated = _with_preceding_aggregates(rows, keys, order, F.sum, value)
    preceding_sum = coalesce("_in_piece", lit(0)) + coalesce("_before_piece", lit(0))
    return aggregated.select(*rows.columns, (preceding_sum + value).alias(name))


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, name: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return number_sorted_rows(sort_into_partitions(rows, keys, order), keys, name)


def sort_into_partitions(
    rows: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Sort rows into balanced range partitions, splitting large groups, and checkpoint them."""
    sorted_rows = _range_partition(rows, keys, order).sortWithinPartitions(
        *keys, *order
    )
    return checkpoint(sorted_rows.withColumn("_row", monotonically_increasing_id()))


def number_sorted_rows(
    sorted_rows: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number per group to the output of :func:`sort_into_partitions`.

    Row ids are consecutive within a partition, so one offset per group and partition is enough.
    """
    last_row_number = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_piece"))
    offsets = (
        sorted_rows.groupBy(*keys, "_piece")
        .agg(count("*").alias("_size"), F.max("_row").alias("_last_row"))
        .select(
            *keys,
            "_piece",
            "_size",
            (last_row_number - col("_last_row")).alias("_shift"),
        )
    )
    rows_with_offsets = look_up_by_weight(
        sorted_rows, offsets, [*keys, "_piece"], "_size"
    )
    row_number = (col("_row") + col("_shift")).alias(name)
    return rows_with_offsets.select(
        *sorted_rows.drop("_piece", "_row").columns, row_number
    )


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the previous non-null ``value`` within each group."""
    aggregated = _with_preceding_aggregates(
        rows, keys, order, F.max, _value_with_sort_key(order, value)
    )
    return aggregated.select(
        *rows.columns, coalesce("_in_piece", "_before_piece").value.alias(name)
    )


def with_next(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the next non-null ``value`` within each group."""
    aggregated = _with_preceding_aggregates(
        rows, keys, [desc(n) for n in order], F.min, _value_with_sort_key(order, value)
    )
    return aggregated.select(
        *rows.columns, coalesce("_in_piece", "_before_piece").value.alias(name)
    )


def _estimate_row_bytes(table: DataFrame) -> Column:
    non_numeric_cols = [
        field.name
        for field in table.schema
        if not isinstance(field.dataType, NumericType)
    ]
    fixed_bytes = lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(table.columns))
    return sum(
        (zeroifnull(octet_length(col(n).cast("string"))) for n in non_numeric_cols),
        fixed_bytes,
    )


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Range-partition rows, splitting large groups, and add the partition id as ``_piece``."""
    return rows.repartitionByRange(*keys, *order).withColumn(
        "_piece", spark_partition_id()
    )


def _value_with_sort_key(order: Sequence[str], value: Column) -> Column:
    return when(value.isNotNull(), struct(*order, value.alias("value")))


def _with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    agg_func: Callable[[Column | str], Column],
    value: Column,
) -> DataFrame:
    """Aggregate the preceding rows in each row's group as ``_in_piece`` and ``_before_piece``.

    A window covers preceding rows in the same partition. Earlier partitions each contribute one
    partial aggregate per group. Keys must not be null, and ``order`` must have no ties.
    """
    partitioned = checkpoint(_range_partition(rows, keys, order))
    across_partitions = Window.partitionBy(*keys).orderBy("_piece")
    within_partition = Window.partitionBy(*keys, "_piece").orderBy(*order)
    frame = (Window.unboundedPreceding, -1)
    prefix_aggregates = (
        partitioned.groupBy(*keys, "_piece")
        .agg(agg_func(value).alias("_total"))
        .withColumn(
            "_before_piece",
            agg_func("_total").over(across_partitions.rowsBetween(*frame)),
        )
        .filter(col("_before_piece").isNotNull())
    )
    # The broadcast has at most one row per partition: only its first group can have started earlier.
    return partitioned.withColumn(
        "_in_piece", agg_func(value).over(within_partition.rowsBetween(*frame))
    ).join(broadcast(prefix_aggregates), [*keys, "_piece"], "left")
