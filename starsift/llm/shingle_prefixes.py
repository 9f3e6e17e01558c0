"""Shingle sets and their prefixes, ordered by ascending frequency, for prefix filtering.

Frequencies are counted over all documents. The shingles of a block of texts are shuffled to buckets
for counting and back, as one row per block and bucket: four bytes per shingle, and two for its
set's index in the block. Most shingles are unique to one set and aren't shuffled back. A set whose
prefix contains only unique shingles can't match another set and is pruned.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, desc, inline, zeroifnull

from starsift.llm import arrays, frames
from starsift.llm.words import Words

_PROFILE_SCHEMA = "doc_id long, row_key long, set_id long, size long, repeated array<long>, n array<int>"
_SHUFFLE_RECORD_SCHEMA = (
    "block long, bucket long, owners array<short>, names array<int>, classes array<short>,"
    " sets array<struct<set_id: long, row_key: long, size: long>>"
)
_PREFIX_SCHEMA = (
    "set_id long, row_key long, size long, n_unique long, prefix array<long>"
)

# Each text counts as at least _MIN_TEXT_BYTES, so that an index within a block fits in 15 bits.
_BLOCK_BYTES, _MIN_TEXT_BYTES = 2 << 20, 64

# A key stores the shingle id in this many low bits, and the frequency class in the bits above.
_SHINGLE_ID_BITS = 52
_CLASSES_PER_DOUBLING = 32

# A block reports a shingle as a hot key candidate if it occurs in at least this many of its sets.
_MIN_SETS_IN_BLOCK = 3
_MAX_HOT_SHINGLES = 1 << 18


@dataclass(frozen=True)
class PartitioningConfig:
    """Partitioning settings for shingle counting. They don't affect the results.

    Each task counts about ``shingles_per_task`` shingles. Shingles in at least ``hot_sets`` sets
    are counted up front, and their occurrences are salted across tasks to avoid skew.
    """

    shingles_per_task: int = 2_000_000
    hot_sets: int = 5_000


class ShingleSets:
    """The distinct shingles of each text in a batch, as 64-bit hashes after ASCII lowercasing."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        hashes, sizes = zip(
            *(
                _distinct_shingles(texts[part], width)
                for part in frames.text_slices(texts)
            )
        )
        self.hashes = np.concatenate(hashes)
        self.sizes = np.concatenate(sizes)
        self.bounds = arrays.lengths_to_offsets(self.sizes)
        self.set_ids = arrays.mix64(arrays.sum_segments(self.hashes, self.bounds)).view(
            np.int64
        )

    def unseen(self, seen: set[int]) -> np.ndarray:
        """Return a mask of the non-empty sets seen for the first time, and update ``seen``."""
        is_new = np.zeros(len(self.sizes), bool)
        for index, set_id in enumerate(self.set_ids.tolist()):
            is_new[index] = set_id not in seen
            seen.add(set_id)
        return is_new & (self.sizes > 0)


def profile_documents(docs: DataFrame, width: int) -> DataFrame:
    """Compute the ``set_id`` and ``size`` of each row's shingle set.

    The first row of each block also lists the block's ``repeated`` shingles and their set counts,
    so that finding hot shingles doesn't need a separate pass.
    """

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[frames.ColumnBatch]:
        seen: set[int] = set()
        for batch in _iter_blocks(batches):
            sets = ShingleSets(batch["text"], width)
            hashes = sets.hashes[np.repeat(sets.unseen(seen), sets.sizes)]
            shingles, counts = np.unique(hashes.view(np.int64), return_counts=True)
            is_repeated = counts >= _MIN_SETS_IN_BLOCK
            first_row_offsets = np.append(0, np.full(len(batch), is_repeated.sum()))
            yield {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                "set_id": sets.set_ids,
                "size": sets.sizes,
                "repeated": arrays.to_list_array(
                    shingles[is_repeated], first_row_offsets
                ),
                "n": arrays.to_list_array(
                    counts[is_repeated].astype(np.int32), first_row_offsets
                ),
            }

    texts = docs.select(
        frames.doc_id(), frames.row_key().alias("row_key"), frames.sanitize_text()
    )
    return frames.map_partitions(texts, _PROFILE_SCHEMA, profile_partition)


def get_distinct_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return the ``shingles`` of each distinct shingle set in the documents."""

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[frames.ColumnBatch]:
        for batch in frames.split_batches(batches):
            sets = ShingleSets(batch["text"], width)
            shingles = arrays.to_list_array(sets.hashes.view(np.int64), sets.bounds)
            yield {"set_id": sets.set_ids, "shingles": shingles}

    texts = docs.select(frames.sanitize_text())
    shingled = frames.map_partitions(
        texts, "set_id long, shingles array<long>", shingle_partition
    )
    return shingled.dropDuplicates(["set_id"])


def find_shared_prefixes(
    docs: DataFrame,
    profiles: DataFrame,
    width: int,
    min_percent: int,
    config: PartitioningConfig,
) -> DataFrame:
    """Return the distinct sets that may match another, each with its sorted ``prefix`` keys.

    A set's prefix is its ``size - ceil(size * min_percent / 100) + 1`` rarest shingles; similar
    sets always share one of them. The first ``n_unique`` occur in no other set and are omitted.
    Key collisions between different shingles are possible, but can only add candidates.
    """
    sc = docs.sparkSession.sparkContext
    n_shingles = profiles.agg(zeroifnull(F.sum("size"))).first()[0]
    n_buckets = max(
        sc.defaultParallelism, math.ceil(n_shingles / config.shingles_per_task)
    )
    hot_shingles = sc.broadcast(_find_hot_shingles(profiles, config.hot_sets))

    def bucket_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[frames.ColumnBatch]:
        lookup = arrays.HashLookup(hot_shingles.value[0])
        seen = set()
        for batch in _iter_blocks(batches):
            sets = ShingleSets(batch["text"], width)
            if (is_new := sets.unseen(seen)).any():
                yield _build_shuffle_records(
                    sets, is_new, batch["row_key"].to_numpy(), lookup, n_buckets
                )

    def count_shingles(records: pa.Table) -> pa.Table:
        bucket = records["bucket"][0].as_py()
        shingle_ids = _flatten_to_numpy(records["names"])
        counts = (
            _count_occurrences(shingle_ids)
            if bucket < n_buckets
            else hot_shingles.value[1][shingle_ids]
        )
        return _with_frequency_classes(records, counts)

    def build_prefixes(records: pa.Table) -> pa.Table:
        return _build_block_prefixes(records, min_percent, n_buckets)

    # Sort within partitions so that a retried task produces identical blocks.
    texts = docs.select(frames.row_key().alias("row_key"), frames.sanitize_text())
    return (
        frames.map_partitions(
            texts.sortWithinPartitions("row_key"),
            _SHUFFLE_RECORD_SCHEMA,
            bucket_shingles,
        )
        .groupBy("bucket")
        .applyInArrow(count_shingles, _SHUFFLE_RECORD_SCHEMA)
        .groupBy("block")
        .applyInArrow(build_prefixes, _PREFIX_SCHEMA)
        .groupBy("set_id", "size", "n_unique", "prefix")
        .agg(F.min("row_key").alias("row_key"))
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.maximum(pc.binary_length(batch["text"]).to_numpy(), _MIN_TEXT_BYTES)
        yield from (batch[part] for part in frames.bounded_slices(sizes, _BLOCK_BYTES))


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = Words(pc.ascii_lower(texts)).shingles(width)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first = arrays.differs_from_previous(hashes)
    is_first[offsets[offsets < len(hashes)]] = True
    return hashes[is_first], arrays.sum_segments(is_first, offsets)


def _find_hot_shingles(
    profiles: DataFrame, min_sets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hottest shingles, sorted by hash, and their counts. Others are counted as usual."""
    hottest = (
        profiles.select(inline(arrays_zip("repeated", "n")))
        .groupBy("repeated")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") >= min_sets)
        .orderBy(desc("n"), "repeated")
        .limit(_MAX_HOT_SHINGLES)
        .toArrow()
    )
    hashes = hottest["repeated"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], hottest["n"].to_numpy()[order]


def _assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).view(
        np.int64
    )


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, how many times its value occurs in the array."""
    packed = values.astype(np.int64) << 32 | np.arange(len(values))
    packed.sort()
    run_starts = np.flatnonzero(arrays.differs_from_previous(packed >> 32))
    run_lengths = np.diff(run_starts, append=len(values)).astype(np.int32)
    counts = np.empty(len(values), np.int32)
    counts[packed & 0xFFFFFFFF] = np.repeat(run_lengths, run_lengths)
    return counts


def _build_shuffle_records(
    sets: ShingleSets,
    is_new: np.ndarray,
    row_keys: np.ndarray,
    hot_lookup: arrays.HashLookup,
    n_buckets: int,
) -> frames.ColumnBatch:
    """Group the shingles of a block's new sets into one row per bucket.

    One row also holds the set metadata. Hot shingles use a second bucket range, salted by set id.
    """
    set_ids = sets.set_ids[is_new]
    sizes = sets.sizes[is_new]
    hashes = sets.hashes[np.repeat(is_new, sets.sizes)]
    set_indices = arrays.lengths_to_segment_ids(sizes)
    shingle_ids = hashes.astype(np.uint32).view(np.int32)
    buckets = _assign_buckets(hashes, n_buckets)
    hot_positions, hot_ids = hot_lookup.find(hashes)
    shingle_ids[hot_positions] = hot_ids
    salted = hashes[hot_positions] ^ set_ids[set_indices[hot_positions]].view(np.uint64)
    buckets[hot_positions] = n_buckets + _assign_buckets(salted, n_buckets)

    order = np.argsort(buckets.astype(np.min_scalar_type(2 * n_buckets)), kind="stable")
    starts = np.flatnonzero(arrays.differs_from_previous(buckets[order]))
    offsets = np.append(starts, len(order))
    # The block id is unique within a partition, since a set is new in at most one of its blocks.
    block_id = int(set_ids[0]) ^ TaskContext.get().partitionId()
    set_metadata = pa.record_batch(
        {"set_id": set_ids, "row_key": row_keys[is_new], "size": sizes}
    )
    metadata_offsets = len(set_metadata) * (
        np.arange(len(offsets)) > block_id % len(starts)
    )
    return {
        "block": np.full(len(starts), block_id),
        "bucket": buckets[order[starts]],
        "owners": arrays.to_list_array(set_indices.astype(np.int16)[order], offsets),
        "names": arrays.to_list_array(shingle_ids[order], offsets),
        "classes": pa.nulls(len(starts)),
        "sets": arrays.to_list_array(set_metadata.to_struct_array(), metadata_offsets),
    }


def _with_frequency_classes(records: pa.Table, counts: np.ndarray) -> pa.Table:
    """Keep only the shared shingles in each record and add their frequency classes."""
    shared = np.flatnonzero(counts > 1)
    offsets = np.searchsorted(
        shared, arrays.lengths_to_offsets(_lengths(records["names"]))
    )
    columns = {
        name: _flatten_to_numpy(records[name])[shared] for name in ("owners", "names")
    }
    columns["classes"] = (np.log2(counts[shared]) * _CLASSES_PER_DOUBLING).astype(
        np.int16
    )
    lists = {
        name: arrays.to_list_array(values, offsets) for name, values in columns.items()
    }
    return pa.table(
        {name: lists.get(name, records[name]) for name in records.column_names}
    )


def _build_block_prefixes(
    records: pa.Table, min_percent: int, n_buckets: int
) -> pa.Table:
    sets = pa.Table.from_struct_array(pc.list_flatten(records["sets"]))
    set_indices, shingle_ids, classes = (
        _flatten_to_numpy(records[name]) for name in ("owners", "names", "classes")
    )
    bucket_bits = (np.minimum(records["bucket"].to_numpy(), n_buckets) << 32) % (
        1 << _SHINGLE_ID_BITS
    )
    keys = np.repeat(bucket_bits, _lengths(records["names"])) | shingle_ids.view(
        np.uint32
    )
    keys |= classes.astype(np.int64) << _SHINGLE_ID_BITS

    sizes = sets["size"].to_numpy()
    n_shared = np.bincount(set_indices, minlength=len(sets))
    prefix_lengths = n_shared - (sizes * min_percent + 99) // 100 + 1
    is_candidate = prefix_lengths > 0
    keys = keys[is_candidate[set_indices]]
    set_indices = set_indices[is_candidate[set_indices]]
    prefix_indices = arrays.concat_ranges(
        arrays.lengths_to_offsets(n_shared[is_candidate])[:-1],
        prefix_lengths[is_candidate],
    )
    prefixes = keys[np.lexsort([keys, set_indices])[prefix_indices]]
    return (
        sets.append_column("n_unique", pa.array(sizes - n_shared))
        .filter(is_candidate)
        .append_column(
            "prefix",
            arrays.to_list_array(
                prefixes, arrays.lengths_to_offsets(prefix_lengths[is_candidate])
            ),
        )
    )


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _lengths(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy()
