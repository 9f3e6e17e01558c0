"""Detect benchmark contamination in documents using SimHash over item-length sliding windows.

Texts are compared as word shingles, ignoring case and punctuation. Benchmark shingles are weighted
by byte length, since long words are rare; all other shingles have zero weight. For each item
length, a window slides over each document and a 64-bit SimHash is computed from its weighted
shingles. A multi-index lookup returns all items of that length within a Hamming radius. Candidates
are then verified by exact similarity: the fraction of the item's weight contained in the window.

The corpus is scanned in a single pass, and only matches are shuffled. A benchmark that is too large
for one index is split into blocks. In that case the scan only materializes the candidate texts that
may contain an item from any block, and each block is matched against those candidates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    octet_length,
    regexp_count,
    split,
    struct,
    zeroifnull,
)

from starsift.llm import frames
from starsift.llm.arrays import (
    HashLookup,
    lengths_to_offsets,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
)
from starsift.llm.hamming import FINGERPRINT_BITS, HammingIndex
from starsift.llm.words import Words, letter_or_digit
from starsift.operators.skew import with_running_total
from starsift.scratch import checkpoint, materialize_as_parquet

_MATCH_SCHEMA = "row_key long, doc_id long, item_id long, similarity double, first_word long, n_words long"

# Minimum size counted per item, to account for the overhead of its index entries.
_MIN_ITEM_BYTES = 400

# Number of shingles fingerprinted or verified per batch.
_SHINGLES_PER_BATCH = 1 << 15

# Bloom filter sizing: 32 MB of 64-bit cells, with all bits of a shingle set in a single cell.
_SCREEN_CELLS, _BITS_PER_SHINGLE = 1 << 22, 5


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds and index settings for contamination detection.

    An exact copy has Hamming distance 0 and is always detected. A copy containing 80% of an item
    differs by 9 bits on average, and is within the default ``radius`` about 95% of the time.
    ``block_bytes`` limits the size of each broadcast block of the benchmark.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 14
    index_blocks: int = 5
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_similarity <= 1:
            raise ValueError(
                "Shingles need a word, and the similarity must lie in (0, 1]."
            )
        if (
            not 2 <= self.index_blocks <= FINGERPRINT_BITS
            or not 0 <= self.radius < 4 * self.index_blocks
        ):
            raise ValueError(
                "Use 2 to 64 index blocks, and more than one per 4 bits of radius."
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the best window per matching document and benchmark item (``item_id``, ``text``).

    A match spans ``n_words`` words starting at the zero-based ``first_word``; ties go to the
    earliest window. Null texts never match, nor do texts or items shorter than one shingle. Items
    with identical text are reported under the smallest id. Duplicate rows are reported once.
    """
    return _find_best_matches(docs, benchmark, rules).drop("row_key")


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and the max ``similarity`` (0 if no match) to every row.

    Each row is evaluated on its own text, regardless of its id. Existing columns with these names
    are overwritten.
    """
    key_col = frames.unique_column_name(docs, "key")
    summary_col = frames.unique_column_name(docs, "found")
    summary = struct(
        count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    grouped_matches = _find_best_matches(docs, benchmark, rules).groupBy(
        col("row_key").alias(key_col)
    )
    keyed_df = docs.withColumn(key_col, frames.row_key())
    return (
        frames.join_numeric_table(
            keyed_df, grouped_matches.agg(summary.alias(summary_col)), key_col, "left"
        )
        .withColumn("contaminated", col(summary_col).isNotNull())
        .withColumns(
            {
                name: zeroifnull(col(summary_col)[name])
                for name in ("n_items", "similarity")
            }
        )
        .drop(key_col, summary_col)
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the uncontaminated rows unchanged. An empty benchmark keeps every row."""
    key_col = frames.unique_column_name(docs, "key")
    matches_df = _find_best_matches(docs, benchmark, rules).select(
        col("row_key").alias(key_col)
    )
    keyed_df = docs.withColumn(key_col, frames.row_key())
    return frames.join_numeric_table(keyed_df, matches_df, key_col, "left_anti").drop(
        key_col
    )


def with_long_sentences(benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """Return each item plus its sentences of at least ``min_words`` words, under the same id.

    This detects partial items whose other sentences were removed from a document.
    """
    sentences = split("text", r"(?<=[.!?])\s+|\s*\n\s*")
    long_sentences = F.filter(
        sentences, lambda text: regexp_count(text, lit(r"\S+")) >= min_words
    )
    return benchmark.select(
        "item_id", explode(array_append(long_sentences, col("text"))).alias("text")
    )


class BenchmarkIndex:
    """Index of the weighted shingles and item fingerprints of one benchmark block."""

    def __init__(self, items: pa.Table, rules: ContaminationConfig) -> None:
        self._rules = rules
        texts = items["text"].combine_chunks()
        long_enough = _words(texts).counts >= rules.shingle_words
        self.item_ids = items["item_id"].combine_chunks().filter(long_enough)
        hashes, weights, offsets = _weighted_shingles(texts.filter(long_enough), rules)
        sizes = np.diff(offsets)

        vocabulary, first_indices, shingles = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        self._weights = weights[first_indices]
        self._lookup = HashLookup(vocabulary)
        self._planes = mix64(vocabulary)
        self._uses, self._n_uses = np.unique(
            lengths_to_segment_ids(sizes) << 32 | shingles, return_counts=True
        )
        self._item_weights = np.diff(
            lengths_to_offsets(self._weights[shingles])[offsets]
        )
        self._lightest = {
            n: self._item_weights[sizes == n].min() for n in set(sizes.tolist())
        }

        fingerprints = np.zeros(len(sizes), np.uint64)
        for chunk in frames.bounded_slices(sizes, _SHINGLES_PER_BATCH):
            votes = self._running_votes(
                shingles[offsets[chunk.start] : offsets[chunk.stop]]
            )
            fingerprints[chunk] = _votes_to_fingerprints(
                np.diff(votes[lengths_to_offsets(sizes[chunk])], axis=0)
            )
        self._index = HammingIndex(
            fingerprints, sizes, rules.radius, rules.index_blocks
        )

    def matches(self, texts: pa.Array) -> Iterator[dict[str, np.ndarray]]:
        """Yield the verified matching windows, with their ``text`` and ``item`` indices.

        Only windows that start at a weighted shingle are checked, since any other window contains
        a subset of the weighted shingles of one of those. Windows with too little weight to reach
        the threshold are not fingerprinted.
        """
        hashes, offsets = _words(texts).shingles(self._rules.shingle_words)
        hit_indices, shingles = self._lookup.find(hashes)
        text_indices = np.searchsorted(offsets, hit_indices, "right") - 1
        positions = text_indices << 32 | hit_indices - offsets[text_indices]
        for start in range(0, len(positions), _SHINGLES_PER_BATCH):
            chunk = slice(start, start + _SHINGLES_PER_BATCH + max(self._lightest))
            yield from self._search(positions[chunk], shingles[chunk])

    def _search(
        self, positions: np.ndarray, shingles: np.ndarray
    ) -> Iterator[dict[str, np.ndarray]]:
        votes = self._running_votes(shingles)
        cumulative_weights = lengths_to_offsets(self._weights[shingles])
        threshold = self._rules.min_similarity
        for size, min_weight in self._lightest.items():
            ends = np.searchsorted(positions, positions[:_SHINGLES_PER_BATCH] + size)
            weights = cumulative_weights[ends] - cumulative_weights[: len(ends)]
            starts = np.flatnonzero(weights / min_weight >= threshold)
            if not len(starts):
                continue
            windows, items = self._index.search(
                _votes_to_fingerprints(votes[ends[starts]] - votes[starts]), size
            )
            # A hit only locates an item roughly; overlapping windows may match it better.
            low, high = np.searchsorted(
                positions[starts], positions[starts[windows]] + [[-size], [size]]
            )
            candidates = starts[concat_ranges(low, high - low)] << 32 | np.repeat(
                items, high - low
            )
            starts, items = np.divmod(np.unique(candidates), 1 << 32)
            for chunk in frames.bounded_slices(
                ends[starts] - starts, _SHINGLES_PER_BATCH
            ):
                first, end = starts[chunk], ends[starts[chunk]]
                similarity = self._similarity(
                    shingles, first, end - first, items[chunk]
                )
                columns = {
                    "text": positions[first] >> 32,
                    "item": items[chunk],
                    "similarity": similarity,
                    "first_word": positions[first] & 0xFFFFFFFF,
                    "n_words": positions[end - 1]
                    - positions[first]
                    + self._rules.shingle_words,
                }
                yield {
                    name: column[similarity >= threshold]
                    for name, column in columns.items()
                }

    def _running_votes(self, shingles: np.ndarray) -> np.ndarray:
        """Return prefix sums of the signed weights per bit, so a window takes one subtraction."""
        bits = np.unpackbits(self._planes[shingles].view(np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        votes = np.zeros((len(shingles) + 1, FINGERPRINT_BITS), np.int64)
        np.cumsum(
            (2 * bits.view(np.int8) - 1) * self._weights[shingles, None],
            0,
            out=votes[1:],
        )
        return votes

    def _similarity(
        self,
        shingles: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        items: np.ndarray,
    ) -> np.ndarray:
        """Compute each item's weighted containment in its window, using multiset intersection."""
        window_keys = (
            lengths_to_segment_ids(lengths) << 32
            | shingles[concat_ranges(starts, lengths)]
        )
        unique_keys, window_counts = np.unique(window_keys, return_counts=True)
        windows, shingles = np.divmod(unique_keys, 1 << 32)
        item_keys = items[windows] << 32 | shingles
        indices = np.searchsorted(self._uses, item_keys).clip(max=len(self._uses) - 1)
        item_counts = np.where(
            self._uses[indices] == item_keys, self._n_uses[indices], 0
        )
        shared_weights = (
            np.minimum(window_counts, item_counts) * self._weights[shingles]
        )
        return (
            np.bincount(windows, shared_weights, len(items)) / self._item_weights[items]
        )


class ShingleBloomFilter:
    """Bloom filter over the shingles of any number of items, used to prefilter texts.

    False positives are possible but false negatives are not, so a contaminated text is never
    filtered out. The false positive rate grows with the size of the benchmark.
    """

    def __init__(
        self, rules: ContaminationConfig, n_cells: int = _SCREEN_CELLS
    ) -> None:
        self._rules = rules
        self._cells = np.zeros(n_cells, np.uint64)
        self._lightest: dict[int, int] = {}

    def add(self, items: pa.Array) -> None:
        """Add the shingles of the given item texts to the filter."""
        items = items.filter(_words(items).counts >= self._rules.shingle_words)
        hashes, weights, offsets = _weighted_shingles(items, self._rules)
        np.bitwise_or.at(self._cells, *self._marks(hashes))
        item_weights = np.diff(lengths_to_offsets(weights)[offsets])
        for size, weight in zip(np.diff(offsets).tolist(), item_weights.tolist()):
            self._lightest[size] = min(weight, self._lightest.get(size, weight))

    def may_hold_item(self, texts: pa.Array) -> np.ndarray:
        """Flag texts where a window's hits have enough weight to match an item of that length."""
        hashes, weights, offsets = _weighted_shingles(texts, self._rules)
        cells, masks = self._marks(hashes)
        hit_indices = np.flatnonzero(self._cells[cells] & masks == masks)
        text_indices = np.searchsorted(offsets, hit_indices, "right") - 1
        positions = text_indices << 32 | hit_indices - offsets[text_indices]
        cumulative_weights = lengths_to_offsets(weights[hit_indices])
        is_candidate = np.zeros(len(texts), bool)
        for size, min_weight in self._lightest.items():
            window_weights = (
                cumulative_weights[np.searchsorted(positions, positions + size)]
                - cumulative_weights[:-1]
            )
            is_candidate[
                text_indices[window_weights / min_weight >= self._rules.min_similarity]
            ] = True
        return is_candidate

    def _marks(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cell index and bit mask for each shingle hash."""
        bits = (
            np.uint64(1) << (hashes >> 6 * n & 63) for n in range(_BITS_PER_SHINGLE)
        )
        return (hashes >> 32).view(np.int64) % len(self._cells), reduce(
            np.bitwise_or, bits
        )


def _find_best_matches(
    docs: DataFrame, benchmark: DataFrame, rules: ContaminationConfig
) -> DataFrame:
    texts_df = docs.select(
        frames.row_key().alias("row_key"), frames.doc_id(), frames.sanitize_text()
    )
    sc = docs.sparkSession.sparkContext
    bloom_filter = ShingleBloomFilter(rules)
    blocks = []
    for items in _iter_benchmark_blocks(benchmark, rules.block_bytes):
        bloom_filter.add(items["text"].combine_chunks())
        blocks.append(sc.broadcast(items))
    if len(blocks) > 1:
        texts_df = materialize_as_parquet(
            _filter_candidates(texts_df, sc.broadcast(bloom_filter)), "suspects"
        )
    match_dfs = [_find_block_matches(texts_df, block, rules) for block in blocks]
    best_match = F.min(
        struct(-col("similarity"), "first_word", "n_words", "similarity")
    )
    return (
        reduce(
            DataFrame.unionByName,
            match_dfs or [docs.sparkSession.createDataFrame([], _MATCH_SCHEMA)],
        )
        .groupBy("row_key", "doc_id", "item_id")
        .agg(best_match.alias("best"))
        .select(
            "row_key",
            "doc_id",
            "item_id",
            "best.similarity",
            "best.first_word",
            "best.n_words",
        )
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Return the deduplicated items in blocks that exceed ``block_bytes`` by at most one item."""
    items_df = benchmark.groupBy(frames.sanitize_text()).agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    item_bytes = greatest(octet_length("text"), lit(_MIN_ITEM_BYTES))
    n_blocks = math.ceil(
        items_df.agg(zeroifnull(F.sum(item_bytes))).first()[0] / block_bytes
    )
    blocks = [items_df]
    if n_blocks > 1:
        items_df = checkpoint(
            with_running_total(items_df, [], ["text"], item_bytes, "end")
        )
        block_id = floor((col("end") - 1) / block_bytes)
        blocks = [items_df.filter(block_id == n).drop("end") for n in range(n_blocks)]
    return filter(len, (block.toArrow() for block in blocks))


def _filter_candidates(texts_df: DataFrame, bloom_filter: Broadcast) -> DataFrame:
    def flag_candidates(batch: pa.Array) -> frames.ColumnBatch:
        return {"suspect": bloom_filter.value.may_hold_item(batch)}

    flagged_df = frames.with_text_columns(texts_df, "suspect boolean", flag_candidates)
    return flagged_df.filter("suspect").drop("suspect")


def _find_block_matches(
    texts_df: DataFrame, block: Broadcast, rules: ContaminationConfig
) -> DataFrame:
    def scan_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[frames.ColumnBatch]:
        index = BenchmarkIndex(block.value, rules)
        for batch in frames.split_batches(batches):
            if chunks := list(index.matches(batch["text"])):
                matches = {
                    name: np.concatenate([chunk[name] for chunk in chunks])
                    for name in chunks[0]
                }
                yield matches | {
                    "row_key": batch["row_key"].take(matches["text"]),
                    "doc_id": batch["doc_id"].take(matches["text"]),
                    "item_id": index.item_ids.take(matches["item"]),
                }

    return frames.map_partitions(texts_df, _MATCH_SCHEMA, scan_partition)


def _words(texts: pa.Array) -> Words:
    return Words(pc.utf8_lower(texts), letter_or_digit)


def _weighted_shingles(
    texts: pa.Array, rules: ContaminationConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each shingle's hash and byte length, and the shingle offsets of each text."""
    words = _words(texts)
    hashes, offsets = words.shingles(rules.shingle_words)
    sizes = np.diff(offsets)
    cumulative_bytes = lengths_to_offsets(words.ends - words.starts)
    first_word = concat_ranges(words.bounds[:-1], sizes)
    end_word = np.minimum(
        first_word + rules.shingle_words, np.repeat(words.bounds[1:], sizes)
    )
    return hashes, cumulative_bytes[end_word] - cumulative_bytes[first_word], offsets


def _votes_to_fingerprints(votes: np.ndarray) -> np.ndarray:
    return np.packbits(votes > 0, axis=1).view(np.uint64).ravel()
