"""Corpus-wide deduplication of spans of consecutive sentences.

Every span is hashed, and one global shuffle groups equal hashes. The first occurrence of a span,
by document id and then by position, is kept. Every sentence covered by a later occurrence is
removed.

A passage pasted into the middle of a sentence may contain few complete sentences, if any. Long
spans are therefore also hashed in truncated form, so any 50 duplicated words that include a
sentence boundary are detected.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    nullif,
    rank,
    shiftleft,
    sort_array,
    when,
    zeroifnull,
)

from starsift.llm import frames
from starsift.llm.arrays import differs_from_previous, concat_ranges, hash_segments
from starsift.llm.words import Words
from starsift.operators.skew import join_lookup

_SPAN_SCHEMA = "hash long, check int, rank_id long, row_key long, start int, end int, known boolean"
_MAX_ID = (1 << 63) - 1

# Sentence-ending punctuation, and the closing quotes and brackets that may follow it.
_STOPS, _CLOSERS = list(b".!?"), list(b"\"')]")


@dataclass(frozen=True)
class SpanThresholds:
    """Minimum span lengths for a match to count as a duplicate rather than a coincidence.

    A span needs ``min_sentences`` sentences and ``min_words`` words, or else ``long_words`` words.
    A sentence ends at a line break, or with a word that ends in ``.``, ``!`` or ``?``. Spans are
    equal if their sentences have the same words; other whitespace is ignored.

    The first and last ``long_words`` words of a longer span also count as spans. These cover the
    sentence they are truncated in only if it contains most of their words.
    """

    min_sentences: int = 3
    min_words: int = 20
    long_words: int = 25

    def __post_init__(self) -> None:
        if min(self.min_sentences, self.min_words, self.long_words) < 1:
            raise ValueError("A run needs at least one sentence and one word.")


def find_duplicate_spans(
    docs: DataFrame, thresholds: SpanThresholds = SpanThresholds()
) -> DataFrame:
    """Return each document's duplicate spans as UTF-8 byte ranges ``[start, end)``.

    First occurrences are excluded. Spans may overlap. Duplicate rows are reported once.
    """
    return (
        _find_duplicates(docs, thresholds).distinct().select("doc_id", "start", "end")
    )


def remove_duplicate_spans(
    docs: DataFrame,
    thresholds: SpanThresholds = SpanThresholds(),
    count_column: str = "n_removed_chars",
) -> DataFrame:
    """Remove duplicate spans from each row's ``text`` and add the number of characters removed.

    Texts without duplicates, including null and empty ones, are unchanged; fully duplicated texts
    become empty. Rows with the same id and text count as one document and get the same result.
    Null ids rank last, and ties between different texts with the same id are broken by hash. Other
    columns pass through, except that an existing ``count_column`` is replaced.
    """
    key_col, spans_col, deduped_col = (
        frames.unique_column_name(docs, name) for name in ("key", "cuts", "kept")
    )
    # collect_set hashes a long by XORing its halves, so packing (start, end) would mostly collide.
    packed_span = shiftleft(col("start").cast("long"), 32) + (col("end") - col("start"))
    by_row = _find_duplicates(docs, thresholds).groupBy(col("row_key").alias(key_col))
    span_lookup = by_row.agg(sort_array(collect_set(packed_span)).alias(spans_col))
    affected_text = when(col(spans_col).isNotNull(), frames.sanitize_text())
    return (
        join_lookup(docs.withColumn(key_col, frames.row_key()), span_lookup, [key_col])
        .withColumn(
            deduped_col,
            arrow_udf(_remove_batch_spans, "string").asNondeterministic()(
                affected_text, spans_col
            ),
        )
        .withColumn(
            count_column, zeroifnull(length("text") - length(deduped_col)).cast("long")
        )
        .withColumn("text", coalesce(deduped_col, "text"))
        .drop(key_col, spans_col, deduped_col)
    )


def hash_spans(
    docs: DataFrame, thresholds: SpanThresholds = SpanThresholds()
) -> DataFrame:
    """Return every span with its shuffle keys, ``hash`` and ``check``.

    The keys depend on the rows a task has already processed, so each partition is sorted first.
    If a retried task keyed a span differently, both downstream shuffle readers could miss it.
    """

    def hash_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[frames.ColumnBatch]:
        return _mark_local_duplicates(
            _hash_batch_spans(batch, thresholds)
            for batch in frames.split_batches(batches)
        )

    texts = docs.select(
        coalesce(frames.doc_id(), lit(_MAX_ID)).alias("rank_id"),
        frames.row_key().alias("row_key"),
        frames.sanitize_text(),
    )
    sorted_texts = texts.sortWithinPartitions("rank_id", "row_key")
    return frames.map_partitions(sorted_texts, _SPAN_SCHEMA, hash_partition)


def _find_duplicates(docs: DataFrame, thresholds: SpanThresholds) -> DataFrame:
    span_window = Window.partitionBy("hash", "check").orderBy(
        "rank_id", "row_key", "start"
    )
    return (
        hash_spans(docs, thresholds)
        .withColumn("place", rank().over(span_window))
        .filter(col("known") | (col("place") > 1))
        .select(
            nullif("rank_id", lit(_MAX_ID)).alias("doc_id"), "row_key", "start", "end"
        )
    )


def _sentence_bounds(words: Words) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    last = words.data[words.ends - 1]
    second_last = words.data[words.ends - 2]
    is_end = np.isin(last, _STOPS) | (
        np.isin(last, _CLOSERS) & np.isin(second_last, _STOPS)
    )
    is_start = np.append(True, is_end)
    is_start[np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))] = (
        True
    )
    return np.flatnonzero(is_start)


def _find_minimal_spans(
    bounds: np.ndarray, thresholds: SpanThresholds
) -> tuple[np.ndarray, np.ndarray]:
    """For each sentence boundary, find the far end of its shortest forward and backward span.

    Together these spans cover every sentence of a duplicate passage that meets the thresholds.
    """
    indices = np.arange(len(bounds))

    def bound_after(n_words: int) -> np.ndarray:
        return np.searchsorted(bounds, bounds + n_words)

    def bound_before(n_words: int) -> np.ndarray:
        return np.searchsorted(bounds, bounds - n_words, "right") - 1

    forward = np.maximum(
        indices + thresholds.min_sentences, bound_after(thresholds.min_words)
    )
    backward = np.minimum(
        indices - thresholds.min_sentences, bound_before(thresholds.min_words)
    )
    long_words = thresholds.long_words
    return np.minimum(forward, bound_after(long_words)), np.maximum(
        backward, bound_before(long_words)
    )


def _build_span_bounds(bounds: np.ndarray, thresholds: SpanThresholds) -> np.ndarray:
    """Return four rows of word indices: the start and end of the hashed and covered ranges."""
    forward, backward = _find_minimal_spans(bounds, thresholds)
    long_words = thresholds.long_words
    indices = np.arange(len(bounds))
    starts = indices[forward < len(bounds)]
    ends = indices[backward >= 0]
    backward_only = ends[forward[backward[ends]] != ends]
    full_spans = bounds[
        [
            np.append(starts, backward[backward_only]),
            np.append(forward[starts], backward_only),
        ]
    ]

    starts = starts[bounds[forward[starts]] > bounds[starts] + long_words]
    start_word = bounds[starts]
    cutoff = bounds[starts] + long_words
    skip_partial = 2 * (cutoff - bounds[forward[starts] - 1]) <= long_words
    prefixes = [start_word, cutoff, start_word, bounds[forward[starts] - skip_partial]]

    ends = ends[bounds[backward[ends]] < bounds[ends] - long_words]
    cutoff = bounds[ends] - long_words
    end_word = bounds[ends]
    skip_partial = 2 * (bounds[backward[ends] + 1] - cutoff) <= long_words
    suffixes = [cutoff, end_word, bounds[backward[ends] + skip_partial], end_word]
    return np.hstack([[*full_spans, *full_spans], prefixes, suffixes])


def _hash_batch_spans(
    batch: pa.RecordBatch, thresholds: SpanThresholds
) -> dict[str, np.ndarray]:
    """Compute a 96-bit hash and the covered byte range for each span in a batch."""
    words = Words(batch["text"])
    spans = _build_span_bounds(_sentence_bounds(words), thresholds)
    text_indices = np.searchsorted(words.bounds, spans[0], "right") - 1
    within_text = spans[1] <= words.bounds[text_indices + 1]
    (starts, ends, covered_starts, covered_ends), text_indices = (
        spans[:, within_text],
        text_indices[within_text],
    )
    word_hashes = words.hashes()[concat_ranges(starts, ends - starts)]
    return {
        "hash": hash_segments(word_hashes, ends - starts, seed=1).view(np.int64),
        "check": hash_segments(word_hashes, ends - starts, seed=2).astype(np.int32),
        "rank_id": batch["rank_id"].to_numpy()[text_indices],
        "row_key": batch["row_key"].to_numpy()[text_indices],
        "start": words.starts[covered_starts] - words.text_bounds[text_indices],
        "end": words.ends[covered_ends - 1] - words.text_bounds[text_indices],
    }


def _mark_local_duplicates(
    batches: Iterable[dict[str, np.ndarray]],
) -> Iterator[frames.ColumnBatch]:
    """Flag duplicates map-side, so that a task shuffles a hot span by its hash only about once.

    Later occurrences are marked as ``known`` duplicates and shuffled by their row key instead. The
    first occurrence of each span that repeats in a batch is carried over to the next batch.
    """
    carryover: dict[str, np.ndarray] = {}
    for batch in batches:
        batch["is_new"] = np.ones(len(batch["hash"]), bool)
        spans = {
            name: np.append(carryover.get(name, column[:0]), column)
            for name, column in batch.items()
        }
        order = np.lexsort(
            [spans[key] for key in ("start", "row_key", "rank_id", "check", "hash")]
        )
        dedup_keys = (
            spans[name][order] for name in ("hash", "check", "row_key", "start")
        )
        order = order[differs_from_previous(*dedup_keys)]
        spans = {name: column[order] for name, column in spans.items()}
        is_duplicate = ~differs_from_previous(spans["hash"], spans["check"])
        carryover = {
            name: column[~is_duplicate & np.roll(is_duplicate, -1)]
            for name, column in spans.items()
        }
        carryover["is_new"][:] = False
        spans |= {
            "known": is_duplicate,
            "hash": np.where(is_duplicate, spans["row_key"], spans["hash"]),
        }
        yield {name: column[spans["is_new"]] for name, column in spans.items()}


def _remove_batch_spans(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    deduped = [None] * len(texts)
    for row in pc.indices_nonzero(texts.is_valid()).to_pylist():
        starts, lengths = np.divmod(cuts[row].values.to_numpy(), 1 << 32)
        ends = np.maximum.accumulate(starts + lengths)
        deduped[row] = _remove_spans(texts[row].as_py().encode(), starts, ends)
    return pa.array(deduped, pa.string())


def _remove_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> str:
    """Remove the spans and join the remaining segments with the largest adjacent whitespace gap."""
    parts, trailing = [], b""
    for start, end in zip([0, *ends.tolist()], [*starts.tolist(), len(text)]):
        segment = text[start:end]
        if content := segment.strip():
            leading = segment[: len(segment) - len(segment.lstrip())]
            if parts or start == 0:
                parts.append(
                    max(trailing, leading, key=lambda gap: (gap.count(b"\n"), len(gap)))
                )
            parts.append(content)
            trailing = segment[len(leading) + len(content) :]
            if end == len(text):
                parts.append(trailing)
    return b"".join(parts).decode()
