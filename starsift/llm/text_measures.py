"""Text metrics used by the quality rules, computed in a single pass over each text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starsift.llm import frames
from starsift.llm.arrays import (
    HASH_INCREMENT,
    differs_from_previous,
    lengths_to_segment_ids,
    concat_ranges,
    sum_segments,
)
from starsift.llm.words import Words, between, letter, not_space

METRICS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in 3-word windows that occur twice or more, the first included",
    "n_lines": "lines with a word",
    "n_bullet_lines": "lines whose first word is a dash, an asterisk or a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
    "n_letter_words": "words with a letter",
    "n_upper": "characters of A-Z",
    "n_lower": "characters of a-z",
}

_NGRAM_SIZE = 3
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_BULLETS = ("-", "*", "•")
_ELLIPSES = ("...", "…")


def with_metrics(docs: DataFrame) -> DataFrame:
    """Add the ``METRICS`` columns, computed on the full text. All are 0 for null or empty text."""
    schema = ", ".join(f"{name} long" for name in METRICS)
    return frames.with_text_columns(docs, schema, _compute_metrics)


def _compute_metrics(texts: pa.Array) -> frames.ColumnBatch:
    words = Words(texts)
    data = words.data

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return sum_segments(mask, words.text_bounds)

    has_letter = np.logical_or.reduceat(letter(data), words.starts)
    return {
        "n_words": words.counts,
        "word_chars": count_bytes(not_space(data) & (data & 0xC0 != 0x80)),
        "n_symbols": count_bytes(_IS_SYMBOL.take(data)),
        "n_repeat_words": _count_repeated_words(words),
        "n_letter_words": sum_segments(has_letter, words.bounds),
        "n_upper": count_bytes(between(data, "A", "Z")),
        "n_lower": count_bytes(between(data, "a", "z")),
    } | _compute_line_metrics(words)


def _count_repeated_words(words: Words) -> np.ndarray:
    hashes, offsets = words.shingles(_NGRAM_SIZE)
    n_shingles = np.diff(offsets)
    order, is_first = _sort_within_texts(hashes, lengths_to_segment_ids(n_shingles))
    repeated = order[~(is_first & np.roll(is_first, -1))]
    first_words = concat_ranges(words.bounds[:-1], n_shingles)[repeated]
    is_covered = np.zeros(len(words.starts), bool)
    for shift in range(_NGRAM_SIZE):
        is_covered[first_words + shift] = True
    return sum_segments(is_covered, words.bounds)


def _compute_line_metrics(words: Words) -> dict[str, np.ndarray]:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    first_word, end_word = np.searchsorted(words.starts, [starts, ends])
    has_words = end_word > first_word
    starts, ends, first, last = (
        x[has_words] for x in (starts, ends, first_word, end_word - 1)
    )
    text_indices = np.searchsorted(words.text_bounds, starts, "right") - 1

    def count_lines(selection: np.ndarray | slice) -> np.ndarray:
        return np.bincount(text_indices[selection], minlength=len(words.counts))

    def matches_any(
        starts: np.ndarray, ends: np.ndarray, markers: tuple[str, ...]
    ) -> np.ndarray:
        return np.isin(
            words.hash_slices(starts, ends), Words(pa.array(markers)).hashes()
        )

    order, is_first = _sort_within_texts(words.hash_slices(starts, ends), text_indices)
    suffix_starts = np.maximum(words.ends[last] - 3, words.starts[last])
    return {
        "n_lines": count_lines(slice(None)),
        "n_dup_lines": count_lines(order[~is_first]),
        "n_bullet_lines": count_lines(
            matches_any(words.starts[first], words.ends[first], _BULLETS)
        ),
        "n_ellipsis_lines": count_lines(
            matches_any(suffix_starts, words.ends[last], _ELLIPSES)
        ),
    }


def _sort_within_texts(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that group equal hashes per text, and a mask of the group starts."""
    keys = hashes + text_indices.view(np.uint64) * HASH_INCREMENT
    order = np.argsort(keys)
    return order, differs_from_previous(keys[order])
