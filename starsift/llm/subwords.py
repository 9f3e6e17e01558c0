"""Hashed word and character n-gram features for a batch of texts.

Features and linear model scores are computed once per distinct word, so each occurrence of a word
costs a single lookup.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.arrays import (
    HASH_INCREMENT,
    lengths_to_offsets,
    concat_ranges,
    sum_segments,
)
from starsift.llm.words import Words


def hash_to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to one of ``2 ** bits`` buckets."""
    return (hashes * HASH_INCREMENT >> np.uint64(64 - bits)).astype(np.int32)


class Subwords:
    """Per-word features: the word itself and the character n-grams of the space-padded word."""

    def __init__(self, words: Words, ngram_sizes: Sequence[int], bits: int) -> None:
        self.word_hashes = words.hashes()
        encoded = pc.dictionary_encode(pa.array(self.word_hashes))
        self._numbers = encoded.indices.to_numpy()
        distinct_indices = np.zeros(len(encoded.dictionary), np.int64)
        distinct_indices[self._numbers] = np.arange(len(self._numbers))
        code_points, lengths = _padded_code_points(words, distinct_indices)

        word_offsets = lengths_to_offsets(lengths)
        n_remaining = np.repeat(word_offsets[1:], lengths) - np.arange(len(code_points))
        buckets = np.zeros((len(code_points), len(ngram_sizes) + 1), np.int32)
        is_valid = np.zeros(buckets.shape, bool)
        buckets[word_offsets[:-1], 0] = hash_to_buckets(
            encoded.dictionary.to_numpy(), bits
        )
        is_valid[word_offsets[:-1], 0] = True
        ngram_hashes = np.ones(len(code_points), np.uint64)
        for n in range(1, max(ngram_sizes) + 1):
            ngram_hashes = ngram_hashes * HASH_INCREMENT + np.roll(code_points, 1 - n)
            if n in ngram_sizes:
                column = ngram_sizes.index(n) + 1
                buckets[:, column], is_valid[:, column] = (
                    hash_to_buckets(ngram_hashes, bits),
                    n_remaining >= n,
                )
        self._features = buckets[is_valid]
        self._sizes = 1 + sum(np.maximum(lengths - n + 1, 0) for n in ngram_sizes)
        self._bounds = lengths_to_offsets(self._sizes)

    def counts(self, offsets: np.ndarray) -> np.ndarray:
        """Count the features in each segment of words."""
        return sum_segments(self._sizes[self._numbers], offsets)

    def sums(self, weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Sum the feature ``weights`` in each segment of words."""
        per_word = sum_segments(weights.take(self._features), self._bounds).astype(
            np.float64
        )
        return sum_segments(per_word.take(self._numbers), offsets)

    def features(self, start: int, end: int) -> np.ndarray:
        """Return all features of the words in the range ``[start, end)``."""
        word_ids = self._numbers[start:end]
        return self._features[
            concat_ranges(self._bounds[word_ids], self._sizes[word_ids])
        ]


def relative_frequencies(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct features and their relative frequencies."""
    distinct, counts = np.unique(features, return_counts=True)
    return distinct, (counts / len(features)).astype(np.float32)


def _padded_code_points(
    words: Words, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and lengths of the selected words, space-padded on both sides."""
    n_bytes = words.ends[indices] - words.starts[indices] + 2
    offsets = lengths_to_offsets(n_bytes)
    data = words.data[concat_ranges(words.starts[indices] - 1, n_bytes)]
    data[offsets[:-1]] = data[offsets[1:] - 1] = ord(" ")
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return code_points, sum_segments(data & 0xC0 != 0x80, offsets)
