"""Vectorized word splitting, shingling and hashing of texts, without creating Python strings."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.arrays import (
    HASH_INCREMENT,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    hash_segments,
)

# Mask n selects the first n bytes of a little-endian 64-bit value.
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and each text's offsets into them."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != ord(" ")) & ~between(data, "\t", "\r")


def letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to letters.

    All non-ASCII characters count as letters, except Latin-1 punctuation and general punctuation.
    """
    is_letter = between(data | 32, "a", "z") | (data >= 0x80)
    latin_punct = np.flatnonzero(data == 0xC2)
    general_punct = np.flatnonzero(data == 0xE2)
    general_punct = general_punct[data[general_punct + 1] <= 0x81]
    is_letter[
        np.concatenate(
            [
                latin_punct,
                latin_punct + 1,
                general_punct,
                general_punct + 1,
                general_punct + 2,
            ]
        )
    ] = False
    return is_letter


def letter_or_digit(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to letters or ASCII digits."""
    return letter(data) | between(data, "0", "9")


class Words:
    """The words in a batch of non-null texts: maximal runs of bytes that satisfy ``is_word_byte``.

    ``data`` holds the texts, each terminated by a line feed, and ``text_bounds`` their byte offsets.
    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has ``counts[t]`` words, starting at
    word index ``bounds[t]``.
    """

    def __init__(
        self,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = not_space,
    ) -> None:
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        self.data, self.text_bounds = raw_bytes(terminated)
        boundaries = np.flatnonzero(np.diff(is_word_byte(self.data), prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.hash_slices(self.starts, self.ends)

    def hash_slices(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each slice of ``data``, read in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = ends - starts
        hashes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes += lengths.view(np.uint64) * HASH_INCREMENT
        long_indices = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_indices] - 1) >> 3
        chunk_offsets = np.repeat(
            starts[long_indices], n_tail_chunks
        ) + 8 * concat_ranges(1, n_tail_chunks)
        remaining_bytes = np.repeat(ends[long_indices], n_tail_chunks) - chunk_offsets
        tail_chunks = (
            uint64_view[chunk_offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[long_indices] += hash_segments(tail_chunks, n_tail_chunks)
        return mix64(hashes)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles, in order, and each text's offsets.

        A text with fewer than ``width`` words yields one shingle; a text with no words yields none.
        """
        padded_offsets = lengths_to_offsets(self.counts + width)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], self.counts)] = self.hashes()
        n_windows = len(padded) - width + 1
        windows = padded[:n_windows].copy()
        for shift in range(1, width):
            windows *= HASH_INCREMENT
            windows += padded[shift : shift + n_windows]
        counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        return mix64(
            windows[concat_ranges(padded_offsets[:-1], counts)]
        ), lengths_to_offsets(counts)
