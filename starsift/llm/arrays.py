"""NumPy helpers for ragged arrays: flat values split into segments by an array of offsets."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty ones. The segments must cover all values."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def hash_segments(values: np.ndarray, lengths: np.ndarray, seed: int = 1) -> np.ndarray:
    """Compute an order-sensitive hash of each segment's values."""
    salts = mix64(
        (np.arange(lengths.max(initial=0), dtype=np.uint64) + (seed << 40))
        * HASH_INCREMENT
    )
    return sum_segments(
        mix64(values + salts[concat_ranges(0, lengths)]), lengths_to_offsets(lengths)
    )


def differs_from_previous(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return differs


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


class HashLookup:
    """A fixed set of 64-bit hashes. A bitmap prefilter rejects most misses before binary search."""

    _BITS = 22

    def __init__(self, sorted_hashes: np.ndarray) -> None:
        self._hashes = sorted_hashes
        self._present = np.zeros(1 << self._BITS, bool)
        self._present[self._slots(sorted_hashes)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching ``hashes`` and their positions in the sorted set."""
        candidates = np.flatnonzero(self._present[self._slots(hashes)])
        positions = np.searchsorted(self._hashes, hashes[candidates]).clip(
            max=len(self._hashes) - 1
        )
        is_match = self._hashes[positions] == hashes[candidates]
        return candidates[is_match], positions[is_match]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self._BITS)).view(np.int64)
