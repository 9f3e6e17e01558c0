"""Multi-index hashing (Norouzi, Punjani and Fleet, 2012) for 64-bit fingerprints."""

import itertools

import numpy as np

from starsift.llm.arrays import lengths_to_segment_ids, concat_ranges

FINGERPRINT_BITS = 64


class HammingIndex:
    """Index for finding all fingerprints in a group within Hamming distance ``radius`` of a query.

    Fingerprints are split into ``n_blocks`` blocks. If two differ in at most ``radius`` bits, at
    least one block differs in at most ``radius // n_blocks`` bits. Each block is therefore indexed
    under all values within that distance, and a query needs only an exact lookup per block.
    """

    def __init__(
        self, fingerprints: np.ndarray, groups: np.ndarray, radius: int, n_blocks: int
    ) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        for low, high in itertools.pairwise(
            FINGERPRINT_BITS * n // n_blocks for n in range(n_blocks + 1)
        ):
            flip_masks = _build_flip_masks(high - low, radius // n_blocks)
            keys = (
                _build_block_keys(fingerprints, groups, low, high)[:, None] ^ flip_masks
            ).ravel()
            order = np.argsort(keys)
            self._tables.append(
                (low, high, keys[order], (order // len(flip_masks)).astype(np.int32))
            )

    def search(
        self, fingerprints: np.ndarray, group: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and stored fingerprint indices of all pairs within the radius."""
        matches = []
        for low, high, keys, stored_indices in self._tables:
            query_keys = _build_block_keys(fingerprints, np.int64(group), low, high)
            starts = np.searchsorted(keys, query_keys)
            counts = np.searchsorted(keys, query_keys, "right") - starts
            queries = lengths_to_segment_ids(counts)
            candidates = stored_indices[concat_ranges(starts, counts)]
            distances = np.bitwise_count(
                fingerprints[queries] ^ self._fingerprints[candidates]
            )
            matches.append((queries << 32 | candidates)[distances <= self._radius])
        return np.divmod(np.unique(np.concatenate(matches)), 1 << 32)


def _build_block_keys(
    fingerprints: np.ndarray, groups: np.ndarray, low: int, high: int
) -> np.ndarray:
    block = (fingerprints >> np.uint64(low)) & np.uint64((1 << high - low) - 1)
    return groups << 32 | block.astype(np.int64)


def _build_flip_masks(width: int, max_flips: int) -> np.ndarray:
    """Return all ``width``-bit masks with at most ``max_flips`` bits set."""
    bit_combinations = (
        bits
        for n in range(max_flips + 1)
        for bits in itertools.combinations(range(width), n)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.int64
    )
