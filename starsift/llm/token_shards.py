"""Shard file format: fixed-width, bit-packed token ids in independently decodable blocks.

All integers are little-endian. A shard contains, in order:

* the blocks, each with ``block_ids`` tokens (the last may have fewer), least significant bit first;
* the byte offset of each block, followed by the end offset of the last block, 64 bits each;
* the token offset of each document, followed by the total token count, 64 bits each;
* the document ids, 64 bits each, followed by a null mask with one byte per document (1 if null);
* the trailer: ``bits`` and ``block_ids`` (32 bits each), the block and document counts (64 bits
  each), and the magic bytes.
"""

import struct

import numpy as np
import pyarrow as pa

from starsift.llm.arrays import lengths_to_offsets

MAGIC = b"STARTOK1"
_TRAILER = "<IIQQ8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER)

# A group of this many token ids ends on a 64-bit word boundary at any bit width.
LANES = 64


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack token ids into ``bits`` bits each, zero-padded to a byte boundary."""
    if int(ids.max(initial=0)) >> bits:
        raise ValueError(f"The id {ids.max()} doesn't fit in {bits} bits.")
    lanes = (
        np.pad(ids, (0, -len(ids) % LANES))
        .reshape(-1, LANES)
        .T.astype(np.uint64, order="C")
    )
    words = np.zeros((bits, lanes.shape[1]), "<u8")
    for lane, values in enumerate(lanes):
        word_index, shift = divmod(lane * bits, 64)
        words[word_index] |= values << np.uint64(shift)
        if shift + bits > 64:
            words[word_index + 1] |= values >> np.uint64(64 - shift)
    return words.T.tobytes()[: -(-len(ids) * bits // 8)]


def unpack_bits(packed: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` token ids as 32-bit values."""
    n_groups = -(-count // 8)
    padded = packed + bytes(bits + 8)
    ids = np.empty((n_groups, 8), "<u4")
    for lane in range(8):
        byte_offset, shift = divmod(lane * bits, 8)
        words = np.ndarray(n_groups, "<u8", padded, byte_offset, strides=(bits,))
        ids[:, lane] = (words >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return ids.ravel()[:count]


class ShardWriter:
    """Streaming shard writer that buffers only the index and the current partial block."""

    def __init__(self, stream: pa.NativeFile, bits: int, block_ids: int) -> None:
        self._stream = stream
        self._bits = bits
        self._block_ids = block_ids
        self._doc_ids: list[pa.Array] = []
        self._lengths: list[np.ndarray] = []
        self._pending = np.empty(0, "<u4")
        self.n_tokens = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Append a batch of documents, given their concatenated token ``ids``."""
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(lengths)
        self.n_tokens += len(ids)
        ids = np.concatenate([self._pending, ids])
        full_blocks, self._pending = np.split(
            ids, [len(ids) - len(ids) % self._block_ids]
        )
        self._stream.write(pack_bits(full_blocks, self._bits))

    def finish(self) -> pa.Array:
        """Write the last block, the index and the trailer, and return the shard's document ids."""
        self._stream.write(pack_bits(self._pending, self._bits))
        token_offsets = np.append(
            np.arange(0, self.n_tokens, self._block_ids), self.n_tokens
        )
        doc_ids = pa.concat_arrays(self._doc_ids)
        block_offsets = (token_offsets * self._bits + 7) // 8
        doc_offsets = lengths_to_offsets(np.concatenate(self._lengths))
        for section in (block_offsets, doc_offsets, doc_ids.fill_null(0).to_numpy()):
            self._stream.write(section.astype("<i8").tobytes())
        self._stream.write(doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes())
        self._stream.write(
            struct.pack(
                _TRAILER,
                self._bits,
                self._block_ids,
                len(token_offsets) - 1,
                len(doc_ids),
                MAGIC,
            )
        )
        return doc_ids


class ShardReader:
    """Random-access reader for an open shard. Document ``i`` starts at token ``doc_bounds[i]``."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        index_end = file.size() - _TRAILER_BYTES
        trailer = file.read_at(_TRAILER_BYTES, max(index_end, 0))
        if index_end < 0 or not trailer.endswith(MAGIC):
            raise ValueError("The file is not a complete token shard.")
        self.bits, self._block_ids, n_blocks, n_docs, _ = struct.unpack(
            _TRAILER, trailer
        )
        n_entries = (n_blocks + 1) + (n_docs + 1) + n_docs
        index = file.read_at(8 * n_entries + n_docs, index_end - 8 * n_entries - n_docs)
        self._block_offsets, self.doc_bounds, doc_ids = np.split(
            np.frombuffer(index, "<i8", n_entries), [n_blocks + 1, n_entries - n_docs]
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index, bool, n_docs, 8 * n_entries)
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in ``[start, stop)``, fetching only the blocks that contain them."""
        if not 0 <= start <= stop <= self.doc_bounds[-1]:
            raise IndexError(
                f"The shard has {self.doc_bounds[-1]} ids, not {start} to {stop}."
            )
        start_block = start // self._block_ids
        stop_block = -(-stop // self._block_ids)
        byte_offset = self._block_offsets[start_block]
        token_offset = start_block * self._block_ids
        packed = self._file.read_at(
            self._block_offsets[stop_block] - byte_offset, byte_offset
        )
        return unpack_bits(packed, self.bits, stop - token_offset)[
            start - token_offset :
        ]

    def document(self, doc_index: int) -> np.ndarray:
        """Read the token ids of the document at zero-based ``doc_index`` in the shard."""
        return self.read(self.doc_bounds[doc_index], self.doc_bounds[doc_index + 1])
