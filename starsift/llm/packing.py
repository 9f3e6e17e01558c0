"""Build fixed-length training sequences with bounded-space online best-fit bin packing.

Each partition keeps a bounded number of windows (bins) open. A piece goes into the window with the
tightest fit; if none has room, the fullest is emitted and a new one opened. Windows still open at
the end of a partition are merged in a much smaller second pass. Only these leftovers are shuffled.
"""

import bisect
import itertools
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    struct,
    when,
    xxhash64,
)

from starsift.llm.frames import ColumnBatch, doc_id, map_partitions, sanitize_text
from starsift.llm.tokenizing import ID_BYTES, Vocabulary
from starsift.scratch import materialize_as_parquet

# Target number of leftover pieces per merge group. Each group leaves one sequence partially filled.
_PIECES_PER_MERGE = 512

_PLACED_PIECE_SCHEMA = (
    "doc_id long, start long, doc_tokens long, ids binary, sequence_id long, offset long,"
    " leftover boolean"
)
_MERGED = 1 << 62


class Piece(NamedTuple):
    """A contiguous span of a document's token IDs, stored as little-endian 32-bit values."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.ids) // ID_BYTES

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first ``length`` tokens and the remainder."""
        head = self.ids[: length * ID_BYTES]
        tail = self.ids[length * ID_BYTES :]
        return self._replace(ids=head), self._replace(
            start=self.start + length, ids=tail
        )


class _Window(NamedTuple):
    room: int
    sequence_id: int
    pieces: list[Piece]


class BestFitPacker:
    """Best-fit bin packer with at most ``open_windows`` open windows, sorted by free space."""

    def __init__(
        self,
        capacity: int,
        open_windows: int,
        max_padding: int,
        sequence_ids: Iterator[int],
    ) -> None:
        self._capacity = capacity
        self._open_windows = open_windows
        self._max_padding = max_padding
        self._sequence_ids = sequence_ids
        self.windows: list[_Window] = []

    def place(self, pieces: Iterable[Piece]) -> Iterator[_Window]:
        """Pack pieces of at most ``capacity`` tokens, yielding windows as they close."""
        for piece in pieces:
            best_index = bisect.bisect_left(self.windows, (piece.length,))
            at_window_limit = (
                piece.length < self._capacity
                and len(self.windows) == self._open_windows
            )
            if best_index == len(self.windows) and at_window_limit:
                fullest = self.windows.pop(0)
                if fullest.room > self._max_padding:
                    head, piece = piece.cut(fullest.room)
                    fullest.pieces.append(head)
                yield fullest
                best_index = bisect.bisect_left(self.windows, (piece.length,))
            if best_index < len(self.windows):
                window = self.windows.pop(best_index)
            else:
                window = _Window(self._capacity, next(self._sequence_ids), [])
            window.pieces.append(piece)
            if window.room == piece.length:
                yield window
            else:
                bisect.insort(
                    self.windows, window._replace(room=window.room - piece.length)
                )


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 1024,
    open_windows: int = 256,
    max_padding: int = 16,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each piece covers ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``,
    and is placed at ``offset`` in sequence ``sequence_id``. ``ids`` holds the token IDs as
    little-endian 32-bit values. Sequence IDs are unique but not consecutive.

    Documents are split every ``capacity`` tokens, and otherwise only to fill a window that would
    need more than ``max_padding`` padding tokens; set ``max_padding`` to ``capacity`` to disable
    these extra splits. Null or empty text encodes to just the end token. Every row is packed,
    including duplicates and rows with a null ID. Other columns are ignored, and empty input
    produces empty output.
    """
    if capacity < 1 or open_windows < 1:
        raise ValueError("Packing needs at least one window with room for one id.")
    encode = vocabulary.encoder(docs.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        sequence_ids = itertools.count(TaskContext.get().partitionId() << 32)
        packer = BestFitPacker(capacity, open_windows, max_padding, sequence_ids)
        for batch, ids, bounds in encode(batches):
            spans = zip(
                batch["doc_id"].to_pylist(), itertools.pairwise(bounds.tolist())
            )
            pieces = (
                Piece(
                    doc,
                    pos - start,
                    end - start,
                    ids[pos : min(pos + capacity, end)].tobytes(),
                )
                for doc, (start, end) in spans
                for pos in range(start, end, capacity)
            )
            yield _windows_to_columns(packer.place(pieces))
        yield _windows_to_columns(packer.windows, leftover=True)

    def merge_leftovers(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for group_id, group in itertools.groupby(rows, key=lambda row: row[0]):
            sequence_ids = itertools.count(_MERGED | group_id << 32)
            packer = BestFitPacker(
                capacity, 2 * _PIECES_PER_MERGE, capacity, sequence_ids
            )
            yield _windows_to_columns(packer.place(Piece(*row[1:]) for row in group))
            yield _windows_to_columns(
                window for window in packer.windows if window.room <= max_padding
            )
            underfilled = [
                window for window in packer.windows if window.room > max_padding
            ]
            repacker = BestFitPacker(capacity, 1, max_padding, sequence_ids)
            yield _windows_to_columns(
                repacker.place(
                    piece for window in underfilled for piece in window.pieces
                )
            )
            yield _windows_to_columns(repacker.windows)

    texts = docs.select(doc_id(), sanitize_text())
    packed = materialize_as_parquet(
        map_partitions(texts, _PLACED_PIECE_SCHEMA, pack_partition)
    )
    leftovers = packed.filter("leftover")
    n_merge_groups = max(1, math.ceil(leftovers.count() / _PIECES_PER_MERGE))
    merge_group = pmod(xxhash64("sequence_id"), lit(n_merge_groups))
    sorted_leftovers = (
        leftovers.select(merge_group.alias("merge"), *Piece._fields)
        .repartition("merge")
        .sortWithinPartitions("merge", F.length("ids").desc(), *Piece._fields)
    )
    merged = map_partitions(sorted_leftovers, _PLACED_PIECE_SCHEMA, merge_leftovers)
    return (
        packed.filter(~col("leftover"))
        .unionByName(merged)
        .withColumn("length", (F.length("ids") / ID_BYTES).cast("long"))
        .select(
            "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"
        )
    )


def build_sequences(pieces: DataFrame, pad_id: int, capacity: int = 1024) -> DataFrame:
    """Assemble one row per sequence with its padded ``ids``, ``n_tokens`` and piece offsets.

    Sequences whose length is a power of two are left unpadded so they can be batched at that length.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        rpad(token_ids, (padded_length * ID_BYTES).cast("int"), padding).alias("ids"),
    )


def _windows_to_columns(
    windows: Iterable[_Window], leftover: bool = False
) -> ColumnBatch:
    rows = []
    for window in windows:
        offset = 0
        for piece in window.pieces:
            rows.append((*piece, window.sequence_id, offset, leftover))
            offset += piece.length
    column_names = (*Piece._fields, "sequence_id", "offset", "leftover")
    return {name: [row[i] for row in rows] for i, name in enumerate(column_names)}
