"""Store a corpus as bit-packed token ids: shards sorted by ``doc_id``, plus a manifest.

Shards are written and read on executors. Each task attempt writes to unique file names, and only
shards from successful attempts are committed to the manifest, so readers never see partial output
from a lost executor. See ``token_shards`` for the file format.
"""

import itertools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from starsift.llm.frames import (
    ColumnBatch,
    bounded_slices,
    doc_id,
    map_partitions,
    sanitize_text,
)
from starsift.llm.token_shards import LANES, ShardReader, ShardWriter
from starsift.llm.tokenizing import Vocabulary, ids_to_binary
from starsift.operators.skew import with_running_total
from starsift.scratch import checkpoint
from starsift.sources import storage

_SHARD_SCHEMA = (
    "part int, number int, name string, n_docs long, n_tokens long, first_doc_id long,"
    " last_doc_id long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_IDS_PER_READ = 1 << 20


def write(
    docs: DataFrame,
    vocabulary: Vocabulary,
    directory: str,
    block_ids: int = 4096,
    tokens_per_shard: int = 1 << 26,
) -> DataFrame:
    """Tokenize all documents, write the shards to a new ``directory`` and return the manifest.

    Token ids use the minimum bit width for the vocabulary. A shard is closed once it reaches
    ``tokens_per_shard`` tokens, always at a document boundary. A null or empty text is encoded as
    just the end-of-document token. Every row is written: rows with the same ``doc_id`` are ordered
    by text hash, and rows with a null ``doc_id`` come last. Other columns are ignored, and empty
    input produces an empty manifest.
    """
    if block_ids <= 0 or block_ids % LANES:
        raise ValueError(f"block_ids must be a positive multiple of {LANES}.")
    spark, directory, bits = (
        docs.sparkSession,
        storage.absolute(directory),
        vocabulary.bits,
    )
    if storage.exists(f"{directory}/manifest"):
        raise FileExistsError(f"{directory} already holds token files.")
    encode = vocabulary.encoder(spark)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        fs, root = storage.resolve_filesystem(directory)
        partition_id = TaskContext.get().partitionId()
        encoded_batches = encode(batches)
        for shard_index, first_batch in enumerate(encoded_batches):
            file_name = f"shard-{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex[:12]}.bin"
            fs.create_dir(root)
            with fs.open_output_stream(f"{root}/{file_name}") as stream:
                writer = ShardWriter(stream, bits, block_ids)
                for batch, token_ids, offsets in itertools.chain(
                    [first_batch], encoded_batches
                ):
                    writer.add(batch["doc_id"], token_ids, np.diff(offsets))
                    if writer.n_tokens >= tokens_per_shard:
                        break
                doc_ids = writer.finish()
            yield {
                "part": [partition_id],
                "number": [shard_index],
                "name": [file_name],
                "n_docs": [len(doc_ids)],
                "n_tokens": [writer.n_tokens],
                "first_doc_id": [pc.min(doc_ids).as_py()],
                "last_doc_id": [pc.max(doc_ids).as_py()],
            }

    shards = checkpoint(
        map_partitions(_range_partition(docs), _SHARD_SCHEMA, write_shards)
    )
    totals = with_running_total(shards, [], ["part", "number"], col("n_tokens"), "end")
    manifest_df = totals.withColumn("start", col("end") - col("n_tokens"))
    manifest_df.drop("part", "number", "end").write.parquet(f"{directory}/manifest")
    return manifest(spark, directory)


def manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Read the manifest: each shard's ``name``, counts, ``doc_id`` range and ``start`` offset."""
    return spark.read.parquet(storage.literal(f"{directory}/manifest"))


def read(
    spark: SparkSession, directory: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read one row per document, with its token ``ids`` as little-endian 32-bit values.

    ``start`` is the document's token offset in the corpus. Given an inclusive ``id_range`` of
    document ids, only the shards and blocks containing those documents are read.
    """
    directory, shards = storage.absolute(directory), manifest(spark, directory)
    if id_range is not None:
        low, high = id_range
        shards = shards.filter(
            (col("first_doc_id") <= high) & (col("last_doc_id") >= low)
        )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        fs, root = storage.resolve_filesystem(directory)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_file(f"{root}/{shard['name']}") as file:
                yield from _read_shard_documents(
                    ShardReader(file), shard["start"], id_range
                )

    partitioned = shards.select("name", "start").repartitionByRange(
        max(shards.count(), 1), "start"
    )
    return map_partitions(partitioned, _DOCUMENT_SCHEMA, read_shards)


def _range_partition(docs: DataFrame) -> DataFrame:
    """Range-partition and sort documents, using the text hash to split up a skewed ``doc_id``."""
    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    return (
        docs.select(doc_id(), sanitize_text())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )


def _read_shard_documents(
    reader: ShardReader, shard_start: int, id_range: tuple[int, int] | None
) -> Iterator[ColumnBatch]:
    start, stop = 0, len(reader.doc_ids)
    if id_range is not None:
        non_null_ids = reader.doc_ids.drop_null().to_numpy()
        start = non_null_ids.searchsorted(id_range[0])
        stop = non_null_ids.searchsorted(id_range[1], "right")
    doc_ids = reader.doc_ids[start:stop]
    doc_offsets = reader.doc_bounds[start : stop + 1]
    for doc_slice in bounded_slices(np.diff(doc_offsets), _IDS_PER_READ):
        offsets = doc_offsets[doc_slice.start : doc_slice.stop + 1]
        yield {
            "doc_id": doc_ids[doc_slice],
            "start": shard_start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": ids_to_binary(
                reader.read(offsets[0], offsets[-1]), offsets - offsets[0]
            ),
        }
