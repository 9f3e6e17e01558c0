"""Distributed reads and writes of files whose names are derived from the data.

Spark's built-in writers generate their own file names. Here each task writes to a staging folder
and atomically renames the finished file into place, so readers never see a partial file.
Task retries are idempotent: they rewrite the same bytes and touch no other file.

Each task also records its file paths in a Parquet manifest, so reads need no directory listing.
Readers start from a DataFrame of paths, and files are only opened or listed on executors.
"""

import itertools
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.scratch import checkpoint
from starsift.sources import storage

MANIFESTS = "_files"

_COPY_BUFFER_BYTES = 8 << 20
_BYTES_PER_BATCH, _BYTES_PER_ROW = 16 << 20, 256

# Internal metadata folders that jobs create alongside their output files.
_INTERNAL_PATH_PATTERN = (
    r"(\A|/)_(files|manifests|progress|quarantine|reports|staging-\w+|written)\z"
)


@dataclass(frozen=True)
class Framing:
    """The bytes written before, between and after the entries of a file."""

    opening: bytes
    separator: bytes
    closing: bytes

    def around(self, entries: Iterable[Iterable[bytes]]) -> Iterator[bytes]:
        """Yield the chunks of each entry, adding the opening, separator and closing bytes."""
        prefix = self.opening
        for chunks in entries:
            yield prefix
            yield from chunks
            prefix = self.separator
        yield self.closing


@dataclass(frozen=True)
class FileSet:
    """The files of one ``kind`` that the library has written under ``folder``."""

    folder: str
    kind: str

    @property
    def manifest_path(self) -> str:
        """The manifest path, relative to the folder."""
        return f"{MANIFESTS}/{self.kind}"

    def has_manifest(self) -> bool:
        """Return whether a manifest exists for this file set."""
        return storage.exists(f"{storage.absolute(self.folder)}/{self.manifest_path}")

    def manifest(self, spark: SparkSession) -> DataFrame:
        """Return the distinct ``path`` values in the manifest."""
        location = storage.literal(
            f"{storage.absolute(self.folder)}/{self.manifest_path}"
        )
        locations = [location] if self.has_manifest() else []
        return spark.read.schema("path string").parquet(*locations).distinct()

    def adopt(self, files: DataFrame) -> None:
        """Add the ``path`` of each externally written file to the manifest."""
        location = f"{storage.absolute(self.folder)}/{self.manifest_path}"
        files.select("path").write.mode("append").parquet(location)

    def write_documents(self, df: DataFrame, path: Column, text: Column) -> None:
        """Write each row's ``text`` to the file at ``path``."""
        with _Staging(self) as staging:

            def write_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for target, content in _rows(batches):
                    staging.publish(staging.write([content]), target)
                staging.record_published()
                return iter(())

            _to_entries(df, path, text).mapInArrow(
                write_partition, "unused int"
            ).collect()

    def write_sorted(
        self, df: DataFrame, path: Column, text: Column, framing: Framing
    ) -> None:
        """Write the ``text`` of all rows with the same ``path`` to a single file.

        The input must be range-partitioned and sorted, so a large file is sorted and serialized in
        parallel. Files in the middle of a partition are published directly. The first and last may
        span adjacent partitions, so a second stage concatenates their parts.
        """
        with _Staging(self) as staging:

            def write_parts(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                boundary_parts = []
                concatenated = (
                    _concat_per_file(batch, framing.separator) for batch in batches
                )
                for target, group in itertools.groupby(
                    _rows(concatenated), itemgetter(0)
                ):
                    if len(boundary_parts) == 2:
                        staging.publish(*boundary_parts.pop())
                    boundary_parts.append(
                        (
                            staging.write(framing.around(row[1:] for row in group)),
                            target,
                        )
                    )
                staging.record_published()
                partition_id = TaskContext.get().partitionId()
                for part, target in boundary_parts:
                    yield pa.record_batch(
                        {"path": [target], "part_no": [partition_id], "part": [part]}
                    )

            def merge_parts(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for target, group in itertools.groupby(_rows(batches), itemgetter(0)):
                    parts = [part for _, _, part in group]
                    if len(parts) > 1:
                        payloads = (
                            staging.read_inside(part, framing) for part in parts
                        )
                        parts = [staging.write(framing.around(payloads))]
                    staging.publish(parts[0], target)
                staging.record_published()
                return iter(())

            (
                _to_entries(df, path, text)
                .mapInArrow(write_parts, "path string, part_no bigint, part string")
                .repartition(df.sparkSession.sparkContext.defaultParallelism, "path")
                .sortWithinPartitions("path", "part_no")
                .mapInArrow(merge_parts, "unused int")
                .collect()
            )


def flat_map_with_filesystem(
    df: DataFrame,
    folder: str,
    added_schema: str,
    func: Callable[[FileSystem, str, dict], Iterable[dict]],
) -> DataFrame:
    """Emit one row per result of ``func(fs, root, row)``, adding the ``added_schema`` columns."""
    location = storage.absolute(folder)
    schema = StructType([*df.schema, *StructType.fromDDL(added_schema)])
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = storage.resolve_filesystem(location)
        buffer, buffer_bytes = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            for result in func(fs, root, row):
                buffer.append(row | result)
                buffer_bytes += _BYTES_PER_ROW + len(result.get("content") or b"")
                if buffer_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    # Paths are tiny compared to their files, so size-based partitioning would create too few tasks.
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism).mapInArrow(map_partition, schema)


def with_content(files: DataFrame, folder: str) -> DataFrame:
    """Add the bytes of the file at ``path`` as ``content``, or null if the file is missing."""

    def read_content(fs: FileSystem, root: str, row: dict) -> Iterator[dict]:
        yield {"content": read_file(fs, f"{root}/{row['path']}")}

    return flat_map_with_filesystem(files, folder, "content binary", read_content)


def with_status(files: DataFrame, folder: str) -> DataFrame:
    """Add the ``size`` and ``changed_at`` of the file at ``path``, dropping missing files."""

    def get_status(fs: FileSystem, root: str, row: dict) -> Iterator[dict]:
        info = fs.get_file_info(f"{root}/{row['path']}")
        if info.is_file:
            yield {"size": info.size, "changed_at": info.mtime}

    return flat_map_with_filesystem(
        files, folder, "size bigint, changed_at timestamp", get_status
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list each file's ``path`` on the executors, including hidden files."""

    def list_children(fs: FileSystem, root: str, row: dict) -> Iterator[dict]:
        selector = FileSelector(
            f"{root}/{row['parent']}".rstrip("/"), allow_not_found=True
        )
        for info in fs.get_file_info(selector):
            is_folder = info.type == FileType.Directory
            yield {"path": row["parent"] + info.base_name, "is_folder": is_folder}

    parents = spark.range(0, 1, 1, 1).select(lit("").alias("parent"))
    files = None
    while files is None or not parents.isEmpty():
        children = checkpoint(
            flat_map_with_filesystem(
                parents, folder, "path string, is_folder boolean", list_children
            )
        )
        child_files = children.where(~col("is_folder")).select("path")
        files = child_files if files is None else files.union(child_files)
        subfolders = children.where(
            col("is_folder") & ~col("path").rlike(_INTERNAL_PATH_PATTERN)
        )
        parents = subfolders.select(concat("path", lit("/")).alias("parent"))
    return files


def read_file(fs: FileSystem, path: str) -> bytes | None:
    """Return the bytes of a file, or None if there is no file at ``path``."""
    if not fs.get_file_info(path).is_file:
        return None
    with fs.open_input_file(path) as source:
        return source.readall()


class _Staging:
    """A hidden staging folder for a single write, deleted when the write ends."""

    def __init__(self, files: FileSet):
        self._folder = storage.absolute(files.folder)
        self._manifest = files.manifest_path
        self._name = f"_staging-{uuid.uuid4().hex}"
        self._known_folders: set[str] = set()
        self._published: list[str] = []

    def __enter__(self) -> "_Staging":
        return self

    def __exit__(self, *_: object) -> None:
        staging_folder = f"{self._folder}/{self._name}"
        if storage.exists(staging_folder):
            fs, path = storage.resolve_filesystem(staging_folder)
            fs.delete_dir(path)

    def write(self, chunks: Iterable[bytes]) -> str:
        """Write a new staged file and return its path."""
        fs, _ = self._target
        attempt_id = TaskContext.get().taskAttemptId()
        staged_path = self._prepare(f"{self._name}/{attempt_id}/{uuid.uuid4().hex}")
        with fs.open_output_stream(
            staged_path, compression=None, buffer_size=1 << 16
        ) as out:
            for chunk in chunks:
                out.write(chunk)
        return staged_path

    def read_inside(self, staged_path: str, framing: Framing) -> Iterator[bytes]:
        """Yield a staged file in chunks, excluding its opening and closing bytes."""
        fs, _ = self._target
        with fs.open_input_file(staged_path) as source:
            end = source.size() - len(framing.closing)
            for start in range(len(framing.opening), end, _COPY_BUFFER_BYTES):
                yield source.read_at(min(_COPY_BUFFER_BYTES, end - start), start)

    def publish(self, staged_path: str, target: str) -> None:
        """Move a staged file to its final path, unless an earlier task attempt already did."""
        fs = self._target[0]
        destination = self._prepare(target)
        try:
            fs.move(staged_path, destination)
        except OSError:
            staged_info, destination_info = fs.get_file_info([staged_path, destination])
            if staged_info.is_file or not destination_info.is_file:
                raise
        self._published.append(target)

    def record_published(self) -> None:
        """Add the files that this task has published to the manifest."""
        if self._published:
            buffer = pa.BufferOutputStream()
            pq.write_table(pa.table({"path": self._published}), buffer)
            manifest_file = f"{self._manifest}/{uuid.uuid4().hex}.parquet"
            self.publish(self.write([buffer.getvalue()]), manifest_file)

    @cached_property
    def _target(self) -> tuple[FileSystem, str]:
        return storage.resolve_filesystem(self._folder)

    def _prepare(self, relative_path: str) -> str:
        fs, root = self._target
        path = f"{root}/{relative_path}"
        parent = path.rpartition("/")[0]
        if parent not in self._known_folders:
            fs.create_dir(parent)
            self._known_folders.add(parent)
        return path


def _to_entries(df: DataFrame, path: Column, text: Column) -> DataFrame:
    return df.select(path.alias("path"), text.cast("binary").alias("content"))


def _concat_per_file(entries: pa.RecordBatch, separator: bytes) -> pa.RecordBatch:
    """Concatenate each file's consecutive entries in Arrow to avoid per-row Python overhead."""
    path_runs = pc.run_end_encode(entries["path"])
    content = entries["content"]
    content_lists = pa.ListArray.from_arrays(
        [0, *path_runs.run_ends.to_pylist()], content
    )
    concatenated = pc.binary_join(content_lists, pa.scalar(separator, content.type))
    return pa.record_batch({"path": path_runs.values, "content": concatenated})


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(
            *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
        )
