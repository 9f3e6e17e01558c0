"""A file-backed store for uploaded objects, with one subfolder per bucket.

In buckets whose review files were written by the library, names are escaped so that any key maps
to a safe file name. In all other buckets, the file name is the unmodified object key.
"""

from collections.abc import Iterator

from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    forall,
    left,
    length,
    lit,
    octet_length,
    split,
    struct,
    substr,
    when,
)

from starsift.functions import paths
from starsift.sources import named_files, review_files

_MAX_NAME_BYTES = 255


def write(objects: DataFrame, root: str) -> None:
    """Write each non-null ``body`` by ``bucket_name`` and ``object_key``, skipping folder markers."""
    writable_objects = objects.filter(
        col("body").isNotNull() & ~col("object_key").endswith("/")
    )
    path = _escaped_file_path(col("bucket_name"), col("object_key"))
    review_files.written_files(root).write_documents(
        writable_objects, path, col("body")
    )


def with_bodies(objects: DataFrame, root: str) -> DataFrame:
    """Add ``is_stored`` and ``body`` columns, opening only the requested objects' files."""
    bucket = col("bucket_name")
    key = col("object_key")
    raw_path = concat_ws("/", bucket, key)
    is_safe = ~bucket.contains("/") & forall(split(raw_path, "/"), _is_valid_file_name)
    matches_escaped_path = (
        _escaped_file_path(*map(paths.unescape_name, (bucket, key))) == raw_path
    )
    candidate_paths = struct(
        _escaped_file_path(bucket, key).alias("escaped"),
        when(is_safe, raw_path).alias("plain"),
        when(is_safe & ~matches_escaped_path, raw_path).alias("added_by_hand"),
    )
    manifest_path = review_files.written_files(root).manifest_path
    has_manifest = {}

    def read_object(fs: FileSystem, base: str, row: dict) -> Iterator[dict]:
        escaped_path, raw_path, fallback_path = row["places"].values()
        folders = (base, f"{base}/{escaped_path.partition('/')[0]}")
        for folder in set(folders) - has_manifest.keys():
            info = fs.get_file_info(f"{folder}/{manifest_path}")
            has_manifest[folder] = info.type != FileType.NotFound
        names = (
            (escaped_path, fallback_path)
            if any(map(has_manifest.get, folders))
            else (raw_path,)
        )
        contents = (
            named_files.read_file(fs, f"{base}/{name}") for name in names if name
        )
        yield {
            "content": next(
                (content for content in contents if content is not None), None
            )
        }

    content_df = named_files.flat_map_with_filesystem(
        objects.withColumn("places", candidate_paths),
        root,
        "content binary",
        read_object,
    )
    return content_df.select(
        *objects.columns,
        col("content").isNotNull().alias("is_stored"),
        review_files.decode_body("content").alias("body"),
    )


def _is_valid_file_name(name: Column) -> Column:
    is_valid_length = octet_length(name) <= _MAX_NAME_BYTES
    return is_valid_length & ~name.isin("", ".", "..") & ~name.contains("\0")


def _escaped_file_path(bucket: Column, key: Column) -> Column:
    """Build an object's escaped path, naming product review files as the collection jobs do.

    Escaped names never contain "@", so it is safe to use for reserved folders.
    """
    name = substr(key, lit(len(paths.REVIEW_FOLDER) + 1))
    stem = left(name, length(name) - len(paths.EXTENSION))
    relative_path = (
        when(~paths.is_review_key(key), concat(lit("@other/-"), paths.escape_name(key)))
        .when(
            name.endswith(paths.EXTENSION) & (stem != ""),
            paths.build_product_path(paths.REVIEW_FOLDER, stem),
        )
        .otherwise(concat(lit(paths.REVIEW_FOLDER), paths.escape_name(name)))
    )
    return concat_ws(
        "/", when(bucket == "", "@").otherwise(paths.escape_name(bucket)), relative_path
    )
