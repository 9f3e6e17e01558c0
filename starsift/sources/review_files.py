"""Review files: one JSON array per product, at ``raw-reviews/PRODUCT.json``."""

import json
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    forall,
    get,
    isnotnull,
    lit,
    octet_length,
    sequence,
    struct,
    substring_index,
    try_validate_utf8,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from starsift.functions import json_text, paths, ratings
from starsift.functions.json_text import INDENT
from starsift.operators.columns import (
    with_columns_evaluated_once,
    explode_with_position,
)
from starsift.scratch import checkpoint
from starsift.sources import named_files, storage
from starsift.sources.named_files import FileSet

# Ratings are read as strings because the field can hold numbers, strings or malformed values.
RECORD_SCHEMA = (
    StructType().add("star_rating", StringType()).add("review_text", StringType())
)

MAX_WHOLE_FILE_BYTES = 8 << 20

_WRITTEN_RECORD_SCHEMA = (
    StructType().add("star_rating", IntegerType()).add("review_text", StringType())
)
_JSON_ARRAY_FRAMING = named_files.Framing(
    f"[\n{INDENT}".encode(), f",\n{INDENT}".encode(), b"\n]"
)
_RECORD_BOUNDARY = _JSON_ARRAY_FRAMING.separator + b"{"
_SEARCH_BYTES = 1 << 16

# Input shorter than this cannot hit any of Spark's JSON parser limits.
_PARSER_SAFE_BYTES = 1000

# Hadoop success markers and checksum files.
_HADOOP_METADATA_PATTERN = r"(\A|/)(_SUCCESS|\.[^/]*\.crc)\z"


def written_files(folder: str) -> FileSet:
    """Return the review files the library wrote to ``folder``. Only these have escaped names."""
    return FileSet(folder, "reviews")


def records(body: Column | str) -> Column:
    """Parse a file body into records; null unless Spark parses one complete JSON array of objects."""
    parsed = json_text.parse_strict(
        json_text.quote_numbers(body), ArrayType(RECORD_SCHEMA)
    )
    valid_arrays = F.filter(F.array(parsed), lambda array: forall(array, isnotnull))
    return get(valid_arrays, 0)


def with_records(files: DataFrame) -> DataFrame:
    """Add the :func:`records` of each ``body``, even if it exceeds Spark's parser limits.

    Only the few bodies that Spark rejects but that look like arrays fall back to a Python UDF.
    """
    body = col("body")
    needs_fallback = (
        col("records").isNull()
        & (octet_length(body) > _PARSER_SAFE_BYTES)
        & btrim(body, lit(" \t\n\r")).endswith("]")
    )
    fallback_records = arrow_udf(_parse_fallback, ArrayType(RECORD_SCHEMA))(
        when(needs_fallback, body)
    )
    parsed_df = with_columns_evaluated_once(files, records=records(body))
    resolved_df = with_columns_evaluated_once(
        parsed_df, settled=coalesce("records", fallback_records)
    )
    return resolved_df.drop("records").withColumnRenamed("settled", "records")


def write(reviews: DataFrame, folder: str, order: Sequence[str]) -> None:
    """Overwrite the file of each product in ``reviews``, with records sorted by ``order``.

    ``reviews`` needs a non-empty ``product_name``, an integer ``star_rating`` and ``review_text``.
    """
    order = ["product_name", *order]
    write_sorted(
        reviews.repartitionByRange(*order).sortWithinPartitions(*order), folder
    )


def write_sorted(reviews: DataFrame, folder: str) -> None:
    """Like :func:`write`, for reviews already range-partitioned and sorted by product and order."""
    record = struct(*_WRITTEN_RECORD_SCHEMA.names)
    written_files(folder).write_sorted(
        reviews,
        path=paths.build_product_path(paths.REVIEW_FOLDER, "product_name"),
        text=json_text.to_pretty_json(
            record, _WRITTEN_RECORD_SCHEMA, ascii_only=False, depth=1
        ),
        framing=_JSON_ARRAY_FRAMING,
    )


def read_written(
    spark: SparkSession,
    folder: str,
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    products: DataFrame | None = None,
) -> DataFrame:
    """Read the records that :func:`write` wrote to ``folder``, numbered by ``record_no``.

    If ``products`` is given, only their files are opened. Large files are split on record
    boundaries and read in parallel. If any split fails to parse, the file is re-read whole,
    so the result never depends on file size.
    """
    if products is None:
        files = written_files(folder).manifest(spark)
    else:
        path = paths.build_product_path(paths.REVIEW_FOLDER, "product_name")
        files = products.select(path.alias("path"))
    files = checkpoint(named_files.with_status(files, folder).select("path", "size"))
    large_files = files.where(col("size") > max_whole_file_bytes)
    if large_files.isEmpty():
        splits = _read_whole_files(files, folder)
    else:
        valid_splits = _read_valid_splits(
            large_files, folder, max(max_whole_file_bytes, 1)
        )
        remaining_files = files.join(
            valid_splits.select("path").distinct(), "path", "left_anti"
        )
        splits = valid_splits.unionByName(_read_whole_files(remaining_files, folder))
    product_splits = with_columns_evaluated_once(
        splits, product_name=paths.product_from_file("path")
    )
    return explode_with_position(product_splits, "records", "place", "record").select(
        "product_name",
        (col("n_before") + col("place")).alias("record_no"),
        ratings.rating(col("record.star_rating")).alias("star_rating"),
        "record.review_text",
    )


def read_as_uploads(
    spark: SparkSession, location: str, bucket_name: str = "local"
) -> DataFrame:
    """Read a review file, or a folder of them in any layout, as rows of the upload table.

    Each file becomes an upload to the review folder of ``bucket_name``, timestamped with its
    modification time. The object key uses the file name, unescaped if the library wrote the file.
    Bodies are not parsed here, so a malformed file does not fail the read.
    """
    folder = storage.absolute(location)
    if not storage.exists(folder):
        raise FileNotFoundError(f"There is no file or folder {folder}.")
    if storage.is_file(folder):
        folder, _, name = folder.rpartition("/")
        files = spark.range(0, 1, 1, 1).select(lit(name).alias("path"))
    else:
        files = named_files.list_files(spark, folder).where(
            ~col("path").rlike(_HADOOP_METADATA_PATTERN)
        )
    files = named_files.with_status(_with_names(files, folder), folder)
    return named_files.with_content(files, folder).select(
        xxhash64(lit(folder), "path", "changed_at").alias("upload_id"),
        lit(bucket_name).alias("bucket_name"),
        concat(lit(paths.REVIEW_FOLDER), "name").alias("object_key"),
        col("changed_at").alias("uploaded_at"),
        decode_body("content").alias("body"),
    )


def decode_body(content_col: str) -> Column:
    """Decode a binary column as UTF-8, returning null for invalid input."""
    return try_validate_utf8(col(content_col).cast("string"))


def _with_names(files: DataFrame, folder: str) -> DataFrame:
    """Add each file's ``name``, unescaped if a manifest lists the file."""
    root, prefix = folder, ""
    if f"/{paths.REVIEW_FOLDER}" in f"{folder}/":
        root = f"{folder}/".rpartition(f"/{paths.REVIEW_FOLDER}")[0]
        prefix = f"{folder}/".removeprefix(f"{root}/")
    manifest = (
        written_files(root)
        .manifest(files.sparkSession)
        .withColumnRenamed("path", "listed")
    )
    unescaped = concat(paths.product_from_file("listed"), lit(paths.EXTENSION))
    return files.join(
        manifest, concat(lit(prefix), "path") == col("listed"), "left"
    ).select(
        "path", coalesce(unescaped, substring_index("path", "/", -1)).alias("name")
    )


def _read_whole_files(files: DataFrame, folder: str) -> DataFrame:
    bodies = named_files.with_content(files, folder).withColumn(
        "body", decode_body("content")
    )
    return with_records(bodies).select(
        "path", lit(0).cast("long").alias("n_before"), "records"
    )


def _read_valid_splits(files: DataFrame, folder: str, split_bytes: int) -> DataFrame:
    """Return each split's ``records`` and record offset ``n_before``.

    Files with an empty or unparseable split are excluded.
    """

    def read_split(fs: FileSystem, root: str, row: dict) -> Iterator[dict]:
        start = row["start"]
        end = row["start"] + split_bytes
        size = row["size"]
        with fs.open_input_file(f"{root}/{row['path']}") as file:
            start_boundary = _find_record_boundary(file, start, end) if start else -1
            if start_boundary is not None:
                end_boundary = _find_record_boundary(file, end, size)
                payload = file.read_at(
                    (end_boundary or size) - start_boundary - 1, start_boundary + 1
                )
                yield {
                    "content": b"[" * bool(start) + payload + b"]" * bool(end_boundary)
                }

    start_offsets = sequence(lit(0).cast("long"), col("size") - 1, lit(split_bytes))
    byte_ranges = files.withColumn("start", explode(start_offsets))
    content_df = named_files.flat_map_with_filesystem(
        byte_ranges, folder, "content binary", read_split
    )
    parsed_df = with_records(content_df.withColumn("body", decode_body("content")))
    splits = checkpoint(parsed_df.select("path", "start", "records"))
    file_window = Window.partitionBy("path")
    record_count = col("n")
    record_offsets = (
        splits.select("path", "start", zeroifnull(array_size("records")).alias("n"))
        .withColumn(
            "n_before",
            F.sum(record_count).over(file_window.orderBy("start")) - record_count,
        )
        .withColumn("is_sound", F.min(record_count).over(file_window) > 0)
        .where("is_sound")
    )
    return splits.join(record_offsets, ["path", "start"]).select(
        "path", "n_before", "records"
    )


def _find_record_boundary(file: pa.NativeFile, start: int, end: int) -> int | None:
    """Return the offset of the first record-separating comma in a byte range, or None.

    JSON strings cannot contain a raw newline, so the boundary never matches inside one.
    """
    for offset in range(start, min(end, file.size()), _SEARCH_BYTES):
        length = min(_SEARCH_BYTES, end - offset) + len(_RECORD_BOUNDARY) - 1
        if (index := file.read_at(length, offset).find(_RECORD_BOUNDARY)) >= 0:
            return offset + index
    return None


def _parse_fallback(bodies: pa.Array) -> pa.Array:
    def encode_value(value: object) -> bytes | None:
        if value is None:
            return None
        return (value if isinstance(value, str) else json.dumps(value)).encode(
            errors="replace"
        )

    def parse_body(body: str | None) -> list[dict] | None:
        try:
            parsed = body and json_text.load_without_limits(body)
        except ValueError:
            return None
        if not isinstance(parsed, list) or not all(
            isinstance(record, dict) for record in parsed
        ):
            return None
        return [
            {name: encode_value(record.get(name)) for name in RECORD_SCHEMA.names}
            for record in parsed
        ]

    return pa.array(
        map(parse_body, bodies.to_pylist()), to_arrow_type(ArrayType(RECORD_SCHEMA))
    )
