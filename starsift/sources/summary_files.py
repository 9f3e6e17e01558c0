"""Summary files: one JSON document per product, at ``summaries/PRODUCT.json``.

A summary store is a folder with one subfolder per bucket, each with its own ``summaries/``.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    from_json,
    lit,
    regexp_extract,
    struct,
    substr,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from starsift.functions import json_text, paths, text
from starsift.sources import named_files, storage

KEYWORD_LISTS = ("positive_keywords", "negative_keywords", "neutral_keywords")
LINE_LISTS = ("pros", "cons")
SECTIONS = {"generation_inputs": KEYWORD_LISTS, "summary": LINE_LISTS}

DOCUMENT_SCHEMA = StructType(
    [
        StructField("product_name", StringType()),
        StructField("last_updated_utc", StringType()),
    ]
    + [
        StructField(
            section,
            StructType([StructField(n, ArrayType(StringType())) for n in names]),
        )
        for section, names in SECTIONS.items()
    ]
)

_STANDARD_PATH_PATTERN = rf"\A{paths.SCHEME}([^/]+)/{paths.SUMMARY_FOLDER}([^/]+){re.escape(paths.EXTENSION)}\z"
_DOCUMENT_FILE_PATTERN = (
    rf"(?s)\A([^/]+/)?{paths.SUMMARY_FOLDER}.+{re.escape(paths.EXTENSION)}\z"
)
# Holds documents with nonstandard paths. Escaped bucket names never contain "@", so none collide.
_NONSTANDARD_PATH_FOLDER = "@other"
_SEEDED_MARKER = "_seeded"


def flatten(stored_summaries: DataFrame) -> DataFrame:
    """Flatten the nested lists of stored summaries into the top-level columns that jobs use."""
    return stored_summaries.select("*", *(f"{section}.*" for section in SECTIONS)).drop(
        *SECTIONS
    )


def with_document(summaries: DataFrame) -> DataFrame:
    """Add a ``document`` column with each flat summary serialized as indented, ASCII-only JSON.

    Null lists are written as empty lists, and null entries are dropped.
    """
    cleaned_lists = {
        name: text.drop_null_entries(name) for name in KEYWORD_LISTS + LINE_LISTS
    }
    sections = [struct(*names).alias(section) for section, names in SECTIONS.items()]
    document_struct = struct("product_name", "last_updated_utc", *sections)
    document = json_text.to_pretty_json(
        document_struct, DOCUMENT_SCHEMA, ascii_only=True
    )
    return summaries.withColumns(cleaned_lists).withColumn("document", document)


def write_by_product(summaries: DataFrame, folder: str) -> None:
    """Write flat summaries to ``summaries/`` under a single bucket's folder."""
    write_files(
        summaries,
        folder,
        paths.build_product_path(paths.SUMMARY_FOLDER, "product_name"),
    )


def write_to_store(summaries: DataFrame, store: str) -> None:
    """Write flat summaries to ``store``, at file paths derived from ``summary_path``."""
    write_files(summaries, store, _to_file_path(col("summary_path")))


def write_files(summaries: DataFrame, folder: str, path: Column) -> None:
    """Write each flat summary to ``path`` under ``folder`` and record it in the manifest.

    The first write also backfills the manifest with any existing documents.
    """
    file_set = _written_files(folder)
    if not file_set.has_manifest() and _has_summary_folder(folder):
        file_set.adopt(_list_documents(summaries.sparkSession, folder))
    file_set.write_documents(with_document(summaries), path, col("document"))


def seed_store(summaries: DataFrame, store: str) -> None:
    """Seed a store with flat summaries, unless it has already been seeded."""
    if not storage.exists(f"{store}/{_SEEDED_MARKER}"):
        write_to_store(summaries, store)
        storage.touch(f"{store}/{_SEEDED_MARKER}")


def read_files(spark: SparkSession, folder: str, rescan: bool = False) -> DataFrame:
    """Read all documents in a store or a single bucket's folder, each with its file ``path``.

    Paths come from the manifest. If there is none, or ``rescan`` is set, the folder is listed.
    """
    file_set = _written_files(folder)
    if rescan or not file_set.has_manifest():
        return _read_documents(_list_documents(spark, folder), folder)
    return _read_documents(file_set.manifest(spark), folder)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """Read all documents in a store as rows of the stored summaries table."""
    summary_path = _to_summary_path(paths.rejoin_split_names("path")).alias(
        "summary_path"
    )
    return read_files(spark, store).select(summary_path, *DOCUMENT_SCHEMA.names)


def read_by_paths(paths_df: DataFrame, store: str) -> DataFrame:
    """Like :func:`read_store`, but only for documents whose ``summary_path`` is in ``paths_df``."""
    files = paths_df.select(
        "summary_path", _to_file_path(col("summary_path")).alias("path")
    )
    return _read_documents(files, store).drop("path")


def _written_files(folder: str) -> named_files.FileSet:
    return named_files.FileSet(folder, "summaries")


def _has_summary_folder(folder: str) -> bool:
    buckets = [name for name in storage.list_names(folder) if not name.startswith("_")]
    return any(
        storage.exists(f"{folder}/{name}/{paths.SUMMARY_FOLDER}") for name in buckets
    ) or (paths.SUMMARY_FOLDER.rstrip("/") in buckets)


def _list_documents(spark: SparkSession, folder: str) -> DataFrame:
    return named_files.list_files(spark, folder).filter(
        col("path").rlike(_DOCUMENT_FILE_PATTERN)
    )


def _read_documents(files: DataFrame, folder: str) -> DataFrame:
    document = from_json(col("content").cast("string"), DOCUMENT_SCHEMA)
    existing_files = named_files.with_content(files, folder).filter(
        col("content").isNotNull()
    )
    return existing_files.withColumn("document", document).select(
        *files.columns, "document.*"
    )


def _to_file_path(summary_path: Column) -> Column:
    is_standard = summary_path.rlike(_STANDARD_PATH_PATTERN)
    bucket = paths.escape_name(regexp_extract(summary_path, _STANDARD_PATH_PATTERN, 1))
    nonempty_name = concat(lit("-"), summary_path)
    name = when(
        is_standard, regexp_extract(summary_path, _STANDARD_PATH_PATTERN, 2)
    ).otherwise(nonempty_name)
    folder = when(is_standard, bucket).otherwise(_NONSTANDARD_PATH_FOLDER)
    return concat_ws("/", folder, paths.build_product_path(paths.SUMMARY_FOLDER, name))


def _to_summary_path(file_path: Column) -> Column:
    """Invert :func:`_to_file_path`. For a document outside any bucket, return only its key."""
    nonstandard_path = substr(
        paths.percent_decode(paths.product_from_path(file_path)), lit(2)
    )
    standard_path = concat(lit(paths.SCHEME), paths.percent_decode(file_path))
    return (
        when(file_path.startswith(f"{_NONSTANDARD_PATH_FOLDER}/"), nonstandard_path)
        .when(file_path.rlike("/.*/"), standard_path)
        .otherwise(paths.percent_decode(file_path))
    )
