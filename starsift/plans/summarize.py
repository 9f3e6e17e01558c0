"""Jobs that generate summaries from uploaded files, the review archive or scraped pages."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, get, greatest, split, xxhash64

from starsift.functions import paths
from starsift.operators import summaries as summary_ops
from starsift.operators import uploads as upload_ops
from starsift.operators.generation import Model
from starsift.operators.keywords import (
    DEFAULT_KEYWORD_RULES,
    KeywordRules,
    with_keywords_by_sentiment,
)
from starsift.operators.pages import DEFAULT_LAYOUT, PAGE_KEYS, PageLayout
from starsift.operators.reviews import count_per_product
from starsift.operators.runs import with_product
from starsift.operators.skew import latest_per_group, join_lookup
from starsift.plans import collect
from starsift.scratch import checkpoint
from starsift.sources import result_tables, review_files, storage, summary_files

_MANIFEST_SCHEMA = (
    "product_name string, run_id bigint, n_reviews bigint, pages_seen bigint"
)


@dataclass(frozen=True)
class Summarizer:
    """Generates summaries using a model, keyword rules and a run timestamp (default: now)."""

    model: Model
    rules: KeywordRules = DEFAULT_KEYWORD_RULES
    now: datetime | None = None

    def of_products(self, products: DataFrame, reviews: DataFrame) -> DataFrame:
        """Return one flattened summary per row of ``products``, built from its reviews."""
        keywords_df = with_keywords_by_sentiment(
            products, reviews, "product_name", self.rules
        )
        return self._finish(keywords_df, summary_ops.run_timestamp(self.now))

    def of_uploads(self, files: DataFrame) -> DataFrame:
        """Return one flattened summary per valid upload, built only from its own ``records``."""
        keywords_df = upload_ops.with_keywords(files, self.rules)
        # Clock skew could make a summary look older than its file and be regenerated on every run.
        updated_at = greatest(summary_ops.run_timestamp(self.now), "uploaded_at")
        return self._finish(keywords_df, updated_at)

    def for_products(self, products: DataFrame) -> "Summarizer":
        """Return a copy scoped to ``products``, for runs that process only a small subset."""
        return replace(self, model=self.model.for_products(products))

    def _finish(self, keywords_df: DataFrame, updated_at: Column) -> DataFrame:
        summaries = summary_ops.with_pros_and_cons(keywords_df, self.model)
        return checkpoint(summary_ops.with_last_updated(summaries, updated_at))


def ingest_uploads(validated: DataFrame, output: str) -> DataFrame:
    """Checkpoint validated uploads to avoid reparsing, quarantine invalid ones and return all."""
    validated = checkpoint(validated)
    result_tables.quarantine(
        upload_ops.filter_invalid(validated), output, "uploads", "upload_id"
    )
    return validated


def ingest_latest_files(
    uploads: DataFrame, keys: Sequence[str], output: str
) -> DataFrame:
    """Return the latest valid upload per ``keys`` with its records; quarantine invalid uploads."""
    candidates = upload_ops.drop_superseded(upload_ops.validate(uploads), keys)
    return upload_ops.filter_valid(ingest_uploads(candidates, output))


def summarize_files(
    uploads: DataFrame,
    summarizer: Summarizer,
    store: str,
    input_path: str | None = None,
) -> DataFrame:
    """Summarise each product's latest valid upload into ``store``, and return the summaries.

    If ``input_path`` is set, only that object is processed. Empty or corrupt files change no summary.
    """
    if input_path is not None:
        uploads = uploads.filter(
            paths.build_object_path(*upload_ops.OBJECT_KEYS) == input_path
        )
    summaries = summarizer.of_uploads(
        ingest_latest_files(uploads, ["summary_path"], store)
    )
    summary_files.write_to_store(summaries, store)
    return summaries


def summarize_stored(
    requests: DataFrame, summarizer: Summarizer, root: str
) -> DataFrame:
    """Summarise the requested objects under the storage ``root``, and return the summaries.

    ``requests`` has ``input_path``, ``received_at`` and ``delivery_id`` columns; the latest valid
    request per summary is used. Summaries are written to the folder of their input's bucket.
    Requests for missing, unnamed or corrupt files are quarantined.
    """
    order_cols = ["received_at", "delivery_id"]
    bucket, key = (get(split("input_path", "/", 4), index) for index in (2, 3))
    objects = latest_per_group(requests, ["input_path"], order_cols).select(
        bucket.alias("bucket_name"), key.alias("object_key"), *order_cols
    )
    validated = ingest_uploads(upload_ops.validate_stored(objects, root), root)
    missing = validated.filter(col("status") == upload_ops.MISSING).select(
        "input_path", *order_cols
    )
    result_tables.quarantine(missing, root, "requests", "delivery_id", "input_path")
    summaries = summarizer.of_uploads(
        latest_per_group(
            upload_ops.filter_valid(validated), ["summary_path"], order_cols
        )
    )
    summary_files.write_to_store(summaries, root)
    return summaries


def summarize_archive(
    reviews: DataFrame, summarizer: Summarizer, output: str
) -> DataFrame:
    """Summarise every product in the review archive into ``output``, and return the summaries."""
    named_reviews = collect.quarantine_unnamed_reviews(reviews, output)
    summaries = summarizer.of_products(count_per_product(named_reviews), named_reviews)
    summary_files.write_by_product(summaries, output)
    return summaries


def summarize_pages(
    runs: DataFrame,
    pages: DataFrame,
    summarizer: Summarizer,
    output: str,
    layout: PageLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Collect review files from pages, summarise the written files, and return the summaries.

    A numbered manifest records what the first stage wrote, and only those files are read. If the
    latest manifest hasn't been summarised, the job was interrupted between stages. It then resumes
    from those files and collects only the products that have received new pages since.
    """
    spark = runs.sparkSession
    page_fingerprints = _count_pages_seen(runs, pages)
    pending_files = _read_manifest(spark, _find_unfinished_manifest(output))
    if pending_files is not None:
        changed_products = page_fingerprints.join(
            pending_files, ["product_name", "pages_seen"], "left_anti"
        )
        runs = join_lookup(
            with_product(runs), changed_products, ["product_name"], "left_semi"
        ).select(*runs.columns)
        pages = join_lookup(pages, runs.select("run_id"), ["run_id"], "left_semi")
    files = collect.collect_reviews(runs, pages, output, layout).files.join(
        page_fingerprints, "product_name"
    )
    if pending_files is not None:
        files = files.unionByName(
            pending_files.join(files, "product_name", "left_anti")
        )
    manifest_path = _next_manifest_location(output)
    result_tables.write_committed(files, manifest_path)

    files = _read_manifest(spark, manifest_path).drop("pages_seen")
    reviews = review_files.read_written(spark, output, products=files)
    summaries = summarizer.of_products(files, reviews)
    summary_files.write_by_product(summaries, output)
    storage.touch(f"{manifest_path}/_summarized")
    return summaries


def _count_pages_seen(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Return a fingerprint of each product's page keys, which changes when a page is added."""
    run_products = with_product(runs).select("run_id", "product_name")
    return (
        pages.select(*PAGE_KEYS)
        .distinct()
        .groupBy("run_id")
        .agg(bit_xor(xxhash64(*PAGE_KEYS)).alias("pages_seen"))
        .join(run_products, "run_id")
        .groupBy("product_name")
        .agg(bit_xor("pages_seen").alias("pages_seen"))
    )


def _read_manifest(spark: SparkSession, location: str | None) -> DataFrame | None:
    return location and spark.read.schema(_MANIFEST_SCHEMA).parquet(
        storage.literal(location)
    )


def _locate_manifests(output: str) -> tuple[str, int]:
    """Return the manifest folder and the latest manifest version (0 if there is none)."""
    folder = f"{storage.absolute(output)}/_manifests"
    return folder, max(storage.list_numbered_folders(folder), default=0)


def _next_manifest_location(output: str) -> str:
    folder, latest_version = _locate_manifests(output)
    return f"{folder}/{latest_version + 1}"


def _find_unfinished_manifest(output: str) -> str | None:
    folder, latest_version = _locate_manifests(output)
    manifest_path = f"{folder}/{latest_version}"
    is_unfinished = storage.is_committed(manifest_path) and not storage.exists(
        f"{manifest_path}/_summarized"
    )
    return manifest_path if is_unfinished else None
