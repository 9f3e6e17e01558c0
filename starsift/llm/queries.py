"""Corpus operators with production settings. Each query takes a session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, inline, length, lit, struct

from starsift.llm import (
    decontamination,
    html_extraction,
    language_id,
    packing,
    quality_model,
    quality_rules,
    span_dedup,
    token_files,
    url_rules,
)
from starsift.llm.jaccard_join import JaccardJoin
from starsift.llm.tokenizing import Vocabulary
from starsift.scratch import new_folder
from starsift.sources.tables import repartition_if_needed

# Host, path and verdict.
URL_RULES = (
    ("org", "/", url_rules.ALLOW),
    ("example.org", "/es/", url_rules.BLOCK),
    ("example.org", "/en/1", url_rules.BLOCK),
    ("com", "/fr/", url_rules.ALLOW),
    ("com", "/de/", url_rules.BLOCK),
)


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 1024 byte-level BPE tokens, with a checksum per chunk."""
    chunks = packing.pack(
        docs, Vocabulary.load("byte_bpe_50k.json", end_id=0), capacity=1024
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_with_checksums(_load_documents(spark, data_dir)).drop("ids")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the match count and highest similarity."""
    flagged = decontamination.flag_contamination(
        _load_documents(spark, data_dir), load(spark, data_dir, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "n_items", "similarity")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = html_extraction.extract(
        repartition_if_needed(load(spark, data_dir, "pages"))
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def without_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans that occur earlier in the corpus from each document."""
    deduplicated = span_dedup.remove_duplicate_spans(_load_documents(spark, data_dir))
    has_repeats = (col("n_removed_chars") > 0).alias("has_repeats")
    return deduplicated.select("doc_id", has_repeats, "n_removed_chars", "text")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.9 on 3-word shingles."""
    return JaccardJoin(
        _load_documents(spark, data_dir), shingle_words=3, min_percent=90
    ).components()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model and score each document. A third of labels is held out for evaluation."""
    held_out = _assign_fold(3) == 1
    labels = load(spark, data_dir, "labels").filter(~held_out)
    model = quality_model.fit(
        load(spark, data_dir, "documents"),
        labels.select("doc_id", col("quality").alias("label")),
    )
    scored = model.score(_load_documents(spark, data_dir))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the corpus is held out for evaluation."""
    held_out = _assign_fold(4) == 2
    model = language_id.fit(load(spark, data_dir, "documents").filter(~held_out))
    predictions = model.identify(_load_documents(spark, data_dir))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token ids, read it back and summarize each document."""
    folder = new_folder(spark, "tokens")
    vocabulary = Vocabulary.load("word_bpe_49k.json", end_id=1)
    token_files.write(load(spark, data_dir, "documents"), vocabulary, folder)
    stored = token_files.read(spark, folder)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and the matching rule for each page's URL."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(0, 1, 1, 1)
        .select(inline(rule_array))
        .toDF("host", "path", "verdict")
    )
    verdicts = url_rules.apply_url_rules(load(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules and outcome under the standard policy."""
    ledger = quality_rules.apply_policy(
        quality_rules.build_ledger(_load_documents(spark, data_dir))
    )
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base_failed = (~quality_rules.BASE.keeps()).alias("base_failed")
    return ledger.select("doc_id", *metrics, base_failed, "kept", "failures", "policy")


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(load(spark, data_dir, "documents")).select(
        "doc_id", "text"
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


URL_VERDICTS_SQL = """
WITH rules(host, path, verdict) AS (VALUES
    ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
winners AS (
    SELECT u.host, u.path, r.host || r.path AS rule, r.verdict
    FROM (SELECT DISTINCT host, path FROM located) u
    JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY u.host, u.path ORDER BY length(rule) DESC) = 1)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM located LEFT JOIN winners USING (host, path)
"""
