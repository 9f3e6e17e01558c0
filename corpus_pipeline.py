"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are materialized as Parquet in the
cluster's shared directory, so losing an executor never forces earlier stages to be recomputed.
Every stage handles null and empty text, duplicate rows, extra columns and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from starsift.llm import decontamination, frames, language_id, queries, span_dedup
from starsift.llm.jaccard_join import JaccardJoin
from starsift.scratch import materialize_as_parquet
from starsift.sources.tables import repartition_if_needed


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language cannot be identified.

    The model is trained on the input's ``lang`` labels; without labels, no language is identified.
    """
    return language_id.fit(docs).keep_identified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per connected component (Jaccard >= 0.8 on 5-word shingles)."""
    return JaccardJoin(docs, shingle_words=5, min_percent=80).one_per_component()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that occur earlier in the corpus, and drop documents emptied as a result."""
    removed_col = frames.unique_column_name(docs, "removed")
    deduped_df = span_dedup.remove_duplicate_spans(docs, count_column=removed_col)
    filtered_df = deduped_df.filter((col(removed_col) == 0) | (col("text") != "")).drop(
        removed_col
    )
    if "n_chars" not in docs.columns:
        return filtered_df
    return filtered_df.withColumn("n_chars", length("text").cast("long"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``, or a long sentence from one.

    If an item leaked more than once, span deduplication may have left only one of its sentences.
    """
    benchmark = decontamination.with_long_sentences(
        queries.load(spark, sf_dir, "benchmark")
    )
    return decontamination.decontaminate(docs, benchmark)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks of token ids into 1024-token sequences."""
    return queries.pack_with_checksums(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = repartition_if_needed(queries.load(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
