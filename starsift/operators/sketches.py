"""Single-pass approximate aggregations that shuffle mergeable sketches instead of words."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    when,
)

from starsift.functions.prompts import KEYWORD_SEPARATOR
from starsift.operators.keywords import with_category
from starsift.operators.words import PRODUCT_SENTIMENT_KEYS, occurrences

# 2^13 registers give HyperLogLog a standard error of about 1.2%.
_HLL_PRECISION = 13

# A frequent-items sketch with m counters has an error of at most 3.5 / m of the total count.
_COUNTERS_PER_ITEM = 16

# One frequent-items sketch per scan task and sentiment is too many for a single task to merge.
_MERGE_TASKS = 512

# The percentile sketch has a relative rank error of at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def estimate_vocabulary_sizes(reviews: DataFrame) -> DataFrame:
    """Count occurrences and estimate distinct words per product, per sentiment and overall."""
    group_sketches = (
        occurrences(reviews)
        .groupBy(*PRODUCT_SENTIMENT_KEYS)
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("word", _HLL_PRECISION).alias("sketch"),
        )
    )
    scopes = {"product": "product_name", "sentiment": "sentiment", "all": lit("")}
    scope_map = create_map(
        *(part for scope, name in scopes.items() for part in (lit(scope), name))
    )
    return (
        group_sketches.select(explode(scope_map).alias("scope", "name"), "n", "sketch")
        .groupBy("scope", "name")
        .agg(
            F.sum("n").alias("n_occurrences"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_words"),
        )
    )


def find_heavy_hitters(reviews: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find words with a relative frequency of at least ``1 / inverse_support`` per sentiment.

    There are no false negatives. The count error is less than a quarter of that threshold,
    so no word below half the threshold is returned.
    """
    n_counters = lit(_COUNTERS_PER_ITEM * inverse_support)
    sketch = call_function("approx_top_k_accumulate", "word", n_counters)
    merged = call_function("approx_top_k_combine", "sketch", n_counters)
    top_words = call_function("approx_top_k_estimate", merged, lit(2 * inverse_support))
    return (
        occurrences(reviews)
        .groupBy("sentiment", (spark_partition_id() % _MERGE_TASKS).alias("merger"))
        .agg(sketch.alias("sketch"), count("*").alias("n"))
        .groupBy("sentiment")
        .agg(top_words.alias("top"), F.sum("n").alias("total_words"))
        .select("sentiment", inline("top").alias("word", "approx_n"), "total_words")
        .filter(col("approx_n") * inverse_support >= col("total_words") * 0.75)
    )


def prompt_size_percentiles(
    keywords: DataFrame, percentiles: Sequence[int] = (50, 90, 99, 100)
) -> DataFrame:
    """Estimate percentiles of keyword list characters per request, without building the lists."""
    separator_length = len(KEYWORD_SEPARATOR)
    quantiles = [pct / 100 for pct in percentiles]
    estimates = map_from_arrays(lit(list(percentiles)), "estimates")
    size = when(col("pct") == 100, col("longest")).otherwise(col("estimate"))
    return (
        with_category(keywords)
        .groupBy("product_name", "category")
        .agg(
            (F.sum(length("word") + separator_length) - separator_length).alias("chars")
        )
        .groupBy("category")
        .agg(
            count("*").alias("n_requests"),
            F.max("chars").alias("longest"),
            percentile_approx("chars", quantiles, _PERCENTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("*", explode(estimates).alias("pct", "estimate"))
        .select("category", "pct", "n_requests", size.alias("approx_chars"))
    )
