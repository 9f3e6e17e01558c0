"""Extractive summarization without a language model: select reviews to maximize word coverage."""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_size,
    array_union,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
    struct,
)

from starsift.functions import text
from starsift.operators.columns import with_columns_evaluated_once
from starsift.operators.skew import (
    join_lookup,
    apply_per_group,
    apply_per_partition,
    top_k_per_group,
)
from starsift.operators.words import (
    PRODUCT_SENTIMENT_KEYS,
    deduplicate_reviews,
    with_sentiment,
)
from starsift.scratch import checkpoint, materialize_as_parquet

# Smoothing term added to each review's word count, so one-word reviews don't always rank first.
_LENGTH_OFFSET = 10

_EXCERPT_SCHEMA = (
    "product_name string, sentiment string, pick_no int, review_id bigint, review_text string,"
    " gain bigint, coverage double"
)


def select_representative_reviews(reviews: DataFrame, n_picks: int = 5) -> DataFrame:
    """Select up to ``n_picks`` reviews per product and sentiment by greedy weighted coverage.

    A word's weight is its document frequency within the group. Each iteration selects the review
    with the highest uncovered word weight relative to its length, breaking ties by oldest review.
    ``gain`` is the newly covered weight, and ``coverage`` is the cumulative fraction of the total
    weight covered. Regular groups are shuffled once and processed in memory; skewed products are
    distributed across all tasks.
    """
    product_reviews = with_sentiment(reviews).filter(col("product_name").isNotNull())
    return apply_per_group(
        product_reviews.select(
            *PRODUCT_SENTIMENT_KEYS, col("review_id").cast("long"), "review_text"
        ),
        PRODUCT_SENTIMENT_KEYS,
        "review_text",
        partial(_select_with_joins, n_picks=n_picks),
        partial(_select_per_partition, n_picks=n_picks),
    )


def _select_per_partition(reviews: DataFrame, n_picks: int) -> DataFrame:
    deduplicated = deduplicate_reviews(reviews, *PRODUCT_SENTIMENT_KEYS, "review_text")
    tokenized = with_columns_evaluated_once(
        deduplicated, words=text.words("review_text")
    ).withColumns({"length": array_size("words"), "words": array_distinct("words")})
    return apply_per_partition(
        tokenized.filter(col("length") > 0),
        partial(_select_greedily, n_picks=n_picks),
        _EXCERPT_SCHEMA,
    )


def _select_greedily(reviews: pa.Table, n_picks: int) -> pa.Table:
    """Run the greedy selection, vectorized across all groups in a partition."""
    group_ids = np.zeros(len(reviews), np.int64)
    for name in PRODUCT_SENTIMENT_KEYS:
        group_ids = _factorize_pairs(group_ids, reviews[name].combine_chunks())
    words = reviews["words"].combine_chunks()
    review_indices = pc.list_parent_indices(words).to_numpy()
    word_ids = _factorize_pairs(group_ids[review_indices], words.flatten())
    weights = np.bincount(word_ids)
    total_weight = np.bincount(group_ids[review_indices])
    cost = reviews["length"].to_numpy() + _LENGTH_OFFSET
    review_id_rank = pc.rank(reviews["review_id"]).to_numpy()
    covered_weight = np.zeros(len(total_weight))
    selections = []
    for pick_no in range(1, n_picks + 1):
        gain = np.bincount(review_indices, weights[word_ids]).astype(np.int64)
        order = np.lexsort((review_id_rank, -gain / cost, group_ids))
        best = order[(np.diff(group_ids[order], prepend=-1) > 0) & (gain[order] > 0)]
        covered_weight[group_ids[best]] += gain[best]
        weights[word_ids[np.isin(review_indices, best)]] = 0
        selections.append(
            reviews.select([*PRODUCT_SENTIMENT_KEYS, "review_id", "review_text"])
            .take(best)
            .add_column(
                len(PRODUCT_SENTIMENT_KEYS),
                "pick_no",
                [np.full(len(best), pick_no, np.int32)],
            )
            .append_column("gain", [gain[best]])
            .append_column(
                "coverage", [(covered_weight / total_weight)[group_ids[best]]]
            )
        )
    return pa.concat_tables(selections)


def _factorize_pairs(group_ids: np.ndarray, values: pa.Array) -> np.ndarray:
    """Assign a dense, zero-based id to each distinct (group id, value) pair."""
    dict_encoded = values.dictionary_encode()
    pair_keys = (
        group_ids * len(dict_encoded.dictionary) + dict_encoded.indices.to_numpy()
    )
    return np.unique(pair_keys, return_inverse=True)[1]


def _select_with_joins(reviews: DataFrame, n_picks: int) -> DataFrame:
    """Select from a few large groups, with one distributed scan of the reviews per iteration."""
    group_keys = list(PRODUCT_SENTIMENT_KEYS)
    deduplicated = checkpoint(deduplicate_reviews(reviews, *group_keys, "review_text"))
    tokenized = with_columns_evaluated_once(
        deduplicated, words=text.words("review_text")
    )
    review_words = tokenized.select(
        *group_keys,
        "review_id",
        size("words").alias("length"),
        explode(array_distinct("words")).alias("word"),
    )
    weights = checkpoint(
        review_words.groupBy(*group_keys, "word").agg(count("*").alias("weight"))
    )
    candidates = materialize_as_parquet(
        join_lookup(review_words, weights, [*group_keys, "word"], "inner")
        .groupBy(*group_keys, "review_id", "length")
        .agg(collect_list(struct("weight", "word")).alias("words"))
    )

    coverage_state = weights.groupBy(*group_keys).agg(
        F.sum("weight").alias("total"),
        array().cast(candidates.schema["words"].dataType).alias("covered"),
    )
    score = col("gain") / (col("length") + _LENGTH_OFFSET)
    selections = []
    for pick_no in range(1, n_picks + 1):
        eligible = with_columns_evaluated_once(
            candidates.join(broadcast(coverage_state), group_keys),
            gain=_sum_word_weights(array_except("words", "covered")),
        ).filter(col("gain") > 0)
        best = top_k_per_group(eligible, group_keys, [score.desc(), "review_id"], 1)
        covered = array_union("covered", "words").alias("covered")
        selected = checkpoint(
            best.select(*group_keys, "review_id", "gain", "total", covered)
        )
        selections.append(selected.withColumn("pick_no", lit(pick_no)))
        coverage_state = selected.select(*group_keys, "total", "covered")

    coverage = (_sum_word_weights(col("covered")) / col("total")).alias("coverage")
    return (
        reduce(DataFrame.union, selections)
        .select(*group_keys, "pick_no", "review_id", "gain", coverage)
        .join(deduplicated.select("review_id", "review_text"), "review_id")
        .select(*group_keys, "pick_no", "review_id", "review_text", "gain", "coverage")
    )


def _sum_word_weights(words: Column) -> Column:
    return aggregate(
        words, lit(0).cast("long"), lambda total, word: total + word.weight
    )
