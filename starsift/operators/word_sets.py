"""Frequent itemset mining over the words of reviews.

Candidates are generated by extending frequent itemsets one word at a time (Apriori). Support is
counted on bitmaps (Zaki, 2000): each task converts a block of reviews into one bitmap per frequent
word and intersects them. Reviews are never exploded into pairs or triples, so even a very long
review has a cost linear in its word count.
"""

import itertools
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from starsift.functions import text
from starsift.operators.words import deduplicate_reviews, with_sentiment
from starsift.scratch import checkpoint

WORDS_PER_BLOCK = 1_000_000

_COUNTS_SCHEMA = pa.schema(
    {"sentiment": pa.string(), "words": pa.string(), "n": pa.int64()}
)


def find_frequent_itemsets(
    reviews: DataFrame,
    min_reviews: int = 5,
    one_review_in: int = 200,
    max_size: int = 3,
    words_per_block: int = WORDS_PER_BLOCK,
) -> DataFrame:
    """Find itemsets of two or more words that meet both support thresholds, per sentiment."""
    baskets = checkpoint(
        deduplicate_reviews(with_sentiment(reviews), "sentiment", "review_text").select(
            "review_id", "sentiment", text.distinct_words("review_text").alias("basket")
        )
    )
    n_blocks = greatest(ceil(F.sum(array_size("basket")) / words_per_block), lit(1))
    size_aggs = [count("*").alias("total"), n_blocks.alias("n_blocks")]
    # One row per sentiment.
    totals = broadcast(checkpoint(baskets.groupBy("sentiment").agg(*size_aggs)))

    def filter_frequent(counts: DataFrame) -> DataFrame:
        support_counts = counts.groupBy("sentiment", "words").agg(
            F.sum("n").alias("n_reviews")
        )
        n_reviews = col("n_reviews")
        has_min_support = (n_reviews >= min_reviews) & (
            n_reviews * one_review_in >= col("total")
        )
        return checkpoint(
            support_counts.join(totals, "sentiment").filter(has_min_support)
        )

    blocks = baskets.join(totals, "sentiment").select(
        "sentiment", pmod(xxhash64("review_id"), "n_blocks").alias("block"), "basket"
    )
    itemsets = filter_frequent(
        baskets.selectExpr("sentiment", "explode(basket) AS words", "1 AS n")
    )
    itemsets_by_size = []
    for size in range(2, max_size + 1):
        itemsets = filter_frequent(_count_candidate_itemsets(blocks, itemsets))
        itemsets_by_size.append(itemsets.withColumn("size", lit(size)))
    support = (col("n_reviews") / col("total")).alias("support")
    all_itemsets = reduce(DataFrame.union, itemsets_by_size)
    return all_itemsets.select("sentiment", "words", "size", "n_reviews", support)


def _count_candidate_itemsets(blocks: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Count candidates per block, replicating each sentiment's itemsets to its blocks in parallel."""
    block_ids = explode(sequence(lit(0), col("n_blocks") - 1))
    replicated = itemsets.repartition(
        itemsets.sparkSession.sparkContext.defaultParallelism, "words"
    ).select(col("sentiment").alias("side"), block_ids.alias("block"), "words")
    cogrouped = blocks.groupBy("sentiment", "block").cogroup(
        replicated.groupBy("side", "block")
    )
    return cogrouped.applyInArrow(
        _count_in_block, "sentiment string, words string, n bigint"
    )


def _count_in_block(key: tuple, baskets: pa.Table, known: pa.Table) -> pa.Table:
    """Count support for each union of two ``known`` itemsets that differ only in their last word."""
    itemsets = sorted(words.split(" ") for words in known["words"].to_pylist())
    if not itemsets or not len(baskets):
        return _COUNTS_SCHEMA.empty_table()
    word_bitmaps = _build_word_bitmaps(
        baskets["basket"].combine_chunks(), sorted(set().union(*itemsets))
    )
    candidates, counts = [], []
    for _, prefix_group in itertools.groupby(itemsets, lambda words: words[:-1]):
        prefix_group = list(prefix_group)
        itemset_bitmaps = np.array(
            [
                reduce(np.bitwise_and, map(word_bitmaps.get, words))
                for words in prefix_group
            ]
        )
        for offset, words in enumerate(prefix_group, start=1):
            support_counts = np.bitwise_count(
                itemset_bitmaps[offset:] & itemset_bitmaps[offset - 1]
            ).sum(axis=1)
            nonzero_indices, prefix = np.flatnonzero(support_counts), " ".join(words)
            candidates += [
                f"{prefix} {prefix_group[offset + i][-1]}"
                for i in nonzero_indices.tolist()
            ]
            counts += support_counts[nonzero_indices].tolist()
    return pa.table(
        [pa.repeat(key[0], len(candidates)), candidates, counts], schema=_COUNTS_SCHEMA
    )


def _build_word_bitmaps(
    baskets: pa.ListArray, vocabulary: list[str]
) -> dict[str, np.ndarray]:
    """Build a bitmap per vocabulary word, with a bit set for each basket that contains it."""
    word_indices = pc.index_in(baskets.flatten(), pa.array(vocabulary))
    basket_indices = (
        pc.list_parent_indices(baskets)
        .filter(word_indices.is_valid())
        .to_numpy()
        .astype(np.uint64)
    )
    bitmaps = np.zeros((len(vocabulary), len(baskets) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (word_indices.drop_null().to_numpy(), basket_indices // 64),
        1 << (basket_indices % 64),
    )
    return dict(zip(vocabulary, bitmaps))
