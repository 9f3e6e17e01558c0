"""Vocabulary statistics (TF-IDF, polarity, co-occurrence) and quality checks for keyword lists."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_remove,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    log,
    posexplode,
    when,
)

from starsift.functions import text
from starsift.functions.ratings import NEGATIVE, POSITIVE, has_sentiment
from starsift.operators.columns import rounded_sort_key, with_columns_evaluated_once
from starsift.operators.keywords import MAX_COUNT, TOP_K
from starsift.operators.skew import (
    GroupSizes,
    look_up_by_weight,
    apply_per_group,
    top_k_per_group,
)
from starsift.operators.words import (
    PRODUCT_SENTIMENT_KEYS,
    deduplicate_reviews,
    occurrences,
    apply_per_product,
    measure_product_sizes,
    with_sentiment,
)
from starsift.scratch import checkpoint

# Aggregating adjacent words holds nearly one entry per token, so these tasks get less input.
_COUNTING_TASK_SHARE = 0.25


def top_words_by_tfidf(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` words by TF-IDF ``score`` per product, within each sentiment."""
    counts = checkpoint(counts)
    doc_freqs = counts.groupBy("sentiment", "word").agg(count("*").alias("n_products"))
    # Most words occur in a single product and don't need a lookup.
    shared_words = doc_freqs.filter(col("n_products") > 1)
    # One row per sentiment.
    totals = counts.groupBy("sentiment").agg(
        count_distinct("product_name").alias("n_all")
    )
    scored = (
        look_up_by_weight(counts, shared_words, ["sentiment", "word"], "n_products")
        .fillna({"n_products": 1})
        .join(broadcast(totals), "sentiment")
        .filter(col("n_products") < col("n_all"))
        .withColumn("score", col("n") * log(col("n_all") / col("n_products")))
    )
    order = [rounded_sort_key(col("score")).desc(), "word"]
    return top_k_per_group(scored, PRODUCT_SENTIMENT_KEYS, order, k).select(
        *PRODUCT_SENTIMENT_KEYS, "rank", "word", "n", "n_products", "score"
    )


def compute_polarity(reviews: DataFrame) -> DataFrame:
    """Compute each word's ``lean``: its smoothed positive-to-negative rate ratio in rated reviews."""
    sentiment_counts = checkpoint(
        occurrences(reviews)
        .filter(_has_non_neutral_rating())
        .groupBy("word")
        .agg(
            *(count_if(has_sentiment(s)).alias(f"n_{s}") for s in (POSITIVE, NEGATIVE))
        )
    )

    def smoothed_rate(count_col: str) -> Column:
        return (col(count_col) + 1) / sentiment_counts.agg(
            F.sum(col(count_col) + 1)
        ).scalar()

    return sentiment_counts.withColumn(
        "lean", smoothed_rate("n_positive") / smoothed_rate("n_negative")
    )


def find_rating_mismatches(reviews: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Find reviews whose ``score``, the sum of their words' log ``lean``, contradicts their rating."""
    review_keys = ["review_id", "product_name", "sentiment"]
    weights = compute_polarity(reviews).selectExpr(
        "word", "n_positive + n_negative AS n", "ln(lean) AS weight"
    )
    review_words = (
        deduplicate_reviews(
            with_sentiment(reviews).filter(_has_non_neutral_rating()),
            *review_keys[1:],
            "review_text",
        )
        .select(*review_keys, explode(text.tokens("review_text")).alias("word"))
        .filter(text.is_content_word(col("word")))
    )
    mismatch_score = when(has_sentiment(POSITIVE), -col("score")).otherwise(
        col("score")
    )
    return (
        look_up_by_weight(review_words, weights, ["word"], "n")
        .groupBy(*review_keys)
        .agg(F.sum("weight").alias("score"))
        .filter(mismatch_score > threshold)
    )


def top_bigrams(reviews: DataFrame, k: int = TOP_K, min_count: int = 2) -> DataFrame:
    """Return the ``k`` most frequent bigrams per product and sentiment.

    In a large archive, a product's bigrams rarely repeat within an input split, so the reviews are
    first repartitioned by product and then counted in tasks of bounded size.
    """

    def rank_bigrams(df: DataFrame) -> DataFrame:
        counts = (
            _explode_with_previous_word(df, text.tokens("review_text"))
            .filter(
                text.is_content_word(col("before")) & text.is_content_word(col("word"))
            )
            .groupBy(
                *PRODUCT_SENTIMENT_KEYS,
                concat_ws(" ", "before", "word").alias("phrase"),
            )
            .agg(count("*").alias("n"))
            .filter(col("n") >= min_count)
        )
        return top_k_per_group(counts, PRODUCT_SENTIMENT_KEYS, [desc("n"), "phrase"], k)

    ranked = apply_per_product(reviews, rank_bigrams, task_share=_COUNTING_TASK_SHARE)
    return ranked.select(*PRODUCT_SENTIMENT_KEYS, "rank", "phrase", "n")


def count_negated_words(reviews: DataFrame) -> DataFrame:
    """Count how often words follow a negation, which stop word removal would otherwise hide.

    In a large archive, each non-hot product is aggregated in one task of bounded size, so its many
    words that are never negated are filtered out there instead of being shuffled.
    """

    def count_negated(df: DataFrame) -> DataFrame:
        return (
            _explode_with_previous_word(
                df, array_remove(text.tokens("review_text"), "")
            )
            .filter(text.is_content_word(col("word")))
            .groupBy(*PRODUCT_SENTIMENT_KEYS, "word")
            .agg(
                count_if(col("before").isin(*text.NEGATIONS)).alias("n_negated"),
                count("*").alias("n"),
            )
            .filter(col("n_negated") > 0)
        )

    return apply_per_product(reviews, count_negated, task_share=_COUNTING_TASK_SHARE)


def count_cooccurrences(reviews: DataFrame) -> DataFrame:
    """Count, as ``weight``, how often words ``a`` < ``b`` are adjacent after stop word removal."""
    return (
        _explode_with_previous_word(reviews, text.words("review_text"))
        .filter(col("before") != col("word"))
        .withColumns({"a": least("before", "word"), "b": greatest("before", "word")})
        .groupBy(*PRODUCT_SENTIMENT_KEYS, "a", "b")
        .agg(count("*").alias("weight"))
    )


def find_contested_keywords(
    reviews: DataFrame, max_count: int = MAX_COUNT
) -> DataFrame:
    """Find words that are keywords of both the Pros and the Cons of the same product."""

    def count_by_sentiment(df: DataFrame) -> DataFrame:
        return (
            occurrences(df)
            .filter(has_sentiment(POSITIVE, NEGATIVE))
            .groupBy("product_name", "word")
            .agg(
                count_if(has_sentiment(POSITIVE)).alias("n_positive"),
                count_if(has_sentiment(NEGATIVE)).alias("n_negative"),
                count_if(col("rating").isNull()).alias("n_unrated"),
            )
        )

    return (
        apply_per_product(reviews, count_by_sentiment)
        .filter(col("n_positive").between(1, max_count))
        .filter(col("n_negative").between(1, max_count))
    )


def find_supporting_reviews(
    keywords: DataFrame,
    reviews: DataFrame,
    per_keyword: int = 3,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Return the latest reviews containing each keyword. ``keywords`` must be a top-k selection.

    The reviews of a non-hot product are shuffled once, not once per matching keyword.
    Passing the product ``sizes`` used to count the keywords saves a scan.
    """
    sizes = sizes or measure_product_sizes(reviews)
    group_keys = list(PRODUCT_SENTIMENT_KEYS)
    word_keys = [*PRODUCT_SENTIMENT_KEYS, "word"]
    keyword_lists = checkpoint(
        keywords.groupBy(*group_keys).agg(
            collect_list("word").alias("wanted"), F.sum("n").alias("n")
        )
    )

    def select_examples(df: DataFrame, colocated: bool = False) -> DataFrame:
        deduplicated = deduplicate_reviews(
            df, *group_keys, "collected_at", "review_text"
        )
        if colocated:
            joined = deduplicated.join(keyword_lists.hint("shuffle_hash"), group_keys)
        else:
            # Look up hot products only: all lists are too large to broadcast and would need two scans.
            joined = look_up_by_weight(
                deduplicated, keyword_lists.filter(sizes.in_hot_group), group_keys, "n"
            )
        matched_words = array_intersect(text.tokens("review_text"), "wanted")
        matches = joined.withColumn("word", explode(matched_words))
        latest = top_k_per_group(
            matches, word_keys, [desc("collected_at"), desc("review_id")], per_keyword
        )
        return latest.selectExpr(
            *word_keys, "rank AS example_no", "review_id", "review_text"
        )

    labelled = with_sentiment(reviews)
    return apply_per_group(
        labelled,
        group_keys,
        "review_text",
        select_examples,
        partial(select_examples, colocated=True),
        sizes=sizes,
    )


def find_stop_word_candidates(
    reviews: DataFrame,
    stop_lists: DataFrame,
    inverse_min_support: int = 10,
    max_ratio: int = 2,
) -> DataFrame:
    """Find words common to many products, with similar rates in positive and negative reviews."""

    def count_occurrences(df: DataFrame) -> DataFrame:
        sentiment_aggs = (
            count_if(has_sentiment(s)).alias(f"n_{s}") for s in (POSITIVE, NEGATIVE)
        )
        grouped = occurrences(df).groupBy("word", "product_name")
        return grouped.agg(count("*").alias("n"), *sentiment_aggs)

    count_cols = ("n", "n_positive", "n_negative")
    words = checkpoint(
        apply_per_product(reviews, count_occurrences)
        .groupBy("word")
        .agg(
            count("*").alias("n_products"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
    )

    # Compare rates by exact cross-multiplication, so a ratio equal to max_ratio is kept.
    def cross_multiply(count_col: str, other_col: str) -> Column:
        return col(count_col).cast("decimal(18)") * words.agg(F.sum(other_col)).scalar()

    positive = cross_multiply("n_positive", "n_negative")
    negative = cross_multiply("n_negative", "n_positive")
    total_products = reviews.agg(count_distinct("product_name")).scalar()
    existing_stop_words = stop_lists.select(
        "word", lit(True).alias("already_listed")
    ).distinct()
    return (
        words.filter(col("n_products") * inverse_min_support >= total_products)
        .filter((col("n_positive") > 0) & (col("n_negative") > 0))
        .filter((positive <= negative * max_ratio) & (negative <= positive * max_ratio))
        .join(existing_stop_words, "word", "left")
        .fillna({"already_listed": False})
        .select("word", "n", "n_products", "already_listed")
    )


def _has_non_neutral_rating() -> Column:
    return col("rating").isNotNull() & has_sentiment(POSITIVE, NEGATIVE)


def _explode_with_previous_word(reviews: DataFrame, tokens: Column) -> DataFrame:
    """Explode ``tokens`` to one row per ``word``, with the previous word, if any, as ``before``."""
    labelled = with_columns_evaluated_once(with_sentiment(reviews), sequence=tokens)
    exploded = labelled.select("*", posexplode("sequence").alias("place", "word"))
    previous_word = get("sequence", col("place") - 1)
    return exploded.select(
        *PRODUCT_SENTIMENT_KEYS, previous_word.alias("before"), "word"
    )
