"""Tokenisation and word counts for reviews."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, get, lit, posexplode, sequence

from starsift.functions import ratings, text
from starsift.operators.columns import (
    with_columns_evaluated_once,
    explode_with_position,
)
from starsift.operators.skew import (
    GroupSizes,
    Transform,
    measure_group_sizes,
    join_lookup,
    apply_per_group,
)

PRODUCT_SENTIMENT_KEYS = ("product_name", "sentiment")


@dataclass(frozen=True)
class WordRules:
    """Options for tokenising and filtering reviews.

    ``stop_words`` is a small collection, or a DataFrame of any size with a ``word`` column.
    ``split_on_any_space`` splits on tabs and line breaks as well as spaces.
    ``drop_unrated`` excludes reviews without a parseable rating, which otherwise count as negative.
    """

    stop_words: Collection[str] | DataFrame = text.STOP_WORDS
    split_on_any_space: bool = False
    drop_unrated: bool = False


DEFAULT_WORD_RULES = WordRules()


def with_sentiment(reviews: DataFrame) -> DataFrame:
    """Add the integer ``rating`` and the ``sentiment`` derived from ``star_rating``."""
    rated = with_columns_evaluated_once(reviews, rating=ratings.rating("star_rating"))
    return rated.withColumn("sentiment", ratings.rating_to_sentiment(col("rating")))


def deduplicate_reviews(reviews: DataFrame, *columns: str) -> DataFrame:
    """Select ``review_id`` and the given columns, dropping duplicate deliveries of a review."""
    return reviews.select("review_id", *columns).distinct()


def measure_product_sizes(reviews: DataFrame) -> GroupSizes:
    """Measure the review text size per product, for reuse across jobs on the same reviews."""
    return measure_group_sizes(reviews, ["product_name"], "review_text")


def apply_per_product(
    reviews: DataFrame,
    transform: Transform,
    colocated_transform: Transform | None = None,
    task_share: float = 1.0,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Transform each product's reviews; see :func:`starsift.operators.skew.apply_per_group`."""
    keys = ["product_name"]
    return apply_per_group(
        reviews, keys, "review_text", transform, colocated_transform, task_share, sizes
    )


def occurrences(reviews: DataFrame, rules: WordRules = DEFAULT_WORD_RULES) -> DataFrame:
    """Return one row per ``word`` occurrence, with its ``position`` among the review's tokens."""
    labelled = with_sentiment(reviews)
    if rules.drop_unrated:
        labelled = labelled.filter(col("rating").isNotNull())
    tokens = text.tokens("review_text", rules.split_on_any_space)
    exploded = explode_with_position(labelled, tokens, "position", "word").drop(
        "review_text"
    )
    return without_stop_words(exploded, rules.stop_words)


def without_stop_words(
    df: DataFrame, stop_words: Collection[str] | DataFrame
) -> DataFrame:
    """Drop the rows whose ``word`` is empty or exactly equal to a stop word."""
    if isinstance(stop_words, DataFrame):
        distinct_stop_words = stop_words.select("word").distinct()
        return join_lookup(
            df.filter(col("word") != ""), distinct_stop_words, ["word"], "left_anti"
        )
    return df.filter(text.is_content_word(col("word"), stop_words))


def count_words(
    reviews: DataFrame,
    keys: Sequence[str] = PRODUCT_SENTIMENT_KEYS,
    rules: WordRules = DEFAULT_WORD_RULES,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Count the occurrences ``n`` of each ``word`` per ``keys``.

    In a large archive, a product's words rarely repeat within an input split, so the reviews are
    first repartitioned by product and then counted in tasks of bounded size. Otherwise, and for hot
    products, tasks pre-aggregate before a shuffle whose key includes the word, so neither a hot
    product nor a hot word causes skew. Passing ``sizes`` from :func:`measure_product_sizes` saves
    a scan.
    """

    def count_occurrences(df: DataFrame) -> DataFrame:
        return occurrences(df, rules).groupBy(*keys, "word").agg(count("*").alias("n"))

    if not isinstance(rules.stop_words, DataFrame):
        if "product_name" in keys:
            return apply_per_product(reviews, count_occurrences, sizes=sizes)
        return count_occurrences(reviews)
    # Anti-join the stop word table after aggregation, when there are far fewer rows.
    unfiltered_rules = WordRules((), rules.split_on_any_space, rules.drop_unrated)
    counts = count_words(reviews, keys, unfiltered_rules, sizes)
    return without_stop_words(counts, rules.stop_words).select(*counts.columns)


def extract_skip_grams(reviews: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pair each ``word`` occurrence with each different ``later`` word within ``max_distance`` words.

    Pairs don't cross clause boundaries.
    """
    clauses = reviews.withColumn("clause", explode(text.split_clauses("review_text")))
    tokenized = with_columns_evaluated_once(
        clauses, words=text.words("clause", split_on_any_space=True)
    )
    context_word = get("words", col("place") + col("step"))
    return (
        tokenized.select("*", posexplode("words").alias("place", "word"))
        .withColumn("step", explode(sequence(lit(1), lit(max_distance))))
        .select(
            *reviews.drop("review_text").columns, "word", context_word.alias("later")
        )
        .filter(col("word") != col("later"))
    )
