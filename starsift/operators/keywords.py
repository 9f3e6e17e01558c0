"""Select the keywords used to generate summaries."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    flatten,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    substring,
    when,
)

from starsift.functions import prompts
from starsift.functions.ratings import SENTIMENTS, has_sentiment
from starsift.operators.columns import sum_if
from starsift.operators.skew import apply_per_group, top_k_per_group, with_row_number
from starsift.operators.words import (
    DEFAULT_WORD_RULES,
    PRODUCT_SENTIMENT_KEYS,
    WordRules,
    count_words,
)
from starsift.scratch import materialize_as_parquet

MAX_COUNT = 10
TOP_K = 10
KEYWORDS_PER_BATCH = 200


@dataclass(frozen=True)
class KeywordRules:
    """Rules for selecting the keywords of each sentiment.

    By default, selects all words that occur at most ``max_count`` times, i.e. the rare, specific
    ones. ``max_keywords`` then keeps only the most frequent of those, to limit the prompt size.
    ``KeywordRules(max_count=None, max_keywords=10)`` selects the ten most frequent words.
    """

    words: WordRules = DEFAULT_WORD_RULES
    max_count: int | None = MAX_COUNT
    max_keywords: int | None = None


DEFAULT_KEYWORD_RULES = KeywordRules()


def filter_by_max_count(counts: DataFrame, max_count: int = MAX_COUNT) -> DataFrame:
    """Keep words that occur at most ``max_count`` times. The number of words is not limited."""
    return counts.filter(col("n") <= max_count)


def select_top_k(
    counts: DataFrame,
    k: int = TOP_K,
    keys: Sequence[str] = PRODUCT_SENTIMENT_KEYS,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the ``k`` most frequent words per group, with their ``rank``.

    Ties are broken alphabetically unless ``keep_ties`` is set.
    """
    order_by = [desc("n")] if keep_ties else [desc("n"), "word"]
    return top_k_per_group(counts, keys, order_by, k, keep_ties)


def select_keywords(
    reviews: DataFrame,
    key: str = "product_name",
    rules: KeywordRules = DEFAULT_KEYWORD_RULES,
) -> DataFrame:
    """Return one row per ``key``, ``sentiment`` and keyword (``word``), with its count ``n``."""
    keys = [key, "sentiment"]
    keywords = count_words(reviews, keys, rules.words)
    if rules.max_count is not None:
        keywords = filter_by_max_count(keywords, rules.max_count)
    if rules.max_keywords is not None:
        keywords = select_top_k(keywords, rules.max_keywords, keys).drop("rank")
    return keywords


def collect_keyword_lists(
    keywords: DataFrame,
    keys: Sequence[str] = PRODUCT_SENTIMENT_KEYS,
    may_be_hot: bool = True,
) -> DataFrame:
    """Collect each group's words into a sorted ``keywords`` array."""
    return _collect_sorted_lists(keywords, keys, {"keywords": col("word")}, may_be_hot)


def concat_keyword_lists(keywords: DataFrame) -> DataFrame:
    """Return ``n_keywords`` and a string of sorted ``keywords`` per product and sentiment."""
    return collect_keyword_lists(keywords).select(
        *PRODUCT_SENTIMENT_KEYS,
        size("keywords").cast("long").alias("n_keywords"),
        prompts.join_keywords("keywords").alias("keywords"),
    )


def with_keywords_by_sentiment(
    df: DataFrame,
    reviews: DataFrame,
    key: str,
    rules: KeywordRules = DEFAULT_KEYWORD_RULES,
    may_be_hot: bool = True,
) -> DataFrame:
    """Add ``positive_keywords``, ``negative_keywords`` and ``neutral_keywords`` to ``df``.

    ``df`` has one row per ``key``. Rows whose reviews yield no keywords get empty arrays.
    """
    word_columns = {
        f"{s}_keywords": when(has_sentiment(s), col("word")) for s in SENTIMENTS
    }
    keyword_lists = _collect_sorted_lists(
        select_keywords(reviews, key, rules), [key], word_columns, may_be_hot
    )
    # Force a sort-merge join: for lists read from files, Spark's size estimate only reflects
    # the file names.
    joined = df.join(keyword_lists.hint("merge"), key, "left")
    return joined.withColumns({name: coalesce(name, array()) for name in word_columns})


def with_category(df: DataFrame) -> DataFrame:
    """Drop neutral rows and add the summary ``category`` for each row's sentiment."""
    non_neutral = df.filter(has_sentiment(*prompts.CATEGORY_TO_SENTIMENT.values()))
    return non_neutral.withColumn(
        "category", prompts.sentiment_to_category(col("sentiment"))
    )


def batch_keywords(
    keywords: DataFrame, batch_size: int = KEYWORDS_PER_BATCH
) -> DataFrame:
    """Split each product's Pros and Cons keywords into batches, most frequent first."""
    keys = ["product_name", "category"]
    order_by = [desc("n"), "word"]

    def build_batches(ranked: DataFrame) -> DataFrame:
        sorted_words = sort_array(collect_list(struct("place", "word"))).word
        return ranked.groupBy(
            *keys, batch_number(col("place"), batch_size).alias("batch_no")
        ).agg(
            count("*").cast("int").alias("n_keywords"),
            prompts.join_keywords(sorted_words).alias("keywords"),
        )

    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return apply_per_group(
        materialize_as_parquet(with_category(keywords).select(*keys, "word", "n")),
        keys,
        "word",
        lambda skewed_df: build_batches(
            with_row_number(skewed_df, keys, order_by, "place")
        ),
        lambda regular_df: build_batches(regular_df.withColumn("place", row_number)),
    )


def batch_number(position: Column, batch_size: int) -> Column:
    """Return the 1-based batch number for a 1-based position."""
    return ceil(position / batch_size).cast("int")


def compare_selection_rules(
    counts: DataFrame, max_count: int = MAX_COUNT, k: int = TOP_K
) -> DataFrame:
    """Compare the ``max_count`` filter with top-``k`` selection, per product and sentiment.

    Tie-breaking doesn't affect any of the metrics, so they are computed from a histogram of
    word counts without ranking individual words.
    """
    n = col("n")
    n_words = col("n_words")
    n_top = col("n_top")
    count_desc_window = Window.partitionBy(*PRODUCT_SENTIMENT_KEYS).orderBy(n.desc())
    remaining_slots = greatest(
        k - (F.sum(n_words).over(count_desc_window) - n_words), lit(0)
    )
    is_within_cap = n <= max_count
    total_occurrences = F.sum(n * n_words)
    return (
        counts.groupBy(*PRODUCT_SENTIMENT_KEYS, "n")
        .agg(count("*").alias("n_words"))
        .withColumn("n_top", least(n_words, remaining_slots))
        .groupBy(*PRODUCT_SENTIMENT_KEYS)
        .agg(
            F.sum(n_words).alias("n_words"),
            sum_if(is_within_cap, n_words).alias("n_capped"),
            F.sum(n_top).alias("n_top"),
            sum_if(is_within_cap, n_top).alias("n_both"),
            (sum_if(is_within_cap, n * n_words) / total_occurrences).alias(
                "capped_share"
            ),
            (F.sum(n * n_top) / total_occurrences).alias("top_share"),
        )
    )


def _collect_sorted_lists(
    keywords: DataFrame,
    keys: Sequence[str],
    word_columns: Mapping[str, Column],
    may_be_hot: bool,
) -> DataFrame:
    """Collect each group's keywords into sorted arrays, as prompts and summary documents require.

    If there may be hot keys, aggregate in two stages: sort the words in parallel, bucketed by first
    character, then concatenate each group's buckets. Words from a single file don't need this.
    """
    agg_exprs = [
        sort_array(collect_list(word)).alias(name)
        for name, word in word_columns.items()
    ]
    if not may_be_hot:
        return keywords.groupBy(*keys).agg(*agg_exprs)
    return (
        keywords.groupBy(*keys, substring("word", 1, 1).alias("initial"))
        .agg(*agg_exprs)
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct("initial", *word_columns))).alias("pieces"))
        .select(
            *keys, *(flatten(col("pieces")[name]).alias(name) for name in word_columns)
        )
    )
