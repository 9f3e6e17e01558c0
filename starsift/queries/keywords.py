"""Queries for review tokenisation, word counts and keyword extraction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, split

from starsift.functions import prompts, text
from starsift.operators import keywords, words
from starsift.operators.reviews import count_per_product
from starsift.operators.skew import GroupSizes
from starsift.operators.words import WordRules
from starsift.queries import inputs
from starsift.queries.sql_parts import (
    PROMPT_WORDS,
    RANKED,
    WORDS,
    word_counts_cte,
    keyword_lists_cte,
    rated_cte,
)
from starsift.sources.summary_files import KEYWORD_LISTS
from starsift.sources.tables import RAW_REVIEWS, STOP_LISTS


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each review's star rating as an integer and derive its sentiment."""
    labelled = words.with_sentiment(RAW_REVIEWS.load(spark, data_dir))
    return labelled.select("review_id", "product_name", "rating", "sentiment")


REVIEW_SENTIMENT_SQL = f"""
WITH {rated_cte("raw_reviews")} SELECT review_id, product_name, rating, sentiment FROM rated"""


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each review to lowercase ASCII letters and whitespace, and count its tokens."""
    return (
        RAW_REVIEWS.load(spark, data_dir)
        .select("review_id", text.clean_text("review_text").alias("clean_text"))
        .withColumn("n_tokens", array_size(split("clean_text", " ")))
    )


CLEAN_REVIEW_TEXT_SQL = f"""
WITH {rated_cte("raw_reviews")}
SELECT review_id, clean_text, len(string_split(clean_text, ' '))::INTEGER AS n_tokens FROM rated"""


def review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per word occurrence in a review, excluding empty tokens and stop words."""
    occurrences = words.occurrences(RAW_REVIEWS.load(spark, data_dir))
    return occurrences.select(
        "review_id", "product_name", "sentiment", "position", "word"
    )


REVIEW_WORDS_SQL = f"""
WITH {WORDS} SELECT review_id, product_name, sentiment, position, word FROM words"""


def word_counts(
    spark: SparkSession, data_dir: str, sizes: GroupSizes | None = None
) -> DataFrame:
    """Count word occurrences per product and sentiment."""
    return words.count_words(inputs.reviews(spark, data_dir), sizes=sizes)


WORD_COUNTS_SQL = f"WITH {WORDS} SELECT * FROM counts"


def custom_stopword_counts(
    spark: SparkSession, data_dir: str, list_name: str = "wide"
) -> DataFrame:
    """Count words using a custom stop word list instead of the built-in one."""
    stop_list = STOP_LISTS.load(spark, data_dir).filter(col("list_name") == list_name)
    return words.count_words(
        inputs.reviews(spark, data_dir), rules=WordRules(stop_list)
    )


CUSTOM_STOPWORD_COUNTS_SQL = f"""
WITH {WORDS}
SELECT product_name, sentiment, word, count(*) AS n
FROM tokens ANTI JOIN (SELECT word FROM stop_words WHERE list_name = 'wide') USING (word)
WHERE word <> '' GROUP BY ALL"""


def keywords_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default summary keywords: words that occur at most ten times."""
    return keywords.filter_by_max_count(word_counts(spark, data_dir))


KEYWORDS_CAPPED_SQL = f"WITH {WORDS} SELECT * FROM counts WHERE n <= 10"


def keyword_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keyword list for each product and sentiment, including neutral."""
    return keywords.concat_keyword_lists(keywords_capped(spark, data_dir))


KEYWORD_SETS_SQL = f"""
WITH {WORDS}
SELECT product_name, sentiment, count(*) AS n_keywords,
    string_agg(word, ', ' ORDER BY word) AS keywords
FROM counts WHERE n <= 10 GROUP BY ALL"""


def keywords_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's summary inputs, one keyword column per sentiment, without a model."""
    products = count_per_product(RAW_REVIEWS.load(spark, data_dir))
    reviews = inputs.reviews(spark, data_dir)
    keywords_df = keywords.with_keywords_by_sentiment(products, reviews, "product_name")
    return keywords_df.withColumns(
        {name: prompts.join_keywords(name) for name in KEYWORD_LISTS}
    )


KEYWORDS_WIDE_SQL = f"""
WITH {keyword_lists_cte("raw_reviews", "product_name")} SELECT * EXCLUDE (name) FROM subjects"""


def keywords_topk(
    spark: SparkSession, data_dir: str, sizes: GroupSizes | None = None
) -> DataFrame:
    """Return the ten most frequent words per product and sentiment."""
    top_words = keywords.select_top_k(word_counts(spark, data_dir, sizes))
    return top_words.select("product_name", "sentiment", "rank", "word", "n")


KEYWORDS_TOPK_SQL = f"""
WITH {RANKED} SELECT product_name, sentiment, rank, word, n FROM ranked WHERE rank <= 10"""


def keywords_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten words from rated reviews, splitting on any whitespace and keeping ties."""
    rules = WordRules(split_on_any_space=True, drop_unrated=True)
    counts = words.count_words(inputs.reviews(spark, data_dir), rules=rules)
    return keywords.select_top_k(counts, keep_ties=True)


KEYWORDS_STRICT_SQL = rf"""
WITH spaced AS (
    SELECT * REPLACE (regexp_replace(review_text, '[\t-\r]', ' ', 'g') AS review_text)
    FROM raw_reviews),
{word_counts_cte("spaced", "product_name")}
SELECT product_name, sentiment, word, count(*) AS n,
    rank() OVER (PARTITION BY product_name, sentiment ORDER BY count(*) DESC)::INTEGER AS rank
FROM words WHERE rating IS NOT NULL GROUP BY 1, 2, 3 QUALIFY rank <= 10"""


def keyword_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare count-capped and top-ten keyword selection per product and sentiment."""
    return keywords.compare_selection_rules(word_counts(spark, data_dir))


KEYWORD_RULE_COMPARISON_SQL = f"""
WITH {RANKED}
SELECT product_name, sentiment, count(*) AS n_words,
    count(*) FILTER (n <= 10) AS n_capped,
    count(*) FILTER (rank <= 10) AS n_top,
    count(*) FILTER (n <= 10 AND rank <= 10) AS n_both,
    sum(if(n <= 10, n, 0)) / sum(n) AS capped_share,
    sum(if(rank <= 10, n, 0)) / sum(n) AS top_share
FROM ranked GROUP BY ALL"""


def keyword_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split keyword lists into batches that fit a prompt, most frequent words first."""
    return keywords.batch_keywords(keywords_capped(spark, data_dir))


KEYWORD_BATCHES_SQL = f"""
WITH {PROMPT_WORDS},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY product_name, category ORDER BY n DESC, word) AS place
    FROM prompt_words)
SELECT product_name, category, ((place + 199) // 200)::INTEGER AS batch_no,
    count(*)::INTEGER AS n_keywords, string_agg(word, ', ' ORDER BY place) AS keywords
FROM placed GROUP BY ALL"""
