"""Queries that analyze review vocabulary and detect misleading keywords."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import (
    centrality,
    sketches,
    spelling,
    synonyms,
    themes,
    vocabulary,
    word_sets,
    words,
)
from starsift.queries import inputs
from starsift.queries.keywords import keywords_capped, keywords_topk, word_counts
from starsift.queries.sql_parts import RANKED, WORDS
from starsift.sources.tables import STOP_LISTS


def distinctive_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most distinctive words per product and sentiment, ranked by TF-IDF."""
    return vocabulary.top_words_by_tfidf(word_counts(spark, data_dir))


DISTINCTIVE_KEYWORDS_SQL = f"""
WITH {WORDS},
scored AS (
    SELECT *, count(*) OVER (PARTITION BY sentiment, word) AS n_products,
        count(DISTINCT product_name) OVER (PARTITION BY sentiment) AS n_all,
        n * ln(n_all / n_products) AS score
    FROM counts)
SELECT product_name, sentiment,
    row_number() OVER (PARTITION BY product_name, sentiment ORDER BY round(score, 9) DESC, word)
        ::INTEGER AS rank,
    word, n, n_products, score
FROM scored WHERE n_products < n_all QUALIFY rank <= 10"""


def polar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's sentiment polarity across all products."""
    return vocabulary.compute_polarity(inputs.reviews(spark, data_dir))


_POLARITY = f"""{WORDS},
sided AS (SELECT * FROM words WHERE rating IS NOT NULL AND sentiment <> 'neutral'),
polarity AS (
    SELECT word, count(*) FILTER (sentiment = 'positive') AS n_positive,
        count(*) FILTER (sentiment = 'negative') AS n_negative,
        ((n_positive + 1) / sum(n_positive + 1) OVER ())
            / ((n_negative + 1) / sum(n_negative + 1) OVER ()) AS lean
    FROM sided GROUP BY word)"""

POLAR_WORDS_SQL = f"WITH {_POLARITY} SELECT * FROM polarity"


def rating_text_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews whose text contradicts their rating, giving keywords the wrong sentiment."""
    return vocabulary.find_rating_mismatches(inputs.reviews(spark, data_dir))


RATING_TEXT_MISMATCHES_SQL = f"""
WITH {_POLARITY}
SELECT review_id, product_name, sentiment, sum(ln(lean)) AS score
FROM (SELECT DISTINCT * FROM sided) JOIN polarity USING (word)
GROUP BY 1, 2, 3 HAVING if(sentiment = 'positive', score < -3, score > 3)"""


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent bigrams per product and sentiment."""
    return vocabulary.top_bigrams(inputs.reviews(spark, data_dir))


TOP_PHRASES_SQL = f"""
WITH {WORDS},
phrases AS (
    SELECT a.product_name, a.sentiment, a.word || ' ' || b.word AS phrase, count(*) AS n
    FROM words a JOIN (SELECT DISTINCT review_id, position, word FROM words) b
        ON b.review_id = a.review_id AND b.position = a.position + 1
    GROUP BY ALL)
SELECT product_name, sentiment,
    row_number() OVER (PARTITION BY product_name, sentiment ORDER BY n DESC, phrase)::INTEGER
        AS rank,
    phrase, n
FROM phrases WHERE n >= 2 QUALIFY rank <= 10"""


def negated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keywords preceded by a negation that is lost in stop word removal."""
    return vocabulary.count_negated_words(inputs.reviews(spark, data_dir))


NEGATED_WORDS_SQL = f"""
WITH {WORDS},
preceded AS (
    SELECT review_id, position, lag(word) OVER (PARTITION BY review_id ORDER BY position) AS before
    FROM (SELECT DISTINCT review_id, position, word FROM tokens WHERE word <> ''))
SELECT product_name, sentiment, word,
    count(*) FILTER (before IN ('tidak', 'ga', 'gak', 'belum')) AS n_negated, count(*) AS n
FROM words JOIN preceded USING (review_id, position) GROUP BY ALL HAVING n_negated > 0"""


def contested_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keywords that appear in both the Pros and Cons prompts of the same product."""
    return vocabulary.find_contested_keywords(inputs.reviews(spark, data_dir))


CONTESTED_KEYWORDS_SQL = f"""
WITH {WORDS},
unrated AS (SELECT product_name, word, count(*) AS n FROM words WHERE rating IS NULL GROUP BY ALL)
SELECT product_name, word, p.n AS n_positive, c.n AS n_negative, coalesce(u.n, 0) AS n_unrated
FROM counts p JOIN counts c USING (product_name, word)
LEFT JOIN unrated u USING (product_name, word)
WHERE p.sentiment = 'positive' AND c.sentiment = 'negative' AND p.n <= 10 AND c.n <= 10"""


def keyword_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three latest reviews containing each top keyword."""
    reviews = inputs.reviews(spark, data_dir)
    sizes = words.measure_product_sizes(reviews)
    return vocabulary.find_supporting_reviews(
        keywords_topk(spark, data_dir, sizes), reviews, sizes=sizes
    )


KEYWORD_EVIDENCE_SQL = f"""
WITH {RANKED},
examples AS (
    SELECT product_name, sentiment, word,
        row_number() OVER (
            PARTITION BY product_name, sentiment, word ORDER BY collected_at DESC, review_id DESC
        )::INTEGER AS example_no,
        review_id
    FROM (SELECT DISTINCT product_name, sentiment, word, collected_at, review_id FROM words)
    JOIN ranked USING (product_name, sentiment, word)
    WHERE rank <= 10 QUALIFY example_no <= 3)
SELECT * FROM examples
JOIN (SELECT DISTINCT review_id, review_text FROM raw_reviews) USING (review_id)"""


def stopword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop word candidates: sentiment-neutral words that are common across products."""
    stop_lists = STOP_LISTS.load(spark, data_dir)
    return vocabulary.find_stop_word_candidates(
        inputs.reviews(spark, data_dir), stop_lists
    )


STOPWORD_CANDIDATES_SQL = f"""
WITH {WORDS},
rates AS (
    SELECT word, count(*) AS n, count(DISTINCT product_name) AS n_products,
        count(*) FILTER (sentiment = 'positive') AS n_positive,
        count(*) FILTER (sentiment = 'negative') AS n_negative,
        n_positive * sum(n_negative) OVER () AS positive,
        n_negative * sum(n_positive) OVER () AS negative
    FROM words GROUP BY word)
SELECT word, n, n_products,
    EXISTS (SELECT 1 FROM stop_words s WHERE s.word = rates.word) AS already_listed
FROM rates
WHERE n_products * 10 >= (SELECT count(DISTINCT product_name) FROM raw_reviews)
    AND least(positive, negative) > 0
    AND greatest(positive, negative) <= 2 * least(positive, negative)"""


def frequent_word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or three words per sentiment."""
    return word_sets.find_frequent_itemsets(inputs.reviews(spark, data_dir))


FREQUENT_WORD_SETS_SQL = f"""
WITH {WORDS},
totals AS (SELECT sentiment, count(DISTINCT review_id) AS total FROM rated GROUP BY 1),
singles AS (
    SELECT * FROM (SELECT DISTINCT sentiment, review_id, word FROM words)
    JOIN totals USING (sentiment)
    QUALIFY count(*) OVER (PARTITION BY sentiment, word) >= greatest(5, total / 200)),
pairs AS (
    SELECT a.sentiment, a.total, review_id, a.word || ' ' || b.word AS words, b.word AS last
    FROM singles a JOIN singles b USING (review_id) WHERE a.word < b.word
    QUALIFY count(*) OVER (PARTITION BY a.sentiment, a.word, b.word) >= greatest(5, a.total / 200)),
found AS (
    SELECT sentiment, total, words, 2 AS size FROM pairs
    UNION ALL
    SELECT a.sentiment, a.total, a.words || ' ' || b.word, 3
    FROM pairs a JOIN singles b USING (review_id) WHERE a.last < b.word)
SELECT sentiment, words, size, count(*) AS n_reviews, n_reviews / total AS support
FROM found GROUP BY sentiment, words, size, total HAVING n_reviews >= greatest(5, total / 200)"""


def keyword_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's PageRank in the co-occurrence graph, per product and sentiment."""

    def compute_scores(reviews: DataFrame, together: bool = False) -> DataFrame:
        return centrality.score_words(
            vocabulary.count_cooccurrences(reviews), together=together
        )

    reviews = inputs.reviews(spark, data_dir)
    return words.apply_per_product(
        reviews, compute_scores, partial(compute_scores, together=True)
    )


KEYWORD_CENTRALITY_SQL = f"""
WITH RECURSIVE {WORDS},
followed AS (
    SELECT review_id, position, lead(word) OVER (PARTITION BY review_id ORDER BY position) AS next
    FROM (SELECT DISTINCT review_id, position, word FROM words)),
links AS MATERIALIZED (
    SELECT product_name, sentiment, a AS word, b AS other,
        count(*) / sum(count(*)) OVER (PARTITION BY product_name, sentiment, a) AS share
    FROM (
        SELECT product_name, sentiment, unnest([word, next]) AS a, unnest([next, word]) AS b
        FROM words JOIN followed USING (review_id, position) WHERE word <> next)
    GROUP BY product_name, sentiment, a, b),
scores AS (
    SELECT product_name, sentiment, word, count(*) AS n_neighbours, 1::DOUBLE AS score, 0 AS step
    FROM links GROUP BY 1, 2, 3
    UNION ALL
    SELECT product_name, sentiment, other, count(*), 0.15 + 0.85 * sum(score * share), step + 1
    FROM scores JOIN links USING (product_name, sentiment, word)
    WHERE step < 20 GROUP BY product_name, sentiment, other, step)
SELECT * EXCLUDE (step) FROM scores WHERE step = 20"""


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the misspelled and elongated words in keyword lists to their canonical spelling."""
    return spelling.find_canonical_spellings(
        words.count_words(inputs.reviews(spark, data_dir), keys=())
    )


SPELLING_GROUPS_SQL = f"""
WITH RECURSIVE {WORDS},
plain AS MATERIALIZED (
    SELECT word, count(*) AS n FROM words
    WHERE regexp_full_match(word, '[a-z]{{5,20}}') GROUP BY 1),
ends AS (SELECT *, unnest([left(word, 2) || '-', '-' || right(word, 2)]) AS intact_end FROM plain),
parents AS MATERIALIZED (
    SELECT a.word, first(b.word ORDER BY b.n DESC, b.word) AS parent
    FROM ends a JOIN ends b USING (intact_end)
    WHERE b.n >= 2 * a.n AND levenshtein(a.word, b.word) = 1 GROUP BY 1),
chains AS (
    SELECT word, n, word AS canonical, 0 AS hops FROM plain
    UNION ALL
    SELECT c.word, n, parent, hops + 1 FROM chains c JOIN parents p ON p.word = canonical)
SELECT * FROM chains WHERE canonical NOT IN (SELECT word FROM parents)"""


def keyword_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words used in similar contexts so keyword lists can merge slang, variants and synonyms."""
    return synonyms.find_synonyms(inputs.reviews(spark, data_dir))


def complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring topics in negative reviews (e.g. delivery) and each product's share of them."""
    return themes.find_complaint_themes(inputs.reviews(spark, data_dir))


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word counts per product, per sentiment and overall, to size lists and state."""
    return sketches.estimate_vocabulary_sizes(inputs.reviews(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (at least 0.1% of a sentiment's words) and estimate their counts."""
    return sketches.find_heavy_hitters(inputs.reviews(spark, data_dir))


def approx_prompt_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of keyword list length to help choose a prompt budget."""
    return sketches.prompt_size_percentiles(keywords_capped(spark, data_dir))
