"""Find recurring complaint themes with a biterm topic model (Yan, Guo, Lan and Cheng, 2013).

Reviews are too short for a document-level topic model, so themes are learned from word
co-occurrence over the full vocabulary. The model is a table with one row per word, and each
expectation maximisation (EM) iteration joins it with the sparse table of word pairs. It is
initialised from seed words with dissimilar contexts, so a few iterations are enough.

The most frequent words are broadcast, up to the size limit, so only pairs containing a rare word
are shuffled.
"""

import operator
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    get,
    greatest,
    least,
    lit,
    log,
    posexplode,
    sort_array,
    sqrt,
    stack,
    struct,
    when,
    xxhash64,
)

from starsift.functions import prompts
from starsift.functions.ratings import NEGATIVE, POSITIVE, has_sentiment
from starsift.operators.columns import sum_if
from starsift.operators.skew import MAX_BROADCAST_BYTES, join_lookup, top_k_per_group
from starsift.operators.words import (
    WordRules,
    count_words,
    deduplicate_reviews,
    extract_skip_grams,
    with_sentiment,
)
from starsift.scratch import checkpoint

WORDS_PER_LABEL = 8

_RATED_WORDS = WordRules(split_on_any_space=True, drop_unrated=True)

# Weight of a word that is at least as frequent in positive reviews as in complaints.
_NEUTRAL_WEIGHT = 0.05

# English negations are frequent in complaints but carry no topic information.
_NEGATIONS = ("no", "not", "never", "hardly")

# Pairs are weighted by their count in excess of _MIN_LIFT times the count expected by chance,
# with a floor of _CHANCE_WEIGHT times the observed count.
_MIN_LIFT, _CHANCE_WEIGHT = 2, 0.001

# Number of candidate seed words per theme, and the smoothing mass every word gets in each theme.
_SEED_CANDIDATES_PER_THEME = 20
_TRACE = 1e-9

_QUANTILE_ERROR = 1e-4


@dataclass(frozen=True)
class ThemeModel:
    """Biterm topic model, configured by the maximum theme count and the number of EM iterations."""

    n_themes: int = 12
    iterations: int = 8

    def fit(self, skip_grams: DataFrame, words: DataFrame) -> DataFrame:
        """Fit themes to skip-grams: occurrences of a ``word`` shortly before a ``later`` one.

        ``words`` holds each word's ``id`` and complaint score (``lean``). Pairs are weighted by
        their count in excess of chance and by the higher of their two scores. Returns ``words``
        with each word's total pair ``weight`` and its theme distribution (``affinities``). Words
        without pairs get the overall theme distribution.
        """
        ids = xxhash64("word"), xxhash64("later")
        unordered = skip_grams.groupBy(
            least(*ids).alias("a"), greatest(*ids).alias("b")
        ).count()
        symmetric = unordered.select(
            stack(lit(2), "a", "b", "b", "a").alias("a", "b"), "count"
        )
        # Partition by word so each iteration shuffles one sum per word, not one per word and task.
        pair_counts = checkpoint(symmetric.hint("rebalance", "a"))
        by_word = pair_counts.groupBy(col("a").alias("id"))
        word_totals = checkpoint(by_word.agg(F.sum("count").alias("count")))
        common_ids = _select_broadcast_ids(word_totals, "count", self.n_themes)
        count = col("count")
        expected = col("a_count") * (
            col("b_count") / pair_counts.agg(F.sum(count)).scalar()
        )
        excess = greatest(count - _MIN_LIFT * expected, _CHANCE_WEIGHT * count)
        word_stats = word_totals.join(words.select("id", "lean"), "id")
        pairs = checkpoint(
            _join_word_stats(
                _with_rare_word_key(pair_counts, common_ids), word_stats, common_ids
            ).select(
                "a",
                "b",
                "rare_ends",
                (excess * greatest("a_lean", "b_lean") ** 2).alias("weight"),
                (count * log(count / expected)).alias("association"),
            )
        )
        word_weights = pairs.groupBy(col("a").alias("id")).agg(
            F.sum("weight").alias("weight")
        )
        words = checkpoint(
            words.join(word_weights, "id", "left").fillna({"weight": 0.0})
        )
        seeds = self._seeds(pairs, words)
        if not seeds:
            return words.withColumn("affinities", array(lit(1.0)))

        themes = [f"theme{i}" for i in range(len(seeds))]
        initial = (when(col("id") == seed, 1.0).otherwise(_TRACE) for seed in seeds)
        theme_counts, sizes = words.select("id", *initial).toDF(
            "id", *themes
        ), dict.fromkeys(themes, 1.0)
        likelihoods = {t: col(f"a_{t}") * col(f"b_{t}") for t in themes}
        scale_factor = col("weight") / reduce(operator.add, likelihoods.values())
        agg_exprs = [
            (F.sum(col("per_unit") * likelihoods[t]) + _TRACE).alias(t) for t in themes
        ]
        for _ in range(self.iterations):
            # Scale the words rather than the pairs so iterations reuse the join's generated code.
            scaled = theme_counts.select(
                "id", *((col(t) / sizes[t] ** 0.5).alias(t) for t in themes)
            )
            observation = Observation()
            theme_counts = checkpoint(
                _join_word_stats(pairs, scaled, common_ids)
                .withColumn("per_unit", scale_factor)
                .groupBy(col("a").alias("id"))
                .agg(*agg_exprs)
                .observe(observation, *(F.sum(theme).alias(theme) for theme in themes))
            )
            sizes = observation.get

        themes.sort(key=sizes.get, reverse=True)
        row_total = reduce(operator.add, map(col, themes))
        total_size = sum(sizes.values())
        shares = (
            coalesce(col(t) / row_total, lit(sizes[t] / total_size)) for t in themes
        )
        return words.join(theme_counts, "id", "left").select(
            *words.columns, array(*shares).alias("affinities")
        )

    def _seeds(self, pairs: DataFrame, words: DataFrame) -> list[int]:
        """Greedily select high-weight seed words, penalising context similarity to prior seeds."""
        ranked = words.select("id", (col("weight") * col("lean")).alias("merit"))
        ranked = ranked.filter(col("merit") > 0).orderBy(desc("merit"), "id")
        scores = dict(ranked.take(_SEED_CANDIDATES_PER_THEME * self.n_themes))
        edges = pairs.filter(col("a").isin(*scores) & (col("association") > 0))
        edges = edges.selectExpr("a", "b", "association AS x")
        # A self-loop makes up half of each context vector's squared norm, so that a word is also
        # similar to its own neighbours.
        self_loops = edges.groupBy("a").agg(
            col("a").alias("b"), sqrt(F.sum(col("x") ** 2))
        )
        context_vectors = edges.union(self_loops)
        dot_products = (
            context_vectors.join(context_vectors.toDF("other", "b", "y"), "b")
            .groupBy("a", "other")
            .agg(F.sum(col("x") * col("y")))
        )
        dots = defaultdict(
            float, {(a, other): dot for a, other, dot in dot_products.collect()}
        )
        seeds = []
        while scores and len(seeds) < self.n_themes:
            seed = max(scores, key=scores.get)
            seeds.append(seed)
            del scores[seed]
            for word in scores:
                if dots[seed, word]:
                    cosine = (
                        dots[seed, word] / (dots[seed, seed] * dots[word, word]) ** 0.5
                    )
                    scores[word] *= max(1 - 2 * cosine, 0.1) ** 4
        return seeds


DEFAULT_MODEL = ThemeModel()


def find_complaint_themes(
    reviews: DataFrame, model: ThemeModel = DEFAULT_MODEL
) -> DataFrame:
    """Return each theme's ``top_words`` and its ``share`` of every product's complaints.

    Themes are numbered by descending size. Unrated reviews are excluded because most aren't
    complaints. Every product with at least one complaint word gets shares that sum to 1.
    """
    rated = with_sentiment(reviews).filter(col("rating").isNotNull())
    negative = rated.filter(has_sentiment(NEGATIVE))
    complaints = checkpoint(
        deduplicate_reviews(negative, "product_name", "star_rating", "review_text")
    )
    words = checkpoint(
        model.fit(extract_skip_grams(complaints), _score_complaint_words(reviews))
    )
    exploded_affinities = posexplode("affinities").alias("theme_no", "affinity")
    # Square the affinity to keep words that are spread across all themes out of the labels.
    relevance = col("weight") * col("affinity") ** 2
    theme_words = words.select("*", exploded_affinities)
    labels = (
        top_k_per_group(
            theme_words, ["theme_no"], [relevance.desc(), "word"], WORDS_PER_LABEL
        )
        .groupBy("theme_no")
        .agg(sort_array(collect_list(struct("rank", "word"))).word.alias("words"))
        .select("theme_no", prompts.join_keywords("words").alias("top_words"))
    )
    counts = count_words(complaints, ["product_name"], _RATED_WORDS)
    share = col("uses") / F.sum("uses").over(Window.partitionBy("product_name"))
    theme_sums = (
        F.sum(col("n") * get("affinities", theme)) for theme in range(model.n_themes)
    )
    return (
        _with_affinities(
            counts, words, _select_broadcast_ids(words, "weight", model.n_themes)
        )
        .groupBy("product_name")
        .agg(array(*theme_sums).alias("uses"))
        .select("product_name", posexplode("uses").alias("theme_no", "uses"))
        .join(broadcast(labels), "theme_no")
        .select("product_name", "theme_no", "top_words", share.alias("share"))
    )


def _select_broadcast_ids(
    words: DataFrame, rank_col: str, n_themes: int
) -> DataFrame | None:
    """Return IDs of the top words by ``rank_col`` that fit in a broadcast, or None if all fit."""
    max_rows = MAX_BROADCAST_BYTES // (8 * (n_themes + 6))
    n_words = words.count()
    if n_words <= max_rows:
        return None
    [threshold] = words.approxQuantile(
        rank_col, [1 - max_rows / n_words], _QUANTILE_ERROR
    )
    return broadcast(checkpoint(words.filter(col(rank_col) > threshold).select("id")))


def _with_rare_word_key(pairs: DataFrame, common_ids: DataFrame | None) -> DataFrame:
    """Add ``rare_ends``, a string listing which of ``a`` and ``b`` are not in ``common_ids``."""
    pairs = pairs.withColumn("rare_ends", lit(""))
    if common_ids is None:
        return pairs
    for key in "ab":
        markers = common_ids.select(col("id").alias(key), lit("").alias("mark"))
        rare_keys = concat("rare_ends", coalesce("mark", lit(key)))
        pairs = (
            pairs.join(markers, key, "left")
            .withColumn("rare_ends", rare_keys)
            .drop("mark")
        )
    return pairs


def _join_word_stats(
    pairs: DataFrame, table: DataFrame, common_ids: DataFrame | None
) -> DataFrame:
    """Join the statistics in ``table`` to both words of each pair, prefixed ``a_`` and ``b_``."""

    def build_lookup(key: str, how: str) -> DataFrame:
        lookup = table if common_ids is None else table.join(common_ids, "id", how)
        return lookup.toDF(key, *(f"{key}_{name}" for name in table.columns[1:]))

    def join_subset(rare_keys: str) -> DataFrame:
        subset = pairs.filter(col("rare_ends") == rare_keys)
        # Join rare words first, while the rows that have to be shuffled are still narrow.
        for key in rare_keys:
            subset = join_lookup(
                subset, build_lookup(key, "left_anti").hint("merge"), [key], "inner"
            )
        for key in (key for key in "ab" if key not in rare_keys):
            subset = subset.join(broadcast(build_lookup(key, "left_semi")), key)
        return subset

    rare_key_combinations = [""] if common_ids is None else ["", "a", "b", "ab"]
    return reduce(DataFrame.unionByName, map(join_subset, rare_key_combinations))


def _with_affinities(
    counts: DataFrame, words: DataFrame, common_ids: DataFrame | None
) -> DataFrame:
    """Join each word's ``affinities`` to its counts. Only the counts of rare words are shuffled."""
    counts = counts.withColumn("id", xxhash64("word")).drop("word")
    lookup = words.select("id", "affinities")
    if common_ids is None:
        return counts.join(broadcast(lookup), "id")
    rare = join_lookup(
        counts.join(common_ids, "id", "left_anti"),
        lookup.hint("merge"),
        ["id"],
        "inner",
    )
    return counts.join(
        broadcast(lookup.join(common_ids, "id", "left_semi")), "id"
    ).unionByName(rare)


def _score_complaint_words(reviews: DataFrame) -> DataFrame:
    """Score each word in the complaints by how specific it is to them.

    The score (``lean``) is the fraction of the word's relative frequency in complaints that
    exceeds its relative frequency in positive reviews.
    """
    sentiment_counts = checkpoint(
        count_words(reviews, ["sentiment"], _RATED_WORDS)
        .groupBy("word")
        .agg(
            *(
                sum_if(has_sentiment(label), "n").alias(label)
                for label in (NEGATIVE, POSITIVE)
            )
        )
    )
    negative_freq, positive_freq = (
        col(label) / greatest(sentiment_counts.agg(F.sum(label)).scalar(), lit(1))
        for label in (NEGATIVE, POSITIVE)
    )
    excess_fraction = when(
        ~col("word").isin(*_NEGATIONS), 1 - positive_freq / negative_freq
    )
    score = greatest(excess_fraction, lit(_NEUTRAL_WEIGHT)).alias("lean")
    complaint_words = sentiment_counts.filter(col(NEGATIVE) > 0)
    return checkpoint(
        complaint_words.select(xxhash64("word").alias("id"), "word", score)
    )
