"""Models that predict missing ratings from review text.

Both are naive Bayes over the distinct words of a review. Training is one aggregation and
scoring is one join, so the model is a table and its vocabulary needs no limit. Reviews whose
id is divisible by five are held out for testing.
"""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    size,
    sqrt,
    struct,
    var_pop,
    when,
    zeroifnull,
)

from starsift.functions import ratings, text
from starsift.functions.ratings import (
    HIGHEST_STARS,
    LOWEST_STARS,
    NEGATIVE,
    NEUTRAL_STARS,
    SENTIMENTS,
)
from starsift.operators.columns import with_columns_evaluated_once
from starsift.operators.skew import look_up_by_weight
from starsift.operators.words import deduplicate_reviews, with_sentiment
from starsift.scratch import checkpoint
from starsift.sources import storage

logger = logging.getLogger(__name__)

TRAIN, TEST, UNRATED = "train", "test", "unrated"
HOLDOUT_ONE_IN = 5

# Smoothing pseudocount per word, split across labels in proportion to their total word counts.
# This limits the influence of rare words, which add-one smoothing would bias to the rarest label.
_PRIOR_COUNT = 20

# Weights are summed as fixed-point integers so that identical texts get identical scores.
_WEIGHT_UNIT = 1e-6


def predict_sentiment(reviews: DataFrame) -> DataFrame:
    """Return the ``role``, true ``label`` and ``predicted`` sentiment of each review with words."""
    label = when(col("rating").isNotNull(), col("sentiment"))
    scored, label_scores = _score(_prepare_examples(reviews, label), SENTIMENTS)
    candidates = [
        struct(log_odds.alias("odds"), lit(s).alias("label"))
        for s, log_odds in label_scores
    ]
    predicted = array_max(array(*candidates)).label if label_scores else lit(NEGATIVE)
    return scored.select("review_id", "role", "label", predicted.alias("predicted"))


def predict_stars(reviews: DataFrame) -> DataFrame:
    """Return the ``role``, true ``stars`` and expected star rating of each review with words."""
    star_values = range(LOWEST_STARS, HIGHEST_STARS + 1)
    scored, label_scores = _score(
        _prepare_examples(reviews, ratings.validate_rating(col("rating"))), star_values
    )
    expected = lit(float(NEUTRAL_STARS))
    if label_scores:
        scored = scored.withColumn(
            "peak", array_max(array(*(score for _, score in label_scores)))
        )
        odds = {stars: exp(log_odds - col("peak")) for stars, log_odds in label_scores}
        expected = sum(stars * weight for stars, weight in odds.items()) / sum(
            odds.values()
        )
    clamped = least(greatest(expected, lit(LOWEST_STARS)), lit(HIGHEST_STARS))
    return scored.select(
        "review_id",
        "role",
        col("label").alias("stars"),
        clamped.alias("predicted_stars"),
    )


def evaluate_sentiment_model(predictions: DataFrame) -> DataFrame:
    """Return one row with the test accuracy and per-label recall of :func:`predict_sentiment`."""
    correct = (col("predicted") == col("label")).cast("int")
    return predictions.filter(_has_role(TEST)).agg(
        count("*").alias("n_test"),
        avg(correct).alias("accuracy"),
        *(
            avg(when(col("label") == s, correct)).alias(f"recall_{s}")
            for s in SENTIMENTS
        ),
    )


def evaluate_star_model(predictions: DataFrame) -> DataFrame:
    """Return one row with the test RMSE of :func:`predict_stars` and of a training-mean baseline."""
    test_stars = when(_has_role(TEST), col("stars"))
    training_mean = avg(when(_has_role(TRAIN), col("stars")))
    return predictions.agg(
        count(test_stars).alias("n_test"),
        sqrt(avg((test_stars - col("predicted_stars")) ** 2)).alias("rmse"),
        sqrt(var_pop(test_stars) + (avg(test_stars) - training_mean) ** 2).alias(
            "rmse_of_mean"
        ),
    )


def write_metrics_report(metrics: DataFrame, location: str) -> None:
    """Write a model's holdout metrics to a new single-row Parquet table and log them."""
    metrics.write.parquet(storage.absolute(location))
    stored = metrics.sparkSession.read.parquet(storage.literal(location))
    logger.info("Held-out quality, stored in %s: %s", location, stored.first())


def _has_role(role: str) -> Column:
    return col("role") == role


def _prepare_examples(reviews: DataFrame, label: Column) -> DataFrame:
    role = (
        when(col("label").isNull(), UNRATED)
        .when(col("review_id") % HOLDOUT_ONE_IN == 0, TEST)
        .otherwise(TRAIN)
    )
    labelled = deduplicate_reviews(
        with_sentiment(reviews).withColumn("label", label), "label", "review_text"
    )
    tokenized = with_columns_evaluated_once(
        labelled, words=text.distinct_words("review_text")
    )
    return checkpoint(
        tokenized.filter(size("words") > 0).select(
            "review_id", role.alias("role"), "label", "words"
        )
    )


def _score[Label](
    examples: DataFrame, labels: Sequence[Label]
) -> tuple[DataFrame, list[tuple[Label, Column]]]:
    """Fit the model and return the scored examples and a log-odds column per training label."""
    training = examples.filter(_has_role(TRAIN))
    # Safe to collect: one row per label.
    totals = training.groupBy("label").agg(count("*"), F.sum(size("words"))).collect()
    label_counts = {label: (n_reviews, n_words) for label, n_reviews, n_words in totals}
    if not label_counts:
        return examples, []
    total_words = sum(n_words for _, n_words in label_counts.values())
    weights, label_scores = {}, []
    for label in filter(label_counts.__contains__, labels):
        n_reviews, n_words = label_counts[label]
        smoothed_count = (
            count_if(col("label") == label) * (total_words / n_words) + _PRIOR_COUNT
        )
        weights[f"for_{label}"] = (log(smoothed_count) / _WEIGHT_UNIT).cast("long")
        label_scores.append(
            (label, math.log(n_reviews) + zeroifnull(f"for_{label}") * _WEIGHT_UNIT)
        )
    model = (
        training.withColumn("word", explode("words"))
        .groupBy("word")
        .agg(
            count("*").alias("n"),
            *(weight.alias(name) for name, weight in weights.items()),
        )
    )
    scored = (
        look_up_by_weight(
            examples.withColumn("word", explode("words")), model, ["word"], "n"
        )
        .groupBy("review_id", "role", "label")
        .agg(*(F.sum(name).alias(name) for name in weights))
    )
    return scored, label_scores
