"""Review-level reports: duplicates, ratings, trends and shop rollups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    lag,
    lit,
    struct,
    trunc,
    unix_date,
    when,
)

from starsift.functions import ratings, text, times
from starsift.functions.ratings import NEGATIVE, NEUTRAL, POSITIVE, has_sentiment
from starsift.operators.skew import join_lookup, top_k_per_group
from starsift.operators.words import count_words, deduplicate_reviews, with_sentiment


def deduplicate_by_text(reviews: DataFrame) -> DataFrame:
    """Return the earliest review per product and stripped text, with its number of copies."""
    sort_key = struct("collected_at", "review_id", "star_rating")
    return (
        reviews.filter(col("review_text").isNotNull())
        .groupBy(text.strip("review_text").alias("review_text"), "product_name")
        .agg(F.min(sort_key).alias("first"), count("*").alias("n_copies"))
        .select(
            "first.review_id",
            "product_name",
            "first.star_rating",
            "review_text",
            "n_copies",
        )
    )


def count_per_product(reviews: DataFrame) -> DataFrame:
    """Count the rows for each product as ``n_reviews``."""
    return reviews.groupBy("product_name").agg(count("*").alias("n_reviews"))


def scorecard(reviews: DataFrame) -> DataFrame:
    """Compute each product's review counts by sentiment and the mean of its valid star ratings."""
    has_words = exists(
        text.tokens("review_text"), lambda token: text.is_content_word(token)
    )
    return (
        with_sentiment(reviews)
        .groupBy("product_name")
        .agg(
            count("*").alias("n_reviews"),
            *(
                count_if(has_sentiment(s)).alias(f"n_{s}")
                for s in (POSITIVE, NEUTRAL, NEGATIVE)
            ),
            count_if(col("rating").isNull()).alias("n_unrated"),
            (count("*") - count_if(has_words)).alias("n_wordless"),
            avg(ratings.validate_rating(col("rating"))).alias("mean_rating"),
        )
    )


def monthly_trend(reviews: DataFrame) -> DataFrame:
    """Compute the current, prior-month and cumulative negative share per product and UTC month."""
    month_window = Window.partitionBy("product_name").orderBy("month_start")
    share = col("n_negative") / col("n_reviews")
    is_consecutive = lag("month_start").over(month_window) == add_months(
        "month_start", -1
    )
    running_share = F.sum("n_negative").over(month_window) / F.sum("n_reviews").over(
        month_window
    )
    return (
        with_sentiment(reviews)
        .withColumn("month_start", trunc(times.utc_date("collected_at"), "month"))
        .groupBy("product_name", "month_start")
        .agg(
            count("*").alias("n_reviews"),
            count_if(has_sentiment(NEGATIVE)).alias("n_negative"),
        )
        .select(
            "product_name",
            "month_start",
            "n_reviews",
            share.alias("negative_share"),
            when(is_consecutive, lag(share).over(month_window)).alias("previous_share"),
            running_share.alias("running_share"),
        )
    )


def detect_complaint_spikes(
    reviews: DataFrame, min_reviews: int = 3, lookback_weeks: int = 4
) -> DataFrame:
    """Find words per product whose weekly negative review count exceeds their lookback total."""
    negative = with_sentiment(reviews).filter(has_sentiment(NEGATIVE))
    negative_with_week = negative.withColumn(
        "week_start", trunc(times.utc_date("collected_at"), "week")
    )
    lookback_window = (
        Window.partitionBy("product_name", "word")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * lookback_weeks, -1)
    )
    return (
        deduplicate_reviews(
            negative_with_week, "product_name", "week_start", "review_text"
        )
        .withColumn("word", explode(text.distinct_words("review_text")))
        .groupBy("product_name", "week_start", "word")
        .agg(count("*").alias("n_reviews"))
        .withColumn(
            "n_before", coalesce(F.sum("n_reviews").over(lookback_window), lit(0))
        )
        .filter(
            (col("n_reviews") >= min_reviews) & (col("n_reviews") > col("n_before"))
        )
    )


def shop_rollup(reviews: DataFrame, product_shops: DataFrame) -> DataFrame:
    """Compute sentiment counts and the top complaint per shop. Unknown shops are grouped as ''."""

    def with_shop(df: DataFrame) -> DataFrame:
        return join_lookup(df, product_shops, ["product_name"]).fillna({"shop": ""})

    totals = (
        with_shop(scorecard(reviews))
        .groupBy("shop")
        .agg(
            count("*").alias("n_products"),
            *(
                F.sum(name).alias(name)
                for name in ("n_reviews", "n_positive", "n_negative")
            ),
        )
    )
    complaints = (
        with_shop(count_words(reviews).filter(has_sentiment(NEGATIVE)))
        .groupBy("shop", "word")
        .agg(F.sum("n").alias("n"))
    )
    top_complaints = top_k_per_group(complaints, ["shop"], [desc("n"), "word"], 1)
    return totals.join(
        top_complaints.selectExpr("shop", "word AS top_complaint"), "shop", "left"
    )
