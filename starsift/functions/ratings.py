"""Star rating parsing and sentiment classification."""

from pyspark.sql import Column
from pyspark.sql.functions import col, get, lit, regexp_extract_all, regexp_substr, when

POSITIVE, NEGATIVE, NEUTRAL = SENTIMENTS = ("positive", "negative", "neutral")
LOWEST_STARS = 1
NEUTRAL_STARS = 3
HIGHEST_STARS = 5

_DECIMAL_NUMBER = r"\A\s*+([+-]?[0-9]++)(?:\.[0-9]*+)?\s*+\z"


def rating(star_rating: Column | str) -> Column:
    """Parse a plain decimal rating, truncating toward zero; return null for any other input."""
    integer_part = regexp_extract_all(star_rating, lit(_DECIMAL_NUMBER))
    return get(integer_part, 0).try_cast("int")


def rating_from_label(label: Column | str) -> Column:
    """Parse the first digit sequence in a label such as ``bintang 4``; null if there is none."""
    return regexp_substr(label, lit("[0-9]+")).try_cast("int")


def validate_rating(rating: Column) -> Column:
    """Return the rating if it is between one and five stars, otherwise null."""
    return when(rating.between(LOWEST_STARS, HIGHEST_STARS), rating)


def rating_to_sentiment(rating: Column) -> Column:
    """Classify a rating as positive (above 3), neutral (3) or negative (below 3 or null)."""
    return (
        when(rating > NEUTRAL_STARS, POSITIVE)
        .when(rating == NEUTRAL_STARS, NEUTRAL)
        .otherwise(NEGATIVE)
    )


def has_sentiment(*sentiments: str) -> Column:
    """Check whether the ``sentiment`` column is one of the given values."""
    return col("sentiment").isin(*sentiments)
