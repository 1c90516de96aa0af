"""Sentiment classification of star ratings, and formatting of ratings and percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_POSITIVE_RATING = 4.0
NEUTRAL_RATING = 3.0
MAX_NEGATIVE_RATING = 2.0


def is_positive(rating: Column) -> Column:
    """Check whether a review's star rating counts as positive."""
    return rating >= MIN_POSITIVE_RATING


def is_negative(rating: Column) -> Column:
    """Check whether a review's star rating counts as negative."""
    return rating <= MAX_NEGATIVE_RATING


def polarity(rating: Column) -> Column:
    """Classify a review's rating as 'positive', 'negative' or 'neutral'; null is neutral."""
    return (
        F.when(is_positive(rating), "positive")
        .when(is_negative(rating), "negative")
        .otherwise("neutral")
    )


def printed_rating(mean: Column) -> Column:
    """Format a mean rating to one decimal place; 0 means unrated and defaults to neutral.

    `format_number` rounds the binary value half to even, so 4.25 gives '4.2' and 4.35, which is
    stored just below the midpoint, gives '4.3'. `bround` would give 4.4 for the latter.
    """
    rating = F.when(mean != 0, mean).otherwise(NEUTRAL_RATING)
    return F.replace(F.format_number(rating, 1), F.lit(","))


def answer_class(printed: Column) -> Column:
    """Derive a product's answer sentiment from its formatted rating, so that the two agree."""
    rating = printed.try_cast("double")
    return (
        F.when(rating >= MIN_POSITIVE_RATING, "positive")
        .when(rating >= NEUTRAL_RATING, "mixed")
        .otherwise("negative")
    )


def truncated_percent(numerator: Column, denominator: Column) -> Column:
    """Return a ratio as an integer percentage, rounded down: 2/3 gives 66."""
    return F.floor(F.try_divide(numerator, denominator) * 100).cast("int")


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return a ratio as an integer percentage, rounded half to even: 1/8 gives 12."""
    return F.rint(F.try_divide(numerator, denominator) * 100).cast("int")
