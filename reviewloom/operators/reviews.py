"""Clean raw reviews: normalize text, filter by length and deduplicate by product and text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.ratings import NEUTRAL_RATING
from reviewloom.functions.reuse import built_once
from reviewloom.functions.text import CLEANING_STEPS, has_min_words, word_count
from reviewloom.operators.columns import with_column_once
from reviewloom.settings import MIN_WORDS

REVIEW_KEY = ("product_id", "clean_text")
"""Reviews that match on these columns are duplicates."""

DEDUP_ORDER = ("helpful_vote", "timestamp", "user_id", "rating", "verified_purchase")
"""Deduplication keeps the first duplicate by these columns, descending, nulls last."""

DEFAULTS = {"rating": NEUTRAL_RATING, "helpful_vote": 0, "verified_purchase": False}


def with_product_id(raw_reviews: DataFrame) -> DataFrame:
    """Add `product_id`: the parent product, or the variant where no parent is given."""
    parent = F.nullif(F.col("parent_asin"), F.lit(""))
    return raw_reviews.withColumn("product_id", F.coalesce(parent, F.col("asin")))


def filter_reviews_with_product_id(raw_reviews: DataFrame) -> DataFrame:
    """Add `product_id` and drop the raw reviews where it is null or empty."""
    return with_product_id(raw_reviews).where(F.col("product_id") != "")


def with_clean_text(raw_reviews: DataFrame) -> DataFrame:
    """Add `product_id`, `clean_text` and `word_count` to every raw review."""
    reviews = with_product_id(raw_reviews).withColumn("clean_text", F.col("text"))
    for step in _cleaning_steps():
        reviews = reviews.withColumn("clean_text", step)
    text = F.col("clean_text")
    return with_column_once(reviews, "clean_text", text).withColumn(
        "word_count", word_count(text)
    )


@built_once
def _cleaning_steps() -> tuple[Column, ...]:
    return tuple(step(F.col("clean_text")) for step in CLEANING_STEPS)


def is_complete() -> Column:
    """Check whether a row of `with_clean_text` has both a product id and text."""
    return (F.col("product_id") != "") & F.col("clean_text").isNotNull()


def is_usable(min_words: int = MIN_WORDS) -> Column:
    """Check whether a row of `with_clean_text` is complete and has at least `min_words` words."""
    return is_complete() & has_min_words(F.col("clean_text"), min_words)


def filter_usable_reviews(
    raw_reviews: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return the usable reviews with their clean text, without deduplicating or filling nulls."""
    return with_clean_text(raw_reviews).where(is_usable(min_words))


def review_digest() -> Column:
    """Return the SHA-256 of `REVIEW_KEY`, to match stored duplicates without reading their text."""
    return F.unhex(F.sha2(F.concat_ws(":", F.length("product_id"), *REVIEW_KEY), 256))


def deduplicate_reviews(
    reviews: DataFrame, *group_cols: str, **aggregates: Column
) -> DataFrame:
    """Keep one row per product and text, with any additional `aggregates` over its duplicates.

    Uses an aggregation instead of a window, so duplicates are combined map-side before the shuffle
    and heavily duplicated text causes no skew. `group_cols` are extra columns to keep, which must
    be equal across duplicates. Input already partitioned by them is not shuffled again.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        reviews.groupBy(*group_cols, *REVIEW_KEY)
        .agg(F.max(F.struct(*DEDUP_ORDER)).alias("survivor"), *agg_exprs)
        .select(*group_cols, *REVIEW_KEY, "survivor.*", *aggregates)
    )


def finalize_reviews(deduplicated: DataFrame) -> DataFrame:
    """Fill nulls in the output of `deduplicate_reviews` and select the clean review columns."""
    return deduplicated.fillna(DEFAULTS).select(
        *REVIEW_KEY,
        word_count(F.col("clean_text")).alias("word_count"),
        "rating",
        "helpful_vote",
        "verified_purchase",
        "user_id",
        "timestamp",
    )


def clean_reviews(raw_reviews: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Drop unusable reviews, deduplicate by product and text, and fill in defaults."""
    return finalize_reviews(
        deduplicate_reviews(filter_usable_reviews(raw_reviews, min_words))
    )
