"""Build the product table: one row for each listed product with enough clean reviews.

Reviews are aggregated before the join to listings. Every aggregate has a fixed-size buffer, so
partial aggregation reduces a hot key to one row per task before the shuffle, and the join is
one-to-one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.ratings import is_negative, is_positive, truncated_percent
from reviewloom.lexicons import PERSONAL_CARE, Lexicons
from reviewloom.operators.listings import with_placeholder_listing
from reviewloom.operators.quotes import quote_aggregates
from reviewloom.operators.reviews import DEFAULTS, filter_reviews_with_product_id
from reviewloom.operators.tags import (
    with_vote_columns,
    label_aggregates,
    with_display_labels,
)
from reviewloom.settings import MIN_REVIEWS

TOTAL_COLUMNS = (
    "review_count",
    "rating_sum",
    "verified_count",
    "pos_count",
    "neg_count",
)

PRODUCT_COLUMNS = (
    "product_id",
    "title",
    "price_raw",
    "budget_tier",
    "avg_rating",
    "review_count",
    "verified_count",
    "pos_count",
    "neg_count",
    "verified_pct",
    "pos_pct",
)


def total_aggregates() -> list[Column]:
    """Return the review aggregates for `TOTAL_COLUMNS`. They are additive across any grouping."""
    rating = F.col("rating")
    return [
        F.count("*").alias("review_count"),
        F.sum(rating).alias("rating_sum"),
        F.count_if("verified_purchase").alias("verified_count"),
        F.count_if(is_positive(rating)).alias("pos_count"),
        F.count_if(is_negative(rating)).alias("neg_count"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return aggregates that roll totals up to a coarser grain."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def mean_rating() -> Column:
    """Compute `avg_rating` from a row of totals; null if there are no reviews."""
    return F.try_divide("rating_sum", "review_count").alias("avg_rating")


def aggregate_product_totals(reviews: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute the totals and any additional `aggregates` for every reviewed product."""
    return reviews.groupBy("product_id").agg(*total_aggregates(), *aggregates)


def join_listings(totals: DataFrame, listings: DataFrame | None) -> DataFrame:
    """Inner-join totals to listings; without listings, keep every product with a placeholder."""
    if listings is None:
        return with_placeholder_listing(totals)
    return totals.join(listings, "product_id")


def finalize_products(
    listed_totals: DataFrame, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Drop products with too few reviews, and derive the mean rating and the percentages."""
    review_count = F.col("review_count")
    return listed_totals.where(review_count >= min_reviews).withColumns(
        {
            "title": F.col("product_title"),
            "avg_rating": mean_rating(),
            "verified_pct": truncated_percent(F.col("verified_count"), review_count),
            "pos_pct": truncated_percent(F.col("pos_count"), review_count),
        }
    )


def summarize_products(
    reviews: DataFrame,
    listings: DataFrame | None,
    *aggregates: Column,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Build the product table from clean reviews and clean listings.

    It has `PRODUCT_COLUMNS`, the totals, the listing columns and any additional `aggregates`.
    """
    return finalize_products(
        join_listings(aggregate_product_totals(reviews, *aggregates), listings),
        min_reviews,
    )


def label_products(
    reviews: DataFrame,
    listings: DataFrame | None,
    *aggregates: Column,
    min_reviews: int = MIN_REVIEWS,
    lexicons: Lexicons = PERSONAL_CARE,
) -> DataFrame:
    """Build the product table with the top-voted `skin_type` and `concern`.

    Also adds the display labels `skin` and `problem`.
    """
    products = summarize_products(
        with_vote_columns(reviews, lexicons),
        listings,
        *label_aggregates(lexicons),
        *aggregates,
        min_reviews=min_reviews,
    )
    return with_display_labels(products)


def build_product_features(
    reviews: DataFrame,
    listings: DataFrame | None,
    min_reviews: int = MIN_REVIEWS,
    lexicons: Lexicons = PERSONAL_CARE,
) -> DataFrame:
    """Build the labelled product table with `pos_quote` and `neg_quote`, for rendering answers."""
    quotes = quote_aggregates()
    return label_products(
        reviews, listings, *quotes, min_reviews=min_reviews, lexicons=lexicons
    )


def compute_raw_rating_stats(
    raw_reviews: DataFrame, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Compute rating statistics per product over all its raw reviews. The text is never read."""
    reviews = filter_reviews_with_product_id(raw_reviews).fillna(DEFAULTS)
    return (
        aggregate_product_totals(reviews, F.sum("helpful_vote").alias("helpful_votes"))
        .where(F.col("review_count") >= min_reviews)
        .select(
            "product_id",
            "review_count",
            mean_rating(),
            "verified_count",
            "pos_count",
            "neg_count",
            "helpful_votes",
        )
    )
