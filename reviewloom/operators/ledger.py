"""Per-product aggregates for the main job, computed in one pass over its input.

There is one row per product with a clean review or a valid listing. Rejected rows are grouped
under a null `product_id` and only counted. The counts are computed in the same aggregations as
the data, so unlike accumulators they stay exact when a task is retried.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.operators.listings import (
    with_listing_validity,
    deduplicate_listings,
    with_placeholder_listing,
)
from reviewloom.operators.products import finalize_products, aggregate_product_totals
from reviewloom.operators.quotes import quote_aggregates
from reviewloom.operators.reviews import (
    DEFAULTS,
    REVIEW_KEY,
    deduplicate_reviews,
    is_complete,
    is_usable,
    with_clean_text,
)
from reviewloom.operators.tags import (
    with_vote_columns,
    label_aggregates,
    with_display_labels,
)
from reviewloom.settings import DatasetSettings


def build_product_aggregates(
    raw_reviews: DataFrame, raw_listings: DataFrame | None, settings: DatasetSettings
) -> DataFrame:
    """Return the totals, labels, quotes, listing and input row counts for each product."""
    review_aggregates = _aggregate_reviews(raw_reviews, settings)
    if raw_listings is None:
        return with_placeholder_listing(review_aggregates).withColumn(
            "raw_listings", F.lit(0).cast("long")
        )
    return review_aggregates.join(
        _aggregate_listings(raw_listings, settings), "product_id", "full"
    )


def filter_matched_products(aggregates: DataFrame) -> DataFrame:
    """Keep the products that have both clean reviews and a listing, real or placeholder."""
    return aggregates.dropna(subset=["product_id", "review_count", "product_title"])


def products_from_aggregates(
    aggregates: DataFrame, settings: DatasetSettings
) -> DataFrame:
    """Derive the rows of `products.build_product_features` from the product aggregates."""
    return with_display_labels(
        finalize_products(filter_matched_products(aggregates), settings.min_reviews)
    )


def _aggregate_reviews(raw_reviews: DataFrame, settings: DatasetSettings) -> DataFrame:
    keyed = (
        with_clean_text(raw_reviews)
        .withColumns(
            {"is_complete": is_complete(), "is_usable": is_usable(settings.min_words)}
        )
        .withColumns(
            {name: F.when(F.col("is_usable"), F.col(name)) for name in REVIEW_KEY}
        )
    )
    counts = {
        "raw_reviews": F.count("*"),
        "complete_reviews": F.count_if("is_complete"),
        "usable_reviews": F.count_if("is_usable"),
    }
    deduplicated = deduplicate_reviews(keyed, **counts).fillna(DEFAULTS)
    return aggregate_product_totals(
        with_vote_columns(deduplicated, settings.lexicons),
        *(F.sum(name).alias(name) for name in counts),
        *label_aggregates(settings.lexicons),
        *quote_aggregates(),
    )


def _aggregate_listings(
    raw_listings: DataFrame, settings: DatasetSettings
) -> DataFrame:
    flagged = with_listing_validity(raw_listings, settings.lexicons.domain_keywords)
    keyed = flagged.withColumn(
        "product_id", F.when(F.col("is_valid"), F.col("product_id"))
    )
    return deduplicate_listings(keyed, raw_listings=F.count("*"))
