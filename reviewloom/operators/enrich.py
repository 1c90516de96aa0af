"""Enrich reviews with their product listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reviewloom.lexicons import DOMAIN_KEYWORDS, Phrase
from reviewloom.operators.listings import clean_listings, with_placeholder_listing
from reviewloom.operators.reviews import clean_reviews, filter_reviews_with_product_id
from reviewloom.operators.skew import HotKeys
from reviewloom.settings import MIN_WORDS


def enrich_reviews(
    raw_reviews: DataFrame,
    raw_listings: DataFrame | None,
    min_words: int = MIN_WORDS,
    keywords: Sequence[Phrase] = DOMAIN_KEYWORDS,
) -> DataFrame:
    """Clean reviews and listings, and inner-join them on `product_id`.

    Without listings, every clean review is kept with a placeholder listing. Hot keys are detected
    from the two id columns of the raw reviews, so no text is cleaned twice. Per-product metrics do
    not need this table: `products.summarize_products` aggregates before joining.
    """
    reviews = clean_reviews(raw_reviews, min_words)
    if raw_listings is None:
        return with_placeholder_listing(reviews)
    hot_products = HotKeys.find(
        filter_reviews_with_product_id(raw_reviews), ["product_id"]
    )
    return hot_products.join(
        reviews, clean_listings(raw_listings, keywords), "clean_text"
    )
