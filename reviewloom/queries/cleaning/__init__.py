"""Queries that clean reviews and listings."""

from pyspark.sql import DataFrame, SparkSession

from reviewloom.operators import enrich, listings, reviews, sampling
from reviewloom.queries.inputs import QueryInputs


def cap_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of at most 200,000 raw reviews for a trial run."""
    return sampling.sample_rows(QueryInputs(spark, data_dir).table("reviews"))


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw review's product id, text with markup removed, and word count."""
    cleaned = reviews.with_clean_text(QueryInputs(spark, data_dir).raw_reviews())
    return cleaned.select(
        "product_id", "user_id", "timestamp", "clean_text", "word_count"
    )


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate usable reviews by product and text, keeping the best copy and filling defaults."""
    return QueryInputs(spark, data_dir).reviews()


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw listing's price and assign a budget tier."""
    projected = listings.project_listings(QueryInputs(spark, data_dir).raw_listings())
    priced = listings.with_price_tier(projected)
    return priced.select("product_id", "price_raw", "price_num", "budget_tier")


def domain_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each raw listing's title or categories match a personal care keyword."""
    return listings.with_listing_validity(
        QueryInputs(spark, data_dir).raw_listings()
    ).selectExpr(
        "product_id",
        "product_title AS title",
        "categories_raw AS categories",
        "in_domain",
    )


def clean_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one valid, in-domain, priced listing per product."""
    return QueryInputs(spark, data_dir).listings()


def enrich_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cleaned reviews to their product listings, dropping unmatched reviews."""
    inputs = QueryInputs(spark, data_dir)
    return enrich.enrich_reviews(inputs.raw_reviews(), inputs.raw_listings())
