"""Clean raw listings into one valid, in-domain row per product, with a parsed price."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.matching import contains_any
from reviewloom.functions.prices import budget_tier, parse_price
from reviewloom.lexicons import DOMAIN_KEYWORDS, Phrase
from reviewloom.operators.columns import with_column_once

LISTING_ORDER = ("product_title", "price_raw", "store", "categories_raw")
"""Deduplication keeps each product's first listing by these columns, ascending, nulls first."""

LISTING_COLUMNS = ("product_id", *LISTING_ORDER, "price_num", "budget_tier")

PLACEHOLDER_TITLE = "Unknown Product"


def project_listings(raw_listings: DataFrame) -> DataFrame:
    """Rename raw listing columns to the names used downstream."""
    return raw_listings.withColumnsRenamed(
        {
            "parent_asin": "product_id",
            "title": "product_title",
            "price": "price_raw",
            "categories": "categories_raw",
        }
    )


def with_price_tier(listings: DataFrame) -> DataFrame:
    """Add `price_num` and `budget_tier`, derived from `price_raw`."""
    priced = listings.withColumn("price_num", parse_price(F.col("price_raw")))
    return priced.withColumn("budget_tier", budget_tier(F.col("price_num")))


def with_search_text(listings: DataFrame) -> DataFrame:
    """Add `search_text`: the title and the raw category text in lower case."""
    parts = [
        F.coalesce(name, F.lit("")) for name in ("product_title", "categories_raw")
    ]
    return with_column_once(listings, "search_text", F.lower(F.concat_ws(" ", *parts)))


def with_listing_validity(
    raw_listings: DataFrame, keywords: Sequence[Phrase] = DOMAIN_KEYWORDS
) -> DataFrame:
    """Add the flags `has_title`, `in_domain` and `is_valid` (both true, plus a non-null id)."""
    flagged = with_search_text(project_listings(raw_listings)).withColumns(
        {
            "has_title": F.coalesce(F.col("product_title") != "", F.lit(False)),
            "in_domain": contains_any("search_text", keywords),
        }
    )
    is_valid = F.col("product_id").isNotNull() & F.col("has_title") & F.col("in_domain")
    return flagged.withColumn("is_valid", is_valid)


def deduplicate_listings(
    listings: DataFrame, *group_cols: str, **aggregates: Column
) -> DataFrame:
    """Keep one listing per product and value of any `group_cols`, and add the price columns."""
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    deduplicated = (
        listings.groupBy("product_id", *group_cols)
        .agg(F.min(F.struct(*LISTING_ORDER)).alias("survivor"), *agg_exprs)
        .select("*", "survivor.*")
    )
    return with_price_tier(deduplicated).select(
        *LISTING_COLUMNS, *group_cols, *aggregates
    )


def clean_listings(
    raw_listings: DataFrame,
    keywords: Sequence[Phrase] = DOMAIN_KEYWORDS,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Drop invalid listings, then deduplicate, so an invalid row never displaces a valid one."""
    return deduplicate_listings(
        with_listing_validity(raw_listings, keywords).where("is_valid"), *group_cols
    )


def with_placeholder_listing(df: DataFrame) -> DataFrame:
    """Add the listing columns with placeholder values, for when no listings are provided."""
    null_columns = dict.fromkeys(LISTING_ORDER, F.lit(None).cast("string"))
    return with_price_tier(
        df.withColumns({**null_columns, "product_title": F.lit(PLACEHOLDER_TITLE)})
    )
