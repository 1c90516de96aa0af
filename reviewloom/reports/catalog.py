"""Product metrics by store, category and segment, and comparisons with listing metadata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.json_text import string_array, get_string_field
from reviewloom.lexicons import CONCERNS, Lexicon
from reviewloom.operators.ordered import exact_median
from reviewloom.operators.products import (
    TOTAL_COLUMNS,
    mean_rating,
    aggregate_product_totals,
    rollup_aggregates,
    total_aggregates,
    join_listings,
)
from reviewloom.operators.tags import ANY_SKIN, with_concern
from reviewloom.reports.profile import NO_LABEL
from reviewloom.sources.scratch import materialize

SUBTOTAL = "(all)"

RATING_TOLERANCE = 0.5


def store_scorecard(products: DataFrame) -> DataFrame:
    """Return per-store counts, review-weighted rating, verified share, median price and top product."""
    store = F.coalesce(F.nullif(F.col("store"), F.lit("")), F.lit(NO_LABEL)).alias(
        "store"
    )
    store_products = materialize(
        products.select(store, "product_id", "price_num", *TOTAL_COLUMNS)
    )
    most_reviewed_id = F.min(F.struct(-F.col("review_count"), "product_id"))[
        "product_id"
    ]
    return (
        store_products.groupBy("store")
        .agg(
            F.count("*").alias("products"),
            most_reviewed_id.alias("top_product_id"),
            *rollup_aggregates()
        )
        .join(exact_median(store_products, ["store"], "price_num"), "store", "left")
        .select(
            "store",
            "products",
            "review_count",
            mean_rating(),
            F.try_divide("verified_count", "review_count").alias("verified_share"),
            F.col("median").alias("median_price"),
            "top_product_id",
        )
    )


def category_rollup(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Roll up listed product count, clean review count and mean rating to each category node."""
    categories = F.col("names")
    return (
        listings.select(
            "product_id", string_array(F.col("categories_raw")).alias("names")
        )
        .withColumn(
            "names",
            F.when(F.array_size(categories) > 0, categories).otherwise(
                F.lit([NO_LABEL])
            ),
        )
        .join(aggregate_product_totals(reviews), "product_id", "left")
        .fillna({"review_count": 0})
        .withColumn("depth", F.explode(F.sequence(F.lit(1), F.array_size(categories))))
        .groupBy(
            "depth",
            F.array_join(F.slice(categories, 1, F.col("depth")), " > ").alias("path"),
        )
        .agg(F.count("*").alias("products"), *rollup_aggregates())
        .select("depth", "path", "products", "review_count", mean_rating())
    )


def segment_subtotals(
    reviews: DataFrame, listings: DataFrame | None, concerns: Lexicon = CONCERNS
) -> DataFrame:
    """Aggregate listed products' reviews by budget tier, concern and verified flag, with subtotals.

    Reviews are pre-aggregated, so the cube runs over at most a few rows per product.
    """
    dimensions = ["budget_tier", "concern", "verified"]
    partial_totals = (
        with_concern(reviews, concerns)
        .groupBy(
            "product_id",
            F.coalesce("concern", F.lit(NO_LABEL)).alias("concern"),
            F.when(F.col("verified_purchase"), "yes").otherwise("no").alias("verified"),
        )
        .agg(*total_aggregates())
    )
    return (
        join_listings(partial_totals, listings)
        .cube(*dimensions)
        .agg(F.count_distinct("product_id").alias("products"), *rollup_aggregates())
        .select(*dimensions, "review_count", "products", mean_rating(), "pos_count")
        .fillna(SUBTOTAL, dimensions)
    )


def declared_skin_types(
    labelled_products: DataFrame, raw_listings: DataFrame
) -> DataFrame:
    """Compare the skin types declared in each product's listings with its top-voted skin type."""
    raw_skin_types = F.split(get_string_field(F.col("details"), "Skin Type"), ",")
    declared_df = (
        raw_listings.select(
            F.col("parent_asin").alias("product_id"), F.explode(raw_skin_types)
        )
        .select("product_id", F.lower(F.trim("col")).alias("type"))
        .where(F.col("type") != "")
        .groupBy("product_id")
        .agg(F.sort_array(F.collect_set("type")).alias("types"))
    )
    voted_type = F.col("skin_type")
    matches_declared = F.arrays_overlap("types", F.array(voted_type, F.lit(ANY_SKIN)))
    return labelled_products.join(declared_df, "product_id").select(
        "product_id",
        F.array_join("types", ",").alias("declared"),
        voted_type.alias("voted"),
        F.when(voted_type.isNotNull(), matches_declared).alias("agrees"),
    )


def listed_vs_observed_rating(
    products: DataFrame, raw_listings: DataFrame, tolerance: float = RATING_TOLERANCE
) -> DataFrame:
    """Compare each product's mean rating with that of its listing with the most ratings."""
    listing_stats = F.struct(
        F.col("rating_number").alias("listed_count"),
        F.col("average_rating").alias("listed_rating"),
    )
    listed_ratings = (
        raw_listings.where(F.col("average_rating").isNotNull())
        .groupBy(F.col("parent_asin").alias("product_id"))
        .agg(F.max(listing_stats).alias("shop"))
        .select("product_id", "shop.*")
    )
    exceeds_tolerance = F.abs(F.col("avg_rating") - F.col("listed_rating")) > tolerance
    return products.join(listed_ratings, "product_id", "left").select(
        "product_id",
        "avg_rating",
        "review_count",
        "listed_rating",
        "listed_count",
        exceeds_tolerance.alias("differs"),
    )
