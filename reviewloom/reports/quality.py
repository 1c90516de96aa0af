"""Data quality reports for the raw tables: missing values, conflicts and rejected records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructField

from reviewloom.functions.literals import collection_literal
from reviewloom.functions.matching import contains_word
from reviewloom.functions.ratings import NEUTRAL_RATING
from reviewloom.lexicons import DOMAIN_KEYWORDS, Phrase
from reviewloom.operators.columns import with_column_once
from reviewloom.operators.listings import (
    with_listing_validity,
    project_listings,
    with_search_text,
)
from reviewloom.operators.reviews import (
    DEDUP_ORDER,
    REVIEW_KEY,
    deduplicate_reviews,
    review_digest,
    filter_usable_reviews,
    with_clean_text,
)
from reviewloom.operators.skew import HotKeys
from reviewloom.settings import MIN_REVIEWS, MIN_WORDS
from reviewloom.sources.scratch import Scratch
from reviewloom.sources.tables import constant_table


def field_completeness(df: DataFrame) -> DataFrame:
    """Count rows, nulls, empty strings and distinct values per column of a flat table in one scan."""
    unpivoted = df.select(*map(_as_text, df.schema)).unpivot(
        [], None, "column_name", "value"
    )
    # Hash long values to shrink the shuffle. Unhashed values are too short to collide with a SHA-256.
    value_key = F.when(F.octet_length("value") < 64, F.col("value")).otherwise(
        F.sha2("value", 256)
    )
    counts = unpivoted.groupBy("column_name", value_key.alias("value")).agg(
        F.count("*").alias("copies")
    )
    placeholders = constant_table(
        df.sparkSession, zip(df.columns), "column_name string"
    )

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("copies"))), F.lit(0))

    return (
        counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            count_rows_where(F.lit(True)).alias("total_rows"),
            count_rows_where(F.col("value").isNull()).alias("null_rows"),
            count_rows_where(F.col("value") == "").alias("empty_rows"),
            F.count("value").alias("distinct_values"),
        )
    )


def _as_text(field: StructField) -> Column:
    column = F.col(field.name)
    if isinstance(field.dataType, FractionalType):
        column = column + 0.0  # Normalize -0.0 to 0.0 so both cast to the same string.
    return column.cast("string").alias(field.name)


def duplicate_conflicts(
    raw_reviews: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Find duplicate groups with conflicting ratings or reviewers, where it matters which row is kept."""
    rating = F.coalesce("rating", F.lit(NEUTRAL_RATING).cast("float"))
    aggregations = {
        "copies": F.count("*"),
        "reviewers": F.count_distinct("user_id"),
        "min_rating": F.min(rating),
        "max_rating": F.max(rating),
    }
    return (
        deduplicate_reviews(
            filter_usable_reviews(raw_reviews, min_words), **aggregations
        )
        .where("reviewers > 1 OR min_rating < max_rating")
        .select(*REVIEW_KEY, *aggregations, rating.alias("kept_rating"))
    )


def find_cross_product_duplicates(reviews: DataFrame) -> DataFrame:
    """Find cleaned review texts that appear under multiple products and so count toward each."""
    return (
        reviews.groupBy("clean_text")
        .agg(
            F.count("*").alias("products"),
            F.count_distinct("user_id").alias("reviewers"),
            F.avg("rating").alias("avg_rating"),
        )
        .where(F.col("products") > 1)
    )


def unmatched_products(
    reviews: DataFrame,
    raw_listings: DataFrame,
    keywords: Sequence[Phrase] = DOMAIN_KEYWORDS,
) -> DataFrame:
    """Find products with clean reviews or a valid listing, but not both.

    Each row gives the reason for the mismatch and the number of reviews dropped.
    """
    review_counts = reviews.groupBy("product_id").agg(F.count("*").alias("reviews"))
    listing_flags = (
        with_listing_validity(raw_listings, keywords)
        .groupBy("product_id")
        .agg(
            F.bool_or("has_title").alias("has_title"),
            F.bool_or("is_valid").alias("is_valid"),
        )
    )
    reason = (
        F.when(F.col("is_valid"), "no_reviews")
        .when(F.col("has_title"), "off_domain")
        .when(~F.col("has_title"), "no_title")
        .otherwise("no_listing")
    )
    return (
        review_counts.join(listing_flags, "product_id", "full")
        .fillna({"reviews": 0, "is_valid": False})
        .where("is_valid != (reviews > 0)")
        .select(
            "product_id", reason.alias("reason"), F.col("reviews").alias("lost_reviews")
        )
    )


def find_rejected_reviews(
    raw_reviews: DataFrame,
    listings: DataFrame,
    scratch: Scratch,
    min_words: int = MIN_WORDS,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Return the full raw reviews excluded from the product table, with the first rejection `reason`.

    Rows are assigned IDs and materialized in `scratch` so that deduplicated rows can be joined back
    by ID. This avoids shuffling all duplicates of a text or all reviews of a product to one task.
    """
    validation_error = (
        F.when(F.coalesce("product_id", F.lit("")) == "", "no_product")
        .when(F.col("clean_text").isNull(), "no_text")
        .when(F.col("word_count") < min_words, "too_short")
    )
    output_columns = [*raw_reviews.columns, "product_id", "word_count"]
    indexed_reviews = scratch.materialize(
        with_clean_text(raw_reviews).select(
            *output_columns,
            validation_error.alias("flaw"),
            review_digest().alias("digest"),
            F.xxhash64(*raw_reviews.columns).alias("tie_break"),
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    valid_reviews = indexed_reviews.where(F.col("flaw").isNull())
    deduplicated = valid_reviews.groupBy("digest", "product_id").agg(
        F.max(F.struct(*DEDUP_ORDER, "tie_break", "row_id"))["row_id"].alias("row_id")
    )
    product_statuses = (
        deduplicated.groupBy("product_id")
        .agg(F.count("row_id").alias("reviews"))
        .join(listings, "product_id", "left")
        .select(
            "product_id",
            F.when(F.col("product_title").isNull(), "no_listing")
            .when(F.col("reviews") < min_reviews, "few_reviews")
            .otherwise("used")
            .alias("fate"),
        )
    )
    review_statuses = HotKeys.find(valid_reviews, ["product_id"]).join(
        deduplicated, product_statuses, "row_id"
    )
    return (
        indexed_reviews.join(review_statuses.drop("product_id"), "row_id", "left")
        .select(
            *output_columns,
            F.coalesce("flaw", "fate", F.lit("duplicate")).alias("reason"),
        )
        .where(F.col("reason") != "used")
    )


def keyword_overmatch(
    raw_listings: DataFrame, keywords: Sequence[Phrase] = DOMAIN_KEYWORDS
) -> DataFrame:
    """Count the listings matched by each domain keyword, including likely false positives.

    `word_hits` contain the keyword as a whole word. `sole_hits` match no other keyword.
    `doubtful_hits` have no whole-word match for any keyword, e.g. 'chair' matching only 'hair'.
    """
    keywords = sorted({str(keyword).lower() for keyword in keywords})
    all_keywords = collection_literal(keywords, "array<string>")
    substring_matches = F.filter(
        all_keywords, lambda keyword: F.contains("search_text", keyword)
    )
    word_matches = F.filter(
        "found", lambda keyword: contains_word("search_text", keyword)
    )
    hits = (
        with_column_once(
            with_search_text(project_listings(raw_listings)), "found", substring_matches
        )
        .select("found", word_matches.alias("whole"))
        .withColumn("keyword", F.explode("found"))
    )
    placeholders = constant_table(
        raw_listings.sparkSession, zip(keywords), "keyword string"
    )
    return (
        hits.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("keyword")
        .agg(
            F.count("found").alias("substring_hits"),
            F.count_if(F.array_contains("whole", F.col("keyword"))).alias("word_hits"),
            F.count_if(F.array_size("found") == 1).alias("sole_hits"),
            F.count_if(F.array_size("whole") == 0).alias("doubtful_hits"),
        )
    )
