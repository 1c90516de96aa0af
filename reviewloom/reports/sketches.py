"""Approximate statistics over the raw reviews, using fixed-size mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.ratings import polarity
from reviewloom.operators.reviews import filter_reviews_with_product_id, with_clean_text

PERCENTILES = (10, 25, 50, 75, 90, 99)

HEAVY_HITTER_SHARE = 0.005

# 2**14 buckets give a standard error of 0.8%. Small sets use a sparse, near-exact representation.
_DISTINCT_LOG_BUCKETS = 14

# The relative rank error of a percentile is at most 1 / `_RANK_ACCURACY`.
_RANK_ACCURACY = 10_000

# This many counters keep the count error below `_COUNT_ERROR` times the total row count.
_SKETCH_COUNTERS = 6_000
_COUNT_ERROR = 0.0005

# With a million input splits, no task merges more than about this many sketches.
_MERGE_GROUPS = 1_000


def estimate_distinct_reviewers(raw_reviews: DataFrame) -> DataFrame:
    """Return each product's exact `review_count` and approximate number of distinct `reviewers`."""
    # Hash the ID first, because the HLL sketch ignores empty strings.
    user_hash = F.when(F.col("user_id").isNotNull(), F.xxhash64("user_id"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(user_hash, _DISTINCT_LOG_BUCKETS))
    return (
        filter_reviews_with_product_id(raw_reviews)
        .groupBy("product_id")
        .agg(F.count("*").alias("review_count"), estimate.alias("reviewers"))
    )


def estimate_length_quantiles(
    raw_reviews: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate review word count percentiles by polarity, including short reviews."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        with_clean_text(raw_reviews)
        .where(F.col("clean_text").isNotNull())
        .groupBy(polarity(F.col("rating")).alias("polarity"))
        .agg(
            F.percentile_approx("word_count", fractions, _RANK_ACCURACY).alias("words")
        )
        .withColumn("pct", F.lit(list(percentiles)))
        .select("polarity", F.inline(F.arrays_zip("pct", "words")))
    )


def find_heavy_hitter_products(
    raw_reviews: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find all products with at least `min_share` of the raw reviews and estimate their `review_count`.

    Products slightly below the threshold may also appear. Product IDs are never shuffled as rows:
    each input split builds one sketch, and the sketches are merged in two stages.
    """
    if min_share <= 2 * _COUNT_ERROR:
        raise ValueError(f"Shares of {2 * _COUNT_ERROR} or less need an exact count.")
    sketch = F.expr(f"approx_top_k_accumulate(product_id, {_SKETCH_COUNTERS})")
    merged_sketch_sql = f"approx_top_k_combine(sketch, {_SKETCH_COUNTERS})"
    frequent_items = F.expr(
        f"approx_top_k_estimate({merged_sketch_sql}, {_SKETCH_COUNTERS})"
    )
    return (
        filter_reviews_with_product_id(raw_reviews)
        .withColumn("merger", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merger")
        .agg(F.count("*").alias("reviews"), sketch.alias("sketch"))
        # Group by a constant so that empty input yields no rows instead of an untyped sketch.
        .groupBy(F.lit("all"))
        .agg(F.sum("reviews").alias("reviews"), frequent_items.alias("frequent"))
        .select("reviews", F.inline("frequent"))
        .where(F.col("count") >= F.col("reviews") * (min_share - _COUNT_ERROR))
        .selectExpr("item AS product_id", "count AS review_count")
    )
