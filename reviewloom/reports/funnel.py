"""Row counts at each stage of the main job and their sensitivity to filter thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.operators.ledger import filter_matched_products
from reviewloom.operators.reviews import clean_reviews

# Maps each stage to the upstream stage it filters, if any.
STAGES = {
    "reviews_loaded": None,
    "after_null_drop": "reviews_loaded",
    "after_length": "after_null_drop",
    "after_dedup": "after_length",
    "meta_loaded": None,
    "meta_clean": "meta_loaded",
    "joined": "after_dedup",
    "products": None,
    "pairs": None,
}

WORD_THRESHOLDS = (5, 10, 20, 30, 50)
REVIEW_THRESHOLDS = (1, 3, 5, 10, 20)


def stage_funnel(
    product_aggregates: DataFrame, products: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return one row per stage with its `row_count` and the number of rows `removed`.

    Materialize `product_aggregates` first: it is scanned several times. The raw input is not read.
    """
    stage_counts = product_aggregates.selectExpr(
        "raw_reviews AS reviews_loaded",
        "complete_reviews AS after_null_drop",
        "usable_reviews AS after_length",
        "if(product_id IS NULL, 0, review_count) AS after_dedup",
        "raw_listings AS meta_loaded",
        "if(product_id IS NOT NULL AND raw_listings > 0, 1, 0) AS meta_clean",
    )
    for downstream_counts in (
        filter_matched_products(product_aggregates).selectExpr(
            "review_count AS joined"
        ),
        products.selectExpr("1 AS products"),
        pairs.selectExpr("1 AS pairs"),
    ):
        stage_counts = stage_counts.unionByName(
            downstream_counts, allowMissingColumns=True
        )

    totals = stage_counts.selectExpr(
        *(f"coalesce(sum({stage}), 0) AS {stage}" for stage in STAGES)
    )
    rows = [
        F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage).alias("stage"),
            F.col(stage).alias("row_count"),
            (F.col(upstream) - F.col(stage) if upstream else F.lit(None)).alias(
                "removed"
            ),
        )
        for stage_no, (stage, upstream) in enumerate(STAGES.items(), start=1)
    ]
    return totals.select(F.inline(F.array(*rows)))


def threshold_sweep(
    raw_reviews: DataFrame,
    listings: DataFrame,
    word_thresholds: Sequence[int] = WORD_THRESHOLDS,
    review_thresholds: Sequence[int] = REVIEW_THRESHOLDS,
) -> DataFrame:
    """Count the products and reviews retained for each `min_words` and `min_reviews` combination.

    Duplicates have the same word count, so cleaning once at the lowest threshold covers every case.
    """
    exploded_min_words = F.explode(F.lit(sorted(set(word_thresholds))))
    exploded_min_reviews = F.explode(F.lit(sorted(set(review_thresholds))))
    review_counts = (
        clean_reviews(raw_reviews, min(word_thresholds))
        .withColumn("min_words", exploded_min_words)
        .where("word_count >= min_words")
        .groupBy("product_id", "min_words")
        .agg(F.count("*").alias("reviews"))
        .join(listings, "product_id", "left_semi")
    )
    placeholder_rows = raw_reviews.sparkSession.range(1).select(
        exploded_min_words.alias("min_words")
    )
    meets_min_reviews = F.col("reviews") >= F.col("min_reviews")
    return (
        review_counts.unionByName(placeholder_rows, allowMissingColumns=True)
        .withColumn("min_reviews", exploded_min_reviews)
        .groupBy("min_words", "min_reviews")
        .agg(
            F.count_if(meets_min_reviews).alias("products"),
            F.sum(F.when(meets_min_reviews, F.col("reviews")).otherwise(0)).alias(
                "review_count"
            ),
        )
    )
