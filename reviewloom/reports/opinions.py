"""Breakdowns of product ratings by reviewer group, topic and time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewloom.functions.dates import is_plausible_time, utc_day
from reviewloom.functions.matching import match_labels
from reviewloom.functions.ratings import answer_class, printed_rating
from reviewloom.lexicons import (
    COMPLAINTS,
    PERSONAL_CARE,
    SKIN_TYPES,
    Lexicon,
    Lexicons,
    Phrase,
)
from reviewloom.operators.products import (
    mean_rating,
    summarize_products,
    total_aggregates,
    join_listings,
)
from reviewloom.operators.tags import tag_votes, with_lowered_text
from reviewloom.settings import MIN_REVIEWS


def rating_by_skin_type(
    reviews: DataFrame,
    listings: DataFrame | None,
    skin_types: Lexicon = SKIN_TYPES,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Compare ratings from reviews that mention each skin type with the product's other reviews."""
    others_rating = F.try_divide(
        F.col("product_rating_sum") - F.col("rating_sum"),
        F.col("product_reviews") - F.col("review_count"),
    )
    return _aggregate_mentions(reviews, listings, skin_types, min_reviews).select(
        "product_id",
        F.col("label").alias("skin_type"),
        F.col("review_count").alias("mentions"),
        mean_rating(),
        "neg_count",
        others_rating.alias("others_rating"),
    )


def complaint_rates(
    reviews: DataFrame,
    listings: DataFrame | None,
    complaints: Sequence[Phrase] = COMPLAINTS,
    min_reviews: int = MIN_REVIEWS,
) -> DataFrame:
    """Compute each complaint phrase's frequency per product, overall and in positive reviews."""
    complaint_lexicon = {str(phrase): (phrase,) for phrase in complaints}
    return _aggregate_mentions(
        reviews, listings, complaint_lexicon, min_reviews
    ).selectExpr(
        "product_id",
        "label AS phrase",
        "review_count AS mentions",
        "pos_count AS positive_mentions",
        "review_count / product_reviews AS share",
    )


def _aggregate_mentions(
    reviews: DataFrame, listings: DataFrame | None, lexicon: Lexicon, min_reviews: int
) -> DataFrame:
    """Aggregate reviews by product and mentioned `label`, and attach product-level totals.

    Every review is also counted once under a null label, so a single pass computes both levels.
    """
    labels = F.array(F.lit(None).cast("string"), *match_labels("lowered", lexicon))
    product_window = Window.partitionBy("product_id").orderBy(
        F.asc_nulls_first("label")
    )
    product_totals = {
        "product_reviews": F.first("review_count").over(product_window),
        "product_rating_sum": F.first("rating_sum").over(product_window),
    }
    label_totals = (
        with_lowered_text(reviews)
        .select("*", F.posexplode(labels).alias("position", "label"))
        .where("position = 0 OR label IS NOT NULL")
        .groupBy("product_id", "label")
        .agg(*total_aggregates())
        .withColumns(product_totals)
        .where(F.col("label").isNotNull() & (F.col("product_reviews") >= min_reviews))
    )
    return join_listings(label_totals, listings)


def label_margins(reviews: DataFrame, lexicons: Lexicons = PERSONAL_CARE) -> DataFrame:
    """Compare the votes for each product's top skin type and concern with the runner-up's.

    A label can win with a single vote, and ties are broken by lexicon order. `is_trusted` is true
    only if the label has at least two votes and more than the runner-up.
    """
    label_order = F.when(
        F.col("kind") == "concern", F.lit(list(lexicons.concerns))
    ).otherwise(F.lit(list(lexicons.skin_types)))
    rank_window = Window.partitionBy("product_id", "kind").orderBy(
        F.desc("votes"), F.array_position(label_order, F.col("label"))
    )
    return (
        tag_votes(reviews, lexicons)
        .withColumn("runner_up_votes", F.lead("votes", default=0).over(rank_window))
        .withColumn("place", F.row_number().over(rank_window))
        .where("place = 1")
        .withColumn("is_trusted", F.expr("votes >= 2 AND votes > runner_up_votes"))
        .drop("place")
    )


def verified_rating_gap(
    reviews: DataFrame, listings: DataFrame | None, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Return each product's rating and answer class, overall and for verified purchases only."""
    verified_rating = F.avg(F.when(F.col("verified_purchase"), F.col("rating")))
    verified_class = answer_class(printed_rating(F.col("verified_rating")))
    products = summarize_products(
        reviews,
        listings,
        verified_rating.alias("verified_rating"),
        min_reviews=min_reviews,
    )
    return products.select(
        "product_id",
        "review_count",
        "verified_count",
        "avg_rating",
        "verified_rating",
        answer_class(printed_rating(F.col("avg_rating"))).alias("answer_class"),
        F.when(F.col("verified_count") > 0, verified_class).alias("verified_class"),
    )


def monthly_rating_trend(
    reviews: DataFrame, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Compute each product's monthly (UTC) and cumulative review count and mean rating.

    `qualifies` is true once the cumulative count reaches `min_reviews`.
    """
    cumulative_window = Window.partitionBy("product_id").orderBy("month_start")
    running_count = F.sum("review_count").over(cumulative_window)
    return (
        reviews.where(is_plausible_time(F.col("timestamp")))
        .groupBy(
            "product_id",
            F.trunc(utc_day(F.col("timestamp")), "month").alias("month_start"),
        )
        .agg(*total_aggregates())
        .select(
            "product_id",
            "month_start",
            "review_count",
            mean_rating(),
            running_count.alias("running_count"),
            (F.sum("rating_sum").over(cumulative_window) / running_count).alias(
                "running_rating"
            ),
        )
        .withColumn("qualifies", F.col("running_count") >= min_reviews)
    )
