"""Product recommendations by segment (skin type and problem)."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewloom.functions.ratings import answer_class, printed_rating
from reviewloom.operators.ordered import with_running_total
from reviewloom.operators.skew import HotKeys
from reviewloom.sources.scratch import materialize

_SEGMENT_KEY = ("skin", "problem")
_PRICE_POINT_KEY = (*_SEGMENT_KEY, "price")

_SEARCH_EXPANSION_FACTOR = 8


def best_products_by_need(labelled_products: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top-rated products for each segment and budget tier.

    Spark keeps only `top_n` rows per group and task before the shuffle, regardless of segment size.
    """
    rank_window = Window.partitionBy(*_SEGMENT_KEY, "budget_tier").orderBy(
        F.desc("avg_rating"), F.desc("review_count"), "product_id"
    )
    return (
        labelled_products.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select(
            *_SEGMENT_KEY,
            "budget_tier",
            "place",
            "product_id",
            "avg_rating",
            "review_count",
        )
    )


def find_better_alternatives(labelled_products: DataFrame, top_n: int = 3) -> DataFrame:
    """For each low-rated product, find the closest-priced highly rated products in its segment.

    To avoid pairwise product comparisons, the search runs once per distinct price and expands
    through neighbouring candidate prices until no remaining one can be as close as those found.
    """
    priced_products = materialize(
        labelled_products.select(
            "product_id",
            *_SEGMENT_KEY,
            "review_count",
            F.col("price_num").cast("double").alias("price"),
            answer_class(printed_rating(F.col("avg_rating"))).alias("answer_class"),
        ).where((F.col("price") < float("inf")) & (F.col("answer_class") != "mixed"))
    )
    low_rated_df = priced_products.where(F.col("answer_class") == "negative").select(
        "product_id", *_PRICE_POINT_KEY
    )
    return (
        HotKeys.find(low_rated_df, _PRICE_POINT_KEY)
        .join(
            low_rated_df,
            _find_nearest_offers(_build_price_index(priced_products, top_n), top_n),
            "product_id",
        )
        .select("product_id", "place", "alternative_id", "price_gap")
    )


def _build_price_index(priced_products: DataFrame, top_n: int) -> DataFrame:
    """Index the top `offers` by segment and price; `rung` is a running count of offer prices."""
    popularity_window = Window.partitionBy(*_PRICE_POINT_KEY, "answer_class").orderBy(
        F.desc("review_count"), "product_id"
    )
    is_offer = F.col("answer_class") == "positive"
    offer = F.struct(
        F.col("product_id").alias("alternative_id"),
        F.col("price").alias("asked"),
        "review_count",
    )
    price_points = (
        priced_products.withColumn("place", F.row_number().over(popularity_window))
        .where(F.col("place") <= top_n)
        .groupBy(*_PRICE_POINT_KEY)
        .agg(
            F.collect_list(F.when(is_offer, offer)).alias("offers"),
            F.max(is_offer.cast("int")).alias("on_offer"),
            F.bool_or(~is_offer).alias("is_sought"),
        )
    )
    price_index = with_running_total(price_points, _SEGMENT_KEY, "price", "on_offer")
    return materialize(price_index.withColumnRenamed("running_total", "rung"))


def _find_nearest_offers(price_index: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` nearest offers for each price point that has a low-rated product.

    Gaps to higher prices always increase, so scanning `top_n` index positions is enough. Gaps to
    prices far below a very large one can round to the same floating-point value, so the search
    expands downwards while both ends of the last scanned range have the same gap.
    """
    offers = price_index.select(
        *_SEGMENT_KEY, F.col("rung").alias("reached"), F.inline("offers")
    )
    pending_df = price_index.where("is_sought").select(*_PRICE_POINT_KEY, "rung")
    candidate_dfs = []
    start_offset, boundary_offset, end_offset = -top_n, top_n - 1, top_n
    while True:
        scanned_df = materialize(
            pending_df.withColumn(
                "down",
                F.explode(
                    F.sequence(
                        F.lit(min(start_offset, boundary_offset)), F.lit(end_offset)
                    )
                ),
            )
            .withColumn("reached", F.col("rung") - F.col("down"))
            .join(offers, [*_SEGMENT_KEY, "reached"])
            .withColumn("price_gap", F.abs(F.col("price") - F.col("asked")))
        )
        candidate_dfs.append(scanned_df.where(F.col("down") >= start_offset))
        boundary_gap, end_gap = (
            F.max(F.when(F.col("down") == n, F.col("price_gap")))
            for n in (boundary_offset, end_offset)
        )
        tie_flags = scanned_df.groupBy(*pending_df.columns).agg(
            (boundary_gap == end_gap).alias("is_level")
        )
        pending_df = tie_flags.where("is_level").drop("is_level")
        if pending_df.isEmpty():
            break
        start_offset, boundary_offset, end_offset = (
            end_offset + 1,
            end_offset,
            _SEARCH_EXPANSION_FACTOR * end_offset,
        )

    rank_window = Window.partitionBy(*_PRICE_POINT_KEY).orderBy(
        "price_gap", F.desc("review_count"), "alternative_id"
    )
    ranked_df = reduce(DataFrame.union, candidate_dfs).withColumn(
        "place", F.row_number().over(rank_window)
    )
    return ranked_df.where(F.col("place") <= top_n)
