"""Personalized product recommendations based on user likes.

Products are clustered into communities. A user's score for a product is the product's share of all
likes, plus its share of its community's likes times the user's like count in that community.

Within a community the score increases with popularity. A user's best products across the whole
catalogue are therefore guaranteed to be near the top of their communities' popularity rankings or
the global ranking, which avoids a cross join of users and products. The top of each ranking is
joined to users in pages, one row per page, and the pages are merged per user.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewloom.functions.ratings import is_positive
from reviewloom.models.communities import Likes, detect_communities
from reviewloom.models.evaluation import TrainingResult, evaluate_metric
from reviewloom.operators.ordered import with_bucketed_running_total
from reviewloom.operators.reviews import filter_reviews_with_product_id
from reviewloom.operators.skew import HotKeys
from reviewloom.sources.scratch import Scratch, materialize

TOP_K = 10

_LIKE_KEY = ("user_id", "product_id")
_MIN_LIKES_TO_HOLD_OUT = 3

# All other ranking ids are community ids, shifted to be non-negative.
_GLOBAL_RANKING_ID = -1
_PRODUCTS_PER_BUCKET = 100_000
_RANKING_PAGE_SIZE = 32

# Heavy users, with more likes than this, have too many candidates to rank in a single row.
_COLLECTOR_LIKES = 1_000

# Added to a community's like count so that a tiny community does not outweigh the global ranking.
_SHRINKAGE = 50


def build_likes_with_holdout(raw_reviews: DataFrame) -> DataFrame:
    """Return distinct likes (positive ratings), marking one `held_out` per user with enough."""
    positives = filter_reviews_with_product_id(raw_reviews).where(
        is_positive(F.col("rating"))
    )
    positives = positives.select(*_LIKE_KEY).dropna()
    like_hash = F.md5(F.concat(*_LIKE_KEY))
    user_aggs = {"tastes": F.count("*"), "lowest_draw": F.min(like_hash)}
    held_out = (F.col("tastes") >= _MIN_LIKES_TO_HOLD_OUT) & like_hash.eqNullSafe(
        F.col("lowest_draw")
    )

    def with_window_aggs(df: DataFrame) -> DataFrame:
        likes = df.repartition("user_id").distinct()
        user_window = Window.partitionBy("user_id")
        return likes.withColumns(
            {name: agg.over(user_window) for name, agg in user_aggs.items()}
        )

    def with_broadcast_aggs(df: DataFrame) -> DataFrame:
        likes = df.distinct()
        agg_exprs = [agg.alias(name) for name, agg in user_aggs.items()]
        return likes.join(
            F.broadcast(likes.groupBy("user_id").agg(*agg_exprs)), "user_id"
        )

    return (
        HotKeys.find(positives, ["user_id"])
        .route(positives, ordinary=with_window_aggs, hot=with_broadcast_aggs)
        .select(*_LIKE_KEY, held_out.alias("held_out"))
    )


def recommend_products(raw_reviews: DataFrame) -> TrainingResult:
    """Build recommendations from the training likes and report the hit rate on the holdout set."""
    with Scratch(raw_reviews.sparkSession) as scratch:
        likes = scratch.materialize(build_likes_with_holdout(raw_reviews))
        recommendations = recommend(
            Likes(likes.where("NOT held_out").select(*_LIKE_KEY))
        )
        hit_rate = _hit_rate(recommendations, likes.where("held_out"))
        return TrainingResult(
            recommendations, evaluate_metric("Share of likes recommended", hit_rate)
        )


def _hit_rate(recommendations: DataFrame, held_out: DataFrame) -> DataFrame:
    """Compute the fraction of held-out likes (at most one per user) that were recommended.

    Joining on `user_id` alone keeps a user's rows together, so they compress well. Neither side is
    broadcast: both grow with the number of users and are far larger in memory than on disk.
    """
    targets = held_out.selectExpr("user_id", "product_id AS wanted").hint("merge")
    hits = F.count_if(F.col("product_id") == F.col("wanted"))
    return recommendations.join(targets, "user_id").agg(
        F.try_divide(hits, F.lit(held_out.count()))
    )


def recommend(likes: Likes, k: int = TOP_K) -> DataFrame:
    """Return each user's top `k` products, ranked by score and excluding those already liked."""
    with Scratch(likes.rows.sparkSession) as scratch:
        ranking_id = F.shiftrightunsigned("community", 1)
        products = scratch.materialize(
            detect_communities(likes, scratch).withColumn("chart", ranking_id)
        )
        entries = products.withColumn(
            "chart", F.explode(F.array("chart", F.lit(_GLOBAL_RANKING_ID)))
        )
        grouped_likes = likes.with_product(entries).groupBy("user_id", "chart")
        like_counts = scratch.materialize(
            grouped_likes.agg(F.count("*").alias("liked_there"))
        )
        limits = like_counts.groupBy("chart").agg(
            (F.max("liked_there") + k).alias("limit")
        )
        pages = scratch.materialize(
            _paginate_rankings(_build_rankings(entries, limits, likes.total))
        )
        is_heavy_user = (F.col("chart") == _GLOBAL_RANKING_ID) & (
            F.col("liked_there") > _COLLECTOR_LIKES
        )
        heavy_users = scratch.materialize(
            like_counts.where(is_heavy_user).select("user_id")
        )
        return materialize(
            _build_recommendations(likes, like_counts, pages, heavy_users, k)
        )


def _build_recommendations(
    likes: Likes,
    like_counts: DataFrame,
    pages: DataFrame,
    heavy_users: DataFrame,
    k: int,
) -> DataFrame:
    """Select each user's top `k`, reading their rankings deep enough to cover `k` new products."""
    depth = F.col("liked_there") + k
    user_pages = like_counts.withColumn(
        "page", F.explode(F.sequence(F.lit(0), _page_index(depth)))
    )
    hot_pages = HotKeys.find(user_pages, ["chart", "page"])

    def join_page_slices(df: DataFrame) -> DataFrame:
        length = F.least(
            depth - F.col("page") * _RANKING_PAGE_SIZE, F.lit(_RANKING_PAGE_SIZE)
        ).cast("int")
        sliced_cols = [
            F.slice(name, 1, length).alias(name) for name in ("product_ids", "fans")
        ]
        page_slice = F.struct("liked_there", "volume", *sliced_cols)
        return hot_pages.join(df, pages, "user_id").select(
            "user_id", page_slice.alias("excerpt")
        )

    def join_heavy_users(how: str) -> tuple[DataFrame, DataFrame]:
        skew_join = likes.hot_shoppers.join
        likes_subset = skew_join(likes.rows, heavy_users, "product_id", how)
        return skew_join(user_pages, heavy_users, "chart", how), likes_subset

    if heavy_users.isEmpty():
        return _top_k_from_arrays(
            join_page_slices(user_pages), likes.rows, likes.total, k
        )
    pages_subset, likes_subset = join_heavy_users("left_anti")
    recommendations = _top_k_from_arrays(
        join_page_slices(pages_subset), likes_subset, likes.total, k
    )
    pages_subset, likes_subset = join_heavy_users("left_semi")
    repartitioned = pages_subset.repartition("user_id", "chart", "page")
    return recommendations.unionByName(
        _top_k_distributed(
            join_page_slices(repartitioned), likes_subset, likes.total, k
        )
    )


def _build_rankings(
    entries: DataFrame, limits: DataFrame, total_likes: int
) -> DataFrame:
    """Rank the entries of each `chart` as `chart_place`, up to the deepest rank any user needs.

    At most `total_likes / fans` products can tie on `fans`. Ties are hashed into enough buckets
    to keep each near `_PRODUCTS_PER_BUCKET` products, regardless of catalogue size.
    """
    like_count = F.col("fans")
    num_buckets = F.ceil(total_likes / like_count / _PRODUCTS_PER_BUCKET)
    bucket = F.struct(-like_count, F.pmod(F.xxhash64("product_id"), num_buckets))
    return with_bucketed_running_total(
        entries, ["chart"], bucket, ["product_id"], F.lit(1), limits
    ).select(
        "chart",
        F.col("running_total").alias("chart_place"),
        "product_id",
        "fans",
        F.when(F.col("chart") != _GLOBAL_RANKING_ID, F.col("volume")).alias("volume"),
    )


def _page_index(rank: Column) -> Column:
    return F.floor((rank - 1) / _RANKING_PAGE_SIZE)


def _paginate_rankings(rankings: DataFrame) -> DataFrame:
    """Return one row per ranking `page`, with `product_ids` and `fans` arrays in rank order."""
    entries = F.sort_array(
        F.collect_list(F.struct("chart_place", "product_id", "fans"))
    )
    return (
        rankings.groupBy(
            "chart", "volume", _page_index(F.col("chart_place")).alias("page")
        )
        .agg(entries.alias("entries"))
        .selectExpr(
            "chart",
            "page",
            "volume",
            "entries.product_id AS product_ids",
            "entries.fans",
        )
    )


def _score_candidates(page_slice: Column, total_likes: int) -> Column:
    """Score a page slice as (negated score, product id) structs, so the best sort first."""

    def score_product(like_count: Column, product_id: Column) -> Column:
        community_share = F.coalesce(
            like_count / (page_slice["volume"] + _SHRINKAGE), F.lit(0.0)
        )
        score = (
            F.try_divide(like_count, F.lit(total_likes))
            + page_slice["liked_there"] * community_share
        )
        return F.struct((-score).alias("minus_score"), product_id.alias("product_id"))

    return F.zip_with(page_slice["fans"], page_slice["product_ids"], score_product)


def _top_k_from_arrays(
    page_slices: DataFrame, likes: DataFrame, total_likes: int, k: int
) -> DataFrame:
    """Collect each user's page slices and likes in one shuffle, then rank with array functions."""
    candidates = F.flatten(
        F.transform(
            "excerpts", lambda page_slice: _score_candidates(page_slice, total_likes)
        )
    )
    not_liked = F.array_except(F.sort_array(candidates)["product_id"], "liked")
    return (
        page_slices.unionByName(likes, allowMissingColumns=True)
        .repartition("user_id")
        .groupBy("user_id")
        .agg(
            F.collect_list("excerpt").alias("excerpts"),
            F.collect_list("product_id").alias("liked"),
        )
        .select(
            "user_id",
            F.posexplode(F.slice(not_liked, 1, k)).alias("ahead", "product_id"),
        )
        .selectExpr("user_id", "ahead + 1 AS place", "product_id")
    )


def _top_k_distributed(
    page_slices: DataFrame, likes: DataFrame, total_likes: int, k: int
) -> DataFrame:
    """Rank like `_top_k_from_arrays`, with a row per candidate to spread heavy users over tasks."""
    rank_window = Window.partitionBy("user_id").orderBy("minus_score", "product_id")
    return (
        page_slices.select(
            "user_id", F.inline(_score_candidates(F.col("excerpt"), total_likes))
        )
        .groupBy(*_LIKE_KEY)
        .agg(F.min("minus_score").alias("minus_score"))
        .join(likes, list(_LIKE_KEY), "left_anti")
        .select(
            "user_id", F.row_number().over(rank_window).alias("place"), "product_id"
        )
        .where(F.col("place") <= k)
    )
