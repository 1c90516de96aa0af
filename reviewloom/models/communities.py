"""Detect communities of products liked by the same users, using label propagation.

Every product starts in its own community. In each iteration, every like casts one vote on its
product's label: the most common community among the user's other likes. The product joins the
community whose votes most exceed the number expected from its size, which stops a best-seller's
community from absorbing the rest. No pairs of likes are generated, so an iteration is linear in the
number of likes: they are joined to product labels, shuffled by user to compute votes, and then
aggregated by product. Only the per-product result is materialized.

An iteration is accepted only if it increases modularity, and the algorithm stops at the first gain
below `MIN_GAIN`. This guarantees termination even if labels oscillate.
"""

import logging
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewloom.functions.hashing import tie_breaker
from reviewloom.operators.skew import HotKeys
from reviewloom.sources.scratch import Scratch

log = logging.getLogger(__name__)

MIN_GAIN = 0.005


class Likes:
    """Materialized distinct (`user_id`, `product_id`) pairs, profiled once for repeated joins."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self.total = rows.count()
        self.hot_products = HotKeys.find(rows, ["product_id"])
        self.hot_shoppers = HotKeys.find(rows, ["user_id"])

    def with_product(self, products: DataFrame) -> DataFrame:
        """Join the likes to `products` on `product_id`."""
        return self.hot_products.join(self.rows, products, "user_id")


def detect_communities(
    likes: Likes, scratch: Scratch, min_gain: float = MIN_GAIN
) -> DataFrame:
    """Return each product's like count (`fans`), `community` and community like count (`volume`).

    Iterations shuffle 64-bit hashes instead of ids, and each community label is a product id hash.
    """
    if min_gain <= 0:
        raise ValueError(
            "Without a positive gain to ask for, the search might never end."
        )
    hashes = {name: F.xxhash64(name) for name in ("user_id", "product_id")}
    # Sorting by product makes equal hashes adjacent, so they compress well in each join.
    sort_keys = ("product_id", "user_id")
    partitioned = likes.rows.withColumns(hashes).repartitionByRange(*sort_keys)
    hashed_likes = Likes(
        scratch.materialize(partitioned.sortWithinPartitions(*sort_keys))
    )
    products = hashed_likes.rows.groupBy("product_id").agg(F.count("*").alias("fans"))
    products = products.withColumns(
        {"community": F.col("product_id"), "volume": F.col("fans")}
    )

    best_labels = products
    best_modularity = float("-inf")
    for iteration in count():
        products = scratch.materialize(products)
        updated = scratch.materialize(
            _propagate_labels(hashed_likes, products, iteration)
        )
        modularity = _modularity(updated)
        gain = modularity - best_modularity
        if gain > 0:
            best_labels = products
            best_modularity = modularity
        if gain < min_gain:
            break
        updated = updated.select("product_id", "fans", "community")
        volumes = updated.groupBy("community").agg(F.sum("fans").alias("volume"))
        products = HotKeys.find(updated, ["community"]).join(
            updated, volumes, "product_id"
        )

    log.info(
        "Communities reached a modularity of %.3f in %d passes.",
        best_modularity,
        iteration,
    )
    id_lookup = (
        likes.rows.select("product_id")
        .distinct()
        .withColumn("hash", hashes["product_id"])
    )
    return id_lookup.join(
        best_labels.withColumnRenamed("product_id", "hash"), "hash"
    ).drop("hash")


def _propagate_labels(likes: Likes, products: DataFrame, seed: int) -> DataFrame:
    """Run one iteration. Votes for hot products are partially aggregated before the shuffle."""
    labelled_likes = likes.with_product(products.drop("fans"))
    votes = likes.hot_shoppers.route(
        labelled_likes,
        ordinary=lambda df: _compute_votes(_with_top_communities(df, seed)),
        hot=lambda df: _compute_votes(_with_top_communities_broadcast(df, seed)),
    )
    broadcast_products = F.broadcast(likes.hot_products.only(products))
    return likes.hot_products.route(
        votes,
        ordinary=lambda df: _assign_communities(
            df.repartition("product_id"), products, likes.total
        ),
        hot=lambda df: _assign_communities(df, broadcast_products, likes.total),
    )


def _modularity(assignments: DataFrame) -> float:
    """Return the mean share of a user's other likes in a like's community, in excess of chance.

    This scores the labels from the start of the iteration, not the updated ones.
    """
    return (
        assignments.agg(F.try_divide(F.sum("cohesion"), F.sum("voters"))).first()[0]
        or 0.0
    )


def _with_top_communities(labelled_likes: DataFrame, seed: int) -> DataFrame:
    """Add the user's top communities, `first` and `second`. Two suffice for leave-one-out voting.

    `kinship` is the share of the user's other likes that are in this like's community, or null if
    the user has no other likes.
    """
    user_window = Window.partitionBy("user_id")
    same_community_share = F.try_divide(
        F.col("count") - 1, F.count("*").over(user_window) - 1
    )
    return (
        labelled_likes.repartition("user_id")
        .withColumn(
            "count", F.count("*").over(Window.partitionBy("user_id", "community"))
        )
        .withColumn("interest", _community_sort_key(seed))
        .withColumns(
            {
                "first": F.max("interest").over(user_window),
                "kinship": same_community_share,
            }
        )
        .withColumn("second", _second_best_community().over(user_window))
    )


def _with_top_communities_broadcast(labelled_likes: DataFrame, seed: int) -> DataFrame:
    """Broadcast variant of `_with_top_communities` for the few users too large for one task.

    Each like gets its user's mean `kinship`, which preserves the sum.
    """
    user_communities = labelled_likes.groupBy("user_id", "community", "volume").count()
    user_communities = user_communities.withColumn(
        "interest", _community_sort_key(seed)
    )
    top_community = user_communities.groupBy("user_id").agg(
        F.max("interest").alias("first")
    )
    like_count = F.col("count")
    user_total = F.sum("count")
    same_community_share = F.try_divide(
        F.sum(like_count * (like_count - 1)), user_total * (user_total - 1)
    )
    top_two_communities = (
        user_communities.join(F.broadcast(top_community), "user_id")
        .groupBy("user_id", "first")
        .agg(
            _second_best_community().alias("second"),
            same_community_share.alias("kinship"),
        )
    )
    return labelled_likes.join(F.broadcast(top_two_communities), "user_id")


def _community_sort_key(seed: int) -> Column:
    """Build a struct that orders a user's communities by like `count`, with a seeded tie-break."""
    weight = F.col("count") + tie_breaker("user_id", "community", F.lit(seed))
    return F.struct(weight.alias("weight"), "community", "volume")


def _second_best_community() -> Column:
    return F.max(
        F.when(F.col("community") != F.col("first.community"), F.col("interest"))
    )


def _compute_votes(likes: DataFrame) -> DataFrame:
    """Compute each like's vote (`choice`): the top community among the user's other likes."""
    is_deciding_like = F.expr(
        "community = first.community AND first.weight - 1 < second.weight"
    )
    vote = F.when(is_deciding_like, F.col("second")).otherwise(F.col("first"))
    return likes.withColumn("vote", vote).selectExpr(
        "product_id",
        "vote.community AS choice",
        "vote.volume AS choice_volume",
        "kinship",
    )


def _assign_communities(
    votes: DataFrame, products: DataFrame, total_likes: int
) -> DataFrame:
    """Assign each product's next `community`, unchanged if its users have no other likes.

    `voters` counts its users with other likes; `cohesion` sums their `kinship` in excess of chance.
    """
    vote_count = F.col("votes")
    others_volume = F.expr("choice_volume - if(choice = community, fans, 0)")
    expected_votes = F.col("fans") * F.try_divide(others_volume, F.lit(total_likes))
    excess_votes = F.when(vote_count > 0, vote_count - expected_votes)
    cohesion = F.col("kinship") - vote_count * F.try_divide(
        "volume", F.lit(total_likes)
    )
    return (
        votes.groupBy("product_id", "choice", "choice_volume")
        .agg(F.count("kinship").alias("votes"), F.sum("kinship").alias("kinship"))
        .join(products, "product_id")
        .groupBy("product_id", "fans")
        .agg(
            F.max(F.struct(excess_votes.alias("surplus"), "choice"))["choice"].alias(
                "community"
            ),
            F.sum(vote_count).alias("voters"),
            F.sum(cohesion).alias("cohesion"),
        )
    )
