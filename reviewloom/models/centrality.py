"""PageRank over the co-purchase graph built from the listings' bought-together links.

Dangling nodes distribute their score uniformly, just as the random jump does. The scores are
therefore proportional to the solution of `visits = 1 + damping * (visits received)`, which needs no
global sum until the final normalization. If the last iteration added at most `e` to every product,
each product's visits have a relative error of at most `e`, so the stopping criterion is a proven
error bound.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.json_text import string_array
from reviewloom.operators.skew import HotKeys
from reviewloom.sources.scratch import Scratch, materialize

DAMPING = 0.85
TOLERANCE = 0.005

_STEPS_BETWEEN_CHECKS = 6


def build_copurchase_edges(raw_listings: DataFrame) -> DataFrame:
    """Return distinct co-purchase edges from `product_id` to `target`, excluding self-loops."""
    targets = F.explode(string_array(F.col("bought_together"))).alias("target")
    return (
        raw_listings.select(F.col("parent_asin").alias("product_id"), targets)
        .where("product_id != '' AND product_id != target")
        .distinct()
    )


def page_rank(
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute each node's `in_links`, `out_links` and `score`, within a relative `tolerance`."""
    if not 0 <= damping < 1:
        raise ValueError("The damping must be at least 0 and below 1.")
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.materialize(edges)
        degrees = _compute_degrees(edges)
        hot_products = HotKeys.find(edges, ["product_id"])
        weighted_edges = hot_products.join(edges, degrees, "target").select(
            "product_id",
            "target",
            F.try_divide(F.lit(damping), "out_links").alias("share"),
        )
        # Zero-weight self-loops keep products with no incoming edges in the state table.
        self_loops = degrees.select("product_id", "product_id", F.lit(0.0))
        transitions = scratch.materialize(weighted_edges.union(self_loops))

        state = transitions.where("product_id = target").selectExpr(
            "product_id", "1D AS visits", "1D AS last_gain"
        )
        while not state.where(F.col("last_gain") > tolerance).isEmpty():
            for _ in range(_STEPS_BETWEEN_CHECKS):
                state = _aggregate_messages(
                    hot_products.join(transitions, state, "target")
                )
            state = scratch.materialize(state)

        score = F.col("visits") / F.lit(state.agg(F.sum("visits")).first()[0])
        return materialize(
            degrees.join(state, "product_id").select(
                *degrees.columns, score.alias("score")
            )
        )


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        F.posexplode(F.array("product_id", "target")).alias("end", "product_id")
    )
    return endpoints.groupBy("product_id").agg(
        F.count_if(F.col("end") == 1).alias("in_links"),
        F.count_if(F.col("end") == 0).alias("out_links"),
    )


def _aggregate_messages(messages: DataFrame) -> DataFrame:
    return messages.groupBy(F.col("target").alias("product_id")).agg(
        F.expr("1 + sum(share * visits) AS visits"),
        F.expr("sum(share * last_gain) AS last_gain"),
    )
