"""Product families: the connected components of the product-variant graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.operators.components import connected_components
from reviewloom.operators.skew import HotKeys
from reviewloom.sources.scratch import Scratch, materialize


def find_product_families(raw_reviews: DataFrame) -> DataFrame:
    """Return each product or variant id as `member_id`, with its family's minimum id and size."""
    variant, parent = (
        F.nullif(F.col(name), F.lit("")) for name in ("asin", "parent_asin")
    )
    edges = raw_reviews.select(variant.alias("node"), parent.alias("neighbour"))
    with Scratch(raw_reviews.sparkSession) as scratch:
        members = materialize(connected_components(edges, scratch))
    families = members.groupBy("component").agg(
        F.min("node").alias("family_id"), F.count("*").alias("family_size")
    )
    return (
        HotKeys.find(members, ["component"])
        .join(members, families, "node")
        .select(F.col("node").alias("member_id"), "family_id", "family_size")
    )
