"""Train, validation and test splits, assigned by product to prevent leakage between them."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.hashing import uniform_hash
from reviewloom.settings import SPLIT_SEED, SPLIT_SHARES, SPLITS


def with_split(
    df: DataFrame, seed: int = SPLIT_SEED, shares: Mapping[str, float] = SPLIT_SHARES
) -> DataFrame:
    """Add each row's `split`, and drop rows without a `product_id`.

    The split is a function of the id and the seed. It needs no join, and a product keeps its split
    across reruns, cluster sizes and later batches.
    """
    *leading, last = shares
    scaled_hash = uniform_hash(F.col("product_id"), seed) * sum(shares.values())
    cases = [
        F.when(scaled_hash < bound, name)
        for name, bound in zip(leading, accumulate(shares.values()))
    ]
    valid_rows = df.where(F.col("product_id").isNotNull())
    return valid_rows.withColumn("split", F.coalesce(*cases, F.lit(last)))


def split_sizes(stored_pairs: DataFrame, folders: Sequence[str] = SPLITS) -> DataFrame:
    """Return pair, product and text counts and the share of pairs per folder, even if empty."""
    product_counts = (
        stored_pairs.where(F.col("folder").isin(*folders))
        .groupBy("folder", "product_id")
        .agg(F.count("*").alias("pairs"), F.count("text").alias("with_text"))
        .withColumn("products", F.col("product_id").isNotNull().cast("long"))
    )

    def aggregate_folder(folder: str) -> Column:
        sums = [
            F.coalesce(
                F.sum(F.when(F.col("folder") == folder, F.col(name))), F.lit(0)
            ).alias(name)
            for name in ("pairs", "products", "with_text")
        ]
        return F.struct(F.lit(folder).alias("folder"), *sums)

    sizes = F.array(*map(aggregate_folder, folders))
    return (
        product_counts.agg(sizes.alias("sizes"), F.sum("pairs").alias("all_pairs"))
        .select(F.inline("sizes"), "all_pairs")
        .withColumn("share_pct", F.expr("coalesce(100 * pairs / all_pairs, 0)"))
        .drop("all_pairs")
    )


def find_leaked_products(stored_pairs: DataFrame) -> DataFrame:
    """Return the products that appear in more than one split, with their pair count in each."""
    counts = {f"{name}_pairs": F.count_if(F.col("folder") == name) for name in SPLITS}
    return (
        stored_pairs.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .where(sum(map(F.col, counts)) > F.greatest(*counts))
    )
