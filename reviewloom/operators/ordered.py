"""Running totals, random ordering and exact medians over groups that may not fit in one task.

Each group is split into consecutive buckets along its sort order. One window runs within each
bucket and another over the bucket totals.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS_PER_DOUBLING = 64


def with_bucketed_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_cols: Sequence[str],
    weight: Column,
    limits: DataFrame | None = None,
) -> DataFrame:
    """Add `running_total`, the cumulative weight including the current row, and `group_total`.

    Rows are ordered by `bucket`, then `order_cols`. Group keys and buckets must not be null. If
    `limits` gives a `limit` per group, buckets that start beyond it are pruned before sorting.
    """
    bucketed = df.withColumn("band", bucket)
    group_window = Window.partitionBy(*group_cols)
    offset = F.sum("band_total").over(group_window.orderBy("band")) - F.col(
        "band_total"
    )
    offsets = (
        bucketed.groupBy(*group_cols, "band")
        .agg(F.sum(weight).alias("band_total"))
        .withColumns(
            {
                "band_offset": offset,
                "group_total": F.sum("band_total").over(group_window),
            }
        )
    )
    if limits is not None:
        offsets = (
            offsets.join(limits, list(group_cols))
            .where("band_offset < `limit`")
            .drop("limit")
        )
    bucket_window = Window.partitionBy(*group_cols, "band").orderBy(*order_cols)
    bucket_cumsum = F.sum(weight).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed.join(offsets, [*group_cols, "band"])
        .withColumn("running_total", F.col("band_offset") + bucket_cumsum)
        .drop("band", "band_total", "band_offset")
    )


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Apply `with_bucketed_running_total`, ordered by `value_col`.

    Values must be positive and unique within a group. Buckets are narrow on a logarithmic scale.
    For 32-bit floats a bucket has under 200,000 distinct values and a group under 18,000 buckets,
    regardless of the distribution.
    """
    bucket = F.floor(F.log2(value_col) * _BUCKETS_PER_DOUBLING)
    return with_bucketed_running_total(
        df, group_cols, bucket, [value_col], F.col(weight_col)
    )


def with_shuffled_position(
    df: DataFrame, key_cols: Sequence[str], seed: int
) -> DataFrame:
    """Add `position`, a zero-based pseudo-random index determined by the unique key and seed.

    Uses about sqrt(n) buckets: a trillion rows give a million buckets of a million rows each.
    """
    key_hash = F.xxhash64(F.lit(seed), *key_cols)
    bucket = F.pmod(key_hash, F.lit(math.isqrt(df.count()) + 1))
    return (
        with_bucketed_running_total(
            df.withColumn("draw", key_hash), [], bucket, ["draw", *key_cols], F.lit(1)
        )
        .withColumn("position", F.col("running_total") - 1)
        .drop("draw", "running_total", "group_total")
    )


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's `median` of a positive column. Groups with only nulls are omitted."""
    value_counts = (
        df.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    doubled_cumsum = F.col("running_total") * 2
    total = F.col("group_total")
    value = F.col(value_col).cast("double")
    lower = F.min(F.when(doubled_cumsum >= total, value))
    upper = F.min(F.when(doubled_cumsum > total, value))
    return (
        with_running_total(value_counts, group_cols, value_col, "count")
        .groupBy(*group_cols)
        .agg(((lower + upper) / 2).alias("median"))
    )
