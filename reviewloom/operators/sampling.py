"""Exact, deterministic row limits.

`orderBy(...).limit(n)` sends n rows from every partition to a single task. This module counts rows
per block instead. Blocks that fit within the limit are selected by a filter, and only the boundary
block is sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.settings import TRIAL_REVIEWS

_HASH_BLOCKS_PER_DOUBLING = 256
_ROWS_PER_FILE_BLOCK = 4096


def sample_rows(df: DataFrame, limit: int = TRIAL_REVIEWS) -> DataFrame:
    """Return a pseudo-random sample of `limit` rows, or all rows if there are fewer.

    The sample depends only on row values, so every run and downstream stage sees the same rows.
    """
    # On a logarithmic scale 63 doublings cover any table, and blocks near the boundary are small.
    row_hash = F.shiftrightunsigned(F.xxhash64(*df.columns), 1) + 1.0
    block = F.floor(F.log2(row_hash) * _HASH_BLOCKS_PER_DOUBLING)
    return _take_first(df, limit, [block], df.columns)


def take_first_stored_rows(df: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` rows of one folder, ordered by `file_name`, then `row_no`."""
    block_exprs = [F.col("file_name"), F.floor(F.col("row_no") / _ROWS_PER_FILE_BLOCK)]
    return _take_first(df, limit, block_exprs, ["row_no"])


def _take_first(
    df: DataFrame, limit: int, block_exprs: Sequence[Column], order_cols: Sequence[str]
) -> DataFrame:
    """Take `limit` rows by block, then `order_cols`, collecting only the leading blocks' sizes."""
    if limit < 0:
        raise ValueError(f"A cap cannot be negative: {limit}.")
    block_key = F.struct(*block_exprs)
    sizes = (
        df.groupBy(block_key.alias("block")).count().orderBy("block").limit(limit + 1)
    )
    remaining = limit
    for block, size in sizes.collect():
        if size > remaining:
            boundary = F.struct(*map(F.lit, block)).cast(sizes.schema["block"].dataType)
            # Unlike a struct comparison, this predicate can be pushed down to the scan.
            candidates = df.where(block_exprs[0] <= block[0])
            boundary_rows = _take_ordered(
                candidates.where(block_key == boundary), remaining, order_cols
            )
            return candidates.where(block_key < boundary).unionByName(boundary_rows)
        remaining -= size
    return df


def _take_ordered(df: DataFrame, limit: int, order_cols: Sequence[str]) -> DataFrame:
    """Apply `orderBy(order_cols).limit(limit)`, capping duplicates at `limit` before the sort."""
    repeats = F.array_repeat(F.lit(0), F.least("__copies", F.lit(limit)).cast("int"))
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("__copies"))
        .withColumn("__copies", F.explode(repeats))
        .drop("__copies")
        .orderBy(*order_cols)
        .limit(limit)
    )
