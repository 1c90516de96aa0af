"""Salted lookup joins for skewed keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and
no later step requires the same partitioning, which is rare here. Instead, hot keys are detected
first. Their rows are salted across several shards, and only their lookup rows are replicated.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.sources.tables import constant_table

HOT_SHARE_OF_TASK = 0.5
"""A key is hot if its row count exceeds this fraction of an average task's rows."""

SHARDS_PER_TASK = 32
"""Shards are far smaller than a task, so that hash partitioning distributes them evenly."""


@dataclass(frozen=True)
class HotKeys:
    """The key values that are too frequent for one task, and the shard count for each."""

    key: Sequence[str]
    shards: DataFrame | None

    @classmethod
    def find(cls, rows: DataFrame, key: Sequence[str]) -> "HotKeys":
        """Detect hot keys in `rows`, which need only approximate the table that will be joined.

        Every hot key is found. There cannot be more than two per shuffle partition, which bounds
        the data collected and broadcast.
        """
        rows_per_task = rows.count() / int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        shard_count = F.ceil(F.col("count") / max(rows_per_task / SHARDS_PER_TASK, 1))
        hot_keys = (
            rows.groupBy(F.xxhash64(*key).alias("key_hash"))
            .count()
            .where(F.col("count") > max(rows_per_task * HOT_SHARE_OF_TASK, 1))
            .select("key_hash", shard_count.alias("shard_count"))
        )
        collected = hot_keys.collect()
        return cls(
            key,
            (
                constant_table(rows.sparkSession, collected, hot_keys.schema)
                if collected
                else None
            ),
        )

    def renamed(self, key: Sequence[str]) -> "HotKeys":
        """Return the same hot keys under different key column names."""
        return HotKeys(key, self.shards)

    def join(
        self, rows: DataFrame, lookup: DataFrame, salt_col: str, how: str = "inner"
    ) -> DataFrame:
        """Join `rows` to `lookup` on the key, with the same result as an unsalted join.

        `salt_col` should vary among the rows of one key. Its hash determines each row's shard, so
        salting is deterministic across task retries.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"A {how} join would return the repeated lookup rows.")
        if self.shards is None:
            return rows.join(lookup, list(self.key), how)
        shard_count = F.coalesce("shard_count", F.lit(1))
        salted = self._with_shard(rows, F.pmod(F.xxhash64(salt_col), shard_count))
        replicated = self._with_shard(
            lookup, F.explode(F.sequence(F.lit(0), shard_count - 1))
        )
        return salted.join(replicated, [*self.key, "shard"], how).drop("shard")

    def route(
        self,
        rows: DataFrame,
        ordinary: Callable[[DataFrame], DataFrame],
        hot: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply `hot` to rows with hot keys and `ordinary` to the rest, then union the results.

        This lets `ordinary` partition by key and run several steps after a single shuffle. Both
        branches read `rows`, so it must be deterministic.
        """
        if self.shards is None:
            return ordinary(rows)
        return ordinary(self._matched(rows, "left_anti")).unionByName(
            hot(self.only(rows))
        )

    def only(self, rows: DataFrame) -> DataFrame:
        """Keep only the rows with hot keys."""
        return (
            rows.limit(0) if self.shards is None else self._matched(rows, "left_semi")
        )

    def _matched(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(
            F.broadcast(self.shards), F.xxhash64(*self.key) == F.col("key_hash"), how
        )

    def _with_shard(self, rows: DataFrame, shard: Column) -> DataFrame:
        return (
            rows.withColumn("key_hash", F.xxhash64(*self.key))
            .join(F.broadcast(self.shards), "key_hash", "left")
            .withColumn("shard", shard)
            .drop("key_hash", "shard_count")
        )
