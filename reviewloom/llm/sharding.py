"""Sharding by extendible hashing, using only native Spark expressions.

Each shard holds the documents whose `doc_id` hash starts with its bit prefix. Starting from one
shard with an empty prefix, a shard is split on the next bit only if it exceeds the byte limit. As
the corpus grows, shards that remain within the limit keep their names and documents.

A prefix is encoded as an integer with a leading 1 bit: the root is 1, and the children of n are 2n
and 2n + 1. The *directory* has one slot per prefix at a given depth, pointing to the shard that
contains it. The depth is chosen from the number of bytes to split, so one page of slots is usually
enough; slots that are still oversized get an additional, deeper page.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewloom.sources.filesystem import escape_glob
from reviewloom.sources.scratch import Scratch

SHARD_BYTES = 2**24

MAX_BROADCAST_SLOTS = 2**18
"""Pages with more slots use a shuffle join; that many join keys are enough to avoid skew."""

_HASH_BITS = 62
_MIN_PAGE_BITS, _MAX_PAGE_BITS = 6, 18


@dataclass(frozen=True)
class _DirectoryPage:
    """Maps `slot` prefixes at one depth to their shards, omitting slots that need further splits."""

    depth: int
    slots: DataFrame


def with_shards(documents: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add the `n_bytes` (UTF-8 text size), `shard`, `shard_depth` and `shard_bytes` columns.

    A shard's name is `s` followed by its bit prefix. Shards are never empty and exceed `max_bytes`
    only if all their rows share one `doc_id` and so cannot be split. Null text counts as 0 bytes,
    and null ids are treated as one id. The result is independent of row order and partitioning.
    """
    if max_bytes < 1:
        raise ValueError(f"A shard needs room for a byte: {max_bytes}.")
    df, page_cols = documents, []
    for page_index, page in enumerate(_build_shard_directory(documents, max_bytes)):
        page_col = f"__page_{page_index}"
        slots_df = page.slots.select(F.struct("*").alias(page_col))
        df = df.join(
            slots_df,
            _hash_prefix(_path(), page.depth) == F.col(page_col)["slot"],
            "left",
        )
        page_cols.append(page_col)
    shard = F.coalesce(*page_cols)
    return df.withColumns(
        {
            "n_bytes": _text_bytes(),
            "shard": F.concat(F.lit("s"), F.substr(F.bin(shard["prefix"]), F.lit(2))),
            "shard_depth": shard["depth"],
            "shard_bytes": shard["bytes"],
        }
    ).drop(*page_cols)


def write_shards(
    documents: DataFrame, folder: str, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write each shard as one Parquet file sorted by `doc_id`, and return the written rows.

    Files are written to `shard=<name>` partitions under `folder`, which must not already exist.
    """
    sharded_df = with_shards(documents, max_bytes)
    sorted_df = sharded_df.repartition("shard").sortWithinPartitions("shard", "doc_id")
    sorted_df.write.partitionBy("shard").parquet(folder)
    return documents.sparkSession.read.schema(sharded_df.schema).parquet(
        escape_glob(folder)
    )


def _path() -> Column:
    """Return the row's `doc_id` hash encoded as a full-length prefix."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("long")), 2)
        + 2**_HASH_BITS
    )


def _hash_prefix(path: Column, depth: int) -> Column:
    return F.shiftright(path, _HASH_BITS - depth)


def _text_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def _build_shard_directory(
    documents: DataFrame, max_bytes: int
) -> list[_DirectoryPage]:
    """Split shards until they fit `max_bytes`, scanning the text once and collecting only totals."""
    must_split = (F.col("bytes") > max_bytes) & (F.col("first") < F.col("last"))
    sizes_df = documents.select(_path().alias("path"), _text_bytes().alias("bytes"))
    result_scratch = Scratch(documents.sparkSession)
    pages = []
    depth = 0
    with Scratch(documents.sparkSession) as scratch:
        pending_df = scratch.materialize(sizes_df)
        n_buckets, largest_bytes = 1, pending_df.agg(F.sum("bytes")).first()[0] or 1
        while n_buckets:
            bits = max(
                math.ceil(math.log2(largest_bytes / max_bytes)) + 2, _MIN_PAGE_BITS
            )
            bits = min(bits, _MAX_PAGE_BITS, _HASH_BITS - depth)
            slot = _hash_prefix(F.col("path"), depth + bits)
            slot_stats_df = scratch.materialize(
                pending_df.groupBy(slot.alias("slot")).agg(
                    F.sum("bytes").alias("bytes"),
                    F.min("path").alias("first"),
                    F.max("path").alias("last"),
                )
            )
            slots_df = result_scratch.materialize(
                _resolve_slots(slot_stats_df, depth, bits, must_split)
            )
            can_broadcast = n_buckets * 2**bits <= MAX_BROADCAST_SLOTS
            depth += bits
            pages.append(
                _DirectoryPage(
                    depth, F.broadcast(slots_df) if can_broadcast else slots_df
                )
            )

            oversized_df = slot_stats_df.where(must_split)
            n_buckets, largest_bytes = oversized_df.agg(
                F.count("*"), F.max("bytes")
            ).first()
            pending_df = pending_df.join(
                oversized_df.select("slot"), slot == F.col("slot"), "left_semi"
            )
    return pages


def _resolve_slots(
    cells: DataFrame, depth: int, bits: int, must_split: Column
) -> DataFrame:
    """Map each non-empty slot at `depth + bits` to its shortest prefix that needs no split."""
    ancestors_df = cells.withColumn(
        "depth", F.explode(F.sequence(F.lit(depth), F.lit(depth + bits)))
    ).withColumn("prefix", F.expr(f"shiftright(slot, {depth + bits} - depth)"))
    buckets_df = ancestors_df.groupBy("depth", "prefix").agg(
        F.sum("bytes").alias("bytes"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    sibling_window = Window.partitionBy(F.shiftright("prefix", 1))
    parent_stats_df = buckets_df.select(
        F.struct("depth", "prefix", "bytes").alias("shard"),
        must_split.alias("is_split"),
        F.sum("bytes").over(sibling_window).alias("bytes"),
        F.min("first").over(sibling_window).alias("first"),
        F.max("last").over(sibling_window).alias("last"),
    )
    is_root = F.col("shard.depth") == 0
    shards_df = parent_stats_df.where(
        ~F.col("is_split") & (must_split | is_root)
    ).select("shard.*")
    return ancestors_df.select("slot", "prefix").join(shards_df, "prefix")
