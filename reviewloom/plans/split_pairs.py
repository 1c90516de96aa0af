"""Split pairs by product and write the train, val and test folders."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom import schemas
from reviewloom.operators.splits import split_sizes, with_split
from reviewloom.plans.reporting import publish_report
from reviewloom.settings import SPLIT_SEED, SPLITS
from reviewloom.sources.filesystem import FileSystem
from reviewloom.sources.split_folders import read_splits, replacing_splits, write_split

log = logging.getLogger(__name__)


class SavedSplits(NamedTuple):
    """The stored pairs with their `folder` column, and the size of each split."""

    pairs: DataFrame
    sizes: DataFrame


def split_and_save(
    pairs: DataFrame,
    output: str,
    seed: int = SPLIT_SEED,
    on_split_written: Callable[[str], None] | None = None,
) -> SavedSplits:
    """Overwrite the train, val and test folders in `output` and report their sizes.

    The pairs are evaluated once and persisted to executor disk; only lost partitions are
    recomputed. Each split is a filter on the persisted pairs, which avoids a shuffle and lets
    multiple tasks write a heavily skewed product.
    """
    spark = pairs.sparkSession
    split_prefixes = tuple(
        f"{FileSystem(spark).qualified(output)}/{name}/" for name in SPLITS
    )
    if any(file.startswith(split_prefixes) for file in pairs.inputFiles()):
        raise ValueError("The pairs are read from the folders that they would replace.")

    pairs_with_split = with_split(pairs.select(*schemas.PAIR.names), seed).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        with replacing_splits(spark, output):
            for name in SPLITS:
                write_split(
                    pairs_with_split.where(F.col("split") == name), output, name
                )
                if on_split_written is not None:
                    on_split_written(name)
    finally:
        pairs_with_split.unpersist()

    stored_pairs = read_splits(spark, output)
    sizes = publish_report(split_sizes(stored_pairs), output, "split_sizes")
    log.info(
        "Split %d distinct products.", sum(row.products for row in sizes.collect())
    )
    return SavedSplits(stored_pairs, sizes)
