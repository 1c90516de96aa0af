"""Dataset storage: one directory of Parquet files per split."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom import schemas
from reviewloom.settings import SPLITS
from reviewloom.sources.filesystem import (
    FileSystem,
    escape_glob,
    join_path,
    scanned_file_name,
)
from reviewloom.sources.tables import constant_table

SPLIT_FILE_GLOB = "*.parquet"

_STATE_FILE = "_STATE"
_COMPLETE = "complete"


@contextmanager
def replacing_splits(spark: SparkSession, root: str) -> Iterator[None]:
    """Mark the dataset as incomplete until the `with` block that writes its splits succeeds."""
    fs = FileSystem(spark)
    state_path = join_path(root, _STATE_FILE)
    fs.write_text(state_path, "incomplete")
    yield
    fs.write_text(state_path, _COMPLETE)


def is_unfinished(spark: SparkSession, root: str) -> bool:
    """Return whether the last run left the dataset incomplete.

    Datasets from other writers have no state file and are treated as complete.
    """
    return FileSystem(spark).read_text(join_path(root, _STATE_FILE)) not in (
        None,
        _COMPLETE,
    )


def write_split(pairs: DataFrame, root: str, split: str) -> None:
    """Overwrite one split directory with `pairs`, writing exactly the `schemas.PAIR` columns."""
    writer = pairs.select(*schemas.PAIR.names).write
    writer.parquet(join_path(root, split), mode="overwrite", compression="snappy")


def read_split(spark: SparkSession, root: str, split: str) -> DataFrame:
    """Read the pairs of one split, with each row's source `folder`, `file_name` and `row_no`.

    Columns are resolved by name and are null for files that lack them. A missing directory yields
    an empty DataFrame.
    """
    path = join_path(root, split)
    if not FileSystem(spark).exists(path):
        return constant_table(spark, [], schemas.STORED_PAIR)
    pairs = spark.read.schema(schemas.PAIR).parquet(
        escape_glob(path), pathGlobFilter=SPLIT_FILE_GLOB
    )
    return with_location(pairs, F.lit(split))


def with_location(scanned_pairs: DataFrame, folder: Column) -> DataFrame:
    """Add the `schemas.PAIR_LOCATION` columns to a Parquet scan."""
    return scanned_pairs.select(
        "*",
        folder.alias("folder"),
        scanned_file_name().alias("file_name"),
        (F.col("_metadata.row_index") + 1).alias("row_no"),
    )


def read_splits(
    spark: SparkSession, root: str, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Read the given splits and union them into one DataFrame."""
    return reduce(
        DataFrame.unionByName, (read_split(spark, root, split) for split in splits)
    )
