"""The second job: convert the stored splits into fine-tuning text.

<output>/train, val, test        the text and source location of each valid pair
<output>/export                  the row-limited fine-tuning set, text only
<output>/report/gate_counts      input and valid pair counts per split
<output>/report/token_counts     optional counts of tokens and over-limit texts per split
"""

import logging
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom import schemas
from reviewloom.operators.sampling import take_first_stored_rows
from reviewloom.operators.tokens import with_token_counts
from reviewloom.operators.training import build_training_pairs
from reviewloom.plans.reporting import publish_report
from reviewloom.settings import SPLITS, TRAINING_ROWS
from reviewloom.sources.filesystem import FileSystem
from reviewloom.sources.split_folders import is_unfinished, read_splits
from reviewloom.sources.tables import constant_table, replace_table

log = logging.getLogger(__name__)


class TrainingTextResult(NamedTuple):
    """The stored `text` of all splits, and the input and valid row counts for each."""

    texts: DataFrame
    gate_counts: DataFrame


def prepare_training_text(
    spark: SparkSession, dataset_path: str, output: str
) -> TrainingTextResult:
    """Validate each split's pairs in `dataset_path` and write their training text to `output`.

    A split whose folder is missing or empty produces no rows.
    """
    pairs = read_completed_dataset(spark, dataset_path)
    fs = FileSystem(spark)
    if fs.qualified(dataset_path) == fs.qualified(output):
        raise ValueError(
            "The training text would overwrite the pairs that it is made from."
        )
    valid_pairs = build_training_pairs(pairs).select(*schemas.TRAINING_TEXT.names)
    # `folder` is a literal in each split's scan, so the filter prunes the other splits' scans.
    stored_splits = [
        replace_table(valid_pairs.where(F.col("folder") == name), output, name)
        for name in SPLITS
    ]
    texts = reduce(DataFrame.union, stored_splits)
    return TrainingTextResult(
        texts, publish_report(_count_read_and_kept(pairs, texts), output, "gate_counts")
    )


def _count_read_and_kept(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    all_splits = constant_table(pairs.sparkSession, zip(SPLITS), "folder string")
    return (
        pairs.selectExpr("folder", "'read' AS stage")
        .unionByName(texts.selectExpr("folder", "'kept' AS stage"))
        .unionByName(all_splits, allowMissingColumns=True)
        .groupBy("folder")
        .agg(
            F.count_if(F.col("stage") == "read").alias("rows_read"),
            F.count_if(F.col("stage") == "kept").alias("rows_kept"),
        )
    )


def read_completed_dataset(spark: SparkSession, dataset_path: str) -> DataFrame:
    """Read a dataset's stored pairs, raising if the dataset is missing or partially written."""
    if not FileSystem(spark).exists(dataset_path):
        raise FileNotFoundError(f"There is no data set at {dataset_path}.")
    if is_unfinished(spark, dataset_path):
        raise RuntimeError(
            f"The run that writes {dataset_path} has not finished. Start it again."
        )
    return read_splits(spark, dataset_path)


def report_token_counts(
    texts: DataFrame, output: str, tokenizer_file: str | None
) -> DataFrame:
    """Report token counts and truncation at the training token limit for each split."""
    token_counts = with_token_counts(texts, tokenizer_file)
    split_totals = token_counts.groupBy("folder").agg(
        F.count("*").alias("texts"),
        F.sum("tokens").alias("tokens"),
        F.count_if("over_limit").alias("over_limit"),
        F.sum("tokens_cut").alias("tokens_cut"),
    )
    return publish_report(split_totals, output, "token_counts")


def export_training_set(
    texts: DataFrame, output: str, rows: int = TRAINING_ROWS
) -> DataFrame:
    """Export the `text` column of the first valid train rows and return the stored table."""
    train = texts.select(*schemas.TRAINING_TEXT.names).where(F.col("folder") == "train")
    exported = replace_table(
        take_first_stored_rows(train, rows).select("text"), output, "export"
    )
    log.info("Exported %d training texts to %s.", exported.count(), output)
    return exported
