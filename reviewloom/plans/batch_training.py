"""Tokenize, shuffle and pad the full train split into one epoch of fine-tuning batches.

<output>/batches    one row per text: `input_ids`, `attention_mask` and position in the epoch
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewloom.operators.ordered import with_shuffled_position
from reviewloom.operators.tokens import ChatTokenizer
from reviewloom.operators.training import build_training_pairs
from reviewloom.settings import TOKEN_LIMIT
from reviewloom.sources.scratch import Scratch
from reviewloom.sources.tables import replace_table

log = logging.getLogger(__name__)

_ROW_KEY = ("file_name", "row_no")


@dataclass(frozen=True)
class EpochConfig:
    """Batching settings for one epoch. Each step accumulates gradients over several batches."""

    batch_size: int = 4
    batches_per_step: int = 4
    token_limit: int = TOKEN_LIMIT
    seed: int = 42


def write_training_batches(
    stored_pairs: DataFrame,
    output: str,
    tokenizer_file: str | None = None,
    config: EpochConfig = EpochConfig(),
) -> DataFrame:
    """Assign each valid train pair to a batch, write the rows and return the stored table.

    Each row has a `batch_no`, a `step_no` and a `position` in the epoch, determined by the seed
    and the pair's file name and row number. `input_ids` is truncated to the token limit, then
    padded to the longest sequence in the batch with end-of-turn tokens. `padding` counts these
    tokens, and their `attention_mask` is 0.
    """
    spark = stored_pairs.sparkSession
    tokenizer = ChatTokenizer(spark, tokenizer_file)
    train_pairs = build_training_pairs(stored_pairs.where(F.col("folder") == "train"))
    token_ids = F.slice(tokenizer.ids(F.col("text")), 1, config.token_limit)
    with Scratch(spark) as scratch:
        encoded = scratch.materialize(
            train_pairs.select(*_ROW_KEY, token_ids.alias("token_ids"))
        )
        shuffled = with_shuffled_position(encoded, _ROW_KEY, config.seed)
        padded = _pad_batches(shuffled, config, tokenizer.end_of_turn_id)
        stored_batches = replace_table(padded, output, "batches")
    log.info("Wrote %d training rows in batches to %s.", stored_batches.count(), output)
    return stored_batches


def _pad_batches(
    shuffled: DataFrame, config: EpochConfig, pad_token_id: int
) -> DataFrame:
    length = F.size("token_ids")
    padding = F.col("padding")
    input_ids = F.concat("token_ids", F.array_repeat(F.lit(pad_token_id), padding))
    attention_mask = F.concat(
        F.array_repeat(F.lit(1), length), F.array_repeat(F.lit(0), padding)
    )
    return (
        shuffled.withColumn("batch_no", F.expr(f"position div {config.batch_size:d}"))
        .withColumn("step_no", F.expr(f"batch_no div {config.batches_per_step:d}"))
        .withColumn(
            "padding", F.max(length).over(Window.partitionBy("batch_no")) - length
        )
        .withColumns({"input_ids": input_ids, "attention_mask": attention_mask})
        .drop("token_ids")
        .sortWithinPartitions("position")
    )
