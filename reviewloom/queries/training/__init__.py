"""Queries that prepare stored pairs for fine-tuning and questions for inference."""

from pyspark.sql import DataFrame, SparkSession

from reviewloom import schemas
from reviewloom.operators import tokens, training
from reviewloom.plans.batch_training import write_training_batches
from reviewloom.plans.prepare_training import export_training_set
from reviewloom.queries.inputs import QueryInputs, resolve_output_folder
from reviewloom.sources.tables import spread

_LOCATION_COLUMNS = schemas.PAIR_LOCATION.names


def ascii_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every stored answer to a single line of ASCII."""
    validated_df = training.validate_pairs(QueryInputs(spark, data_dir).stored_pairs())
    return validated_df.select(*_LOCATION_COLUMNS, "ascii_output")


def training_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every stored pair for training and report the reason for any rejection."""
    validated_df = training.validate_pairs(QueryInputs(spark, data_dir).stored_pairs())
    return validated_df.select(
        *_LOCATION_COLUMNS, "instruction_chars", "output_chars", "verdict"
    )


def training_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the text of the first 10,000 train pairs that pass validation, and read it back."""
    training_pairs = training.build_training_pairs(
        QueryInputs(spark, data_dir).stored_pairs()
    )
    return export_training_set(training_pairs, resolve_output_folder(spark, output))


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count the tokens in each training text and how many fall beyond the 512-token limit."""
    training_pairs = training.build_training_pairs(
        spread(QueryInputs(spark, data_dir).stored_pairs())
    )
    token_counts = tokens.with_token_counts(training_pairs, tokenizer_file)
    return token_counts.select(*_LOCATION_COLUMNS, "tokens", "over_limit", "tokens_cut")


def training_batches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write one epoch of padded train batches; return row positions and unpadded token IDs."""
    stored_pairs = spread(QueryInputs(spark, data_dir).stored_pairs())
    batches = write_training_batches(
        stored_pairs, resolve_output_folder(spark, output), tokenizer_file
    )
    token_ids = "slice(input_ids, 1, size(input_ids) - padding) AS token_ids"
    position_columns = ("file_name", "row_no", "position", "batch_no", "step_no")
    return batches.selectExpr(*position_columns, token_ids, "padding")


def prompt_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every user question as a prompt that ends in an open assistant turn."""
    return training.build_user_prompts(
        QueryInputs(spark, data_dir).table("conversations")
    )


def prompt_token_budget(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count each prompt's tokens and any overflow beyond the 112 not reserved for the answer."""
    return tokens.with_prompt_budget(prompt_text(spark, data_dir), tokenizer_file).drop(
        "prompt"
    )
