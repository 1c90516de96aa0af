"""Build fine-tuning text from stored pairs, and prompts for inference."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewloom.functions.chat import (
    TUNING_PROMPT,
    format_chat_example,
    format_chat_prompt,
)
from reviewloom.functions.text import strip, to_ascii
from reviewloom.operators.columns import with_column_once

MIN_QUESTION_CHARS = 10
MIN_ANSWER_CHARS = 30

KEPT = "kept"


def validate_pairs(pairs: DataFrame) -> DataFrame:
    """Validate each pair for use in training.

    Adds the trimmed `question`, the `ascii_output`, their lengths, and a `verdict` that is either
    'kept' or the name of the first failed check.
    """
    question = F.col("question")
    answer = F.col("ascii_output")
    question_chars = F.col("instruction_chars")
    answer_chars = F.col("output_chars")
    status = (
        F.when((question_chars == 0) | (answer_chars == 0), "empty")
        .when(question_chars < MIN_QUESTION_CHARS, "short_instruction")
        .when(answer_chars < MIN_ANSWER_CHARS, "short_output")
        # Older runs rendered a missing skin type as the literal "None".
        .when(answer.contains("None skin") | answer.contains("Noneskin"), "none_skin")
        .otherwise(KEPT)
    )
    return (
        pairs.transform(
            with_column_once, "question", strip(F.coalesce("instruction", F.lit("")))
        )
        .transform(with_column_once, "ascii_output", to_ascii(F.col("output")))
        .withColumns(
            {"instruction_chars": F.length(question), "output_chars": F.length(answer)}
        )
        .withColumn("verdict", status)
    )


def build_training_pairs(
    pairs: DataFrame, system_prompt: str = TUNING_PROMPT
) -> DataFrame:
    """Return the valid pairs, with `text` rebuilt from the cleaned question and answer."""
    text = format_chat_example(F.col("question"), F.col("ascii_output"), system_prompt)
    return (
        validate_pairs(pairs).where(F.col("verdict") == KEPT).withColumn("text", text)
    )


def get_rejected_pairs(pairs: DataFrame) -> DataFrame:
    """Return the pairs that fail validation, with their original columns plus `verdict`."""
    return (
        validate_pairs(pairs)
        .where(F.col("verdict") != KEPT)
        .select(*pairs.columns, "verdict")
    )


def build_user_prompts(
    conversations: DataFrame, system_prompt: str = TUNING_PROMPT
) -> DataFrame:
    """Format each user turn as a standalone `prompt` for batch inference."""
    questions = conversations.where("role = 'user' AND text IS NOT NULL")
    prompt = format_chat_prompt(F.col("text"), system_prompt)
    return questions.select("conv_id", "turn", prompt.alias("prompt"))
