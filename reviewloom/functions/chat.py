"""Chat template used for training and inference."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Special tokens of the chat template. Each is encoded as a single token.
SPECIAL_TOKENS = "<|begin_of_text|>"
START_HEADER = "<|start_header_id|>"
END_HEADER = "<|end_header_id|>"
END_OF_TURN = "<|eot_id|>"
MARKERS = (SPECIAL_TOKENS, START_HEADER, END_HEADER, END_OF_TURN)

# The system prompt stored with the pairs, and the stricter one for fine-tuning and inference.
DATASET_PROMPT = (
    "You are a knowledgeable beauty and personal care product assistant. You provide accurate, "
    "personalized product recommendations based on skin type, concerns, and verified customer "
    "reviews."
)
TUNING_PROMPT = f"{DATASET_PROMPT} Always give specific, complete responses based on the product asked about."


def format_chat_prompt(question: Column, system_prompt: str) -> Column:
    """Format the system and user turns, followed by an assistant header to prompt generation."""
    prefix = f"{SPECIAL_TOKENS}{_format_header('system')}{system_prompt}{END_OF_TURN}\n{_format_header('user')}"
    return F.concat(
        F.lit(prefix), question, F.lit(f"{END_OF_TURN}\n{_format_header('assistant')}")
    )


def format_chat_example(question: Column, answer: Column, system_prompt: str) -> Column:
    """Format a question and answer as training text; null if either is null."""
    return F.concat(
        format_chat_prompt(question, system_prompt), answer, F.lit(END_OF_TURN)
    )


def _format_header(role: str) -> str:
    return f"{START_HEADER}{role}{END_HEADER}\n"
