"""Tokenize chat text for training and measure truncation at the token limits.

These steps run in Python workers, which need the `tokenizers` package. Pass the model's own
`tokenizer.json` for exact results. The default is a generic byte-level vocabulary in
`TOKENIZER_DIR`. Each chat marker is a single special token; markers missing from the vocabulary
are assigned the next available ids.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom.functions.chat import END_OF_TURN, MARKERS
from reviewloom.settings import ANSWER_TOKENS, TOKEN_LIMIT

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

MAX_TOKENIZER_BYTES = 64 * 2**20

_TEXTS_PER_CALL = 256


class ChatTokenizer:
    """A tokenizer with the chat markers as special tokens, broadcast once to the executors."""

    def __init__(self, spark: SparkSession, tokenizer_file: str | None = None):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(read_tokenizer(tokenizer_file))
        tokenizer.add_special_tokens(list(MARKERS))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_of_turn_id = tokenizer.token_to_id(END_OF_TURN)
        self._definition = spark.sparkContext.broadcast(tokenizer.to_str())

    def ids(self, text: Column) -> Column:
        """Encode `text` as token ids without truncation. Null text yields an empty array."""
        tokenizer_broadcast = self._definition

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            from tokenizers import Tokenizer

            # Spark already runs one task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
            for batch in batches:
                for offset in range(0, len(batch), _TEXTS_PER_CALL):
                    texts = (
                        batch[offset : offset + _TEXTS_PER_CALL]
                        .fill_null("")
                        .to_pylist()
                    )
                    encoded = tokenizer.encode_batch_fast(
                        texts, add_special_tokens=False
                    )
                    yield pa.array(
                        [encoding.ids for encoding in encoded], pa.list_(pa.int32())
                    )

        return encode(text)


def with_token_counts(
    df: DataFrame, tokenizer_file: str | None = None, limit: int = TOKEN_LIMIT
) -> DataFrame:
    """Add `tokens` (the full token count of `text`), `over_limit` and `tokens_cut` (the excess)."""
    token_ids = ChatTokenizer(df.sparkSession, tokenizer_file).ids(F.col("text"))
    excess = F.col("tokens") - limit
    return df.withColumn("tokens", F.size(token_ids)).withColumns(
        {"over_limit": excess > 0, "tokens_cut": F.greatest(excess, F.lit(0))}
    )


def with_prompt_budget(
    prompts: DataFrame,
    tokenizer_file: str | None = None,
    limit: int = TOKEN_LIMIT,
    answer_tokens: int = ANSWER_TOKENS,
) -> DataFrame:
    """Check each `prompt` against the token limit after reserving `answer_tokens` for the answer.

    Adds `tokens`, `lost_tokens` (the number truncated) and a `verdict`: 'fits' if nothing is
    truncated, 'header_cut' if truncation only affects the suffix that starts at the last
    end-of-turn token and opens the assistant turn, or 'question_cut' otherwise.
    """
    if not 0 <= answer_tokens <= limit:
        raise ValueError(
            f"An answer of {answer_tokens} tokens does not fit a limit of {limit}."
        )
    tokenizer = ChatTokenizer(prompts.sparkSession, tokenizer_file)
    excess = F.greatest(F.size("token_ids") - (limit - answer_tokens), F.lit(0))
    header_length = F.array_position(F.reverse("token_ids"), tokenizer.end_of_turn_id)
    status = (
        F.when(excess == 0, "fits")
        .when(excess <= header_length, "header_cut")
        .otherwise("question_cut")
    )
    return (
        prompts.withColumn("token_ids", tokenizer.ids(F.col("prompt")))
        .withColumns(
            {"tokens": F.size("token_ids"), "lost_tokens": excess, "verdict": status}
        )
        .drop("token_ids")
    )


def read_tokenizer(tokenizer_file: str | None) -> str:
    """The content of a `tokenizer.json`, if it is small enough to be broadcast."""
    if tokenizer_file is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Name a tokenizer file, or set TOKENIZER_DIR.")
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    if path.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large to be sent to every executor.")
    return path.read_text("utf-8")
