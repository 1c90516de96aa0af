"""Convert a stream of stored pairs into training text."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from reviewloom import schemas
from reviewloom.operators.training import get_rejected_pairs, build_training_pairs
from reviewloom.sources.filesystem import join_path
from reviewloom.streaming.files import append_to_table


def route_training_text(
    stored_pairs: DataFrame, training_path: str, rejected_path: str, checkpoint_dir: str
) -> tuple[DataStreamWriter, DataStreamWriter]:
    """Append the text of valid pairs to `training_path` and rejected pairs to `rejected_path`.

    Each sink has its own query and commit log, so either can stop without affecting the other, and
    every pair is still written exactly once, to exactly one sink.
    """
    training_text = build_training_pairs(stored_pairs).select(
        *schemas.TRAINING_TEXT.names
    )
    rejected_pairs = get_rejected_pairs(stored_pairs)
    return (
        append_to_table(
            training_text, training_path, join_path(checkpoint_dir, "kept")
        ),
        append_to_table(
            rejected_pairs, rejected_path, join_path(checkpoint_dir, "rejected")
        ),
    )
