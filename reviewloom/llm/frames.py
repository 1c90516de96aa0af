"""Helpers for applying Arrow batch functions to the text of document DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewloom.llm.arrays import counts_to_offsets, is_run_start

SLICE_BYTES = 2**19
"""Text is processed in slices of about this size, so that its arrays fit in the CPU cache."""

TYPICAL_WORD_BYTES = 6
"""Estimate used to size tasks before words are counted. Its accuracy does not affect results."""

ROW_KEY = ["doc_id", "text_hash"]
"""Composite key that distinguishes rows sharing a `doc_id`. Equal keys get equal results."""

MAX_BROADCAST_BYTES = 2**26
_BROADCAST_ROW_BYTES = 128

Columns = Mapping[str, np.ndarray | pa.Array]


def sanitized_text() -> Column:
    """Return `text` with null replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def with_text_hash(documents: DataFrame) -> DataFrame:
    """Select only the `ROW_KEY` columns and sanitized `text` of each document."""
    doc_id = F.col("doc_id").cast("long")
    text_hash = F.xxhash64("text")
    return documents.select(
        doc_id, text_hash.alias("text_hash"), sanitized_text().alias("text")
    )


def corpus_size(documents: DataFrame) -> tuple[int, int]:
    """Return the document count and total text size in bytes."""
    row_count, text_bytes = documents.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    return row_count, text_bytes or 0


def broadcast_if_small(df: DataFrame, *array_columns: str) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its estimated size is small enough.

    Broadcasting avoids shuffling the texts it is joined to; otherwise Spark shuffles both sides.
    `array_columns` names its variable-length columns, which hold 32-bit integers.
    """
    row_bytes = sum(
        (4 * F.size(name) for name in array_columns), F.lit(_BROADCAST_ROW_BYTES)
    )
    (total_bytes,) = df.agg(F.sum(row_bytes)).first()
    return F.broadcast(df) if (total_bytes or 0) <= MAX_BROADCAST_BYTES else df


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over consecutive slices of about `size` bytes, without splitting any text."""
    byte_offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = np.flatnonzero(is_run_start(byte_offsets // size)).tolist()
    return map(slice, boundaries, [*boundaries[1:], len(texts)])


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about `size` bytes in `column`."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in iter_text_slices(batch[column], size)
    )


def with_text_metrics(
    documents: DataFrame,
    measure: Callable[..., Columns],
    ddl: str,
    *extra_columns: Column
) -> DataFrame:
    """Add the columns in `ddl`, computed by `measure` from whole texts and `extra_columns`."""
    schema = arrow_schema(ddl)

    def compute_metrics(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(
                measure(texts[chunk], *(array[chunk] for array in extra_arrays)), schema
            )
            for chunk in iter_text_slices(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Marked nondeterministic only to stop a downstream filter from evaluating the UDF again.
    metrics_udf = F.arrow_udf(compute_metrics, ddl).asNondeterministic()
    return (
        documents.withColumn(
            "__measures", metrics_udf(sanitized_text(), *extra_columns)
        )
        .withColumns({name: F.col("__measures")[name] for name in schema.names})
        .drop("__measures")
    )
