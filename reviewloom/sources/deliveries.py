"""Readers for raw deliveries: directories of JSONL files with one review or listing per line.

Malformed lines never fail a read. A line starting with a complete object yields one row, and a
complete array of objects yields one row per element; trailing content is ignored. Any other line,
including one truncated at any nesting depth, yields an all-null row. A type mismatch nulls only
the affected column. `plans.audit_deliveries` detects all of these cases.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from reviewloom import schemas
from reviewloom.functions.json_text import STRICT_JSON, starts_with_complete_json
from reviewloom.sources.filesystem import (
    FileSystem,
    escape_glob,
    join_path,
    scanned_file_name,
)

DELIVERY_FILE_GLOB = "part_*.jsonl"
"""Glob pattern for completed files. Others, such as partially written `.tmp` files, are ignored."""

_CORRUPT_RECORD_COLUMN = "__faulty_line"

Locations = str | Sequence[str]
"""One or more directories, files or glob patterns."""


def read_reviews(spark: SparkSession, paths: Locations) -> DataFrame:
    """Read raw reviews, one per non-blank line."""
    return parse_deliveries(spark.read, _as_list(paths), schemas.RAW_REVIEW)


def read_listings(spark: SparkSession, paths: Locations) -> DataFrame:
    """Read raw listings, one per non-blank line."""
    return parse_deliveries(spark.read, _as_list(paths), schemas.RAW_LISTING)


def parse_deliveries(
    reader: DataFrameReader | DataStreamReader, paths: Locations, schema: StructType
) -> DataFrame:
    """Parse completed files in batch or streaming mode, following the module's parsing rules.

    Spark may return the leading fields of a truncated line. Only lines that it flags as corrupt
    records are parsed again, to distinguish type mismatches from malformed JSON.
    """
    read_schema = StructType(
        [*schema.fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    parsed = (
        reader.schema(read_schema)
        .options(**STRICT_JSON)
        .json(
            paths,
            pathGlobFilter=DELIVERY_FILE_GLOB,
            columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        )
    )
    corrupt_record = F.col(_CORRUPT_RECORD_COLUMN)
    flagged = parsed.withColumn(
        "is_whole", corrupt_record.isNull() | starts_with_complete_json(corrupt_record)
    )
    return flagged.selectExpr(
        *(f"if(is_whole, {name}, NULL) AS {name}" for name in schema.names)
    )


def read_listings_if_any(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Read raw listings, or return None if there are no input files. Other read errors propagate."""
    if path is None or not FileSystem(spark).glob(path):
        return None
    listings = read_listings(spark, path)
    return listings if listings.inputFiles() else None


def list_delivered_files(spark: SparkSession, input_dir: str) -> list[str]:
    """List a directory's completed files in delivery order, as glob-escaped paths for the readers."""
    return [
        escape_glob(file)
        for file in FileSystem(spark).glob(join_path(input_dir, DELIVERY_FILE_GLOB))
    ]


def read_raw_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read every `raw_line` in a directory with its `file_name`, including from incomplete files.

    Large files are read in parallel, so `line_no` is consecutive only within an input split and
    starts from an arbitrary value. `split_start` is the byte offset of that split.
    """
    return spark.read.text(input_dir).select(
        scanned_file_name().alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("raw_line"),
    )


def _as_list(paths: Locations) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)
