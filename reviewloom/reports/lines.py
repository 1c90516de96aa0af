"""Line-by-line validation of raw JSONL against its declared schema."""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewloom.functions.json_text import matches_schema, is_json_object
from reviewloom.sources.deliveries import DELIVERY_FILE_GLOB

LINE_STATUSES = ("blank", "broken", "mistyped", "good")

_DELIVERY_NAME_PATTERN = (
    r"(?s)\A" + ".*".join(map(re.escape, DELIVERY_FILE_GLOB.split("*"))) + r"\z"
)


def classify_line(line: Column, schema: StructType) -> Column:
    """Classify a raw line as one of `LINE_STATUSES`."""
    return (
        F.when(line.rlike(r"\A[ \t]*\z"), "blank")
        .when(~is_json_object(line), "broken")
        .when(~matches_schema(line, schema), "mistyped")
        .otherwise("good")
    )


def validate_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Validate each `raw_line`, retaining invalid lines in full and only counting the rest.

    Columns other than `line_no` and `raw_line`, such as `file_name`, are grouping keys. The result
    is small and feeds both `get_invalid_lines` and `build_file_audit` without a second scan.
    """
    group_columns = [
        name for name in lines.columns if name not in ("line_no", "raw_line")
    ]
    is_invalid = F.col("verdict").isin("broken", "mistyped")
    return (
        lines.withColumn("verdict", classify_line(F.col("raw_line"), schema))
        .groupBy(
            *group_columns,
            "verdict",
            F.when(is_invalid, F.col("line_no")).alias("bad_line_no"),
            F.when(is_invalid, F.col("raw_line")).alias("bad_line"),
        )
        .agg(F.count("*").alias("lines"), F.min("line_no").alias("first_line_no"))
    )


def with_line_numbers(validation_summary: DataFrame) -> DataFrame:
    """Assign per-file line numbers to a materialized summary of `deliveries.read_raw_lines`."""
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    preceding_lines = F.sum("lines").over(file_window) - F.col("lines")
    split_offsets = (
        validation_summary.groupBy("file_name", "split_start")
        .agg(F.sum("lines").alias("lines"), F.min("first_line_no").alias("first"))
        .select(
            "file_name",
            "split_start",
            (preceding_lines + 1 - F.col("first")).alias("shift"),
        )
    )
    return (
        validation_summary.join(split_offsets, ["file_name", "split_start"])
        .withColumns(
            {n: F.col(n) + F.col("shift") for n in ("bad_line_no", "first_line_no")}
        )
        .drop("split_start", "shift")
    )


def get_invalid_lines(validation_summary: DataFrame) -> DataFrame:
    """Return broken and mistyped lines with their location and reason. Requires a `source` column."""
    return validation_summary.where(F.col("bad_line_no").isNotNull()).selectExpr(
        "source",
        "file_name",
        "bad_line_no AS line_no",
        "verdict AS reason",
        "bad_line AS raw_line",
    )


def build_file_audit(validation_summary: DataFrame) -> DataFrame:
    """Count lines by status per `source` and file, and flag whether the loaders read the file."""
    status_counts = [
        F.sum(F.when(F.col("verdict") == status, F.col("lines")).otherwise(0)).alias(
            f"{status}_lines"
        )
        for status in LINE_STATUSES
    ]
    is_read = F.col("file_name").rlike(_DELIVERY_NAME_PATTERN).alias("is_read")
    return validation_summary.groupBy("source", "file_name", is_read).agg(
        F.sum("lines").alias("total_lines"), *status_counts
    )
