"""Validate input files and quarantine invalid lines for repair.

<output>/quarantine              malformed or type-mismatched lines, with location and reason
<output>/report/file_audit       line counts per file by validation status
"""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewloom import schemas
from reviewloom.plans.reporting import publish_report
from reviewloom.reports.lines import (
    get_invalid_lines,
    build_file_audit,
    with_line_numbers,
    validate_lines,
)
from reviewloom.sources.deliveries import read_raw_lines
from reviewloom.sources.scratch import Scratch
from reviewloom.sources.tables import replace_table

SOURCE_SCHEMAS = {"reviews": schemas.RAW_REVIEW, "meta": schemas.RAW_LISTING}


class AuditResult(NamedTuple):
    """The stored per-file line counts and quarantined lines."""

    files: DataFrame
    quarantine: DataFrame


def audit_folders(
    spark: SparkSession, folders: Mapping[str, str], output: str
) -> AuditResult:
    """Audit every file in `folders`, which is keyed by the source names in `SOURCE_SCHEMAS`."""
    lines_by_source = {
        source: read_raw_lines(spark, folder) for source, folder in folders.items()
    }
    with Scratch(spark) as scratch:
        return _publish_audit(
            with_line_numbers(scratch.materialize(_validate_sources(lines_by_source))),
            output,
        )


def audit_lines(lines_by_source: Mapping[str, DataFrame], output: str) -> AuditResult:
    """Audit input already loaded as DataFrames of numbered lines (`schemas.RAW_LINE`)."""
    validation_results = _validate_sources(lines_by_source)
    with Scratch(validation_results.sparkSession) as scratch:
        return _publish_audit(scratch.materialize(validation_results), output)


def _validate_sources(lines_by_source: Mapping[str, DataFrame]) -> DataFrame:
    source_results = (
        validate_lines(lines, SOURCE_SCHEMAS[source]).withColumn(
            "source", F.lit(source)
        )
        for source, lines in lines_by_source.items()
    )
    return reduce(DataFrame.unionByName, source_results)


def _publish_audit(validation_results: DataFrame, output: str) -> AuditResult:
    quarantine = replace_table(
        get_invalid_lines(validation_results), output, "quarantine"
    )
    return AuditResult(
        publish_report(build_file_audit(validation_results), output, "file_audit"),
        quarantine,
    )
