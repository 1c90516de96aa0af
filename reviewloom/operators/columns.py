"""Helpers to avoid repeated evaluation of derived columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, evaluated once per row even if a later filter or lambda uses it.

    With plain `withColumn`, the optimizer would inline the expression at each such reference. It
    cannot inline through a generator, so a single-element `explode` prevents re-evaluation.
    Filters on other columns are still pushed down to the scan.
    """
    return rows.withColumn(name, F.explode(F.array(value)))
