"""Comparing a query's result with its DuckDB statement."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewloom.sources.tables import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """The result of a statement over the tables of a data folder."""
    with duckdb.connect() as database:
        for name in TABLE_SCHEMAS:
            database.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(database.sql(sql))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """The result has the statement's columns, of the same kinds, and in any order its rows."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [*map(_type_family, actual.schema.types)] == [
        *map(_type_family, expected.schema.types)
    ]
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(
        _sort_rows(actual.to_pylist()), _sort_rows(expected.to_pylist()), strict=True
    ):
        assert all(
            _values_equal(got[name], wanted[name]) for name in got
        ), f"{got} != {wanted}"


def _type_family(column: pa.DataType) -> str:
    """A type without its width, in which the engines differ. DuckDB sums integers as decimals."""
    if pa.types.is_integer(column) or (
        pa.types.is_decimal(column) and column.scale == 0
    ):
        return "integer"
    if pa.types.is_floating(column):
        return "float"
    return "nested" if pa.types.is_nested(column) else str(column)


def _sort_rows(rows: Iterable[dict]) -> list[dict]:
    def key(row: dict) -> list[str]:
        return [f"{v:.6g}" if isinstance(v, float) else repr(v) for v in row.values()]

    return sorted(rows, key=key)


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted
