"""Compare Spark results with DuckDB results and with each other, as multisets of rows."""

import math
from collections.abc import Callable, Iterable
from pathlib import Path
from typing import NamedTuple

import duckdb
from pyspark.sql import DataFrame

from lendmart.definitions import render_definition

TABLES = (
    "raw_clickstream",
    "raw_attributes",
    "raw_financials",
    "raw_loans",
    "inbound_files",
)
SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(
    data_dir: str, build_view_sql: Callable[[str], str] = "SELECT * FROM {}".format
) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB with a view per table. ``build_view_sql`` maps a quoted path to the view's query."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        quoted_path = f"'{path}/*.parquet'" if path.is_dir() else f"'{path}'"
        connection.execute(f"CREATE VIEW {table} AS {build_view_sql(quoted_path)}")
    return connection


def run_reference_query(name: str, data_dir: str) -> list[tuple]:
    """Run the named SQL definition in DuckDB against the tables in ``data_dir`` and return its rows."""
    return connect_duckdb(data_dir).execute(render_definition(name)).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


class Result(NamedTuple):
    """The schema and collected rows of a DataFrame."""

    dtypes: list[tuple[str, str]]
    rows: list[tuple]

    @classmethod
    def of(cls, result: "DataFrame | Result") -> "Result":
        return (
            result
            if isinstance(result, cls)
            else cls(result.dtypes, collect_rows(result))
        )


def _sort_key(row: tuple) -> tuple:
    non_float_cells = [repr(cell) for cell in row if not isinstance(cell, float)]
    return non_float_cells, [
        f"{cell + 0.0:.6e}" for cell in row if isinstance(cell, float)
    ]


def cells_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats use a tolerance for summation order."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(cells_equal, actual_row, expected_row)
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result: DataFrame | Result, sql: str, connection: duckdb.DuckDBPyConnection
) -> None:
    """Assert that the result has the same columns, types and rows as the DuckDB query."""
    expected = connection.sql(sql)
    expected_types = [
        SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(Result.of(result).rows, expected.fetchall())
