"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillbook.sources.tables import TABLES

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for table in TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(table)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def run_duckdb_query(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(query).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def count_records_written(node) -> int:
        if node.nodeName() == "ReusedExchange":
            return 0
        if node.nodeName().endswith("QueryStage"):
            return count_records_written(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            count_records_written(children.apply(index))
            for index in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan().executedPlan())


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | list, expected: DataFrame | list, *, ordered: bool = False
) -> None:
    """Assert that the rows are equal, tolerating only floating-point error from summation order."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    expected = collect_rows(expected) if isinstance(expected, DataFrame) else expected
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    df: DataFrame, query: str, data_dir: str, *, ordered: bool = False
) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query."""
    with connect(data_dir) as connection:
        relation = connection.sql(query)
        types = [str(sql_type).lower() for sql_type in relation.types]
        types = [_SPARK_TYPE_NAMES.get(name, name) for name in types]
        assert df.dtypes == list(zip(relation.columns, types))
        assert_same_rows(df, relation.fetchall(), ordered=ordered)
