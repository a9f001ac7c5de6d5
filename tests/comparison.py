"""Helpers to inspect results and compare them with DuckDB queries over the same tables."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each Parquet table in ``data_dir``."""
    conn = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_glob = table_path / "*.parquet" if table_path.is_dir() else table_path
        conn.read_parquet(str(file_glob)).create_view(table_path.stem)
    return conn


def run_sql(data_dir: str, query: str) -> list[tuple]:
    """Run a query against the tables in ``data_dir`` and return its rows."""
    with connect(data_dir) as conn:
        return conn.sql(query).fetchall()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` matches the query's column names, types and rows, ignoring row order."""
    with connect(data_dir) as conn:
        expected = conn.sql(query)
        expected_types = [
            SPARK_TYPES[str(column_type)] for column_type in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(collect_rows(df), expected.fetchall())


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


def assert_plausible_sample_size(sample_size: int, n: int, probability: float) -> None:
    """Assert that a sample from ``n`` rows is within five standard deviations of its expected size."""
    assert (
        abs(sample_size - n * probability)
        <= 5 * math.sqrt(n * probability * (1 - probability)) + 1e-6
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that both lists hold the same multiset of rows, within floating-point tolerance."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got} is not {wanted}"


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return got == wanted
