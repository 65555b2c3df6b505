"""Helpers for comparing Spark results with DuckDB reference queries."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.queries.statements import with_relations


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each Parquet table in ``data_dir``."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return conn


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> int:
    """Assert that column names, types and rows match, ignoring row order; return the row count."""
    with connect(data_dir) as conn:
        expected = pa.table(conn.sql(sql))
    actual = result_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for found, wanted in zip(actual_rows, expected_rows):
        assert found == wanted or all(
            map(_values_equal, found, wanted)
        ), f"{found} != {wanted}"
    assert len(actual_rows) == len(expected_rows)
    return len(actual_rows)


def fetch_sql_rows(sql: str, data_dir: str | Path) -> list[tuple]:
    """Run a query and return its rows. The query may start with a ``-- uses:`` line."""
    with connect(data_dir) as conn:
        return conn.sql(with_relations(sql)).fetchall()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    # Sort by floating-point columns last so that rounding differences cannot reorder the rows.
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    sorted_table = table.sort_by([(field.name, "ascending") for field in fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-13)
    return found == wanted
