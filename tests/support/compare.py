"""Helpers for comparing Spark results against DuckDB and against each other."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tallyhouse.definitions import get_job_sql, with_shared_ctes


def query(data_dir: Path, sql: str) -> list[tuple]:
    """Run a DuckDB query with the shared CTEs on the tables in `data_dir` and return its rows."""
    return _to_tuples(_execute_sql(data_dir, with_shared_ctes(sql)))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted to be independent of Spark's row order."""
    return _sort_records(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def assert_matches_definition(
    result_df: DataFrame, job_name: str, data_dir: Path
) -> None:
    """Assert that the schema and rows match the output of the job's SQL on `data_dir`."""
    assert_matches_statement(result_df, get_job_sql(job_name), data_dir)


def assert_matches_statement(result_df: DataFrame, sql: str, data_dir: Path) -> None:
    """Assert that the schema and rows match the output of `sql` on `data_dir`."""
    actual = result_df.toArrow()
    expected = _execute_sql(data_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert _sort_records(_to_tuples(actual)) == [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in _sort_records(_to_tuples(expected))
    ]


def _execute_sql(data_dir: Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in data_dir.glob("*.parquet"):
            file_glob = (
                table_path / "**" / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(
                str(file_glob), hive_partitioning=False
            ).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_records(records: list[tuple]) -> list[tuple]:
    def to_sort_key(value):
        if isinstance(value, float):
            value = float(f"{value:.6g}")
        return value is None, repr(value) if isinstance(value, (dict, list)) else value

    return sorted(records, key=lambda record: [to_sort_key(value) for value in record])
