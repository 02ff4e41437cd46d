"""Order-insensitive result comparison: floats within a tolerance, all other types exactly."""

from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def assert_rows_equal(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    actual = df.toArrow()
    records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
    assert_tables_equal(actual, pa.Table.from_pylist(records, actual.schema), tolerance)


def assert_tables_equal(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that the tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        while pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by the exactly compared columns, using float and list columns only to break ties."""
    inexact_cols = [
        field.name
        for field in table.schema
        if pa.types.is_floating(field.type) or pa.types.is_list(field.type)
    ]
    keys = [repr(row) for row in table.drop_columns(inexact_cols).to_pylist()] or [
        ""
    ] * len(table)
    if len(set(keys)) < len(keys) and inexact_cols:
        keys = [
            key + repr(row)
            for key, row in zip(keys, table.select(inexact_cols).to_pylist())
        ]
    return table.take(
        pa.array(sorted(range(len(keys)), key=keys.__getitem__), pa.int64())
    )
