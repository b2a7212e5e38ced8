"""Helpers for comparing Spark results against DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def fetch_rows(folder: str, sql: str) -> list[tuple]:
    with connect_duckdb(folder) as connection:
        return connection.execute(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the columns and rows match the DuckDB query, ignoring row order and floating-point rounding."""
    with connect_duckdb(folder) as connection:
        actual, expected = result_df.toArrow(), pa.table(connection.sql(sql))
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    expected = expected.cast(
        pa.schema([(field.name, field.type) for field in actual.schema])
    )

    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(scalar_fields, key=lambda field: field.type == pa.float64())
    ]
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    ):
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        if actual_col.type == pa.float64():
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), name


def query_name(parameter: object) -> str:
    return getattr(parameter, "__name__", "sql")


def rows_of(frame: DataFrame) -> list[tuple]:
    return sorted(map(tuple, frame.collect()))


def get_physical_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()
