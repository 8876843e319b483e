"""Helpers for comparing Spark results with DuckDB results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazecast.schema import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB, with a view for each of the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET enable_progress_bar = false")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables have the same columns, types and rows, with doubles within 1e-6."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(actual: pa.Array, expected: pa.Array, name: str) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name}: lengths differ"
        _assert_same_values(actual.flatten(), expected.flatten(), name)
    elif pa.types.is_struct(actual.type):
        for field in actual.type.names:
            field_arrays = (
                pc.struct_field(array, field) for array in (actual, expected)
            )
            _assert_same_values(*field_arrays, f"{name}.{field}")
    elif pa.types.is_timestamp(actual.type):
        assert actual.cast(expected.type).equals(expected), f"{name}: times differ"
    elif pa.types.is_floating(actual.type):
        assert actual.type == expected.type, f"{name}: types differ"
        values = (array.drop_null().to_numpy() for array in (actual, expected))
        np.testing.assert_allclose(
            *values, rtol=1e-9, atol=1e-6, equal_nan=False, err_msg=name
        )
    else:
        assert actual.type == expected.type, f"{name}: types differ"
        assert actual.equals(expected), f"{name}: values differ"
