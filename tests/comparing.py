"""Helpers for comparing query results regardless of row order."""

import inspect
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from furrow.queries import Query


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL defined in the query's module, or None if there is none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, comparing doubles to nine significant digits."""
    actual = _normalise_for_comparison(actual)
    expected = _normalise_for_comparison(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-8,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), name


def _normalise_for_comparison(table: pa.Table) -> pa.Table:
    def normalise_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us")
        return (
            pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type
        )

    table = table.cast(
        pa.schema((field.name, normalise_type(field.type)) for field in table.schema)
    )
    scalars = sorted(
        (field for field in table.schema if not pa.types.is_list(field.type)),
        key=_is_double,
    )
    sort_keys = {field.name: table[field.name] for field in scalars}
    sort_keys |= {
        field.name: table[field.name].cast("float", safe=False)
        for field in scalars
        if _is_double(field)
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def _is_double(field: pa.Field) -> bool:
    return pa.types.is_floating(field.type)
