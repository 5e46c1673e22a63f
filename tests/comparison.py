"""Helpers for comparing Spark results against DuckDB reference results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rallylab.plans import sql
from rallylab.schemas import TABLE_SCHEMAS


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the log tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    connection.execute("SET timezone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def run_reference_sql(
    data_dir, name: str, outer_query: str = "SELECT * FROM result"
) -> pa.Table:
    """Run ``outer_query`` in DuckDB with the named SQL file available as the CTE ``result``."""
    return (
        connect_duckdb(data_dir)
        .sql(f"WITH result AS ({sql.build_statement(name)}) {outer_query}")
        .to_arrow_table()
    )


def _sort_table(table: pa.Table) -> pa.Table:
    sort_keys = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return table.sort_by([(name, "ascending") for name in sort_keys])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            is_equal = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, atol=1e-9
            )
        else:
            is_equal = pc.equal(actual_col, expected_col).fill_null(False).to_numpy()
        mismatches = np.flatnonzero(
            ~(
                is_equal
                | (actual_col.is_null().to_numpy() & expected_col.is_null().to_numpy())
            )
        )
        assert not len(mismatches), (
            f"{field.name} differs in {len(mismatches)} rows, first "
            f"{actual.take(mismatches[:1]).to_pylist()} instead of {expected.take(mismatches[:1]).to_pylist()}"
        )
