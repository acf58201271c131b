"""Compare Spark and DuckDB results, ignoring row order and floating-point rounding error."""

from __future__ import annotations

from collections.abc import Collection
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tripmart.sql import prepend_shared_ctes


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run a self-contained SQL statement in DuckDB against a dataset's tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def run_sql_with_ctes(data_dir: str | Path, query: str) -> pa.Table:
    """Run a query that may reference the shared CTEs."""
    return run_sql(data_dir, prepend_shared_ctes(query))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    ignore: Collection[str] = (),
) -> None:
    """Assert that column names, types and rows match, comparing floats within a tolerance."""
    left, right = (_normalize_table(table, ignore) for table in (actual, expected))
    assert left.schema.names == right.schema.names
    assert left.schema.types == right.schema.types
    assert left.num_rows == right.num_rows
    for name in left.schema.names:
        if pa.types.is_floating(left[name].type):
            assert (
                left[name].is_null().equals(right[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                left[name], right[name], 1e-9, 1e-12, err_msg=name
            )
        else:
            assert left[name].equals(right[name]), f"{name} differs"


def _normalize_table(table: DataFrame | pa.Table, ignore: Collection[str]) -> pa.Table:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    columns = {}
    exact_sort_keys = []
    float_sort_keys = []
    for name in (name for name in table.schema.names if name not in ignore):
        column = table[name]
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us"))
        is_float = pa.types.is_floating(column.type)
        columns[name] = pc.add(column, 0.0) if is_float else column
        (float_sort_keys if is_float else exact_sort_keys).append((name, "ascending"))
    return pa.table(columns).sort_by(exact_sort_keys + float_sort_keys)
