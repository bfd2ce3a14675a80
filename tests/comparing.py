"""Helpers for comparing a DataFrame with another DataFrame or a reference SQL result."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB with a view for each Parquet table it references in `data_dir`."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                pattern = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{pattern}'")
        return conn.sql(statement).to_arrow_table()


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples. Unlike `collect`, this preserves timestamp time zones."""
    return list(zip(*(column.to_pylist() for column in _to_arrow(data).columns)))


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    assert Counter(collect_tuples(actual)) == Counter(expected)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring order and comparing floats within a tolerance."""
    actual_table, expected = _to_arrow(actual), _to_arrow(expected)
    assert _get_column_types(actual_table) == _get_column_types(expected)
    assert actual_table.num_rows == expected.num_rows
    sort_cols = sorted(
        actual_table.column_names,
        key=lambda name: pa.types.is_floating(actual_table[name].type),
    )
    actual_table, expected = (
        table.sort_by([(name, "ascending") for name in sort_cols])
        for table in (actual_table, expected)
    )
    for name in sort_cols:
        left, right = actual_table[name], expected[name].cast(actual_table[name].type)
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), f"nulls of {name}"
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-11, err_msg=name
            )
        elif not left.equals(right):
            mismatch_index = next(
                i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]
            )
            assert (
                actual_table.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            ), name


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data if isinstance(data, pa.Table) else data.toArrow()


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {
        field.name: str(field.type).removeprefix("large_").partition("[")[0]
        for field in table.schema
    }
