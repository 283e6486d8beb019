"""Helpers for collecting results and comparing them regardless of row order."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_TOLERANCE = 1e-9


def collect_rows(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect a small DataFrame as dictionaries, with timestamps in UTC."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Collect columns of a small DataFrame as sorted tuples, or as sorted values for a single column."""
    rows = [tuple(row.values()) for row in collect_rows(df.select(*columns), *columns)]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[dict]
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within a tolerance."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    if isinstance(expected, list):
        assert all(set(row) == set(schema.names) for row in expected[:1]), (
            schema.names,
            expected[0],
        )
        expected = pa.Table.from_pylist(expected, schema)
    assert actual.column_names == expected.column_names

    exact_cols = [
        field.name
        for field in schema
        if not pa.types.is_floating(field.type) and not pa.types.is_nested(field.type)
    ]
    float_cols = [field.name for field in schema if pa.types.is_floating(field.type)]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = (
        table.cast(schema).sort_by(sort_keys) for table in (actual, expected)
    )

    min_rows = min(len(actual), len(expected))
    mismatches = np.zeros(min_rows, dtype=bool)
    for name in schema.names:
        left, right = actual[name][:min_rows], expected[name][:min_rows]
        if name in float_cols:
            mismatches |= ~np.isclose(
                left.to_numpy(),
                right.to_numpy(),
                _TOLERANCE,
                _TOLERANCE,
                equal_nan=True,
            )
            mismatches |= left.is_null().to_numpy() != right.is_null().to_numpy()
        elif not left.equals(right):
            mismatches |= [
                a != b for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True)
            ]
    first_diff = int(mismatches.argmax()) if mismatches.any() else min_rows
    assert first_diff == len(actual) == len(expected), (
        f"{len(actual)} rows against {len(expected)} expected; the first to differ:\n"
        f"  actual   {actual.slice(first_diff, 1).to_pylist()}\n  expected {expected.slice(first_diff, 1).to_pylist()}"
    )
