"""Assertion helpers for comparing results regardless of row order."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def collect_rows(result):
    """Collect a DataFrame or Arrow table as tuples, with timezone-aware timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [tuple(row.values()) for row in table.to_pylist()]


def _to_multiset(rows):
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def assert_columns(result, expected_ddl):
    """Assert that column names, types and order match the DDL schema exactly."""
    assert result.dtypes == [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(expected_ddl)
    ]


def assert_same_rows(result, expected):
    """Assert that the result contains exactly the expected rows, in any order."""
    actual_counts = _to_multiset(collect_rows(result))
    expected_counts = _to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:3]}\nmissing: {missing[:3]}"


def assert_one_allowed_row_per_key(result, allowed_rows):
    """Assert that the result contains exactly one allowed row per key (the first two columns)."""
    actual_rows, allowed_rows = collect_rows(result), set(allowed_rows)
    assert set(actual_rows) <= allowed_rows
    assert sorted(row[:2] for row in actual_rows) == sorted(
        {allowed[:2] for allowed in allowed_rows}
    )
