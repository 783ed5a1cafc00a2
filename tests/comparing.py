"""Helpers for comparing results as multisets of rows, with a floating-point tolerance."""

import math
from datetime import UTC, datetime

import duckdb
import pyarrow as pa

from earshot.sources.raw import table_path
from earshot.sources.schemas import RAW_SCHEMAS


def run_sql(sql: str, source: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in RAW_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(source, name)}'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_dicts(df) -> list[dict]:
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_dicts(selected_df)),
        key=_nulls_first_key,
    )


def collect_by_key(df, key: str) -> dict:
    rows = collect_dicts(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert list(left) == list(right)
        mismatches = {
            name: (left[name], right[name])
            for name in left
            if values_differ(left[name], right[name])
        }
        assert not mismatches, f"{mismatches} in {left}"


def assert_matches_sql(df, sql: str, source: str) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, source)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def values_differ(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return not math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left != right


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _row_sort_key(row: dict) -> tuple:
    """Return a sort key with non-float values first, so floating-point error only affects ties."""
    exact_values = [
        str(value.astimezone(UTC) if isinstance(value, datetime) else value)
        for value in row.values()
        if not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0.0:.6f}" for value in row.values() if isinstance(value, float)
    ]
