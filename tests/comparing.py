"""Helpers for comparing Spark results with expected rows and DuckDB results, ignoring row order."""

from __future__ import annotations

import io
import json
import math
import re
from contextlib import redirect_stdout
from pathlib import Path
from threading import Lock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# All threads share stdout, so only one can capture output at a time.
_capture_lock = Lock()


def records(frame: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps as timezone-aware datetimes."""
    return frame.toArrow().to_pylist()


def _row_sort_key(row: tuple) -> list:
    non_floats = [value for value in row if not isinstance(value, float)]
    return [(value is None, value) for value in non_floats]


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls last, optionally selecting only `columns`."""
    selected = frame.select(*columns) if columns else frame
    return sort_rows(tuple(record.values()) for record in records(selected))


def sort_rows(tuples) -> list[tuple]:
    return sorted(tuples, key=_row_sort_key)


def collect_as_dict(frame: DataFrame, key: str, value: str) -> dict:
    pairs = rows(frame, key, value)
    assert len(dict(pairs)) == len(pairs), f"{key} repeats"
    return dict(pairs)


def plan_of(frame: DataFrame) -> str:
    with _capture_lock, redirect_stdout(io.StringIO()) as output:
        frame.explain("formatted")
    return output.getvalue()


def get_hash_shuffles(frame):
    """Return the partitioning keys and input columns of each hash shuffle, excluding the narrow subqueries."""
    exchange_pattern = r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((.*?), \d+\)"
    main_plan = plan_of(frame).partition("===== Subqueries")[0]
    return [
        (keys, columns) for columns, keys in re.findall(exchange_pattern, main_plan)
    ]


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _values_match(column: str, actual, expected) -> bool:
    if actual == expected or actual is None or expected is None:
        return actual == expected
    if isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return column == "exif" and json.loads(actual) == json.loads(expected)


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return (
            "instant"
            if pa.types.is_timestamp(data_type) and data_type.tz
            else str(data_type)
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def assert_matches_sql(frame: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that schema and rows match the DuckDB result, ignoring EXIF JSON formatting. Return the row count."""
    actual = frame.toArrow()
    expected = run_duckdb_query(data_dir, sql)
    assert _schema_signature(actual) == _schema_signature(
        expected
    ), f"{_schema_signature(actual)} != {_schema_signature(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    results = (
        sort_rows(tuple(record.values()) for record in table.to_pylist())
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*results):
        assert all(
            map(_values_match, actual.column_names, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    return actual.num_rows
