"""Helpers for comparing Spark results with expected rows and DuckDB results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime, timezone
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tarnflow.plans.statements import build_statement


def plain(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return bytes(value) if isinstance(value, bytearray) else value


def _sort_key(row: tuple) -> list[str]:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys + [
        f"{value + 0.0:.7e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return (
            math.isnan(found)
            and math.isnan(expected)
            or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
        )
    return found == expected


def _normalize_rows(rows: DataFrame | Iterable) -> list[tuple]:
    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted((tuple(map(plain, row)) for row in collected_rows), key=_sort_key)


def assert_rows_equal(
    found: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and comparing floats with a tolerance."""
    found = _normalize_rows(found)
    expected = _normalize_rows(expected)
    for found_row, expected_row in zip(found, expected):
        assert len(found_row) == len(expected_row) and all(
            map(_values_match, found_row, expected_row)
        ), f"found {found_row}, expected {expected_row}"
    assert len(found) == len(
        expected
    ), f"found {len(found)} rows, expected {len(expected)}"


@cache
def connect(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in data_dir.glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def stated(data_dir: Path, name: str) -> duckdb.DuckDBPyRelation:
    return connect(data_dir).sql(build_statement(name))
