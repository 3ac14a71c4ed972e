"""Test helpers for writing input tables and comparing rows."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from trawline.sources.schemas import get_schema

START_TIME = datetime(2024, 1, 16, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after the default `as_of`."""
    return START_TIME + timedelta(seconds=seconds)


def write_file(path: Path, table: str, rows: Iterable[dict]) -> None:
    """Write rows to Parquet using an input table's schema; missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(get_schema(table))), path
    )


def write_tables(directory: Path, **tables: Iterable[dict]) -> str:
    """Write input tables to a directory and return its path."""
    for name, rows in tables.items():
        write_file(directory / f"{name}.parquet", name, rows)
    return str(directory)


def plain(value):
    """Normalize a value for comparison: structs and arrays to tuples, timestamps to UTC."""
    if isinstance(value, dict):
        return plain(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(plain, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    """Return normalized rows sorted by non-float columns, so rounding does not affect the order."""
    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(plain, collected),
        key=lambda row: repr([v for v in row if not isinstance(v, float)]),
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, with a relative tolerance of 1e-9 for floats."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row)
        for a, b in zip(actual_row, expected_row):
            is_close = (
                isinstance(a, float)
                and b is not None
                and math.isclose(a, b, rel_tol=1e-9)
            )
            if not is_close and a != b:
                raise AssertionError(
                    f"{a!r:.400} is not {b!r:.400}\nin {actual_row!r:.300}\nvs {expected_row!r:.300}"
                )
    assert len(actual) == len(expected)
