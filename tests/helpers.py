"""Test helpers for comparing results and injecting job failures."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest

from porchlight.sources import batches


def open_tables(data_dir):
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def frozen(value):
    """Recursively convert dicts and lists to tuples so that the value is hashable."""
    if isinstance(value, dict):
        return tuple(map(frozen, value.values()))
    return tuple(map(frozen, value)) if isinstance(value, (list, tuple)) else value


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order but counting duplicates."""
    actual = Counter(map(frozen, actual))
    expected = Counter(map(frozen, expected))
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def assert_matches_sql(actual_df, connection, sql):
    """Assert that the DataFrame has the same columns (in order) and rows as the SQL query result."""
    expected = connection.sql(sql).to_arrow_table()
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df.toArrow().to_pylist(), expected.to_pylist())


def column(df, name):
    """Collect one column's values as a sorted list."""
    return sorted(row[name] for row in df.collect())


@contextmanager
def stopping_at(folder):
    """Fail the job after it writes a batch's files to ``folder`` but before it commits the batch."""
    original_create_json = batches.create_json

    def failing_create_json(spark, location, content):
        if folder in location.split("/")[-4:-2]:
            raise InterruptedError(location)
        original_create_json(spark, location, content)

    with patch.object(batches, "create_json", failing_create_json), pytest.raises(
        InterruptedError
    ):
        yield
