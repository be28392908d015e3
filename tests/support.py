"""Shared test helpers for building small input tables and comparing results within a tolerance."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from panelcast.definitions import sql_definition
from panelcast.runtime import create_local_df

_SQL_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily set Spark session config values, unsetting them on exit."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def month(year: int, month_number: int) -> date:
    """Return the first day of a month; a ``month_number`` outside 1-12 rolls over the year."""
    return date(year + (month_number - 1) // 12, (month_number - 1) % 12 + 1, 1)


def later(period: date, months: int) -> date:
    """Return the first day of the month that is ``months`` after ``period``."""
    return month(period.year, period.month + months)


def make_panel(spark: SparkSession, **series: Sequence[float | None]) -> DataFrame:
    """Build a monthly panel keyed by ``id``, starting in January 2020; None omits that month."""
    records = [
        (name, month(2020, month_number), float(value))
        for name, values in series.items()
        for month_number, value in enumerate(values, 1)
        if value is not None
    ]
    return create_local_df(spark, records, "id string, period date, quantity double")


def read_input(data_dir: str, name: str) -> pa.Table:
    """Read an input table with PyArrow, bypassing Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet")


def write_inputs(
    folder: Path, base_dir: str | None = None, **tables: pa.Table | None
) -> str:
    """Write ``tables`` to ``folder`` and symlink the rest from ``base_dir``; None omits a table."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        if table is not None:
            pq.write_table(table, folder / f"{name}.parquet")
    for path in Path(base_dir).glob("*.parquet") if base_dir else []:
        if path.stem not in tables:
            (folder / path.name).symlink_to(path)
    return str(folder)


def group_rows(records: Iterable[tuple], n_keys: int) -> dict[tuple, list[tuple]]:
    """Group rows by their first ``n_keys`` columns, dropping the keys and sorting each group."""
    groups = defaultdict(list)
    for record in records:
        groups[record[:n_keys]].append(record[n_keys:])
    return {key: sorted(group) for key, group in groups.items()}


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float values first, so floating-point error cannot change the order."""

    def row_key(record: tuple) -> list:
        ordered = sorted(
            record, key=lambda value: value is None or isinstance(value, float)
        )
        return [(type(value).__name__, _sort_key(value)) for value in ordered]

    return sorted(
        map(tuple, records), key=lambda r: (row_key(r), [value is None for value in r])
    )


def _sort_key(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    return repr(value) if value is None or isinstance(value, (list, dict)) else value


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance=1e-9
) -> None:
    """Assert that the rows are equal as multisets, comparing floats within ``tolerance``."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} differs from {expected_row}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{pattern}')"
        )
    return connection


def query_rows(data_dir: str, name: str) -> list[tuple]:
    """Run the SQL definition ``name`` in DuckDB and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql_definition(name)).fetchall()


def query_pandas(data_dir: str, name: str) -> pd.DataFrame:
    """Run the SQL definition ``name`` in DuckDB and return a pandas DataFrame."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql_definition(name))
        return pd.DataFrame(relation.fetchall(), columns=relation.columns)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def _to_spark_type(sql_type: str) -> str:
    if sql_type.endswith("[]"):
        return f"array<{_to_spark_type(sql_type[:-2])}>"
    return _SQL_TYPES.get(sql_type, sql_type.lower())


def assert_matches_sql_definition(df: DataFrame, data_dir: str, name: str) -> None:
    """Assert that ``df`` has the same schema and rows as the SQL definition ``name``."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql_definition(name))
        types = [_to_spark_type(str(sql_type)) for sql_type in relation.types]
        assert df.dtypes == list(zip(relation.columns, types))
        assert_same_rows(rows(df), relation.fetchall())
