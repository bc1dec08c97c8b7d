"""Test helpers for comparing results and creating small tables."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import zip_longest
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.crosscheck import crosscheck_sql
from tallylake.operators.skew import BLOCK_ROWS_SETTING, BROADCAST_ROWS_SETTING
from tallylake.sources.tables import SCHEMAS

START = datetime(2025, 3, 1)

# Lower the thresholds so small groups exceed the per-task row limit and small tables exceed the broadcast limit.
TINY_BLOCKS = {BLOCK_ROWS_SETTING: "12", BROADCAST_ROWS_SETTING: "1"}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def get_test_data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_duckdb(sql: str, data_dir: str | Path) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def expected(name: str, data_dir: str | Path) -> list[dict]:
    """Run the named cross-check query in DuckDB and return its rows."""
    return run_duckdb(crosscheck_sql(name), data_dir)


def as_dicts(rows: DataFrame | Iterable[Mapping]) -> list[dict]:
    return (
        [row.asDict(recursive=True) for row in rows.collect()]
        if isinstance(rows, DataFrame)
        else list(rows)
    )


def _sort_key(row: Mapping) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_float_keys = [repr(value) for value in values if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.5e}" for value in values if isinstance(value, float)
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(left)
            and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual_rows: DataFrame | Iterable[Mapping],
    expected_rows: DataFrame | Iterable[Mapping],
) -> None:
    """Assert that rows and column names match, ignoring order and comparing floats with a 1e-9 tolerance."""
    actual_rows, expected_rows = sorted(as_dicts(actual_rows), key=_sort_key), sorted(
        as_dicts(expected_rows), key=_sort_key
    )
    differences = [
        (left, right)
        for left, right in zip_longest(actual_rows, expected_rows, fillvalue={})
        if left.keys() != right.keys()
        or not all(_values_equal(left[name], right[name]) for name in left)
    ]
    assert (
        not differences
    ), f"{len(actual_rows)} rows found, {len(expected_rows)} wanted; first difference: {differences[0]}"


def make_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling omitted columns with nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    )


def make_df(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])


def add_rows(data_dir: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Append rows to a table in `data_dir` as a new Parquet part file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )
