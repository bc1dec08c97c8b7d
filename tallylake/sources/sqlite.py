"""Parallel table extraction from SQLite files, without a JDBC jar or a server.

Files on a file system mounted on the executors are read in rowid ranges, so a large file is split across tasks.
Files on other storage are loaded by Spark and opened in memory, one per task, with a limit of 2 GB each.
"""

from __future__ import annotations

import sqlite3
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.functions.sql import quoted
from tallylake.session import task_count
from tallylake.sources.listing import list_matching_files
from tallylake.storage import qualify_path, glob_exists, materialize

ROWS_PER_TASK = 1_000_000
ROWS_PER_FETCH = 20_000

# Maps substrings of a declared SQLite type to Spark types. Order matters: the first matching key is used.
SQLITE_TO_SPARK_TYPES = {
    "INT": "bigint",
    "CHAR": "string",
    "CLOB": "string",
    "TEXT": "string",
    "BLOB": "binary",
    "BOOL": "boolean",
    "TIMESTAMP": "timestamp_ntz",
    "DATETIME": "timestamp_ntz",
    "DATE": "date",
    "REAL": "double",
    "FLOA": "double",
    "DOUB": "double",
    "NUMERIC": "double",
    "DECIMAL": "double",
}

_ROW_RANGE_SCHEMA = "path string, declared string, first_row bigint, last_row bigint"
_MAX_ROW_ID = 2**63 - 1


def read_sqlite(
    spark: SparkSession, pattern: str, table: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Read ``table`` from all SQLite files matching a glob pattern, using the schema declared in the files.

    Raises ``FileNotFoundError`` if no file matches or any file is missing the table.
    """
    is_mounted = qualify_path(spark, pattern).startswith("file:")
    if is_mounted:
        files_df = list_matching_files(spark, pattern).repartition(
            task_count(spark), "path"
        )
    elif not glob_exists(spark, pattern):
        raise FileNotFoundError(f"No SQLite file matches {pattern}")
    else:
        files_df = (
            spark.read.format("binaryFile").load(pattern).select("path", "content")
        )

    ranges_df = materialize(_plan_ranges(files_df, table, rows_per_task))
    schemas = (
        ranges_df.groupBy("declared")
        .agg({"path": "min", "*": "count"})
        .orderBy("declared")
        .take(2)
    )
    if not schemas:
        raise FileNotFoundError(f"No SQLite file matches {pattern}")
    if schemas[0].declared is None:
        raise FileNotFoundError(f"No table {table} in {schemas[0]['min(path)']}")
    if len(schemas) > 1:
        raise ValueError(
            f"Table {table} differs between {schemas[0]['min(path)']} and {schemas[1]['min(path)']}"
        )
    splits_df = (
        ranges_df.repartition(schemas[0]["count(1)"]) if is_mounted else files_df
    )
    return _read_ranges(splits_df, table, StructType.fromDDL(schemas[0].declared))


def _connect(file: dict) -> closing[sqlite3.Connection]:
    if "content" not in file:
        return closing(
            sqlite3.connect(
                f"{Path(file['path'].removeprefix('file:')).as_uri()}?mode=ro", uri=True
            )
        )
    connection = sqlite3.connect(":memory:")
    connection.deserialize(file["content"])
    return closing(connection)


def _read_declared_schema(connection: sqlite3.Connection, table: str) -> str | None:
    def to_spark_type(sqlite_type: str) -> str:
        return next(
            (
                dtype
                for token, dtype in SQLITE_TO_SPARK_TYPES.items()
                if token in sqlite_type.upper()
            ),
            "string",
        )

    columns = connection.execute(
        "SELECT name, type FROM pragma_table_info(?)", (table,)
    )
    return (
        ", ".join(
            f"{quoted(name)} {to_spark_type(sqlite_type)}"
            for name, sqlite_type in columns
        )
        or None
    )


def _compute_row_ranges(
    connection: sqlite3.Connection, table: str, size: int
) -> list[tuple[int | None, int | None]]:
    """Return rowid ranges of ``size`` rows, even for sparse rowids, or one unbounded range if there is no rowid."""
    next_start_query = f"SELECT rowid FROM {quoted(table)} WHERE rowid >= ? ORDER BY rowid LIMIT 1 OFFSET ?"
    table_info = connection.execute(
        "SELECT type, wr FROM pragma_table_list(?)", (table,)
    ).fetchone()
    if table_info != ("table", 0):
        return [(None, None)]
    starts = [-_MAX_ROW_ID - 1]
    while boundary_row := connection.execute(
        next_start_query, (starts[-1], size)
    ).fetchone():
        starts.append(boundary_row[0])
    return list(zip(starts, [start - 1 for start in starts[1:]] + [_MAX_ROW_ID]))


def _plan_ranges(files_df: DataFrame, table: str, size: int) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(_ROW_RANGE_SCHEMA))

    def plan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            with _connect(file) as connection:
                schema_ddl = _read_declared_schema(connection, table)
                rows = [
                    (file["path"], schema_ddl, *bounds)
                    for bounds in _compute_row_ranges(connection, table, size)
                ]
            yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    return files_df.mapInArrow(plan_splits, _ROW_RANGE_SCHEMA)


def _to_arrow_array(values: tuple, kind: pa.DataType) -> pa.Array:
    """Cast values to ``kind``, raising on unsafe casts. SQLite stores timestamps as text and booleans as integers."""
    return pa.array(values).cast(kind, safe=True)


def _read_ranges(splits_df: DataFrame, table: str, schema: StructType) -> DataFrame:
    pa_schema = to_arrow_schema(schema)
    query = f"SELECT {', '.join(map(quoted, schema.names))} FROM {quoted(table)}"

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            with _connect(split) as connection:
                if split.get("first_row") is None:
                    cursor = connection.execute(query)
                else:
                    cursor = connection.execute(
                        f"{query} WHERE rowid BETWEEN :first_row AND :last_row", split
                    )
                while rows := cursor.fetchmany(ROWS_PER_FETCH):
                    yield pa.record_batch(
                        list(map(_to_arrow_array, zip(*rows), pa_schema.types)),
                        schema=pa_schema,
                    )

    return splits_df.mapInArrow(read_splits, schema)
