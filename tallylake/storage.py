"""Shared storage helpers for intermediate results, output tables and small JSON documents.

All I/O goes through Spark's Hadoop file system layer, so any scheme the cluster supports works. Intermediate
results are stored as Parquet under ``spark.checkpoint.dir``, so they survive executor loss.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the process-wide temporary folder, created on first use and removed on exit."""
    return tempfile.TemporaryDirectory(prefix="tallylake-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark is running in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _get_local_temp_folder().name


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder. Jobs use this when no output path is given."""
    return f"{_scratch_folder.get() or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


class ManagedFolder:
    """A folder created by the library, which must not already exist. The library only deletes managed folders."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        fs.mkdirs(hadoop_path)

    def remove(self, child: str = "") -> None:
        """Recursively delete the folder, or only ``child`` if given."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, f"{self.path}/{child}")
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store intermediate results in a temporary folder that is deleted when the context exits.

    DataFrames created inside the context must not be used after it exits.
    """
    folder = ManagedFolder(spark, new_folder_path(spark, "scratch"))
    token = _scratch_folder.set(folder.path)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        folder.remove()


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, computing it once and truncating its lineage.

    Unlike a cache or an RDD checkpoint, the Parquet copy has accurate size statistics, supports column pruning and
    can be counted from footer metadata.
    """
    path = new_folder_path(frame.sparkSession, "step")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_table(
    frame: DataFrame,
    folder: str | None,
    name: str,
    partition_by: Sequence[str] = (),
    rebalance: bool = True,
) -> DataFrame:
    """Overwrite the Parquet table ``name`` in ``folder`` (a new folder if none is given) and read it back.

    Disable ``rebalance`` to avoid a shuffle when there are only a few partitions.
    """
    spark = frame.sparkSession
    path = f"{folder or new_folder_path(spark, 'output')}/{name}.parquet"
    overwrite_parquet(frame, path, partition_by, rebalance)
    return spark.read.schema(frame.schema).parquet(path).to(frame.schema.toNullable())


def overwrite_parquet(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    rebalance: bool = True,
    sort_by: Sequence[str] = (),
) -> None:
    """Write a DataFrame as Parquet, overwriting ``path``.

    Rebalancing writes one file per small partition and splits large partitions across tasks. Rows within each file
    are sorted by ``sort_by``, so filters on those columns can skip row groups and pages.
    """
    df = frame.hint("rebalance", *partition_by) if partition_by and rebalance else frame
    df = (
        df.sortWithinPartitions(*dict.fromkeys([*partition_by, *sort_by]))
        if sort_by
        else df
    )
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a fully written file or folder to ``target``, which must not already exist."""
    fs, path = _resolve_hadoop_path(spark, target)
    if fs.exists(path):
        raise FileExistsError(target)
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], path):
        raise OSError(f"Could not rename {source} to {target}")


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths matching a glob pattern."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a single small UTF-8 text file."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_json(spark: SparkSession, location: str, document: Any) -> None:
    """Write a document, such as a report or a model, as a single JSON file."""
    write_text(
        spark, location, json.dumps(document, indent=2, ensure_ascii=False, default=str)
    )


def read_json(spark: SparkSession, location: str) -> Any:
    fs, path = _resolve_hadoop_path(spark, location)
    if not fs.exists(path):
        raise FileNotFoundError(location)
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def add_note(spark: SparkSession, folder: str, metadata: dict) -> None:
    """Write metadata to the next numbered JSON file in ``folder``, so a crash cannot corrupt the previous version."""
    write_json(
        spark,
        f"{folder}/{len(glob_paths(spark, f'{folder}/*.json')):08}.json",
        metadata,
    )


def read_latest_metadata(spark: SparkSession, folder: str) -> dict:
    """Read the latest fully written metadata file, or return an empty dict if there is none."""
    for path in reversed(glob_paths(spark, f"{folder}/*.json")):
        with suppress(ValueError):
            return read_json(spark, path)
    return {}
