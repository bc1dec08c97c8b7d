"""Datasets of binary files, written by Spark tasks and committed through a manifest.

A task writes each file to a temporary path and renames it once complete. File names and contents depend only on the
input rows, so retried and speculative tasks are idempotent. The manifest, a Parquet table with one row per file, is
published by a single rename after all tasks finish. Readers use only the manifest and never see a failed run's output.

Tasks access the folder through pyarrow, so it must be on a mounted filesystem, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallylake.sources.listing import resolve_arrow_path
from tallylake.storage import qualify_path, exists, rename

MANIFEST = "manifest.parquet"
FILE_COLUMNS = "file string, file_bytes bigint, file_sha256 string"


class AtomicShardFile:
    """A file written to a temporary path and moved to its final path only if the ``with`` block succeeds."""

    def __init__(self, folder: str, name: str) -> None:
        self.name = name
        self.size = 0
        self._files, self._folder = resolve_arrow_path(folder)
        self._temporary = f"{self._folder}/.{name}.{uuid.uuid4().hex}.open"
        self._digest = hashlib.sha256()

    def __enter__(self) -> AtomicShardFile:
        self._files.create_dir(self._folder)
        self._stream = self._files.open_output_stream(
            self._temporary, compression=None, buffer_size=2**20
        )
        return self

    def write(self, data: bytes) -> None:
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)

    def __exit__(self, error_type, *_) -> None:
        self._stream.close()
        if error_type is None:
            self._files.move(self._temporary, f"{self._folder}/{self.name}")
        else:
            with suppress(OSError):
                self._files.delete_file(self._temporary)

    def manifest_row(self, **counts: int) -> pa.RecordBatch:
        row = {
            "file": self.name,
            "file_bytes": self.size,
            "file_sha256": self._digest.hexdigest(),
            **counts,
        }
        return pa.RecordBatch.from_pylist([row])


def open_manifest_entry(folder: str, entry: dict) -> pa.NativeFile:
    """Open the file for a manifest entry, raising ``ValueError`` if its size does not match the manifest."""
    filesystem, path = resolve_arrow_path(folder)
    stream = filesystem.open_input_file(f"{path}/{entry['file']}")
    if stream.size() != entry["file_bytes"]:
        stream.close()
        raise ValueError(
            f"{entry['file']} does not have the size that the manifest gives"
        )
    return stream


def commit_files(
    df: DataFrame,
    folder: str,
    write_partition: Callable[
        [str, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]
    ],
    counts: str,
) -> DataFrame:
    """Write files with ``write_partition``, then publish the manifest rows it yields and return the manifest."""
    spark = df.sparkSession
    folder = qualify_path(spark, folder)
    staging_path = f"{folder}/.{MANIFEST}.{uuid.uuid4().hex}.open"
    manifest = df.mapInArrow(
        lambda batches: write_partition(folder, batches), f"{FILE_COLUMNS}, {counts}"
    )
    manifest.repartition(1).sortWithinPartitions("file").write.parquet(staging_path)
    rename(spark, staging_path, f"{folder}/{MANIFEST}")
    return read_manifest(spark, folder)


def require_uncommitted(spark: SparkSession, folder: str) -> None:
    if exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds a committed data set")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    if not exists(spark, f"{folder}/{MANIFEST}"):
        raise FileNotFoundError(f"{folder} holds no committed data set")
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def read_files(
    manifest: DataFrame,
    folder: str,
    read_file: Callable[[pa.NativeFile, dict], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``read_file`` with each open file and its manifest entry, using one task per file."""
    folder = qualify_path(manifest.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                with open_manifest_entry(folder, entry) as stream:
                    yield from read_file(stream, entry)

    indexed_manifest = manifest.withColumn(
        "task", expr("row_number() OVER (ORDER BY file) - 1")
    )
    return indexed_manifest.repartitionById(
        max(manifest.count(), 1), "task"
    ).mapInArrow(read_partition, schema)
