"""Read a folder of text files as a table with ``path``, ``modified_at`` and ``content`` columns."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallylake.functions.sql import literal, lookup, named_columns
from tallylake.functions.text import file_name, file_suffix
from tallylake.session import task_count
from tallylake.sources.formats import DEFAULT_FORMAT, FormatOptions
from tallylake.sources.listing import resolve_arrow_path, below, list_files
from tallylake.storage import qualify_path

# MIME types and reader formats by file extension.
CONTENT_TYPES = {
    "csv": "text/csv",
    "json": "application/json",
    "txt": "text/plain",
    "xml": "application/xml",
    "yaml": "application/x-yaml",
    "yml": "application/x-yaml",
}
DEFAULT_CONTENT_TYPE = "application/octet-stream"
READER_BY_EXTENSION = {
    "json": "json",
    "jsonl": "json",
    "ndjson": "json",
    "parquet": "parquet",
    "pqt": "parquet",
}

IS_VISIBLE = f"NOT startswith({file_name('path')}, '.')"


def read_folder(
    spark: SparkSession, folder: str, options: FormatOptions = FormatOptions()
) -> DataFrame:
    """Recursively read the non-hidden files in ``folder``, including empty ones, with paths relative to it.

    A file is hidden only if its base name starts with a dot. ``size_bytes`` is the size on disk, before any decoding.
    """
    listing = list_files(spark, folder).where(IS_VISIBLE)
    qualified_path = qualify_path(spark, folder)
    encoding = options.encoding
    compression = options.compression

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_arrow_path(qualified_path)
        for batch in batches:
            for row_index, entry in enumerate(batch.to_pylist()):
                codec = compression if entry["size_bytes"] else None
                with filesystem.open_input_stream(
                    below(root, entry["path"]), compression=codec
                ) as stream:
                    content = stream.read().decode(encoding, errors="replace")
                yield batch.slice(row_index, 1).append_column(
                    "content", pa.array([content])
                )

    return listing.repartition(task_count(spark), "path").mapInArrow(
        read_contents, f"{listing.schema.toDDL()}, content string"
    )


def inventory(files: DataFrame) -> DataFrame:
    """List the non-hidden files with their size, modification time, MIME type and reader format.

    ``files`` is either a listing from ``list_files``, in which case no file is opened, or a table of file contents.
    """
    size_expr = (
        "size_bytes"
        if "size_bytes" in files.columns
        else "BIGINT(octet_length(content))"
    )
    return files.where(IS_VISIBLE).select(
        "path",
        *named_columns(size_bytes=size_expr),
        "modified_at",
        *named_columns(
            suffix=file_suffix("path"),
            content_type=lookup("suffix", CONTENT_TYPES, literal(DEFAULT_CONTENT_TYPE)),
            read_format=lookup("suffix", READER_BY_EXTENSION, literal(DEFAULT_FORMAT)),
        ),
    )
