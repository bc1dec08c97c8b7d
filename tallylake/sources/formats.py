"""Read and write datasets, inferring the format from the file extension."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct, to_json
from pyspark.sql.types import StringType, StructType

from tallylake.functions.sql import quoted

# Formats by file extension; any other extension defaults to CSV.
FORMAT_BY_EXTENSION = {
    "tsv": "tsv",
    "json": "json",
    "jsonl": "jsonl",
    "ndjson": "jsonl",
    "parquet": "parquet",
    "pqt": "parquet",
}
DEFAULT_FORMAT = "csv"

JSON_ARRAY_BYTES = 32 * 2**20

# Spark's default timestamp formats truncate to milliseconds.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class FormatOptions:
    """Text file format options. ``separator`` defaults to a tab for TSV and a comma otherwise.

    Disable ``quoted_line_breaks`` for delimited files without multiline fields so Spark can split a large file across tasks.
    """

    encoding: str = "UTF-8"
    separator: str | None = None
    quote: str = '"'
    header: bool = True
    compression: str | None = None
    quoted_line_breaks: bool = True

    def separator_for(self, file_format: str) -> str:
        return self.separator or ("\t" if file_format == "tsv" else ",")

    def delimited(self, file_format: str) -> dict[str, object]:
        """Return reader and writer options that escape quotes by doubling and preserve whitespace, backslashes and NUL."""
        return {
            "sep": self.separator_for(file_format),
            "quote": self.quote,
            "escape": self.quote,
            "charToEscapeQuoteEscaping": self.quote,
            "header": self.header,
            "encoding": self.encoding,
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


def detect_format(path: str) -> str:
    """Infer the format from the extension: csv, tsv, json (arrays of records), jsonl (one record per line) or parquet."""
    _, dot, extension = path.rstrip("/").rpartition("/")[2].rpartition(".")
    return (
        FORMAT_BY_EXTENSION.get(extension.lower(), DEFAULT_FORMAT)
        if dot
        else DEFAULT_FORMAT
    )


def read_data(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    options: FormatOptions = FormatOptions(),
) -> DataFrame:
    """Read a file or a folder of part files. If no schema is given, text formats are scanned once to infer it.

    Records that do not match the schema raise an error; use ``tallylake.feeds`` for files that may have malformed records.
    """
    file_format = detect_format(path)
    reader = spark.read.schema(schema) if schema else spark.read
    if file_format == "parquet":
        return reader.parquet(path)
    if file_format in ("json", "jsonl"):
        return reader.json(
            path,
            multiLine=file_format == "json",
            encoding=options.encoding,
            mode="FAILFAST",
        )
    df = reader.options(**options.delimited(file_format)).csv(
        path,
        multiLine=options.quoted_line_breaks,
        inferSchema=not schema,
        enforceSchema=False,
        mode="FAILFAST",
    )
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: expr(f"nullif({quoted(name)}, '')") for name in string_columns}
    )


def write_data(
    df: DataFrame, folder: str, name: str, options: FormatOptions = FormatOptions()
) -> str:
    """Overwrite the dataset ``name`` in ``folder`` with a folder of part files, and return its path."""
    path = f"{folder}/{name}"
    file_format = detect_format(name)
    writer = (_to_json_arrays(df) if file_format == "json" else df).write.mode(
        "overwrite"
    )
    if file_format == "parquet":
        writer.parquet(path, compression=options.compression or "snappy")
    elif file_format == "json":
        if options.encoding.upper() != "UTF-8":
            raise ValueError("JSON arrays are written in UTF-8 only")
        writer.option("maxRecordsPerFile", 1).text(
            path, compression=options.compression
        )
    elif file_format == "jsonl":
        writer.options(**_TIMESTAMP_FORMAT_OPTIONS).json(
            path, compression=options.compression, encoding=options.encoding
        )
    else:
        writer.options(
            **options.delimited(file_format), **_TIMESTAMP_FORMAT_OPTIONS
        ).csv(path, compression=options.compression)
    return path


def _to_json_arrays(df: DataFrame) -> DataFrame:
    """Serialize records into JSON arrays, one array per row. Arrays are kept small because each must fit in a reader's memory."""

    def chunk_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build_array_batch(records: list[str]) -> pa.RecordBatch:
            return pa.record_batch({"json": ["[" + ",\n".join(records) + "]"]})

        records, buffered_bytes = [], 0
        for batch in batches:
            if buffered_bytes >= JSON_ARRAY_BYTES:
                yield build_array_batch(records)
                records, buffered_bytes = [], 0
            records += batch["json"].to_pylist()
            buffered_bytes += batch.nbytes
        yield build_array_batch(records)

    return df.select(
        to_json(struct("*"), _TIMESTAMP_FORMAT_OPTIONS).alias("json")
    ).mapInArrow(chunk_records, "json string")
