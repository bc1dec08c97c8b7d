"""Read a data source from its URL.

* a path, or ``file``, ``hdfs``, ``s3``, ``gs`` or ``abfss`` URL: a dataset whose format is inferred from its extension
* ``sqlite:///folder/*.db?table=sales``: a table sharded across SQLite files
* ``postgresql://host/db?table=sales`` or ``mysql://...``: a JDBC table. Other query parameters become reader options;
  set ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions`` to read it in parallel.
"""

from __future__ import annotations

from urllib.parse import parse_qsl, unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from tallylake.sources.formats import FormatOptions, detect_format, read_data
from tallylake.sources.sqlite import read_sqlite
from tallylake.storage import glob_exists

FILE_SCHEMES = {
    "",
    "file",
    "hdfs",
    "viewfs",
    "s3",
    "s3a",
    "gs",
    "abfs",
    "abfss",
    "wasb",
    "wasbs",
}
JDBC_SCHEMES = {"postgresql", "mysql"}


def source_exists(spark: SparkSession, url: str) -> bool:
    """Return whether a source's files exist. JDBC sources are assumed to exist until they are read."""
    parts = urlsplit(url)
    if parts.scheme in JDBC_SCHEMES:
        return True
    if parts.scheme != "sqlite" and parts.scheme not in FILE_SCHEMES:
        raise ValueError(f"Unsupported source scheme {parts.scheme!r}")
    return glob_exists(spark, unquote(parts.path) if parts.scheme == "sqlite" else url)


def read_source(
    spark: SparkSession,
    url: str,
    schema: str | None = None,
    options: FormatOptions = FormatOptions(),
) -> DataFrame:
    """Read a source, raising ``FileNotFoundError`` if it is missing. ``schema`` applies only to schemaless formats."""
    if not source_exists(spark, url):
        raise FileNotFoundError(f"No source at {url}")
    parts = urlsplit(url)
    if parts.scheme in JDBC_SCHEMES:
        return spark.read.format("jdbc").options(**build_jdbc_options(url)).load()
    if parts.scheme == "sqlite":
        return read_sqlite(
            spark, unquote(parts.path), _parse_query_params(url)["table"]
        )
    return read_data(
        spark, url, None if detect_format(url) == "parquet" else schema, options
    )


def build_jdbc_options(url: str) -> dict[str, str]:
    """Build reader options from a database URL. The JDBC URL omits credentials because it appears in query plans."""
    parts = urlsplit(url)
    options = _parse_query_params(url)
    options["dbtable"] = options.pop("table")
    options["url"] = (
        f"jdbc:{parts.scheme}://{parts.netloc.rpartition('@')[2]}{parts.path}"
    )
    credentials = {"user": parts.username, "password": parts.password}
    return options | {
        name: unquote(value) for name, value in credentials.items() if value
    }


def _parse_query_params(url: str) -> dict[str, str]:
    parameters = dict(parse_qsl(urlsplit(url).query))
    if "table" not in parameters:
        raise ValueError(f"A {urlsplit(url).scheme} source needs ?table=<name>")
    return parameters
