"""Distributed file listing and access on the executors, so paths are never collected to the driver.

Tasks use Arrow file systems, which support mounted folders, HDFS, S3, Azure and Google Cloud Storage. Unlike Spark's
built-in file sources, they include hidden and empty files.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from tallylake.functions.times import EPOCH, MICROSECOND
from tallylake.operators.relational import union_all
from tallylake.session import create_local_df, task_count
from tallylake.storage import qualify_path, exists, materialize

_ENTRY_SCHEMA = "path string, is_folder boolean, size_bytes bigint, micros bigint"

# Used to tokenize a glob pattern and translate its wildcards to regular expressions.
_GLOB_TOKEN_PATTERN = re.compile(r"\\.|\[[^\]]+]|.", re.DOTALL)
_WILDCARD_TO_REGEX = {"*": "[^/]*", "?": "[^/]"}
_BRACE_GROUP_PATTERN = re.compile(r"(?<!\\)\{([^{}]*)}")


def resolve_arrow_path(location: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and the path within it."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", location), safe=":/@"))


def below(root: str, relative_path: str) -> str:
    return f"{root}/{relative_path}" if relative_path else root


def list_files(
    spark: SparkSession, location: str, folder_filter: Column | None = None
) -> DataFrame:
    """List the ``path``, ``size_bytes`` and ``modified_at`` of all files under a folder, breadth-first.

    Paths are relative to ``location``. If ``location`` is a file, it is listed with an empty path. ``folder_filter``
    is a predicate on ``path`` that selects the subfolders to traverse; by default all are traversed.
    """
    if not exists(spark, location):
        raise FileNotFoundError(f"{location} does not exist")
    location = qualify_path(spark, location)

    def list_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_arrow_path(location)
        for path in (
            below(root, relative_path)
            for batch in batches
            for relative_path in batch["path"].to_pylist()
        ):
            file_info = fs.get_file_info(path)
            entries = [
                {
                    "path": entry.path[len(root) :].lstrip("/"),
                    "is_folder": not entry.is_file,
                    "size_bytes": entry.size or 0,
                    "micros": (entry.mtime_ns or 0) // 1000,
                }
                for entry in (
                    [file_info]
                    if file_info.is_file
                    else fs.get_file_info(FileSelector(path))
                )
                if entry.type in (FileType.File, FileType.Directory)
            ]
            if entries:
                yield pa.RecordBatch.from_pylist(entries)

    levels = []
    folders_df = create_local_df(spark, [("",)], "path string")
    folder_count = 1
    while folder_count:
        partitioned_df = (
            folders_df.repartition(min(folder_count, task_count(spark)), "path")
            if levels
            else folders_df
        )
        levels.append(materialize(partitioned_df.mapInArrow(list_level, _ENTRY_SCHEMA)))
        folders_df = (
            levels[-1]
            .where("is_folder")
            .where("true" if folder_filter is None else folder_filter)
            .select("path")
        )
        folder_count = folders_df.count()
    modified_at_expr = f"{EPOCH} + {MICROSECOND} * micros AS modified_at"
    return (
        union_all(levels)
        .where("NOT is_folder")
        .selectExpr("path", "size_bytes", modified_at_expr)
    )


def _expand_braces(glob: str) -> set[str]:
    match = _BRACE_GROUP_PATTERN.search(glob)
    if not match:
        return {glob}
    expanded_globs = (
        glob[: match.start()] + choice + glob[match.end() :]
        for choice in match[1].split(",")
    )
    return set().union(*map(_expand_braces, expanded_globs))


def _path_matches(globs: Iterable[str]) -> Column:
    def to_regex(token: str) -> str:
        return (
            token.replace("[!", "[^", 1)
            if len(token) > 2
            else _WILDCARD_TO_REGEX.get(token, re.escape(token[-1]))
        )

    alternatives = "|".join(
        "".join(map(to_regex, _GLOB_TOKEN_PATTERN.findall(glob)))
        for glob in sorted(globs)
    )
    return col("path").rlike(rf"\A(?:{alternatives})\z")


def list_matching_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the fully qualified ``path`` of each file matching a Hadoop glob pattern. The result may be empty."""
    qualified_pattern = qualify_path(spark, pattern)
    root = re.match(r"[^*?\[{\\]*/", qualified_pattern)[0]
    if not exists(spark, root):
        return create_local_df(spark, [], "path string")
    globs = _expand_braces(qualified_pattern.removeprefix(root))
    folder_globs = {
        glob[: slash.start()] for glob in globs for slash in re.finditer("/", glob)
    }
    matched_df = list_files(spark, root, _path_matches(folder_globs)).where(
        _path_matches(globs)
    )
    return matched_df.select(concat(lit(root), "path").alias("path"))
