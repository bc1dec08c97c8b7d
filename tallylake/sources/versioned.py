"""Versioned Parquet tables with idempotent writes, for jobs that may fail and be retried.

Each version is written to its own folder, followed by an empty commit marker. Readers see only committed versions,
and writing a committed version again is a no-op. A retried micro-batch or load therefore never loses or duplicates
rows, and files visible to readers are never rewritten. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    expr,
    lit,
    struct,
)
from pyspark.sql.types import IntegralType, StructType

from tallylake.functions.sql import named_columns
from tallylake.operators.skew import get_broadcast_row_limit, top_n_per_group
from tallylake.session import create_local_df
from tallylake.storage import (
    exists,
    glob_paths,
    materialize,
    overwrite_parquet,
    read_json,
    write_json,
    write_text,
)

DELETED_COLUMN = "is_deleted"
SNAPSHOT_INTERVAL = 24

IDS_PER_RANGE = 2**24
MAX_ID_RANGES = 4096

_VERSION_COLUMN = "table_version"
_COMMIT_MARKER = "_COMMITTED"
_PARTITION_INDEX_FILE = "_partitions.json"


@dataclass(frozen=True)
class DerivedPartition:
    """A partition column that is computed from other columns and hidden from the table's readers."""

    column: str
    data_type: str
    value: str


def id_range(key: str, ids_per_range: int = IDS_PER_RANGE) -> DerivedPartition:
    """Partition by ranges of consecutive ids. Ranges wrap around to cap the partition count for sparse ids."""
    return DerivedPartition(
        "id_range", "int", f"INT(pmod({key} DIV {ids_per_range}, {MAX_ID_RANGES}))"
    )


class AppendLog:
    """An append-only log of rows in numbered versions, each of which can be read independently."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self.sort_by = sort_by

    def versions(self) -> list[int]:
        markers = glob_paths(
            self.spark, f"{self.path}/{_VERSION_COLUMN}=*/{_COMMIT_MARKER}"
        )
        return sorted(
            int(marker.split("/")[-2].partition("=")[2]) for marker in markers
        )

    def has(self, version: int) -> bool:
        return exists(self.spark, f"{self.folder(version)}/{_COMMIT_MARKER}")

    def write(self, version: int, df: DataFrame) -> None:
        if not self.has(version):
            self.stage(version, df)
            self.commit(version)

    def stage(self, version: int, df: DataFrame) -> None:
        overwrite_parquet(
            df.to(self.schema),
            self.folder(version),
            self.partition_by,
            sort_by=self.sort_by,
        )

    def commit(self, version: int) -> None:
        write_text(self.spark, f"{self.folder(version)}/{_COMMIT_MARKER}", "")

    def partitions(self, version: int) -> list[str]:
        """Return a version's partition folder names, or a single empty name if the table is unpartitioned."""
        if not self.partition_by:
            return [""]
        return [
            path.rpartition("/")[2]
            for path in glob_paths(self.spark, f"{self.folder(version)}/*=*")
        ]

    def read(self, versions: Sequence[int]) -> DataFrame:
        return self.read_with_version((version, "") for version in versions).select(
            *self.schema.names
        )

    def read_with_version(
        self, version_partitions: Iterable[tuple[int, str]]
    ) -> DataFrame:
        """Read ``(version, partition)`` pairs with the version column. An empty name reads all partitions."""
        schema = StructType([*self.schema]).add(_VERSION_COLUMN, "long")
        folders = [
            f"{self.folder(version)}/{partition}"
            for version, partition in version_partitions
        ]
        if not folders:
            return create_local_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def folder(self, version: int) -> str:
        return f"{self.path}/{_VERSION_COLUMN}={version}"


class UpsertTable:
    """A merge-on-read table with the non-null primary key ``keys``, where each version stores only changed rows.

    It can be partitioned by an integer or date key column, or by a ``derived`` column. Reads merge recent changes
    into each partition's latest snapshot. Every ``snapshot_every`` versions, the changed partitions are compacted
    into a new snapshot. A row whose derived partition changes must be written with ``replace``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        snapshot_every: int = SNAPSHOT_INTERVAL,
        derived: DerivedPartition | None = None,
    ):
        self.spark = spark
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).names
        self.snapshot_every = snapshot_every
        self._derived = {derived.column: expr(derived.value)} if derived else {}
        self._address = [*keys, *self._derived]
        if derived:
            schema = f"{schema}, {derived.column} {derived.data_type}"
            partition_by = [*partition_by, derived.column]
        if len(partition_by) > 1:
            raise ValueError("A table can have only one partition column")
        self.changes = AppendLog(
            spark,
            f"{path}/changes",
            f"{schema}, {DELETED_COLUMN} boolean",
            partition_by,
            keys,
        )
        self.snapshots = AppendLog(
            spark, f"{path}/snapshots", schema, partition_by, keys
        )

    def write(self, version: int, df: DataFrame) -> None:
        """Upsert ``df``, which must have at most one row per key. Rows with ``is_deleted`` true delete their key."""
        if DELETED_COLUMN not in df.columns:
            df = df.withColumn(DELETED_COLUMN, lit(False))
        self.changes.write(version, df.withColumns(self._derived))
        index, delta_versions = self._layers(version + 1)
        if len(delta_versions) >= self.snapshot_every:
            changed_partitions = {
                partition
                for v in delta_versions
                for partition in self.changes.partitions(v)
            }
            self.snapshots.stage(
                version, self._current(version + 1, changed_partitions)
            )
            index = {
                partition: v
                for partition, v in index.items()
                if partition not in changed_partitions
            }
            index |= dict.fromkeys(self.snapshots.partitions(version), version)
            write_json(
                self.spark,
                f"{self.snapshots.folder(version)}/{_PARTITION_INDEX_FILE}",
                index,
            )
            self.snapshots.commit(version)

    def replace(self, version: int, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``, writing only the differences."""

        def to_struct(df: DataFrame, alias: str) -> DataFrame:
            typed_df = df.withColumns(self._derived).to(self.snapshots.schema)
            return typed_df.select(*self._address, struct(*self.columns).alias(alias))

        diff_df = (
            to_struct(old_df, "old")
            .join(to_struct(new_df, "new"), self._address, "outer")
            .where("NOT (old <=> new)")
        )
        changes_df = diff_df.select(
            *named_columns(row="coalesce(new, old)", **{DELETED_COLUMN: "new IS NULL"})
        )
        self.write(version, changes_df.select("row.*", DELETED_COLUMN))

    def with_stored(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Add a ``stored`` struct column holding the table's existing row for each key, or null if there is none.

        Reads only the partitions and key ranges that ``df`` covers and ranks only the row versions for its keys. Small
        key sets are broadcast to avoid shuffling the table. Keys must be unique in ``df`` and determine the partition.
        """
        if not self.changes.versions():
            row_type = StructType(
                [self.snapshots.schema[name] for name in self.columns]
            )
            return df.withColumn("stored", lit(None).cast(row_type))
        df = materialize(df)
        stored_df = self._alive(
            self._newest(self._versions_of(df.select(*self.keys), before))
        )
        return df.join(
            stored_df.select(*self.keys, struct(*self.columns).alias("stored")),
            self.keys,
            "left",
        )

    def read(self, before: int | None = None, where: str = "true") -> DataFrame:
        """Read the current rows, or the table as it was just prior to version ``before``.

        ``where`` may reference a derived partition column to enable partition pruning.
        """
        return self._current(before).where(where).select(*self.columns)

    def _current(
        self, before: int | None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        index, delta_versions = self._layers(before)
        if index:
            base_df = self._snapshots(index, partitions).drop(_VERSION_COLUMN)
        else:
            base_df, delta_versions = (
                self._alive(self.changes.read(delta_versions[:1])),
                delta_versions[1:],
            )
        if not delta_versions:
            return base_df
        changes_df = self.changes.read_with_version(
            (version, "") for version in delta_versions
        )
        latest_df = self._newest(changes_df) if len(delta_versions) > 1 else changes_df
        return base_df.join(changes_df, self._address, "anti").unionByName(
            self._alive(latest_df)
        )

    def _layers(self, before: int | None) -> tuple[dict[str, int], list[int]]:
        """Return each partition's latest snapshot version and the uncompacted versions, both prior to ``before``."""

        def get_visible_versions(log: AppendLog) -> list[int]:
            return [
                version
                for version in log.versions()
                if before is None or version < before
            ]

        latest = max(get_visible_versions(self.snapshots), default=-1)
        index = (
            read_json(
                self.spark, f"{self.snapshots.folder(latest)}/{_PARTITION_INDEX_FILE}"
            )
            if latest >= 0
            else {}
        )
        return index, [
            version
            for version in get_visible_versions(self.changes)
            if version > latest
        ]

    def _snapshots(
        self, index: dict[str, int], partitions: Collection[str] | None
    ) -> DataFrame:
        selected_partitions = index if partitions is None else index.keys() & partitions
        return self.snapshots.read_with_version(
            (index[partition], partition) for partition in selected_partitions
        )

    def _versions_of(self, keys_df: DataFrame, before: int | None) -> DataFrame:
        """Return all row versions for the given keys from the latest snapshots and subsequent changes."""
        partition_aliases = {
            column: f"_{column}_values" for column in self.changes.partition_by
        }
        integer_keys = [
            key
            for key in self.keys
            if isinstance(self.changes.schema[key].dataType, IntegralType)
        ]
        key_stats = (
            keys_df.withColumns(self._derived)
            .agg(
                count("*").alias("_rows"),
                *(
                    collect_set(column).alias(alias)
                    for column, alias in partition_aliases.items()
                ),
                *(array(F.min(key), F.max(key)).alias(key) for key in integer_keys),
            )
            .first()
        )
        partitions = {
            f"{column}={value}"
            for column, alias in partition_aliases.items()
            for value in key_stats[alias]
        }
        index, delta_versions = self._layers(before)
        versions_df = self.changes.read_with_version(
            (version, "") for version in delta_versions
        ).unionByName(
            self._snapshots(index, partitions if partition_aliases else None),
            allowMissingColumns=True,
        )
        for column, alias in partition_aliases.items():
            versions_df = versions_df.where(col(column).isin(key_stats[alias]))
        for key in integer_keys:
            versions_df = versions_df.where(col(key).between(*key_stats[key]))
        should_broadcast = key_stats["_rows"] <= get_broadcast_row_limit(self.spark)
        return versions_df.join(
            broadcast(keys_df) if should_broadcast else keys_df, self.keys, "semi"
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return top_n_per_group(
            versions_df, self._address, [desc(_VERSION_COLUMN)], 1, "_age"
        )

    def _alive(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.where(f"{DELETED_COLUMN} IS NOT TRUE").select(
            *self.snapshots.schema.names
        )
