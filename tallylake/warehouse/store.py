"""A warehouse in the Spark catalog, with one schema and one storage directory per layer."""

from __future__ import annotations

import hashlib
import json
import logging
import re
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from string import Template

from pyspark import StorageLevel
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession

from tallylake.functions.sql import literal, named_columns
from tallylake.operators.relational import union_all
from tallylake.profiling.tables import ESTIMATED_SIZE_MB
from tallylake.session import create_local_df
from tallylake.sources.tables import CUSTOMERS, RAW_TABLES, SCHEMAS, table_path
from tallylake.sources.versioned import UpsertTable
from tallylake.storage import (
    qualify_path,
    add_note,
    exists,
    read_latest_metadata,
    glob_paths,
    new_folder_path,
    overwrite_parquet,
)
from tallylake.warehouse.catalog import (
    DERIVED_MODELS,
    LAYERS,
    MODELS,
    catalog_entry,
    describe_models,
)
from tallylake.warehouse.views import (
    DEFAULT_RULES,
    RAW_TABLE_BY_STAGING_MODEL,
    BusinessRules,
    render_model_sql,
)

logger = logging.getLogger(__name__)

PERSONA_SCHEMA = "customer_id bigint, period_key int, cluster_id int, assigned_at timestamp_ntz, persona string"

# Views that are one-to-one with a raw table and can reuse its row count.
_ROW_COUNT_SOURCES = {
    **RAW_TABLE_BY_STAGING_MODEL,
    "stg_customers": CUSTOMERS,
    "int_customer_analytics": CUSTOMERS,
}


@dataclass(frozen=True)
class StagedTable:
    """A table that is written but not yet published, with its write metrics, including ``row_count``."""

    table: str
    layout: dict
    measures: dict[str, int | None]


class MissingTableError(LookupError):
    """Raised when a required table or view has not been loaded or built."""


class Warehouse:
    """Manages the schemas ``<name>_raw``, ``<name>_staging``, ``<name>_intermediate`` and ``<name>_marts``.

    All tables are external, so dropping one never deletes files. Metadata for published objects is also stored
    under ``root``, so a session without a persistent metastore can restore the catalog entries.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        name: str | None = None,
        rules: BusinessRules = DEFAULT_RULES,
    ):
        self.spark = spark
        self.root = qualify_path(spark, root or new_folder_path(spark, "warehouse"))
        self.name = _validate_identifier(
            name or f"warehouse_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        self.schemas = [f"{self.name}_{layer.lower()}" for layer in LAYERS]
        self.rules = rules
        self.reports = f"{self.root}/reports"
        self.logs = f"{self.root}/logs"
        self.personas = UpsertTable(
            spark,
            f"{self.root}/personas",
            PERSONA_SCHEMA,
            ["customer_id", "period_key"],
        )
        self._schema_lock = threading.Lock()
        self._cached_views: set[str] = set()
        self._restore_catalog()

    def qualified(self, table: str) -> str:
        return f"{self.name}_{_get_layer(table)}.{table}"

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def table(self, table: str) -> DataFrame:
        if not self.has(table):
            raise MissingTableError(
                f"{table} is not in the warehouse at {self.root}; load or build it first"
            )
        return self.spark.table(self.qualified(table))

    def link_raw_tables(self, data_dir: str) -> None:
        """Register the raw tables in ``data_dir`` as external tables, without copying them."""
        for table in RAW_TABLES:
            location = qualify_path(self.spark, table_path(data_dir, table))
            if not exists(self.spark, location):
                raise FileNotFoundError(f"No table {table} in {data_dir}")
            self.publish(
                StagedTable(table, _build_table_layout(location, SCHEMAS[table]), {})
            )

    def publish_table(self, table: str, df: DataFrame) -> None:
        """Create or replace a table. Tables not listed in the model catalog default to the raw layer."""
        self.publish(self.stage(table, df))

    def stage(
        self, table: str, df: DataFrame, aggregates: Mapping[str, str] | None = None
    ) -> StagedTable:
        """Write the next version of a table and collect its row count and named ``aggregates``, evaluating ``df`` once.

        Writes alternate between two directories (blue-green). Readers see the previous version until ``publish``
        and after a failed write, and ``df`` may be derived from that version.
        """
        slot = "b" if self.has(table) and self.location(table).endswith("/a") else "a"
        location = f"{self.root}/{_get_layer(table)}/{table}/{slot}"
        partition_by = catalog_entry(table).partition_by
        metric_columns = named_columns(row_count="count(*)", **(aggregates or {}))
        layout = _build_table_layout(
            location, df.schema.toNullable().toDDL(), partition_by
        )
        if partition_by:
            # Metrics observed before a shuffle are double-counted if an executor is lost, so aggregate the files.
            overwrite_parquet(df, location, partition_by)
            metrics = self.read_layout(layout).agg(*metric_columns).first().asDict()
        else:
            observation = Observation()
            overwrite_parquet(df.observe(observation, *metric_columns), location)
            metrics = observation.get
        return StagedTable(table, layout, metrics)

    def read_layout(self, layout: dict) -> DataFrame:
        """Read the Parquet files of a staged table."""
        return self.spark.read.schema(layout["columns"]).parquet(layout["location"])

    def publish(self, staged: StagedTable) -> None:
        """Point a table at its staged files. The swap is not atomic in Spark's catalog: the table is briefly missing."""
        self._register_table(staged.table, **staged.layout)
        self._note(
            staged.table,
            {"kind": "table", "layout": staged.layout, "measures": staged.measures},
        )

    def measures(self, table: str) -> dict[str, int | None]:
        """Return the write metrics of a published table; empty for views and linked tables."""
        return read_latest_metadata(self.spark, self._notes(table)).get("measures", {})

    def location(self, table: str) -> str:
        details = json.loads(
            self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self.qualified(table)} AS JSON"
            ).collect()[0][0]
        )
        if "location" not in details:
            raise ValueError(f"{table} is a view and has no files of its own")
        return details["location"]

    def publish_view(self, model: str) -> None:
        self._register_view(model)
        self._note(model, {"kind": "view"})
        if model in self._cached_views:
            self.spark.catalog.cacheTable(self.qualified(model), StorageLevel.DISK_ONLY)

    @contextmanager
    def caching(self, view: str) -> Iterator[None]:
        """Cache ``view`` when it is published inside the block, so downstream models and tests do not recompute it.

        Caching preserves lineage, so Spark can recompute the affected partitions if an executor is lost.
        """
        self._cached_views.add(view)
        try:
            yield
        finally:
            self._cached_views.discard(view)
            self.spark.sql(f"UNCACHE TABLE IF EXISTS {self.qualified(view)}")

    def drop_derived(self) -> dict[str, str]:
        """Drop all staging, intermediate and marts objects and return each one's status: dropped, absent or failed."""
        statuses = {}
        for model in reversed(DERIVED_MODELS):
            try:
                statuses[model] = "dropped" if self.has(model) else "absent"
                self.spark.sql(
                    f"DROP {MODELS[model].materialization} IF EXISTS {self.qualified(model)}"
                )
                self._note(model, {"kind": "dropped"})
            except PySparkException:
                logger.exception("Could not drop %s", self.qualified(model))
                statuses[model] = "failed"
        return statuses

    def structure(self) -> DataFrame:
        """List every expected or published object with its description, whether it exists, and its size."""
        names = list(dict.fromkeys([*MODELS, *self._ever_published()]))
        known_sizes, size_dfs = [], []
        for name in filter(self.has, names):
            df = self.table(name)
            row_count = self.measures(_ROW_COUNT_SOURCES.get(name, name)).get(
                "row_count"
            )
            if row_count is None:
                size_columns = named_columns(
                    table_name=literal(name),
                    row_count="count(*)",
                    column_count=str(len(df.columns)),
                )
                size_dfs.append(df.agg(*size_columns))
            else:
                known_sizes.append((name, row_count, len(df.columns)))
        size_dfs.append(
            create_local_df(
                self.spark,
                known_sizes,
                "table_name string, row_count bigint, column_count int",
            )
        )
        return (
            describe_models(self.spark, names)
            .join(union_all(size_dfs), "table_name", "left")
            .select(
                "*",
                *named_columns(
                    found="row_count IS NOT NULL",
                    layer_rows="sum(row_count) OVER (PARTITION BY layer)",
                    estimated_size_mb=ESTIMATED_SIZE_MB,
                ),
            )
        )

    def _register_table(
        self, table: str, location: str, columns: str, partition_by: Sequence[str]
    ) -> None:
        """Register an external table. Partitions are recovered under a temporary name so readers never see it empty."""
        name = self._in_schema(table)
        initial_name = f"{name}__next" if partition_by else name
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {initial_name}")
        self.spark.sql(
            f"CREATE TABLE {initial_name} ({columns}) USING parquet {partition_clause} LOCATION {literal(location)}"
        )
        if partition_by:
            self.spark.catalog.recoverPartitions(initial_name)
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.sql(f"ALTER TABLE {initial_name} RENAME TO {name}")

    def _register_view(self, model: str) -> None:
        dependencies = {name: self.qualified(name) for name in MODELS[model].depends_on}
        query = Template(render_model_sql(model, self.rules)).substitute(dependencies)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._in_schema(model)} AS {query}")

    def _in_schema(self, table: str) -> str:
        layer = _get_layer(table)
        location = literal(f"{self.root}/{layer}")
        with self._schema_lock:
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.name}_{layer} LOCATION {location}"
            )
        return self.qualified(table)

    def _notes(self, table: str) -> str:
        return f"{self.root}/published/{table}"

    def _note(self, table: str, metadata: dict) -> None:
        add_note(self.spark, self._notes(table), metadata)

    def _ever_published(self) -> list[str]:
        return [
            path.rpartition("/")[2] for path in glob_paths(self.spark, self._notes("*"))
        ]

    def _restore_catalog(self) -> None:
        metadata_by_table = {
            table: read_latest_metadata(self.spark, self._notes(table))
            for table in self._ever_published()
        }
        for table, metadata in metadata_by_table.items():
            if metadata.get("kind") == "table" and not self.has(table):
                self._register_table(table, **metadata["layout"])
        for model in DERIVED_MODELS:
            if metadata_by_table.get(model) == {"kind": "view"} and not self.has(model):
                self._register_view(model)


def _build_table_layout(
    location: str, columns: str, partition_by: Sequence[str] = ()
) -> dict:
    return {"location": location, "columns": columns, "partition_by": partition_by}


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a plain schema or table name")
    return name


def _get_layer(table: str) -> str:
    return catalog_entry(_validate_identifier(table)).layer.lower()
