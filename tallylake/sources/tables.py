"""Input table schemas and readers. Each table is a file or folder named ``<name>.parquet`` in the data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.storage import exists

CUSTOMERS = "raw_customer"
SALES = "raw_sales_quantity"
FOC = "raw_free_of_charge_quantity"
RAW_TABLES = (CUSTOMERS, SALES, FOC)

# Grain of both quantity tables as declared by the source systems: one row per combination of these columns.
DECLARED_GRAIN = ("customer_id", "year", "month", "material_code")

SCHEMAS = {
    CUSTOMERS: "customer_id bigint, first_name string, last_name string, company string, country string, email string",
    SALES: """
        transaction_id bigint, customer_id bigint, year bigint, month bigint, material_code string,
        quantity bigint, loaded_at timestamp_ntz""",
    FOC: """
        foc_id bigint, customer_id bigint, year bigint, month bigint, material_code string,
        quantity_foc bigint, loaded_at timestamp_ntz""",
    "cluster_history": "customer_id bigint, period_key int, cluster_id int, assigned_at timestamp_ntz",
    "stored_files": "path string, modified_at timestamp_ntz, content string",
    "run_logs": "line_id bigint, line string",
    "metric_points": """
        point_id bigint, worker_id bigint, metric_name string, metric_type string, unit string,
        ts timestamp_ntz, value double, tags map<string, string>""",
    "alert_rules": """
        rule_id string, metric_name string, comparison string, threshold double, severity string,
        evaluation_period int, datapoints_to_alarm int, enabled boolean""",
    "alert_acks": """
        ack_id bigint, rule_id string, worker_id bigint, acknowledged_at timestamp_ntz, acknowledged_by string""",
    "worker_checks": """
        check_id bigint, worker_id bigint, ts timestamp_ntz, worker_type string, weight int, status string,
        passed boolean, cpu_usage double, memory_usage double, uptime_seconds bigint, current_tasks int""",
    "trace_spans": """
        span_id bigint, trace_id bigint, parent_span_id bigint, operation_name string, service_name string,
        start_time timestamp_ntz, end_time timestamp_ntz, tags map<string, string>,
        logs array<struct<ts: timestamp_ntz, level: string, message: string>>""",
    "queue_events": """
        event_id bigint, message_id bigint, queue_name string, event_type string, ts timestamp_ntz,
        priority int, body string, error_message string""",
    "request_log": """
        request_id bigint, client_id bigint, worker_id bigint, ts timestamp_ntz, url_path string,
        response_ms bigint, status_code int""",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema from its files if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema stored in its files, for jobs that inspect the actual columns and types."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 64 * 2**30
) -> DataFrame:
    """Read a table as a file stream, picking up existing and newly added files regardless of age."""
    if not exists(spark, table_path(data_dir, name)):
        raise FileNotFoundError(f"No table {name} in {data_dir}")
    # By default Spark ignores files over a week older than the newest one it has seen, which would skip backfills.
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    )
    # The file stream source rejects a literal path to a single file, but accepts a glob that matches it.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
