"""Structured event logging for this library's runs, in the format that ``tallylake.observability.logs`` analyses."""

from __future__ import annotations

import json
import threading
import time
import traceback
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from tallylake import __version__
from tallylake.functions.times import utc_now
from tallylake.storage import write_text


@dataclass(frozen=True)
class RunContext:
    """Metadata attached to every event of a run."""

    environment: str = "production"
    user: str = "system"
    application: str = "tallylake"
    version: str = __version__


class RunLog:
    """JSON Lines event log for one run. As a context manager it logs the run's start and end; set ``success`` to
    False to report a failure that raised no exception.

    A resumed run keeps its ``run_id`` and gets a new correlation id and file.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        component: str,
        run_id: str | None = None,
        context: RunContext = RunContext(),
    ):
        correlation_id = uuid.uuid4().hex[:12]
        self.run_id = run_id or f"run_{utc_now():%Y%m%d_%H%M%S}_{correlation_id[:6]}"
        self.success = True
        self._spark = spark
        self._path = f"{folder}/{self.run_id}-{correlation_id}.jsonl"
        self._context = {
            "component": component,
            "run_id": self.run_id,
            "correlation_id": correlation_id,
            **asdict(context),
        }
        self._lines: list[str] = []
        self._lock = threading.Lock()

    def __enter__(self) -> RunLog:
        self.event("run_start")
        self.flush()
        return self

    def __exit__(self, error_type, error, error_traceback) -> None:
        self.event("run_end", success=self.success and error is None)
        self.flush()

    def event(self, event_type: str, level: str = "info", **fields: object) -> None:
        timestamp = f"{utc_now():%Y-%m-%dT%H:%M:%S.%f}Z"
        event = {
            "timestamp": timestamp,
            "level": level,
            "event_type": event_type,
            **self._context,
            **fields,
        }
        with self._lock:
            self._lines.append(json.dumps(event, default=str) + "\n")

    def flush(self) -> None:
        """Overwrite the log file with all events so far, since object stores do not support appends."""
        with self._lock:
            write_text(self._spark, self._path, "".join(self._lines))

    def error(self, operation: str, error: BaseException) -> None:
        self.event(
            "error",
            level="error",
            operation=operation,
            error_type=type(error).__name__,
            error_message=str(error),
            stack_trace="".join(traceback.format_tb(error.__traceback__)),
        )

    def quality_check(self, check_name: str, passed: bool, **details: object) -> None:
        self.event(
            "quality_check",
            check_name=check_name,
            status="PASSED" if passed else "FAILED",
            details=details,
        )

    @contextmanager
    def call(self, operation: str) -> Iterator[None]:
        """Log the start of an operation, then its completion or error."""
        self.event("function_start", operation=operation)
        start_time = time.monotonic()
        try:
            yield
            self.event(
                "function_end",
                operation=operation,
                duration_ms=_millis_since(start_time),
                success=True,
            )
        except Exception as error:
            self.error(operation, error)
            raise
        finally:
            self.flush()

    @contextmanager
    def data_operation(self, operation: str, table_name: str) -> Iterator[dict]:
        """Time and log a table operation. Set ``record_count`` and optionally ``success`` in the yielded dictionary."""
        fields = {"operation": operation, "table_name": table_name}
        start_time = time.monotonic()
        try:
            yield fields
            fields.setdefault("success", True)
        finally:
            fields.setdefault("success", False)
            self.event(
                "data_operation", duration_ms=_millis_since(start_time), **fields
            )


def _millis_since(start_time: float) -> int:
    return int(1000 * (time.monotonic() - start_time))


def read_run_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of log files as a ``run_logs`` table."""
    return spark.read.text(folder).selectExpr(
        "xxhash64(_metadata.file_name, value) AS line_id", "value AS line"
    )
