"""Sequential execution of a job's stages."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from tallylake.observability.run_log import RunContext, RunLog
from tallylake.storage import exists, scratch_space, write_text
from tallylake.warehouse.store import Warehouse

logger = logging.getLogger(__name__)

Stages = Mapping[str, Callable[[RunLog], object]]


@dataclass(frozen=True)
class RunSettings:
    """Settings for a pipeline run. Pass an earlier ``run_id`` to resume that run, or omit it to start a new one."""

    run_id: str | None = None
    context: RunContext = RunContext()
    retries: int = 2
    retry_delay_seconds: float = 5


def run_stages(
    warehouse: Warehouse,
    job_name: str,
    stages: Stages,
    settings: RunSettings = RunSettings(),
) -> str:
    """Execute the stages this run has not yet completed and return the run ID.

    Every stage must overwrite its output, because an interrupted stage is rerun from the beginning.
    """
    spark = warehouse.spark
    with RunLog(
        spark, warehouse.logs, job_name, settings.run_id, settings.context
    ) as log:
        logger.info("Running %s as %s", job_name, log.run_id)
        for stage_name, stage in stages.items():
            success_marker_path = (
                f"{warehouse.root}/runs/{job_name}/{log.run_id}/{stage_name}"
            )
            if exists(spark, success_marker_path):
                log.event("stage_skipped", operation=stage_name)
                continue
            for retries_left in range(settings.retries, -1, -1):
                try:
                    with log.call(stage_name), scratch_space(spark):
                        stage(log)
                    break
                except Exception as error:
                    if not retries_left:
                        raise
                    logger.warning(
                        "Stage %s failed and will be retried: %s", stage_name, error
                    )
                    time.sleep(settings.retry_delay_seconds)
            write_text(spark, success_marker_path, "")
    return log.run_id
