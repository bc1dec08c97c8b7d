from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tallylake.session import build_session
from tests.awkward_data import generate_edge_case_tables
from tests.support import TINY_BLOCKS, add_rows, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "tallylake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # The test data spans DST transitions in this time zone, which must not affect any result.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for table, rows in generate_edge_case_tables().items():
        add_rows(data_dir, table, rows[::2])
        add_rows(data_dir, table, rows[1::2])
    return str(data_dir)


@pytest.fixture
def tiny_blocks(spark) -> Iterator[None]:
    with settings(spark, TINY_BLOCKS):
        yield


@pytest.fixture(scope="module")
def side_by_side(
    request,
) -> Callable[[str, Callable[[str], object]], dict[str, Future]]:
    """Return a helper that concurrently runs all selected cases of a test parametrized by ``name``.

    Running these small Spark jobs one at a time would leave most cores idle.
    """

    def run_concurrently(
        test_name: str, run_case: Callable[[str], object]
    ) -> dict[str, Future]:
        case_names = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.originalname == test_name
        ]
        with ThreadPoolExecutor(6) as pool:
            return {
                name: pool.submit(run_case, name) for name in dict.fromkeys(case_names)
            }

    return run_concurrently
