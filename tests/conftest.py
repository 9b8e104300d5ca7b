import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from loopmart.operators.materialize import checkpoint
from loopmart.session import build_session
from loopmart.warehouse.store import Warehouse
from tests.awkward_tables import write_edge_case_tables

# Tuned for thousands of tiny Spark jobs, where the optimising JIT costs more than it saves.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=1g",
    "-XX:+UseParallelGC",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # A time zone with DST exposes any code that shifts wall-clock times.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "6g",
            # Without its native library, Hadoop starts a process for every file and checksum file.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the directory of realistic sample input tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    """Return a directory of small input tables with ties, nulls, hot keys and extreme values."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session", params=["sample_tables", "awkward_tables"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def run_selected(request):
    """Run ``job(name)`` concurrently for each ``name`` parameter in a test's selected cases.

    On small tables a single job leaves most cores idle. Errors are raised in the matching test case.
    """

    def run(test: Callable, job: Callable[[str], DataFrame]) -> dict[str, Future]:
        cases = [item for item in request.session.items if item.function is test]
        names = dict.fromkeys(case.callspec.params["name"] for case in cases)
        with ThreadPoolExecutor(max_workers=6) as pool:
            return {
                name: pool.submit(lambda name: checkpoint(job(name)), name)
                for name in names
            }

    return run


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(tmp_path) -> str:
    return str(tmp_path / "landing")


@pytest.fixture
def configure(spark):
    """Override Spark settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
