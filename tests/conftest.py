from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pulsemart.runtime.session import get_session
from tests import sample_data
from tests.comparison import setting

BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return get_session(
        "pulsemart-tests",
        {
            "spark.master": "local[*]",
            "spark.buffer.pageSize": "1m",
            # A single JVM handles planning and code generation for thousands of queries.
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -Xmn400m -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.log.level": "OFF",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the test data root, which has one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        message = (
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
        pytest.fail(message, pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return sample_data.write_data_folder(
        tmp_path_factory.mktemp("awkward"), sample_data.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return sample_data.write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["small", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the typical, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to exercise the query plans used for large tables."""
    with setting(spark, BROADCAST_THRESHOLD, "-1"):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def join_strategy(request: pytest.FixtureRequest) -> None:
    """Run a test with and without broadcast joins."""
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcast")


@pytest.fixture
def raw_dir(tmp_path: Path) -> str:
    """Create a raw data directory with three small synthetic CSV files."""
    files = {
        "remote_work/a.csv": "Age,Work_Location,Stress_Level,Date\n"
        + "32,Hybrid,High,3/4/2024\n" * 2,
        "remote_work/b.csv": "remote_work,work_interfere\r\nYes,low,surplus\r\nYes,low",
        "tech_survey/c.csv": 'Age,comments\n5,"two\nlines"\n',
    }
    for name, content in files.items():
        path = tmp_path / "raw" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
    return str(tmp_path / "raw")
