import os
from pathlib import Path

import pytest

from tillstar.session import build_session
from tillstar.sources.store import Store

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_shop(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_shop(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_shop(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")
