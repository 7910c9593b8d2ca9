import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from cartwise.operators.ranges import MIN_RANGE_ROWS_SETTING
from cartwise.session import build_session, temporary_setting
from tests import awkward_shop

# Each example triggers several Spark jobs, so use a few examples that each cover many cases.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Tests run many plans on small inputs, where the optimising JIT compiler only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            # Results must be in UTC regardless of the session time zone, so test with an unusual offset.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tiny_ranges(spark):
    """Lower the minimum rows per range so small inputs exercise the large-table code path."""
    with temporary_setting(spark, MIN_RANGE_ROWS_SETTING, "2"):
        yield


@pytest.fixture(scope="session")
def shop_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_shop_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_shop.write(tmp_path_factory.mktemp("awkward"), awkward_shop.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_shop.write(tmp_path_factory.mktemp("empty"), {})
