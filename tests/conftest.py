import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from peerlens.operators.hot_groups import GROUP_LIMIT_SETTING
from peerlens.session import build_session, using_settings

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.01.",
            returncode=pytest.ExitCode.USAGE_ERROR,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def hot_groups(spark) -> Iterator[None]:
    """Treat groups of more than 20 rows as hot, and stop AQE from coalescing their small partitions."""
    with using_settings(
        spark,
        {
            GROUP_LIMIT_SETTING: "20",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield


@pytest.fixture(params=["ordinary", "hot"])
def any_group_size(request) -> None:
    """Run a test with both the default and the hot-group sort strategy."""
    if request.param == "hot":
        request.getfixturevalue("hot_groups")
