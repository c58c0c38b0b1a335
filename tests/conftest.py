import pytest

from footfall.runtime import build_session
from footfall.storage.warehouse import Warehouse
from tests.odd_rows import build_edge_case_tables
from tests.support import get_data_dir, write_input_tables

# The tests run thousands of tiny jobs, so runtime is dominated by overhead that does not affect results.
LOW_OVERHEAD_SETTINGS = {
    "spark.buffer.pageSize": "1m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local SparkSession. The time zone is deliberately not UTC, since results must not depend on it."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "footfall-tests",
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            **LOW_OVERHEAD_SETTINGS,
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def shop_data():
    """Eight weeks of traffic data for a small shop."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def larger_shop_data():
    """Ten times the traffic of `shop_data`, enough to evaluate the models."""
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("odd-data"), **build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def no_data(spark, tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("no-data"))
