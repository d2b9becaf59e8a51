import os

import pytest

from sievelab.runtime import build_session


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="the subfolder of TEST_DATA_DIR that jobs are checked on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Plan descriptions and checksum files add significant overhead across thousands of tiny stages.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark options for the duration of one test."""
    original_values = {}

    def set_options(options: dict[str, str]) -> None:
        for name, value in options.items():
            original_values.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(settings):
    """Disable partition coalescing and automatic broadcast joins so tiny tables behave as they would at scale."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def data(request) -> str:
    """Return the directory of Parquet test tables for the selected scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--scale", "sf0.01")
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
