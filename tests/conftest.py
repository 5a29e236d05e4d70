import os
from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from footfall import scratch
from footfall.scratch import temporary_scratch
from footfall.session import session_builder
from footfall.sources.tables import write_table
from tests.helpers import assert_scalable
from tests.tables import generate_edge_case_rows, write_tables

# Each Hypothesis example runs Spark jobs, so use a small, deterministic set of examples.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    with temporary_scratch(session):
        yield session
    session.stop()


@pytest.fixture
def scalable_steps(monkeypatch) -> None:
    """Run ``assert_scalable`` on every intermediate table that the test materializes."""

    def check_and_write(df, *args):
        assert_scalable(df)
        return write_table(df, *args)

    monkeypatch.setattr(scratch, "write_table", check_and_write)


@pytest.fixture(scope="session")
def sample_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
