import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from purlin.session import start_session
from tests.support import samples


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone far from UTC to expose time zone dependencies."""
    conf = {
        "spark.driver.memory": "6g",
        # Tests are dominated by query planning, so the slower C2 JIT compiler is not worth it.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as on a cluster.
    session = start_session("local[4, 2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides session settings."""

    @contextmanager
    def override_settings(overrides: dict[str, str]):
        original = {key: spark.conf.get(key) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original.items():
                spark.conf.set(key, value)

    return override_settings


@pytest.fixture(scope="session")
def given_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def make_data_dir(given_dir, tmp_path_factory):
    """Return a factory that writes rows, keyed by table name, to a new data directory."""
    return lambda **tables: samples.write_tables(
        tables, Path(given_dir), tmp_path_factory.mktemp("data")
    )


@pytest.fixture(scope="session")
def odd_dir(make_data_dir) -> str:
    return make_data_dir(**samples.generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(make_data_dir) -> str:
    return make_data_dir()


@pytest.fixture(scope="session", params=["odd", "given", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
