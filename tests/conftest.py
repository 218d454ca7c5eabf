"""Shared fixtures for the Spark session and test warehouses."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tests import warehouses
from touchline.operators.skew import GROUP_LIMIT_KEY
from touchline.session import build_session, changed_settings

pytest.register_assert_rewrite("tests.comparing")

# Force large-data code paths on small tables: disable broadcasts and treat most groups as skewed.
LARGE_DATA_CONF = {GROUP_LIMIT_KEY: 4, "spark.sql.autoBroadcastJoinThreshold": -1}

# The suite runs thousands of tiny jobs that finish before the optimizing JIT would pay off.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session in a time zone with DST, to catch results that depend on the time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.buffer.pageSize": "1m",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings until the end of the test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture
def as_if_large(configure):
    """Force large-data code paths on small tables."""
    configure(LARGE_DATA_CONF)


@pytest.fixture
def scratch_tables(spark):
    """Return a function that counts scratch tables created during the test and not yet deleted."""

    def list_tables() -> set[Path]:
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/table-*"))

    initial_tables = list_tables()
    return lambda: len(list_tables() - initial_tables)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic warehouse with 20,000 reports."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write a small edge-case warehouse with nulls, duplicates, ties and malformed lines."""
    return warehouses.write_edge_case_warehouse(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module", params=["sample", "odd"])
def scenario(request) -> tuple[str, dict]:
    """Return a warehouse path and settings: defaults for the sample, large-data for edge cases."""
    settings = LARGE_DATA_CONF if request.param == "odd" else {}
    return request.getfixturevalue(f"{request.param}_dir"), settings


@pytest.fixture
def data_dir(scenario, configure) -> str:
    """Apply the scenario's settings and return its warehouse path."""
    warehouse_dir, settings = scenario
    configure(settings)
    return warehouse_dir
