"""Shared fixtures for the corpus operator tests."""

import duckdb
import pytest

from touchline.llm.tables import BROADCAST_LIMIT_KEY


@pytest.fixture
def no_broadcasts(configure):
    """Disable broadcasts so that every lookup uses the large-table code path."""
    configure({BROADCAST_LIMIT_KEY: -1, "spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture
def sample_tables(sample_dir):
    """Yield an in-process DuckDB connection with the sample corpus registered as views."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        yield connection
