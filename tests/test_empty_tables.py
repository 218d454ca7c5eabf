"""Test that every query runs on an empty warehouse and returns its documented schema."""

from pathlib import Path

import pytest

from tests.side_by_side import run_concurrently
from tests.warehouses import write_warehouse
from touchline.cli import QUERIES
from touchline.session import changed_settings

CATALOGUE = Path(__file__).parents[1] / "docs" / "queries.md"


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    empty_dir = write_warehouse(tmp_path_factory.mktemp("empty"))

    def collect_dtypes_and_rows(name: str) -> tuple[list, list]:
        result_df = QUERIES[name](spark, empty_dir)
        return result_df.dtypes, result_df.collect()

    with changed_settings(spark, {"spark.sql.shuffle.partitions": 1}):
        return run_concurrently(collect_dtypes_and_rows, reversed(QUERIES))


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_empty_result_with_documented_schema(results, name):
    dtypes, rows = results[name].result()

    section = CATALOGUE.read_text("utf-8").split(f"### {name}\n\n")[1]
    documented_schema = " ".join(section.split("\n\n")[1].split())
    assert ", ".join(map(" ".join, dtypes)) == documented_schema
    if name == "match_quality_checks":
        assert [row[1:] for row in rows] == [(0, None)] * 9
    else:
        assert rows == []
