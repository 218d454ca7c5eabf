"""Tests for the command-line interface."""

import pytest

from tests.comparing import assert_matches_sql
from tests.warehouses import list_part_files, write_files, read_output_lines
from touchline import cli
from touchline.plans.duckdb_sql import LEAGUE_REPORT
from touchline.schemas import MATCH_HEADER, TEAM_HEADER
from touchline.sources.league_json import read_league_summary


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_report_with_options(tmp_path, capsys):
    write_files(
        tmp_path / "in" / "datasource1",
        {"m.csv": [MATCH_HEADER, "m,A,A,2,1,2018-03,9"]},
    )
    write_files(
        tmp_path / "in" / "datasource4",
        {"t.csv": [TEAM_HEADER, "A,Alpha,Bay,North,Lou"]},
    )
    paths = [str(tmp_path / name) for name in ("in", "seasons", "summary")]

    assert cli.main(["report", *paths, "--named-by", "start", "--no-single-file"]) == 0
    assert read_output_lines(paths[1]) == ["A\t2017\t2\t1.5"]
    assert "North" in capsys.readouterr().out


def test_exported_raw_files_can_be_reprocessed(spark, odd_dir, tmp_path):
    paths = [str(tmp_path / name) for name in ("in", "seasons", "summary")]
    assert cli.main(["export-lines", odd_dir, paths[0]]) == 0
    assert cli.main(["export-lines", odd_dir, paths[0]]) == 1
    assert cli.main(["report", *paths]) == 0
    assert_matches_sql(read_league_summary(spark, paths[2]), odd_dir, LEAGUE_REPORT)


def test_missing_input_prints_error_and_returns_exit_code_1(tmp_path, capsys):
    assert (
        cli.main(["team-seasons", str(tmp_path / "missing"), str(tmp_path / "out")])
        == 1
    )
    assert "does not exist" in capsys.readouterr().err


def test_query_writes_result_to_output_dir(odd_dir, tmp_path):
    assert (
        cli.main(["query", "match_file_audit", odd_dir, "--output-dir", str(tmp_path)])
        == 0
    )
    assert list_part_files(tmp_path)


def test_lists_queries_and_rejects_unknown_query(capsys):
    assert cli.main(["list"]) == 0
    assert "league_report_workflow" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["query", "read_feed", "anywhere"])
