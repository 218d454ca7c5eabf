"""Tests for the file-based league report jobs, using input small enough to verify by hand."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.comparing import assert_rows_equal
from tests.warehouses import list_part_files, write_files, read_output_lines
from touchline.operators.leagues import preview_summary, summarise_leagues
from touchline.plans import league_report as report
from touchline.plans.deliveries import InputExporter
from touchline.plans.release import run_release
from touchline.schemas import MATCH_HEADER, TEAM_HEADER
from touchline.sources import match_csv
from touchline.sources.catalog import ReportTables
from touchline.sources.folders import FolderError
from touchline.sources.league_json import read_league_summary, write_league_summary
from touchline.sources.team_csv import read_team_files

MATCH_FILES = {
    "part-0.csv": [
        MATCH_HEADER,
        "m1,A,B,2,1,2018-07-31T23:59,100",
        "m2,B,A,0,3,2018-08-01T00:00,100",
        "m3,A,C,1,1,2018-12-31T20:00,100",
    ],
    "part-1.csv": [
        MATCH_HEADER,
        "m4,B,A,2,0,2019-01-01T12:00,100",
        "m5,C,D,4,0,2019-03-19T16:15,100",
        "m6,D,X,1,5,2019-08-10T18:00,100",
    ],
}
TEAM_FILES = {
    "teams.csv": [
        TEAM_HEADER,
        'A,"Alpha, FC",Leeds,North,"Jo \\"Boss\\" Lee"',
        "B,Beta,York,North,Sam Roe",
        "C,Gamma,Cádiz,Costa,Ari Paz",
        "D,Delta,Vigo,Costa,Kim Sol",
        "E,Idle,Bonn,Rhine,Lou Berg",
    ]
}
TEAM_SEASON_LINES = [
    "A\t2018\t1\t2.0",
    "A\t2019\t3\t1.3333334",
    "B\t2018\t1\t1.0",
    "B\t2019\t2\t1.0",
    "C\t2019\t2\t2.5",
    "D\t2019\t1\t0.0",
    "D\t2020\t1\t1.0",
    "X\t2020\t1\t5.0",
]


def ranking(team_ids: str) -> list[tuple]:
    return [(team_id, rank) for rank, team_id in enumerate(team_ids, start=1)]


SUMMARY = [
    ("Costa", 2, 3.0, ranking("CDD")),
    ("North", 3, 9.0000002 / 3.5, ranking("ABAB")),
]


class Folders:
    def __init__(self, root: Path):
        self.input = str(root / "the input")
        self.matches = write_files(root / "the input" / "datasource1", MATCH_FILES)
        self.teams = write_files(root / "the input" / "datasource4", TEAM_FILES)
        self.seasons = str(root / "seasons")
        self.summary = str(root / "summary")


@pytest.fixture
def folders(spark, tmp_path):
    yield Folders(tmp_path)
    ReportTables(spark).drop_all()


def test_workflow_writes_both_outputs(spark, folders):
    summary_df = report.run_league_report(
        spark, folders.input, folders.seasons, folders.summary
    )

    assert_rows_equal(summary_df, SUMMARY, tolerance=1e-12)
    assert sorted(read_output_lines(folders.seasons)) == TEAM_SEASON_LINES
    assert len(list_part_files(folders.summary)) == 1
    assert read_output_lines(folders.summary)[0] == (
        '{"league":"Costa","total_matches":2,"avg_goals_per_match":3.0,"teams_ranking":['
        '{"team_id":"C","rank_in_league":1},{"team_id":"D","rank_in_league":2},'
        '{"team_id":"D","rank_in_league":3}]}'
    )


def test_separate_stages_produce_same_summary(spark, folders):
    assert report.run_team_seasons(spark, folders.matches, folders.seasons) == {}
    summary_df = report.run_league_summary(
        spark, folders.seasons, folders.teams, folders.summary
    )
    assert_rows_equal(summary_df, SUMMARY, tolerance=1e-12)


def test_workflow_and_separate_stages_agree_on_edge_case_ids(spark, folders):
    lines = [MATCH_HEADER, "m7,\\N,E,3,2,2018-01", "m8,E\t9,Z,1,1,2018-01"]
    write_files(Path(folders.matches), {"part-2.csv": lines})
    write_files(
        Path(folders.teams), {"more.csv": [TEAM_HEADER, "\\N,,,Rhine", "E\t9,,,Rhine"]}
    )
    # The tab in the ID shifts the TSV columns, giving E a second row: 2018 matches, 1 goal each.
    expected = [*SUMMARY, ("Rhine", 1009, 2020 / 1009.5, ranking("EE"))]

    workflow_df = report.run_league_report(
        spark, folders.input, folders.seasons, folders.summary
    )
    assert_rows_equal(workflow_df, expected)
    stage_df = report.run_league_summary(
        spark, folders.seasons, folders.teams, folders.summary
    )
    assert_rows_equal(stage_df, expected)


def test_release_uses_latest_records_and_overwrites_only_on_success(
    spark, folders, caplog
):
    output_path = Path(folders.summary, "leagues.json")
    north_row = ("North", 3, 9 / 3.5, ranking("AB"))
    initial_df = run_release(spark, folders.input, str(output_path))
    assert_rows_equal(initial_df, [("Costa", 2, 3.0, ranking("CD")), north_row])

    corrections = [
        "m5,C,D,9,9,2019-03",
        "m5,C,D,1,0,2019-03",
        "m6,D,X,broken on purpose",
    ]
    missing_id_lines = [",D,X,1,0,2019-03"] * 2
    write_files(
        Path(folders.matches), {"part-2.csv": ["", *corrections, *missing_id_lines]}
    )
    write_files(
        Path(folders.teams), {"update.csv": [TEAM_HEADER, "C,Gamma,Cádiz,,Ari Paz"]}
    )
    corrected_df = run_release(spark, folders.input, str(output_path))
    assert_rows_equal(corrected_df, [("Costa", 2, 1.5, ranking("D")), north_row])
    assert "'short_line': 1" in caplog.text

    released_json = output_path.read_text()
    write_files(
        Path(folders.teams), {"corrupt.csv.gz": ["made up text that is not gzip"]}
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_release(spark, folders.input, str(output_path))
    with pytest.raises(FolderError, match="is a folder"):
        run_release(spark, folders.input, folders.summary)
    assert output_path.read_text() == released_json
    assert list(output_path.parent.glob("[!.]*")) == [output_path]


def test_single_plan_matches_workflow_and_supports_exact_mode(spark, folders):
    lines_df = match_csv.read_match_files(spark, folders.matches)
    matches_df = match_csv.get_valid_matches(match_csv.validate_match_lines(lines_df))
    teams_df = read_team_files(spark, folders.teams)

    assert_rows_equal(
        report.build_league_report(matches_df, teams_df, exact=False),
        SUMMARY,
        tolerance=1e-12,
    )
    expected_exact = [SUMMARY[0], ("North", 3, 9 / 3.5, ranking("ABAB"))]
    assert_rows_equal(
        report.build_league_report(matches_df, teams_df), expected_exact, tolerance=0
    )


def test_seasons_named_by_start_year_and_one_rank_per_team(spark, folders):
    summary_df = report.run_league_report(
        spark,
        folders.input,
        folders.seasons,
        folders.summary,
        named_by="start",
        rank="team",
    )
    assert min(read_output_lines(folders.seasons)) == "A\t2017\t1\t2.0"
    assert_rows_equal(
        summary_df, [(*SUMMARY[0][:3], ranking("CD")), (*SUMMARY[1][:3], ranking("AB"))]
    )


def test_malformed_lines_are_reported_and_skipped(spark, folders, tmp_path, caplog):
    # Intentionally malformed lines.
    bad_lines = [
        MATCH_HEADER,
        "m7,A,B",
        "",
        "m8,A,B,x,1,2019-01-01T12:00",
        "m9,A,B,1,1,TBD",
        "m10,A",
    ]
    write_files(Path(folders.matches), {"part-2.csv": bad_lines})

    quarantine_dir = str(tmp_path / "quarantine")
    reject_counts = report.run_team_seasons(
        spark, folders.matches, folders.seasons, "end", quarantine_dir
    )

    assert spark.read.parquet(quarantine_dir).count() == 4
    assert reject_counts == {"short_line": 2, "bad_home_score": 1, "bad_date": 1}
    assert "short_line" in caplog.text
    assert sorted(read_output_lines(folders.seasons)) == TEAM_SEASON_LINES


def test_rejects_are_reported_when_input_has_no_valid_lines(spark, tmp_path):
    match_dir = write_files(
        tmp_path / "in", {"matches.csv": [MATCH_HEADER, "m;A;B;1;1"]}
    )
    assert report.run_team_seasons(spark, match_dir, str(tmp_path / "out")) == {
        "short_line": 1
    }
    assert read_output_lines(tmp_path / "out") == []


def test_each_team_season_part_file_is_sorted(spark, sample_dir, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    report.run_team_seasons(
        spark, InputExporter(spark, sample_dir).export_matches(), str(tmp_path)
    )

    assert len(list_part_files(tmp_path)) > 1
    for part_file in list_part_files(tmp_path):
        rows = [line.split("\t") for line in part_file.read_text().splitlines()]
        assert rows == sorted(rows, key=lambda row: (row[0], int(row[1])))


def test_rerun_overwrites_both_outputs_and_uncommitted_files(spark, folders):
    for output_dir in (folders.seasons, folders.summary):
        write_files(Path(output_dir), {"part-old": ["A\t1999\t9\t9.0"]})
        write_files(
            Path(output_dir) / "_temporary" / "0", {"part-unfinished": ["A\t1998\t9"]}
        )

    summary_df = report.run_league_report(
        spark, folders.input, folders.seasons, folders.summary
    )

    assert_rows_equal(summary_df, SUMMARY)
    assert sorted(read_output_lines(folders.seasons)) == TEAM_SEASON_LINES


@pytest.mark.parametrize("source", ["datasource1", "datasource4"])
@pytest.mark.parametrize("problem", ["does not exist", "is empty"])
def test_invalid_inputs_are_rejected_before_modifying_outputs(
    spark, tmp_path, source, problem
):
    for name, files in {"datasource1": MATCH_FILES, "datasource4": TEAM_FILES}.items():
        if name != source:
            write_files(tmp_path / "in" / name, files)
        elif problem == "is empty":
            write_files(tmp_path / "in" / name, {"_SUCCESS": [], ".upload.csv": ["x"]})
    output_dirs = [
        write_files(tmp_path / name, {"part-0": ["earlier"]}) for name in ("a", "b")
    ]

    with pytest.raises(FolderError, match=problem):
        report.run_league_report(spark, str(tmp_path / "in"), *output_dirs)
    with pytest.raises(FolderError, match=problem):
        report.run_team_seasons(spark, str(tmp_path / "in" / source), output_dirs[0])
    with pytest.raises(FolderError, match=problem):
        report.run_league_summary(
            spark, output_dirs[0], str(tmp_path / "in" / source), output_dirs[1]
        )
    assert [read_output_lines(path) for path in output_dirs] == [
        ["earlier"],
        ["earlier"],
    ]


def test_rejects_output_overlapping_an_input_or_another_output(spark, folders):
    for output_dir in (
        folders.input,
        folders.matches,
        f"{folders.matches}/out",
        folders.seasons,
    ):
        with pytest.raises(FolderError, match="overlaps"):
            report.run_league_report(spark, folders.input, folders.seasons, output_dir)
    assert len(list_part_files(folders.matches)) == 2


@pytest.mark.parametrize("source", ["datasource1", "datasource4"])
def test_previous_summary_is_preserved_when_either_stage_fails(spark, folders, source):
    write_files(Path(folders.summary), {"part-0": ["earlier"]})
    write_files(
        Path(folders.input, source),
        {"corrupt.csv.gz": ["made up text that is not gzip"]},
    )

    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        report.run_league_report(spark, folders.input, folders.seasons, folders.summary)
    assert read_output_lines(folders.summary) == ["earlier"]


def test_external_tables_update_location_and_keep_files_on_drop(
    spark, folders, tmp_path
):
    write_files(Path(folders.seasons), {"part-0": TEAM_SEASON_LINES})
    report.run_league_summary(spark, folders.seasons, folders.teams, folders.summary)
    new_seasons_dir = write_files(
        tmp_path / "newer", {"part-0": ["E\t2021\tlost\t\\N"]}
    )
    report.run_league_summary(spark, new_seasons_dir, folders.teams, folders.summary)

    table_names = ("team_seasons", "team_export", "league_summary")
    assert [spark.table(name).count() for name in table_names] == [1, 5, 1]
    ReportTables(spark).drop_all()
    assert not spark.catalog.listTables()
    assert read_output_lines(folders.seasons) == TEAM_SEASON_LINES
    assert read_output_lines(folders.summary) == [
        '{"league":"Rhine","total_matches":null,"avg_goals_per_match":null,'
        '"teams_ranking":[{"team_id":"E","rank_in_league":1}]}'
    ]


def test_managed_table_with_same_name_is_not_dropped(spark, folders):
    spark.range(3).write.saveAsTable("own_team_export")
    try:
        with pytest.raises(ValueError, match="not an external table"):
            ReportTables(spark, "own_").register_teams(folders.teams)
        assert spark.table("own_team_export").count() == 3
    finally:
        spark.sql("DROP TABLE own_team_export")


def test_single_file_has_all_leagues_sorted_and_preview_shows_first_ten(
    spark, tmp_path
):
    leagues = [f"League {i}" for i in range(14)] + ["\U0001f600", "\uff5e", ' "É", \\']
    teams_df = spark.createDataFrame(
        zip(leagues, leagues), "team_id string, league string"
    )
    totals_df = teams_df.selectExpr(
        "team_id", "3 AS matches_played", "6 AS total_goals"
    )
    write_league_summary(
        summarise_leagues(totals_df, teams_df), str(tmp_path), single_file=True
    )

    assert len(list_part_files(tmp_path)) == 1
    assert [
        json.loads(line)["league"] for line in read_output_lines(tmp_path)
    ] == sorted(leagues)
    preview_df = preview_summary(read_league_summary(spark, str(tmp_path)))
    assert_rows_equal(
        preview_df.select("line_no", "league"), enumerate(sorted(leagues)[:10], start=1)
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_int32_overflow_in_total_raises_instead_of_wrapping(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    totals_df = spark.sql(
        "SELECT 'A' AS team_id, 5000000000 AS matches_played, 1 AS total_goals"
    )
    with pytest.raises(PySparkException, match="32 bits"):
        summarise_leagues(
            totals_df, spark.sql("SELECT 'A' AS team_id, 'North' AS league")
        ).collect()
