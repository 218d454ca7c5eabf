"""The rules for delivered files, with expected values written out. Lines are broken on purpose."""

import gzip
import random
from datetime import datetime

import pytest

from tests.comparing import assert_rows_equal
from tests.warehouses import EDGE_CASE_MATCH_LINES, write_files
from touchline.operators.team_seasons import to_published_stats
from touchline.plans import loads
from touchline.schemas import MATCH_HEADER, TEAM_HEADER
from touchline.sources import match_csv
from touchline.sources.folders import FolderError
from touchline.sources.line_tables import import_files
from touchline.sources.team_csv import parse_team_lines, read_team_files
from touchline.sources.team_season_tsv import (
    read_written_team_seasons,
    write_team_seasons,
)

KICKOFF = datetime(2018, 3, 19, 16, 15)

VALID_LINES = {
    "d1,A,B,1,2,2018-03-19T16:15,100": ("d1", "A", "B", 1, 2, KICKOFF, 100, 2018),
    "d2,A,B,1,2,2018-13-99,100": ("d2", "A", "B", 1, 2, None, 100, 2019),
    "d3,A,B,-1,+2,2018-03-19T16:15,n/a,extra": (
        "d3",
        "A",
        "B",
        -1,
        2,
        KICKOFF,
        None,
        2018,
    ),
    "d4,A,B,1,2,2018-08": ("d4", "A", "B", 1, 2, None, None, 2019),
    ',, "B",1,2,2018-02-30T16:15,-1': ("", "", ' "B"', 1, 2, None, -1, 2018),
    "d6,A,A,2147483647,0,19-08-2018,": ("d6", "A", "A", 2147483647, 0, None, None, 20),
}
REJECTED_LINES = {
    "r1,C,D": "short_line",
    "r2,A,B,1,2": "short_line",
    "r3,A,B, 1,x,,": "bad_home_score",
    'r4,A,B,"1",2,2018-03-19T16:15,100': "bad_home_score",
    MATCH_HEADER: "bad_home_score",
    "r5,A,B,1,2147483648,2018-03-19T16:15,100": "bad_away_score",
    "r6,A,B,1,2,2018/03/19,100": "bad_date",
    "r7,A,B,1,2,": "bad_date",
}


@pytest.mark.parametrize("ansi", [True, False])
def test_non_blank_match_lines_are_loaded_or_quarantined(
    spark, tmp_path, configure, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    lines = [MATCH_HEADER, *VALID_LINES, "", "  ", *REJECTED_LINES]
    input_dir = write_files(tmp_path / "in", {"a.csv": lines})

    loaded_df = loads.load_match_files(spark, input_dir, str(tmp_path / "matches"))
    assert_rows_equal(loaded_df, VALID_LINES.values())
    partitions = sorted(path.name for path in (tmp_path / "matches").glob("season=*"))
    assert partitions == ["season=20", "season=2018", "season=2019"]
    quarantined_df = loads.quarantine_match_files(
        spark, input_dir, str(tmp_path / "quarantine")
    )
    assert_rows_equal(
        quarantined_df, [("a.csv", *entry) for entry in REJECTED_LINES.items()]
    )


def test_reload_removes_stale_season_partitions(spark, tmp_path, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for year in (2017, 2018):
        input_dir = write_files(
            tmp_path / "in", {"a.csv": [MATCH_HEADER, f"m,A,B,1,2,{year}-01"]}
        )
        loaded_df = loads.load_match_files(spark, input_dir, str(tmp_path / "matches"))
    assert_rows_equal(loaded_df.select("season"), [(2018,)])


def test_skips_only_first_line_of_each_file_across_splits(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 300, "spark.sql.files.openCostInBytes": 0}
    )
    body = [f"m{i},A,B,1,0,2018-01" for i in range(100)]
    write_files(tmp_path, {"long.csv": [MATCH_HEADER, *body], "headless.csv": body[:2]})
    bom_crlf_lines = [f"\ufeff{MATCH_HEADER}\r", f"{body[0]}\r"]
    write_files(tmp_path / "day 2", {"marked.csv": bom_crlf_lines, "empty.csv": []})
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress("\n".join(body[:2]).encode())
    )

    expected = [("long.csv", line) for line in body]
    expected += [
        ("headless.csv", body[1]),
        ("marked.csv", body[0]),
        ("packed.csv.gz", body[1]),
    ]
    assert_rows_equal(match_csv.read_match_files(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("split_bytes", [300, "128m"])
def test_blank_first_line_is_skipped_as_header(spark, tmp_path, configure, split_bytes):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    body = [f"m{i},A,B,1,0,2018-01" for i in range(40)]
    files = {
        f"{i}.csv": [header, *body]
        for i, header in enumerate(["", "  ", "\t", "\r"] * 5)
    }
    input_dir = write_files(tmp_path, files)

    lines_df = match_csv.read_match_files(spark, input_dir)
    assert_rows_equal(lines_df, [(name, line) for name in files for line in body])
    assert "Exchange" not in lines_df._jdf.queryExecution().executedPlan().toString()
    assert lines_df.filter("line LIKE 'm0,%'").count() == len(files)
    assert read_team_files(spark, input_dir).filter("team_id = 'm0'").count() == len(
        files
    )


def test_team_reader_preserves_control_characters_and_handles_both_quote_escapes(
    spark, tmp_path
):
    expected_by_line = {
        "\t": ("\t", None, None, None, None),
        'A,"a ""b"", \\"c\\"",d\re,"""",x': ("A", 'a "b", "c"', "d\re", '"', "x"),
    }
    input_dir = write_files(tmp_path, {"teams.csv": [TEAM_HEADER, *expected_by_line]})
    assert_rows_equal(read_team_files(spark, input_dir), expected_by_line.values())


@pytest.mark.usefixtures("as_if_large")
def test_import_assigns_line_numbers_across_splits(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 500, "spark.sql.files.openCostInBytes": 0}
    )
    edge_case_lines = [line.removesuffix("\r") for line in EDGE_CASE_MATCH_LINES]
    files = {"a.csv": edge_case_lines, "b.csv": ["", "x", "x"]}
    df = loads.load_file_lines(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    assert_rows_equal(
        df,
        [(name, *entry) for name in files for entry in enumerate(files[name], start=1)],
    )


def test_team_fields_round_trip_through_csv_quoting(spark, tmp_path):
    rng = random.Random(4)

    def encode_field(value: str) -> str:
        if rng.random() < 0.5 and not set(value) & set('",\\'):
            return value
        return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'

    teams = [
        ["".join(rng.choices('aé #\t,"\\', k=rng.randrange(5))) for _ in range(5)]
        for _ in range(2000)
    ]
    lines = [TEAM_HEADER, *(",".join(map(encode_field, team)) for team in teams)]
    input_dir = write_files(tmp_path / "in", {"teams.csv": lines})

    expected = [[value or None for value in team] for team in teams]
    assert_rows_equal(
        loads.load_team_files(spark, input_dir, str(tmp_path / "out")), expected
    )
    parsed_df = parse_team_lines(import_files(spark, input_dir))
    assert_rows_equal(parsed_df.drop("file_name", "line_no"), expected)


def test_unbalanced_quote_does_not_affect_other_team_lines(spark, tmp_path):
    lines = [
        TEAM_HEADER,
        'A,"never closed,Bay',
        "B,Beta",
        'C,"a"b",x\\',
        "D,,,North,,extra",
    ]
    input_dir = write_files(tmp_path / "in", {"teams.csv": lines})
    teams_df = loads.load_team_files(spark, input_dir, str(tmp_path / "out"))

    assert teams_df.count() == 4
    assert_rows_equal(
        teams_df.filter("team_id IN ('B', 'D')"),
        [("B", "Beta", None, None, None), ("D", None, None, "North", None)],
    )


def test_invalid_archive_number_nulls_only_that_field(spark, tmp_path):
    expected_by_line = {
        "A\t2010\t3\t1.3333334": ("A", "2010", 3, 1.3333334, 4.0000002),
        ' "B"\t2008/09\t+4\t25e-2\textra': (' "B"', "2008/09", 4, 0.25, 1.0),
        "\\N\t\t2147483648\t.5": (None, None, None, 0.5, None),
        "C\t\\N\t2\t1,5": ("C", None, 2, None, None),
        "D\t2010\t2 \tInfinity": ("D", "2010", None, None, None),
        "E\t2010\t2\t1e999": ("E", "2010", 2, None, None),
        "F": ("F", None, None, None, None),
        "\ufeffG": ("\ufeffG", None, None, None, None),
        "\x0c": ("\x0c", None, None, None, None),
    }
    input_dir = write_files(
        tmp_path / "in", {"seasons.tsv": [*expected_by_line, "", " \t"]}
    )
    archive_df = loads.load_season_archive(spark, input_dir, str(tmp_path / "out"))
    assert_rows_equal(archive_df, expected_by_line.values(), tolerance=1e-15)


def test_team_seasons_round_trip_exactly(spark, tmp_path):
    totals = [("", 2018, 3, 4), ("a\tb\t", None, 7, -1), ("\\N", -5, 2000, 1)]
    totals.append(('"x" ', 1, 1, 2**31))
    schema = "team_id string, season int, matches_played bigint, total_goals bigint"
    stats_df = to_published_stats(spark.createDataFrame(totals, schema))
    write_team_seasons(stats_df, str(tmp_path))
    assert_rows_equal(
        read_written_team_seasons(spark, str(tmp_path)), stats_df.collect(), tolerance=0
    )


@pytest.mark.parametrize(
    "load",
    [
        loads.load_match_files,
        loads.load_team_files,
        loads.load_season_archive,
        loads.load_file_lines,
        loads.quarantine_match_files,
    ],
)
def test_loads_reject_missing_and_empty_input_dirs(spark, tmp_path, load):
    (tmp_path / "empty").mkdir()
    for dir_name in ("missing", "empty"):
        with pytest.raises(FolderError):
            load(spark, str(tmp_path / dir_name), str(tmp_path / "table"))
    assert not (tmp_path / "table").exists()
