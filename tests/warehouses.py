"""Helpers for building small test warehouses and input folders. All data here is synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

from touchline.schemas import MATCH_HEADER, TEAM_HEADER

Files = Mapping[str, Sequence[str]]


class Report(NamedTuple):
    match_id: str
    home_team_id: str | None = "A"
    away_team_id: str | None = "B"
    home_score: int | None = 1
    away_score: int | None = 0
    match_date: datetime | None = datetime(2020, 3, 1, 15)
    attendance: int | None = 100
    received_at: datetime = datetime(2020, 3, 2)


class Team(NamedTuple):
    team_id: str
    name: str | None = None
    city: str | None = None
    league: str | None = "North"
    coach: str | None = None


def write_reports(path: Path, reports: Iterable[Report]) -> None:
    """Write reports as one Parquet file."""
    string = pa.string()
    integer = pa.int32()
    timestamp = pa.timestamp("us")
    types = [string, string, string, integer, integer, timestamp, integer, timestamp]
    _write_table(path, reports, Report._fields, types)


def write_warehouse(
    folder: Path,
    reports: Iterable[Report] = (),
    teams: Iterable[Team] = (),
    **line_tables: Files,
) -> str:
    """Write the five warehouse tables. Pass line tables as ``table_name={file_name: lines}``."""
    write_reports(folder / "match_results.parquet", reports)
    _write_table(folder / "teams.parquet", teams, Team._fields, [pa.string()] * 5)
    for table in ("match_lines", "team_lines", "season_archive_lines"):
        rows = [
            (file_name, line_no, line)
            for file_name, lines in line_tables.get(table, {}).items()
            for line_no, line in enumerate(lines, start=1)
        ]
        types = [pa.string(), pa.int64(), pa.string()]
        _write_table(
            folder / f"{table}.parquet", rows, ["file_name", "line_no", "line"], types
        )
    return str(folder)


def write_files(folder: Path, files: Files) -> str:
    """Write text files from a mapping of file names to lines."""
    folder.mkdir(parents=True, exist_ok=True)
    for file_name, lines in files.items():
        (folder / file_name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def list_part_files(folder: Path | str) -> list[Path]:
    """Recursively list the Spark part files in a folder."""
    return sorted(Path(folder).rglob("part-*"))


def read_output_lines(folder: Path | str) -> list[str]:
    """Read all lines from the Spark text output in a folder."""
    return [
        line
        for part in list_part_files(folder)
        for line in part.read_text("utf-8").splitlines()
    ]


EDGE_CASE_TEAMS = [
    Team("hot", "Łódź Owls", "Łódź"),
    Team("a", "łódź owls", " ŁÓDŹ "),
    Team("A", "Łódź Owlsé", "Łódź"),
    Team("b", "Łdóź Owls", "łódź"),
    Team("c", "Łódź Owls B 2", "Łódź"),
    Team("d", "", "Łódź"),
    Team("", "Nameless", ""),
    Team("é", "Nameless", ""),
    Team("\uff5e", "x", "Bay", "north"),
    Team("\U0001f600", "\U0001f600yz", "Bay", "north"),
    Team("e", "Bay Rovers", "Bay", 'South, "Cup" '),
    Team("f", "Bay Rovers", None, 'South, "Cup" '),
    Team("g", "Bay Rovers", "bay", None),
    Team("h", "Blank", "Hill", ""),
    Team("i", "Blanc", "Hill", ""),
    Team("idle", "Idle", "Hill", "Dormant", "Kim"),
]

# Integer boundary values and dates far outside the usual range.
EXTREME_REPORTS = [
    Report(
        "widest",
        "a",
        "b",
        2**31 - 1,
        -(2**31),
        datetime(2017, 10, 15, 0, 30),
        2**31 - 1,
    ),
    Report(
        "highest", "b", "a", 2**31 - 1, 2**31 - 1, datetime(2017, 10, 16), 2**31 - 1
    ),
    Report("lowest", "a", "c", -(2**31), -(2**31), datetime(2024, 9, 1), -(2**31)),
    Report("shrunk", "c", "a", -(2**31), 2**31 - 1),
    Report("shrunk", "c", "a", 0, 0, received_at=datetime(2025, 1, 1)),
    Report("old", "a", "b", match_date=datetime(1969, 12, 31, 23, 59, 59, 999_999)),
    Report("old return", "b", "a", match_date=datetime(1970, 1, 1)),
    Report(
        "ancient",
        "a",
        "b",
        match_date=datetime(1500, 3, 1),
        received_at=datetime(1500, 3, 2),
    ),
    Report(
        "", "b", "a", match_date=datetime(2300, 7, 31), received_at=datetime(2300, 8, 1)
    ),
]

# Deliberately malformed lines that cover every parsing rule in the readers.
EDGE_CASE_MATCH_LINES = [
    "",
    "   ",
    "\t",
    MATCH_HEADER,
    "short,a,b",
    "short,a,b,1,2",
    "m;a;b;1;2;2018-03-19T16:15;100",
    ",,,,,",
    "m,a,b,x,2,2018-03-19T16:15,100",
    "m,a,b, 1,2,2018-03-19T16:15,100",
    "m,a,b,1,2 ,2018-03-19T16:15,100",
    'm,a,b,"1",2,2018-03-19T16:15,100',
    "m,a,b,1.0,2,2018-03-19T16:15,100",
    "m,a,b,\u0661,2,2018-03-19T16:15,100",
    "m,a,b,1\u2028,2,2018-03-19T16:15,100",
    "m,a,b,1,2147483648,2018-03-19T16:15,100",
    "m,a,b,+,2,2018-03-19T16:15,100",
    "m,a,b,1,2,2018/03/19,100",
    "m,a,b,1,2,,",
    "m,a,b,1,2,2018-,100",
    "m,a,b,1,2,-2018-03-19T16:15,100",
    "m,a,b,1,2,2018-13-99,100",
    "m,a,b,1,2,2018-08",
    "m,a,b,1,2,19-08-2018,100",
    "m,a,b,1,2,2147483647-08,100",
    "m,a,b,1,2,2019-02-29T10:00,100",
    "m,a,b,1,2,2020-02-29T24:00,100",
    "m,a,b,1,2,0000-01-01T00:00,100",
    "m,a,b,1,2,2017-10-15T00:30,-1",
    "m,a,b,1,2,2018-3-19T16:15,1e3",
    "m,a,b,1,2,2018-03-19T16:15:00,100",
    "m,a,b,-1,+0002,2018-03-19T16:15,n/a,extra,more",
    ",,b,1,2,2018-03-19T16:15,100",
    '#m,"a", b,1,2,2018-03-19T16:15,"1,000"',
    "m,\\N,c,1,2,2018-03-19T16:15,100",
    "m\r1,a\rb,c,1,2,2018-03-19T16:15,100\r",
    "m,c,c,1,2,2018-03-19T16:15,100," + "x" * 5000,
]

EDGE_CASE_TEAM_FILES = {
    "teams-0.csv": [
        TEAM_HEADER,
        "hot,Łódź Owls,Łódź,North,",
        'a,"Owls, \\"The\\"",Łódź,North,"Back\\\\slash"',
        '"b","Łdóź Owls","łódź","South, \\"Cup\\" ",""',
        "b,Łdóź Owls,łódź,North,",
        "c,Twice,Łódź,North,Lou",
        "c,Twice,Łódź,North,Lou",
        "",
        "  ",
        "\t",
        'q,"Say ""hi"", twice",Bay,North,""""',
        ",No id,Bay,North,",
        TEAM_HEADER,
        "d",
    ],
    "teams-1.csv": [
        "lost,First line,Bay,North,",
        "b,Moved,Bay,West,Ari,extra",
        " e ,Padded,Bay,North,",
        'e,Bay Rovers,Bay,"",',
        "new,Newcomer,Hill,Ünion ,",
        "\U0001f600,Smile,Bay,north,",
        "\uff5e,Wave,Bay,north,",
        "#x,Hash,Bay,Zero,",
        "h,Unknown numbers,Hill,Void,",
    ],
}

EDGE_CASE_ARCHIVE_FILES = {
    "seasons-0.tsv": [
        "\ufeffhot\t2009\t1\t1.0",
        "\x0c",
        "hot\t2010\t3\t1.3333334",
        "hot\t2010\t3\t1.3333334",
        "a\t2008/09\t+4\t2.5E-1\textra",
        "a\t\\N\t\\N\t1.0",
        "b\t2010\t2147483648\t.5",
        "b\t2011\t-3\t5.",
        "c\t2010\t7\t1,5",
        "c\t2011\t7\tNaN",
        "c\t2012\t 7\t 1.5",
        "c\t2013\t7\t1e999",
        "c\t2014\t7\t1.5d",
    ],
    "seasons-1.tsv": [
        "",
        " \t \t",
        "\t2010\t1\t1.0",
        "\\N\t2010\t1\t1.0",
        '"new"\t2010\t1\t1.0',
        "new",
        "new\t\t2",
        "#x\t2010\t0\t0.0",
        "h\t2010\tlost\t",
        "\U0001f600\t2010\t1\t1.0",
        "\uff5e\t2010\t1\t2.0",
    ],
}


def write_edge_case_warehouse(folder: Path, seed: int = 7) -> str:
    """Write a warehouse of dirty, skewed data in which one team hosts a third of the matches."""
    rng = random.Random(seed)
    reports = generate_edge_case_reports(rng) + EXTREME_REPORTS
    lines = [
        _to_csv_line(report) for report in generate_edge_case_reports(rng)
    ] + EDGE_CASE_MATCH_LINES
    rng.shuffle(lines)
    match_files = {
        "matches-0.csv": [MATCH_HEADER, *lines[:400]],
        "matches-1.csv": ["\ufeff" + MATCH_HEADER, *lines[400:450]],
        "matches-2.csv": ["lost,a,b,1,0,2018-03-19T16:15,1", *lines[450:500]],
        "matches-3.csv": ["", "kept,a,b,1,0,2018-03-19T16:15,1", *lines[500:]],
        "matches-4.csv": [MATCH_HEADER],
    }
    return write_warehouse(
        folder,
        reports,
        EDGE_CASE_TEAMS,
        match_lines=match_files,
        team_lines=EDGE_CASE_TEAM_FILES,
        season_archive_lines=EDGE_CASE_ARCHIVE_FILES,
    )


def generate_edge_case_reports(rng: random.Random, matches: int = 600) -> list[Report]:
    """Generate random reports that cover common edge cases.

    Includes nulls, tied kick-off times, season boundaries, duplicates, resends and corrections.
    """
    team_ids = [team.team_id for team in EDGE_CASE_TEAMS[:-1]] + [
        "new",
        "HOT",
        " b",
        "stranger",
        None,
    ]
    scores = [0, 0, 0, 1, 1, 1, 1, 2, 2, 2, 3, 3, 4, -1, 99, None]

    def generate_kickoff() -> datetime | None:
        year = rng.choice([2016, 2017, 2017, 2018, 2023, 2024])
        base_date = datetime(year, *rng.choice([(8, 1), (10, 15), (12, 29)]))
        days = rng.choice([0, 0, 0, 0, 1, 4, 8, 9, 21, 22, 70, -4])
        offset = timedelta(days, minutes=rng.choice([0, 0, 0, -1, 30, 90, 900.5]))
        return None if rng.random() < 0.03 else base_date + offset

    def generate_report(match_id: str) -> Report:
        home_team_id = "hot" if rng.random() < 1 / 3 else rng.choice(team_ids)
        attendance = rng.choice([None, 0, -1, 9000, *range(100, 120)])
        match_date = generate_kickoff()
        delay = timedelta(hours=rng.choice([-8760, 2, 2, 2, 30, 168, 169, 336, 9000]))
        received_at = (match_date or datetime(2020, 1, 1)).replace(
            minute=0, second=0
        ) + delay
        goals = rng.choice(scores), rng.choice(scores)
        return Report(
            match_id,
            home_team_id,
            rng.choice(team_ids),
            *goals,
            match_date,
            attendance,
            received_at,
        )

    reports = []
    for i in range(matches):
        report = generate_report(f"m{i}")
        reports.append(report)
        while rng.random() < 0.3:
            next_received_at = report.received_at + timedelta(
                days=rng.choice([1, 30, 2500])
            )
            replacement = generate_report(report.match_id)
            score_correction = report._replace(home_score=rng.choice(scores))
            next_version = rng.choice([report, replacement, score_correction])
            report = rng.choice(
                [report, next_version._replace(received_at=next_received_at)]
            )
            reports.append(report)
    rng.shuffle(reports)
    return reports


def _to_csv_line(report: Report) -> str:
    date_str = report.match_date and f"{report.match_date:%Y-%m-%dT%H:%M}"
    values = report._replace(match_date=date_str)[:7]
    return ",".join("" if value is None else str(value) for value in values)


def _write_table(
    path: Path, rows: Iterable[tuple], columns: Sequence[str], types: list
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(columns, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(zip(columns, types))), path)
