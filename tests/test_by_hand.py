"""Test analytics and audit queries against hand-computed results on two small synthetic warehouses."""

from datetime import date, datetime, timedelta

import pytest

from tests.comparing import assert_rows_equal
from tests.side_by_side import run_concurrently
from tests.warehouses import Report, Team, write_warehouse
from touchline.cli import QUERIES
from touchline.schemas import MATCH_HEADER, TEAM_HEADER
from touchline.session import changed_settings

HOUR = timedelta(hours=1)

# All kick-offs are on Saturdays, and the last is on the first minute of the next season.
AUG_3 = datetime(2019, 8, 3, 15)
AUG_10 = datetime(2019, 8, 10, 15)
SEP_7 = datetime(2019, 9, 7, 15)
OCT_5 = datetime(2019, 10, 5, 15)
EVENING = datetime(2019, 10, 5, 18, 30)
OPENING = datetime(2020, 8, 1)
REVISED_AT = datetime(2019, 11, 1)
AUGUST = date(2019, 8, 1)
OCTOBER = date(2019, 10, 1)

DUPLICATED = Report("m1", "A", "B", 2, 0, AUG_3, 100, AUG_3 + 24 * HOUR)
RESENT = Report("m2", "B", "C", 1, 1, AUG_10, 50, AUG_10 + 2 * HOUR)
WRONG = Report("m3", "C", "B", 0, 1, OCT_5, None, OCT_5 + 200 * HOUR)
CORRECTED = WRONG._replace(home_score=2, away_score=0, received_at=REVISED_AT)
ABANDONED = Report("m6", "A", "C", 5, 0, SEP_7, 80, SEP_7 - HOUR)
VOIDED = ABANDONED._replace(home_score=None, away_score=None, received_at=REVISED_AT)
SENT_ONCE = [
    Report("m4", "A", "S", 1, 3, OCT_5, 300, OCT_5 + 4 * HOUR),
    Report("m5", "N", "A", 0, 1, EVENING, -1, EVENING + 6 * HOUR),
    Report("m7", "B", "A", 1, 0, OPENING, 150, OPENING + 168 * HOUR),
    Report("m8", " a", None, None, None, None, None, REVISED_AT),
]
REPORTS = [
    DUPLICATED,
    DUPLICATED,
    RESENT,
    RESENT._replace(received_at=REVISED_AT),
    WRONG,
    CORRECTED,
]
REPORTS += [ABANDONED, VOIDED, *SENT_ONCE]
TEAMS = [
    Team("A", city="Bay"),
    Team("B", city=" bay "),
    Team("C", city="Hill"),
    Team("S", city="Hill", league="South"),
    Team("N", league=None),
    Team("idle"),
]
VALID_LINE = "m,A,B,1,0,2018-01"
FILES = {
    "match_lines": {
        "a.csv": [f"\ufeff{MATCH_HEADER}", VALID_LINE, "", " ", "broken on purpose"],
        "b.csv": [VALID_LINE, VALID_LINE],
    },
    "team_lines": {"teams.csv": [TEAM_HEADER, "C,,Hill,South,"]},
    "season_archive_lines": {
        "old.tsv": [
            "A\t2010\t4\t0.5",
            "A\t2010\t4\t0.5",
            "Z\t2010\t0\t1.0",
            "B\t2010\t\\N\t1.0",
        ]
    },
}

SEASON_EXPECTED = {
    "league_standings": [
        ("North", 2020, "C", 2, 1, 1, 0, 3, 1, 4, 1),
        ("North", 2020, "A", 1, 1, 0, 0, 2, 0, 3, 2),
        ("North", 2020, "B", 3, 0, 1, 2, 1, 5, 1, 3),
        ("North", 2021, "B", 1, 1, 0, 0, 1, 0, 3, 1),
        ("North", 2021, "A", 1, 0, 0, 1, 0, 1, 0, 2),
    ],
    "standings_by_month": [
        ("North", 2020, AUGUST, "A", 1, 3, 2, 1),
        ("North", 2020, AUGUST, "C", 1, 1, 0, 2),
        ("North", 2020, AUGUST, "B", 2, 1, -2, 3),
        ("North", 2020, OCTOBER, "C", 2, 4, 2, 1),
        ("North", 2020, OCTOBER, "A", 1, 3, 2, 2),
        ("North", 2020, OCTOBER, "B", 3, 1, -4, 3),
        ("North", 2021, OPENING.date(), "B", 1, 3, 1, 1),
        ("North", 2021, OPENING.date(), "A", 1, 0, -1, 2),
    ],
    "league_champions": [
        ("North", 2020, "C", "A", 4, 1, 1),
        ("North", 2021, "B", "A", 3, 3, 1),
    ],
    "league_competitive_balance": [
        ("North", 2020, 3, 8, 6 / 24, 0.5),
        ("North", 2021, 2, 3, 3 / 6, 1.0),
    ],
    "league_season_rollup": [
        ("league_season", "North", 2020, 3, 18, 8, 18 / 8),
        ("league_season", "North", 2021, 2, 1, 1, 1.0),
        ("league_season", "South", 2020, 1, 3, 0, 6.0),
        ("league", "North", None, 3, 19, 9, 19 / 9),
        ("league", "South", None, 1, 3, 0, 6.0),
        ("season", None, 2020, 4, 21, 8, 21 / 8.5),
        ("season", None, 2021, 2, 1, 1, 1.0),
        ("all", None, None, 4, 22, 9, 22 / 9.5),
    ],
    "home_advantage": [
        ("North", 2020, 4, 2, 1, 1, 0.5, 1.5, 1.0),
        ("North", 2021, 1, 1, 0, 0, 1.0, 1.0, 0.0),
    ],
    "cross_league_results": [("North", "South", 1, 0, 0, 1, 1, 3)],
    "top_scoring_teams": [
        ("North", 2020, 1, "A", 5, 2.2),
        ("North", 2020, 2, "C", 5, 0.8),
        ("North", 2020, 3, "B", 6, 0.5),
    ],
    "scoreline_distribution": [
        (2020, 2, 0, 2, 0.4),
        (2020, 1, 1, 1, 0.2),
        (2020, 1, 3, 1, 0.2),
        (2020, 0, 1, 1, 0.2),
        (2021, 1, 0, 1, 1.0),
    ],
    "biggest_wins": [
        ("North", 1, "m1", AUG_3, "A", "B", 2, 0, 2),
        ("North", 2, "m3", OCT_5, "C", "B", 2, 0, 2),
        ("North", 3, "m5", EVENING, "A", "N", 1, 0, 1),
        ("North", 4, "m7", OPENING, "B", "A", 1, 0, 1),
        ("South", 1, "m4", OCT_5, "S", "A", 3, 1, 2),
    ],
    "team_career_totals": [
        ("A", 8, 6, 15.0, 15 / 14),
        ("B", 0, 7, 4.0, 4 / 7),
        ("C", 0, 5, 4.0, 0.8),
        ("S", 0, 1, 3.0, 3.0),
        ("N", 0, 1, 0.0, 0.0),
        ("Z", 0, 0, 0.0, None),
    ],
    "team_season_change": [
        ("A", 2020, 5, 2.2, None, None, 2.2),
        ("A", 2021, 1, 0.0, 2.2, -2.2, 11 / 6),
        ("B", 2020, 6, 0.5, None, None, 0.5),
        ("B", 2021, 1, 1.0, 0.5, 0.5, 4 / 7),
        ("C", 2020, 5, 0.8, None, None, 0.8),
        ("S", 2020, 1, 3.0, None, None, 3.0),
        ("N", 2020, 1, 0.0, None, None, 0.0),
    ],
    "head_to_head": [
        ("A", "B", 2, 1, 0, 1, 2, 1, OPENING),
        ("B", "C", 2, 0, 1, 1, 1, 3, OCT_5),
        ("A", "S", 1, 0, 0, 1, 1, 3, OCT_5),
        ("A", "N", 1, 1, 0, 0, 1, 0, EVENING),
    ],
    "team_form": [
        ("A", "m1", 1, "W", 3, 2.0),
        ("A", "m4", 2, "WL", 3, 1.5),
        ("A", "m5", 3, "WLW", 6, 4 / 3),
        ("A", "m7", 4, "WLWL", 6, 1.0),
        ("B", "m1", 1, "L", 0, 0.0),
        ("B", "m2", 2, "LD", 1, 0.5),
        ("B", "m3", 3, "LDL", 1, 1 / 3),
        ("B", "m7", 4, "LDLW", 4, 0.5),
        ("C", "m2", 1, "D", 1, 1.0),
        ("C", "m3", 2, "DW", 4, 1.5),
        ("S", "m4", 1, "W", 3, 3.0),
        ("N", "m5", 1, "L", 0, 0.0),
    ],
    "team_streaks": [
        ("A", 1, 1, 1, AUG_3),
        ("B", 1, 1, 1, OPENING),
        ("C", 1, 2, 0, OCT_5),
        ("S", 1, 1, 0, OCT_5),
        ("N", 0, 0, 1, None),
    ],
    "strength_of_schedule": [
        ("A", 2020, 3, 2.0, 0.5),
        ("B", 2020, 3, 1 / 3, 1.5),
        ("C", 2020, 2, 2.0, 0.0),
        ("S", 2020, 1, 3.0, 3.0),
        ("N", 2020, 1, 0.0, 1.5),
        ("A", 2021, 1, 0.0, None),
        ("B", 2021, 1, 3.0, None),
    ],
    "rest_day_effect": [
        (0, 1, 1.0, 3.0),
        (7, 1, 1.0, 1.0),
        (56, 2, 1.0, 1.5),
        (63, 1, 1.0, 0.0),
    ],
    "city_derbies": [("bay", 2, 2, 1.5, 125.0)],
    "home_attendance_stats": [
        ("A", 2020, 2, 2, 400, 200.0, 300),
        ("B", 2020, 1, 1, 50, 50.0, 50),
        ("C", 2020, 1, 0, None, None, None),
        ("N", 2020, 1, 0, None, None, None),
        ("B", 2021, 1, 1, 150, 150.0, 150),
    ],
    "kickoff_slot_profile": [
        (6, 0, 1, 150.0, 1.5),
        (6, 15, 4, 150.0, (0.5 + 0.5 + 1.5) / 3),
        (6, 18, 1, None, None),
    ],
    "schedule_clashes": [("A", OCT_5.date(), 2, OCT_5, 210)],
    "match_file_audit": [
        ("a.csv", 5, 2, 1, 1, True, False),
        ("b.csv", 2, 0, 1, 0, False, True),
    ],
    "match_quality_checks": [
        ("missing_team", 1, 1 / 12),
        ("unknown_team", 1, 1 / 12),
        ("self_match", 0, 0.0),
        ("missing_score", 2, 2 / 12),
        ("negative_score", 0, 0.0),
        ("missing_date", 1, 1 / 12),
        ("received_early", 1, 1 / 12),
        ("missing_attendance", 3, 3 / 12),
        ("negative_attendance", 1, 1 / 12),
    ],
    "repeated_match_audit": [
        ("m1", 2, 1, 1, "copied", DUPLICATED.received_at, DUPLICATED.received_at),
        ("m2", 2, 2, 1, "resent", RESENT.received_at, REVISED_AT),
        ("m3", 2, 2, 2, "changed", WRONG.received_at, REVISED_AT),
        ("m6", 2, 2, 2, "changed", ABANDONED.received_at, REVISED_AT),
    ],
    "team_reference_audit": [
        (" a", "unknown_team", 1, "A"),
        ("idle", "no_matches", 0, None),
        ("N", "no_league", 1, None),
    ],
    "league_total_reconciliation": [
        ("North", 18, 9, 19 / 9, 8, 2, 17 / 8),
        ("South", 1, 0, 6.0, 0, 1, None),
    ],
    "league_realignment_impact": [("North", 0, 1, 9, 6), ("South", 1, 0, 0, 3)],
    "league_report_overcount": [
        ("North", 9, 5, 19 / 9, 9 / 5),
        ("South", 0, 0, 6.0, 6.0),
    ],
    "league_suggestions": [("N", "North", 1, 1.0)],
    "late_arrival_report": [
        (AUGUST, 2, 0, 13.0, 24.0),
        (date(2019, 9, 1), 1, 0, -1.0, -1.0),
        (OCTOBER, 3, 1, 6.0, 200.0),
        (OPENING.date(), 1, 0, 168.0, 168.0),
    ],
    "match_version_history": [
        *(
            (report.match_id, 1, *report[1:], None)
            for report in (DUPLICATED, RESENT, *SENT_ONCE)
        ),
        *(
            (report.match_id, 1, *report[1:], REVISED_AT)
            for report in (WRONG, ABANDONED)
        ),
        *((report.match_id, 2, *report[1:], None) for report in (CORRECTED, VOIDED)),
    ],
}

EDGE_CASE_REPORTS = [
    Report("t1", "a", "E", 1, 0),
    Report("t2", "B", "F", 1, 0),
    Report("t3", "C", "D", 3, 2),
    Report("t4", "H", "G", 2, 0),
    *(
        Report(f"c{n}", "host", "guest", attendance=n)
        for n in (0, 90, 100, 110, 120, 180)
    ),
    *(Report(f"y{n}", "up", "flat", n, 0, datetime(2017 + n, 3, 1)) for n in (1, 2, 4)),
]
EDGE_CASE_EXPECTED = {
    "league_standings": [
        ("North", 2020, "H", 1, 1, 0, 0, 2, 0, 3, 1),
        ("North", 2020, "C", 1, 1, 0, 0, 3, 2, 3, 2),
        ("North", 2020, "B", 1, 1, 0, 0, 1, 0, 3, 3),
        ("North", 2020, "a", 1, 1, 0, 0, 1, 0, 3, 4),
        ("North", 2020, "D", 1, 0, 0, 1, 2, 3, 0, 5),
        ("North", 2020, "E", 1, 0, 0, 1, 0, 1, 0, 6),
        ("North", 2020, "F", 1, 0, 0, 1, 0, 1, 0, 7),
        ("North", 2020, "G", 1, 0, 0, 1, 0, 2, 0, 8),
    ],
    "league_champions": [("North", 2020, "H", "C", 3, 0, 1)],
    # An attendance of 180 is exactly five MADs from the median, so it does not exceed the threshold.
    "attendance_outliers": [("c0", "host", 2020, 0, 105.0, 15.0)],
    "team_scoring_trend": [("up", 3, 1.0, 2022, 5.0), ("flat", 3, 0.0, 2022, 0.0)],
}

EXPECTED = {("season", name): rows for name, rows in SEASON_EXPECTED.items()}
EXPECTED |= {("edges", name): rows for name, rows in EDGE_CASE_EXPECTED.items()}


@pytest.fixture(scope="module")
def comparisons(spark, tmp_path_factory):
    warehouse_dirs = {
        "season": write_warehouse(
            tmp_path_factory.mktemp("season"), REPORTS, TEAMS, **FILES
        ),
        "edges": write_warehouse(
            tmp_path_factory.mktemp("edges"), EDGE_CASE_REPORTS, map(Team, "aBCDEFGH")
        ),
    }

    def check_query(case: tuple[str, str]) -> None:
        assert_rows_equal(
            QUERIES[case[1]](spark, warehouse_dirs[case[0]]), EXPECTED[case]
        )

    with changed_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        return run_concurrently(check_query, EXPECTED)


@pytest.mark.parametrize("case", EXPECTED, ids="-".join)
def test_query_matches_hand_computed_rows(comparisons, case):
    comparisons[case].result()
