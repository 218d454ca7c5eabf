"""Tests for fuzzy name matching and team identity resolution."""

import random
from datetime import datetime
from itertools import combinations_with_replacement

import pytest

from tests import brute_force
from tests.comparing import assert_rows_equal, fetch_sql_rows
from tests.warehouses import Report, Team, write_warehouse
from touchline.audits import queries
from touchline.operators.duckdb_sql import PLAYED_SIDES
from touchline.operators.similar_text import find_similar_texts
from touchline.schemas import TEAM_HEADER


def test_candidates_match_brute_force(spark, data_dir):
    expected = brute_force.find_similar_teams(
        fetch_sql_rows(data_dir, "SELECT team_id, name, city FROM teams")
    )
    assert expected
    assert_rows_equal(queries.duplicate_team_candidates(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("max_edits", "block_side_limit"), [(1, 2), (2, 2), (2, 32), (3, 8)]
)
def test_splitting_oversized_blocks_preserves_all_pairs(
    spark, max_edits, block_side_limit
):
    rng = random.Random(max_edits)
    words = {
        "".join(rng.choices("ab\U0001f600", k=rng.randrange(9))) for _ in range(250)
    }
    texts = sorted(words | {f"united {word} club" for word in sorted(words)[::3]})
    expected = [
        (text_a, text_b, distance)
        for text_a, text_b in combinations_with_replacement(texts, 2)
        if (distance := brute_force.edit_distance(text_a, text_b)) <= max_edits
    ]
    texts_df = spark.createDataFrame(
        [(1, text) for text in texts], "scope int, text string"
    )
    pairs_df = find_similar_texts(texts_df, max_edits, block_side_limit)
    assert_rows_equal(
        pairs_df.selectExpr(
            "least(text_a, text_b)", "greatest(text_a, text_b)", "edits"
        ),
        expected,
    )


@pytest.mark.usefixtures("as_if_large")
def test_name_shared_by_many_teams_yields_each_pair_once(spark, tmp_path):
    teams = [Team(f"t{i}", "Owls" if i % 5 else "Owl", "Bay") for i in range(60)]
    candidates_df = queries.duplicate_team_candidates(
        spark, write_warehouse(tmp_path, teams=teams)
    )
    assert_rows_equal(
        candidates_df, brute_force.find_similar_teams([team[:3] for team in teams])
    )


def test_long_names_are_compared_without_truncation(spark, tmp_path):
    name = "".join(random.Random(1).choices("abcdef", k=5000))
    teams = [
        Team("a", name, "Bay"),
        Team("b", "x" + name[:-1], "Bay"),
        Team("c", name[:-3] + "xyz", "Bay"),
        Team("d", name, "Hill"),
    ]
    candidates_df = queries.duplicate_team_candidates(
        spark, write_warehouse(tmp_path, teams=teams)
    )
    assert_rows_equal(candidates_df, [("a", "b", "bay", 2)])


@pytest.fixture(scope="module")
def club_dir(tmp_path_factory) -> str:
    teams = [
        Team("owls", "Bay Owls", "Bay"),
        Team("owls-again", "bay olws", "BAY"),
        Team("owls-unused", "Bay Owls ", "Bay"),
        Team("owls-elsewhere", "Bay Owls", "Hill"),
        Team("owls-lower", "Bay Owls", "Bay", "South"),
        Team("owls-rival", "Bay Fowls", "Bay"),
        Team("owls-namesake", "Bay Owls", "Bay"),
        Team("foxes", "Dockside Foxes", "Bay"),
    ]
    csv_lines = [
        TEAM_HEADER,
        "foxes,Harbour City,Bay,North,",
        "foxes-new,Harbor City,Bay,North,",
    ]
    years_by_team = {
        "owls": [2016, 2017, 2018, 2019],
        "owls-again": [2019, 2020],
        "owls-namesake": [2017, 2018],
        "foxes": [2016, 2017],
        "foxes-new": [2018],
    }
    reports = [
        Report(f"{team}-{year}", team, "guest", 2, 0, datetime(year, 3, 1))
        for team, years in years_by_team.items()
        for year in years
    ]
    reports.append(Report("derby", "owls-rival", "owls", 1, 4, datetime(2016, 4, 1)))
    warehouse_dir = tmp_path_factory.mktemp("clubs")
    return write_warehouse(
        warehouse_dir, reports, teams, team_lines={"teams.csv": csv_lines}
    )


def test_merges_duplicates_but_not_distinct_teams_with_same_name(spark, club_dir):
    identities_df = queries.team_identities(spark, club_dir)
    assert identities_df.count() == 9
    assert_rows_equal(
        identities_df.filter("team_id != identity_id").drop("name"),
        [
            ("owls-again", "owls", "Bay Owls"),
            ("owls-unused", "owls", "Bay Owls"),
            ("foxes-new", "foxes", "Harbour City"),
        ],
    )


def test_opponents_are_not_merged_transitively(spark, tmp_path):
    teams = [Team(team, "Bay Owls", "Bay") for team in ("old", "new", "newer")]
    reports = [
        Report(f"m{n}", "old", "guest", match_date=datetime(2016, 3, 1))
        for n in range(3)
    ]
    data_dir = write_warehouse(
        tmp_path, [*reports, Report("derby", "new", "newer")], teams
    )
    assert (
        queries.team_identities(spark, data_dir)
        .filter("team_id != identity_id")
        .isEmpty()
    )


def test_merges_misspelt_ids_and_successor_that_played_predecessor(spark, tmp_path):
    teams = [Team(team, "Bay Owls", "Bay") for team in ("old", "new", "twin")] + [
        Team("TWIN")
    ]
    years_by_team = {
        "old": [2016, 2017],
        " OLD": [2018],
        "new": [2018],
        "twin": [2016, 2018],
    }
    reports = [
        Report(f"{team}-{year}", team, "TWIN", match_date=datetime(year, 3, 1))
        for team, years in years_by_team.items()
        for year in years
    ]
    reports.append(Report("derby", "New", "old", match_date=datetime(2018, 4, 1)))
    identities_df = queries.team_identities(
        spark, write_warehouse(tmp_path, reports, teams)
    )
    merged_df = identities_df.filter("team_id != identity_id").select(
        "team_id", "identity_id"
    )
    assert_rows_equal(merged_df, [(" OLD", "old"), ("new", "old"), ("New", "old")])


def test_season_stats_are_aggregated_by_identity(spark, club_dir):
    seasons_df = queries.team_identity_merge(spark, club_dir)
    assert_rows_equal(
        seasons_df.filter("identity_id = 'owls'").drop("identity_id", "identity_name"),
        [
            (2016, 1, 2, 6, 3.0),
            (2017, 1, 1, 2, 2.0),
            (2018, 1, 1, 2, 2.0),
            (2019, 2, 2, 4, 2.0),
            (2020, 1, 1, 2, 2.0),
        ],
    )


def test_identity_merge_preserves_match_and_goal_totals(spark, data_dir):
    seasons_df = queries.team_identity_merge(spark, data_dir)
    season_totals_sql = (
        f"SELECT season, count(*), sum(goals) FROM {PLAYED_SIDES} GROUP BY season"
    )
    expected = fetch_sql_rows(data_dir, season_totals_sql)
    assert_rows_equal(
        seasons_df.groupBy("season").sum("matches_played", "total_goals"), expected
    )
