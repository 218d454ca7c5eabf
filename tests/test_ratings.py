"""Compare ratings and graph results with brute-force reference implementations."""

import random
from datetime import datetime, timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparing import assert_rows_equal
from tests.side_by_side import run_concurrently
from tests.warehouses import Report, Team, write_warehouse
from touchline.operators import connectivity
from touchline.operators.connectivity import find_roots
from touchline.operators.graph import Graph, build_node_id_mapper
from touchline.operators.linear import ConvergenceError, solve
from touchline.operators.skew import GROUP_LIMIT_KEY
from touchline.ratings import match_elo, queries
from touchline.session import changed_settings

REFERENCE_IMPLEMENTATIONS = {
    queries.global_elo_ratings: (brute_force.elo_by_season, 1e-12),
    queries.schedule_adjusted_ratings: (brute_force.colley, 0.0005),
    queries.team_pagerank: (brute_force.pagerank, 1e-13),
    queries.competition_groups: (brute_force.linked_groups, 0),
    queries.win_chain_distance: (brute_force.win_chains, 0),
}


def make_win_chain(length: int, prefix: str = "t") -> list[Report]:
    """Build ``length`` match reports in which each team beats the next one."""
    team_ids = [f"{prefix}{i:03d}" for i in range(length + 1)]
    return [
        Report(f"m-{home}", home, away) for home, away in zip(team_ids, team_ids[1:])
    ]


def test_elo_history_matches_brute_force(spark, data_dir):
    matches = brute_force.load_played_matches(data_dir)
    leagues = brute_force.load_team_leagues(data_dir)
    expected = brute_force.elo_by_match(matches, leagues)
    assert_rows_equal(
        queries.league_elo_history(spark, data_dir), expected, tolerance=1e-11
    )


def test_elo_history_for_skewed_league_split_into_many_slices(
    spark, tmp_path, configure
):
    configure({GROUP_LIMIT_KEY: 50, "spark.sql.shuffle.partitions": 24})
    rng = random.Random(3)
    teams = [Team(f"t{i}") for i in range(200)]
    reports = [
        Report(
            f"m{hour}",
            "t0" if hour % 3 == 0 else rng.choice(teams).team_id,
            rng.choice(teams).team_id,
            rng.randrange(4),
            rng.randrange(3),
            datetime(2018, 1, 1) + timedelta(hours=9 * hour),
        )
        for hour in range(2500)
    ]
    small_league = [Team("A", league="South"), Team("B", league="South")]
    data_dir = write_warehouse(tmp_path, [*reports, Report("m")], teams + small_league)
    with (
        patch.object(
            match_elo, "cut_into_slices", wraps=match_elo.cut_into_slices
        ) as slice_spy,
        patch.object(
            match_elo, "_replay_moved", wraps=match_elo._replay_moved
        ) as replay_spy,
    ):
        ratings_df = queries.league_elo_history(spark, data_dir)

    assert slice_spy.call_args.args[-1] == 24 > 1 + replay_spy.call_count
    assert all(
        min(call.args[-1]) > i for i, call in enumerate(replay_spy.call_args_list)
    )
    matches = brute_force.load_played_matches(data_dir)
    leagues = brute_force.load_team_leagues(data_dir)
    assert_rows_equal(
        ratings_df, brute_force.elo_by_match(matches, leagues), tolerance=1e-11
    )


@pytest.fixture(scope="module")
def comparisons(spark, scenario):
    data_dir, settings = scenario
    matches = brute_force.load_played_matches(data_dir)

    def assert_matches_reference(query) -> None:
        reference_impl, tolerance = REFERENCE_IMPLEMENTATIONS[query]
        assert_rows_equal(query(spark, data_dir), reference_impl(matches), tolerance)

    with changed_settings(spark, settings):
        return run_concurrently(assert_matches_reference, REFERENCE_IMPLEMENTATIONS)


@pytest.mark.parametrize("query", REFERENCE_IMPLEMENTATIONS)
def test_query_matches_brute_force(comparisons, query):
    comparisons[query].result()


def test_pagerank_redistributes_rank_of_dangling_nodes(spark, tmp_path):
    data_dir = write_warehouse(tmp_path, make_win_chain(3) + make_win_chain(1, "u"))
    expected = brute_force.pagerank(brute_force.load_played_matches(data_dir))
    assert sum(rank for _, rank in expected) == pytest.approx(1)
    assert_rows_equal(queries.team_pagerank(spark, data_dir), expected, tolerance=1e-13)


def test_connected_components_handle_long_chains(spark, tmp_path):
    data_dir = write_warehouse(
        tmp_path, [*make_win_chain(300), *make_win_chain(2, "u"), Report("m", "", "z")]
    )
    expected = brute_force.linked_groups(brute_force.load_played_matches(data_dir))
    assert {row[2:] for row in expected} == {("t000", 301), ("u000", 3), ("", 2)}
    assert_rows_equal(queries.competition_groups(spark, data_dir), expected)


def test_win_chains_reach_full_depth_and_exclude_unreachable_teams(
    spark, tmp_path, monkeypatch
):
    row_counts = []
    original_materialize = connectivity.materialize_and_measure

    def materialize_and_count(df, **aggregations):
        materialized_df, metrics = original_materialize(
            df, **aggregations, written=F.count("*")
        )
        row_counts.append(metrics["written"])
        return materialized_df, metrics

    monkeypatch.setattr(connectivity, "materialize_and_measure", materialize_and_count)
    data_dir = write_warehouse(tmp_path, make_win_chain(11) + make_win_chain(2, "u"))
    expected = [(2020, f"t{i:03d}", "t000", i) for i in range(12)]
    assert_rows_equal(queries.win_chain_distance(spark, data_dir), expected)
    assert row_counts == [1] * 12 + [0]


def test_ratings_converge_with_many_head_to_head_matches(
    spark, tmp_path, scratch_tables
):
    head_to_head = [Report(f"d{i}", "t000", "t001", i % 3, 1) for i in range(3000)]
    data_dir = write_warehouse(tmp_path, head_to_head + make_win_chain(4))
    expected = brute_force.colley(brute_force.load_played_matches(data_dir))
    assert_rows_equal(
        queries.schedule_adjusted_ratings(spark, data_dir), expected, tolerance=0.0005
    )
    # Only the scratch tables for the pairs, the teams and the final iteration remain.
    assert scratch_tables() == 3


def test_solver_raises_when_not_converged(spark):
    equations_df = spark.createDataFrame(
        [(1, 3, 2, 1), (2, 4, 3, 0)], "node int, diagonal int, margin int, target int"
    )
    edges_df = spark.createDataFrame(
        [(1, 2, 1), (2, 1, 1)], "node int, neighbour int, weight int"
    )
    with pytest.raises(ConvergenceError):
        solve(equations_df, Graph.of(edges_df, 2), tolerance=1e-9, max_iterations=1)


def test_node_ids_are_unique_despite_hash_collisions(spark):
    def weak_hash(*columns):
        return F.pmod(F.xxhash64(*columns), F.lit(1000))

    nodes_df = spark.range(150)
    assert nodes_df.select(weak_hash("id")).distinct().count() < 150
    assert (
        nodes_df.select(build_node_id_mapper(nodes_df, ["id"], weak_hash)("id"))
        .distinct()
        .count()
        == 150
    )


def test_finds_roots_in_deep_forest(spark):
    edges = [(node, node - 1) for node in range(1, 10)] + [(21, 20)]
    roots_df = find_roots(spark.createDataFrame(edges, "node int, leader int"))
    assert_rows_equal(roots_df, [(node, 0) for node in range(1, 10)] + [(21, 20)])


def test_community_modularity_is_at_least_league_modularity(spark, sample_dir):
    rows = queries.schedule_communities(spark, sample_dir).collect()
    matches = brute_force.load_played_matches(sample_dir)
    leagues = brute_force.load_team_leagues(sample_dir)
    communities = {row.team_id: row.community_id for row in rows}

    assert sorted(row.team_id for row in rows) == sorted(
        {t for m in matches for t in m[1:3]}
    )
    assert all(row.league == leagues.get(row.team_id) for row in rows)
    assert all(
        communities[label] == label <= team for team, label in communities.items()
    )
    assert brute_force.modularity(matches, communities) >= brute_force.modularity(
        matches, leagues
    )


def test_communities_cover_every_team_once_on_edge_case_data(spark, odd_dir):
    rows = queries.schedule_communities(spark, odd_dir).collect()
    matches = brute_force.load_played_matches(odd_dir)
    communities = {row.team_id: row.community_id for row in rows}

    assert sorted(row.team_id for row in rows) == sorted(
        {t for m in matches for t in m[1:3]}
    )
    assert all(
        communities[label] == label <= team for team, label in communities.items()
    )
    assert brute_force.modularity(matches, communities) >= 0


@pytest.mark.usefixtures("as_if_large")
def test_communities_recover_loosely_connected_and_disconnected_leagues(
    spark, tmp_path
):
    groups = [[f"{prefix}{i}" for i in range(8)] for prefix in "abc"]
    pairs = [
        (home, away)
        for group in groups
        for home in group
        for away in group
        if home != away
    ]
    pairs += [("a1", "b1"), ("x", "y")]
    data_dir = write_warehouse(
        tmp_path, [Report("-".join(pair), *pair) for pair in pairs]
    )
    expected = [
        (team, None, group[0]) for group in [*groups, ["x", "y"]] for team in group
    ]
    assert_rows_equal(queries.schedule_communities(spark, data_dir), expected)
