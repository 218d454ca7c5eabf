"""Test that shuffle volume stays low relative to input size. All IDs and results are synthetic."""

import random
from datetime import datetime, timedelta
from uuid import UUID

import numpy as np
import pytest

from tests.comparing import assert_rows_equal
from tests.traffic import measure_shuffle_bytes
from tests.warehouses import Report, Team, list_part_files, write_warehouse
from touchline.maintenance import queries as maintenance
from touchline.models import queries as models
from touchline.operators import linear
from touchline.operators.graph import Graph
from touchline.operators.matches import get_latest_reports, build_repeated_match_filter
from touchline.ratings import queries as ratings
from touchline.sources import sieve
from touchline.sources.parquet import overwrite_table
from touchline.sources.warehouse import read_feed
from touchline.streaming import queries as streaming

MATCH_COUNT = 20_000


@pytest.fixture(scope="module")
def long_ids_dir(tmp_path_factory) -> str:
    """Write a warehouse with eight-team leagues, UUID keys and every 25th match corrected."""
    rng = random.Random(5)
    ids = [str(UUID(int=rng.getrandbits(128))) for _ in range(MATCH_COUNT + 1000)]
    teams = [
        Team(team_id, league=f"league {n // 8}")
        for n, team_id in enumerate(ids[MATCH_COUNT:])
    ]
    reports = []
    for i, match_id in enumerate(ids[:MATCH_COUNT]):
        league_offset = 8 * rng.randrange(125)
        home, away = (
            team.team_id
            for team in rng.sample(teams[league_offset : league_offset + 8], 2)
        )
        match_date = datetime(2022, 8, 1) + timedelta(hours=i)
        values = (
            rng.randrange(5),
            rng.randrange(4),
            match_date,
            rng.randrange(100, 9000),
        )
        reports.append(Report(match_id, home, away, *values, match_date + timedelta(1)))
    for report in reports[::25]:
        reports.append(
            report._replace(home_score=6, received_at=report.received_at + timedelta(9))
        )
    return write_warehouse(tmp_path_factory.mktemp("long-ids"), reports, teams)


@pytest.fixture
def bytes_per_match(spark, long_ids_dir, configure):
    """Return a function that measures a query's shuffle bytes per match with auto-broadcast off."""
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.shuffle.partitions": 2}
    )
    return lambda query: (
        measure_shuffle_bytes(spark, lambda: query(spark, long_ids_dir).toArrow())
        / MATCH_COUNT
    )


@pytest.mark.parametrize(("max_bitmaps", "most_passing"), [(8192, 21_500), (1, 40_000)])
def test_bitmap_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_bitmaps, most_passing
):
    monkeypatch.setattr(sieve, "MAX_BITMAPS", max_bitmaps)
    df = spark.range(60_000).selectExpr("id", "string(nullif(id, 0)) AS key")
    candidates_df, unmatched_df = sieve.Sieve.of(
        df.filter("id % 3 = 0"), ["key"]
    ).split(df)
    assert unmatched_df.filter("id % 3 = 0").isEmpty()
    assert 60_000 - unmatched_df.count() == candidates_df.count() <= most_passing


def test_repeated_match_filter_preserves_latest_reports(spark, odd_dir):
    feed_df = read_feed(spark, odd_dir)
    assert_rows_equal(
        get_latest_reports(feed_df, build_repeated_match_filter(feed_df)),
        get_latest_reports(feed_df).collect(),
    )


@pytest.mark.usefixtures("as_if_large")
def test_block_solver_handles_hub_node_and_self_loop(
    spark, monkeypatch, scratch_tables
):
    monkeypatch.setattr(linear, "STEPS_PER_TABLE", 4)
    weights = np.triu(np.random.default_rng(1).random((40, 40)) < 0.05, 1).astype(int)
    weights[0, 1:], weights[5, 5] = 2, 1
    weights = weights + weights.T
    diagonal = weights.sum(axis=1) + 4
    targets = np.arange(40) % 7 - 3
    edges = [
        (src, dst, int(weights[src, dst])) for src, dst in np.argwhere(weights).tolist()
    ]
    rows = zip(range(40), diagonal.tolist(), [4] * 40, targets.tolist())
    equations_df = spark.createDataFrame(rows, ["node", "diagonal", "margin", "target"])
    graph = Graph.of(
        spark.createDataFrame(edges, ["node", "neighbour", "weight"]), len(edges)
    )

    expected = np.linalg.solve(np.diag(diagonal) - weights, targets)
    solution = dict(linear.solve(equations_df, graph, 1e-4).collect())
    assert solution == pytest.approx(dict(enumerate(expected)), abs=1e-4)
    assert scratch_tables() == 1


def test_rating_iterations_shuffle_only_numeric_values(bytes_per_match):
    assert bytes_per_match(ratings.schedule_adjusted_ratings) < 220


def test_unusual_result_scores_shuffle_matches_once_per_side(bytes_per_match):
    assert bytes_per_match(models.unusual_result_scores) < 400


def test_return_legs_shuffle_each_fixture_to_one_side_of_one_join(bytes_per_match):
    assert bytes_per_match(streaming.stream_return_legs) < 350


def test_upsert_does_not_shuffle_unchanged_matches(bytes_per_match):
    assert bytes_per_match(maintenance.match_results_upsert) < 150


def test_short_spells_are_shuffled_only_for_merging(bytes_per_match):
    assert bytes_per_match(streaming.stream_busy_spells) < 275


def test_expected_goals_model_is_fitted_on_narrow_rows(bytes_per_match):
    assert bytes_per_match(models.expected_goals_model) < 140


def test_match_outcome_model_is_fitted_on_narrow_rows(bytes_per_match):
    assert bytes_per_match(models.match_outcome_model) < 140


def test_high_cardinality_team_ids_are_dictionary_encoded(spark, tmp_path):
    df = spark.range(0, 1_000_000, numPartitions=1)
    team_ids_df = df.selectExpr("md5(string(pmod(hash(id), 100000))) AS team_id")
    assert overwrite_table(team_ids_df, str(tmp_path)).count() == 1_000_000
    assert sum(path.stat().st_size for path in list_part_files(tmp_path)) < 6_000_000


def test_only_corrections_are_joined_with_stored_matches(bytes_per_match):
    assert bytes_per_match(streaming.stream_live_standings) < 390
