"""Test sketch-based and sample-based estimates against exact results."""

import math
from bisect import bisect_left, bisect_right

from tests.comparing import assert_rows_equal, fetch_sql_rows
from tests.warehouses import Report, write_warehouse
from touchline.analytics import estimates, queries
from touchline.operators.duckdb_sql import (
    LEAGUE_MEMBERS,
    PLAYED_MATCHES,
    SCORED_SIDES,
    SEASON,
    appearances_sql,
)
from touchline.sources.warehouse import read_feed

ALL_APPEARANCES = appearances_sql("match_results")


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_opponent_estimates(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        f"""SELECT team_id, count(*), count(DISTINCT opponent_id) FROM {ALL_APPEARANCES}
        WHERE team_id <> opponent_id GROUP BY ALL ORDER BY ALL""",
    )
    actual = sorted(queries.approx_distinct_opponents(spark, data_dir).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert all(
        row[2] >= 1 and is_within_tolerance(row[2], exact_row[2])
        for row, exact_row in zip(actual, exact)
    )


def test_active_team_estimates(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        f"""WITH active AS (
            SELECT DISTINCT team_id, date_trunc('month', match_date)::DATE AS first_day
            FROM {ALL_APPEARANCES} WHERE team_id IS NOT NULL AND match_date IS NOT NULL
        )
        SELECT m.first_day, count(*) FILTER (a.first_day = m.first_day), count(DISTINCT team_id)
        FROM (SELECT DISTINCT first_day FROM active) m
        JOIN active a ON a.first_day BETWEEN m.first_day - INTERVAL 11 MONTH AND m.first_day
        GROUP BY m.first_day ORDER BY ALL""",
    )
    actual = sorted(queries.approx_active_teams(spark, data_dir).collect())
    assert [row[0] for row in actual] == [row[0] for row in exact]
    assert all(
        is_within_tolerance(row[i], exact_row[i])
        for row, exact_row in zip(actual, exact)
        for i in (1, 2)
    )


def test_attendance_quantiles_are_within_rank_error(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        f"""SELECT league, {SEASON}, count(*), list(attendance ORDER BY attendance)
        FROM match_results JOIN {LEAGUE_MEMBERS} ON team_id = home_team_id
        WHERE match_date IS NOT NULL AND attendance >= 0 GROUP BY 1, 2 ORDER BY 1, 2""",
    )
    actual = sorted(queries.approx_attendance_quantiles(spark, data_dir).collect())
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    for row, (*_, count, attendances) in zip(actual, exact):
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            assert value in attendances
            assert bisect_left(attendances, value) / count <= quantile + 0.01
            assert bisect_right(attendances, value) / count >= quantile - 0.01


def assert_busiest_teams(spark, data_dir: str) -> None:
    exact = fetch_sql_rows(
        data_dir,
        f"""SELECT season, team_id, count(*), sum(count(*)) OVER (PARTITION BY season)
        FROM {SCORED_SIDES} GROUP BY season, team_id""",
    )
    actual = {
        row[:2]: row[2:]
        for row in queries.approx_busiest_teams(spark, data_dir).collect()
    }
    assert actual and actual.keys() <= {row[:2] for row in exact}
    for season, team, count, total in exact:
        if (season, team) in actual:
            estimate, reported_total = actual[season, team]
            assert count >= 0.005 * total and reported_total == total
            assert abs(estimate - count) <= 0.005 * total
        else:
            assert count < 0.01 * total


def test_busiest_teams(spark, data_dir):
    assert_busiest_teams(spark, data_dir)


def test_sketches_stay_accurate_at_high_cardinality(spark, tmp_path):
    home_teams = ["hub"] * 40 + ["just enough"] * 2 + [f"small{i}" for i in range(58)]
    reports = [Report(f"m{n}", home_teams[n % 100], f"guest{n}") for n in range(50_000)]
    data_dir = write_warehouse(tmp_path, reports)

    assert_busiest_teams(spark, data_dir)
    hub_row = (
        queries.approx_distinct_opponents(spark, data_dir)
        .filter("team_id = 'hub'")
        .first()
    )
    assert is_within_tolerance(hub_row.opponents_estimate, 20_000)
    assert is_within_tolerance(
        queries.approx_active_teams(spark, data_dir).first().year_estimate, 50_060
    )


def test_sampled_goal_average_is_within_sampling_error(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        f"""SELECT season, count(*), avg(home_score::BIGINT + away_score),
            stddev_pop(home_score::BIGINT + away_score)
        FROM {PLAYED_MATCHES} GROUP BY ALL ORDER BY ALL""",
    )
    actual = sorted(queries.sampled_goal_average(spark, data_dir).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    for (_, match_count, sample_size, estimate), (*_, mean, stddev) in zip(
        actual, exact
    ):
        assert (
            abs(sample_size - match_count / 10) <= 5 * math.sqrt(match_count / 10) + 2
        )
        assert (estimate is None) == (sample_size == 0)
        assert not sample_size or abs(estimate - mean) <= 5 * stddev / math.sqrt(
            sample_size
        )


def test_sampling_is_independent_of_row_order(spark, odd_dir):
    feed_df = read_feed(spark, odd_dir)
    reordered_df = spark.createDataFrame(feed_df.collect()[::-1], feed_df.schema)
    expected = estimates.sample_reports(feed_df, 0.1).collect()
    assert_rows_equal(estimates.sample_reports(reordered_df, 0.1), expected)
