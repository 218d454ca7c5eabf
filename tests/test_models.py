"""Tests that evaluate the models on holdout matches against simple baselines."""

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.comparing import assert_rows_equal, connect, fetch_sql_rows
from tests.warehouses import (
    EXTREME_REPORTS,
    EDGE_CASE_TEAMS,
    Report,
    Team,
    generate_edge_case_reports,
    write_warehouse,
)
from touchline.models import queries
from touchline.operators.duckdb_sql import PLAYED_MATCHES, PLAYED_SIDES

FORECASTS = [
    queries.match_outcome_model,
    queries.expected_goals_model,
    queries.attendance_model,
]
HOLDOUT_START = datetime(2024, 8, 1)
SCORES = ["home_score", "away_score"]
STYLE_FEATURES_SQL = f"""
    SELECT team_id, avg(goals), avg(goals_against) FROM {PLAYED_SIDES}
    WHERE goals BETWEEN 0 AND 15 AND goals_against BETWEEN 0 AND 15
    GROUP BY team_id HAVING count(*) >= 10
"""


def run_forecast(query, spark, data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the training matches, and the holdout matches joined with their predictions."""
    with connect(data_dir) as connection:
        matches = connection.sql(f"FROM {PLAYED_MATCHES}").df()
    is_holdout = matches.match_date >= HOLDOUT_START
    predictions = query(spark, data_dir).toPandas()
    assert sorted(predictions.match_id) == sorted(matches.match_id[is_holdout])
    return matches[~is_holdout], matches.merge(predictions, on="match_id")


def get_outcome_labels(matches: pd.DataFrame) -> np.ndarray:
    return (1 - np.sign(matches.home_score - matches.away_score)).to_numpy(int)


def plausible(matches: pd.DataFrame) -> pd.DataFrame:
    return matches[
        matches.home_score.between(0, 15) & matches.away_score.between(0, 15)
    ]


def test_outcome_probabilities_beat_class_prior_baseline(spark, sample_dir):
    train, holdout = run_forecast(queries.match_outcome_model, spark, sample_dir)
    probabilities = holdout[["p_home", "p_draw", "p_away"]].to_numpy()
    assert ((probabilities > 0) & (probabilities < 1)).all()
    assert probabilities.sum(axis=1) == pytest.approx(1, abs=1e-9)

    class_priors = np.bincount(get_outcome_labels(train)) / len(train)
    log_loss = -np.log(
        probabilities[np.arange(len(holdout)), get_outcome_labels(holdout)]
    ).mean()
    assert log_loss <= 0.98 * -np.log(class_priors[get_outcome_labels(holdout)]).mean()


def test_expected_goals_beat_mean_baseline(spark, sample_dir):
    train, holdout = map(
        plausible, run_forecast(queries.expected_goals_model, spark, sample_dir)
    )
    actual = holdout[SCORES].to_numpy(float)
    predicted = holdout[["expected_home_goals", "expected_away_goals"]].to_numpy()
    baseline = train[SCORES].to_numpy(float).mean(axis=0)
    assert ((actual - predicted) ** 2).mean() <= 0.93 * (
        (actual - baseline) ** 2
    ).mean()


def test_predicted_attendance_beats_median_baseline(spark, sample_dir):
    train, holdout = (
        split[split.attendance > 0]
        for split in run_forecast(queries.attendance_model, spark, sample_dir)
    )
    actual = holdout.attendance.to_numpy(float)
    log_mae = np.abs(np.log(actual / holdout.predicted_attendance)).mean()
    assert log_mae <= 0.5 * np.abs(np.log(actual / train.attendance.median())).mean()


@pytest.mark.parametrize("query", FORECASTS)
def test_holdout_results_do_not_leak_into_predictions(spark, tmp_path, query):
    reports = generate_edge_case_reports(random.Random(5)) + EXTREME_REPORTS
    reports.append(Report("debut", "unseen", "also unseen", match_date=HOLDOUT_START))

    def alter_holdout_result(report: Report) -> Report:
        if None in report[3:6] or report.match_date < HOLDOUT_START:
            return report
        return report._replace(home_score=7, away_score=3, attendance=54321)

    original_rows = query(
        spark, write_warehouse(tmp_path / "a", reports, EDGE_CASE_TEAMS)
    ).collect()
    assert "debut" in {row.match_id for row in original_rows}
    assert all(0 < value < float("inf") for row in original_rows for value in row[1:])
    altered_dir = write_warehouse(
        tmp_path / "b", map(alter_holdout_result, reports), EDGE_CASE_TEAMS
    )
    assert_rows_equal(query(spark, altered_dir), original_rows)


@pytest.mark.parametrize("query", FORECASTS)
def test_forecasts_handle_empty_training_set(spark, tmp_path, query):
    data_dir = write_warehouse(tmp_path, [Report("m", match_date=HOLDOUT_START)])
    (row,) = query(spark, data_dir).collect()
    assert all(0 < value < float("inf") for value in row[1:])


def test_unseen_home_team_falls_back_to_league_attendance(spark, tmp_path):
    teams = [Team("big"), Team("new"), Team("small", league="South")]
    reports = [
        Report(f"{home_team}{i}", home_team, "guest", attendance=attendance)
        for home_team, attendance in (("big", 50_000), ("small", 500))
        for i in range(50)
    ]
    reports.append(Report("debut", "new", "guest", match_date=HOLDOUT_START))
    (row,) = queries.attendance_model(
        spark, write_warehouse(tmp_path, reports, teams)
    ).collect()
    assert row.predicted_attendance == pytest.approx(50_000, rel=0.01)


def test_style_clusters_are_compact_and_use_expected_features(spark, sample_dir):
    clusters_df = queries.team_style_clusters(spark, sample_dir)
    assert_rows_equal(
        clusters_df.drop("cluster_id"), fetch_sql_rows(sample_dir, STYLE_FEATURES_SQL)
    )

    teams = clusters_df.toPandas()
    features = teams[["avg_scored", "avg_conceded"]]
    centroids = features.groupby(teams.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (centroids.avg_scored - centroids.avg_conceded).is_monotonic_decreasing
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(teams)), teams.cluster_id]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.45 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_clustering_handles_fewer_distinct_points_than_clusters(spark, tmp_path):
    pairs = [("A", "B"), ("C", "D")]
    reports = [Report(f"{pair}{i}", *pair) for pair in pairs for i in range(10)]
    assert_rows_equal(
        queries.team_style_clusters(spark, write_warehouse(tmp_path, reports)),
        [
            ("A", 1.0, 0.0, 0),
            ("C", 1.0, 0.0, 0),
            ("B", 0.0, 1.0, 1),
            ("D", 0.0, 1.0, 1),
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_data_yields_finite_anomaly_scores_and_valid_clusters(spark, odd_dir):
    scored_df = queries.unusual_result_scores(spark, odd_dir).where(
        "surprise BETWEEN 0 AND 1e9"
    )
    played_match_ids = fetch_sql_rows(odd_dir, f"SELECT match_id FROM {PLAYED_MATCHES}")
    assert_rows_equal(scored_df.select("match_id"), played_match_ids)

    clusters_df = queries.team_style_clusters(spark, odd_dir).where(
        "cluster_id BETWEEN 0 AND 3"
    )
    assert_rows_equal(
        clusters_df.drop("cluster_id"), fetch_sql_rows(odd_dir, STYLE_FEATURES_SQL)
    )


def test_flags_only_injected_data_entry_errors(spark, tmp_path):
    rng = random.Random(2)
    typical_attendance = {"village": 300, "town": 3000, "city": 30_000, "port": 9000}
    reports = []
    for i in range(600):
        home, away = rng.sample(sorted(typical_attendance), 2)
        attendance = (
            int(typical_attendance[home] * rng.uniform(0.8, 1.2)) if i % 20 else None
        )
        kickoff = datetime(2019, 1, 5, 15) + timedelta(weeks=i // 4)
        scores = rng.randrange(5), rng.randrange(4)
        reports.append(Report(f"m{i}", home, away, *scores, kickoff, attendance))
    reports += [
        Report("extra digit", "village", "town", attendance=3000),
        Report("empty ground", "city", "town", attendance=0),
        Report("negative crowd", "city", "town", attendance=-1),
        Report("huge score", "town", "city", 1, 31, attendance=3000),
        Report("negative score", "town", "city", -1, 0, attendance=None),
    ]
    scored_df = queries.unusual_result_scores(spark, write_warehouse(tmp_path, reports))
    assert scored_df.where("surprise >= 0").count() == len(reports)
    assert_rows_equal(
        scored_df.where("suspect IS NOT NULL").select("match_id", "suspect"),
        [
            ("extra digit", "attendance"),
            ("empty ground", "attendance"),
            ("negative crowd", "attendance"),
            ("huge score", "score"),
            ("negative score", "score"),
        ],
    )
