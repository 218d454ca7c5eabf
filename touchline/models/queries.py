"""Queries that run the models against a warehouse folder.

Forecasts train on matches before ``held_out_from`` and predict the remaining matches from their
teams and kick-off times only.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.calendar import timestamp_ntz_literal
from touchline.models import surprise, team_profiles
from touchline.models.attendance import CrowdModel
from touchline.models.goals import GoalModel
from touchline.models.title_odds import simulate_title_odds
from touchline.operators.matches import (
    SCORE_COLUMNS,
    TEAM_ID_COLUMNS,
    find_skewed_teams,
    get_played_matches,
    build_repeated_match_filter,
    filter_scored_reports,
)
from touchline.operators.skew import HeavyKeys
from touchline.operators.team_values import TeamNumbers
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import read_feed, read_teams

LATEST_SEASON_START = "2024-08-01"

# Exponential decay factor applied to a match's weight per year of age.
YEARLY_DECAY = 0.8


def match_outcome_model(
    spark: SparkSession, data_dir: str, held_out_from: str = LATEST_SEASON_START
) -> DataFrame:
    """Predict home win, draw and away win probabilities for each held-out match."""
    model, fixtures = _train_goal_model(read_feed(spark, data_dir), held_out_from)
    return model.outcome_probabilities(fixtures).select(
        "match_id", "p_home", "p_draw", "p_away"
    )


def expected_goals_model(
    spark: SparkSession, data_dir: str, held_out_from: str = LATEST_SEASON_START
) -> DataFrame:
    """Predict home and away expected goals for each held-out match."""
    model, fixtures = _train_goal_model(read_feed(spark, data_dir), held_out_from)
    forecast = model.expected_goals(fixtures)
    return forecast.select("match_id", "expected_home_goals", "expected_away_goals")


def attendance_model(
    spark: SparkSession, data_dir: str, held_out_from: str = LATEST_SEASON_START
) -> DataFrame:
    """Predict attendance for each held-out match, including those with none reported."""
    train_df, fixtures, skewed_teams = _train_test_split(
        read_feed(spark, data_dir), held_out_from, ["attendance"]
    )
    model = CrowdModel.fit(
        train_df,
        read_teams(spark, data_dir),
        _recency_weight(held_out_from),
        skewed_teams,
    )
    return model.predict(fixtures).select("match_id", "predicted_attendance")


def season_title_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's final points and title probability as of 1 January."""
    feed = read_feed(spark, data_dir)
    matches = get_played_matches(feed, build_repeated_match_filter(feed))
    return simulate_title_odds(
        matches, read_teams(spark, data_dir), find_skewed_teams(feed)
    )


def team_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster teams into four playing styles by goals scored and conceded."""
    return team_profiles.cluster_playing_styles(
        get_played_matches(read_feed(spark, data_dir))
    )


def team_scoring_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each team's trend in goals per match across seasons and project its next season."""
    return team_profiles.fit_scoring_trends(
        filter_scored_reports(read_feed(spark, data_dir))
    )


def unusual_result_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score results and attendance for anomalies; ``suspect`` flags likely data entry errors."""
    feed = read_feed(spark, data_dir)
    matches = get_played_matches(feed, build_repeated_match_filter(feed))
    return surprise.score_anomalies(matches, read_teams(spark, data_dir))


def _train_goal_model(
    feed: DataFrame, held_out_from: str
) -> tuple[GoalModel, DataFrame]:
    """Return the fitted model and held-out fixtures, with numeric team IDs to keep rows narrow."""
    train_df, fixtures, skewed_teams = _train_test_split(
        TeamNumbers.of(feed).replace(feed), held_out_from, SCORE_COLUMNS
    )
    return (
        GoalModel.fit(train_df, _recency_weight(held_out_from), busy=skewed_teams),
        fixtures,
    )


def _train_test_split(
    feed: DataFrame, held_out_from: str, label_columns: list[str]
) -> tuple[DataFrame, DataFrame, HeavyKeys]:
    """Return labelled training matches, unlabelled held-out matches and the skewed team keys."""
    played = get_played_matches(feed, build_repeated_match_filter(feed))
    matches = materialize(
        played.select("match_id", *TEAM_ID_COLUMNS, "match_date", *label_columns)
    )
    is_held_out = F.col("match_date") >= timestamp_ntz_literal(held_out_from)
    return (
        matches.filter(~is_held_out),
        matches.filter(is_held_out).drop(*label_columns),
        find_skewed_teams(matches),
    )


def _recency_weight(as_of_date: str) -> Column:
    age_years = (
        F.datediff(F.to_date(F.lit(as_of_date)), F.to_date("match_date")) / 365.25
    )
    return F.pow(YEARLY_DECAY, age_years)
