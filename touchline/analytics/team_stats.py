"""Season and career statistics per team."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.scoring import DRAW_POINTS, WIN_POINTS
from touchline.operators.pairs import explode_pair_sides, build_pair_records
from touchline.operators.skew import HeavyKeys
from touchline.operators.team_seasons import (
    TEAM_SEASON_KEYS,
    mean_goals,
    compute_team_totals,
)
from touchline.sources.scratch import materialize_counted


def compute_career_totals(archive: DataFrame, matches: DataFrame) -> DataFrame:
    """Combine archived season totals and recent matches into all-time totals per team."""
    archived_totals = archive.filter(
        F.isnotnull("team_id") & F.isnotnull("total_goals")
    ).selectExpr("team_id", "matches_played AS archived", "0 AS recent", "total_goals")
    recent_totals = compute_team_totals(matches, keys=["team_id"]).selectExpr(
        "team_id",
        "0 AS archived",
        "matches_played AS recent",
        "double(total_goals) AS total_goals",
    )
    total_matches = F.sum("archived") + F.sum("recent")
    return (
        archived_totals.unionByName(recent_totals)
        .groupBy("team_id")
        .agg(
            F.sum("archived").alias("archive_matches"),
            F.sum("recent").alias("recent_matches"),
            F.sum("total_goals").alias("goals"),
            F.try_divide(F.sum("total_goals"), total_matches).alias(
                "avg_goals_per_match"
            ),
        )
    )


def compute_season_changes(matches: DataFrame) -> DataFrame:
    """Compare each team-season's average goals to the prior season and the three-season average."""
    team_window = Window.partitionBy("team_id").orderBy("season")
    previous_avg, three_season_avg = (
        F.sum("total_goals").over(frame) / F.sum("matches_played").over(frame)
        for frame in (team_window.rangeBetween(-1, -1), team_window.rangeBetween(-2, 0))
    )
    return compute_team_totals(matches).select(
        *TEAM_SEASON_KEYS,
        "matches_played",
        mean_goals(),
        previous_avg.alias("previous_avg"),
        (mean_goals() - previous_avg).alias("avg_change"),
        three_season_avg.alias("three_season_avg"),
    )


def compute_schedule_strength(matches: DataFrame) -> DataFrame:
    """Compute points per match and average opponent strength for each team-season.

    An opponent's strength is its points per match against all other teams: its season totals minus
    the head-to-head record. This needs only one join between pair records and season totals.
    """
    pair_records, pair_count = materialize_counted(
        build_pair_records(matches, per=["season"]).drop(
            "a_goals", "b_goals", "last_meeting"
        )
    )
    draw_points = DRAW_POINTS * F.col("draws")
    head_to_head = explode_pair_sides(pair_records).select(
        *TEAM_SEASON_KEYS,
        "opponent_id",
        F.col("matches").alias("met"),
        (WIN_POINTS * F.col("wins") + draw_points).alias("points_taken"),
        (WIN_POINTS * F.col("losses") + draw_points).alias("points_given"),
    )
    season_totals = head_to_head.groupBy(*TEAM_SEASON_KEYS).agg(
        F.sum("met").alias("season_matches"),
        F.sum("points_taken").alias("season_points"),
    )
    match_count = F.col("met")
    strength = F.try_divide(
        F.col("season_points") - F.col("points_taken"),
        F.col("season_matches") - match_count,
    )
    rated_match_count = F.sum(F.when(strength.isNotNull(), match_count))
    return (
        HeavyKeys.find(head_to_head, TEAM_SEASON_KEYS, pair_count)
        .join(head_to_head, season_totals, TEAM_SEASON_KEYS)
        .groupBy(F.col("opponent_id").alias("team_id"), "season")
        .agg(
            F.sum(match_count).alias("matches"),
            (F.sum("points_given") / F.sum(match_count)).alias("points_per_match"),
            (F.sum(match_count * strength) / rated_match_count).alias(
                "opponent_strength"
            ),
        )
    )
