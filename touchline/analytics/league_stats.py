"""League statistics and records. Matches are reduced per team before joining the teams table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.scoring import (
    goals_per_match,
    outcome_counts,
    appearances_to_matches,
)
from touchline.operators.leagues import with_league
from touchline.operators.matches import get_decided_matches
from touchline.operators.ordered import top_n_per_group
from touchline.operators.pairs import merge_pair_records, build_pair_records
from touchline.operators.team_seasons import mean_goals, compute_team_totals

# Aggregation level names, indexed by the grouping id of a cube on league and season.
ROLLUP_LEVELS = ["league_season", "league", "season", "all"]


def compute_season_rollup(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute league report totals per league and season, per league, per season and overall."""
    goals = F.sum("total_goals")
    appearances = F.sum("matches_played")
    measures = {
        "team_count": F.count_distinct("team_id"),
        "goals": goals,
        "total_matches": appearances_to_matches(appearances),
        "avg_goals_per_match": goals_per_match(goals, appearances),
    }
    level = F.get(F.lit(ROLLUP_LEVELS), F.grouping_id().cast("int"))
    return (
        with_league(compute_team_totals(matches), teams)
        .cube("league", "season")
        .agg(
            level.alias("level"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("level", "league", "season", *measures)
    )


def compute_home_records(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Aggregate match outcomes and goals by the home team's league and season."""
    outcomes = ("home_wins", "draws", "away_wins")
    home_totals = matches.groupBy("home_team_id", "season").agg(
        F.count("*").alias("hosted"),
        *outcome_counts("home_score", "away_score", outcomes),
        F.sum("home_score").alias("home_goals"),
        F.sum("away_score").alias("away_goals"),
    )
    match_count = F.sum("hosted")
    return (
        with_league(home_totals, teams, "home_team_id")
        .groupBy("league", "season")
        .agg(
            match_count.alias("matches"),
            *(F.sum(name).alias(name) for name in outcomes),
            (F.sum("home_wins") / match_count).alias("home_win_share"),
            (F.sum("home_goals") / match_count).alias("avg_home_goals"),
            (F.sum("away_goals") / match_count).alias("avg_away_goals"),
        )
    )


def compute_league_head_to_head(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute the all-time record for each pair of distinct leagues whose teams have met."""
    with_league_a = with_league(
        build_pair_records(matches), teams, "side_a", "league_a"
    )
    cross_league_records = (
        with_league(with_league_a, teams, "side_b", "league_b")
        .filter(F.col("league_a") != F.col("league_b"))
        .withColumns({"side_a": F.col("league_a"), "side_b": F.col("league_b")})
    )
    return (
        merge_pair_records(cross_league_records)
        .withColumnsRenamed({"side_a": "league_a", "side_b": "league_b"})
        .drop("last_meeting")
    )


def rank_best_attacks(
    matches: DataFrame, teams: DataFrame, n: int = 3, min_matches: int = 5
) -> DataFrame:
    """Return the top ``n`` teams by goals per match for each league and season.

    Teams with fewer than ``min_matches`` matches are excluded.
    """
    eligible_teams = (
        compute_team_totals(matches)
        .filter(F.col("matches_played") >= min_matches)
        .select("*", mean_goals())
    )
    order_by = [F.desc("avg_goals_per_match"), F.desc("matches_played"), "team_id"]
    return top_n_per_group(
        with_league(eligible_teams, teams), ["league", "season"], order_by, n
    ).select(
        "league",
        "season",
        "position",
        "team_id",
        "matches_played",
        "avg_goals_per_match",
    )


def rank_biggest_wins(matches: DataFrame, teams: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` wins by goal margin, grouped by the winner's league.

    Only a team's own top ``n`` wins can qualify, so the rest are filtered out before the join.
    """
    match_columns = [
        "match_id",
        "match_date",
        "winner_id",
        "loser_id",
        "winner_score",
        "loser_score",
    ]
    margin = F.col("winner_score").cast("bigint") - F.col("loser_score")
    wins = get_decided_matches(matches).select(*match_columns, margin.alias("margin"))
    order_by = [F.desc("margin"), F.desc("winner_score"), "match_date", "match_id"]
    candidates = with_league(
        top_n_per_group(wins, ["winner_id"], order_by, n), teams, "winner_id"
    )
    return top_n_per_group(candidates, ["league"], order_by, n).select(
        "league", "position", *match_columns, "margin"
    )


def count_scorelines(matches: DataFrame) -> DataFrame:
    """Count each final score per season and compute its share of the season's matches."""
    season_total = F.sum("matches").over(Window.partitionBy("season"))
    return (
        matches.groupBy("season", "home_score", "away_score")
        .agg(F.count("*").alias("matches"))
        .withColumn("share", F.col("matches") / season_total)
    )
