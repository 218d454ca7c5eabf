"""Analytics queries that run against a warehouse folder.

Breakdowns of the league report count every scored match report, as the league report does. Sporting
statistics deduplicate to the latest report for each match.
"""

from pyspark.sql import DataFrame, SparkSession

from touchline.analytics import (
    crowds,
    estimates,
    league_stats,
    sequences,
    standings,
    team_stats,
)
from touchline.operators.matches import (
    find_skewed_teams,
    get_played_matches,
    filter_scored_reports,
)
from touchline.operators.pairs import build_pair_records
from touchline.operators.team_seasons import restore_totals
from touchline.sources.parquet import overwrite_table
from touchline.sources.scratch import scratch_folder
from touchline.sources.team_season_tsv import parse_team_season_lines
from touchline.sources.warehouse import read_archive_lines, read_feed, read_teams


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final standings per league and season."""
    return standings.compute_final_standings(
        _read_played_matches(spark, data_dir), read_teams(spark, data_dir)
    )


def standings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's standings at the end of each month."""
    return standings.compute_monthly_standings(
        _read_played_matches(spark, data_dir), read_teams(spark, data_dir)
    )


def league_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the champion, runner-up and winning margin per league and season."""
    return standings.find_champions(
        _read_played_matches(spark, data_dir), read_teams(spark, data_dir)
    )


def league_competitive_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how evenly points are distributed in each league and season."""
    return standings.compute_competitive_balance(
        _read_played_matches(spark, data_dir), read_teams(spark, data_dir)
    )


def league_season_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return league report totals by league and season, with subtotals and a grand total."""
    return league_stats.compute_season_rollup(
        _read_scored_reports(spark, data_dir), read_teams(spark, data_dir)
    )


def home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return home wins, draws, away wins and mean scores per league and season."""
    return league_stats.compute_home_records(
        _read_played_matches(spark, data_dir), read_teams(spark, data_dir)
    )


def cross_league_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return head-to-head records between leagues."""
    return league_stats.compute_league_head_to_head(
        _read_played_matches(spark, data_dir), read_teams(spark, data_dir)
    )


def top_scoring_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three teams by goals per match for each league and season."""
    return league_stats.rank_best_attacks(
        _read_scored_reports(spark, data_dir), read_teams(spark, data_dir)
    )


def biggest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five wins by goal margin, grouped by the winner's league."""
    return league_stats.rank_biggest_wins(
        _read_played_matches(spark, data_dir), read_teams(spark, data_dir)
    )


def scoreline_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each final score per season."""
    return league_stats.count_scorelines(_read_played_matches(spark, data_dir))


def team_career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time matches and goals per team across the season archive and the match feed."""
    archive = restore_totals(
        parse_team_season_lines(read_archive_lines(spark, data_dir))
    )
    return team_stats.compute_career_totals(
        archive, _read_scored_reports(spark, data_dir)
    )


def team_season_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's season-over-season change in goals per match."""
    return team_stats.compute_season_changes(_read_scored_reports(spark, data_dir))


def strength_of_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points per match and opponent strength for each team and season."""
    return team_stats.compute_schedule_strength(_read_played_matches(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time wins, draws and goals for each pair of teams."""
    records = build_pair_records(_read_played_matches(spark, data_dir))
    return records.withColumnsRenamed({"side_a": "team_a", "side_b": "team_b"})


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last five results for both teams after each match."""
    return sequences.compute_recent_form(
        _read_played_matches(spark, data_dir),
        find_skewed_teams(read_feed(spark, data_dir)),
    )


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest winning, unbeaten and losing streaks."""
    return sequences.find_longest_streaks(
        _read_played_matches(spark, data_dir),
        find_skewed_teams(read_feed(spark, data_dir)),
    )


def rest_day_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average goals and points by the number of rest days before a match."""
    return sequences.summarize_results_by_rest(_read_played_matches(spark, data_dir))


def city_derbies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return goal and attendance statistics for each city's derbies."""
    return crowds.summarize_derbies(
        _read_played_matches(spark, data_dir), read_teams(spark, data_dir)
    )


def home_attendance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, median and maximum home attendance per team and season."""
    return crowds.summarize_home_attendance(_read_played_matches(spark, data_dir))


def attendance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches whose attendance is far from the home team's season median."""
    return crowds.find_attendance_outliers(_read_played_matches(spark, data_dir))


def kickoff_slot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean attendance per weekday and hour, both raw and normalized by the home team's mean."""
    return crowds.summarize_kickoff_slots(_read_played_matches(spark, data_dir))


def approx_distinct_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct opponents for each team."""
    return estimates.estimate_distinct_opponents(read_feed(spark, data_dir))


def approx_active_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches and use them to estimate active teams per month and trailing year."""
    sketches = estimates.build_monthly_activity_sketches(read_feed(spark, data_dir))
    return estimates.estimate_active_teams(
        overwrite_table(sketches, scratch_folder(spark, "activity"))
    )


def approx_attendance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of attendance per league and season."""
    return estimates.estimate_attendance_quantiles(
        read_feed(spark, data_dir), read_teams(spark, data_dir)
    )


def approx_busiest_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teams with approximately 1% or more of a season's appearances."""
    return estimates.estimate_busiest_teams(_read_scored_reports(spark, data_dir))


def sampled_goal_average(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Write a deterministic sample of the matches and estimate each season's goals per match."""
    sample = get_played_matches(
        estimates.sample_reports(read_feed(spark, data_dir), fraction)
    )
    materialized_sample = overwrite_table(sample, scratch_folder(spark, "sample"))
    return estimates.estimate_goals_from_sample(
        _read_played_matches(spark, data_dir), materialized_sample
    )


def _read_scored_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_scored_reports(read_feed(spark, data_dir))


def _read_played_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_played_matches(read_feed(spark, data_dir))
