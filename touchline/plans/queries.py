"""Entry points for running the league report and load jobs against a warehouse directory.

Outputs are written to the application's scratch directory and read back as the returned DataFrame.
To persist an output, call the underlying job with your own paths.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import leagues
from touchline.operators.matches import explode_appearances, filter_scored_reports
from touchline.operators.team_seasons import (
    mean_goals,
    restore_totals,
    compute_team_totals,
)
from touchline.plans import league_report as report
from touchline.plans import loads
from touchline.plans.deliveries import InputExporter
from touchline.plans.release import run_release
from touchline.sources import warehouse
from touchline.sources.catalog import temporary_tables
from touchline.sources.league_json import read_league_summary, write_league_summary
from touchline.sources.line_tables import drop_headers
from touchline.sources.parquet import overwrite_table
from touchline.sources.scratch import scratch_folder
from touchline.sources.team_csv import parse_team_lines
from touchline.sources.team_season_tsv import (
    parse_team_season_lines,
    read_written_team_seasons,
)


def team_season_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage one on the raw match files: match count and mean goals per team and season."""
    output_dir = scratch_folder(spark, "team-seasons")
    report.run_team_seasons(
        spark, InputExporter(spark, data_dir).export_matches(), output_dir
    )
    return read_written_team_seasons(spark, output_dir)


def league_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage two on the season archive: match totals, mean goals and ranking per league."""
    exporter = InputExporter(spark, data_dir)
    with temporary_tables(spark) as tables:
        return report.run_league_summary(
            spark,
            exporter.export_archive(),
            exporter.export_teams(),
            scratch_folder(spark, "league-summary"),
            table_prefix=tables.prefix,
        )


def league_report_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the league report end to end, from raw match and team files to a single JSON file."""
    exporter = InputExporter(spark, data_dir)
    exporter.export_matches()
    exporter.export_teams()
    return report.run_league_report(
        spark,
        exporter.input_dir,
        scratch_folder(spark, "team-seasons"),
        scratch_folder(spark, "league-summary"),
    )


def league_report_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report from the raw files, deduplicating matches and teams."""
    exporter = InputExporter(spark, data_dir, ordered=True)
    exporter.export_matches()
    exporter.export_teams()
    return run_release(
        spark, exporter.input_dir, f"{scratch_folder(spark, 'release')}/leagues.json"
    )


def league_summary_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the season archive summary to a single file and return its first ten rows."""
    output_dir = scratch_folder(spark, "league-summary")
    write_league_summary(
        _build_archive_summary(spark, data_dir), output_dir, single_file=True
    )
    return leagues.preview_summary(read_league_summary(spark, output_dir))


def league_ranking_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the season archive summary, register it as a table and explode its rankings."""
    output_dir = scratch_folder(spark, "league-summary")
    write_league_summary(_build_archive_summary(spark, data_dir), output_dir)
    with temporary_tables(spark) as tables:
        return leagues.explode_rankings(tables.register_summary(output_dir))


def match_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw match files into a typed table partitioned by season."""
    match_dir = InputExporter(spark, data_dir).export_matches()
    return loads.load_match_files(spark, match_dir, scratch_folder(spark, "matches"))


def rejected_match_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw match lines that stage one rejects, with their rejection reasons."""
    lines = drop_headers(warehouse.read_match_lines(spark, data_dir))
    return loads.quarantine_match_lines(lines, scratch_folder(spark, "quarantine"))


def team_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw team files into a table."""
    team_dir = InputExporter(spark, data_dir).export_teams()
    return loads.load_team_files(spark, team_dir, scratch_folder(spark, "teams"))


def season_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived team-season files into typed columns and reconstruct goal totals."""
    return loads.read_season_archive(
        spark, InputExporter(spark, data_dir).export_archive()
    )


def league_summary_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the league summary from the match feed and teams table, with exact goal totals."""
    matches = filter_scored_reports(warehouse.read_feed(spark, data_dir))
    summary = report.build_league_report(matches, warehouse.read_teams(spark, data_dir))
    return overwrite_table(summary, scratch_folder(spark, "league-summary"))


def team_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the appearances fact table, with a home and an away row per scored match report."""
    appearances = explode_appearances(
        filter_scored_reports(warehouse.read_feed(spark, data_dir))
    ).select(
        "match_id",
        F.when(F.col("at_home"), "home").otherwise("away").alias("side"),
        "team_id",
        "opponent_id",
        "match_date",
        "season",
        "goals",
        "goals_against",
    )
    return overwrite_table(appearances, scratch_folder(spark, "appearances"))


def team_season_start_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute match count and mean goals per team and season, labelling seasons by start year."""
    matches = filter_scored_reports(
        warehouse.read_feed(spark, data_dir), named_by="start"
    )
    return compute_team_totals(matches).select(
        "team_id", "season", "matches_played", mean_goals()
    )


def league_team_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams within each league by total matches played across all seasons."""
    totals = compute_team_totals(
        filter_scored_reports(warehouse.read_feed(spark, data_dir)), keys=["team_id"]
    )
    teams = warehouse.read_teams(spark, data_dir)
    league_teams = leagues.with_league(totals, teams).select(
        "league", "team_id", "matches_played"
    )
    return leagues.rank_in_leagues(league_teams, leagues.large_leagues(teams))


def _build_archive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = restore_totals(
        parse_team_season_lines(warehouse.read_archive_lines(spark, data_dir))
    )
    teams = parse_team_lines(warehouse.read_team_lines(spark, data_dir))
    return leagues.summarise_leagues(totals, teams)
