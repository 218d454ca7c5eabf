"""Individual league report steps, for tracing a published value back to its source lines.

Each function runs the pipeline on a warehouse directory's raw inputs and stops after the named step.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions.calendar import season_of_month
from touchline.operators import leagues
from touchline.operators.team_seasons import (
    to_published_stats,
    restore_totals,
    compute_team_totals,
)
from touchline.plans.deliveries import InputExporter
from touchline.plans.league_report import build_league_report, run_league_summary
from touchline.sources import match_csv, warehouse
from touchline.sources.catalog import temporary_tables
from touchline.sources.league_json import read_league_summary, write_league_summary
from touchline.sources.line_tables import drop_headers
from touchline.sources.scratch import materialize, scratch_folder
from touchline.sources.team_csv import parse_team_lines, read_team_files
from touchline.sources.team_season_tsv import read_team_season_files, write_team_seasons

_LEAGUE_COVERAGE_SQL = """
    WITH lines AS (
        SELECT team_id, count(*) AS lines
        FROM {seasons} GROUP BY team_id
    ), delivered AS (
        SELECT league, count(*) AS team_lines, coalesce(sum(lines), 0) AS team_season_lines
        FROM {teams} LEFT JOIN lines USING (team_id)
        WHERE league IS NOT NULL
        GROUP BY league
    ), published AS (
        SELECT league, size(teams_ranking) AS entries FROM IDENTIFIER(:prefix || 'league_summary')
    )
    SELECT league, team_lines, team_season_lines, coalesce(entries, 0) AS published_entries
    FROM delivered LEFT JOIN published USING (league)
"""


def scan_matches_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each match line into seven positional string fields; missing fields are null."""
    lines = match_csv.read_match_files(
        spark, InputExporter(spark, data_dir).export_matches()
    )
    column_names = schemas.MATCH_HEADER.split(",")
    fields = [
        F.get("fields", index).alias(name) for index, name in enumerate(column_names)
    ]
    return match_csv.split_match_lines(lines).select(*fields)


def project_match_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores, season and rejection reason that stage one derives for each line."""
    season = season_of_month(F.col("year"), F.col("month")).alias("season")
    return _read_checked_lines(spark, data_dir).select(
        "file_name", "line_no", "home_score", "away_score", season, "reason"
    )


def drop_malformed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid matches, with the five columns that stage one uses."""
    return match_csv.get_valid_matches(_read_checked_lines(spark, data_dir)).select(
        "home_team_id", "away_team_id", "home_score", "away_score", "season"
    )


def team_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stage one's output with the goal totals that stage two derives from the averages."""
    return restore_totals(
        to_published_stats(compute_team_totals(drop_malformed_matches(spark, data_dir)))
    )


def sink_team_season_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the team-season files and read them back as a standalone stage two run would."""
    output_dir = scratch_folder(spark, "team-seasons")
    write_team_seasons(team_season_stats(spark, data_dir), output_dir)
    return read_team_season_files(spark, output_dir)


def join_team_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """The team-seasons that reach the summary, once per team line that gives them a league."""
    teams = parse_team_lines(warehouse.read_team_lines(spark, data_dir))
    team_seasons = leagues.with_league(team_season_stats(spark, data_dir), teams)
    return team_seasons.select(
        "league", "team_id", "season", "matches_played", "total_goals"
    )


def league_total_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute match totals and goal averages per league, without the rankings."""
    return leagues.compute_league_totals(join_team_league(spark, data_dir))


def rank_team_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ranking entry, including its season and match count."""
    team_seasons = materialize(join_team_league(spark, data_dir).drop("total_goals"))
    return leagues.rank_in_leagues(team_seasons)


def collect_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nested ranking for each league, without the totals."""
    return leagues.compute_league_rankings(join_team_league(spark, data_dir))


def join_totals_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join separately computed totals and rankings to cross-check the published summary."""
    team_seasons = materialize(join_team_league(spark, data_dir))
    return leagues.compute_league_totals(team_seasons).join(
        leagues.compute_league_rankings(team_seasons), "league"
    )


def sink_league_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report with exact goals and one rank per team, and read it back."""
    teams = parse_team_lines(warehouse.read_team_lines(spark, data_dir))
    summary = build_league_report(
        drop_malformed_matches(spark, data_dir), teams, rank="team"
    )
    output_dir = scratch_folder(spark, "league-summary")
    write_league_summary(summary, output_dir)
    return read_league_summary(spark, output_dir)


def external_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stage two's input line counts with the entries in its summary table, using SQL.

    Inputs are loaded with the job's own readers because CSV tables alter some edge-case lines.
    """
    exporter = InputExporter(spark, data_dir)
    folders = (
        exporter.export_archive(),
        exporter.export_teams(),
        scratch_folder(spark, "league-summary"),
    )
    with temporary_tables(spark) as tables:
        run_league_summary(spark, *folders, table_prefix=tables.prefix)
        return spark.sql(
            _LEAGUE_COVERAGE_SQL,
            args={"prefix": tables.prefix},
            seasons=read_team_season_files(spark, folders[0]),
            teams=read_team_files(spark, folders[1]),
        )


def _read_checked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_csv.validate_match_lines(
        drop_headers(warehouse.read_match_lines(spark, data_dir))
    )
