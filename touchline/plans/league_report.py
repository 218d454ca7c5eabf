"""The league report pipeline, from raw input files to the published summary.

Stage one aggregates match files into team-season files. Stage two joins those with team files and
publishes one JSON line per league. Each job validates its folders before writing and fully
overwrites its output, so it is idempotent and safe to rerun after an interruption.
"""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions.calendar import SeasonNaming
from touchline.functions.scoring import appearances_to_matches
from touchline.operators.leagues import RankedUnit, summarise_leagues
from touchline.operators.team_seasons import (
    TEAM_SEASON_KEYS,
    to_published_stats,
    restore_totals,
    compute_team_totals,
)
from touchline.plans.loads import quarantine_match_lines
from touchline.sources import match_csv
from touchline.sources.catalog import ReportTables
from touchline.sources.folders import validate_folders
from touchline.sources.league_json import read_league_summary, write_league_summary
from touchline.sources.team_csv import read_team_files
from touchline.sources.team_season_tsv import read_team_season_files, write_team_seasons

logger = logging.getLogger(__name__)


def build_league_report(
    matches: DataFrame,
    teams: DataFrame,
    rank: RankedUnit = "team_season",
    exact: bool = True,
) -> DataFrame:
    """Build both stages as one plan, with a single scan of the matches and no intermediate files.

    With ``exact=False``, goals are round-tripped through 32-bit averages, as in the file jobs.
    """
    totals = compute_team_totals(matches)
    if not exact:
        totals = restore_totals(to_published_stats(totals))
    return summarise_leagues(totals, teams, rank)


def run_team_seasons(
    spark: SparkSession,
    match_dir: str,
    output_dir: str,
    named_by: SeasonNaming = "end",
    quarantine_dir: str | None = None,
) -> dict[str, int]:
    """Run stage one: write matches played and mean goals scored per team and season.

    Malformed lines are skipped. Counts per reject reason are collected in the same scan, logged and
    returned. If ``quarantine_dir`` is set, a second scan writes the rejected lines there.
    """
    validate_folders(spark, inputs=[match_dir], outputs=[output_dir, quarantine_dir])
    lines = match_csv.read_match_files(spark, match_dir)
    if quarantine_dir:
        quarantine_match_lines(lines, quarantine_dir)

    validated = match_csv.validate_match_lines(lines)
    totals = compute_team_totals(
        match_csv.parse_matches(validated, named_by), [*TEAM_SEASON_KEYS, "reason"]
    )
    reject_metrics = Observation()
    write_team_seasons(
        to_published_stats(filter_and_count_rejects(totals, reject_metrics)), output_dir
    )
    return log_rejects(reject_metrics, match_dir)


def run_league_summary(
    spark: SparkSession,
    team_season_dir: str,
    team_dir: str,
    output_dir: str,
    rank: RankedUnit = "team_season",
    table_prefix: str = "",
) -> DataFrame:
    """Run stage two: publish the league summary and return it.

    All three folders remain registered as external tables; see :class:`ReportTables`.
    """
    validate_folders(spark, inputs=[team_season_dir, team_dir], outputs=[output_dir])
    tables = ReportTables(spark, table_prefix)
    tables.register_team_seasons(team_season_dir)
    tables.register_teams(team_dir)
    write_league_summary(
        _build_summary_from_files(spark, team_season_dir, team_dir, rank), output_dir
    )
    return tables.register_summary(output_dir)


def run_league_report(
    spark: SparkSession,
    input_dir: str,
    team_season_dir: str,
    output_dir: str,
    named_by: SeasonNaming = "end",
    rank: RankedUnit = "team_season",
    single_file: bool = True,
) -> DataFrame:
    """Run both stages on an input folder and return the published summary.

    ``input_dir`` contains the match files in ``datasource1`` and the team files in ``datasource4``.
    If stage one fails, the previously published summary is left unchanged.
    """
    match_dir = f"{input_dir}/{schemas.MATCH_FOLDER}"
    team_dir = f"{input_dir}/{schemas.TEAM_FOLDER}"
    validate_folders(
        spark, inputs=[match_dir, team_dir], outputs=[team_season_dir, output_dir]
    )
    run_team_seasons(spark, match_dir, team_season_dir, named_by)
    summary = _build_summary_from_files(spark, team_season_dir, team_dir, rank)
    write_league_summary(summary, output_dir, single_file)
    return read_league_summary(spark, output_dir)


def filter_and_count_rejects(
    totals: DataFrame, reject_metrics: Observation
) -> DataFrame:
    """Filter out totals with a reject ``reason`` and record their line counts in ``reject_metrics``.

    Malformed lines are aggregated with the valid ones and dropped only in the final Spark stage,
    where they amount to few rows and task retries cannot double-count them.
    """
    observed = totals.observe(
        reject_metrics, *map(_count_lines_with_reason, match_csv.REJECT_REASONS)
    )
    return observed.filter(F.isnull("reason"))


def log_rejects(reject_metrics: Observation, match_dir: str) -> dict[str, int]:
    """Log and return the rejected line count per reason. Call after the totals are written."""
    reject_counts = {
        reason: count for reason, count in reject_metrics.get.items() if count
    }
    if reject_counts:
        logger.warning(
            "skipped malformed match lines in %s: %s", match_dir, reject_counts
        )
    return reject_counts


def _build_summary_from_files(
    spark: SparkSession, team_season_dir: str, team_dir: str, rank: RankedUnit
) -> DataFrame:
    totals = restore_totals(read_team_season_files(spark, team_season_dir))
    return summarise_leagues(totals, read_team_files(spark, team_dir), rank)


def _count_lines_with_reason(reason: str) -> Column:
    appearance_count = F.sum(F.when(F.col("reason") == reason, F.col("matches_played")))
    return appearances_to_matches(appearance_count).alias(reason)
