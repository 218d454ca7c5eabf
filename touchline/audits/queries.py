"""Entry points that run the audits against a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from touchline.audits import deliveries, duplicate_teams, match_quality, report_impact
from touchline.maintenance.register import parse_team_export, upsert_teams
from touchline.operators.matches import (
    SCORE_COLUMNS,
    TEAM_ID_COLUMNS,
    get_played_matches,
    filter_scored_reports,
)
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import (
    read_feed,
    read_match_lines,
    read_team_lines,
    read_teams,
)


def match_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile line counts for each match file and flag missing headers."""
    return deliveries.reconcile_line_counts(read_match_lines(spark, data_dir))


def repeated_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches delivered more than once and classify them as copied, resent or changed."""
    return deliveries.find_duplicate_matches(read_feed(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delays by month to show when a report is safe to publish."""
    return deliveries.compute_arrival_delays(read_feed(spark, data_dir))


def match_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the match reports that fail each validation rule."""
    return match_quality.count_rule_failures(
        read_feed(spark, data_dir), read_teams(spark, data_dir)
    )


def schedule_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a team is recorded in more than one match."""
    return match_quality.find_double_bookings(
        get_played_matches(read_feed(spark, data_dir))
    )


def team_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teams silently dropped from the league report and suggest fixes for misspelt ids."""
    return report_impact.find_dropped_teams(
        read_feed(spark, data_dir), read_teams(spark, data_dir)
    )


def league_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each league's match total (appearances / 2) with intra- and cross-league matches."""
    matches = filter_scored_reports(read_feed(spark, data_dir))
    return report_impact.reconcile_totals(matches, read_teams(spark, data_dir))


def league_realignment_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how upserting the delivered team export would restate the league totals."""
    updated_register = upsert_teams(
        read_teams(spark, data_dir), _export(spark, data_dir)
    )
    return report_impact.compute_realignment_impact(
        filter_scored_reports(read_feed(spark, data_dir)), updated_register
    )


def league_report_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much copies, resends and superseded versions inflate each league's figures."""
    return report_impact.compute_overcount(
        read_feed(spark, data_dir), read_teams(spark, data_dir)
    )


def league_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a league for each unknown or unassigned team based on its opponents."""
    matches = get_played_matches(read_feed(spark, data_dir))
    return report_impact.infer_leagues(matches, read_teams(spark, data_dir))


def duplicate_team_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of registered teams that may be duplicates, based on city and name similarity."""
    return duplicate_teams.find_similar_teams(read_teams(spark, data_dir))


def team_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each team id to its club identity so merges can be reviewed before they are applied."""
    register = read_teams(spark, data_dir)
    export = _export(spark, data_dir)
    return duplicate_teams.resolve_club_identities(
        register, export, _materialize_results(spark, data_dir)
    )


def team_identity_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute season statistics with each re-registered or renamed club merged into one identity."""
    register = read_teams(spark, data_dir)
    export = _export(spark, data_dir)
    return duplicate_teams.aggregate_seasons_by_identity(
        register, export, _materialize_results(spark, data_dir)
    )


def _materialize_results(spark: SparkSession, data_dir: str) -> DataFrame:
    matches = get_played_matches(read_feed(spark, data_dir))
    return materialize(matches.select(*TEAM_ID_COLUMNS, *SCORE_COLUMNS, "season"))


def _export(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_team_export(read_team_lines(spark, data_dir))
