"""Queries that replay warehouse history through each streaming job and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.scratch import scratch_folder
from touchline.sources.warehouse import read_feed, read_match_lines, read_teams
from touchline.streaming.alerts import AttendanceRecordStream, DistinctReportStream
from touchline.streaming.fixtures import BusySpellStream, ReturnLegStream
from touchline.streaming.replay import replay_feed, replay_match_files
from touchline.streaming.report import (
    LeagueSummaryStream,
    TeamSeasonStream,
    WeeklyGoalsStream,
)
from touchline.streaming.standings import LiveStandingsStream


def stream_team_season_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one's team-season statistics, kept current as match files land."""
    job = TeamSeasonStream(spark, scratch_folder(spark, "team-season-stream"))
    return replay_match_files(job, read_match_lines(spark, data_dir))


def stream_league_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the league summary, with one rank per team, as results arrive."""
    teams = read_teams(spark, data_dir)
    job = LeagueSummaryStream(spark, scratch_folder(spark, "summary-stream"), teams)
    return replay_feed(job, read_feed(spark, data_dir))


def stream_weekly_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate matches and goals by league and week, counting late results separately."""
    teams = read_teams(spark, data_dir)
    job = WeeklyGoalsStream(spark, scratch_folder(spark, "weekly-stream"), teams)
    return replay_feed(job, read_feed(spark, data_dir))


def stream_live_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update league standings from new, corrected and voided results."""
    teams = read_teams(spark, data_dir)
    job = LiveStandingsStream(spark, scratch_folder(spark, "standings-stream"), teams)
    return replay_feed(job, read_feed(spark, data_dir))


def stream_distinct_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, removing exact duplicates and unchanged resends."""
    job = DistinctReportStream(spark, scratch_folder(spark, "report-stream"))
    return replay_feed(job, read_feed(spark, data_dir))


def stream_attendance_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each delivery that breaks a team's home attendance record."""
    job = AttendanceRecordStream(spark, scratch_folder(spark, "record-stream"))
    return replay_feed(job, read_feed(spark, data_dir))


def stream_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's spells of three or more fixtures with gaps of at most four days."""
    job = BusySpellStream(spark, scratch_folder(spark, "spell-stream"))
    return replay_feed(job, read_feed(spark, data_dir))


def stream_return_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each fixture with its return legs in the following three weeks."""
    job = ReturnLegStream(spark, scratch_folder(spark, "return-leg-stream"))
    return replay_feed(job, read_feed(spark, data_dir))
