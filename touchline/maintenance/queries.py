"""Queries that run the maintenance jobs against a warehouse folder.

Each query builds an earlier snapshot of its table in the scratch folder, applies the data
received since, and returns the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions.calendar import timestamp_ntz_literal
from touchline.maintenance import (
    backfill,
    current_matches,
    history,
    register,
    restatements,
    totals,
)
from touchline.operators.matches import build_repeated_match_filter
from touchline.operators.team_seasons import mean_goals
from touchline.sources.parquet import overwrite_table
from touchline.sources.scratch import materialize, release, scratch_folder
from touchline.sources.warehouse import read_feed, read_team_lines, read_teams


def team_season_totals_merge(
    spark: SparkSession, data_dir: str, since: str = "2024-01-01"
) -> DataFrame:
    """Merge reports received on or after ``since`` into the totals of all earlier reports."""
    feed = read_feed(spark, data_dir)
    is_new = F.col("received_at") >= timestamp_ntz_literal(since)
    table = totals.get_totals_table(spark, scratch_folder(spark, "totals"))
    totals.merge_reports(table, "history", feed.filter(~is_new))
    totals.merge_reports(table, "recent", feed.filter(is_new))
    return table.effect_of("recent").select(
        "team_id",
        "season",
        F.col("total_goals").alias("goals"),
        F.col("matches_played").alias("matches"),
        mean_goals(),
        "action",
    )


def season_backfill(
    spark: SparkSession, data_dir: str, since: str = "2024-09-01"
) -> DataFrame:
    """Rebuild the stored seasons that have results received on or after ``since``."""
    feed = read_feed(spark, data_dir)
    table_dir = scratch_folder(spark, "seasons")
    backfill.build_season_stats(
        feed.filter(F.col("received_at") < timestamp_ntz_literal(since)), table_dir
    )
    return backfill.backfill_season_stats(feed, table_dir, since)


def match_results_upsert(
    spark: SparkSession, data_dir: str, since: str = "2024-01-01"
) -> DataFrame:
    """Upsert corrections and new matches into the first reports received before ``since``."""
    report = F.struct(*schemas.REPORT_VALUE_COLUMNS, "received_at")
    first = F.min_by(report, "received_at")
    latest = F.max_by(report, "received_at")
    is_stored = F.min("received_at") < timestamp_ntz_literal(since)
    needs_upsert = ~is_stored | (F.min("received_at") < F.max("received_at"))
    batches = {
        "history": F.when(is_stored, first),
        "recent": F.when(needs_upsert, latest),
    }
    feed = read_feed(spark, data_dir)
    repeated_filter = build_repeated_match_filter(feed)
    repeated_reports, single_reports = repeated_filter.split(feed)
    by_match = repeated_reports.groupBy("match_id")
    candidates = materialize(
        by_match.agg(*(expr.alias(name) for name, expr in batches.items()))
    )

    table = current_matches.get_match_table(spark, scratch_folder(spark, "matches"))
    is_historical = F.col("received_at") < timestamp_ntz_literal(since)
    for name, in_batch in zip(batches, (is_historical, ~is_historical)):
        batch_reports = candidates.filter(F.isnotnull(name)).select(
            "match_id", f"{name}.*"
        )
        table.apply(name, single_reports.filter(in_batch).unionByName(batch_reports))
    release(candidates, repeated_filter.bitmaps)
    return table.effect_of("recent")


def team_season_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all corrections to the first-report totals and return the groups that changed."""
    changelog = totals.build_changelog(read_feed(spark, data_dir))
    changes = materialize(totals.compute_net_changes(changelog, per=["is_correction"]))
    table = totals.get_totals_table(spark, scratch_folder(spark, "totals"))
    totals.apply_changes(table, "first-reports", changes.filter("NOT is_correction"))
    return totals.apply_changes(
        table, "corrections", changes.filter("is_correction")
    ).select(
        "team_id",
        "season",
        F.col("matches_played").alias("matches"),
        F.col("total_goals").alias("goals"),
        "matches_change",
        "goals_change",
    )


def team_register_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the team export into the register and write the result, including league changes."""
    export = register.parse_team_export(read_team_lines(spark, data_dir))
    updated = register.upsert_teams(read_teams(spark, data_dir), export)
    return overwrite_table(updated, scratch_folder(spark, "register"))


def match_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every match version with its validity interval, so past reports can be reproduced."""
    versions = history.build_version_history(read_feed(spark, data_dir))
    return overwrite_table(versions, scratch_folder(spark, "history"))


def league_report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return league-season totals as of the end of each month in which they changed."""
    teams = read_teams(spark, data_dir)
    return restatements.compute_monthly_restatements(read_feed(spark, data_dir), teams)
