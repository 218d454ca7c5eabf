"""Scheduler entry points that apply each delivery from an input folder to the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from touchline.maintenance import backfill, current_matches, totals
from touchline.sources.folders import validate_folders, exists
from touchline.sources.scratch import materialize, scratch_scope
from touchline.sources.warehouse import read_reports


def run_totals_merge(
    spark: SparkSession, report_dir: str, table_dir: str, batch: str
) -> DataFrame:
    """Merge a Parquet folder of reports into team-season totals. Idempotent per batch name."""
    validate_folders(spark, inputs=[report_dir], outputs=[table_dir])
    table = totals.get_totals_table(spark, table_dir)
    totals.merge_reports(table, batch, read_reports(spark, report_dir))
    return table.read(matching=table.written_by(batch).select(*table.keys))


def run_match_upsert(
    spark: SparkSession,
    report_dir: str,
    table_dir: str,
    batch: str,
    totals_dir: str | None = None,
) -> DataFrame:
    """Upsert a Parquet folder of reports into the current matches table. Idempotent per batch name.

    If ``totals_dir`` is set, also update its team-season totals, retracting superseded versions.
    """
    validate_folders(spark, inputs=[report_dir], outputs=[table_dir, totals_dir])
    table = current_matches.get_match_table(spark, table_dir)
    current_matches.upsert_reports(table, batch, read_reports(spark, report_dir))
    if totals_dir:
        with scratch_scope():
            changes = materialize(
                totals.compute_net_changes(
                    current_matches.get_signed_changes(table, batch)
                )
            )
            totals.apply_changes(
                totals.get_totals_table(spark, totals_dir), batch, changes
            )
    return table.written_by(batch)


def run_backfill(
    spark: SparkSession, feed_dir: str, table_dir: str, since: str
) -> DataFrame:
    """Rebuild seasons with results received since a date, or build all if the table is new."""
    validate_folders(spark, inputs=[feed_dir], outputs=[table_dir])
    feed = read_reports(spark, feed_dir)
    if exists(spark, f"{table_dir}/_SUCCESS"):
        return backfill.backfill_season_stats(feed, table_dir, since)
    return backfill.build_season_stats(feed, table_dir)
