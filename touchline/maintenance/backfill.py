"""A team-season table partitioned by season; late results rebuild only the affected partitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.calendar import SEASON_START_MONTH, timestamp_ntz_literal
from touchline.operators.matches import filter_scored_reports
from touchline.operators.team_seasons import (
    TEAM_SEASON_KEYS,
    mean_goals,
    compute_team_totals,
)
from touchline.sources.parquet import overwrite_partitioned_table


def build_season_stats(feed: DataFrame, table_dir: str) -> DataFrame:
    """Overwrite the table with the statistics of all seasons in ``feed``."""
    return overwrite_partitioned_table(
        _compute_season_stats(filter_scored_reports(feed), False), table_dir, "season"
    )


def backfill_season_stats(feed: DataFrame, table_dir: str, since: str) -> DataFrame:
    """Recompute every season that has a result received at or after ``since``.

    All other partitions are left untouched. Returns the full table, with ``rebuilt`` set on the
    rows of recomputed seasons.
    """
    reports = filter_scored_reports(feed)
    recent = reports.filter(F.col("received_at") >= timestamp_ntz_literal(since))
    # There are few enough seasons to collect, and literal values allow predicate pushdown.
    seasons = [row.season for row in recent.select("season").distinct().collect()]
    statistics = _compute_season_stats(reports.filter(_in_seasons(seasons)), True)
    return overwrite_partitioned_table(
        statistics, table_dir, "season", keep_other_parts=True
    )


def _in_seasons(seasons: list[int]) -> Column:
    if not seasons:
        return F.lit(False)
    start_date = F.make_date(
        F.lit(min(seasons) - 1), F.lit(SEASON_START_MONTH), F.lit(1)
    )
    date_filter = F.col("match_date") >= start_date.cast("timestamp_ntz")
    return date_filter & F.col("season").isin(seasons)


def _compute_season_stats(matches: DataFrame, rebuilt: bool) -> DataFrame:
    return compute_team_totals(matches).select(
        *TEAM_SEASON_KEYS,
        "matches_played",
        mean_goals(),
        F.lit(rebuilt).alias("rebuilt")
    )
