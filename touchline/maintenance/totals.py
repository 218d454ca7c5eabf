"""Team-season totals, updated incrementally from new matches and corrections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators.matches import explode_appearances, filter_scored_reports
from touchline.operators.team_seasons import TEAM_SEASON_KEYS, compute_team_totals
from touchline.sources.keyed_table import KeyedTable

TOTALS_SCHEMA = "team_id string, season int, matches_played bigint, total_goals bigint"


def get_totals_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Return the totals table in ``table_dir``. Batches store deltas, which are summed on read."""
    return KeyedTable(
        spark, table_dir, TOTALS_SCHEMA, TEAM_SEASON_KEYS, summed=True, part_by="season"
    )


def merge_reports(table: KeyedTable, batch: str, reports: DataFrame) -> None:
    """Merge reports into the table without reading existing totals. Idempotent per batch name."""
    table.apply(batch, compute_team_totals(filter_scored_reports(reports)))


def build_changelog(feed: DataFrame) -> DataFrame:
    """Convert the feed to signed reports that sum to the latest version of each match.

    A match's first report has ``sign`` 1. If its latest report differs, two ``is_correction`` rows
    are added: a retraction of the first report (-1) and an insertion of the latest (1).
    """
    version = F.struct(*schemas.REPORT_VALUE_COLUMNS)
    first = F.min_by(version, "received_at")
    latest = F.max_by(version, "received_at")
    return (
        feed.groupBy("match_id")
        .agg(first.alias("first"), latest.alias("latest"))
        .selectExpr(
            "first != latest AS changed",
            """stack(3, false, 1, first, true, -1, first, true, 1, latest)
                AS (is_correction, sign, version)""",
        )
        .filter("changed OR NOT is_correction")
        .select("is_correction", "sign", "version.*")
    )


def compute_net_changes(
    signed_reports: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """``matches_change`` and ``goals_change`` of the team-seasons that signed reports change."""
    sign = F.col("sign").cast("bigint")
    return (
        explode_appearances(filter_scored_reports(signed_reports))
        .groupBy(*per, *TEAM_SEASON_KEYS)
        .agg(
            F.sum(sign).alias("matches_change"),
            F.sum(sign * F.col("goals")).alias("goals_change"),
        )
        .filter("matches_change != 0 OR goals_change != 0")
    )


def apply_changes(table: KeyedTable, batch: str, changes: DataFrame) -> DataFrame:
    """Idempotently apply net changes to the stored totals, deleting groups with no matches left.

    Returns the changes with the new totals. ``changes`` is read more than once.
    """
    deltas = changes.select(*TEAM_SEASON_KEYS, "matches_change", "goals_change")
    table.apply(batch, deltas.toDF(*TEAM_SEASON_KEYS, "matches_played", "total_goals"))
    previous_totals = table.read(
        before=batch, matching=changes.select(*TEAM_SEASON_KEYS)
    )
    return changes.join(previous_totals, list(TEAM_SEASON_KEYS), "left").withColumns(
        {
            "matches_played": F.zeroifnull("matches_played") + F.col("matches_change"),
            "total_goals": F.zeroifnull("total_goals") + F.col("goals_change"),
        }
    )
