"""Live league standings with retractions for corrected or voided results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from touchline import schemas
from touchline.analytics.standings import LEAGUE_SEASON, standings_order
from touchline.functions.scoring import points_won
from touchline.maintenance.current_matches import MATCH_LAYOUT, get_signed_changes
from touchline.operators.leagues import large_leagues, with_both_leagues
from touchline.operators.matches import (
    explode_appearances,
    find_skewed_teams,
    get_latest_reports,
    filter_valid_matches,
    build_repeated_match_filter,
)
from touchline.operators.ordered import with_row_number
from touchline.sources.scratch import materialize
from touchline.streaming.base import StreamJob, for_each_batch

_KEY_COLS = [*LEAGUE_SEASON, "team_id"]
_SCHEMA = (
    "league string, season int, team_id string, played bigint, points bigint, "
    "goals_for bigint, goals_against bigint, position int"
)


class LiveStandingsStream(StreamJob):
    """Maintains the latest version of each match and the league standings derived from them.

    Each micro-batch retracts superseded versions, adds the new ones, and re-ranks only the affected
    league seasons. Each version is stored with the league its teams shared at ingestion time, so it
    is retracted from the correct standings even if ``teams`` has since changed.
    """

    def __init__(self, spark: SparkSession, folder: str, teams: DataFrame):
        super().__init__(spark, folder)
        self.teams = teams
        self.large_leagues = large_leagues(teams)
        match_schema = f"{schemas.MATCH_RESULTS_SCHEMA}, league string"
        self.matches = self.table("matches", match_schema, **MATCH_LAYOUT)
        self.standings = self.table("standings", _SCHEMA, _KEY_COLS, part_by="season")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"standings": for_each_batch(stream, self._update)}

    def result(self) -> DataFrame:
        return self.standings.read().selectExpr(
            *_KEY_COLS,
            "played",
            "points",
            "goals_for - goals_against AS goal_difference",
            "position",
        )

    def _update(self, batch_name: str, reports: DataFrame) -> None:
        latest = get_latest_reports(reports, build_repeated_match_filter(reports))
        enriched = with_both_leagues(
            latest, self.teams, "left", find_skewed_teams(reports)
        )
        shared_league = F.expr("IF(home_league = away_league, home_league, NULL)")
        self.matches.apply(batch_name, enriched.withColumn("league", shared_league))

        deltas = materialize(self._changes(batch_name))
        existing = self.standings.read(
            matching=deltas.select(*LEAGUE_SEASON).distinct()
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in deltas.columns if name not in _KEY_COLS
        ]
        totals = (
            existing.drop("position")
            .unionByName(deltas)
            .groupBy(*_KEY_COLS)
            .agg(*sum_exprs)
        )
        has_no_matches = F.col("played") == 0
        order_by = [has_no_matches, *standings_order()]
        ranked = with_row_number(
            totals, LEAGUE_SEASON, order_by, "position", self.large_leagues
        )
        self.standings.apply(batch_name, ranked, delete_when=has_no_matches)

    def _changes(self, batch_name: str) -> DataFrame:
        """Return the batch's net change to each team's totals (additions minus retractions)."""
        signed_changes = get_signed_changes(self.matches, batch_name).filter(
            F.isnotnull("league")
        )
        sign = F.col("sign").cast("bigint")
        return (
            explode_appearances(filter_valid_matches(signed_changes))
            .groupBy(*_KEY_COLS)
            .agg(
                F.sum(sign).alias("played"),
                F.sum(sign * points_won()).alias("points"),
                F.sum(sign * F.col("goals")).alias("goals_for"),
                F.sum(sign * F.col("goals_against")).alias("goals_against"),
            )
        )
