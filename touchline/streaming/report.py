"""Streaming jobs for the league report: team seasons, the league summary and weekly totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from touchline import schemas
from touchline.functions.calendar import week_start
from touchline.functions.scoring import match_goals
from touchline.maintenance.totals import TOTALS_SCHEMA
from touchline.operators.leagues import summarise_leagues, with_league
from touchline.operators.matches import filter_scored_reports
from touchline.operators.skew import HeavyKeys
from touchline.operators.team_seasons import (
    TEAM_SEASON_KEYS,
    to_published_stats,
    compute_team_totals,
)
from touchline.sources import match_csv
from touchline.sources.folders import list_completed_subfolders, resolve_path
from touchline.sources.league_json import read_league_summary, write_league_summary
from touchline.sources.text_lines import skip_header_lines, add_split_row_number
from touchline.streaming.base import StreamJob, for_each_batch


class TeamSeasonStream(StreamJob):
    """Incrementally updates stage one's statistics from a stream of match file lines.

    Each micro-batch stores its increments to the totals. Malformed lines go to ``rejected``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = self.table(
            "team_seasons", TOTALS_SCHEMA, TEAM_SEASON_KEYS, summed=True
        )
        self.rejected = self.table(
            "rejected", "file_name string, line string, reason string"
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"team_seasons": for_each_batch(stream, self._add)}

    def result(self) -> DataFrame:
        return to_published_stats(self.totals.read())

    def _add(self, batch_name: str, lines: DataFrame) -> None:
        validated = match_csv.validate_match_lines(
            skip_header_lines(add_split_row_number(lines))
        )
        self.rejected.apply(batch_name, match_csv.get_rejected_lines(validated))
        self.totals.apply(
            batch_name, compute_team_totals(match_csv.get_valid_matches(validated))
        )


class LeagueSummaryStream(StreamJob):
    """Republishes the league summary, with one rank per team, from a stream of reports.

    Each snapshot is written to a new JSON Lines folder under ``summary``, so readers never see a
    partial write; :meth:`latest_edition` returns the current path. ``editions`` is the number of
    recent snapshots to retain, and applies only to those published by the current run.
    """

    def __init__(
        self, spark: SparkSession, folder: str, teams: DataFrame, editions: int = 24
    ):
        super().__init__(spark, folder)
        self.teams = teams
        self.editions = editions
        schema = "team_id string, matches_played bigint, total_goals bigint"
        self.totals = self.table("teams", schema, ["team_id"], summed=True)
        self._published: list[str] = []

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"summary": for_each_batch(filter_scored_reports(stream), self._publish)}

    def latest_edition(self) -> str:
        """Return the path of the latest complete summary snapshot."""
        snapshots = list_completed_subfolders(self.spark, f"{self.folder}/summary")
        if not snapshots:
            raise FileNotFoundError(
                f"no summary has been published in {self.folder} yet"
            )
        return f"{self.folder}/summary/{snapshots[-1]}"

    def result(self) -> DataFrame:
        return read_league_summary(self.spark, self.latest_edition())

    def _publish(self, batch_name: str, reports: DataFrame) -> None:
        self.totals.apply(batch_name, compute_team_totals(reports, keys=["team_id"]))
        snapshot_dir = f"{self.folder}/summary/{batch_name}"
        write_league_summary(
            summarise_leagues(self.totals.read(), self.teams), snapshot_dir
        )
        if snapshot_dir not in self._published:
            self._published.append(snapshot_dir)
        if len(self._published) > self.editions:
            file_system, oldest_path = resolve_path(self.spark, self._published.pop(0))
            file_system.delete(oldest_path, True)


class WeeklyGoalsStream(StreamJob):
    """Aggregates matches and goals by the home team's league and the week of kick-off.

    A week closes ``grace_days`` after it ends; later reports are counted separately and stored in
    ``late``. A watermark would depend on arrival order and drop late reports, so lateness is
    computed from each report's own ``match_date`` and ``received_at``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, teams: DataFrame, grace_days: int = 7
    ):
        super().__init__(spark, folder)
        self.teams = teams
        self.grace_days = grace_days
        self.late = self.table(
            "late", f"{schemas.MATCH_RESULTS_SCHEMA}, league string, week_start date"
        )
        self.weeks = self.table(
            "weeks",
            "league string, week_start date, matches bigint, goals bigint, late_rows bigint",
            ["league", "week_start"],
            summed=True,
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        days_since_week_start = F.datediff(F.to_date("received_at"), "week_start")
        reports = (
            filter_scored_reports(stream)
            .withColumn("week_start", week_start("match_date"))
            .withColumn("is_late", days_since_week_start >= 7 + self.grace_days)
        )
        return {"weeks": for_each_batch(reports, self._add)}

    def result(self) -> DataFrame:
        return self.weeks.read()

    def _add(self, batch_name: str, reports: DataFrame) -> None:
        skewed_teams = HeavyKeys.find(reports, ["home_team_id"])
        enriched = with_league(reports, self.teams, "home_team_id", busy=skewed_teams)
        is_late = F.col("is_late")
        increments = enriched.groupBy(*self.weeks.keys).agg(
            F.count_if(~is_late).alias("matches"),
            F.sum(F.when(is_late, 0).otherwise(match_goals())).alias("goals"),
            F.count_if(is_late).alias("late_rows"),
        )
        self.late.apply(batch_name, enriched.filter(is_late))
        self.weeks.apply(batch_name, increments)
