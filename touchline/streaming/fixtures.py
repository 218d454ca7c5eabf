"""Streaming jobs that detect busy spells and return legs in the schedule, ignoring scores."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from touchline.functions.calendar import period_number
from touchline.operators.matches import TEAM_ID_COLUMNS, explode_appearances
from touchline.operators.skew import HeavyKeys
from touchline.streaming.base import (
    StreamJob,
    deduplicate_stream,
    for_each_batch,
    store_state_changes,
)

_SPELL_SCHEMA = "team_id string, spell_start timestamp_ntz, spell_end timestamp_ntz, fixtures bigint"
_FIXTURE_SCHEMA = "match_id string, home_team_id string, away_team_id string, match_date timestamp_ntz"
_LEG_SCHEMA = f"{_FIXTURE_SCHEMA}, return_match_id string, return_date timestamp_ntz"


class BusySpellStream(StreamJob):
    """Sessionizes each team's fixtures into spells with gaps of at most ``gap_days``.

    Spark's session windows need a watermark to emit changes, which would drop late fixtures. This
    job stores all spells, including short ones, so a late fixture can extend or merge any of them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_days: int = 4, min_fixtures: int = 3
    ):
        super().__init__(spark, folder)
        self.gap_days = gap_days
        self.min_fixtures = min_fixtures
        self.fixtures = self.table(
            "fixtures", "team_id string, match_date timestamp_ntz"
        )
        self.spells = self.table(
            "spells", _SPELL_SCHEMA, ["team_id", "spell_start"], part_by="hash(team_id)"
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        fixtures = (
            explode_appearances(stream)
            .select("team_id", "match_id", "match_date")
            .dropna()
        )
        return {"spells": for_each_batch(deduplicate_stream(fixtures), self._extend)}

    def result(self) -> DataFrame:
        # The filter is monotonic: spells only grow, and the tombstone for an absorbed spell carries
        # the merged spell's fixture count.
        return self.spells.read_where(
            F.col("fixtures") >= self.min_fixtures, lasting=True
        )

    def _extend(self, batch_name: str, batch_df: DataFrame) -> None:
        store_state_changes(self.fixtures, batch_name, batch_df)
        new_fixtures = self.fixtures.written_by(batch_name)
        new_spells = self._pieces(new_fixtures).withColumn("stored", F.lit(False))
        existing = self.spells.read_sifted(new_fixtures.select("team_id"))
        merged = self._unite(
            new_spells.unionByName(existing.withColumn("stored", F.lit(True)))
        )
        self.spells.apply(batch_name, merged, delete_when=F.col("absorbed"))

    def _pieces(self, fixtures: DataFrame) -> DataFrame:
        """Convert fixtures to single-fixture spells, pre-aggregating those of skewed teams.

        A team's fixtures within one period of ``gap_days`` always share a spell, so they can be
        aggregated up front. For non-skewed teams this would add a shuffle for little benefit.
        """
        spell_exprs = [
            "team_id",
            "match_date spell_start",
            "match_date spell_end",
            "1L fixtures",
        ]
        skewed_teams = HeavyKeys.find(fixtures, ["team_id"])
        if not skewed_teams:
            return fixtures.selectExpr(*spell_exprs)
        is_skewed = skewed_teams.include(["team_id"])
        aggregated = (
            fixtures.filter(is_skewed)
            .groupBy(
                "team_id", period_number("match_date", self.gap_days).alias("period")
            )
            .agg(
                F.min("match_date").alias("spell_start"),
                F.max("match_date").alias("spell_end"),
                F.count("*").alias("fixtures"),
            )
        )
        return (
            fixtures.filter(~is_skewed)
            .selectExpr(*spell_exprs)
            .unionByName(aggregated.drop("period"))
        )

    def _unite(self, spells: DataFrame) -> DataFrame:
        """Merge spells, returning the changed ones and any stored ones flagged as ``absorbed``.

        A spell is ``absorbed`` when it is merged into an earlier one.
        """
        team_window = Window.partitionBy("team_id").orderBy(
            "spell_start", F.desc("stored")
        )
        preceding_window = team_window.rowsBetween(Window.unboundedPreceding, -1)
        cutoff = F.max("spell_end").over(preceding_window) + _day_interval(
            self.gap_days
        )
        spell_window = Window.partitionBy("team_id", "spell_number")
        return (
            spells.withColumn(
                "absorbed", F.coalesce(F.col("spell_start") <= cutoff, F.lit(False))
            )
            .withColumn(
                "spell_number", F.count_if(~F.col("absorbed")).over(team_window)
            )
            .withColumns(
                {
                    "spell_end": F.max("spell_end").over(spell_window),
                    "fixtures": F.sum("fixtures").over(spell_window),
                    "unchanged": F.bool_and("stored").over(spell_window),
                }
            )
            .filter("NOT unchanged AND (stored OR NOT absorbed)")
        )


class ReturnLegStream(StreamJob):
    """Appends each pair of fixture and return leg within ``max_days``, in any arrival order.

    Fixtures are partitioned by time period. New fixtures are joined to stored ones on both team IDs
    and the period, so a micro-batch reads only nearby periods and compares only fixtures between
    the same teams. The two join sides are stored separately, so each scans only its own files.
    """

    def __init__(self, spark: SparkSession, folder: str, max_days: int = 21):
        super().__init__(spark, folder)
        self.max_days = max_days
        self.fixtures = self.table(
            "fixtures_by_host",
            f"{_FIXTURE_SCHEMA}, period long, smaller_hosts boolean",
            part_by="period",
            split_by="smaller_hosts",
        )
        self.pairs = self.table("pairs", _LEG_SCHEMA)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        scheduled = stream.filter(
            "home_team_id != away_team_id AND match_date IS NOT NULL"
        )
        fixtures = deduplicate_stream(
            scheduled.select("match_id", *TEAM_ID_COLUMNS, "match_date")
        )
        return {"pairs": for_each_batch(fixtures, self._pair)}

    def result(self) -> DataFrame:
        return self.pairs.read()

    def _pair(self, batch_name: str, batch_df: DataFrame) -> None:
        """Join new fixtures to their opposite legs from the current and earlier micro-batches."""
        self._take_over_unsplit(batch_name)
        store_state_changes(self.fixtures, batch_name, self._placed(batch_df))
        new = self.fixtures.written_by(batch_name)
        existing = self.fixtures.read_sifted(
            _opposite_leg_keys(self._within_reach(new)), before=batch_name
        )
        fixtures = new.selectExpr("*", "true AS is_new").union(
            existing.selectExpr("*", "false")
        )
        self.pairs.apply(batch_name, self._legs(fixtures))

    def _take_over_unsplit(self, batch_name: str) -> None:
        """Run a one-time migration of the legacy table that stored both join sides together."""
        legacy_table = self.table("fixtures", _FIXTURE_SCHEMA)
        if self.fixtures.is_new() and not legacy_table.is_new():
            self.fixtures.apply(
                "unsplit", self._placed(legacy_table.read(before=batch_name))
            )

    def _placed(self, fixtures: DataFrame) -> DataFrame:
        """Add the storage partitioning columns ``period`` and ``smaller_hosts``."""
        return fixtures.withColumns(
            {
                "period": self._period(F.col("match_date")),
                "smaller_hosts": F.col("home_team_id") < F.col("away_team_id"),
            }
        )

    def _legs(self, fixtures: DataFrame) -> DataFrame:
        """Self-join fixtures into pairs of first and return legs, at least one of which is new.

        The team with the smaller ID hosts exactly one of the two legs, so each fixture appears on
        only one side of the join.
        """
        left = fixtures.filter("smaller_hosts")
        right = self._within_reach(
            fixtures.filter("NOT smaller_hosts").drop("smaller_hosts")
        ).toDF(
            "other_id",
            *reversed(TEAM_ID_COLUMNS),
            "other_date",
            "period",
            "other_is_new",
        )
        gap = F.abs(F.col("other_date") - F.col("match_date"))
        source_cols = {
            "match_id": ("match_id", "other_id"),
            "home_team_id": TEAM_ID_COLUMNS,
            "away_team_id": TEAM_ID_COLUMNS[::-1],
            "match_date": ("match_date", "other_date"),
            "return_match_id": ("other_id", "match_id"),
            "return_date": ("other_date", "match_date"),
        }
        exprs = [
            f"IF(match_date < other_date, {a}, {b}) {n}"
            for n, (a, b) in source_cols.items()
        ]
        return (
            left.join(right, [*TEAM_ID_COLUMNS, "period"])
            .filter((gap > _day_interval(0)) & (gap <= _day_interval(self.max_days)))
            .filter("match_id != other_id AND (is_new OR other_is_new)")
            .selectExpr(*exprs)
        )

    def _within_reach(self, fixtures: DataFrame) -> DataFrame:
        """Explode each fixture into one row per ``period`` that could contain an opposite leg."""
        kickoff = F.col("match_date")
        max_gap = _day_interval(self.max_days)
        periods = F.sequence(
            self._period(kickoff - max_gap), self._period(kickoff + max_gap)
        )
        return fixtures.withColumn("period", F.explode(periods))

    def _period(self, timestamp: Column) -> Column:
        """Return the period number for a timestamp.

        Periods span several times ``max_days``, so few fixtures need to be joined against two.
        """
        return period_number(timestamp, 4 * self.max_days)


def _opposite_leg_keys(fixtures: DataFrame) -> DataFrame:
    join_keys = fixtures.selectExpr(*TEAM_ID_COLUMNS, "period", "NOT smaller_hosts")
    return join_keys.toDF(*reversed(TEAM_ID_COLUMNS), "period", "smaller_hosts")


def _day_interval(days: int) -> Column:
    return F.make_dt_interval(F.lit(days))
