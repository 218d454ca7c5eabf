"""Log-attendance model: a home team baseline plus away team and time slot effects."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.matches import TEAM_ID_COLUMNS
from touchline.operators.skew import NO_HEAVY_KEYS, HeavyKeys
from touchline.operators.team_values import with_team_values
from touchline.sources.scratch import materialize, materialize_and_measure

# Prior weights, measured in matches, that shrink each estimate toward its default.
HOST_PRIOR = 0.2
EFFECT_PRIOR = 5.0


@dataclass(frozen=True)
class CrowdModel:
    """Log-scale baselines and effects. Home teams without matches use their league's baseline."""

    overall_level: float
    hosts: DataFrame
    visitors: DataFrame
    slots: DataFrame
    busy: HeavyKeys

    @classmethod
    def fit(
        cls,
        matches: DataFrame,
        teams: DataFrame,
        weight: Column,
        busy: HeavyKeys = NO_HEAVY_KEYS,
    ) -> "CrowdModel":
        """Fit baselines on matches with positive attendance, then both effects on the residuals."""
        observations, metrics = materialize_and_measure(
            matches.filter(F.col("attendance") > 0).select(
                *TEAM_ID_COLUMNS,
                _hour_of_week(),
                weight.alias("weight"),
                F.log("attendance").alias("size")
            ),
            level=_weighted_mean("size", prior=0),
        )
        global_baseline = metrics["level"] or 0.0
        host_baselines = materialize(
            _estimate_host_baselines(observations, teams, global_baseline)
        )
        with_baselines = busy.join(observations, host_baselines, ["home_team_id"])
        residuals = with_baselines.withColumn("rest", F.expr("size - level"))
        effects = materialize(
            residuals.groupingSets(
                [["away_team_id"], ["slot"]], "away_team_id", "slot"
            ).agg(_weighted_mean("rest", EFFECT_PRIOR).alias("effect"))
        )
        visitor_effects = effects.filter(F.isnull("slot")).selectExpr(
            "away_team_id", "effect AS pull"
        )
        slot_effects = effects.filter(F.isnotnull("slot")).selectExpr(
            "slot", "effect AS timing"
        )
        return cls(global_baseline, host_baselines, visitor_effects, slot_effects, busy)

    def predict(self, fixtures: DataFrame, also: Sequence[DataFrame] = ()) -> DataFrame:
        """Add ``predicted_attendance``, using only the teams and the kick-off time.

        ``also`` lists extra home or away team lookups whose columns are added in the same joins.
        """
        baseline = F.coalesce("level", F.lit(self.overall_level))
        prediction = F.exp(baseline + F.zeroifnull("pull") + F.zeroifnull("timing"))
        slot_effects = F.broadcast(self.slots)
        lookups = [self.hosts, self.visitors, *also]
        extra_columns = [
            name
            for table in also
            for name in table.columns
            if name not in TEAM_ID_COLUMNS
        ]
        return (
            with_team_values(fixtures.select("*", _hour_of_week()), lookups, self.busy)
            .join(slot_effects, "slot", "left")
            .select(
                *fixtures.columns,
                *extra_columns,
                prediction.alias("predicted_attendance")
            )
        )


def _hour_of_week() -> Column:
    """Return the kick-off's hour of the week, which gives at most 168 slots."""
    return (F.weekday("match_date") * 24 + F.hour("match_date")).alias("slot")


def _weighted_mean(column: str, prior: float) -> Column:
    return F.try_divide(F.sum(F.col("weight") * F.col(column)), F.sum("weight") + prior)


def _estimate_host_baselines(
    observations: DataFrame, teams: DataFrame, global_baseline: float
) -> DataFrame:
    host_stats = observations.groupBy("home_team_id").agg(
        F.sum("weight").alias("weight"), _weighted_mean("size", prior=0).alias("size")
    )
    team_leagues = teams.selectExpr("team_id AS home_team_id", "league")
    hosts = materialize(host_stats.join(team_leagues, "home_team_id", "full"))
    league_means = materialize(
        hosts.groupBy("league").agg(F.avg("size").alias("league_size"))
    )
    prior_mean = F.coalesce("league_size", F.lit(global_baseline))
    smoothed_mean = (F.expr("weight * size") + HOST_PRIOR * prior_mean) / (
        F.col("weight") + HOST_PRIOR
    )
    return hosts.join(league_means, "league", "left").select(
        "home_team_id", F.coalesce(smoothed_mean, prior_mean).alias("level")
    )
