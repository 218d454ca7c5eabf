"""A Poisson model of scores with an attack and a defence factor per team (Maher, 1982)."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.matches import (
    SCORE_COLUMNS,
    TEAM_ID_COLUMNS,
    explode_appearances,
)
from touchline.operators.skew import NO_HEAVY_KEYS, HeavyKeys
from touchline.operators.team_values import with_team_values
from touchline.sources.scratch import materialize, materialize_and_measure, release

# Scores outside this range are treated as data entry errors and excluded from training.
PLAUSIBLE_SCORE_RANGE = (0, 15)

# Pseudo-count of goals that shrinks factors toward average, avoiding extremes on small samples.
PRIOR_GOALS = 8.0

# Clamp expected goals to this range so the probability mass beyond the score limit is negligible.
_RATE_RANGE = (0.01, 15.0)
_SCORE_LIMIT = 40
_MIN_PROBABILITY = 1e-4


def has_plausible_scores() -> Column:
    """Return a predicate that is true when both scores are in the plausible range."""
    home_in_range, away_in_range = (
        F.col(score).between(*PLAUSIBLE_SCORE_RANGE) for score in SCORE_COLUMNS
    )
    return home_in_range & away_in_range


@dataclass(frozen=True)
class GoalModel:
    """Models expected goals as the home or away mean times team attack times opponent defence.

    ``factors`` has ``team_id``, ``attack`` and ``defence``; both factors are 1 for an average team.
    Joins to it are salted for the skewed teams in ``busy``.
    """

    home_mean: float
    away_mean: float
    factors: DataFrame
    busy: HeavyKeys = NO_HEAVY_KEYS

    @classmethod
    def fit(
        cls,
        matches: DataFrame,
        weight: Column,
        sweeps: int = 3,
        busy: HeavyKeys = NO_HEAVY_KEYS,
    ) -> "GoalModel":
        """Fit by iterative scaling: a factor is actual over expected goals, given the opponents.

        Matches are pre-aggregated by pairing, so iteration cost is independent of the match count.
        """
        pairings, metrics = materialize_and_measure(
            matches.filter(has_plausible_scores())
            .groupBy(*TEAM_ID_COLUMNS)
            .agg(
                F.sum(weight).alias("weight"),
                *(F.sum(weight * F.col(score)).alias(score) for score in SCORE_COLUMNS),
            ),
            **{
                score: F.try_divide(F.sum(score), F.sum("weight"))
                for score in SCORE_COLUMNS
            },
        )
        means = [
            1.0 if metrics[score] is None else metrics[score] for score in SCORE_COLUMNS
        ]
        factors = pairings.limit(0).selectExpr(
            "home_team_id AS team_id", "1D attack", "1D defence"
        )
        for _ in range(sweeps):
            previous_factors = factors
            factors = materialize(cls(*means, factors, busy)._rescaled(pairings))
            release(previous_factors)
        if sweeps:
            release(pairings)
        return cls(*means, factors, busy)

    def expected_goals(self, fixtures: DataFrame) -> DataFrame:
        """Add ``expected_home_goals`` and ``expected_away_goals``; unseen teams count as average."""
        return self._with_factors(fixtures).select(*fixtures.columns, *self.rates())

    def team_values(self) -> list[DataFrame]:
        """Return the factors as home team and away team lookup tables."""
        return [
            self.factors.toDF(f"{side}_team_id", f"{side}_attack", f"{side}_defence")
            for side in ("home", "away")
        ]

    def rates(self) -> list[Column]:
        """Return home and away expected goals for fixtures joined with :meth:`team_values`."""
        home_multiplier = F.expr("nvl(home_attack, 1D) * nvl(away_defence, 1D)")
        away_multiplier = F.expr("nvl(away_attack, 1D) * nvl(home_defence, 1D)")
        rates = {
            "expected_home_goals": self.home_mean * home_multiplier,
            "expected_away_goals": self.away_mean * away_multiplier,
        }
        min_rate, max_rate = (F.lit(bound) for bound in _RATE_RANGE)
        return [
            F.least(F.greatest(rate, min_rate), max_rate).alias(name)
            for name, rate in rates.items()
        ]

    def outcome_probabilities(self, fixtures: DataFrame) -> DataFrame:
        """Add ``p_home``, ``p_draw`` and ``p_away``, assuming the two scores are independent."""
        # Fold over goal counts, tracking P(score = k) and P(score < k) for each side.
        probabilities_sql = f"""aggregate(
            sequence(1, {_SCORE_LIMIT}),
            named_struct(
                'home_at', exp(-expected_home_goals), 'away_at', exp(-expected_away_goals),
                'home_below', 0D, 'away_below', 0D,
                'home', {_MIN_PROBABILITY}D, 'draw', {_MIN_PROBABILITY}D,
                'away', {_MIN_PROBABILITY}D),
            (p, goals) -> named_struct(
                'home_at', p.home_at * expected_home_goals / goals,
                'away_at', p.away_at * expected_away_goals / goals,
                'home_below', p.home_below + p.home_at, 'away_below', p.away_below + p.away_at,
                'home', p.home + p.home_at * p.away_below,
                'draw', p.draw + p.home_at * p.away_at,
                'away', p.away + p.away_at * p.home_below))"""
        total = "chances.home + chances.draw + chances.away"
        normalized = [
            f"chances.{name} / ({total}) AS p_{name}"
            for name in ("home", "draw", "away")
        ]
        return (
            self.expected_goals(fixtures)
            .withColumn("chances", F.expr(probabilities_sql))
            .selectExpr(*fixtures.columns, *normalized)
        )

    def _with_factors(self, fixtures: DataFrame) -> DataFrame:
        factor_columns = ["home_attack", "home_defence", "away_attack", "away_defence"]
        return with_team_values(fixtures, self.team_values(), self.busy).fillna(
            1.0, factor_columns
        )

    def _rescaled(self, pairings: DataFrame) -> DataFrame:
        home = f"{self.home_mean}D"
        away = f"{self.away_mean}D"
        expected_scored = (
            f"sum(weight * IF(at_home, {home} * away_defence, {away} * home_defence))"
        )
        expected_conceded = (
            f"sum(weight * IF(at_home, {away} * away_attack, {home} * home_attack))"
        )
        attack = (F.sum("goals") + PRIOR_GOALS) / (
            F.expr(expected_scored) + PRIOR_GOALS
        )
        defence = (F.sum("goals_against") + PRIOR_GOALS) / (
            F.expr(expected_conceded) + PRIOR_GOALS
        )
        return (
            explode_appearances(self._with_factors(pairings))
            .groupBy("team_id")
            .agg(attack.alias("attack"), defence.alias("defence"))
        )
