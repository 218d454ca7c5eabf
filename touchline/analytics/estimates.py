"""Approximate statistics for quick exploration, using mergeable sketches and deterministic sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.calendar import month_start, season_of
from touchline.functions.scoring import match_goals
from touchline.operators.leagues import with_league
from touchline.operators.matches import explode_appearances
from touchline.operators.skew import HeavyKeys

# Log2 of the HyperLogLog (HLL) bucket counts; the standard errors are 1.2% and 0.8%.
OPPONENT_SKETCH_BITS = 13
ACTIVITY_SKETCH_BITS = 14

# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Enough counters to keep each team's count error below 0.1% of the season's appearances.
MAX_TRACKED_TEAMS = 3000


def estimate_distinct_opponents(feed: DataFrame) -> DataFrame:
    """Return the report count and approximate distinct opponent count for each team."""
    return (
        explode_appearances(feed.filter(F.col("home_team_id") != F.col("away_team_id")))
        .groupBy("team_id")
        .agg(
            F.count("*").alias("appearances"),
            F.hll_sketch_estimate(
                _id_sketch("opponent_id", OPPONENT_SKETCH_BITS)
            ).alias("opponents_estimate"),
        )
    )


def build_monthly_activity_sketches(feed: DataFrame) -> DataFrame:
    """Build a mergeable HLL sketch (about 8 KB) of the team ids in each month's reports."""
    return (
        explode_appearances(feed.filter(F.isnotnull("match_date")))
        .filter(F.isnotnull("team_id"))
        .groupBy(month_start("match_date").alias("month_start"))
        .agg(_id_sketch("team_id", ACTIVITY_SKETCH_BITS).alias("teams"))
    )


def estimate_active_teams(sketches: DataFrame, window_months: int = 12) -> DataFrame:
    """Estimate active teams per month and over the trailing ``window_months``, using only sketches."""
    current_month_sketch = F.when(F.col("age") == 0, F.col("teams"))
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_months - 1)))
        )
        .groupBy(F.add_months("month_start", "age").alias("month_start"))
        .agg(
            F.max(F.hll_sketch_estimate(current_month_sketch)).alias("month_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("teams")).alias("year_estimate"),
        )
        .filter(F.isnotnull("month_estimate"))
    )


def estimate_attendance_quantiles(feed: DataFrame, teams: DataFrame) -> DataFrame:
    """Estimate percentiles of reported home attendance per league and season."""
    home_attendance = feed.filter(
        F.isnotnull("match_date") & (F.col("attendance") >= 0)
    ).select("home_team_id", "match_date", "attendance")
    skewed_keys = HeavyKeys.find(home_attendance, ["home_team_id"])
    quantiles = F.percentile_approx(
        "attendance", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_league(home_attendance, teams, "home_team_id", busy=skewed_keys)
        .groupBy("league", season_of("match_date").alias("season"))
        .agg(F.count("*").alias("matches"), quantiles.alias("quantiles"))
        .withColumns(
            {name: F.get("quantiles", index) for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def estimate_busiest_teams(matches: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find teams with approximately ``min_share`` or more of a season's appearances.

    Uses one top-k sketch per season. The threshold is 25% below ``min_share`` so that sketch error
    cannot cause false negatives.
    """
    threshold = 0.75 * min_share
    max_qualifying_teams = int(1 / threshold) + 1
    max_items_tracked = max(MAX_TRACKED_TEAMS, 20 * max_qualifying_teams)
    top_teams = F.expr(
        f"approx_top_k(team_id, {2 * max_qualifying_teams}, {max_items_tracked})"
    )
    return (
        explode_appearances(matches)
        .groupBy("season")
        .agg(F.count("*").alias("season_appearances"), top_teams.alias("frequent"))
        .select(
            "season",
            F.inline("frequent").alias("team_id", "appearances_estimate"),
            "season_appearances",
        )
        .filter(
            F.col("appearances_estimate") >= threshold * F.col("season_appearances")
        )
    )


def sample_reports(feed: DataFrame, fraction: float) -> DataFrame:
    """Sample a ``fraction`` of the matches by hashing the match id, and return all their reports.

    Sampling is independent of row order and partitioning, and can run before deduplication.
    """
    normalized_hash = F.shiftrightunsigned(F.xxhash64("match_id"), 11) / float(2**53)
    return feed.filter(normalized_hash < fraction)


def estimate_goals_from_sample(matches: DataFrame, sample: DataFrame) -> DataFrame:
    """Return total and sampled match counts and the sample's goals per match for each season."""
    sample_stats = sample.groupBy("season").agg(
        F.count("*").alias("sampled_matches"),
        F.avg(match_goals()).alias("avg_goals_estimate"),
    )
    match_counts = matches.groupBy("season").agg(F.count("*").alias("matches"))
    return match_counts.join(sample_stats, "season", "left").fillna(
        0, ["sampled_matches"]
    )


def _id_sketch(column: str, bits: int) -> Column:
    # Hash the ids first because the sketch ignores the empty string, which is a valid id.
    return F.hll_sketch_agg(F.xxhash64(column), bits)
