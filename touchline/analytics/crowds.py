"""Attendance by team, kick-off time and city. Negative attendance is treated as unknown."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.scoring import goals_per_match, appearances_to_matches
from touchline.functions.text import clean_name
from touchline.operators.matches import explode_appearances
from touchline.operators.medians import value_counts, with_median
from touchline.operators.team_seasons import TEAM_SEASON_KEYS
from touchline.sources.scratch import materialize


def summarize_home_attendance(matches: DataFrame) -> DataFrame:
    """Compute total, exact median and maximum home attendance per team and season."""
    counts = value_counts(
        _select_home_attendance(matches), TEAM_SEASON_KEYS, "attendance"
    )
    occurrences = F.col("occurrences")
    attendance = F.col("attendance")
    return (
        with_median(counts, TEAM_SEASON_KEYS, "attendance", "median")
        .groupBy(*TEAM_SEASON_KEYS)
        .agg(
            F.sum(occurrences).alias("home_matches"),
            F.sum(F.nvl2(attendance, occurrences, F.lit(0))).alias("counted_matches"),
            F.sum(occurrences * attendance).alias("total_attendance"),
            F.max("median").alias("median_attendance"),
            F.max(attendance).alias("max_attendance"),
        )
    )


def find_attendance_outliers(
    matches: DataFrame, mad_threshold: float = 5, min_matches: int = 5
) -> DataFrame:
    """Find attendance outliers using the median absolute deviation (MAD).

    An outlier is more than ``mad_threshold`` MADs from the home team's season median. The median
    and MAD are computed from the same value counts; only the outlier values are joined back.
    """
    home_attendance = materialize(
        _select_home_attendance(matches).filter(F.isnotnull("attendance"))
    )
    counts = value_counts(home_attendance, TEAM_SEASON_KEYS, "attendance")
    deviations = with_median(
        counts, TEAM_SEASON_KEYS, "attendance", "median_attendance"
    ).withColumn("deviation", F.abs(F.col("attendance") - F.col("median_attendance")))
    mad = F.col("median_deviation")
    outliers = (
        with_median(deviations, TEAM_SEASON_KEYS, "deviation", "median_deviation")
        .withColumn(
            "hosted", F.sum("occurrences").over(Window.partitionBy(*TEAM_SEASON_KEYS))
        )
        .filter((F.col("hosted") >= min_matches) & (mad > 0))
        .filter(F.col("deviation") > mad_threshold * mad)
    )
    return home_attendance.join(outliers, [*TEAM_SEASON_KEYS, "attendance"]).select(
        "match_id",
        *TEAM_SEASON_KEYS,
        "attendance",
        "median_attendance",
        "median_deviation"
    )


def summarize_kickoff_slots(matches: DataFrame) -> DataFrame:
    """Compute mean attendance per weekday and hour, and an index relative to each home team's mean.

    Pre-aggregating by home team and slot limits each window partition to one row per hour of the week.
    """
    slot_columns = {
        "weekday": F.weekday("match_date") + 1,
        "kickoff_hour": F.hour("match_date"),
    }
    attendance = _valid_attendance(at_least=1)
    team_window = Window.partitionBy("home_team_id")
    team_avg = F.try_divide(
        F.sum("spectators").over(team_window), F.sum("counted").over(team_window)
    )
    return (
        matches.withColumns(slot_columns)
        .groupBy("home_team_id", *slot_columns)
        .agg(
            F.count("*").alias("hosted"),
            F.count(attendance).alias("counted"),
            F.sum(attendance).alias("spectators"),
        )
        .withColumn("relative", F.col("spectators") / team_avg)
        .groupBy(*slot_columns)
        .agg(
            F.sum("hosted").alias("matches"),
            F.try_divide(F.sum("spectators"), F.sum("counted")).alias("avg_attendance"),
            F.try_divide(F.sum("relative"), F.sum("counted")).alias("crowd_index"),
        )
    )


def summarize_derbies(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Aggregate goals and attendance for same-city matches, grouped by normalized city name."""
    attendance = _valid_attendance()
    pair_totals = matches.groupBy("home_team_id", "away_team_id").agg(
        F.count("*").alias("met"),
        F.sum("home_score").alias("home_score"),
        F.sum("away_score").alias("away_score"),
        F.count(attendance).alias("counted"),
        F.sum(attendance).alias("spectators"),
    )
    cities = teams.select("team_id", clean_name("city"))
    derbies = pair_totals.join(
        cities.toDF("home_team_id", "city"), "home_team_id"
    ).join(cities.toDF("away_team_id", "city"), ["away_team_id", "city"])
    return (
        explode_appearances(derbies)
        .groupBy("city")
        .agg(
            appearances_to_matches(F.sum("met")).alias("derbies"),
            F.count_distinct("team_id").alias("team_count"),
            goals_per_match(F.sum("goals"), F.sum("met")).alias("avg_goals"),
            F.try_divide(F.sum("spectators"), F.sum("counted")).alias("avg_attendance"),
        )
    )


def _valid_attendance(at_least: int = 0) -> Column:
    return F.when(F.col("attendance") >= at_least, F.col("attendance"))


def _select_home_attendance(matches: DataFrame) -> DataFrame:
    return matches.select(
        "match_id",
        F.col("home_team_id").alias("team_id"),
        "season",
        _valid_attendance().alias("attendance"),
    )
