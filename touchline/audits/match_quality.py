"""Data quality checks on the contents of match reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.calendar import seconds_between
from touchline.operators.matches import TEAM_ID_COLUMNS, explode_appearances

# Each rule maps to a SQL predicate that is true when a report fails the rule.
VALUE_RULES = {
    "missing_score": "home_score IS NULL OR away_score IS NULL",
    "negative_score": "home_score < 0 OR away_score < 0",
    "missing_date": "match_date IS NULL",
    "received_early": "received_at < match_date",
    "missing_attendance": "attendance IS NULL",
    "negative_attendance": "attendance < 0",
}
TEAM_RULES = {
    "missing_team": "coalesce(home_team_id, '') = '' OR coalesce(away_team_id, '') = ''",
    "unknown_team": (
        "home_team_id != '' AND home_known IS NULL OR away_team_id != '' AND away_known IS NULL"
    ),
    "self_match": "home_team_id = away_team_id AND home_team_id != ''",
}


def count_rule_failures(feed: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute the number and share of reports that fail each rule in a single scan.

    Value rule failures are pre-aggregated by team pair before joining to the team register.
    """
    pair_counts = feed.groupBy(*TEAM_ID_COLUMNS).agg(
        F.count("*").alias("reports"),
        *(
            F.count_if(F.expr(condition)).alias(rule)
            for rule, condition in VALUE_RULES.items()
        ),
    )
    known_teams = teams.select("team_id", F.lit(True))
    failure_counts = {rule: F.col(rule) for rule in VALUE_RULES} | {
        rule: F.when(F.expr(condition), F.col("reports"))
        for rule, condition in TEAM_RULES.items()
    }
    return (
        pair_counts.join(
            known_teams.toDF("home_team_id", "home_known"), "home_team_id", "left"
        )
        .join(known_teams.toDF("away_team_id", "away_known"), "away_team_id", "left")
        .agg(
            F.sum("reports").alias("all_reports"),
            *(
                F.zeroifnull(F.sum(count)).alias(rule)
                for rule, count in failure_counts.items()
            ),
        )
        .unpivot("all_reports", list(failure_counts), "rule", "failed_rows")
        .withColumn("failed_share", F.col("failed_rows") / F.col("all_reports"))
        .drop("all_reports")
    )


def find_double_bookings(matches: DataFrame) -> DataFrame:
    """Find days on which a team has multiple matches, with the minimum gap between kick-offs.

    Matches are pre-aggregated so each window partition has one row per distinct kick-off time.
    """
    kickoff = F.col("match_date")
    previous_kickoff = F.lag(kickoff).over(
        Window.partitionBy("team_id", "match_day").orderBy(kickoff)
    )
    gap_minutes = F.call_function(
        "div", seconds_between(previous_kickoff, kickoff), F.lit(60)
    )
    return (
        explode_appearances(matches)
        .groupBy("team_id", "match_date")
        .count()
        .withColumn("match_day", F.to_date(kickoff))
        .withColumn("gap", F.when(F.col("count") > 1, 0).otherwise(gap_minutes))
        .groupBy("team_id", "match_day")
        .agg(
            F.sum("count").alias("matches"),
            F.min(kickoff).alias("first_kickoff"),
            F.min("gap").alias("min_gap_minutes"),
        )
        .filter(F.col("matches") > 1)
    )
