"""Ingestion audits: file reconciliation, duplicate reports and late-arriving data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions.calendar import month_start, seconds_between
from touchline.functions.parsing import is_blank
from touchline.operators.matches import get_first_reports, filter_scored_reports
from touchline.operators.medians import value_counts, with_median
from touchline.operators.skew import HeavyKeys
from touchline.sources.match_csv import validate_match_lines
from touchline.sources.scratch import materialize

BYTE_ORDER_MARK = "\ufeff"
SECONDS_PER_HOUR = 3600


def reconcile_line_counts(match_lines: DataFrame) -> DataFrame:
    """Count each file's blank, valid and rejected lines, and flag a match skipped as the header."""
    is_first_line = F.col("line_no") == 1
    is_valid = F.isnull("reason")
    is_blank_line = is_blank("line")
    is_header = F.col("line").isin(
        schemas.MATCH_HEADER, BYTE_ORDER_MARK + schemas.MATCH_HEADER
    )
    return (
        validate_match_lines(match_lines)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(~is_first_line & is_blank_line).alias("blank_lines"),
            F.count_if(~is_first_line & is_valid).alias("valid_lines"),
            F.count_if(~is_first_line & ~is_valid & ~is_blank_line).alias(
                "rejected_lines"
            ),
            F.bool_or(is_first_line & is_header).alias("header_ok"),
            F.bool_or(is_first_line & is_valid).alias("first_match_lost"),
        )
    )


def find_duplicate_matches(feed: DataFrame) -> DataFrame:
    """Find matches with multiple reports and classify them as copied, resent or changed.

    Duplicates are rare, so a cheap count by match id filters the feed before the distinct counts.
    """
    duplicate_counts = materialize(
        feed.groupBy("match_id").count().filter(F.col("count") > 1)
    )
    heavy_keys = HeavyKeys.among(duplicate_counts, ["match_id"])
    delivery_count = F.count_distinct("received_at")
    variant_count = F.count_distinct(F.struct(*schemas.REPORT_VALUE_COLUMNS))
    duplicate_kind = (
        F.when(variant_count > 1, "changed")
        .when(delivery_count > 1, "resent")
        .otherwise("copied")
    )
    return (
        heavy_keys.join(
            feed, duplicate_counts.select("match_id"), ["match_id"], "left_semi"
        )
        .groupBy("match_id")
        .agg(
            F.count("*").alias("row_count"),
            delivery_count.alias("deliveries"),
            variant_count.alias("variants"),
            duplicate_kind.alias("kind"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def compute_arrival_delays(feed: DataFrame, late_after_hours: int = 168) -> DataFrame:
    """Summarize the delay from kick-off to each match's first usable report, by kick-off month."""
    delays = get_first_reports(filter_scored_reports(feed)).select(
        month_start("match_date").alias("month_start"),
        seconds_between(F.col("match_date"), F.col("received_at")).alias("delay"),
    )
    delay_counts = value_counts(delays, ["month_start"], "delay")
    is_late = F.col("delay") > late_after_hours * SECONDS_PER_HOUR
    return (
        with_median(delay_counts, ["month_start"], "delay", "median")
        .groupBy("month_start")
        .agg(
            F.sum("occurrences").alias("matches"),
            F.sum(F.when(is_late, F.col("occurrences")).otherwise(0)).alias(
                "late_matches"
            ),
            (F.max("median") / SECONDS_PER_HOUR).alias("median_delay_hours"),
            (F.max("delay").cast("double") / SECONDS_PER_HOUR).alias("max_delay_hours"),
        )
    )
