"""Match version history (SCD Type 2), used to reproduce past reports."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchline.operators.ordered import with_lookback, with_row_number
from touchline.operators.skew import HeavyKeys
from touchline.schemas import REPORT_VALUE_COLUMNS
from touchline.sources.scratch import materialize

_MATCH_KEYS = ["match_id"]
_ARRIVAL_ORDER = ["received_at"]


def build_version_history(feed: DataFrame) -> DataFrame:
    """Return the numbered versions of each match with their validity intervals.

    A report with the same values as the previous one (a duplicate or resend) adds no version.
    """
    skewed_keys = HeavyKeys.find(feed, _MATCH_KEYS)
    if skewed_keys:
        non_skewed_versions = _build_versions(
            feed.filter(~skewed_keys.include(_MATCH_KEYS))
        )
        versions = non_skewed_versions.unionByName(
            _build_skewed_versions(feed, skewed_keys)
        )
    else:
        versions = _build_versions(feed)
    valid_from = F.col("received_at").alias("valid_from")
    return versions.select(
        "match_id", "version", *REPORT_VALUE_COLUMNS, valid_from, "valid_to"
    )


def _build_versions(reports: DataFrame) -> DataFrame:
    arrival_window = Window.partitionBy(*_MATCH_KEYS).orderBy(*_ARRIVAL_ORDER)
    return (
        reports.withColumns(_change_flag_column(arrival_window))
        .filter("is_change")
        .withColumn("version", F.row_number().over(arrival_window))
        .withColumn("valid_to", F.lead("received_at").over(arrival_window))
    )


def _build_skewed_versions(feed: DataFrame, skewed_keys: HeavyKeys) -> DataFrame:
    """Variant of :func:`_build_versions` for matches with too many reports for a single task."""
    reports = materialize(feed.filter(skewed_keys.include(_MATCH_KEYS)).distinct())
    deliveries = with_row_number(
        reports, _MATCH_KEYS, _ARRIVAL_ORDER, "delivery", skewed_keys
    )
    changes = with_lookback(
        deliveries, _MATCH_KEYS, "delivery", 1, _change_flag_column
    ).filter("is_change")
    changes = materialize(changes.drop("delivery"))
    versions = materialize(
        with_row_number(changes, _MATCH_KEYS, _ARRIVAL_ORDER, "version")
    )
    end_times = versions.selectExpr(
        "match_id", "version - 1 AS version", "received_at AS valid_to"
    )
    return versions.join(end_times, ["match_id", "version"], "left")


def _change_flag_column(in_order: WindowSpec) -> dict[str, Column]:
    values = F.struct(*REPORT_VALUE_COLUMNS)
    return {"is_change": ~values.eqNullSafe(F.lag(values).over(in_order))}
