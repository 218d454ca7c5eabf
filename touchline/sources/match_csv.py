"""Read and validate match files: unquoted CSV with a header line in every file.

Lines are read as raw text and parsed with column expressions, so files, streams and line tables
share the same rules and rejected lines can be reported verbatim.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.calendar import SeasonNaming, season_of_month
from touchline.functions.parsing import (
    is_blank,
    split_leading_fields,
    parse_strict_int,
    parse_strict_timestamp,
)
from touchline.sources.text_lines import skip_header_lines, read_lines

REJECT_REASONS = ("short_line", "bad_home_score", "bad_away_score", "bad_date")

# Field positions, in header order.
_MATCH_ID, _HOME_ID, _AWAY_ID, _HOME_SCORE, _AWAY_SCORE, _DATE, _ATTENDANCE = range(7)


def read_match_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's match files as ``file_name`` and ``line``, skipping each file's header."""
    return skip_header_lines(read_lines(spark, folder)).select("file_name", "line")


def split_match_lines(lines_df: DataFrame) -> DataFrame:
    """Add a ``fields`` array by splitting on commas. Quotes are treated as literal characters."""
    return lines_df.withColumn(
        "fields", split_leading_fields("line", ",", _ATTENDANCE + 1)
    )


def validate_match_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``fields``, both scores, ``year``, ``month`` and a reject ``reason`` (null if valid).

    A line is valid if both scores and the first two date components are integers. The date is not
    validated against the calendar here, because it is only used to derive the season.
    """
    split_df = split_match_lines(lines_df)
    date_parts = split_leading_fields(F.get("fields", _DATE), "-", 2)
    parsed_fields = F.struct(
        parse_strict_int(F.get("fields", _HOME_SCORE)).alias("home_score"),
        parse_strict_int(F.get("fields", _AWAY_SCORE)).alias("away_score"),
        parse_strict_int(F.get("date_pieces", 0)).alias("year"),
        parse_strict_int(F.get("date_pieces", 1)).alias("month"),
    )
    reject_conditions = (
        F.size("fields") <= _DATE,
        F.isnull("home_score"),
        F.isnull("away_score"),
        F.isnull("year") | F.isnull("month"),
    )
    reason = F.coalesce(
        *(
            F.when(condition, name)
            for condition, name in zip(reject_conditions, REJECT_REASONS)
        )
    )
    # The generator blocks predicate pushdown. With a plain projection, a filter on the reason
    # would split and parse the line again for every field it references.
    return (
        split_df.withColumn("date_pieces", date_parts)
        .select(*split_df.columns, F.inline(F.array(parsed_fields)))
        .withColumn("reason", reason)
    )


def parse_matches(
    validated_df: DataFrame,
    season_naming: SeasonNaming = "end",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse validated lines into matches, passing through ``reason`` and the ``keep`` columns.

    Blank lines are dropped, ids are preserved verbatim, and invalid values become null.
    """
    return validated_df.filter(~is_blank("line")).select(
        F.get("fields", _MATCH_ID).alias("match_id"),
        F.get("fields", _HOME_ID).alias("home_team_id"),
        F.get("fields", _AWAY_ID).alias("away_team_id"),
        "home_score",
        "away_score",
        parse_strict_timestamp(F.get("fields", _DATE)).alias("match_date"),
        parse_strict_int(F.get("fields", _ATTENDANCE)).alias("attendance"),
        season_of_month(F.col("year"), F.col("month"), season_naming).alias("season"),
        "reason",
        *keep,
    )


def get_valid_matches(
    validated_df: DataFrame, season_naming: SeasonNaming = "end"
) -> DataFrame:
    """Return valid lines as typed matches. ``match_date`` and ``attendance`` may still be null."""
    return (
        parse_matches(validated_df, season_naming)
        .filter(F.isnull("reason"))
        .drop("reason")
    )


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the non-blank lines that failed validation, with their file name and reason."""
    rejected_df = validated_df.filter(F.isnotnull("reason") & ~is_blank("line"))
    return rejected_df.select("file_name", "line", "reason")
