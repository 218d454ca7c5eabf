"""Read and write team-season files: headerless TSV of team, season, matches and goal average."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.parsing import (
    is_blank,
    split_leading_fields,
    parse_strict_double,
    parse_strict_int,
)
from touchline.sources.text_lines import read_lines

FIELDS = ("team_id", "season", "matches_played", "avg_goals_per_match")
NULL_MARKER = "\\N"


def encode_team_season_tsv() -> Column:
    """Serialize a team-season row as one TSV line."""
    string_cols = [
        F.coalesce(F.col(name).cast("string"), F.lit(NULL_MARKER)) for name in FIELDS
    ]
    return F.concat_ws("\t", *string_cols)


def write_team_seasons(stats_df: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with TSV files, each sorted by team and then season."""
    sorted_df = stats_df.sortWithinPartitions("team_id", "season")
    sorted_df.select(encode_team_season_tsv()).write.mode("overwrite").text(folder)


def read_written_team_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Read back exactly what :func:`write_team_seasons` wrote.

    Numeric fields are indexed from the end of the line, so ids that are empty or contain tabs
    round-trip correctly.
    """
    split_df = read_lines(spark, folder).select(F.split("line", "\t").alias("fields"))
    return split_df.select(
        F.array_join(F.slice("fields", 1, F.size("fields") - 3), "\t").alias("team_id"),
        F.element_at("fields", -3).try_cast("int").alias("season"),
        F.element_at("fields", -2).cast("int").alias("matches_played"),
        F.element_at("fields", -1).cast("float").alias("avg_goals_per_match"),
    )


def read_team_season_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read team-season files from any source, returning one typed row per non-blank line."""
    return parse_team_season_lines(read_lines(spark, folder))


def parse_team_season_lines(lines_df: DataFrame) -> DataFrame:
    """Parse a line table into the same rows as :func:`read_team_season_files`."""
    split_df = lines_df.filter(~is_blank("line", " \t")).select(
        split_leading_fields("line", "\t", len(FIELDS)).alias("fields")
    )
    string_cols = [
        F.get("fields", index).alias(name) for index, name in enumerate(FIELDS)
    ]
    return _cast_fields(split_df.select(*string_cols))


def _cast_fields(raw_df: DataFrame) -> DataFrame:
    """Cast the four string fields to their target types.

    Empty, missing and ``\\N`` fields become null, and an invalid number nulls only its own field.
    The season remains a string, because legacy files use labels such as ``2008/09``.
    """
    team_id, season, matches_played, avg_goals = (F.col(name) for name in FIELDS)
    return raw_df.select(
        F.when(~team_id.isin("", NULL_MARKER), team_id),
        F.when(~season.isin("", NULL_MARKER), season),
        parse_strict_int(matches_played),
        parse_strict_double(avg_goals),
    ).toDF(*FIELDS)
