"""Readers for the five Parquet tables in the warehouse, each with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from touchline import schemas
from touchline.sources.folders import FILE_STREAM_OPTIONS


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full match report history, including duplicates, resends and corrections."""
    return read_reports(spark, f"{data_dir}/match_results.parquet")


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read match reports from any Parquet folder, such as a single delivery."""
    return spark.read.schema(schemas.MATCH_RESULTS_SCHEMA).parquet(folder)


def watch_reports(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream reports like :func:`read_reports`, passing ``options`` to Spark's file source."""
    reader = spark.readStream.schema(schemas.MATCH_RESULTS_SCHEMA).options(
        **FILE_STREAM_OPTIONS | options
    )
    return reader.parquet(folder)


def read_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the team dimension table, one row per team."""
    return _read(spark, data_dir, "teams", schemas.TEAMS_SCHEMA)


def read_match_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw match CSV data, one row per line."""
    return _read(spark, data_dir, "match_lines", schemas.FILE_LINES_SCHEMA)


def read_team_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw team CSV data, one row per line."""
    return _read(spark, data_dir, "team_lines", schemas.FILE_LINES_SCHEMA)


def read_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw team-season TSV lines for seasons whose matches are no longer retained."""
    return _read(spark, data_dir, "season_archive_lines", schemas.FILE_LINES_SCHEMA)


def _read(
    spark: SparkSession, data_dir: str, table_name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table_name}.parquet")
