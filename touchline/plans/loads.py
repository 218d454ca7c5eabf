"""Load raw input files into Parquet tables. Each load overwrites its table and returns it."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.team_seasons import restore_totals
from touchline.sources import match_csv
from touchline.sources.folders import validate_folders
from touchline.sources.line_tables import import_files
from touchline.sources.parquet import overwrite_partitioned_table, overwrite_table
from touchline.sources.team_csv import read_team_files
from touchline.sources.team_season_tsv import read_team_season_files


def load_match_files(spark: SparkSession, input_dir: str, table_dir: str) -> DataFrame:
    """Load the valid lines of match CSV files into a typed table partitioned by season."""
    validate_folders(spark, inputs=[input_dir], outputs=[table_dir])
    validated = match_csv.validate_match_lines(
        match_csv.read_match_files(spark, input_dir)
    )
    return overwrite_partitioned_table(
        match_csv.get_valid_matches(validated), table_dir, "season"
    )


def load_team_files(spark: SparkSession, input_dir: str, table_dir: str) -> DataFrame:
    """Load team CSV files as is, without deduplicating lines or ids."""
    validate_folders(spark, inputs=[input_dir], outputs=[table_dir])
    return overwrite_table(read_team_files(spark, input_dir), table_dir)


def read_season_archive(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read archived team-season files as typed rows, restoring goal totals from the averages."""
    validate_folders(spark, inputs=[input_dir])
    return restore_totals(read_team_season_files(spark, input_dir))


def load_season_archive(
    spark: SparkSession, input_dir: str, table_dir: str
) -> DataFrame:
    """Load archived team-season files into a typed table with restored goal totals."""
    validate_folders(spark, inputs=[input_dir], outputs=[table_dir])
    return overwrite_table(read_season_archive(spark, input_dir), table_dir)


def load_file_lines(spark: SparkSession, input_dir: str, table_dir: str) -> DataFrame:
    """Load text files of any format into a line table for auditing and reprocessing."""
    validate_folders(spark, inputs=[input_dir], outputs=[table_dir])
    return overwrite_table(import_files(spark, input_dir), table_dir)


def quarantine_match_lines(lines: DataFrame, table_dir: str) -> DataFrame:
    """Write the match lines that stage one rejects, with their source file and reject reason."""
    return overwrite_table(
        match_csv.get_rejected_lines(match_csv.validate_match_lines(lines)), table_dir
    )


def quarantine_match_files(
    spark: SparkSession, input_dir: str, table_dir: str
) -> DataFrame:
    """Read match CSV files and quarantine rejected lines with their source file and reason."""
    validate_folders(spark, inputs=[input_dir], outputs=[table_dir])
    return quarantine_match_lines(
        match_csv.read_match_files(spark, input_dir), table_dir
    )
