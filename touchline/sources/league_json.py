"""Read and write the published league summary as compact JSON Lines."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions.text import to_compact_json
from touchline.sources.folders import exists, find_paths, replace_file, resolve_path
from touchline.sources.scratch import materialize, scratch_scope


def encode_summary_json() -> Column:
    """Serialize a league's summary as one line of JSON."""
    return to_compact_json(
        F.struct("league", "total_matches", "avg_goals_per_match", "teams_ranking")
    )


def write_league_summary(
    summary_df: DataFrame, folder: str, single_file: bool = False
) -> None:
    """Overwrite ``folder`` with the summary, optionally as a ``single_file`` sorted by league.

    Lines are always computed and serialized in parallel. For a single file, only the final sort
    and write run in one task. An existing summary is not overwritten until all new lines have been
    materialized, so a failed computation leaves it intact.
    """
    lines_df = summary_df.select("league", encode_summary_json().alias("line"))
    with scratch_scope():
        if exists(summary_df.sparkSession, folder):
            lines_df = materialize(lines_df)
        if single_file:
            lines_df = lines_df.repartition(1).sortWithinPartitions("league")
        lines_df.select("line").write.mode("overwrite").text(folder)


def publish_league_summary(summary_df: DataFrame, path: str) -> None:
    """Write the summary as one file in a sibling staging folder, then rename it to ``path``."""
    spark = summary_df.sparkSession
    file_system, target_path = resolve_path(spark, path)
    staging_folder = f"{target_path.getParent().toString()}/_release-{uuid4().hex}"
    try:
        write_league_summary(summary_df, staging_folder, single_file=True)
        (part_file,) = find_paths(spark, staging_folder, "part-*")
        replace_file(spark, part_file, path)
    finally:
        file_system.delete(resolve_path(spark, staging_folder)[1], True)


def read_league_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published summary with its nested schema."""
    return spark.read.schema(schemas.LEAGUE_SUMMARY_SCHEMA).json(folder)
