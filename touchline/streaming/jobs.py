"""Run streaming jobs on files arriving in an inbox folder."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from touchline import schemas
from touchline.sources.folders import FolderError, validate_folders
from touchline.sources.text_lines import watch_lines
from touchline.sources.warehouse import watch_reports
from touchline.streaming.alerts import AttendanceRecordStream, DistinctReportStream
from touchline.streaming.base import StreamJob, await_all
from touchline.streaming.fixtures import BusySpellStream, ReturnLegStream
from touchline.streaming.report import (
    LeagueSummaryStream,
    TeamSeasonStream,
    WeeklyGoalsStream,
)
from touchline.streaming.standings import LiveStandingsStream

JobName = Literal[
    "team-seasons",
    "distinct-reports",
    "attendance-records",
    "busy-spells",
    "return-legs",
    "league-summary",
    "weekly-goals",
    "live-standings",
]

_PLAIN_JOBS = {
    "team-seasons": TeamSeasonStream,
    "distinct-reports": DistinctReportStream,
    "attendance-records": AttendanceRecordStream,
    "busy-spells": BusySpellStream,
    "return-legs": ReturnLegStream,
}
_LEAGUE_JOBS = {
    "league-summary": LeagueSummaryStream,
    "weekly-goals": WeeklyGoalsStream,
    "live-standings": LiveStandingsStream,
}


def run_stream(
    spark: SparkSession,
    job: JobName,
    inbox_dir: str,
    job_dir: str,
    register_dir: str | None = None,
    every: str | None = None,
    max_batch_bytes: str | None = None,
) -> DataFrame:
    """Process files that have arrived since the last run, and keep running if ``every`` is set.

    The inbox holds match CSV files for team-seasons and Parquet reports for all other jobs. League
    jobs require the team register as a Parquet table. ``every`` is a trigger interval such as
    "10 minutes", and ``max_batch_bytes`` splits a backlog into multiple micro-batches.
    """
    validate_folders(
        spark, inputs=[inbox_dir], outputs=[job_dir], allow_empty=bool(every)
    )
    stream_job = _create_job(spark, job, job_dir, register_dir)
    read_stream = watch_lines if job == "team-seasons" else watch_reports
    options = {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
    stream = read_stream(spark, inbox_dir, **options)
    if every:
        await_all(stream_job.start(stream, processingTime=every))
    else:
        stream_job.catch_up(stream)
    return stream_job.result()


def _create_job(
    spark: SparkSession, job: JobName, job_dir: str, register_dir: str | None
) -> StreamJob:
    if job in _PLAIN_JOBS:
        return _PLAIN_JOBS[job](spark, job_dir)
    if not register_dir:
        raise FolderError(f"{job} needs the folder of the team register")
    validate_folders(spark, inputs=[register_dir], outputs=[job_dir])
    return _LEAGUE_JOBS[job](
        spark, job_dir, spark.read.schema(schemas.TEAMS_SCHEMA).parquet(register_dir)
    )
