"""Replay historical data through a streaming job in arrival order.

Use this to backfill a new job from the warehouse, or to rebuild one after its logic changes. The
history is written to ``inbox`` in the job's folder, which can then receive live data.
"""

import math
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import schemas
from touchline.sources.folders import find_paths
from touchline.sources.line_tables import export_files
from touchline.sources.parquet import COMPACT_WRITE_OPTIONS
from touchline.sources.text_lines import watch_lines
from touchline.sources.warehouse import watch_reports
from touchline.streaming.base import StreamJob

NUM_REPLAY_BATCHES = 2


def replay_feed(
    job: StreamJob,
    feed: DataFrame,
    instalments: int = NUM_REPLAY_BATCHES,
    num_partitions: int | None = None,
) -> DataFrame:
    """Run a job on the feed in equal ``received_at`` ranges and return its result.

    ``num_partitions`` fixes the number of state partitions for the job's lifetime; see
    :meth:`StreamJob.start`.
    """
    inbox_dir = f"{job.folder}/inbox"
    received_at = F.col("received_at")
    epoch_day = F.unix_date(F.to_date(received_at))
    min_day, max_day = feed.agg(F.min(epoch_day), F.max(epoch_day)).fillna(0).first()
    days = [
        min_day + (max_day + 1 - min_day) * i // instalments
        for i in range(instalments + 1)
    ]
    bounds = [F.date_from_unix_date(F.lit(day)).cast("timestamp_ntz") for day in days]
    for start, end in pairwise(bounds):
        batch_df = feed.filter((received_at >= start) & (received_at < end))
        batch_df.write.options(**COMPACT_WRITE_OPTIONS).mode("append").parquet(
            inbox_dir
        )
        job.catch_up(watch_reports(job.spark, inbox_dir), num_partitions)
    return job.result()


def replay_match_files(
    job: StreamJob, lines: DataFrame, instalments: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Export a line table to files, run a job on them in micro-batches and return its result."""
    inbox_dir = f"{job.folder}/inbox"
    export_files(
        lines, inbox_dir, schemas.MATCH_HEADER, lines.count() // instalments + 1
    )
    files_per_batch = str(
        math.ceil(len(find_paths(job.spark, inbox_dir, "part-*")) / instalments)
    )
    job.catch_up(watch_lines(job.spark, inbox_dir, maxFilesPerTrigger=files_per_batch))
    return job.result()
