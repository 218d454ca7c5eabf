"""Helpers for measuring the shuffle write bytes and input rows of Spark jobs."""

from collections.abc import Callable

from pyspark import TaskContext
from pyspark.sql import SparkSession


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by a local session's tasks while ``action`` runs."""
    jvm_context = spark._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        # Run a trivial job because totals are only published when a stage completes.
        spark.range(1).collect()
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def measure_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of rows the session's tasks read from files while ``action`` runs."""
    jvm_context = spark._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def get_next_stage_id() -> int:
        marker_rdd = spark.sparkContext.parallelize([0], 1)
        return marker_rdd.map(lambda _: TaskContext.get().stageId()).first()

    first_stage_id = get_next_stage_id()
    action()
    stage_ids = range(first_stage_id, get_next_stage_id())
    jvm_context.listenerBus().waitUntilEmpty()
    tracked_ids = filter(tracker.getStageInfo, stage_ids)
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in tracked_ids
    )
