"""Tests that jobs return the same rows when executor loss drops shuffle files and cached blocks."""

import pytest

from tests.comparing import assert_matches_sql
from touchline.analytics import duckdb_sql as analytics_sql
from touchline.analytics import queries as analytics
from touchline.ratings import duckdb_sql as ratings_sql
from touchline.ratings import queries as ratings
from touchline.sources import scratch

REFERENCE_SQL = {
    analytics.team_form: analytics_sql.RECENT_FORM,
    analytics.strength_of_schedule: analytics_sql.SCHEDULE_STRENGTH,
    ratings.win_chain_distance: ratings_sql.WIN_CHAINS,
}


def simulate_executor_loss(spark) -> None:
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_executor_loss_before_each_step_does_not_change_results(
    spark, odd_dir, monkeypatch, query
):
    original_scratch_folder = scratch.scratch_folder

    def scratch_folder_with_executor_loss(*args) -> str:
        simulate_executor_loss(spark)
        return original_scratch_folder(*args)

    monkeypatch.setattr(scratch, "scratch_folder", scratch_folder_with_executor_loss)
    result_df = query(spark, odd_dir)
    result_df.collect()
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, odd_dir, REFERENCE_SQL[query])
