"""Test query plan efficiency and skew handling for large tables."""

import re
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.warehouses import Report, Team, write_warehouse
from touchline.analytics import queries as analytics
from touchline.analytics.standings import compute_team_records
from touchline.operators import skew
from touchline.operators.graph import Graph
from touchline.operators.leagues import filter_league_matches
from touchline.operators.matches import (
    explode_appearances,
    get_played_matches,
    filter_scored_reports,
)
from touchline.operators.ordered import (
    SLICE_COLUMN,
    cut_into_slices,
    with_running_totals,
)
from touchline.operators.skew import GROUP_LIMIT_KEY, SALT_COLUMN, HeavyKeys
from touchline.plans.league_report import build_league_report
from touchline.sources.folders import FolderError
from touchline.sources.scratch import (
    materialize,
    release,
    scratch_scope,
    get_shared_root,
)
from touchline.sources.warehouse import read_feed, read_teams


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan once ``df`` is collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def lopsided(spark) -> DataFrame:
    """Return 3,000 skewed rows: a third have a null key, and keys 0 and 1 have over 300 each."""
    key_expr = "CASE WHEN id % 3 = 0 THEN NULL WHEN id < 1000 THEN id % 2 ELSE id div 10 END AS key"
    return spark.range(3000).selectExpr(key_expr, "id")


def test_league_report_scans_feed_once_and_shuffles_twice(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    matches_df = filter_scored_reports(read_feed(spark, sample_dir))
    plan = get_physical_plan(
        build_league_report(matches_df, read_teams(spark, sample_dir))
    )

    (scan,) = [line for line in plan.splitlines() if "match_results" in line]
    assert "IsNotNull(home_score), IsNotNull(away_score), IsNotNull(match_date)" in scan
    assert not re.search("match_id|attendance|received_at", scan)
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_count" in plan and "Python" not in plan


def test_partial_deduplication_runs_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(get_played_matches(read_feed(spark, sample_dir)))
    assert re.search(r"Exchange[^\n]*\n[^\n]*WindowGroupLimit[^\n]*Partial", plan)


def test_uses_skew_join_when_teams_cannot_be_broadcast(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    team_ids = [f"team-{i}" for i in range(1999)]
    reports = [
        Report(
            f"m{n}",
            team_ids[n * 7 % 1999] if n % 2 else team_ids[0],
            team_ids[n % 1999],
            n % 5,
            n % 3,
        )
        for n in range(60_000)
    ]
    data_dir = write_warehouse(tmp_path, reports, map(Team, team_ids))
    matches_df = get_played_matches(read_feed(spark, data_dir))
    appearances_df = explode_appearances(
        filter_league_matches(matches_df, read_teams(spark, data_dir))
    )
    records_df = appearances_df.groupBy("league", "season", "team_id").sum(
        "goals", "goals_against"
    )

    assert len(records_df.collect()) == len(team_ids)
    assert "SortMergeJoin(skew=true)" in get_physical_plan(records_df)


def test_standings_aggregate_by_team_pair_before_joining_teams(spark, sample_dir):
    matches_df = get_played_matches(read_feed(spark, sample_dir))
    pre_join_plan = get_physical_plan(
        compute_team_records(matches_df, read_teams(spark, sample_dir))
    ).split("Join")[-1]
    assert re.search(
        r"HashAggregate\(keys=\[season#\d+, side_a#\d+, side_b#", pre_join_plan
    )


def test_form_streaks_and_standings_skip_materialization_without_skew(
    spark, sample_dir, scratch_tables
):
    for query in (
        analytics.team_form,
        analytics.team_streaks,
        analytics.league_standings,
    ):
        query(spark, sample_dir)
    assert scratch_tables() == 0


def test_streaks_shuffle_non_skewed_teams_once(spark, sample_dir, configure):
    configure({GROUP_LIMIT_KEY: 1000})
    plan = get_physical_plan(analytics.team_streaks(spark, sample_dir))
    non_skewed_plan, skewed_plan = re.split(r"\n   \+- ", plan)
    assert re.findall(r"Exchange \w+\((\w+)", non_skewed_plan) == [
        "team_id",
        "match_id",
    ]
    assert SLICE_COLUMN in skewed_plan and SLICE_COLUMN not in non_skewed_plan


@pytest.mark.usefixtures("as_if_large")
def test_cached_edges_are_not_shuffled_again(spark):
    edges_df = spark.range(500).selectExpr(
        "IF(id < 200, 0, id) AS node", "id AS neighbour"
    )
    with Graph.of(edges_df, 500).sending() as send_messages:
        for _ in range(2):
            messages_df = send_messages(spark.range(500).toDF("node"))
            assert len(messages_df.collect()) == 500
    assert (
        get_physical_plan(messages_df).split("InMemoryTableScan")[0].count("Exchange")
        == 0
    )


def test_salting_distributes_hot_keys_and_preserves_join_results(
    spark, lopsided, configure
):
    configure({GROUP_LIMIT_KEY: 200})
    hot_keys = HeavyKeys.find(lopsided, ["key"])
    lookup_df = spark.range(150).selectExpr("id AS key", "string(id) AS name")

    assert len(hot_keys.hashes) == 3
    group_sizes_df = (
        hot_keys.scatter(lopsided, ["key"]).groupBy("key", SALT_COLUMN).count()
    )
    assert group_sizes_df.agg(F.max("count")).first()[0] < 200
    for join_type in ("inner", "left", "left_semi", "left_anti"):
        expected = lopsided.join(lookup_df, "key", join_type).collect()
        assert_rows_equal(
            hot_keys.join(lopsided, lookup_df, ["key"], join_type), expected
        )


def test_salting_distributes_exact_duplicates(spark, configure):
    configure({GROUP_LIMIT_KEY: 200})
    duplicates_df = spark.range(0, 3200, numPartitions=32).select(
        F.lit("same").alias("key")
    )
    salted_df = HeavyKeys.find(duplicates_df, ["key"]).scatter(duplicates_df, ["key"])
    assert salted_df.groupBy(SALT_COLUMN).count().agg(F.max("count")).first()[0] <= 1000


def test_slices_are_balanced_and_ordered(lopsided):
    sliced_df = cut_into_slices(lopsided, [F.desc("id")], 6)
    slice_stats = sorted(
        sliced_df.groupBy(SLICE_COLUMN)
        .agg(F.max("id"), F.min("id"), F.count("*"))
        .collect()
    )
    assert all(
        previous[2] > current[1]
        for previous, current in zip(slice_stats, slice_stats[1:])
    )
    assert max(row[3] for row in slice_stats) < 750


@pytest.mark.parametrize(
    ("limit", "max_heavy_keys"), [(10_000, 1000), (200, 1000), (2, 2)]
)
def test_running_totals_are_independent_of_skew_thresholds(
    lopsided, configure, monkeypatch, limit, max_heavy_keys
):
    configure({GROUP_LIMIT_KEY: limit})
    monkeypatch.setattr(skew, "MAX_HEAVY_KEYS", max_heavy_keys)
    ids_by_key = {}
    for key, row_id in lopsided.collect()[::-1]:
        ids_by_key.setdefault(key, []).append(row_id)

    expected = [
        (key, *pair)
        for key, ids in ids_by_key.items()
        for pair in zip(ids, accumulate(ids))
    ]
    totals_df = with_running_totals(
        lopsided, ["key"], [F.desc("id")], {"total": F.col("id")}
    )
    assert_rows_equal(totals_df, expected)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scopes_and_release_remove_only_scratch_tables(
    spark, sample_dir, scratch_tables
):
    feed_df = read_feed(spark, sample_dir)
    with pytest.raises(ZeroDivisionError), scratch_scope():
        with scratch_scope() as retain:
            retained_df = retain(materialize(materialize(spark.range(3))))
        assert (scratch_tables(), retained_df.count()) == (1, 3)
        release(materialize(retained_df), retained_df.select("id"), feed_df)
        assert scratch_tables() == 1 and not feed_df.isEmpty()
        raise ZeroDivisionError
    assert scratch_tables() == 0


def test_shared_root_does_not_fall_back_to_local_dir_on_cluster():
    def make_session_without_checkpoint_dir(master: str) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert get_shared_root(make_session_without_checkpoint_dir("local[4]")).startswith(
        "file:"
    )
    with pytest.raises(FolderError, match="spark.checkpoint.dir"):
        get_shared_root(make_session_without_checkpoint_dir("yarn"))
