"""Tests for table maintenance with replayed, interrupted and out-of-order batches."""

import random
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.traffic import measure_input_rows
from tests.warehouses import (
    Report,
    generate_edge_case_reports,
    list_part_files,
    write_reports,
)
from touchline import schemas
from touchline.maintenance import current_matches, jobs, register, totals
from touchline.operators.matches import (
    get_first_reports,
    get_latest_reports,
    filter_scored_reports,
)
from touchline.operators.team_seasons import compute_team_totals
from touchline.sources.folders import FolderError
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.scratch import materialize
from touchline.sources.warehouse import read_team_lines, read_teams

LATER = datetime(2021, 1, 1)


@pytest.fixture
def feed_of(spark):
    return lambda *reports: spark.createDataFrame(reports, schemas.MATCH_RESULTS_SCHEMA)


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path) -> KeyedTable:
        return KeyedTable(
            spark, str(tmp_path), "key int, value int", ["key"], snapshot_every=2
        )

    @staticmethod
    def rows(table: KeyedTable, *pairs: tuple) -> DataFrame:
        return table.spark.createDataFrame(pairs, table.schema).coalesce(1)

    def test_every_version_stays_readable_across_snapshots(self, table):
        batches = [
            [(1, 1), (2, 1)],
            [(1, 2)],
            [(2, None), (3, 3)],
            [],
            [(2, 5), (1, None)],
        ]
        states = [{}]
        for i, pairs in enumerate(batches):
            table.apply(
                f"b-{i}", self.rows(table, *pairs), delete_when=F.isnull("value")
            )
            states.append(
                {k: v for k, v in (states[-1] | dict(pairs)).items() if v is not None}
            )

        assert len(list(Path(table.folder, "snapshots").iterdir())) == 2
        assert_rows_equal(table.read(), states[-1].items())
        for i in range(len(batches)):
            assert_rows_equal(table.read(before=f"b-{i}"), states[i].items())
        assert_rows_equal(table.effect_of("b-1"), [(1, 2, "updated"), (2, 1, "kept")])
        assert_rows_equal(table.effect_of("b-2"), [(1, 2, "kept"), (3, 3, "inserted")])

    def test_snapshots_compact_only_recent_batches_and_old_files_are_vacuumed(
        self, table
    ):
        table.apply("earlier-run", self.rows(table, (-1, 0), (1, 0)))
        no_history_table = replace(table, keep_history=False)
        for i in range(1, 11):
            batch_df = self.rows(no_history_table, (i, i), (i - 1, None))
            no_history_table.apply(f"b-{i}", batch_df, delete_when=F.isnull("value"))

        dirs_with_data = {path.parent.name for path in list_part_files(table.folder)}
        recent_dirs = {
            "00000008-b-8",
            "00000009-b-9",
            "00000010-00000008",
            "00000010-b-10",
        }
        assert dirs_with_data == {"00000000-earlier-run", "00000008", *recent_dirs}
        assert_rows_equal(table.read(), [(-1, 0), (10, 10)])
        assert_rows_equal(table.read(before="b-10"), [(-1, 0), (9, 9)])
        assert table.has_batch("b-1")

    def test_replayed_batch_is_ignored(self, table):
        for batch_name, value in (("first", 1), ("second", 2), ("first", 3)):
            table.apply(batch_name, self.rows(table, (1, value)))
        assert_rows_equal(table.read(), [(1, 2)])

    def test_uncommitted_batch_is_invisible_and_can_be_retried(self, table):
        table.apply("stopped", self.rows(table, (1, 1), (2, 1)))
        next(Path(table.folder).rglob("_SUCCESS")).unlink()
        reopened = replace(table)
        assert reopened.is_new() and reopened.read().isEmpty()

        reopened.apply("stopped", self.rows(table, (1, 7)))
        assert_rows_equal(reopened.read(), [(1, 7)])

    def test_reader_sees_new_batches_and_detects_missing_batches(self, table):
        reader = replace(table)
        for value in (1, 2):
            table.apply(f"batch{value}", self.rows(table, (1, value)))
            assert_rows_equal(reader.read(), [(1, value)])

        min(Path(table.folder).rglob("_SUCCESS")).unlink()
        with pytest.raises(FolderError, match="missing"):
            replace(table).read()

    def test_filtered_lookup_scans_keys_once_and_prunes_partitions(self, table):
        table = replace(table, part_by="key")
        table.apply("stored", self.rows(table, (1, 1), (2, 2), (None, 3)))
        keys_df = materialize(self.rows(table, *[(1, 0), (None, 0)] * 50).select("key"))

        assert (
            100
            <= measure_input_rows(table.spark, lambda: table.read_sifted(keys_df))
            < 200
        )
        matched_df = table.read_sifted(keys_df)
        assert_rows_equal(matched_df, [(1, 1), (None, 3)])
        assert sum(table.folder in path for path in matched_df.inputFiles()) == 2

    @pytest.mark.parametrize("part_by", [None, "key"])
    def test_filtered_lookup_returns_no_rows_for_empty_batch(self, table, part_by):
        table = replace(table, part_by=part_by)
        table.apply("stored", self.rows(table, (1, 1), (None, 2)))
        table.apply("empty", self.rows(table))
        assert_rows_equal(
            table.read_sifted(table.written_by("empty").select("key")), []
        )

    def test_filter_on_split_column_prunes_batch_and_snapshot_scans(self, table):
        schema = "key int, is_odd boolean"
        table = replace(
            table, schema=schema, keys=(), part_by="key div 2", split_by="is_odd"
        )
        pairs = [(key, key % 2 == 1) for key in range(20)]
        for i in range(5):
            table.apply(f"b-{i}", self.rows(table, *pairs[i::5]))

        assert_rows_equal(table.read(), pairs)
        assert (
            measure_input_rows(table.spark, table.read().filter("is_odd").collect) == 10
        )
        assert_rows_equal(
            table.read(matching=self.rows(table, *pairs[17:])), pairs[17:]
        )

    def test_rejects_path_traversal_in_batch_name(self, table):
        with pytest.raises(ValueError, match="batch name"):
            table.apply("../other", self.rows(table))


def test_totals_merge_is_idempotent(spark, tmp_path):
    write_reports(tmp_path / "first" / "0.parquet", [Report("m1"), Report("m1")])
    write_reports(tmp_path / "second" / "0.parquet", [Report("m2", "A", None, 3, 2)])
    for batch in ("first", "second", "second", "first"):
        jobs.run_totals_merge(
            spark, str(tmp_path / batch), str(tmp_path / "totals"), batch
        )

    totals_df = totals.get_totals_table(spark, str(tmp_path / "totals")).read()
    assert_rows_equal(
        totals_df, [("A", 2020, 3, 5), ("B", 2020, 2, 0), ("", 2020, 1, 2)]
    )


def test_batches_are_written_without_reading_existing_data(spark, tmp_path, feed_of):
    tables_by_merge_fn = {
        totals.merge_reports: totals.get_totals_table(spark, str(tmp_path / "totals")),
        current_matches.upsert_reports: current_matches.get_match_table(
            spark, str(tmp_path / "m")
        ),
    }
    for merge_fn, table in tables_by_merge_fn.items():
        merge_fn(table, "first", feed_of(Report("m1")))
        for part_file in list_part_files(table.folder):
            part_file.write_text("made up text that is not Parquet")
        merge_fn(table, "second", feed_of(Report("m1", received_at=LATER)))
        assert not table.written_by("second").isEmpty()


def test_lookup_prunes_files_by_season(spark, tmp_path):
    history = [
        Report(str(year), match_date=datetime(year, 3, 1)) for year in range(2015, 2025)
    ]
    for batch, reports in (("history", history), ("recent", history[-1:])):
        write_reports(tmp_path / batch / "0.parquet", reports)
        updated_df = jobs.run_totals_merge(
            spark, str(tmp_path / batch), str(tmp_path / "t"), batch
        )

    assert_rows_equal(updated_df, [("A", 2024, 2, 2), ("B", 2024, 2, 0)])
    assert_rows_equal(
        spark.read.parquet(*updated_df.inputFiles()).select("season").distinct(),
        [(2024,)],
    )


def test_out_of_order_upserts_converge_to_latest_reports_and_totals(
    spark, tmp_path, feed_of
):
    reports = generate_edge_case_reports(random.Random(1), matches=150)
    table_dir = str(tmp_path / "matches")
    totals_dir = str(tmp_path / "totals")
    for batch in (0, 1, 1, 2):
        write_reports(tmp_path / f"in{batch}" / "0.parquet", reports[batch::3])
        jobs.run_match_upsert(
            spark, str(tmp_path / f"in{batch}"), table_dir, str(batch), totals_dir
        )

    latest_df = get_latest_reports(feed_of(*reports))
    assert_rows_equal(
        current_matches.get_match_table(spark, table_dir).read(), latest_df.collect()
    )
    expected_totals = compute_team_totals(filter_scored_reports(latest_df)).collect()
    assert_rows_equal(
        totals.get_totals_table(spark, totals_dir).read(), expected_totals
    )


def test_corrections_move_and_void_results_idempotently(spark, tmp_path, feed_of):
    feed_df = feed_of(
        Report("moved"),
        Report("moved", match_date=datetime(2020, 8, 1), received_at=LATER),
        Report("voided", "C", "D"),
        Report("voided", "C", "D", None, None, received_at=LATER),
        Report("resent", "A", "E"),
        Report("resent", "A", "E", received_at=LATER),
    )
    table = totals.get_totals_table(spark, str(tmp_path))
    totals.merge_reports(table, "first", get_first_reports(feed_df))
    changes_df = totals.compute_net_changes(
        totals.build_changelog(feed_df).filter("is_correction")
    )
    for _ in range(2):
        assert totals.apply_changes(table, "fixes", changes_df).count() == 6
        assert_rows_equal(
            table.read(),
            [
                ("A", 2020, 1, 1),
                ("E", 2020, 1, 0),
                ("A", 2021, 1, 1),
                ("B", 2021, 1, 0),
            ],
        )


def test_backfill_rewrites_only_affected_season_partitions(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    table_dir = tmp_path / "seasons"
    early_reports = [
        Report(str(year), match_date=datetime(year, 3, 1))
        for year in (2017, 2018, 2019)
    ]
    write_reports(feed_dir / "early.parquet", early_reports)
    jobs.run_backfill(spark, str(feed_dir), str(table_dir), since="2021-01-01")
    files_before = set(list_part_files(table_dir))

    late_reports = [
        Report("late", "A", "B", 4, 0, datetime(2017, 8, 1), received_at=LATER),
        Report("unusable", "A", "B", None, 0, datetime(2019, 3, 1), received_at=LATER),
    ]
    write_reports(feed_dir / "late.parquet", late_reports)
    for since in ("2021-01-01", "2021-01-01", "2030-01-01"):
        backfilled_df = jobs.run_backfill(spark, str(feed_dir), str(table_dir), since)
        assert_rows_equal(
            backfilled_df.filter("team_id = 'A'").drop("team_id"),
            [(2017, 1, 1.0, False), (2018, 2, 2.5, True), (2019, 1, 1.0, False)],
        )
    unchanged_files = files_before & set(list_part_files(table_dir))
    assert {path.parent.name for path in unchanged_files} == {
        "season=2017",
        "season=2019",
    }


def test_team_upsert_is_idempotent(spark, odd_dir):
    export_df = register.parse_team_export(read_team_lines(spark, odd_dir))
    first_run_df = register.upsert_teams(read_teams(spark, odd_dir), export_df)
    first_run_df = first_run_df.drop("previous_league", "action")
    second_run_df = register.upsert_teams(first_run_df, export_df)

    assert_rows_equal(
        second_run_df.select(*first_run_df.columns), first_run_df.collect()
    )
    assert_rows_equal(
        second_run_df.select("action").distinct(), [("kept",), ("unchanged",)]
    )
