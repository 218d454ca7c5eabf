"""Test the streaming jobs with restarts, retried batches and out-of-order files."""

import os
import random
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.side_by_side import run_concurrently
from tests.traffic import measure_input_rows
from tests.warehouses import (
    EDGE_CASE_TEAMS,
    Report,
    Team,
    generate_edge_case_reports,
    write_files,
    write_reports,
    write_warehouse,
    read_output_lines,
)
from touchline import schemas
from touchline.session import changed_settings
from touchline.sources.scratch import materialize
from touchline.sources.text_lines import watch_lines
from touchline.sources.warehouse import (
    read_feed,
    read_reports,
    read_teams,
    watch_reports,
)
from touchline.streaming import duckdb_sql
from touchline.streaming.alerts import AttendanceRecordStream, DistinctReportStream
from touchline.streaming.base import STATE_STORE_CONFIG, StreamJob, for_each_batch
from touchline.streaming.fixtures import BusySpellStream, ReturnLegStream
from touchline.streaming.jobs import run_stream
from touchline.streaming.replay import replay_feed
from touchline.streaming.report import (
    LeagueSummaryStream,
    TeamSeasonStream,
    WeeklyGoalsStream,
)
from touchline.streaming.standings import LiveStandingsStream

MONDAY = datetime(2020, 3, 2)
LOW_PARTITION_CONF = {"spark.sql.shuffle.partitions": 2}
REFERENCE_SQL = {
    "league-summary": duckdb_sql.SUMMARY_BY_TEAM,
    "weekly-goals": duckdb_sql.WEEKLY_GOALS,
    "live-standings": duckdb_sql.LIVE_STANDINGS,
    "distinct-reports": duckdb_sql.DISTINCT_REPORTS,
    "attendance-records": duckdb_sql.ATTENDANCE_RECORDS,
    "busy-spells": duckdb_sql.BUSY_SPELLS,
    "return-legs": duckdb_sql.RETURN_LEGS,
}


def ingest_reports(job: StreamJob, *reports: Report) -> None:
    """Write the reports to a new inbox file and process all available input."""
    inbox = Path(job.folder, "inbox")
    write_reports(inbox / f"{len(list(inbox.glob('*')))}.parquet", reports)
    job.catch_up(watch_reports(job.spark, str(inbox)))


def make_reports_on_days(*day_offsets: float) -> list[Report]:
    """Build a report for team A with a null opponent at each day offset from ``MONDAY``."""
    return [
        Report(f"m{day}", "A", None, match_date=MONDAY + timedelta(day))
        for day in day_offsets
    ]


def simulate_crash_before_commit(job_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in job_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure(LOW_PARTITION_CONF)


@pytest.fixture
def teams(spark, tmp_path):
    return read_teams(spark, write_warehouse(tmp_path / "data", teams=map(Team, "ABC")))


def run_with_restarts(spark, job_name: str, base_dir: Path) -> None:
    """Ingest edge-case reports in three batches, restarting for each and retrying the second."""
    reports = generate_edge_case_reports(random.Random(11))
    if job_name == "attendance-records":
        reports.sort(key=lambda report: report.received_at)
    data_dir = write_warehouse(base_dir / "data", reports, EDGE_CASE_TEAMS)
    paths = str(base_dir / "inbox"), str(base_dir / "job"), f"{data_dir}/teams.parquet"

    for i, batch in enumerate((reports[:300], reports[300:600], reports[600:])):
        write_reports(base_dir / "inbox" / f"{i}.parquet", batch)
        result_df = run_stream(spark, job_name, *paths)
        if i == 1:
            simulate_crash_before_commit(base_dir / "job")

    assert not result_df.isEmpty()
    assert_matches_sql(result_df, data_dir, REFERENCE_SQL[job_name])


@pytest.fixture(scope="module")
def runs_with_stops(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("stops")
    with changed_settings(spark, LOW_PARTITION_CONF):
        return run_concurrently(
            lambda job: run_with_restarts(spark, job, root / job), REFERENCE_SQL
        )


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_stream_matches_batch_result_after_restarts_and_retry(runs_with_stops, job):
    runs_with_stops[job].result()


def test_counts_match_files_exactly_once_and_quarantines_malformed_lines(
    spark, tmp_path
):
    job = TeamSeasonStream(spark, str(tmp_path / "job"))
    for filename, goals in (("b.csv", 1), ("a.csv", 2)):
        lines = [
            schemas.MATCH_HEADER,
            f"m,A,B,{goals},0,2018-01-01T12:00,1",
            "broken on purpose",
        ]
        job.catch_up(
            watch_lines(spark, write_files(tmp_path / "inbox", {filename: lines}))
        )
        simulate_crash_before_commit(tmp_path / "job")

    assert_rows_equal(job.result(), [("A", 2018, 2, 1.5), ("B", 2018, 2, 0.0)])
    assert_rows_equal(
        job.rejected.read(),
        [
            (filename, "broken on purpose", "short_line")
            for filename in ("a.csv", "b.csv")
        ],
    )


def test_stream_skips_only_first_line_of_each_file(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 500, "spark.sql.files.openCostInBytes": 0}
    )
    row_counts = {"": 1, "  ": 2, "m,A,B,9,9,2018-01": 3, schemas.MATCH_HEADER: 60}
    files = {
        f"{n}.csv": [first_line, *["m,A,B,1,0,2018-01"] * n]
        for first_line, n in row_counts.items()
    }
    inbox = write_files(tmp_path / "inbox", files)
    result_df = run_stream(spark, "team-seasons", inbox, str(tmp_path / "job"))
    assert_rows_equal(result_df, [("A", 2018, 66, 1.0), ("B", 2018, 66, 0.0)])


def test_scratch_tables_are_cleaned_up_after_each_micro_batch(
    spark, tmp_path, scratch_tables
):
    for i in range(30):
        write_reports(tmp_path / "inbox" / f"{i}.parquet", [Report(f"m{i}")])
    table_counts = []
    stream_df = watch_reports(spark, str(tmp_path / "inbox"), maxFilesPerTrigger="1")

    def process_batch(batch_id: str, batch_df) -> None:
        materialize(batch_df)
        table_counts.append(scratch_tables())

    writer = for_each_batch(stream_df, process_batch).option(
        "checkpointLocation", str(tmp_path / "job")
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert table_counts == [1] * 30 and scratch_tables() == 0


def test_small_replay_uses_session_partition_count_for_state(spark, tmp_path):
    feed_df = read_feed(spark, write_warehouse(tmp_path / "data", [Report("m")]))
    replay_feed(DistinctReportStream(spark, str(tmp_path)), feed_df, instalments=1)
    assert len(list(tmp_path.glob("checkpoints/reports/state/0/[0-9]*"))) == 2


def test_uses_rocksdb_state_store_without_changing_session_config(spark, tmp_path):
    ingest_reports(DistinctReportStream(spark, str(tmp_path)), Report("m"))
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoints/reports/offsets/0").read_text()
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONFIG)


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    job = DistinctReportStream(spark, str(tmp_path))
    ingest_reports(job, Report("m1"))
    restored_path = tmp_path / "inbox" / "from backup" / "0.parquet"
    write_reports(restored_path, [Report("m2")])
    os.utime(restored_path, (MONDAY.timestamp(),) * 2)
    ingest_reports(job, Report("m3"))
    assert job.result().count() == 3


def test_running_job_polls_empty_inbox_and_terminates_on_failure(spark, tmp_path):
    inbox = write_files(tmp_path / "inbox", {})
    job_dir = str(tmp_path / "job")

    def write_file_atomically(filename: str, *lines: str) -> None:
        Path(write_files(tmp_path / "upload", {filename: lines}), filename).rename(
            Path(inbox, filename)
        )

    def wait_until(condition: Callable[[], object]) -> None:
        while not condition() and not future.done():
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            run_stream, spark, "team-seasons", inbox, job_dir, every="1 second"
        )
        wait_until(lambda: spark.streams.active)
        write_file_atomically("a.csv", schemas.MATCH_HEADER, "m,A,A,1,2,2018-01")
        wait_until(lambda: not TeamSeasonStream(spark, job_dir).totals.is_new())
        write_file_atomically("b.csv.gz", "made up text that is not gzip")
        assert "FAILED_READ_FILE" in str(future.exception(timeout=120))

    assert not spark.streams.active
    assert_rows_equal(TeamSeasonStream(spark, job_dir).result(), [("A", 2018, 2, 1.5)])


def test_each_batch_publishes_new_summary_version(spark, tmp_path, teams):
    job = LeagueSummaryStream(spark, str(tmp_path / "job"), teams, editions=2)
    ingest_reports(job, Report("m1"))
    first_version_dir = job.latest_edition()
    ingest_reports(job, Report("m2", "B", "C", 3, 0))

    assert '"total_matches":1' in read_output_lines(first_version_dir)[0]
    assert_rows_equal(job.result(), [("North", 2, 2.0, [("B", 1), ("A", 2), ("C", 3)])])
    ingest_reports(job, Report("m3"))
    assert (
        not Path(first_version_dir).exists()
        and len(list(tmp_path.glob("job/summary/*"))) == 2
    )


def test_weekly_window_closes_fourteen_days_after_week_start(spark, tmp_path, teams):
    job = WeeklyGoalsStream(spark, str(tmp_path / "job"), teams)
    cutoff = MONDAY + timedelta(14)
    minute = timedelta(minutes=1)
    ingest_reports(
        job,
        Report("late", match_date=MONDAY + timedelta(7) - minute, received_at=cutoff),
    )
    ingest_reports(
        job, Report("in time", match_date=MONDAY, received_at=cutoff - minute)
    )

    assert_rows_equal(job.result(), [("North", date(2020, 3, 2), 1, 1, 1)])
    assert_rows_equal(job.late.read().select("match_id"), [("late",)])


def test_voided_result_is_retracted_from_standings_after_partial_write(
    spark, tmp_path, teams
):
    job = LiveStandingsStream(spark, str(tmp_path / "job"), teams)
    ingest_reports(job, Report("m1", "A", "B", 5, 0), Report("m2", "B", "C", 0, 1))
    ingest_reports(
        job, Report("m1", "A", "B", None, None, received_at=datetime(2021, 1, 1))
    )
    simulate_crash_before_commit(tmp_path / "job")
    max(Path(job.standings.folder).rglob("_SUCCESS")).unlink()
    job = LiveStandingsStream(spark, job.folder, teams)
    ingest_reports(job, Report("m1", "A", "B", 5, 0))

    assert_rows_equal(
        job.result(),
        [("North", 2020, "C", 1, 3, 1, 1), ("North", 2020, "B", 1, 0, -1, 2)],
    )


def test_correction_applies_after_teams_change_league(spark, tmp_path, teams):
    ingest_reports(
        LiveStandingsStream(spark, str(tmp_path / "job"), teams),
        Report("m", "A", "B", 2, 0),
    )
    job = LiveStandingsStream(
        spark, str(tmp_path / "job"), teams.replace("North", "South")
    )
    ingest_reports(job, Report("m", "A", "B", 0, 3, received_at=datetime(2021, 1, 1)))
    assert_rows_equal(
        job.result(),
        [("South", 2020, "B", 1, 3, 3, 1), ("South", 2020, "A", 1, 0, -3, 2)],
    )


def test_same_received_at_across_two_files_emits_one_alert(spark, tmp_path):
    job = AttendanceRecordStream(spark, str(tmp_path))
    next_day = MONDAY + timedelta(1)
    ingest_reports(job, Report("m1", attendance=100))
    ingest_reports(
        job,
        Report("m2", attendance=200),
        Report("m3", attendance=300, received_at=next_day),
    )
    ingest_reports(job, Report("m4", attendance=400, received_at=next_day))
    assert_rows_equal(job.result(), [("A", next_day, 400, 200)])


def test_late_fixture_merges_two_spells(spark, tmp_path):
    job = BusySpellStream(spark, str(tmp_path))
    ingest_reports(job, *make_reports_on_days(0, 4, 12, 13, 14, 18.001))
    assert_rows_equal(
        job.result(), [("A", MONDAY + timedelta(12), MONDAY + timedelta(14), 3)]
    )
    ingest_reports(job, *make_reports_on_days(8, 4))
    assert_rows_equal(job.result(), [("A", MONDAY, MONDAY + timedelta(14), 6)])


def test_busy_spell_result_scans_stored_spells_once(spark, tmp_path):
    job = BusySpellStream(spark, str(tmp_path))
    ingest_reports(job, *make_reports_on_days(0, 1, 2, 10, 20))
    ingest_reports(job, *make_reports_on_days(11, 12, 30))
    assert 0 < measure_input_rows(spark, lambda: job.result().collect()) <= 5


def test_long_spell_merged_into_short_spell_does_not_reappear(spark, tmp_path):
    job = BusySpellStream(spark, str(tmp_path))
    assert_rows_equal(job.result(), [])
    ingest_reports(
        job, *make_reports_on_days(0, 8, 9, 10, 30), Report("no teams", None, None)
    )
    ingest_reports(
        job, *make_reports_on_days(4, 4, 31), Report("no date", match_date=None)
    )
    ingest_reports(job)
    ingest_reports(
        job,
        *make_reports_on_days(8),
        Report("m9", "A", "A", match_date=MONDAY + timedelta(8)),
    )

    merged = ("A", MONDAY, MONDAY + timedelta(10), 6)
    short = ("A", MONDAY + timedelta(30), MONDAY + timedelta(31), 2)
    for min_fixtures, expected in {
        1: [merged, short],
        3: [merged],
        6: [merged],
        7: [],
    }.items():
        assert_rows_equal(
            BusySpellStream(spark, job.folder, min_fixtures=min_fixtures).result(),
            expected,
        )


def test_each_side_of_return_leg_join_reads_only_its_own_fixtures(spark, tmp_path):
    return_date = MONDAY + timedelta(7)
    first_legs = [Report(f"m{team}", "M", team, match_date=MONDAY) for team in "ABCXYZ"]
    return_legs = [
        Report(f"r{team}", team, "M", match_date=return_date) for team in "ABCXYZ"
    ]
    job = ReturnLegStream(spark, str(tmp_path))

    # Every report is read once from the inbox and once as a stored fixture.
    assert (
        measure_input_rows(
            spark, lambda: ingest_reports(job, *first_legs, *return_legs)
        )
        == 2 * 12
    )
    assert_rows_equal(
        job.result(),
        [(f"m{t}", "M", t, MONDAY, f"r{t}", return_date) for t in "ABCXYZ"],
    )


def test_return_legs_join_across_batches_with_invalid_duplicate_or_empty_input(
    spark, tmp_path
):
    def make_leg(prefix: str, home: str | None, away: str | None, day: float) -> Report:
        return Report(
            f"{prefix}{day}",
            home,
            away,
            match_date=datetime(1968, 1, 1) + timedelta(day),
        )

    day_offsets = range(0, 1500, 42)
    batches = [
        [make_leg("m", "A", "", day) for day in day_offsets],
        [],
        [
            make_leg("odd", *teams, 1)
            for teams in (("A", None), (None, "A"), ("A", "A"), (None, None))
        ],
        [
            make_leg("m", "A", "", 0),
            make_leg("r", "", "A", -21.001),
            Report("n", "", "A", match_date=None),
        ],
        [make_leg("r", "", "A", day + 21) for day in day_offsets] * 2,
        [make_leg("m", "A", "", -1), make_leg("r", "", "A", 2)._replace(match_id="m0")],
    ]
    job = ReturnLegStream(spark, str(tmp_path / "stage=live" / "job"))
    for reports in batches:
        ingest_reports(job, *reports)

    data_dir = write_warehouse(
        tmp_path / "data", [report for batch in batches for report in batch]
    )
    assert job.result().count() > 2 * len(day_offsets)
    assert_matches_sql(job.result(), data_dir, duckdb_sql.RETURN_LEGS)


def test_return_legs_resume_from_fixtures_not_partitioned_by_home_side(spark, tmp_path):
    first = Report("m", "A", "B", match_date=MONDAY)
    second = Report("r", "B", "A", match_date=MONDAY + timedelta(1))
    third = Report("n", "A", "B", match_date=MONDAY + timedelta(2))
    job = ReturnLegStream(spark, str(tmp_path))
    legacy_table = job.table(
        "fixtures", schemas.MATCH_RESULTS_SCHEMA, part_by="day(match_date)"
    )
    # The last batch was written but not committed before the job stopped, so it is replayed.
    for batch_id, reports in {
        "earlier": [first],
        "micro-batch-00000000": [second, third],
    }.items():
        write_reports(tmp_path / batch_id / "0.parquet", reports)
        legacy_table.apply(batch_id, read_reports(spark, str(tmp_path / batch_id)))

    ingest_reports(job, second, third)
    assert_rows_equal(
        job.result().select("match_id", "return_match_id"), [("m", "r"), ("r", "n")]
    )
