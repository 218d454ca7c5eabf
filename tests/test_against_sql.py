"""Compare every query expressible in SQL against DuckDB on realistic and edge-case data."""

import pytest

from tests.comparing import assert_matches_sql
from tests.side_by_side import run_concurrently
from touchline.analytics import duckdb_sql as analytics_sql
from touchline.analytics import queries as analytics
from touchline.audits import duckdb_sql as audits_sql
from touchline.audits import queries as audits
from touchline.maintenance import duckdb_sql as maintenance_sql
from touchline.maintenance import queries as maintenance
from touchline.models import duckdb_sql as models_sql
from touchline.models import queries as models
from touchline.plans import duckdb_sql as plans_sql
from touchline.plans import queries as plans
from touchline.plans import steps
from touchline.ratings import duckdb_sql as ratings_sql
from touchline.ratings import queries as ratings
from touchline.session import changed_settings
from touchline.streaming import duckdb_sql as streaming_sql
from touchline.streaming import queries as streaming

REFERENCE_SQL = {
    plans.team_season_job: plans_sql.TEAM_SEASONS,
    plans.league_summary_job: plans_sql.ARCHIVE_SUMMARY,
    plans.league_report_workflow: plans_sql.LEAGUE_REPORT,
    plans.league_report_release: plans_sql.RELEASED_REPORT,
    plans.league_summary_preview: plans_sql.ARCHIVE_SUMMARY_PREVIEW,
    plans.league_ranking_entries: plans_sql.ARCHIVE_RANKING_ENTRIES,
    plans.match_files_load: plans_sql.TYPED_MATCHES,
    plans.rejected_match_lines: plans_sql.REJECTED_LINES,
    plans.team_files_load: plans_sql.TYPED_TEAMS,
    plans.season_archive_load: plans_sql.TYPED_ARCHIVE,
    plans.league_summary_from_tables: plans_sql.FEED_SUMMARY,
    plans.team_appearances: plans_sql.APPEARANCES,
    plans.team_season_start_year: plans_sql.TEAM_SEASONS_BY_START_YEAR,
    plans.league_team_ranking: plans_sql.TEAM_RANKING,
    steps.scan_matches_csv: plans_sql.MATCH_FIELDS,
    steps.project_match_fields: plans_sql.PARSED_MATCH_LINES,
    steps.drop_malformed_matches: plans_sql.COUNTED_MATCHES,
    steps.team_season_stats: plans_sql.RESTORED_TEAM_SEASONS,
    steps.sink_team_season_tsv: plans_sql.REREAD_TEAM_SEASONS,
    steps.join_team_league: plans_sql.LEAGUE_TEAM_SEASONS,
    steps.league_total_matches: plans_sql.LEAGUE_TOTALS,
    steps.rank_team_seasons: plans_sql.RANKED_TEAM_SEASONS,
    steps.collect_ranking: plans_sql.LEAGUE_RANKINGS,
    steps.join_totals_ranking: plans_sql.LEAGUE_REPORT,
    steps.sink_league_json: plans_sql.EXACT_REPORT_BY_TEAM,
    steps.external_tables: plans_sql.ARCHIVE_COVERAGE,
    maintenance.team_season_totals_merge: maintenance_sql.MERGED_TOTALS,
    maintenance.season_backfill: maintenance_sql.BACKFILLED_SEASONS,
    maintenance.match_results_upsert: maintenance_sql.UPSERTED_MATCHES,
    maintenance.team_season_corrections: maintenance_sql.CORRECTED_TOTALS,
    maintenance.team_register_upsert: maintenance_sql.UPSERTED_TEAMS,
    maintenance.match_version_history: maintenance_sql.VERSION_HISTORY,
    maintenance.league_report_restatements: maintenance_sql.MONTHLY_RESTATEMENTS,
    audits.match_file_audit: audits_sql.LINE_RECONCILIATION,
    audits.match_quality_checks: audits_sql.RULE_FAILURES,
    audits.repeated_match_audit: audits_sql.DUPLICATE_MATCHES,
    audits.team_reference_audit: audits_sql.DROPPED_TEAMS,
    audits.league_total_reconciliation: audits_sql.RECONCILED_TOTALS,
    audits.league_realignment_impact: audits_sql.REALIGNMENT,
    audits.league_report_overcount: audits_sql.OVERCOUNT,
    audits.league_suggestions: audits_sql.INFERRED_LEAGUES,
    audits.late_arrival_report: audits_sql.ARRIVAL_DELAYS,
    audits.schedule_clashes: audits_sql.DOUBLE_BOOKINGS,
    audits.duplicate_team_candidates: audits_sql.SIMILAR_TEAMS,
    analytics.team_career_totals: analytics_sql.CAREER_TOTALS,
    analytics.league_season_rollup: analytics_sql.SEASON_ROLLUP,
    analytics.league_standings: analytics_sql.FINAL_STANDINGS,
    analytics.standings_by_month: analytics_sql.MONTHLY_STANDINGS,
    analytics.league_champions: analytics_sql.CHAMPIONS,
    analytics.league_competitive_balance: analytics_sql.COMPETITIVE_BALANCE,
    analytics.home_advantage: analytics_sql.HOME_RECORDS,
    analytics.cross_league_results: analytics_sql.LEAGUE_HEAD_TO_HEAD,
    analytics.top_scoring_teams: analytics_sql.BEST_ATTACKS,
    analytics.scoreline_distribution: analytics_sql.SCORELINES,
    analytics.biggest_wins: analytics_sql.BIGGEST_WINS,
    analytics.team_season_change: analytics_sql.SEASON_CHANGES,
    analytics.head_to_head: analytics_sql.TEAM_HEAD_TO_HEAD,
    analytics.team_form: analytics_sql.RECENT_FORM,
    analytics.team_streaks: analytics_sql.LONGEST_STREAKS,
    analytics.strength_of_schedule: analytics_sql.SCHEDULE_STRENGTH,
    analytics.rest_day_effect: analytics_sql.RESULTS_BY_REST,
    analytics.city_derbies: analytics_sql.DERBIES,
    analytics.home_attendance_stats: analytics_sql.HOME_ATTENDANCE,
    analytics.attendance_outliers: analytics_sql.ATTENDANCE_OUTLIERS,
    analytics.kickoff_slot_profile: analytics_sql.KICKOFF_SLOT_SUMMARY,
    models.team_scoring_trend: models_sql.SCORING_TRENDS,
    ratings.global_elo_ratings: ratings_sql.ELO_BY_SEASON,
    ratings.team_pagerank: ratings_sql.PAGERANK,
    ratings.competition_groups: ratings_sql.CONNECTED_TEAM_GROUPS,
    ratings.win_chain_distance: ratings_sql.WIN_CHAINS,
    streaming.stream_team_season_job: streaming_sql.CURRENT_TEAM_SEASONS,
    streaming.stream_league_summary: streaming_sql.SUMMARY_BY_TEAM,
    streaming.stream_distinct_reports: streaming_sql.DISTINCT_REPORTS,
    streaming.stream_weekly_goals: streaming_sql.WEEKLY_GOALS,
    streaming.stream_live_standings: streaming_sql.LIVE_STANDINGS,
    streaming.stream_attendance_records: streaming_sql.ATTENDANCE_RECORDS,
    streaming.stream_busy_spells: streaming_sql.BUSY_SPELLS,
    streaming.stream_return_legs: streaming_sql.RETURN_LEGS,
}


@pytest.fixture(scope="module")
def comparisons(spark, scenario):
    data_dir, settings = scenario

    def check_query(query) -> None:
        assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL[query])

    with changed_settings(spark, settings):
        return run_concurrently(check_query, reversed(REFERENCE_SQL))


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
