"""Each report equals its reference SQL (DuckDB over the same tables), as a multiset.

Runs on sf0.01 and on the small copy with NULLs, repeats and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from statmart.plans import corrections, headcount, history, ingest, quality, reconciliation, refresh, reload, reports, rosters, stints
from statmart.plans.sql import reference_queries
from tests.oracle import diff, duck, rows_of_duck, rows_of_spark

JOBS = {
    "correction_impact": corrections.correction_impact,
    "player_team_stints": stints.player_team_stints,
    "summary_reconciliation": reconciliation.summary_reconciliation,
    "team_summary": reports.team_summary,
    "team_summary_row_grain": reports.team_summary_row_grain,
    "team_summary_history": reports.team_summary_history,
    "team_week_over_week": reports.team_week_over_week,
    "team_player_count": reports.team_player_count,
    "team_averages": reports.team_averages,
    "team_totals": reports.team_totals,
    "team_ranking": reports.team_ranking,
    "player_stats_enriched": reports.player_stats_enriched,
    "stats_per_min": reports.stats_per_min,
    "player_team": reports.player_team,
    "join_players": reports.join_players,
    "join_teams": reports.join_teams,
    "join_coaches": reports.join_coaches,
    "join_team_lookup": reports.join_team_lookup,
    "join_metric": reports.join_metric,
    "per_minute_rates": reports.per_minute_rates,
    "impact_score": reports.impact_score,
    "stg_player_stats": reports.stg_player_stats,
    "stg_players": reports.stg_players,
    "stg_teams": reports.stg_teams,
    "stg_coaches": reports.stg_coaches,
    "nickname_flag": reports.nickname_flag,
    "dedup_keep_first": reports.dedup_keep_first,
    "head_coach_filter": reports.head_coach_filter,
    "dim_coaches": reports.dim_coaches,
    "check_not_null": quality.check_not_null,
    "check_unique": quality.check_unique,
    "check_relationships": quality.check_relationships,
    "check_between": quality.check_between,
    "check_not_negative": quality.check_not_negative,
    "check_freshness": quality.check_freshness,
    "high_water_mark": history.high_water_mark_report,
    "incremental_filter": history.incremental_filter,
    "merge_upsert": history.merge_upsert,
    "incremental_player_stats": history.incremental_player_stats,
    "merge_replay": history.merge_replay,
    "table_scan": ingest.table_scan,
    "seed_load": ingest.seed_load,
    "full_refresh": ingest.full_refresh_job,
    "landing_publish": ingest.landing_publish,
    "csv_sink": ingest.csv_sink,
    "land_raw_files": ingest.land_raw_files,
    "file_select": ingest.file_select,
    "materialize_view": ingest.materialize_view,
    "materialize_table": ingest.materialize_table,
    "build_models": refresh.build_models,
    "resultset_first": ingest.resultset_first,
    "resultset_named": ingest.resultset_named,
    "union_payloads": ingest.union_payloads,
    "distinct_keys": ingest.distinct_keys,
    "dim_players": ingest.dim_players,
    "dim_teams": ingest.dim_teams,
    "fact_player_stats": ingest.fact_player_stats,
    "extract_player_feed": ingest.extract_player_feed_job,
    "extract_head_coaches": ingest.extract_head_coaches_job,
    "payload_validation": ingest.payload_validation,
    "landed_line_quarantine": ingest.quarantine_job,
    "load_stamp": ingest.load_stamp,
    "csv_load": ingest.csv_load,
    "load_raw_tables": ingest.load_raw_tables_job,
    "scd2_snapshot": history.scd2_snapshot,
    "snapshot_as_of": history.snapshot_as_of,
    "fact_snapshot": history.fact_snapshot,
    "player_version_counts": history.player_version_counts,
    "late_load_report": quality.late_load_report,
    "check_suite": quality.check_suite,
    "weekly_refresh": refresh.weekly_refresh,
    "reload_week": reload.reload_week,
    "season_player_count": headcount.season_player_count,
    "player_leaders": reports.player_leaders,
    "feed_completeness": rosters.feed_completeness,
}

SQL = reference_queries()


@pytest.mark.parametrize("name", sorted(n for n in JOBS if n in SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    sf = os.path.join(data_root, folder) if os.path.isdir(os.path.join(data_root, folder)) \
        else os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    df = JOBS[name](spark, sf)
    cols, expected = rows_of_duck(duck(sf), SQL[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    problem = diff(rows_of_spark(df), expected)
    assert problem is None, problem
