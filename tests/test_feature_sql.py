"""Each feature-job query equals its reference SQL run in DuckDB.

Run over the smallest generated tables and over the copy with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from formcast.plans import evaluation_sql, feed_audits_sql, features_sql, jobs, matchups_sql, usage_sql
from tests.compare import assert_same_rows, duck

QUERIES = [
    "scan_weekly_stats",
    "scan_depth_charts",
    "scan_injuries",
    "scan_players",
    "team_game_stats",
    "game_sides",
    "team_offense_form",
    "team_defense_form",
    "offense_rank",
    "defense_rank",
    "injury_reports_with_primary_injury",
    "offensive_depth_chart",
    "out_players",
    "team_injury_counts",
    "player_game_rows",
    "player_lookback_features",
    "player_week_features",
    "player_team_ranks",
    "player_form_with_ranks",
    "player_depth_rows",
    "player_injury_context",
    "impute_missing_names",
    "nameless_players_in_directory",
    "build_feature_table",
    "export_feature_table_csv",
    "missing_injury_rows",
    "missing_offense_rank_rows",
    "unexplained_missing_defense_rank",
    "late_week_missing_rush_average",
    "opponent_values",
    "duplicate_feature_rows",
    "player_feature_history",
    "players_without_season_average_by_season",
    "player_seasons_without_season_average",
    "distinct_players_per_season",
    "player_seasons_total",
    "feature_table_audit",
    "describe_numeric_features",
]

ORDERED = ["missing_depth_position_counts", "nameless_player_ids_head"]

MODEL_INPUT = [
    "prepare_model_input",
    "eligible_segments",
    "eligible_position_shares",
    "segment_baseline_rmse",
    "baseline_rmse",
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, folder, name):
    con = duck(folder)
    sql = getattr(features_sql, f"{name.upper()}_SQL")
    assert_same_rows(getattr(jobs, name)(spark, folder), con, sql)


@pytest.mark.parametrize("name", ORDERED)
def test_ordered_matches_reference_sql(spark, folder, name):
    con = duck(folder)
    sql = getattr(features_sql, f"{name.upper()}_SQL")
    assert_same_rows(getattr(jobs, name)(spark, folder), con, sql, ordered=True)


@pytest.mark.parametrize("name", MODEL_INPUT)
def test_model_input_matches_reference_sql(spark, folder, name):
    con = duck(folder)
    sql = getattr(evaluation_sql, f"{name.upper()}_SQL")
    assert_same_rows(getattr(jobs, name)(spark, folder), con, sql)


@pytest.mark.parametrize("name", ["team_game_stats_conflicts", "latest_injury_reports", "multi_slot_depth_listings"])
def test_feed_audits_match_reference_sql(spark, folder, name):
    con = duck(folder)
    sql = getattr(feed_audits_sql, f"{name.upper()}_SQL")
    assert_same_rows(getattr(jobs, name)(spark, folder), con, sql)


@pytest.mark.parametrize("name", ["player_usage_shares", "season_points_over_expected", "points_when_starter_out"])
def test_player_roles_match_reference_sql(spark, folder, name):
    con = duck(folder)
    assert_same_rows(getattr(jobs, name)(spark, folder), con, getattr(usage_sql, f"{name.upper()}_SQL"))


def test_kept_player_tables_are_not_shuffled_again(spark, folder):
    jobs.player_week_features(spark, folder)  # writes the tables
    found = jobs.player_week_features(spark, folder)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.player_week_features(spark, folder)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Window" in plan and "Exchange" not in plan
    assert found.count() == jobs.build_feature_table(spark, folder).count()


def test_points_allowed_match_reference_sql(spark, folder):
    assert_same_rows(jobs.position_points_allowed(spark, folder), duck(folder), matchups_sql.POSITION_POINTS_ALLOWED_SQL)
