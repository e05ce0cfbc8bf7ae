"""Runnable jobs: each takes ``(spark, data_dir)`` and returns one DataFrame.

``data_dir`` is a folder holding the four feeds as ``weekly_stats.parquet``,
``depth_charts.parquet``, ``injuries.parquet`` and ``players.parquet``.
Every job reads the whole feeds (seasons 2021-2023) and returns the columns
its docstring names; nothing is sampled or capped unless the job is a
top-k report.

Jobs over the feature table build it in the same lazy plan; the
``build_feature_table`` job additionally writes all 83 columns to a new
folder under ``spark.checkpoint.dir`` and returns the table read back.
"""

from __future__ import annotations

import functools
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast import __version__
from formcast.operators.modeling import category_codes, rmse
from formcast.operators.profile import value_shares
from formcast.operators.resampling import rmse_difference_interval
from formcast.plans import audits, error_analysis, evaluation, feed_audits, forecast, matchups, refresh, relevance, rolling, usage, validation
from formcast.plans.features import FeatureJob
from formcast.session import checkpoint_dir, fingerprint, output_dir, path_exists, publish
from formcast.sources import csv_io
from formcast.sources.buckets import bucketed_table
from formcast.sources.feeds import Feeds, table_path
from formcast.sources.schemas import LOOKBACK_COLUMNS, SEASONS, SEGMENT_CATEGORICALS

# The feature columns that the table jobs return; all 83 are written.
_MAIN_FEATURES = (
    "season", "posteam", "offense_rank", "opponent", "defense_rank", "week", "game_id", "home",
    "player_id", "full_name", "position", "total_fantasy_points", "seasonavg_total_fantasy_points",
    "depth_team", "n_players_out", "n_starters_out", "n_second_string_out", "offensive_line_out", "qb_out",
)

# Player id used by the single-player history job.
EXAMPLE_PLAYER_ID = "00-0000008"


# Tables that are expensive to rebuild (the feature table, fitted model
# results) are written once per feed contents, library source and setting
# under the shared checkpoint folder, and found again by later jobs and runs:
# a digest of the feeds' sizes and modification times, of the package source
# and of the settings names the folder, and a finished table is published
# there with one atomic rename.
_FEEDS = ("weekly_stats", "depth_charts", "injuries", "players")


@functools.cache
def _source_digest() -> str:
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    digest = hashlib.sha1(__version__.encode())
    for part in ("functions", "operators", "plans", "sources"):
        folder = os.path.join(package, part)
        for name in sorted(f for f in os.listdir(folder) if f.endswith(".py")):
            with open(os.path.join(folder, name), "rb") as fh:
                digest.update(fh.read())
    return digest.hexdigest()[:12]


def _stored(spark: SparkSession, data_dir: str, name: str, settings: object) -> str:
    paths = [os.path.join(data_dir, f"{feed}.parquet") for feed in _FEEDS]
    key = hashlib.sha1(f"{fingerprint(spark, paths)}|{_source_digest()}|{settings!r}".encode()).hexdigest()[:20]
    return os.path.join(checkpoint_dir(spark), "formcast", "stored", f"{name}-{key}")


def _job(spark: SparkSession, data_dir: str) -> FeatureJob:
    return FeatureJob.from_dir(spark, data_dir)


# Scans ---------------------------------------------------------------------


def scan_weekly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly player-game statistics of 2021-2023, declared types, NaN as NULL."""
    return Feeds.from_dir(spark, data_dir).weekly


def scan_depth_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly depth charts of 2021-2023 with the depth slot as an integer."""
    return Feeds.from_dir(spark, data_dir).depth


def scan_injuries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly injury reports of 2021-2023, restatements kept."""
    return Feeds.from_dir(spark, data_dir).injuries


def scan_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player directory, unfiltered."""
    return Feeds.from_dir(spark, data_dir).players


# Feed audits -----------------------------------------------------------------


def team_game_stats_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Club-games whose club totals come in two or more versions, every version with their count."""
    return feed_audits.conflicting_club_totals(_job(spark, data_dir).team_games)


def multi_slot_depth_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-weeks listed at two or more offensive depth slots, with the slots."""
    return feed_audits.multi_slot_depth_listings(_job(spark, data_dir).offensive_depth_chart)


def recover_missing_player_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-games without an id, with the one id that the club's depth charts give their name that season."""
    feeds = Feeds.from_dir(spark, data_dir)
    return feed_audits.recovered_player_ids(feeds.weekly, feeds.depth)


def points_by_game_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points against the player's own earlier average under each injury status."""
    feeds = Feeds.from_dir(spark, data_dir)
    return feed_audits.points_by_status(feeds.weekly, feeds.injuries)


def validate_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows of each feed break each rule; failing rows and clean feeds are written under the checkpoint folder."""
    feeds = {name: spark.read.parquet(table_path(data_dir, name)) for name in _FEEDS}
    return validation.validate(spark, feeds)[0]


def latest_injury_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last modified injury report per player, club and week, with the number of reports."""
    return feed_audits.latest_injury_reports(Feeds.from_dir(spark, data_dir).injuries)


# Club level ----------------------------------------------------------------


def team_game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per club-game: totals, opponent, total yards and touchdowns."""
    return _job(spark, data_dir).team_games


def game_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opponent and home flag of each club in each game id."""
    from formcast.plans.features import game_sides as sides

    return sides(Feeds.from_dir(spark, data_dir).weekly)


def team_offense_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior-game average yards and touchdowns a club gained, per club-game."""
    return _job(spark, data_dir).offense_form.select(
        "season", "posteam", "week", "seasonavg_total_yards", "seasonavg_total_tds",
        "last4avg_total_yards", "last4avg_total_tds",
    )


def team_defense_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior-game average yards and touchdowns a club allowed, per club-game."""
    return _job(spark, data_dir).defense_form.select(
        "season", "opponent", "week", "seasonavg_total_yards", "seasonavg_total_tds",
        "last4avg_total_yards", "last4avg_total_tds",
    )


def offense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly dense rank of clubs by prior average yards gained (1 gains most)."""
    return _job(spark, data_dir).offense_rank


def defense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly dense rank of clubs by prior average yards allowed (1 allows fewest)."""
    return _job(spark, data_dir).defense_rank


def injury_reports_with_primary_injury(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular-season reports of tracked positions with one primary injury each."""
    return _job(spark, data_dir).injury_reports


def offensive_depth_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct offensive (season, week, gsis_id, depth_team) listings."""
    return _job(spark, data_dir).offensive_depth_chart


def out_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out reports of tracked positions paired with that week's offensive slots."""
    return _job(spark, data_dir).out_players


def team_injury_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct out players per club-week: all, starters, second string, linemen, QB1."""
    return _job(spark, data_dir).team_injury_counts


# Player level ---------------------------------------------------------------


def player_game_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed player-game rows with the measures the feature job uses."""
    return _job(spark, data_dir).player_rows


def player_lookback_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season-to-date, last-four and previous-game values of 16 measures per player-game."""
    return _job(spark, data_dir).player_lookback.select("player_id", "season", "week", "game_id", *LOOKBACK_COLUMNS)


def player_team_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own club's offensive rank and opponent's defensive rank per player-game."""
    return _job(spark, data_dir).player_team_ranks.select(
        "season", "week", "player_id", "posteam", "opponent", "offense_rank", "defense_rank"
    )


def player_form_with_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player-game with prior-game form and both clubs' weekly ranks."""
    return _job(spark, data_dir).player_form_with_ranks.select(
        "season", "posteam", "week", "game_id", "opponent", "home", "player_id", "full_name", "position",
        "offense_rank", "defense_rank", "total_fantasy_points", "total_fantasy_points_exp", "fumble_lost",
        "seasonavg_total_fantasy_points", "last4avg_total_fantasy_points", "lastweek_total_fantasy_points",
    )


def player_week_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, name and depth slot of every player-game, from tables kept in buckets by player id.

    The tables are written once per feed contents, in as many buckets as the session has shuffle partitions. From then
    on neither the joins nor the windows shuffle any rows, which pays off when models are fed again and again.
    """
    job, buckets = _job(spark, data_dir), int(spark.conf.get("spark.sql.shuffle.partitions"))
    names, slots = job.player_lookups
    kept = [
        bucketed_table(df, _stored(spark, data_dir, f"by_player_{name}", buckets), "player_id", buckets)
        for name, df in (("rows", job.player_rows), ("names", names), ("slots", slots))
    ]
    return job.with_player_features(*kept).select(
        "player_id", "season", "week", "game_id", "posteam", "full_name", "position", "depth_team", *LOOKBACK_COLUMNS
    )


def player_depth_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-games with one row per offensive depth slot of that week."""
    return _job(spark, data_dir).player_depth_rows.select("season", "week", "player_id", "game_id", "depth_team")


def player_injury_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-games with their club's weekly injury counts (NULL when none)."""
    return _job(spark, data_dir).player_injury_context.select(
        "season", "week", "player_id", "posteam", "n_players_out", "n_starters_out",
        "n_second_string_out", "offensive_line_out", "qb_out",
    )


def impute_missing_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-games with missing names filled from the directory."""
    return _job(spark, data_dir).imputed_names.select("player_id", "season", "week", "full_name", "name_imputed")


def nameless_players_in_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory rows of players that appear without a name in player-games."""
    return _job(spark, data_dir).nameless_players_in_directory


def player_usage_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's share of the club's targets and rushes, in the game and before it."""
    return usage.usage_shares(Feeds.from_dir(spark, data_dir).weekly)


def season_points_over_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season totals of every player beside the feed's expected points, ranked within position."""
    return usage.points_over_expected(Feeds.from_dir(spark, data_dir).weekly)


def points_when_starter_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points against the players' own form, with and without another starter of their position out."""
    job = _job(spark, data_dir)
    return usage.points_beside_starters(job.feeds.weekly, job.out_players, job.offensive_depth_chart)


# The feature table ---------------------------------------------------------


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 83-column feature table, write it as Parquet and read it back.

    The table is written once per feed contents and library version under
    the shared checkpoint folder (see ``_stored``); later calls, and every
    audit, profile and model job, read that written table.
    """
    return _features(spark, data_dir).select(*_MAIN_FEATURES)


def refresh_feature_table(spark: SparkSession, data_dir: str, season: int | None = None, week: int | None = None) -> DataFrame:
    """Add one week, by default the latest regular one, to the kept feature table of ``data_dir``; returns its rows.

    The kept table lies under the shared checkpoint folder, one for each data folder and library
    source, and outlives changes of the feeds: only the given week is read again.
    """
    feeds = Feeds.from_dir(spark, data_dir)
    if season is None or week is None:
        season, week = forecast.latest_week(feeds.weekly)
    return kept_features(spark, data_dir).refresh(feeds, (season, week)).select(*_MAIN_FEATURES)


def kept_features(spark: SparkSession, data_dir: str) -> refresh.StoredFeatures:
    """The feature table that weekly refreshes of ``data_dir`` keep."""
    key = hashlib.sha1(f"{data_dir}|{_source_digest()}".encode()).hexdigest()[:20]
    return refresh.StoredFeatures(spark, os.path.join(checkpoint_dir(spark), "formcast", "weekly", key))


def export_feature_table_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table as headed CSV (missing as NA), once per feed contents, and read it back."""
    features, target = _features(spark, data_dir), _stored(spark, data_dir, "feature_table_csv", ())
    if not path_exists(spark, target):
        path = output_dir(spark, "feature_table_csv")
        csv_io.write_csv(features, path)
        target = publish(spark, path, target)
    back = csv_io.read_csv(spark, target, features.schema)
    return back.select(
        "season", "week", "game_id", "posteam", "opponent", "player_id", "full_name", "position",
        "depth_team", "offense_rank", "n_players_out", "total_fantasy_points", "seasonavg_total_fantasy_points",
    )


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written feature table of ``data_dir``, built and published on first use."""
    target = _stored(spark, data_dir, "feature_table", ())
    if not path_exists(spark, target):
        path = output_dir(spark, "feature_table")
        _job(spark, data_dir).feature_table.write.parquet(path)
        target = publish(spark, path, target)
    return spark.read.parquet(target)


# Audits of the feature table -------------------------------------------------


def missing_injury_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows whose club had no counted out player that week."""
    return audits.missing_injury_rows(_features(spark, data_dir))


def missing_offense_rank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with no offensive rank."""
    return audits.missing_offense_rank_rows(_features(spark, data_dir))


def unexplained_missing_defense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows lacking a defensive rank from games where no row lacks an offensive rank."""
    return audits.unexplained_missing_defense_rank(_features(spark, data_dir))


def late_week_missing_rush_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows from week 5 on still lacking a season-average rush count."""
    return audits.late_week_missing_rush_average(_features(spark, data_dir))


def opponent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct opponent codes of the feature table."""
    return audits.opponent_values(_features(spark, data_dir))


def missing_depth_position_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows without a depth slot per position, most frequent first."""
    return audits.missing_depth_position_counts(_features(spark, data_dir))


def duplicate_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second and later copies of identical feature rows."""
    return audits.duplicate_feature_rows(_features(spark, data_dir))


def player_feature_history(spark: SparkSession, data_dir: str, player_id: str = EXAMPLE_PLAYER_ID) -> DataFrame:
    """All feature rows of one player id."""
    return audits.player_feature_history(_features(spark, data_dir), player_id)


def nameless_player_ids_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five ids, in id order, of feature rows lacking a name."""
    return audits.nameless_player_ids_head(_features(spark, data_dir))


def players_without_season_average_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, distinct players with a row lacking a season-average target count."""
    return audits.players_without_season_average_by_season(_features(spark, data_dir))


def player_seasons_without_season_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-seasons lacking a season-average target count somewhere."""
    return audits.sum_column(players_without_season_average_by_season(spark, data_dir), "total")


def distinct_players_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct players per season in the feature table."""
    return audits.distinct_players_per_season(_features(spark, data_dir))


def player_seasons_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of per-season distinct player counts (player-seasons)."""
    return audits.sum_column(distinct_players_per_season(spark, data_dir), "n_players")


def feature_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-cell count and type of every feature-table column."""
    return audits.feature_null_profile(_features(spark, data_dir))


def describe_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of each numeric feature-table column."""
    return audits.describe_numeric_features(_features(spark, data_dir))


def feature_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, missing count and summary statistics per feature-table column."""
    return audits.feature_table_profile(_features(spark, data_dir))


def feature_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of each data-quality slice of the feature table."""
    return audits.feature_table_audit(_features(spark, data_dir))



# Models ----------------------------------------------------------------------

def _segment_result(spark: SparkSession, data_dir: str) -> evaluation.SegmentResult:
    job = evaluation.SegmentEvaluation(spark, _features(spark, data_dir))
    target = _stored(spark, data_dir, "segments", (job.params, job.fraction, job.seed))
    if not path_exists(spark, target):
        written = job.run()
        target = publish(spark, written.base, target)
    return evaluation.SegmentResult(target)


def _pooled_result(spark: SparkSession, data_dir: str) -> evaluation.PooledResult:
    job = evaluation.PooledEvaluation(spark, _features(spark, data_dir))
    target = _stored(spark, data_dir, "pooled", (job.params, job.fraction, job.seed))
    if not path_exists(spark, target):
        written = job.run()
        target = publish(spark, written.base, target)
    return evaluation.PooledResult(target)


def prepare_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible feature rows, outcomes removed, NULL filled by 0, label kept."""
    return evaluation.model_input(_features(spark, data_dir)).select(
        "player_id", "season", "week", "home", "position", "offense_rank", "defense_rank", "depth_team",
        "seasonavg_total_fantasy_points", "last4avg_total_fantasy_points", "lastweek_total_fantasy_points",
        "n_players_out", "n_starters_out", "n_second_string_out", "offensive_line_out", "qb_out",
        "total_fantasy_points",
    )


def eligible_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season and position segments with their row and player counts."""
    return evaluation.model_input(_features(spark, data_dir)).groupBy("season", "position").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("player_id").alias("n_players")
    )


def eligible_position_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of model-eligible feature rows at each position."""
    return value_shares(evaluation.eligible_rows(_features(spark, data_dir)), "position")


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category sets of the four categorical model inputs, from all eligible rows."""
    inp = evaluation.model_input(_features(spark, data_dir))
    return category_codes(inp, SEGMENT_CATEGORICALS)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training or seeded 20% holdout for each model-input row, per segment."""
    prepared = evaluation.SegmentEvaluation(spark, _features(spark, data_dir)).prepared()
    return prepared.select("player_id", "season", "week", "position", "holdout")


def segment_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the feed's expected points per season and position, eligible rows."""
    return evaluation.segment_baseline(_features(spark, data_dir)).select(
        "season", "position", F.col("baseline_n").alias("n"), "baseline_rmse"
    )


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected-points RMSE per segment, per position and overall."""
    return evaluation.baseline_levels(_features(spark, data_dir))


def evaluate_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment: fit on 80%, holdout RMSE beside the expected-points baselines."""
    return evaluation.segment_summary(spark, _segment_result(spark, data_dir), _features(spark, data_dir))


def _segment_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(_segment_result(spark, data_dir).predictions_path)


def segment_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and actual points of every held-out row of every segment model."""
    return _segment_predictions(spark, data_dir).select(
        "season", "position", "player_id", "week", "prediction", "actual"
    )


def segment_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE per segment model and over all held-out rows."""
    preds = _segment_predictions(spark, data_dir)
    return preds.groupingSets([["season", "position"], []], "season", "position").agg(
        F.count(F.lit(1)).alias("n"), rmse(F.col("prediction") - F.col("actual")).alias("rmse")
    )


def gain_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised gain importance of each feature in each segment model."""
    return spark.read.parquet(_segment_result(spark, data_dir).importances_path)


def importance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importances with one row per feature and one column per segment model."""
    long = gain_importance(spark, data_dir)
    names = sorted(r["segment"] for r in long.select("segment").distinct().collect())
    return long.groupBy("feature").pivot("segment", names).agg(F.first("importance"))


def pooled_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pooled model: train and test sizes, holdout RMSE and baselines."""
    return evaluation.pooled_summary(spark, _pooled_result(spark, data_dir))


def pooled_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and actual points of each held-out row of the pooled model."""
    preds = spark.read.parquet(_pooled_result(spark, data_dir).predictions_path)
    return preds.select("player_id", "season", "week", "position", "prediction", "actual")


def split_count_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tree splits on each feature in the pooled model."""
    return spark.read.parquet(os.path.join(_pooled_result(spark, data_dir).splits_path, "counts"))


def pooled_gain_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's share of the pooled model's error reduction."""
    return spark.read.parquet(_pooled_result(spark, data_dir).importances_path)


def pooled_rmse_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout error of the pooled model per season and position, beside the expected points."""
    result = _pooled_result(spark, data_dir)
    return error_analysis.rmse_by_segment(
        spark.read.parquet(result.input_path), spark.read.parquet(result.predictions_path)
    )


def pooled_labelled_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every held-out prediction of the pooled model with its errors and the quarter it falls in."""
    return error_analysis.labelled_errors(spark.read.parquet(_pooled_result(spark, data_dir).predictions_path))


def pooled_error_tail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position mix of the best and worst quarter of predictions, for the pooled model and the expected points."""
    return error_analysis.predictor_tail_report(pooled_labelled_errors(spark, data_dir))


def pooled_best_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five held-out predictions of the pooled model that came closest to the points scored."""
    return error_analysis.best_predictions(pooled_labelled_errors(spark, data_dir))


def pooled_position_share_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The position mix of the best and worst predictions, one column per position."""
    return error_analysis.position_share_table(pooled_error_tail_report(spark, data_dir), ("predictor", "population"))


def model_versus_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the pooled model's error lies from that of the expected points, with a 95 % interval over players."""
    rows = pooled_labelled_errors(spark, data_dir).where(F.col("expected_error").isNotNull())
    found = rmse_difference_interval(rows, "player_id", "position", "absolute_error", "expected_error")
    return found.withColumnsRenamed({"n_entities": "n_players", "first_rmse": "model_rmse", "second_rmse": "expected_rmse"})


def _rolling_result(spark: SparkSession, data_dir: str) -> rolling.RollingResult:
    job = rolling.RollingOrigin(spark, _features(spark, data_dir))
    target = _stored(spark, data_dir, "rolling", job.params)
    if not path_exists(spark, target):
        target = publish(spark, job.run().base, target)
    return rolling.RollingResult(target)


def rolling_origin_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of every season but the first, each by a model of the seasons before it."""
    return spark.read.parquet(_rolling_result(spark, data_dir).predictions_path)


def rolling_origin_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's share of the error reduction in the model of each forecast season."""
    importances = spark.read.parquet(_rolling_result(spark, data_dir).importances_path)
    return rolling.importance_by_season(importances, SEASONS[1:])


def weekly_rank_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the season-ahead forecasts order the players of a position each week."""
    return rolling.weekly_rank_accuracy(rolling_origin_predictions(spark, data_dir))


def tune_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings of the pooled model compared on past seasons, and the choice tested on the latest."""
    return rolling.tune(spark, _features(spark, data_dir))


def season_ahead_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a model of past seasons forecasts the latest one."""
    return evaluation.season_ahead(spark, _features(spark, data_dir))


def position_points_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points each club has allowed to each position before every game, with a weekly rank."""
    return matchups.position_points_allowed(Feeds.from_dir(spark, data_dir).weekly)


def _pregame(spark: SparkSession, data_dir: str, season: int, week: int) -> DataFrame:
    path = output_dir(spark, "pregame_features")
    forecast.pregame_features(_job(spark, data_dir), season, week).write.parquet(path)
    return spark.read.parquet(path)


def pregame_features(spark: SparkSession, data_dir: str, season: int | None = None, week: int | None = None) -> DataFrame:
    """Model features of every listed skill player before a week is played, by default the latest regular one.

    All features are written as a table under the checkpoint folder; the main ones are returned.
    """
    if season is None or week is None:
        season, week = forecast.latest_week(_job(spark, data_dir).feeds.weekly)
    return _pregame(spark, data_dir, season, week).select(
        "season", "week", "player_id", "position", "game_id", "posteam", "opponent", "home", "depth_team",
        "offense_rank", "defense_rank", "seasonavg_total_fantasy_points", "last4avg_total_fantasy_points",
        "lastweek_total_fantasy_points", "n_players_out", "n_starters_out", "n_second_string_out",
        "offensive_line_out", "qb_out",
    )


def forecast_week(spark: SparkSession, data_dir: str, season: int | None = None, week: int | None = None) -> DataFrame:
    """Expected points of every listed skill player in a week not yet played, ranked within position."""
    job = _job(spark, data_dir)
    if season is None or week is None:
        season, week = forecast.latest_week(job.feeds.weekly)
    pregame = _pregame(spark, data_dir, season, week)
    return forecast.forecast_points(spark, _features(spark, data_dir), pregame, job.feeds.players, season, week)


# Error analysis ----------------------------------------------------------------


def labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment holdout predictions with absolute error, name and position."""
    return error_analysis.labelled_predictions(_segment_predictions(spark, data_dir), _features(spark, data_dir))


def error_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower and upper quartile of absolute error and the rows beyond them."""
    return error_analysis.error_quartiles(labelled_predictions(spark, data_dir))


def best_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five holdout predictions with the smallest absolute error."""
    return error_analysis.best_predictions(labelled_predictions(spark, data_dir))


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout predictions with absolute error strictly above the upper quartile."""
    return error_analysis.worst_predictions(labelled_predictions(spark, data_dir))


def error_tail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position mix of the worst and best quarter against all holdout predictions."""
    return error_analysis.error_tail_report(labelled_predictions(spark, data_dir))


def position_share_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The error-tail position mix, one row per population, one column per position."""
    return error_analysis.position_share_table(error_tail_report(spark, data_dir))


# Feature relevance ---------------------------------------------------------------


def _relevance_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return relevance.relevance_rows(_features(spark, data_dir))


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of non-categorical pooled-model features."""
    return relevance.correlation_matrix(_relevance_rows(spark, data_dir), evaluation.POOLED_NUMERIC)


def feature_mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutual information of each non-categorical feature with the points label, ranked."""
    scores = relevance.mutual_information(_relevance_rows(spark, data_dir), evaluation.POOLED_NUMERIC)
    return relevance.ranked_mutual_information(scores)


def weakest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three features with the lowest mutual information with the label."""
    scores = relevance.mutual_information(_relevance_rows(spark, data_dir), evaluation.POOLED_NUMERIC)
    return relevance.weakest_features(scores)
