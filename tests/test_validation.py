"""Feed validation on small made-up feeds."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from formcast.plans.validation import marked_rows, validate
from formcast.session import output_dir
from formcast.sources.schemas import TEAM_TOTAL_COLUMNS

GAME = "2022_03_AAAA_BBBB"


def test_failing_rows_are_counted_by_rule_and_no_row_is_lost(spark):
    totals = [1.0] * len(TEAM_TOTAL_COLUMNS)
    weekly = [
        (2022, 3, GAME, "AAAA", "p1", *totals),
        (2022, 3, GAME, "AAAA", "p1", *totals),  # repeated
        (2022, 3, GAME, "AAAA", None, *totals),
        (2022, 3, GAME, "BBBB", "00-0000000", *totals[:-1], 9.0),
        (2022, 3, GAME, "BBBB", "p9", *totals[:-1], None),  # not in the directory; lacks a total
        (2022, 3, GAME, "BBBB", "p2", *totals),  # another total than its club's first row
        (2022, 3, "2022_03_CCCC_DDDD", "CCCC", "p2", *totals[:-1], math.nan),  # second game of p2
        (2022, 3, "2022_3_EEEE_FFFF", "EEEE", "p3", *totals),
        (2022, 3, "2022_03_EEEE_FFFF", "EEE", "p4", *totals),
        (2022, 3, "2022_03_GGGG_HHHH", "GGGG", "00-0000000", *totals),
    ]
    schema = "season int, week int, game_id string, posteam string, player_id string, " + ", ".join(f"{c} double" for c in TEAM_TOTAL_COLUMNS)
    clubs = [(2022, 3, "AAAA"), (2022, 3, "AAAA"), (2022, 4, "AAAA"), (2022, 3, "ZZZZ")]
    feeds = {
        "weekly_stats": spark.createDataFrame(weekly, schema),
        "depth_charts": spark.createDataFrame(clubs, "season int, week int, club_code string"),
        "injuries": spark.createDataFrame(clubs[:1], "season int, week int, team string"),
        "players": spark.createDataFrame([("p1", "A"), ("p1", "B"), ("p2", "C"), ("p3", "D"), ("p4", "E"), (None, "F"), (None, "F")], "gsis_id string, display_name string"),
    }
    report, target = validate(spark, feeds, output_dir(spark, "validated"))
    assert {(r.feed, r.rule): (r.n_rows, r.n_failed) for r in report.collect()} == {
        ("weekly_stats", "repeated_row"): (10, 1), ("weekly_stats", "wrong_game_id"): (10, 2), ("weekly_stats", "several_games"): (10, 2),
        ("weekly_stats", "unknown_player"): (10, 1), ("weekly_stats", "missing_total"): (10, 2), ("weekly_stats", "conflicting_totals"): (10, 3),
        ("depth_charts", "repeated_row"): (4, 1), ("depth_charts", "no_game"): (4, 2),
        ("injuries", "repeated_row"): (1, 0), ("injuries", "no_game"): (1, 0),
        ("players", "repeated_row"): (7, 1), ("players", "repeated_id"): (7, 2),
    }
    for name, feed in feeds.items():
        clean, failed = (spark.read.parquet(os.path.join(target, part, f"{name}.parquet")) for part in ("clean", "quarantine"))
        assert clean.columns == feed.columns and failed.where(F.size("broken") == 0).count() == 0
        both = clean.unionByName(failed.drop("broken"))
        assert both.exceptAll(feed).count() == 0 and feed.exceptAll(both).count() == 0
    kept = spark.read.parquet(os.path.join(target, "clean", "weekly_stats.parquet")).collect()
    assert sorted((r.game_id, r.posteam, r.player_id or "") for r in kept) == [
        (GAME, "AAAA", ""), (GAME, "AAAA", "p1"), ("2022_03_GGGG_HHHH", "GGGG", "00-0000000"),
    ]


def test_wide_rows_meet_only_settled_facts(spark):
    # Made-up listings; a club without a name has no game.
    played = spark.createDataFrame([(2022, 3, "AAAA")], "season int, week int, posteam string")
    listed = spark.createDataFrame([(2022, 3, "AAAA"), (2022, 3, "ZZZZ"), (2022, 3, None)], "season int, week int, club_code string")
    marked = marked_rows("depth_charts", listed.withColumn("_copies", F.lit(1)), {"weekly_stats": played, "depth_charts": listed})
    assert {r.club_code: r.broken for r in marked.collect()} == {"AAAA": [], "ZZZZ": ["no_game"], None: ["no_game"]}
    assert "Aggregate" not in marked._jdf.queryExecution().optimizedPlan().toString()
