"""Operators on small hand-built inputs, each checked against a hand-worked answer or brute force."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from formcast.functions.columns import home_flag, opponent_of, whole_number
from formcast.functions.lookback import prior_expanding_mean, prior_trailing_mean, prior_value
from formcast.operators.lookback import weekly_dense_rank
from formcast.operators.modeling import holdout_split
from formcast.operators.profile import duplicate_rows, null_profile, value_counts, value_shares
from formcast.plans.features import out_players, team_injury_counts
from formcast.plans import relevance
from formcast.plans.relevance import correlation_matrix, digamma, mutual_information
from formcast.session import publish
from formcast.sources import csv_io


def test_lookback_frames_count_rows_and_blank_on_missing(spark):
    rows = [
        ("a", 1, 10.0), ("a", 2, 20.0), ("a", 3, 30.0), ("a", 5, 40.0), ("a", 6, 50.0), ("a", 7, 60.0),
        ("b", 1, 10.0), ("b", 2, None), ("b", 3, 30.0), ("b", 4, 40.0), ("b", 5, 50.0), ("b", 6, 60.0),
        ("b", 7, 70.0),
    ]
    expected = {
        ("a", 1): (None, None, None), ("a", 2): (10, None, 10), ("a", 3): (15, None, 20), ("a", 5): (20, None, 30),
        ("a", 6): (25, 25, 40), ("a", 7): (30, 35, 50), ("b", 1): (None, None, None), ("b", 2): (10, None, 10),
        ("b", 3): (None, None, None), ("b", 4): (None, None, 30), ("b", 5): (None, None, 40),
        ("b", 6): (None, None, 50), ("b", 7): (None, 45, 60),
    }
    df = spark.createDataFrame(rows[::-1], "entity string, week int, x double").repartition(3)
    w = Window.partitionBy("entity").orderBy("week")
    out = df.select(
        "entity", "week", prior_expanding_mean("x", w).alias("s"), prior_trailing_mean("x", w).alias("l4"),
        prior_value("x", w).alias("lw"),
    ).collect()
    got = {(r.entity, r.week): (r.s, r.l4, r.lw) for r in out}
    assert got == {k: tuple(None if v is None else float(v) for v in t) for k, t in expected.items()}


def test_dense_rank_masks_missing_averages(spark):
    df = spark.createDataFrame(
        [(2021, 3, "A", 400.0), (2021, 3, "B", 400.0), (2021, 3, "C", 300.0), (2021, 3, "D", None)],
        "season int, week int, team string, avg double",
    )
    off = weekly_dense_rank(df, ("season", "week"), "avg", "r", descending=True)
    dfn = weekly_dense_rank(df, ("season", "week"), "avg", "r", descending=False)
    assert {r.team: r.r for r in off.collect()} == {"A": 1, "B": 1, "C": 2, "D": None}
    assert {r.team: r.r for r in dfn.collect()} == {"A": 2, "B": 2, "C": 1, "D": None}


def test_dense_rank_runs_on_across_slices(spark):
    values = [0.2, 0.2, 0.7, 1.0, 1.5, 1.5, 7.25, None, None, 3.0]
    df = spark.createDataFrame([(w, v) for w in (1, 2) for v in values], "week int, avg double")
    distinct = sorted({v for v in values if v is not None})
    for descending in (False, True):
        order = distinct[::-1] if descending else distinct
        got = weekly_dense_rank(df, ("week",), "avg", "r", descending).collect()
        assert len(got) == len(df.collect())
        assert all(r.r == (None if r.avg is None else order.index(r.avg) + 1) for r in got)


def test_publishing_keeps_what_another_run_published(spark, tmp_path):
    for name in ("first", "second"):
        spark.range(1).write.parquet(str(tmp_path / name))
    target = str(tmp_path / "stored" / "table")
    assert publish(spark, str(tmp_path / "first"), target) == target
    assert publish(spark, str(tmp_path / "second"), target) == target
    assert spark.read.parquet(target).count() == 1
    assert (tmp_path / "second").exists() and not (tmp_path / "stored" / "table" / "second").exists()


def test_holdout_split_keeps_features_where_they_lie(spark):
    df = spark.range(100).selectExpr("id", "id % 3 segment", "id * 2.5 feature")
    plan = holdout_split(df, ("segment",), ("id",))._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "feature" in line]
    assert "SortMergeJoin" not in plan


def test_game_id_tokens_are_compared_whole(spark):
    df = spark.createDataFrame(
        [("2022_17_LA_LAC", "LA"), ("2022_17_LA_LAC", "LAC"), ("2021_01_GB_NO", "NO")], "g string, t string"
    )
    got = df.select(opponent_of("g", "t").alias("o"), home_flag("g", "t").alias("h")).collect()
    assert [(r.o, r.h) for r in got] == [("LAC", 0), ("LA", 1), ("GB", 1)]


def test_whole_number_parses_trimmed_digits_only(spark):
    df = spark.createDataFrame([(" 2 ",), ("1.0",), ("x",), (None,), ("99999999999",)], "d string")
    assert [r.v for r in df.select(whole_number("d").alias("v")).collect()] == [2, None, None, None, None]


def test_injury_counts_for_one_club_week(spark):
    reports = spark.createDataFrame(
        [
            (2021, 3, "T1", "p1", "QB", "Out", "knee"), (2021, 3, "T1", "p2", "T", "Out", None),
            (2021, 3, "T1", "p3", "WR", "Out", None), (2021, 3, "T1", "p4", "G", "Out", None),
            (2021, 3, "T1", "p5", "RB", "Questionable", None),
        ],
        "season int, week int, team string, gsis_id string, position string, report_status string, injury string",
    )
    depth = spark.createDataFrame(
        [(2021, 3, "p1", 1), (2021, 3, "p2", 1), (2021, 3, "p2", 2), (2021, 3, "p3", 3), (2021, 3, "p5", 1)],
        "season int, week int, gsis_id string, depth_team int",
    )
    counts = team_injury_counts(out_players(reports, depth)).collect()
    assert len(counts) == 1
    r = counts[0]
    assert (r.n_players_out, r.n_starters_out, r.n_second_string_out, r.offensive_line_out, r.qb_out) == (3, 2, 1, 1, 1)
    again = team_injury_counts(out_players(reports, depth), compat=True).collect()[0]
    assert again.n_second_string_out == 2


def test_value_shares_round_half_to_even_and_counts(spark):
    df = spark.createDataFrame([("QB",)] + [("WR",)] * 31 + [(None,)], "position string")
    got = {r.position: (r.n, r.pct) for r in value_shares(df, "position").collect()}
    assert got == {"QB": (1, 3.12), "WR": (31, 96.88)}
    vc = value_counts(df, "position").collect()
    assert [(r.position, r["count"]) for r in vc] == [("WR", 31), ("QB", 1), (None, 1)]


def test_duplicate_rows_and_null_profile(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, None), (2, None), (3, "c")], "k int, v string")
    dups = sorted(tuple(r) for r in duplicate_rows(df).collect())
    assert dups == [(1, "a"), (1, "a"), (2, None)]
    prof = {r.column: (r.position, r.data_type, r.n_missing) for r in null_profile(df).collect()}
    assert prof == {"k": (1, "int", 0), "v": (2, "string", 2)}


def test_correlation_of_columns_with_constant(spark):
    df = spark.createDataFrame([(1.0, 6.0, 5.0), (2.0, 4.0, 5.0), (3.0, 2.0, 5.0)], "x double, y double, c double")
    got = {(r.feature_a, r.feature_b): r.corr for r in correlation_matrix(df, ["x", "y", "c"]).collect()}
    assert len(got) == 9
    assert got[("x", "y")] == pytest.approx(-1.0) and got[("y", "x")] == pytest.approx(-1.0)
    assert got[("x", "c")] is None and got[("c", "c")] is None and got[("x", "x")] == 1.0


def test_correlation_of_large_values_matches_numpy(spark):
    rng = np.random.default_rng(4)
    data = rng.normal(size=(500, 5)) @ rng.normal(size=(5, 5)) + 1e7  # far from zero, where plain sums lose digits
    df = spark.createDataFrame([tuple(map(float, r)) for r in data], "a double, b double, c double, d double, e double").repartition(7)
    got = [r.corr for r in correlation_matrix(df, df.columns).collect()]
    assert np.allclose(np.reshape(got, (5, 5)), np.corrcoef(data.T), atol=1e-9)
    assert [r.corr for r in correlation_matrix(df.limit(1), ["a"]).collect()] == [None]


def test_digamma_matches_harmonic_numbers(spark):
    xs = [1, 2, 3, 7, 50, 1000]
    got = [r.v for r in spark.createDataFrame([(float(x),) for x in xs], "x double").select(digamma(F.col("x")).alias("v")).collect()]
    euler = 0.5772156649015329
    want = [-euler + sum(1.0 / k for k in range(1, x)) for x in xs]
    assert np.allclose(got, want, atol=1e-9)


def _psi(v: float) -> float:
    r = 0.0
    while v < 6:
        r -= 1 / v
        v += 1
    return r + math.log(v) - 0.5 / v - 1 / (12 * v * v) + 1 / (120 * v**4) - 1 / (252 * v**6)


@pytest.mark.parametrize("rows_per_bucket", [50_000, 16])
def test_mutual_information_matches_brute_force(spark, monkeypatch, rows_per_bucket):
    monkeypatch.setattr(relevance, "ROWS_PER_Z_BUCKET", rows_per_bucket)
    rng = np.random.default_rng(5)
    n = 400
    x1 = rng.integers(0, 4, n).astype(float)
    x2 = rng.integers(0, 30, n).astype(float)
    x2[0] = 999.0  # a value seen once, which the estimator drops
    y = np.round(x1 * 3 + rng.normal(size=n) * 2, 3)
    y[:40] = 0.0  # a very common label value
    pdf = pd.DataFrame({"row_key": np.arange(n, dtype=np.int64), "x1": x1, "x2": x2, "label": y})
    pdf = pd.concat([pdf, pdf.iloc[:10]])  # exact repeats
    df = spark.createDataFrame(pdf)
    got = {r.feature: r.mutual_information for r in mutual_information(df, ["x1", "x2"]).collect()}

    copy = F.row_number().over(Window.partitionBy("row_key").orderBy("label"))
    z = df.select("*", F.xxhash64("row_key", copy).alias("rid")).select(
        "*", (F.round(F.col("label") * 1000).cast("long") * F.lit(1 << 36) + F.col("rid").bitwiseAND(F.lit((1 << 36) - 1))).alias("z")
    ).toPandas()
    for f in ("x1", "x2"):
        vals, zs = z[f].to_numpy(), z["z"].to_numpy(dtype=np.int64)
        keep = np.array([np.sum(vals == v) >= 2 for v in vals])
        vals, zs = vals[keep], zs[keep]
        ks, ns, ms = [], [], []
        for i in range(len(zs)):
            same = zs[vals == vals[i]]
            k = min(3, len(same) - 1)
            r = max(np.sort(np.abs(same - zs[i]))[k], 1)
            ks.append(k)
            ns.append(len(same))
            ms.append(int(np.sum(np.abs(zs - zs[i]) < r)))
        mi = _psi(len(zs)) + np.mean([_psi(k) for k in ks]) - np.mean([_psi(v) for v in ns]) - np.mean([_psi(v) for v in ms])
        assert got[f] == pytest.approx(max(0.0, mi), abs=1e-8)
    assert got["x1"] > got["x2"]


def test_mutual_information_in_pieces_equals_one_piece_and_leaves_no_tables(spark, monkeypatch):
    rng = np.random.default_rng(3)
    n = 600
    pdf = pd.DataFrame({"row_key": np.arange(n), "label": np.round(rng.normal(size=n) * 4, 1), "same": 0.0})
    pdf["sign"] = np.where(pdf.label > 0, 0.0, np.where(rng.random(n) < 0.5, -0.0, 1.0))
    pdf["many"] = np.round(pdf.label + rng.normal(size=n), 1)
    pdf["once"] = np.arange(n, dtype=float)
    df, columns = spark.createDataFrame(pdf), ["same", "sign", "many", "once"]
    tables = os.path.join(spark.conf.get("spark.checkpoint.dir"), "formcast")
    before = set(os.listdir(tables)) if os.path.exists(tables) else set()
    whole = {r.feature: r.mutual_information for r in mutual_information(df, columns).collect()}
    # Values now run on over many tasks, some of them with two or three cells only.
    for name, value in {"CELLS_PER_TASK": 9, "CELLS_AT_ONCE": 2 * n, "ROWS_PER_Z_BUCKET": 40}.items():
        monkeypatch.setattr(relevance, name, value)
    pieces = {r.feature: r.mutual_information for r in mutual_information(df, columns).collect()}
    assert pieces == pytest.approx(whole, abs=1e-9)
    assert whole["once"] == 0.0 and whole["many"] > 0.1
    assert set(os.listdir(tables)) == before


def test_holdout_split_exact_size_and_twins_together(spark):
    rows = [(f"p{i % 97}", 2021 + i % 2, i % 17, "A" if i % 3 else "B") for i in range(1200)]
    df = spark.createDataFrame(rows, "player_id string, season int, week int, position string")
    out = holdout_split(df, ("season", "position"), ("player_id", "season", "week"), 0.2, 42, buckets=64).toPandas()
    again = holdout_split(df, ("season", "position"), ("player_id", "season", "week"), 0.2, 42, buckets=64).toPandas()
    key = ["player_id", "season", "week", "position"]
    assert out.sort_values(key).holdout.tolist() == again.sort_values(key).holdout.tolist()
    sides = out.groupby(["player_id", "season", "week"]).holdout.nunique()
    assert (sides == 1).all()
    for _, seg in out.groupby(["season", "position"]):
        assert seg.holdout.sum() >= math.ceil(0.2 * len(seg))
        assert abs(seg.holdout.mean() - 0.2) < 0.05


def test_csv_round_trip_keeps_text_exactly(spark, tmp_path):
    # Made-up names for the test, with quotes, commas, accents, trailing spaces and line breaks.
    rows = [(1, 'O\'Neil, "Jr." ', 2.5), (2, "Zoë Ñúñez", None), (3, None, -0.1), (4, "plain ", 1e-9)]
    rows += [(5, 'two\nlines, "quoted"\n', 1.0), (6, "\r\nfirst\r", None), (7, "", 0.0), (8, "\n", 3.0)]
    df = spark.createDataFrame(rows, "id int, name string, x double")
    path = os.path.join(str(tmp_path), "out")
    csv_io.write_csv(df, path)
    back = csv_io.read_csv(spark, path, df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows, key=lambda r: r[0])
    with open([os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv")][0]) as fh:
        assert fh.readline().strip() == "id,name,x"


def test_select_by_position_skips_group_keys(spark):
    from formcast.operators.columns import drop_columns, relocate_column, select_by_position

    df = spark.createDataFrame([(1, 2, 3, 4, 5)], "g int, a int, b int, c int, d int")
    assert select_by_position(df, [(2, 3)], exclude=["g"]).columns == ["g", "b", "c"]
    assert select_by_position(df, [(1, 1), (4, 5)]).columns == ["g", "c", "d"]
    with pytest.raises(IndexError):
        select_by_position(df, [(4, 6)])
    with pytest.raises(KeyError):
        drop_columns(df, ["zz"])
    assert relocate_column(df, "d", before="a").columns == ["g", "d", "a", "b", "c"]
    assert relocate_column(df, "g", after="d").columns == ["a", "b", "c", "d", "g"]
