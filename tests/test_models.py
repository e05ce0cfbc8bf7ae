"""Model checks with small ensembles: split sizes, disjointness, scoring and importances."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from formcast.operators.modeling import (
    BoostingParams,
    FoldMeanCodes,
    category_codes,
    dense_codes,
    feature_importance_rows,
    fit_regressor,
    train_partitions,
)
from formcast.plans import evaluation
from formcast.plans.features import FeatureJob, player_lookback_columns

SMALL = BoostingParams(n_trees=4, learning_rate=0.3, max_depth=3)


@pytest.fixture(scope="module")
def features(spark, small_dir):
    return FeatureJob.from_dir(spark, small_dir).feature_table.cache()


@pytest.fixture(scope="module")
def segment_result(spark, features):
    return evaluation.SegmentEvaluation(spark, features, params=SMALL).run()


def test_windows_sort_rows_without_a_players_other_weeks(spark, small_dir, monkeypatch):
    sorted_columns = []
    monkeypatch.setattr(
        FeatureJob, "with_lookback", lambda job, rows: sorted_columns.extend(rows.dtypes) or rows.select("*", *player_lookback_columns())
    )
    FeatureJob.from_dir(spark, small_dir).feature_table
    assert sorted_columns and not [name for name, kind in sorted_columns if "struct" in kind]


def test_segment_holdout_sizes_and_disjoint_scoring(spark, features, segment_result):
    table = spark.read.parquet(segment_result.input_path)
    preds = spark.read.parquet(segment_result.predictions_path)
    sizes = table.groupBy("season", "position").agg(F.count(F.lit(1)).alias("n"), F.count_if("holdout").alias("t"))
    for r in sizes.collect():
        assert r.t >= math.ceil(0.2 * r.n)
    assert preds.count() == table.where("holdout").count()
    scored = preds.select("player_id", "season", "week").distinct()
    trained = table.where(~F.col("holdout")).select("player_id", "season", "week").distinct()
    assert scored.join(trained, ["player_id", "season", "week"]).count() == 0
    values = [r.prediction for r in preds.select("prediction").collect()]
    assert all(math.isfinite(v) for v in values)


def test_summary_counts_and_importances(spark, features, segment_result):
    summary = evaluation.segment_summary(spark, segment_result, features).collect()
    assert summary and all(r.n_train + r.n_test == r.n_rows for r in summary)
    assert all(r.model_rmse is None or math.isfinite(r.model_rmse) for r in summary)
    imp = spark.read.parquet(segment_result.importances_path)
    per_model = imp.groupBy("segment").agg(F.count(F.lit(1)).alias("k"), F.sum("importance").alias("s")).collect()
    for r in per_model:
        assert r.k == len(evaluation.SEGMENT_FEATURES) == 60
        assert r.s == pytest.approx(1.0) or r.s == 0.0
    outcomes = {"total_fantasy_points", "total_fantasy_points_exp", "fumble_lost", "pass_attempt"}
    assert not outcomes & set(evaluation.SEGMENT_FEATURES)


def test_pooled_model_split_counts(spark, features, tmp_path):
    result = evaluation.PooledEvaluation(spark, features, params=SMALL).run()
    splits = spark.read.parquet(os.path.join(result.splits_path, "counts")).toPandas()
    assert len(splits) == len(evaluation.POOLED_FEATURES)
    assert 0 < splits.splits.sum() <= SMALL.n_trees * (2**SMALL.max_depth - 1)
    row = evaluation.pooled_summary(spark, result).collect()[0]
    total = evaluation.model_input(features, evaluation.POOLED_NUMERIC, evaluation.POOLED_CATEGORICALS).count()
    assert row.n_train + row.n_test == total


def test_planted_feature_ranks_first(spark):
    rng = np.random.default_rng(0)
    n = 600
    pdf = pd.DataFrame({f"x{i}": rng.normal(size=n) for i in range(5)})
    pdf["cat"] = rng.choice(["a", "b", "c"], n)
    pdf["y"] = 4 * pdf["x3"] + rng.normal(size=n) * 0.1
    df = spark.createDataFrame(pdf)
    model = fit_regressor(df, [f"x{i}" for i in range(5)], ["cat"], "y", SMALL, ["x0"])
    ranked = sorted(feature_importance_rows(model, [f"x{i}" for i in range(5)] + ["cat"]), key=lambda t: -t[1])
    assert ranked[0][0] == "x3"


def test_category_codes_are_dense_per_feature(spark):
    rows = [(f"v{i % 37}", i % 5, None if i % 11 == 0 else f"w{i % 3}") for i in range(300)]
    df = spark.createDataFrame(rows, "a string, b int, c string")
    codes = category_codes(df, ["a", "b", "c"]).toPandas()
    expected = {"a": {f"v{i}" for i in range(37)}, "b": {str(i) for i in range(5)}, "c": {"w0", "w1", "w2", None}}
    for feature, values in expected.items():
        part = codes[codes.feature == feature]
        assert set(part.value.where(part.value.notna(), None)) == values
        assert sorted(part.code) == list(range(len(values)))
    few_buckets = dense_codes(
        spark.createDataFrame([("f", f"x{i}") for i in range(500)], "feature string, value string"), "feature", "value", 7
    ).toPandas()
    assert sorted(few_buckets.code) == list(range(500))


@pytest.mark.parametrize("clubs", [20, 200])
def test_categories_are_coded_alike_at_every_size(spark, clubs):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"x0": rng.normal(size=4000), "club": rng.integers(0, clubs, 4000)})
    pdf["y"] = pdf.club % 7 + rng.normal(size=4000) * 0.1
    df = spark.createDataFrame(pdf)
    params = BoostingParams(n_trees=10, learning_rate=0.5, max_depth=4, max_bins=16)
    model = fit_regressor(df, ["x0"], ["club"], "y", params, ["x0"], 2)
    scored = model.transform(df).select(F.sqrt(F.avg((F.col("prediction") - F.col("y")) ** 2))).first()[0]
    assert scored < 0.7
    assert "ml_attr" not in model.codes.transform(df).schema["club_code"].metadata


def test_train_partitions_use_cores_then_bound_task_size():
    assert train_partitions(900, 8) == 1
    assert train_partitions(66_652, 8) == 7
    assert train_partitions(400_000, 8) == 8
    assert train_partitions(40_000_000, 8) == 80


def test_large_training_sets_leave_no_core_idle():
    for n_rows in (4_100_000, 6_700_000, 40_000_001):
        assert train_partitions(n_rows, 12) % 12 == 0
        assert n_rows / train_partitions(n_rows, 12) <= 500_000


def test_own_label_never_reaches_own_code(spark):
    rows = [(i, "a" if i % 2 else "b", float(i)) for i in range(40)] + [(99, None, 7.0)]
    before = spark.createDataFrame(rows, "id int, club string, y double")
    after = before.withColumn("y", F.when(F.col("id") == 3, 1e6).otherwise(F.col("y")))
    coded = [
        {r.id: r.club_code for r in FoldMeanCodes.fit(df, ["club"], "y", ["id"]).transform(df, training=True).collect()}
        for df in (before, after)
    ]
    assert coded[0][3] == coded[1][3]
    assert coded[0] != coded[1]


def test_new_rows_get_the_mean_of_all_training_rows(spark):
    train = spark.createDataFrame([(1, "a", 1.0), (2, "a", 3.0), (3, "b", 10.0)], "id int, club string, y double")
    codes = FoldMeanCodes.fit(train, ["club"], "y", ["id"])
    scored = codes.transform(spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id int, club string")).collect()
    assert [r.club_code for r in sorted(scored)] == pytest.approx([2.0, 10.0, 14.0 / 3])
