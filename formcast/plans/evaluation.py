"""Training and evaluation of boosted-tree points models on the feature table.

Two models are built from the eligible feature rows (week 5 on, positions
QB, WR, RB and TE):

- ``SegmentEvaluation``: one ensemble per season and position, 60 features
  (season, week, home flag, the 48 look-back columns, five injury counts,
  and offense rank, defense rank, position and depth slot as categories).
- ``PooledEvaluation``: one ensemble over all segments, without season and
  week, with the clubs (own and opponent) as further categories.

Both hold out a seeded 20% of rows (exact size per segment, twins together),
fit on the rest, score the holdout and compare the error with the feed's
own expected points. The prepared input, the predictions and the
importances are written as tables under ``spark.checkpoint.dir``, so
reports built on them re-read small tables instead of re-training, and a
lost executor costs a re-read rather than a re-fit.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.operators.modeling import (
    BoostingParams,
    FittedRegressor,
    feature_importance_rows,
    fit_regressor,
    holdout_split,
    rmse,
    split_counts,
    train_partitions,
    zero_fill,
)
from formcast.session import output_dir
from formcast.sources.schemas import (
    BASELINE,
    FIRST_MODEL_WEEK,
    INJURY_COUNT_COLUMNS,
    LABEL,
    LOOKBACK_COLUMNS,
    MODEL_POSITIONS,
    POOLED_CATEGORICALS,
    SEGMENT_CATEGORICALS,
)

SEGMENT_KEYS = ("season", "position")
ROW_KEY = ("player_id", "season", "week")

SEGMENT_NUMERIC = ("season", "week", "home") + LOOKBACK_COLUMNS + INJURY_COUNT_COLUMNS
SEGMENT_FEATURES = SEGMENT_NUMERIC + SEGMENT_CATEGORICALS

POOLED_NUMERIC = ("home",) + LOOKBACK_COLUMNS + INJURY_COUNT_COLUMNS
POOLED_FEATURES = POOLED_NUMERIC + POOLED_CATEGORICALS

# Raw outcome columns kept beside the zero-filled label for baseline errors.
RAW_LABEL = "points_raw"
EXPECTED = "expected_points"

POOLED_PARAMS = BoostingParams(n_trees=100, learning_rate=0.3)



def eligible_rows(features: DataFrame) -> DataFrame:
    """Feature rows a points model sees: week 5 on, modelled positions only."""
    return features.where((F.col("week") >= FIRST_MODEL_WEEK) & F.col("position").isin(list(MODEL_POSITIONS)))


def model_input(
    features: DataFrame, numeric=SEGMENT_NUMERIC, categorical=SEGMENT_CATEGORICALS, names: tuple[str, ...] = ()
) -> DataFrame:
    """Eligible rows with identifiers, features and label, NULL filled by 0.

    The raw label and the feed's expected points are kept unfilled beside
    them for baseline errors, and the columns ``names`` for reports;
    same-game outcomes are left out.
    """
    cols = list(dict.fromkeys([*ROW_KEY, *numeric, *categorical]))
    rows = eligible_rows(features).select(
        *cols, *names, F.col(LABEL), F.col(LABEL).alias(RAW_LABEL), F.col(BASELINE).alias(EXPECTED)
    )
    filled = [c for c in cols if c not in ("player_id", "position", "posteam", "opponent")] + [LABEL]
    return zero_fill(rows, filled)


def baseline_error() -> F.Column:
    """Actual minus expected points where both are present."""
    return F.col(RAW_LABEL) - F.col(EXPECTED)


@dataclass(frozen=True)
class SegmentResult:
    """Tables written by one segment evaluation, all under one folder."""

    base: str

    @property
    def input_path(self) -> str:
        return os.path.join(self.base, "input")

    @property
    def predictions_path(self) -> str:
        return os.path.join(self.base, "predictions")

    @property
    def importances_path(self) -> str:
        return os.path.join(self.base, "importances")


class SegmentEvaluation:
    """One boosted-tree regressor per season and position segment."""

    def __init__(
        self,
        spark: SparkSession,
        features: DataFrame,
        params: BoostingParams = BoostingParams(),
        fraction: float = 0.2,
        seed: int = 42,
        parallelism: int = 12,
    ):
        self.spark = spark
        self.features = features
        self.params = params
        self.fraction = fraction
        self.seed = seed
        self.parallelism = parallelism

    def prepared(self) -> DataFrame:
        """Model input with the holdout flag (not yet written)."""
        return holdout_split(model_input(self.features), SEGMENT_KEYS, ROW_KEY, self.fraction, self.seed)

    def run(self, base: str | None = None) -> SegmentResult:
        """Fit, score and write the tables under ``base`` (a new folder by default)."""
        spark = self.spark
        base = base or output_dir(spark, "segment_evaluation")
        input_path = os.path.join(base, "input")
        self.prepared().write.parquet(input_path)
        table = spark.read.parquet(input_path)
        parallelism = spark.sparkContext.defaultParallelism

        segments = (
            table.groupBy(*SEGMENT_KEYS)
            .agg(F.count(F.lit(1)).alias("n"), F.count_if("holdout").alias("n_test"))
            .orderBy(*SEGMENT_KEYS)
            .collect()
        )

        def fit(seg) -> tuple[tuple, FittedRegressor | None]:
            key = (seg["season"], seg["position"])
            n_train = seg["n"] - seg["n_test"]
            if n_train == 0:
                return key, None
            in_segment = (F.col("season") == key[0]) & (F.col("position") == key[1])
            train = table.where(in_segment & ~F.col("holdout"))
            model = fit_regressor(
                train, SEGMENT_NUMERIC, SEGMENT_CATEGORICALS, LABEL, self.params, ROW_KEY,
                train_partitions(n_train, parallelism),
            )
            return key, model

        with ThreadPoolExecutor(max_workers=max(1, min(self.parallelism, len(segments)))) as pool:
            fitted = list(pool.map(fit, segments))

        parts, importance_rows = [], []
        for (season, position), model in fitted:
            if model is None:
                continue
            held = table.where((F.col("season") == season) & (F.col("position") == position) & F.col("holdout"))
            parts.append(
                model.transform(held).select(
                    "season", "position", "player_id", "week", F.col("prediction").cast("double"),
                    F.col(LABEL).alias("actual"), RAW_LABEL, EXPECTED,
                )
            )
            name = f"{season}_{position}"
            importance_rows += [(name, f, v) for f, v in feature_importance_rows(model, SEGMENT_FEATURES)]

        predictions_path = os.path.join(base, "predictions")
        if parts:
            union = parts[0]
            for p in parts[1:]:
                union = union.unionByName(p)
            union.write.parquet(predictions_path)
        else:
            empty = table.limit(0).select(
                "season", "position", "player_id", "week", F.lit(0.0).alias("prediction"),
                F.col(LABEL).alias("actual"), RAW_LABEL, EXPECTED,
            )
            empty.write.parquet(predictions_path)

        importances_path = os.path.join(base, "importances")
        spark.createDataFrame(importance_rows, "segment string, feature string, importance double").write.parquet(
            importances_path
        )
        return SegmentResult(base)


@dataclass(frozen=True)
class PooledResult:
    """Tables written by the pooled evaluation, all under one folder."""

    base: str

    @property
    def input_path(self) -> str:
        return os.path.join(self.base, "input")

    @property
    def predictions_path(self) -> str:
        return os.path.join(self.base, "predictions")

    @property
    def importances_path(self) -> str:
        return os.path.join(self.base, "importances")

    @property
    def splits_path(self) -> str:
        return os.path.join(self.base, "splits")


class PooledEvaluation:
    """One boosted-tree regressor over all eligible rows, default ensemble settings."""

    def __init__(
        self,
        spark: SparkSession,
        features: DataFrame,
        params: BoostingParams = POOLED_PARAMS,
        fraction: float = 0.2,
        seed: int = 42,
    ):
        self.spark = spark
        self.features = features
        self.params = params
        self.fraction = fraction
        self.seed = seed

    def run(self, base: str | None = None) -> PooledResult:
        """Fit, score and write the tables under ``base`` (a new folder by default)."""
        spark = self.spark
        base = base or output_dir(spark, "pooled_evaluation")
        result = PooledResult(base)
        rows = model_input(self.features, POOLED_NUMERIC, POOLED_CATEGORICALS, ("full_name",))
        prepared = holdout_split(rows, (), ROW_KEY, self.fraction, self.seed)
        input_path = result.input_path
        prepared.write.parquet(input_path)
        table = spark.read.parquet(input_path)
        n_train = table.where(~F.col("holdout")).count()
        train = table.where(~F.col("holdout"))
        model = fit_regressor(
            train, POOLED_NUMERIC, POOLED_CATEGORICALS, LABEL, self.params, ROW_KEY,
            train_partitions(n_train, spark.sparkContext.defaultParallelism),
        )
        predictions_path = result.predictions_path
        model.transform(table.where(F.col("holdout"))).select(
            "player_id", "season", "week", "full_name", "position", F.col("prediction").cast("double"),
            F.col(LABEL).alias("actual"), RAW_LABEL, EXPECTED,
        ).write.parquet(predictions_path)
        importances = feature_importance_rows(model, POOLED_FEATURES)
        spark.createDataFrame(importances, "feature string, importance double").write.parquet(result.importances_path)
        splits_path = result.splits_path
        split_counts(spark, model, POOLED_FEATURES, os.path.join(splits_path, "model")).write.parquet(
            os.path.join(splits_path, "counts")
        )
        return result


def segment_summary(spark: SparkSession, result: SegmentResult, features: DataFrame) -> DataFrame:
    """Per segment: row counts, holdout RMSE and the expected-points baselines."""
    table = spark.read.parquet(result.input_path)
    preds = spark.read.parquet(result.predictions_path)
    counts = table.groupBy(*SEGMENT_KEYS).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(~F.col("holdout")).cast("bigint").alias("n_train"),
        F.count_if("holdout").cast("bigint").alias("n_test"),
        rmse(F.when(F.col("holdout"), baseline_error())).alias("baseline_rmse_holdout"),
    )
    model = preds.groupBy(*SEGMENT_KEYS).agg(rmse(F.col("prediction") - F.col("actual")).alias("model_rmse"))
    baseline = segment_baseline(features)
    return (
        counts.join(model, list(SEGMENT_KEYS), "left")
        .join(baseline, list(SEGMENT_KEYS), "left")
        .select(
            "season", "position", "n_rows", "n_train", "n_test", "model_rmse", "baseline_rmse",
            "baseline_rmse_holdout", F.coalesce("baseline_n", F.lit(0)).cast("bigint").alias("baseline_n"),
        )
    )


def segment_baseline(features: DataFrame) -> DataFrame:
    """RMSE of expected against actual points per season and position, eligible rows."""
    rows = eligible_rows(features).where(F.col(LABEL).isNotNull() & F.col(BASELINE).isNotNull())
    return rows.groupBy(*SEGMENT_KEYS).agg(
        F.count(F.lit(1)).alias("baseline_n"), rmse(F.col(LABEL) - F.col(BASELINE)).alias("baseline_rmse")
    )


def baseline_levels(features: DataFrame) -> DataFrame:
    """Expected-points RMSE per segment, per position and overall, in one grouped scan."""
    rows = eligible_rows(features).where(F.col(LABEL).isNotNull() & F.col(BASELINE).isNotNull())
    grouped = rows.groupingSets([["season", "position"], ["position"], []], "season", "position").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("n"),
        rmse(F.col(LABEL) - F.col(BASELINE)).alias("baseline_rmse"),
    )
    level = F.when(F.col("_g") == 0, "segment").when(F.col("_g") == 2, "position").otherwise("overall")
    return grouped.select(level.alias("level"), "season", "position", "n", "baseline_rmse")


def pooled_summary(spark: SparkSession, result: PooledResult) -> DataFrame:
    """One row: train and test sizes, holdout RMSE and expected-points baselines."""
    table = spark.read.parquet(result.input_path)
    preds = spark.read.parquet(result.predictions_path)
    counts = table.agg(
        F.count_if(~F.col("holdout")).cast("bigint").alias("n_train"),
        F.count_if("holdout").cast("bigint").alias("n_test"),
        rmse(baseline_error()).alias("baseline_rmse"),
        rmse(F.when(F.col("holdout"), baseline_error())).alias("baseline_rmse_holdout"),
    )
    model = preds.agg(rmse(F.col("prediction") - F.col("actual")).alias("model_rmse"))
    return counts.unionByName(model, allowMissingColumns=True).agg(
        F.max("n_train").alias("n_train"),
        F.max("n_test").alias("n_test"),
        F.max("model_rmse").alias("model_rmse"),
        F.max("baseline_rmse").alias("baseline_rmse"),
        F.max("baseline_rmse_holdout").alias("baseline_rmse_holdout"),
    )


def season_ahead(spark: SparkSession, features: DataFrame, params: BoostingParams = POOLED_PARAMS) -> DataFrame:
    """Per position and overall: errors on the latest season of a model of all earlier ones.

    The player's season average and the feed's expected points are scored beside the
    model. There are no rows when the features hold a single season.
    """
    path = output_dir(spark, "season_ahead_input")
    model_input(features, POOLED_NUMERIC, POOLED_CATEGORICALS).write.parquet(path)
    table = spark.read.parquet(path)
    last, seasons = table.agg(F.max("season"), F.count_distinct("season")).first()
    train, test = table.where(F.col("season") < F.lit(last)), table.where(F.col("season") == F.lit(last))
    n_train = train.count()
    if seasons > 1:
        partitions = train_partitions(n_train, spark.sparkContext.defaultParallelism)
        model = fit_regressor(train, POOLED_NUMERIC, POOLED_CATEGORICALS, LABEL, params, ROW_KEY, partitions)
        scored = model.transform(test)
    else:
        scored = test.withColumn("prediction", F.lit(0.0)).where("false")
    levels = scored.groupingSets([["season", "position"], ["season"]], "season", "position")
    return levels.agg(
        F.count(F.lit(1)).alias("n_test"),
        rmse(F.col("prediction") - F.col(LABEL)).alias("model_rmse"),
        rmse(F.col(f"seasonavg_{LABEL}") - F.col(LABEL)).alias("season_average_rmse"),
        rmse(baseline_error()).alias("expected_rmse"),
    ).select(
        "season", "position", F.lit(n_train).cast("bigint").alias("n_train"), "n_test", "model_rmse",
        "season_average_rmse", "expected_rmse",
    )
