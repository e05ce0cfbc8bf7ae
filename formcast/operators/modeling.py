"""Model preparation, seeded holdout splits and boosted-tree regressors on Spark ML.

Everything here is distributed: the split ranks rows inside hash buckets
rather than inside whole segments, category codes are numbered the same
way, the tree learner is Spark ML's ``GBTRegressor``, and only model-sized
values (segment keys, category counts, importances) reach the driver.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from formcast.session import checkpoint_dir

INDEX_SUFFIX = "_code"


def zero_fill(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with NULL replaced by 0 in the given numeric columns."""
    return df.fillna(0, subset=list(columns))


def holdout_split(
    df: DataFrame,
    segment: Sequence[str],
    key: Sequence[str],
    fraction: float = 0.2,
    seed: int = 42,
    buckets: int = 4096,
) -> DataFrame:
    """``df`` with a boolean ``holdout`` column: a seeded, exact-size holdout per segment.

    Each row gets a pseudo-random 64-bit hash of ``seed`` and its ``key``;
    rows are taken in hash order and the first ``ceil(fraction * n)`` rows of
    each segment are held out. Rows with equal keys share a hash, so they
    land on the same side (a group straddling the cut is held out whole).

    Only the hash at each segment's cut has to be found: hashes are counted in
    ``buckets``, the bucket that holds the cut is ranked, and every row is then
    compared with its segment's cut, one row per segment, where it lies. Rows
    with a NULL in ``segment`` are never held out.
    """
    if not segment:
        whole = holdout_split(df.withColumn("_all", F.lit(0)), ("_all",), key, fraction, seed, buckets)
        return whole.drop("_all")
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key])
    place = F.struct(F.pmod(h, F.lit(buckets)).alias("b"), h.alias("h"))
    hashes = df.select(*segment, place.alias("_p")).select(*segment, "_p.*")
    by_segment = Window.partitionBy(*segment)
    earlier = by_segment.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    target = F.ceil(F.sum("n").over(by_segment).cast("decimal(20,0)") * F.lit(str(fraction)).cast("decimal(12,10)"))
    sizes = hashes.groupBy(*segment, "b").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.select("*", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), target.cast("bigint").alias("target"))
    cut = sizes.where("before < target and before + n >= target").drop("n")

    near = hashes.join(F.broadcast(cut), [*segment, "b"])
    rank = F.rank().over(Window.partitionBy(*segment, "b").orderBy("h")) - 1
    last = near.withColumn("rank", F.col("before") + rank).where("rank < target")
    last = last.groupBy(*segment).agg(F.max(F.struct("b", "h")).alias("_last"))
    placed = df.join(F.broadcast(last), list(segment), "left")
    return placed.withColumn("holdout", F.coalesce(place <= F.col("_last"), F.lit(False))).drop("_last")


def dense_codes(values: DataFrame, group: str, value: str, buckets: int = 4096) -> DataFrame:
    """``values`` (distinct ``(group, value)`` rows) with ``code`` numbering the values 0..k-1 per group.

    Numbered without gathering a group in one task: values fall into hash
    buckets, bucket sizes (at most groups x buckets rows) give each bucket's
    offset, and values are ranked only inside their bucket. Codes are
    deterministic; their order follows the hash, not the text.
    """
    rows = values.withColumn("_b", F.pmod(F.xxhash64(F.col(value)), F.lit(buckets)))
    sizes = rows.groupBy(group, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    offsets = sizes.select(
        group,
        "_b",
        F.coalesce(
            F.sum("_bn").over(
                Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_before"),
    )
    within = F.row_number().over(Window.partitionBy(group, "_b").orderBy(F.col(value).asc_nulls_first())) - 1
    return (
        rows.join(offsets, [group, "_b"], "left")
        .select(group, value, (F.col("_before") + within).cast("int").alias("code"))
    )


def category_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per (feature, value, code) over all rows of ``df``; values as text.

    The distinct step aggregates map-side, so each task ships each of its
    values once, and the codes are numbered by ``dense_codes``; no category
    list is collected to the driver.
    """
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    pairs = as_text.unpivot([], list(columns), "feature", "value").distinct()
    return dense_codes(pairs, "feature", "value")


def _category(column: str) -> Column:
    """A categorical value as text; all missing values are one category."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


@dataclass(frozen=True)
class FoldMeanCodes:
    """Categorical columns coded by the mean label of training rows, out of fold.

    A regression tree splits a category set best by ordering the categories
    by their mean label. A training row's own fold is left out of its mean, so
    its label never reaches its own features. New rows get the mean over all
    training rows; categories without rows to average get the overall mean
    of the same folds. Every column is coded this way, whatever its number of values.

    The means (one row per category) are checkpointed to the shared folder, so
    scoring reads them instead of aggregating the training rows again.
    """

    means: tuple[tuple[str, DataFrame], ...]
    overall: tuple[float, ...]
    key: tuple[str, ...]

    FOLDS = 5

    @staticmethod
    def fit(train: DataFrame, columns: Sequence[str], label: str, key: Sequence[str]) -> FoldMeanCodes:
        """Means without each fold in turn, then over all folds."""
        checkpoint_dir(train.sparkSession)
        fold = FoldMeanCodes._fold(key)
        others = [F.avg(F.when(fold != k, F.col(label))) for k in range(FoldMeanCodes.FOLDS)]
        means = F.array(*others, F.avg(label)).alias("_means")
        overall = tuple(m if m is not None else 0.0 for m in train.agg(means).first()["_means"])
        tables = tuple((c, train.groupBy(_category(c).alias("_value")).agg(means).checkpoint()) for c in columns)
        return FoldMeanCodes(tables, overall, tuple(key))

    @staticmethod
    def _fold(key: Sequence[str]) -> Column:
        return F.pmod(F.xxhash64(F.lit("fold"), *key), F.lit(FoldMeanCodes.FOLDS)).cast("int")

    def transform(self, df: DataFrame, training: bool = False) -> DataFrame:
        """``df`` with ``<column>_code`` for each column; ``training`` rows leave out their own fold."""
        place = self._fold(self.key) if training else F.lit(self.FOLDS)
        overall = F.array(*map(F.lit, self.overall))[place]
        for column, table in self.means:
            joined = df.join(table, _category(column) == F.col("_value"), "left")
            code = F.coalesce(F.col("_means")[place], overall)
            df = joined.select(*df.columns, code.alias(column + INDEX_SUFFIX))
        return df


@dataclass(frozen=True)
class BoostingParams:
    """Settings of a boosted regression-tree ensemble.

    ``learning_rate`` is the shrinkage applied to each tree fitted to the
    residual. Spark fits each later tree to the loss gradient, which for
    squared error is twice the residual, so the step passed to Spark is
    half the learning rate.

    ``max_bins`` bounds the bins of every feature. Node ids are not cached (at depth
    six a row walks at most six nodes per level). The running predictions
    are checkpointed every ``checkpoint_interval`` trees to the shared
    checkpoint folder: each tree extends their lineage, and every stage
    ships that lineage to its tasks, so long intervals cost more in task
    serialisation than the checkpoints they save.
    """

    n_trees: int = 1000
    learning_rate: float = 0.05
    max_depth: int = 6
    max_bins: int = 64
    seed: int = 42
    checkpoint_interval: int = 25

    def regressor(self, features: str, label: str) -> GBTRegressor:
        return GBTRegressor(
            featuresCol=features,
            labelCol=label,
            predictionCol="prediction",
            maxIter=self.n_trees,
            stepSize=self.learning_rate / 2.0,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            lossType="squared",
            subsamplingRate=1.0,
            seed=self.seed,
            checkpointInterval=self.checkpoint_interval,
            cacheNodeIds=False,
        )


def model_columns(numeric: Sequence[str], categorical: Sequence[str]) -> list[str]:
    """Assembler input columns: numeric features, then categorical codes."""
    return list(numeric) + [c + INDEX_SUFFIX for c in categorical]


def train_partitions(n_rows: int, parallelism: int) -> int:
    """Partitions for a training set: all cores for mid-size sets, bounded task size for large ones.

    Large sets get as many tasks for every core, so no round of tasks leaves cores idle.
    """
    rounds = max(1, -(-n_rows // (500_000 * parallelism)))
    return max(1, min(-(-n_rows // 10_000), rounds * parallelism))


@dataclass(frozen=True)
class FittedRegressor:
    """A fitted ensemble together with the codes of its categorical columns."""

    pipeline: PipelineModel
    codes: FoldMeanCodes

    @property
    def ensemble(self):
        return self.pipeline.stages[-1]

    def transform(self, df: DataFrame) -> DataFrame:
        return self.pipeline.transform(self.codes.transform(df))


def fit_regressor(
    train: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    label: str,
    params: BoostingParams,
    key: Sequence[str],
    partitions: int = 1,
) -> FittedRegressor:
    """Code the categorical columns out of fold, assemble the features and fit the ensemble.

    ``key`` names the columns whose hash deals rows into folds. The training rows are
    spread over ``partitions`` partitions once; every tree then scans that layout.
    """
    codes = FoldMeanCodes.fit(train, categorical, label, key)
    encoded = codes.transform(train, training=True).repartition(partitions)
    assembler = VectorAssembler(
        inputCols=model_columns(numeric, categorical), outputCol="features", handleInvalid="keep"
    )
    pipeline = Pipeline(stages=[assembler, params.regressor("features", label)]).fit(encoded)
    return FittedRegressor(pipeline, codes)


def feature_importance_rows(model: FittedRegressor, names: Sequence[str]) -> list[tuple[str, float]]:
    """(feature, normalised gain importance) for every feature, 0 for unused ones."""
    importances = model.ensemble.featureImportances.toArray()
    return [(name, float(importances[i]) if i < len(importances) else 0.0) for i, name in enumerate(names)]


def split_counts(spark: SparkSession, model: FittedRegressor, names: Sequence[str], path: str) -> DataFrame:
    """Number of internal nodes splitting on each feature, over all trees.

    The ensemble is saved to ``path`` and its node table read back with
    Spark: internal nodes are those with a left child.
    """
    model.ensemble.write().save(path)
    nodes = spark.read.parquet(os.path.join(path, "data"))
    counts = (
        nodes.where(F.col("nodeData.leftChild") >= 0)
        .groupBy(F.col("nodeData.split.featureIndex").alias("index"))
        .agg(F.count(F.lit(1)).alias("splits"))
    )
    catalog = spark.createDataFrame(list(enumerate(names)), "index int, feature string")
    return catalog.join(F.broadcast(counts), "index", "left").select(
        "feature", F.coalesce("splits", F.lit(0)).cast("bigint").alias("splits")
    )


def rmse(error: Column) -> Column:
    """Root mean squared value of ``error`` over the group (NULL errors skipped)."""
    return F.sqrt(F.avg(error * error))
