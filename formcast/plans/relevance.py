"""Feature relevance for the pooled points model: correlations and mutual information.

The feature rows are the pooled model's eligible rows; the numeric
features (home flag, 48 look-back columns, five injury counts) and the
points label are read with NULL as 0.

``correlation_matrix`` runs inside the JVM, without Python workers.

``mutual_information`` estimates, for each feature taken as discrete and
the continuous label, the nearest-neighbour mutual information of Ross
(2014, PLoS ONE 9(2): e87357) with k = 3. It works on cells (feature, value, z)
of a few features at a time, so the disk it needs has a bound:

1. ``feature`` is the column's number. z is the label in thousandths times
   2^36 plus 36 bits of a hash of the row, which breaks ties exactly and
   stands in for the tiny random noise of the usual estimator.
2. Cells are dealt out by ranges of (feature, value, z). Each task finds how
   often a value occurs (``n``; values seen once are dropped) and the distance
   ``r`` to its ``k = min(3, n - 1)``-th nearest cell. A value that may go on in
   the next task leaves its count and its outermost cells to the driver.
3. ``m`` counts the feature's cells with |z' - z| < r, the cell itself included:
   those below z + r less those up to z - r. Cells and interval ends meet in
   buckets of z, first at the lower end, then at the upper one. They travel as packed
   numbers, one row per feature, bucket and task.
4. With N the feature's remaining cells, the score is
   max(0, psi(N) + mean psi(k) - mean psi(n) - mean psi(m)).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from formcast.plans.evaluation import POOLED_NUMERIC, eligible_rows
from formcast.session import scratch_dir
from formcast.sources.schemas import LABEL

# z = label in thousandths * 2^TIE_BITS + low TIE_BITS bits of a row hash;
# labels within +/-130,000 points fit a signed 64-bit z.
TIE_BITS = 36

# z-buckets hold about ROWS_PER_Z_BUCKET rows each: their bounds are
# quantiles of z, so a very common label value (whose rows differ in the
# hash part of z) is still spread over many buckets.
ROWS_PER_Z_BUCKET = 50_000

# Cells (one feature of one row) that one task sorts, and that are on disk at a time if a single feature has no more.
CELLS_PER_TASK = 1_000_000
CELLS_AT_ONCE = 25_000_000


def relevance_rows(features: DataFrame, numeric: Sequence[str] = POOLED_NUMERIC) -> DataFrame:
    """Eligible rows with the numeric features and the label, NULL as 0, plus a row key."""
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in numeric]
    return eligible_rows(features).select(
        F.xxhash64("player_id", "season", "week", "game_id", "posteam", "depth_team").alias("row_key"),
        *cols,
        F.coalesce(F.col(LABEL), F.lit(0.0)).alias("label"),
    )


def correlation_matrix(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns`` (NULL when either is constant).

    One scan finds the columns that vary. Spark's correlation then centres their rows and adds up the cross products
    inside the JVM, and only the p x p sums reach the driver.
    """
    columns = list(columns)
    extremes = rows.agg(F.count(F.lit(1)), *[F.min(c) < F.max(c) for c in columns]).first()
    varied = [c for c, differs in zip(columns, extremes[1:]) if differs]
    found = {}
    if varied:
        vectors = VectorAssembler(inputCols=varied, outputCol="_vector").transform(rows.select(*varied))
        matrix = Correlation.corr(vectors, "_vector").first()[0].toArray()
        found = {(a, b): 1.0 if a == b else float(matrix[i, j]) for i, a in enumerate(varied) for j, b in enumerate(varied)}
    pairs = [(a, b, found.get((a, b))) for a in columns for b in columns]
    return rows.sparkSession.createDataFrame(pairs, "feature_a string, feature_b string, corr double")


def digamma(x, log: Callable = F.log):
    """psi(x) for x >= 1: six recurrence steps, then the asymptotic series. For numbers, ``log`` is numpy's."""
    y = x + 6.0
    inv = 1.0 / y
    inv2 = inv * inv
    series = log(y) - 0.5 * inv - inv2 * (1.0 / 12 - inv2 * (1.0 / 120 - inv2 * (1.0 / 252 - inv2 * (1.0 / 240))))
    return series - sum(1.0 / (x + float(i)) for i in range(6))


def label_bounds(rows: DataFrame, n_rows: int) -> np.ndarray:
    """Approximate quantiles of ``rows.z``, which bound buckets of about equal row counts.

    Any bounds give the same scores; equal-sized buckets keep the tasks neither tiny nor skewed.
    """
    size = -(-n_rows // ROWS_PER_Z_BUCKET)
    grid = [i / size for i in range(1, size)]
    return np.array(rows.agg(F.percentile_approx("z", grid, max(10_000, 10 * size))).first()[0] if grid else [], np.int64)


def nearest_distance(z: np.ndarray, place: np.ndarray, size: np.ndarray, k: int) -> np.ndarray:
    """Distance of each cell to the ``k``-th nearest of its value (the farthest, if there are fewer), 1 at least.

    Cells are in order of value and ``z``; ``place`` counts from 0 within the ``size`` cells of a value.
    """
    before, after = [np.zeros_like(z)], [np.zeros_like(z)]
    for i in range(1, k + 1):
        for side, cells, missing in ((before, slice(i, None), place < i), (after, slice(None, -i), size - place <= i)):
            gap = np.full_like(z, np.iinfo(np.int64).max)
            gap[cells] = z[i:] - z[:-i]
            gap[missing] = np.iinfo(np.int64).max
            side.append(gap)
    distance = np.ones_like(z)
    for n in range(1, k + 1):  # the n nearest are i cells on one side and n - i on the other
        nearest = np.minimum.reduce([np.maximum(before[i], after[n - i]) for i in range(n + 1)])
        distance = np.where(np.minimum(size - 1, k) == n, nearest, distance)
    return np.maximum(distance, 1)


def packed(feature: np.ndarray, position: np.ndarray, bounds: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    """One row per feature and bucket of ``position``, with the numbers of each column as bytes."""
    bucket = np.searchsorted(bounds, position, "right")
    order = np.lexsort((bucket, feature))
    feature, bucket = feature[order], bucket[order]
    starts = np.flatnonzero(np.append(True, (np.diff(feature) != 0) | (np.diff(bucket) != 0))[: len(order)])
    parts = {name: np.split(values[order], starts[1:]) for name, values in columns.items()}
    cells = {name: [part.tobytes() for part in split][: len(starts)] for name, split in parts.items()}
    return pd.DataFrame({"feature": feature[starts], "bucket": bucket[starts], **cells})


def unpacked(column: Iterable[bytes | None]) -> np.ndarray:
    """All numbers of a column of ``packed`` rows."""
    return np.frombuffer(b"".join(part for part in column if part is not None), np.int64)


def interval_rows(feature: np.ndarray, z: np.ndarray, distance: np.ndarray, bounds: np.ndarray) -> list[pd.DataFrame]:
    """Packed cells by their own bucket, and their intervals by the bucket of the lower end."""
    low, high = z - distance, z + distance
    return [packed(feature, z, bounds, points=z), packed(feature, low, bounds, low=low, high=high)]


NEIGHBOURS = "feature int, bucket int, points binary, low binary, high binary, value double, n long, psi double"


def neighbour_rows(bounds: np.ndarray, k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A function from a task's range of cells to ``NEIGHBOURS`` rows.

    Rows of bucket -1 hold, per feature, the count ``n`` of cells and their sum of psi(k) - psi(n); or, for the task's first
    and last value, which other tasks may share, the count, the outermost cells (``points``) and which of
    them still need neighbours (``low``).
    """
    names = [field.split()[0] for field in NEIGHBOURS.split(", ")]

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batches = [batch for batch in batches if len(batch)]
        if not batches:
            return
        cells = pd.concat(batches)
        feature, value, z = (cells[name].to_numpy() for name in ("feature", "value", "z"))
        order = np.lexsort((z, value, feature))
        feature, value, z = feature[order], value[order], z[order]
        same = (value[1:] == value[:-1]) | (np.isnan(value[1:]) & np.isnan(value[:-1]))
        starts = np.flatnonzero(np.append(True, ~same | (np.diff(feature) != 0)))
        sizes = np.diff(np.append(starts, len(z)))
        size, place = np.repeat(sizes, sizes), np.arange(len(z)) - np.repeat(starts, sizes)
        shared = np.zeros(len(starts), bool)
        shared[[0, -1]] = True
        outermost = (place < k) | (size - place <= k)
        settled = np.where(np.repeat(shared, sizes), ~outermost, size > 1)
        distance = nearest_distance(z, place, size, k)
        for rows in interval_rows(feature[settled], z[settled], distance[settled], bounds):
            yield rows.reindex(columns=names)

        whole = ~shared & (sizes > 1)
        n = sizes[whole]
        psi = n * (digamma(np.minimum(n - 1.0, k), np.log) - digamma(n.astype(float), np.log))
        sums = pd.DataFrame({"feature": feature[starts][whole], "bucket": -1, "n": n, "psi": psi})
        yield sums.groupby(["feature", "bucket"], as_index=False).sum().reindex(columns=names)
        for run in np.flatnonzero(shared):
            here = np.arange(starts[run], starts[run] + sizes[run])
            here = here[(place[here] < 2 * k) | (sizes[run] - place[here] <= 2 * k)]
            edge = {"points": z[here].tobytes(), "low": outermost[here].astype(np.int64).tobytes()}
            row = {"feature": feature[starts[run]], "bucket": -1, "value": value[starts[run]], "n": sizes[run], **edge}
            yield pd.DataFrame([row]).reindex(columns=names)

    return found


def joined_edges(edges: pd.DataFrame, k: int) -> tuple[pd.DataFrame, list[np.ndarray]]:
    """Values that several tasks may share: their ``(feature, n, psi)``, and feature, z and distance of their outermost cells."""
    sums, cells = [], []
    for (feature, _), parts in edges.groupby(["feature", "value"], dropna=False):
        n, z, waiting = int(parts["n"].sum()), unpacked(parts["points"]), unpacked(parts["low"])
        if n < 2:
            continue
        sums.append((feature, n, n * (digamma(min(n - 1.0, k), np.log) - digamma(float(n), np.log))))
        order = np.argsort(z, kind="stable")
        distance = nearest_distance(z[order], np.arange(len(z)), np.full(len(z), len(z)), k)
        waiting = waiting[order] == 1
        cells.append((np.full(waiting.sum(), feature, np.int64), z[order][waiting], distance[waiting]))
    merged = [np.concatenate(part) for part in zip(*cells)] or [np.empty(0, np.int64)] * 3
    return pd.DataFrame(sums, columns=["feature", "n", "psi"]), merged


def information_scores(cells: DataFrame, n_tasks: int, n_features: int, bounds: np.ndarray, k: int) -> dict[int, float]:
    """The score of each feature in ``cells`` (feature, value, z) that has a value seen twice."""
    spark = cells.sparkSession
    with scratch_dir(spark, "neighbours") as path:
        dealt = cells.repartitionByRange(n_tasks, "feature", "value", "z")
        dealt.mapInPandas(neighbour_rows(bounds, k), NEIGHBOURS).write.parquet(path)
        stored = spark.read.schema(NEIGHBOURS).parquet(path)
        ends = stored.where("bucket = -1").toPandas()
        edges = ends["points"].notna()
        sums, outermost = joined_edges(ends[edges], k)
        sums = pd.concat([ends.loc[~edges, ["feature", "n", "psi"]], sums]).astype(float).groupby("feature").sum()

        columns = ["feature", "bucket", "points", "low", "high"]
        late = pd.concat([rows.reindex(columns=columns) for rows in interval_rows(*outermost, bounds)]).astype(object)
        late = [tuple(row) for row in late.where(late.notna(), None).itertuples(index=False)]
        schema = NEIGHBOURS[: NEIGHBOURS.index(", value")]
        rows = stored.where("bucket >= 0").select(*columns).union(spark.createDataFrame(late, schema))
        before = np.zeros((n_features, len(bounds) + 2), np.int64)  # cells of a feature in the buckets before each one
        sizes = rows.groupBy("feature", "bucket").agg(F.coalesce(F.sum(F.octet_length("points")), F.lit(0)).alias("bytes"))
        for feature, bucket, size in sizes.collect():
            before[feature, bucket + 1] = size // 8
        before = before.cumsum(axis=1)

        def at_low(group: pd.DataFrame) -> pd.DataFrame:
            feature, bucket = group["feature"].iat[0], group["bucket"].iat[0]
            points, low, high = np.sort(unpacked(group["points"])), unpacked(group["low"]), unpacked(group["high"])
            below = before[feature, bucket] + np.searchsorted(points, low, "right")
            return packed(np.full(len(high), feature), high, bounds, high=high, below=below)

        def at_high(group: pd.DataFrame) -> pd.DataFrame:
            feature, bucket = group["feature"].iat[0], group["bucket"].iat[0]
            points, high, below = np.sort(unpacked(group["points"])), unpacked(group["high"]), unpacked(group["below"])
            m = before[feature, bucket] + np.searchsorted(points, high, "left") - below
            return pd.DataFrame({"feature": [feature], "psi": [digamma(m.astype(float), np.log).sum()]})

        intervals = rows.groupBy("feature", "bucket").applyInPandas(at_low, "feature int, bucket int, high binary, below binary")
        met = rows.select("feature", "bucket", "points").where("points is not null").unionByName(intervals, allowMissingColumns=True)
        inside = met.groupBy("feature", "bucket").applyInPandas(at_high, "feature int, psi double")
        inside = dict(inside.groupBy("feature").agg(F.sum("psi")).collect())
    return {
        int(feature): max(0.0, float(digamma(n, np.log) + (psi - inside[int(feature)]) / n))
        for feature, n, psi in sums[["n", "psi"]].itertuples()
    }


def mutual_information(rows: DataFrame, columns: Sequence[str], k: int = 3) -> DataFrame:
    """One row per feature: ``feature`` and ``mutual_information`` with the label."""
    columns, spark = list(columns), rows.sparkSession
    # A unique id per row, also for exact repeats, and the tie-breaking part of z.
    copy = F.row_number().over(Window.partitionBy("row_key").orderBy("label"))
    ided = rows.select("*", F.xxhash64("row_key", copy).alias("rid"))
    z = F.round(F.col("label") * 1000).cast("long") * F.lit(1 << TIE_BITS) + F.col("rid").bitwiseAND(
        F.lit((1 << TIE_BITS) - 1)
    )
    scores = {}
    with scratch_dir(spark, "relevance-rows") as path:
        ided.select(*columns, z.alias("z")).write.parquet(path)
        table = spark.read.parquet(path)
        n_rows = table.count()
        bounds = label_bounds(table, n_rows)
        at_once = max(1, CELLS_AT_ONCE // max(1, n_rows))
        for first in range(0, len(columns) if n_rows else 0, at_once):
            some = list(enumerate(columns))[first : first + at_once]
            # Adding 0.0 makes -0.0 and 0.0 one value.
            pairs = [F.struct(F.lit(i).alias("feature"), (F.col(c).cast("double") + 0.0).alias("value")) for i, c in some]
            cells = table.select("z", F.inline(F.array(*pairs))).where("z is not null and value is not null")
            n_cells = n_rows * len(some)
            n_tasks = max(-(-n_cells // CELLS_PER_TASK), min(-(-n_cells // 20_000), spark.sparkContext.defaultParallelism))
            scores |= information_scores(cells, n_tasks, len(columns), bounds, k)
    return spark.createDataFrame(
        [(c, scores.get(i, 0.0)) for i, c in enumerate(columns)], "feature string, mutual_information double"
    )


def ranked_mutual_information(scores: DataFrame) -> DataFrame:
    """Scores ranked high to low (rank 1 is the most informative), ties by feature name."""
    return scores.select(
        "feature",
        "mutual_information",
        F.row_number().over(Window.orderBy(F.desc("mutual_information"), "feature")).alias("rank"),
    )


def weakest_features(scores: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` features with the lowest scores, ties by feature name."""
    return scores.orderBy("mutual_information", "feature").limit(k)
