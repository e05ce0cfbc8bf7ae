"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Scores are inner products of vectors whose components are rounded down to 1/256. Each vector is cut
into segments, and every segment is summed up by its mean and its deviation. For two vectors, a
segment of m components adds ``m * (mean * mean' +- deviation * deviation')`` at most and at least.
Rows are bounded with few segments first, the ones still open with more, and only the last
ones are scored exactly, so the result is that of comparing all pairs.

Anchors are dealt into blocks and all rows into shards, both of bounded size; each pair of
them is one unit of work. One pass finds every anchor's positives, a second one the negatives in
the score range of each positive.

Defined results: rows with a NULL label, a NULL or empty vector, or a NULL or non-finite component take no
part; vectors of different lengths never meet; repeated rows are rows of their own, and an anchor is never its own
partner. Scores are exact below 2**53 and rounded as doubles beyond.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formcast.llm.tables import stored

# Components in a shard of rows and in a block of anchors, about 10 MB and 1 MB.
SHARD_SIZE = 1_300_000
BLOCK_SIZE = 130_000
SEGMENTS = (4, 16)

POSITIVE = ("positive_row", "positive_id", "positive_score")


class Summaries:
    """Vectors with the means and deviations of their segments, one pair of tables for each number of segments."""

    def __init__(self, vectors: np.ndarray, segments: tuple[int, ...] = SEGMENTS):
        self.vectors, self.levels = vectors, []
        for number in segments:
            parts = [part for part in np.array_split(vectors, number, axis=1) if part.shape[1]]
            root = np.sqrt([part.shape[1] for part in parts])
            mean = np.column_stack([part.mean(axis=1) for part in parts]) * root
            self.levels.append((mean, np.column_stack([part.std(axis=1) for part in parts]) * root))

    def bounds(self, level: int, rows: np.ndarray | slice, other: Summaries, at: int) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of ``rows`` with row ``at`` of ``other``."""
        (mean, deviation), (mean_at, deviation_at) = self.levels[level], other.levels[level]
        middle, spread = mean[rows] @ mean_at[at], deviation[rows] @ deviation_at[at]
        slack = 0.5 + 1e-12 * (np.abs(middle) + spread)  # scores are whole numbers
        return middle - spread - slack, middle + spread + slack


def scores_within(points: Summaries, rows: np.ndarray, anchors: Summaries, at: int, least: float, most: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``rows`` that score from ``least`` to ``most`` with an anchor, and their exact scores."""
    for level in range(len(points.levels)):
        low, high = points.bounds(level, rows, anchors, at)
        rows = rows[(high >= least) & (low <= most)]
    scores = points.vectors[rows] @ anchors.vectors[at]
    inside = (scores >= least) & (scores <= most)
    return rows[inside], scores[inside]


def best_rows(points: Summaries, rows: np.ndarray, ids: np.ndarray, anchors: Summaries, at: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of ``rows`` for an anchor, ties to the smaller id: the most promising are scored first."""
    _, high = points.bounds(0, rows, anchors, at)
    order = np.argsort(-high, kind="stable")
    rows, high = rows[order], high[order]
    best, scores, done, step = rows[:0], np.zeros(0), 0, 4 * k
    while done < len(rows):
        least = scores[-1] if len(scores) == k else -np.inf
        if high[done] < least:
            break
        found, found_scores = scores_within(points, rows[done : done + step], anchors, at, least, np.inf)
        best, scores = np.concatenate([best, found]), np.concatenate([scores, found_scores])
        keep = np.lexsort((ids[best], -scores))[:k]
        best, scores, done, step = best[keep], scores[keep], done + step, 4 * step
    return best, scores


def _units(rows: DataFrame, anchors: DataFrame, extra: list[str]) -> DataFrame:
    """Every block of anchors beside every shard of rows, as arrays; ``extra`` are further anchor columns."""
    shards, blocks = (1 + (part.agg(F.sum("size")).first()[0] or 0) // most for part, most in ((rows, SHARD_SIZE), (anchors, BLOCK_SIZE)))

    def dealt(part: DataFrame, number: int, name: str, columns: list[str]) -> DataFrame:
        slot = F.pmod(F.xxhash64("row"), F.lit(number)).cast("int").alias(f"{name}_no")
        packed = part.groupBy("size", slot).agg(F.collect_list(F.struct(*columns)).alias("e"))
        values = [F.flatten("e.vector").alias(f"{name}_vector")]
        return packed.select("size", f"{name}_no", *values, *[F.col(f"e.{c}").alias(f"{name}_{c}") for c in columns if c != "vector"])

    columns = ["row", "vec_id", "label", "vector"]
    spread = dealt(anchors, blocks, "anchor", columns + extra).withColumn("shard_no", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    return spread.repartition("size", "anchor_no", "shard_no").join(dealt(rows, shards, "shard", columns), ["size", "shard_no"])


def _searched(units: DataFrame, search: Callable[..., Iterator[tuple]], schema: str) -> DataFrame:
    """``search(unit, points, anchors)`` over all units; it yields columns of result rows for one anchor at a time."""
    names = [name.split()[0] for name in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for unit in batch.to_dict("records"):
                points = Summaries(np.asarray(unit["shard_vector"]).reshape(len(unit["shard_row"]), -1))
                anchors = Summaries(np.asarray(unit["anchor_vector"]).reshape(len(unit["anchor_row"]), -1))
                found = list(zip(*(np.broadcast_arrays(*part) for part in search(unit, points, anchors))))
                if found:
                    yield pd.DataFrame({name: np.concatenate(column) for name, column in zip(names, found)})

    return units.drop("size", "shard_no", "anchor_no").mapInPandas(run, schema)


def _positives(k: int) -> Callable[..., Iterator[tuple]]:
    def search(unit: dict, points: Summaries, anchors: Summaries) -> Iterator[tuple]:
        for at, (own, label) in enumerate(zip(unit["anchor_row"], unit["anchor_label"])):
            rows = np.flatnonzero((unit["shard_label"] == label) & (unit["shard_row"] != own))
            best, scores = best_rows(points, rows, unit["shard_vec_id"], anchors, at, k)
            yield own, unit["shard_row"][best], unit["shard_vec_id"][best], scores.astype(np.int64)

    return search


def _negatives(k: int, margin: int) -> Callable[..., Iterator[tuple]]:
    def search(unit: dict, points: Summaries, anchors: Summaries) -> Iterator[tuple]:
        for at, (own, label) in enumerate(zip(unit["anchor_row"], unit["anchor_label"])):
            listed = zip(*(unit[f"anchor_{name}"][at] for name in POSITIVE))
            # Below zero, no score is both at least the given share of the positive's and at most as much.
            listed = [positive for positive in listed if positive[2] >= 0]
            if not listed:
                continue
            limits = [score for _, _, score in listed]
            others = np.flatnonzero(unit["shard_label"] != label)
            rows, scores = scores_within(points, others, anchors, at, margin * min(limits) / 100 - 0.5, max(limits))
            order = np.lexsort((unit["shard_vec_id"][rows], -scores))
            ids, scores = unit["shard_vec_id"][rows[order]], scores[order].astype(np.int64)
            for row, vec_id, top in listed:
                fit = np.flatnonzero((scores <= top) & (100 * scores >= margin * top))[:k]
                yield own, row, vec_id, top, ids[fit], scores[fit]

    return search


def usable(vectors: DataFrame, vec_id: str, embedding: str, label: str) -> DataFrame:
    """``(row, vec_id, label, vector, size)`` with rounded components, without the rows that take no part."""
    values = F.col(embedding).cast("array<double>")
    sound = F.col(label).isNotNull() & (F.size(embedding) > 0)
    sound &= F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(values, lambda x: F.floor(x * 256).cast("double"))
    return vectors.filter(sound).select(
        F.monotonically_increasing_id().alias("row"), F.col(vec_id).cast("long").alias("vec_id"),
        F.col(label).cast("long").alias("label"), whole.alias("vector"), F.size(embedding).alias("size"),
    )


def hard_negatives(
    vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5, margin: int = 80,
    vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
) -> DataFrame:
    """For each anchor and each of its best positives: the best rows of another label that do not beat the positive.

    ``is_anchor`` is a condition on ``vec_id``. A negative scores at least ``margin`` percent of the positive and at most as much.
    Returns ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.
    """
    rows = stored(usable(vectors, vec_id, embedding, label), "vectors")
    anchors = rows.filter(is_anchor)

    near = _searched(
        _units(rows, anchors, []), _positives(positives), "anchor_row long, positive_row long, positive_id long, positive_score long"
    )
    order = Window.partitionBy("anchor_row").orderBy(F.desc("positive_score"), "positive_id", "positive_row")
    near = near.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= positives)
    listed = near.groupBy(F.col("anchor_row").alias("row")).agg(F.collect_list(F.struct(*POSITIVE)).alias("p"))
    known = stored(anchors.join(listed.select("row", *[F.col(f"p.{name}").alias(name) for name in POSITIVE]), "row"), "anchors")

    schema = "anchor_row long, positive_row long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = _searched(_units(rows, known, list(POSITIVE)), _negatives(negatives, margin), schema)
    order = Window.partitionBy("anchor_row", "positive_row").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
    names = known.select(F.col("row").alias("anchor_row"), F.col("vec_id").alias("anchor_id"))
    return ranked.join(names, "anchor_row").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
