"""Look-back features for panel data (entity x season x period)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from formcast.functions.lookback import FRAMES


def lookback_columns(
    partition_by: Sequence[str],
    order_by: Sequence[str | Column],
    measures: Sequence[str],
    prefixes: Sequence[str] = ("seasonavg", "last4avg", "lastweek"),
) -> list[Column]:
    """Window expressions ``{prefix}_{measure}`` for each prefix and measure.

    All expressions share one partitioning and ordering, so Spark evaluates
    them in a single Window operator after a single sort; the frames differ
    only in their row bounds.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return [FRAMES[p](m, w).alias(f"{p}_{m}") for p in prefixes for m in measures]


def lookback_features(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str | Column],
    measures: Sequence[str],
    prefixes: Sequence[str] = ("seasonavg", "last4avg", "lastweek"),
) -> DataFrame:
    """``df`` with look-back columns appended (see ``formcast.functions.lookback``)."""
    return df.select("*", *lookback_columns(partition_by, order_by, measures, prefixes))


def weekly_dense_rank(
    df: DataFrame,
    period: Sequence[str],
    value: str,
    name: str,
    descending: bool,
    width: float = 1.0,
) -> DataFrame:
    """Dense rank of ``value`` within each period; NULL values get a NULL rank and shift no other.

    Values are ranked within slices ``width`` wide, so a period's rows spread over many tasks. The numbers
    of distinct values in the slices ahead, one small row per period and slice, are then added.
    """
    ordered = F.desc if descending else F.asc
    rows = df.withColumn("_slice", F.floor(F.col(value) / width))
    inside = F.dense_rank().over(Window.partitionBy(*period, "_slice").orderBy(ordered(value)))
    slices = rows.where(F.col(value).isNotNull()).groupBy(*period, "_slice").agg(F.count_distinct(value).alias("_n"))
    ahead = Window.partitionBy(*period).orderBy(ordered("_slice")).rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(*period, "_slice", F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_ahead"))
    ranked = rows.withColumn("_inside", inside).join(slices, [*period, "_slice"], "left")
    return ranked.select(*df.columns, (F.col("_inside") + F.col("_ahead")).cast("int").alias(name))


def mean_rank(df: DataFrame, period: Sequence[str], value: str, name: str, width: float = 1.0) -> DataFrame:
    """Rank of ``value`` within each period, smallest first; equal values share the mean of their ranks.

    Only distinct values with their row counts are ordered, in slices ``width`` wide as in ``weekly_dense_rank``.
    """
    counts = df.groupBy(*period, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_slice", F.floor(F.col(value) / width))
    earlier = [Window.unboundedPreceding, -1]
    inside = F.sum("_n").over(Window.partitionBy(*period, "_slice").orderBy(value).rowsBetween(*earlier))
    slices = counts.groupBy(*period, "_slice").agg(F.sum("_n").alias("_rows"))
    ahead = F.sum("_rows").over(Window.partitionBy(*period).orderBy("_slice").rowsBetween(*earlier))
    slices = slices.select(*period, "_slice", F.coalesce(ahead, F.lit(0)).alias("_ahead"))
    smaller = F.col("_ahead") + F.coalesce("_inside", F.lit(0))
    ranks = counts.withColumn("_inside", inside).join(slices, [*period, "_slice"])
    return df.join(ranks.select(*period, value, (smaller + (F.col("_n") + 1) / 2).alias(name)), [*period, value])
