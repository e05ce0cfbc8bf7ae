"""Profiling and data-quality operators: missing cells, copies, counts, summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from formcast.operators.stats import column_summaries, quantile_values

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the int, bigint and double columns of ``df``, in column order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def _stack(pairs: Sequence[tuple[Column, ...]], names: Sequence[str]) -> Column:
    """An array of structs, one per tuple, to be exploded into rows."""
    return F.array(*[F.struct(*[v.alias(n) for v, n in zip(p, names)]) for p in pairs])


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, Spark type name and missing-cell count.

    All counts come from a single aggregate over ``df``.
    """
    fields = df.schema.fields
    counts = df.agg(*[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = _stack(
        [
            (F.lit(i + 1), F.lit(f.name), F.lit(f.dataType.simpleString()), F.col(f"c{i}"))
            for i, f in enumerate(fields)
        ],
        ["position", "column", "data_type", "n_missing"],
    )
    return counts.select(F.inline(rows))


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each numeric column.

    Statistics are over non-NULL cells; a column without any has count 0 and NULL elsewhere. Quartiles
    interpolate linearly at ``p * (count - 1)``. One scan gives the counts, moments and extremes of all
    columns, and the quartiles narrow down from those extremes (see ``formcast.operators.stats``).
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    summaries = column_summaries(df, columns)
    quartiles = quantile_values(df, columns, [0.25, 0.5, 0.75], summaries)
    rows = []
    for i, column in enumerate(columns):
        if i in summaries:
            s = summaries[i]
            rows.append((column, s["n"], s["mean"], s["std"], s["min"], *quartiles[i], s["max"]))
        else:
            rows.append((column, 0, *[None] * 7))
    schema = "column string, count bigint, mean double, std double, min double, q25 double, median double, q75 double, max double"
    return df.sparkSession.createDataFrame(rows, schema)


def duplicate_rows(df: DataFrame, most_broadcast: int = 1_000_000) -> DataFrame:
    """The second and later copies of identical rows (NULLs compare equal).

    Rows are first counted by two hashes; only rows whose hashes repeat are
    compared whole, so the other columns of unique rows are not shuffled. Up
    to ``most_broadcast`` repeated hashes are broadcast. Copies are counted
    map-side, and each group with ``c > 1`` copies is expanded back to
    ``c - 1`` rows, so no group is ever gathered into one task.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    marked = df.select("*", F.xxhash64(*cols).alias("_h1"), F.hash(*cols).alias("_h2"))
    repeated = marked.groupBy("_h1", "_h2").count().where(F.col("count") > 1).select("_h1", "_h2")
    if repeated.count() <= most_broadcast:
        repeated = F.broadcast(repeated)
    counted = marked.join(repeated, ["_h1", "_h2"], "left_semi").groupBy(*cols).count().where(F.col("count") > 1)
    return counted.select(*cols, F.explode(F.sequence(F.lit(2), F.col("count"))).alias("_copy")).drop("_copy")


def value_counts(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Rows per value of ``column`` (NULL is a value), most frequent first, then by value."""
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias(name))
        .orderBy(F.desc(name), F.asc_nulls_last(column))
    )


def value_shares(df: DataFrame, column: str, digits: int = 2) -> DataFrame:
    """Rows (``n``) and rounded percentage (``pct``) per non-NULL value of ``column``.

    Counts are a grouped aggregate with a map-side partial step; the total
    is a window over that grouped table, which has one row per category.
    Rounding is half-to-even on the scaled value.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    scale = 10**digits
    return counts.select(column, "n", (F.rint(F.col("n") * 100.0 / total * scale) / scale).alias("pct"))
