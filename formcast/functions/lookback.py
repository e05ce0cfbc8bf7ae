"""Look-back frames over a panel ordered in time.

Each frame excludes the current row and counts rows, not calendar periods:
a group with no row in some week simply has fewer rows. A frame's mean is
NULL unless every value in it is present, so one missing value blanks a
mean rather than being skipped (Spark's ``avg`` alone would skip it).
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def prior_expanding_mean(c: str, w: WindowSpec) -> Column:
    """Mean of all earlier rows of the group; NULL for the first row or if any is NULL."""
    frame = w.rowsBetween(Window.unboundedPreceding, -1)
    complete = F.count(F.col(c)).over(frame) == F.count(F.lit(1)).over(frame)
    return F.when(complete, F.avg(F.col(c)).over(frame))


def prior_trailing_mean(c: str, w: WindowSpec, n: int = 4) -> Column:
    """Mean of exactly the ``n`` previous rows; NULL if fewer exist or any is NULL."""
    frame = w.rowsBetween(-n, -1)
    return F.when(F.count(F.col(c)).over(frame) == n, F.avg(F.col(c)).over(frame))


def prior_value(c: str, w: WindowSpec) -> Column:
    """The previous row's value; NULL for the first row."""
    return F.lag(F.col(c), 1).over(w)


# Frame builders by feature prefix.
FRAMES = {
    "seasonavg": prior_expanding_mean,
    "last4avg": prior_trailing_mean,
    "lastweek": prior_value,
}
