"""Gap filling along an ordered series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def fill_gaps(value: str | Column, keys: Sequence[str], order: Sequence[str | Column]) -> Column:
    """Fill nulls with the nearest earlier non-null value of the same key,
    else with the nearest later one.

    Fills have no length limit and add no rows. The forward fill is a
    running ``last(ignorenulls)``; when no earlier value exists, the nearest
    later value is the key's first non-null value overall, taken over the
    whole partition. That avoids a current-row-to-unbounded-following frame,
    which Spark evaluates in quadratic time. Both windows share one
    partitioning and one sort."""
    v = F.col(value) if isinstance(value, str) else value
    ordered = Window.partitionBy(*keys).orderBy(*order)
    earlier = F.last(v, ignorenulls=True).over(
        ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    anywhere = F.first(v, ignorenulls=True).over(
        ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return F.coalesce(v, earlier, anywhere)
