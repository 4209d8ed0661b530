"""Dense surrogate keys 1..N in a given order, without a global sort.

A plain ``row_number()`` over a table-wide order moves every row into one
task. A row's key is instead the number of rows with a smaller leading value
plus its rank among the rows that share its leading value, and both parts are
found in groups that many tasks work on. The result is exactly 1..N, the same
on every rerun."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Ranges are dealt to tasks by hash. With many for each, no task gets much more than its share.
RANGES_PER_TASK = 32


def _sum_up_to(df: DataFrame, lead: str, weight: Column, buckets: int) -> DataFrame:
    """Add ``__upto``, the sum of ``weight`` over rows whose unique, numeric
    ``lead`` is not larger than the row's own.

    Rows are split into equal ranges of ``lead``. The totals before each range,
    one row per range, are broadcast, so their size follows ``buckets`` and not
    the data."""
    value = F.col(lead).cast("long")
    # Both ends in one scalar subquery: the plan stays lazy and finds them in one pass.
    ends = df.select(F.struct(F.min(value).alias("lo"), F.max(value).alias("hi"))).scalar()
    width = F.floor((ends["hi"] - ends["lo"]) / F.lit(buckets)) + F.lit(1)
    ranged = df.withColumn("__range", F.floor((value - ends["lo"]) / width).cast("long"))
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranged.groupBy("__range").agg(F.sum(weight).alias("__total"))
              .select("__range", F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__before")))
    within = (Window.partitionBy("__range").orderBy(lead)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (ranged.join(F.broadcast(before), "__range")
            .withColumn("__upto", F.col("__before") + F.sum(weight).over(within))
            .drop("__range", "__before"))


def assign_dense_keys(
    df: DataFrame,
    key_name: str,
    order: Sequence[str],
    buckets: int | None = None,
) -> DataFrame:
    """Add ``key_name`` = 1..N following ``order`` (ascending, unique together).

    The first order column must be numeric. If it is the only one, its values
    are spread evenly enough for equal ranges, as line numbers are. Otherwise
    its values may cluster, as fund codes do: rows are then counted per value,
    only these counts are split into ranges, and each value's rows are ranked on
    their own. They must fit a task, like a fund's daily prices."""
    if buckets is None:
        buckets = RANGES_PER_TASK * max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    lead, *rest = order
    if not rest:
        keyed = _sum_up_to(df, lead, F.lit(1), buckets)
        return keyed.withColumn(key_name, F.col("__upto").cast("long")).drop("__upto")
    values = df.groupBy(lead).agg(F.count(F.lit(1)).alias("__rows"))
    smaller = _sum_up_to(values, lead, F.col("__rows"), buckets).select(
        lead, (F.col("__upto") - F.col("__rows")).alias("__smaller"))
    rank = F.row_number().over(Window.partitionBy(lead).orderBy(*rest))
    return (df.withColumn("__rank", rank).join(smaller, lead)
            .withColumn(key_name, (F.col("__smaller") + F.col("__rank")).cast("long"))
            .drop("__smaller", "__rank"))
