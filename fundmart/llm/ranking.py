"""The best rows of each key, however many rows a key has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Into how many parts the rows of one key are split at first.
PARTS = 64


def best_rows(rows: DataFrame, key: str, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each ``key`` in ``order``, with their ``rank`` from 1.

    The rows of a key are ranked in parts and only the best of each part together, so no
    task sorts all rows of a large key."""
    part = F.pmod(F.spark_partition_id(), F.lit(PARTS))
    some = Window.partitionBy(key, "__part").orderBy(*order)
    best = (rows.withColumn("__part", part).withColumn("rank", F.row_number().over(some))
            .where(F.col("rank") <= k).drop("__part", "rank"))
    return best.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col("rank") <= k)
