"""Per-key series helpers: latest row and previous value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """The row with the largest ``order`` value per key.

    Written as ``row_number() == 1`` over a descending order, which Spark
    plans with a ``WindowGroupLimit`` that drops losing rows before the
    shuffle's window sort finishes."""
    flag = "__latest"
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn(flag, F.row_number().over(w)).where(F.col(flag) == 1).drop(flag)


def previous_value(value: str, keys: Sequence[str], order: Sequence[str | Column]) -> Column:
    """The value on the key's nearest earlier row, null on its first row."""
    return F.lag(value).over(Window.partitionBy(*keys).orderBy(*order))
