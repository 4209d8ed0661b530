"""Ordered de-duplication: keep the first row per key in a given order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_first(keys: Sequence[str], order: Sequence[str | Column]) -> Column:
    """True on the first row of each key in ``order``.

    ``dropDuplicates`` keeps an arbitrary row, so "first in file order"
    needs an explicit order column. The window runs after one hash exchange
    on the keys; each key's rows sit in one task, which is cheap because
    repeats are rare and a key's group is small."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return F.row_number().over(w) == 1


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Rows of ``df`` that are first per ``keys`` in ``order``."""
    flag = "__first"
    return df.withColumn(flag, rank_first(keys, order)).where(F.col(flag)).drop(flag)
