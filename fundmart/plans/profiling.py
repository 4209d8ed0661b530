"""Column profiles of raw tables, to see what cleaning has to deal with."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmart.functions import strip_space

NUMBERS = ("bigint", "int", "double")


def _as_text(df: DataFrame, name: str, kind: str) -> Column:
    """A column's values as text, equal exactly where the values are."""
    if kind == "double":
        return (F.col(name) + F.lit(0.0)).cast("string")  # 0 and -0 are one value
    return F.unix_micros(name).cast("string") if kind == "timestamp" else F.col(name).cast("string")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column: missing, distinct, padded and extreme values.

    Every cell becomes a row of its column and value, and equal ones are counted before they are
    shuffled, so a value that fills a column costs one row a task. A task keeps all different values
    of its rows, so rows are dealt out first: file splits can hold many more. Lengths, padding and
    numbers are then found once for each different value."""
    columns, cells = [], []
    for table, df in tables.items():
        columns += [(table, name, kind) for name, kind in df.dtypes]
        cells.append(df.repartition(*df.columns).select(F.lit(table).alias("table_name"), F.explode(F.array(*(
            F.struct(F.lit(name).alias("column_name"), _as_text(df, name, kind).alias("value"))
            for name, kind in df.dtypes))).alias("cell")).select("table_name", "cell.*"))
    spark = cells[0].sparkSession
    kinds = spark.createDataFrame(columns, "table_name string, column_name string, kind string")
    values = reduce(DataFrame.unionByName, cells).groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    value, n = F.col("value"), F.col("n")
    number = F.when(value != "NaN", value.try_cast("double"))
    found = values.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("num_rows"), F.sum(F.when(value.isNull(), n)).alias("null_rows"),
        F.count("value").alias("distinct_values"), F.max(F.when(value.isNotNull(), n)).alias("top_value_rows"),
        F.sum(F.when(strip_space(value) != value, n)).alias("padded_rows"),
        F.min(F.char_length(value)).alias("min_length"), F.max(F.char_length(value)).alias("max_length"),
        F.sum(F.when(value == "NaN", n)).alias("nan_rows"),
        F.min(number).alias("min_number"), F.max(number).alias("max_number"))
    is_text, is_number = F.col("kind") == "string", F.col("kind").isin(*NUMBERS)
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    return kinds.join(found, ["table_name", "column_name"], "left").select(
        "table_name", "column_name",
        *(count(c).alias(c) for c in ("num_rows", "null_rows", "distinct_values", "top_value_rows")),
        F.when(is_text, count("padded_rows")).alias("padded_rows"),
        *(F.when(is_text, F.col(c)).alias(c) for c in ("min_length", "max_length")),
        F.when(is_number, count("nan_rows")).alias("nan_rows"),
        *(F.when(is_number, F.col(c)).alias(c) for c in ("min_number", "max_number")))
