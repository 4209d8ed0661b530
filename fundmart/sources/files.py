"""CSV and Parquet sinks and sources for clean feeds and star tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundmart.sources.delivered import csv_rows

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _csv_ready(df: DataFrame) -> DataFrame:
    """Doubles as their shortest round-trip text, so they read back exactly."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DoubleType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headered CSV folder, replacing what is there.

    Text is quoted when needed (commas, quotes, new lines), dates are ISO, and null is an
    empty field without quotes, which tells it from empty text."""
    _csv_ready(df).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def typed(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Text columns cast to the declared types; text that is no such value becomes null."""
    return raw.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headered CSV folder with a declared schema; nothing is inferred."""
    return typed(csv_rows(spark, path, schema.fieldNames()), schema)


def write_tables(tables: Mapping[str, DataFrame], folder: str,
                 partition_by: Mapping[str, str] | None = None) -> None:
    """Write each table as Parquet under ``folder/name``, replacing it."""
    for name, df in tables.items():
        writer = df.write.mode("overwrite").option("compression", "zstd")
        part = (partition_by or {}).get(name)
        if part:
            writer = writer.partitionBy(part)
        writer.parquet(f"{folder}/{name}")


def read_tables(spark: SparkSession, folder: str, names, schemas: Mapping[str, T.StructType] | None = None,
                register: bool = False) -> dict[str, DataFrame]:
    """Read Parquet tables written by ``write_tables``; optionally register
    each as a temporary SQL view under its name."""
    out = {}
    for name in names:
        df = spark.read.parquet(f"{folder}/{name}")
        if schemas and name in schemas:
            df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas[name].fields])
        if register:
            df.createOrReplaceTempView(name)
        out[name] = df
    return out
