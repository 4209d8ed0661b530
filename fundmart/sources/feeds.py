"""Raw feed scans with declared schemas, from Parquet or from CSV as delivered.

The feeds are stored as Parquet, one table per feed, in a data folder.
Every read selects the declared columns with their declared types, so a
feed whose layout drifts fails fast instead of being guessed at, and
Catalyst prunes unread columns down to the scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmart.schemas import FEEDS, MISSING_TOKENS, RAW_SCHEMAS
from fundmart.sources.delivered import csv_rows
from fundmart.sources.files import typed


def load_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw feed from ``{data_dir}/{name}.parquet`` with its declared schema."""
    schema = RAW_SCHEMAS[name]
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All four raw feeds, keyed by name."""
    return {name: load_feed(spark, data_dir, name) for name in FEEDS}


def load_csv_feed(spark: SparkSession, path: str | list[str], name: str) -> DataFrame:
    """One raw feed from headered CSV files, with its declared schema.

    ``line_no`` is the row's position over all files. A field that is exactly a missing-value
    token is null, quoted or not; other text stays as it is. The files say nothing of when a row
    arrived, so ``received_at`` is null."""
    schema = RAW_SCHEMAS[name]
    absent = {"line_no": F.col("row_no"), "received_at": F.lit(None)}
    given = [c for c in schema.fieldNames() if c not in absent]
    rows = csv_rows(spark, path, given).select("row_no", *(F.when(~F.col(c).isin(*MISSING_TOKENS), F.col(c)).alias(c) for c in given))
    return typed(rows.withColumns({c: v for c, v in absent.items() if c in schema.fieldNames()}), schema)
