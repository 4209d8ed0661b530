"""Growing a stored star schema month by month, instead of building it anew.

Each month's clean rows become a version of their own that holds only new rows: dates not
stored yet and rows of the four facts, with keys that continue from the largest stored ones.
Every rule is checked on the new rows against all stored ones before the version is committed
beside the earlier ones. So a month reaches all tables or none, and stored files never change.
Each version also holds a log of what it added. A rerun after a stop reads there which months
are done.

A month's rows are compared only with stored rows that could repeat them: prices, returns and assets of
the same dates, and transactions whose ids are found more than once when many months are appended. So
the work for a month does not grow with the months before it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundmart import storage
from fundmart.plans.cleaning import CleanedFeed
from fundmart.plans.star import (
    SURROGATE_KEYS, UNIQUE, Star, dim_date, dim_fund, fact_aum, fact_nav, fact_performance, fact_transactions, table_violations,
)
from fundmart.plans.warehouse import RECORD_COLUMNS, ConstraintError
from fundmart.schemas import STAR_SCHEMAS, STAR_TABLES

LOG_SCHEMA = "month date, table_name string, rows_added bigint, first_key bigint, last_key bigint"


def read_appended(spark: SparkSession, folder: str) -> Star:
    """The six tables over all versions that are current."""
    versions = storage.current_versions(spark, folder)
    return Star(**{name: spark.read.schema(STAR_SCHEMAS[name]).parquet(*(f"{v}/{name}" for v in versions)) for name in STAR_TABLES})


def append_log(spark: SparkSession, folder: str) -> DataFrame:
    """What each month added to each table."""
    versions = storage.current_versions(spark, folder)
    return spark.read.schema(LOG_SCHEMA).parquet(*(f"{v}/log" for v in versions)).where("month is not null")


def _commit(spark: SparkSession, folder: str, month: dt.date | None, tables: Mapping[str, DataFrame],
            stored: Star | None, last_keys: Mapping[str, int]) -> None:
    """Write new rows, check them, log them and make them current, or fail and leave all as it is."""
    earlier = storage.current_versions(spark, folder)
    version = storage.new_version(spark, folder)

    def write(name: str) -> None:
        tables.get(name, spark.createDataFrame([], STAR_SCHEMAS[name])).write.parquet(f"{version}/{name}")

    def check(name: str) -> tuple[list, tuple]:
        key, rows = SURROGATE_KEYS[name], getattr(new, name)
        day = "date_key" if "date_key" in rows.columns else "NULL"
        *added, first, last = rows.selectExpr(key, f"{day} AS day").agg(F.count("*"), F.min(key), F.max(key), F.min("day"), F.max("day")).first()
        if not added[0]:
            return [], (month, name, *added)
        near = stored
        if stored and ("fund_key", "date_key") in UNIQUE[name]:
            near = replace(stored, **{name: getattr(stored, name).where(F.col("date_key").between(first, last))})
        return table_violations(new, name, near, last_keys).where("violations > 0").collect(), (month, name, *added)

    # The tables are small jobs that need not wait for each other.
    with ThreadPoolExecutor(len(STAR_TABLES)) as pool:
        list(pool.map(write, STAR_TABLES))
        new = Star(**{name: spark.read.schema(STAR_SCHEMAS[name]).parquet(f"{version}/{name}") for name in STAR_TABLES})
        broken, log = zip(*pool.map(check, STAR_TABLES))
    if any(broken):
        storage.remove_own_folder(spark, version)
        raise ConstraintError([tuple(row) for rows in broken for row in rows])
    spark.createDataFrame([row for row in log if row[2]], LOG_SCHEMA).coalesce(1).write.parquet(f"{version}/log")
    storage.commit_version(spark, version, beside=earlier)


def start_star(spark: SparkSession, master: DataFrame, folder: str) -> None:
    """Store the fund dimension and five empty tables, unless the star is there already."""
    if not storage.current_versions(spark, folder):
        _commit(spark, folder, None, {"dim_fund": dim_fund(master)}, None, {})


def append_month(spark: SparkSession, folder: str, month: dt.date, nav: DataFrame, transactions: DataFrame,
                 performance: DataFrame, repeated: DataFrame | None = None) -> None:
    """Append one month's clean rows to the stored star, unless that month is in it.

    ``repeated`` has every ``transaction_id`` that the month could share with stored rows, from
    ``repeated_ids``. Without it, the month's ids are compared with all stored ones.

    Columns are matched by name, and a flag that the rows come without is 0. If a rule is broken,
    by the new rows alone or together with stored ones, nothing changes and ``ConstraintError``
    is raised."""
    log = append_log(spark, folder)
    # One row for each month and table.
    rows = log.groupBy("table_name").agg(F.max("last_key"), F.max("month")).collect()
    if not log.where(F.col("month") == month).isEmpty():
        return
    last_keys = {name: 0 for name in STAR_TABLES if name.startswith("fact_")} | {name: key for name, key, _ in rows if name.startswith("fact_")}
    stored = read_appended(spark, folder)
    new_dates = dim_date(nav, transactions, performance).join(stored.dim_date.select("date_key"), "date_key", "left_anti")
    facts = {"fact_nav": fact_nav(nav, stored.dim_fund), "fact_transactions": fact_transactions(transactions, stored.dim_fund),
             "fact_performance": fact_performance(performance, stored.dim_fund), "fact_aum": fact_aum(performance, stored.dim_fund)}
    facts = {name: df.withColumn(SURROGATE_KEYS[name], F.col(SURROGATE_KEYS[name]) + last_keys[name]) for name, df in facts.items()}
    if repeated is not None:
        stored = replace(stored, fact_transactions=stored.fact_transactions.join(repeated, "transaction_id", "left_semi"))
    _commit(spark, folder, month, {"dim_date": new_dates, **facts}, stored, last_keys)


def repeated_ids(stored: DataFrame, coming: DataFrame) -> DataFrame:
    """Each ``transaction_id`` that is there more than once in the stored rows and those to come, taken together."""
    ids = stored.select("transaction_id").unionByName(coming.select("transaction_id"))
    place = F.row_number().over(Window.partitionBy("transaction_id").orderBy("transaction_id"))
    return ids.withColumn("place", place).where("place = 2").select("transaction_id")


def append_months(spark: SparkSession, master: DataFrame, cleaned: Mapping[str, CleanedFeed], folder: str) -> DataFrame:
    """Append all months of the clean feeds that the star under ``folder`` lacks, oldest first.

    Returns the log: one row per month and table that gained rows."""
    start_star(spark, master, folder)
    staging = storage.job_folder(spark, "months")
    feeds = {}
    for name, (date, _) in RECORD_COLUMNS.items():
        (cleaned[name].clean(with_lineage=True).withColumn("month", F.trunc(date, "month"))
         .write.partitionBy("month").parquet(f"{staging}/{name}"))
        feeds[name] = spark.read.parquet(f"{staging}/{name}")
    months = set()
    for df in feeds.values():
        months |= {row[0] for row in df.select("month").distinct().collect()}
    pending = sorted(months - {row[0] for row in append_log(spark, folder).select("month").distinct().collect()})
    if pending:
        coming = feeds["investor_transactions"].where(F.col("month").isin(pending))
        repeated = storage.stored_copy(repeated_ids(read_appended(spark, folder).fact_transactions, coming), "repeated_ids")
    for month in pending:
        append_month(spark, folder, month, *(feeds[name].where(F.col("month") == month).drop("month") for name in RECORD_COLUMNS), repeated)
    return append_log(spark, folder)
