"""Stored outputs: the star load, the whole refresh, round trips and merges.

Long plans are cut by writing intermediate tables (the tagged feeds) and
reading them back, so every later table starts from stored data: an executor
lost late in the job recomputes from those files, not from the raw feeds,
and nothing is computed twice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fundmart import storage
from fundmart.plans import cleaning, reports
from fundmart.plans.star import Star, build_star, constraint_violations, fact_transactions
from fundmart.schemas import CLEAN_SCHEMAS, STAR_SCHEMAS, STAR_TABLES
from fundmart.sources import read_csv, read_tables, write_csv, write_tables

FACT_SORT = {
    "fact_nav": ("fund_key", "date_key"),
    "fact_transactions": ("fund_key", "date_key"),
    "fact_performance": ("fund_key", "date_key"),
    "fact_aum": ("fund_key", "date_key"),
}


class ConstraintError(RuntimeError):
    """The star violates a declared rule; nothing was published."""

    def __init__(self, violations: list[tuple[str, str, int]]):
        self.violations = violations
        text = ", ".join(f"{t} {r}: {n}" for t, r, n in violations)
        super().__init__(f"star schema rules violated: {text}")


def stage_feeds(spark: SparkSession, cleaned: Mapping[str, cleaning.CleanedFeed],
                folder: str) -> dict[str, cleaning.CleanedFeed]:
    """Write each tagged feed once, unless it is stored already, and continue from the stored copy."""
    out = {}
    for name, feed in cleaned.items():
        if not feed.stored:
            path = f"{folder}/{name}"
            feed.tagged.write.mode("overwrite").option("compression", "zstd").parquet(path)
            feed = feed.with_tagged(spark.read.parquet(path), stored=True)
        out[name] = feed
    return out


def store_cleaning(spark: SparkSession, cleaned: Mapping[str, cleaning.CleanedFeed],
                   folder: str) -> dict[str, DataFrame]:
    """Store the clean feeds with their audit and quarantine under ``folder``,
    and return the stored tables by name."""
    return store_staged(spark, stage_feeds(spark, cleaned, f"{folder}/_staging"), folder)


def store_staged(spark: SparkSession, staged: Mapping[str, cleaning.CleanedFeed], folder: str) -> dict[str, DataFrame]:
    """``store_cleaning`` for feeds that are staged already."""
    tables = {f"clean_{name}": feed.clean() for name, feed in staged.items()}
    tables["cleaning_audit_log"] = cleaning.audit_log(staged)
    tables["cleaning_rejects"] = cleaning.rejects(staged)
    write_tables(tables, folder)
    return read_tables(spark, folder, tables)


#: Date and measure of each feed's clean rows.
RECORD_COLUMNS = {"nav_history": ("nav_date", "nav"), "investor_transactions": ("transaction_date", "amount"),
                  "scheme_performance": ("period_end_date", "aum_cr")}


def clean_deliveries(spark: SparkSession, feeds: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Clean raw feeds, store the results with audit and quarantine, and list the rows that stay.

    One row per clean row: its feed, the position of its raw row there, fund, date and measure."""
    staged = stage_feeds(spark, cleaning.clean_feeds(dict(feeds)), f"{folder}/_staging")
    store_staged(spark, staged, folder)
    parts = [staged[name].clean(with_lineage=True).select(
        F.lit(name).alias("dataset"), F.col("line_no").alias("source_row"), "amfi_code",
        F.col(date).alias("record_date"), F.col(measure).alias("measure")) for name, (date, measure) in RECORD_COLUMNS.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def store_star_table(spark: SparkSession, name: str, df: DataFrame, folder: str,
                     written: Observation | None = None) -> DataFrame:
    """Write one star table under ``folder`` and return the stored copy.

    Facts are laid out by year, and every task adds a file to each of the few years. Keys in
    line order were given in even ranges of lines, which tasks write as they are. Prices were
    numbered fund by fund, so they are dealt by fund and day first: neither a long year nor a
    large fund ends up in one task. ``written`` takes the ``_digest`` of the rows on their way."""
    if name in FACT_SORT:
        df = ((df.repartition("fund_key", "date_key") if name == "fact_nav" else df)
              .withColumn("date_year", (F.col("date_key") / 10000).cast("int"))
              .sortWithinPartitions("date_year", *FACT_SORT[name]))
    if written:
        df = df.observe(written, *_digest(STAR_SCHEMAS[name].names))
    write_tables({name: df}, folder, {name: "date_year"} if name in FACT_SORT else None)
    return read_tables(spark, folder, [name], STAR_SCHEMAS)[name]


def read_star(spark: SparkSession, folder: str, register: bool = False) -> Star:
    """The six tables stored under ``folder``, optionally as SQL views."""
    tables = read_tables(spark, folder, STAR_TABLES, STAR_SCHEMAS, register=register)
    return Star(**tables)


def load_star(spark: SparkSession, master: DataFrame,
              cleaned: Mapping[str, cleaning.CleanedFeed], folder: str,
              written: Mapping[str, Observation] = {}) -> tuple[str, DataFrame]:
    """Full refresh of the star under ``folder``: all six tables or none.

    The tables are built with keys and written to a fresh, uncommitted
    version; every rule of ``constraint_violations`` and the row counts are
    checked on the written tables; only then is the version committed. If a rule fails the
    version is removed and ``ConstraintError`` is raised, so the tables that
    readers see never change. Returns the version and its row counts. ``written`` can name
    observations that take the ``_digest`` of tables as they are written."""
    version = storage.new_version(spark, folder)
    staged = stage_feeds(spark, cleaned, f"{version}/_staging")
    built = build_star(master, staged, with_keys=True).tables()
    stored = Star(**{name: store_star_table(spark, name, df, version, written.get(name)) for name, df in built.items()})
    bad = [(r["table_name"], r["rule"], r["violations"])
           for r in constraint_violations(stored).where(F.col("violations") > 0).collect()]
    bad += [(r["table_name"], "row_count", abs(r["source_count"] - r["loaded_count"]))
            for r in reconcile(spark, master, staged, version).where("status <> 'OK'").collect()]
    if bad:
        storage.remove_own_folder(spark, version)
        raise ConstraintError(bad)
    storage.commit_version(spark, version)
    return version, star_row_counts(spark, version)


def star_row_counts(spark: SparkSession, version: str) -> DataFrame:
    stored = read_star(spark, version)
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in stored.tables().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile(spark: SparkSession, master: DataFrame,
              cleaned: Mapping[str, cleaning.CleanedFeed], version: str) -> DataFrame:
    """Source against loaded row counts for five tables, OK or MISMATCH."""
    stored = read_star(spark, version)
    sources = {
        "dim_fund": master,
        "fact_nav": cleaned["nav_history"].clean(),
        "fact_transactions": cleaned["investor_transactions"].clean(),
        "fact_performance": cleaned["scheme_performance"].clean(),
        "fact_aum": cleaned["scheme_performance"].clean(),
    }
    parts = []
    for table, src in sources.items():
        s = src.agg(F.count(F.lit(1)).alias("source_count"))
        t = getattr(stored, table).agg(F.count(F.lit(1)).alias("loaded_count"))
        parts.append(_pair(s, t, table))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "source_count", "loaded_count",
                      F.when(F.col("source_count") == F.col("loaded_count"), "OK")
                      .otherwise("MISMATCH").alias("status"))


def _pair(source: DataFrame, loaded: DataFrame, table: str) -> DataFrame:
    """Put two one-row counts side by side by joining on the table name."""
    s = source.withColumn("table_name", F.lit(table))
    t = loaded.withColumn("table_name", F.lit(table))
    return s.join(t, "table_name")


def refresh(spark: SparkSession, feeds: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """The whole job, raw feeds to reports, stored as one committed version.

    Order: stage and store the clean feeds, audit and quarantine; load and
    validate the star (a violation stops the job before anything after it is
    stored, and the version is never committed); store the reconciliation
    and the ten reports; commit. Returns one row per stored result."""
    version = storage.new_version(spark, folder)
    cleaned = cleaning.clean_feeds(dict(feeds))
    staged = stage_feeds(spark, cleaned, f"{version}/_staging")
    outputs: dict[str, DataFrame] = {
        "clean_nav_history": staged["nav_history"].clean(),
        "clean_investor_transactions": staged["investor_transactions"].clean(),
        "clean_scheme_performance": staged["scheme_performance"].clean(),
        "cleaning_audit_log": cleaning.audit_log(staged),
        "cleaning_rejects": cleaning.rejects(staged),
    }
    write_tables(outputs, version)
    try:
        star_version, _ = load_star(spark, feeds["fund_master"], staged, f"{version}/star")
    except ConstraintError:
        storage.remove_own_folder(spark, version)
        raise
    star = read_star(spark, star_version)
    later = {"row_count_reconciliation": reconcile(spark, feeds["fund_master"], staged, star_version)}
    later.update(reports.all_reports(star))
    write_tables(later, version)
    storage.commit_version(spark, version)
    names = list(outputs) + list(STAR_TABLES) + list(later)
    parts = []
    for name in names:
        path = f"{star_version}/{name}" if name in STAR_TABLES else f"{version}/{name}"
        parts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("output_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _digest(columns: Sequence[str]) -> list[Column]:
    """Aggregates that are the same for the same rows in any order: their number and two sums of
    64-bit hashes. Nulls are hashed as such, because a hash of several columns skips them."""
    values = [c for name in columns for c in (F.col(name), F.col(name).isNull())]
    return [F.count(F.lit(1)).alias("n"), *(F.sum(F.xxhash64(F.lit(i), *values).cast("decimal(20,0)")).alias(f"h{i}") for i in (1, 2))]


def _differing(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows in one multiset but not the other (nulls equal), as one count.

    Equal rows meet in one group, which holds as many too many as its two counts differ by."""
    surplus = (a.withColumn("__side", F.lit(1)).union(b.withColumn("__side", F.lit(-1)))
               .groupBy(*a.columns).agg(F.abs(F.sum("__side")).alias("n")))
    return surplus.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows_differing"))


def _counts(name_col: str, name: str, written: DataFrame, read: DataFrame) -> DataFrame:
    w = written.agg(F.count(F.lit(1)).alias("rows_written")).withColumn(name_col, F.lit(name))
    r = read.agg(F.count(F.lit(1)).alias("rows_read")).withColumn(name_col, F.lit(name))
    d = _differing(written, read).withColumn(name_col, F.lit(name))
    return w.join(r, name_col).join(d, name_col).select(name_col, "rows_written", "rows_read",
                                                        "rows_differing")


def csv_round_trip(spark: SparkSession, cleaned: Mapping[str, cleaning.CleanedFeed],
                   folder: str) -> DataFrame:
    """Write the clean feeds as headered CSV and read them back with the
    declared schemas; report rows written, read and differing per feed."""
    staged = stage_feeds(spark, cleaned, f"{folder}/_staging")
    parts = []
    for name, feed in staged.items():
        clean = feed.clean()
        path = f"{folder}/csv/{name}"
        write_csv(clean, path)
        back = read_csv(spark, path, CLEAN_SCHEMAS[name])
        parts.append(_counts("dataset", name, clean, back))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SIP_YOY_GROWTH_SQL = """
WITH invested AS (
    SELECT date_key DIV 10000 AS year, SUM(CAST(amount AS DECIMAL(28, 2))) AS total_sip
    FROM fact_transactions
    WHERE transaction_type = 'SIP'
    GROUP BY 1
), compared AS (
    SELECT *, LAG(total_sip) OVER (ORDER BY year) AS prev_sip
    FROM invested
), ratio AS (
    SELECT year, total_sip, prev_sip,
           CAST((total_sip - prev_sip) * 1000000 AS DECIMAL(38, 0)) AS num,
           CAST(NULLIF(prev_sip, 0) * 100 AS DECIMAL(38, 0)) AS den
    FROM compared
)
SELECT year,
       CAST(total_sip AS DOUBLE) AS total_sip,
       CAST(prev_sip AS DOUBLE) AS prev_year_sip,
       CAST(SIGN(num) * SIGN(den) * ((2 * ABS(num) + ABS(den)) DIV (2 * ABS(den))) AS DOUBLE)
           / 100.0 AS yoy_growth_pct
FROM ratio
ORDER BY year
"""


def star_round_trip(spark: SparkSession, master: DataFrame,
                    cleaned: Mapping[str, cleaning.CleanedFeed], folder: str) -> DataFrame:
    """Store the star, read it back as named SQL tables, and compare every
    table and the SIP growth report (run as SQL) with the built versions.

    Tables are compared by digests of all their columns, taken while they are written and again
    from the files. Only a table whose digests differ is built anew to count the differing rows."""
    staged = stage_feeds(spark, cleaned, f"{folder}/_staging")
    written = {name: Observation() for name in STAR_TABLES}
    version, _ = load_star(spark, master, staged, folder, written)
    stored = read_star(spark, version, register=True)
    parts = [_compared(spark, name, written[name].get, table, lambda name=name: getattr(build_star(master, staged), name))
             for name, table in stored.tables().items()]
    expected = reports.sip_yoy_growth(fact_transactions(staged["investor_transactions"].clean(), None, with_keys=False))
    parts.append(_counts("table_name", "sip_yoy_growth", expected, spark.sql(SIP_YOY_GROWTH_SQL)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _compared(spark: SparkSession, name: str, written: Mapping[str, object], table: DataFrame,
              build: Callable[[], DataFrame]) -> DataFrame:
    """``_counts`` of a stored table against the digest of what was written, or against ``build()`` if that differs."""
    if table.agg(*_digest(table.columns)).first().asDict() != written:
        return _counts("table_name", name, build(), table)
    return spark.range(1).select(F.lit(name).alias("table_name"), F.lit(written["n"]).cast("long").alias("rows_written"),
                                 F.lit(written["n"]).cast("long").alias("rows_read"), F.lit(0).cast("long").alias("rows_differing"))
