"""The star schema: two dimensions and four facts, with constraint checks.

Dimensions are small and joined by size: Spark broadcasts them while their
scan estimate is under ``spark.sql.autoBroadcastJoinThreshold`` and falls
back to a shuffle join beyond it, so nothing broadcast grows unchecked.
Facts get dense surrogate keys only when they are stored or returned
(``with_keys``); reports read the keyless form and skip that cost.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmart.functions import calendar_attributes, date_key
from fundmart.operators import assign_dense_keys
from fundmart.plans.cleaning import CleanedFeed
from fundmart.schemas import KYC_STATUSES, STAR_DEFAULTS, STAR_SCHEMAS, TRANSACTION_TYPES

ALLOWED_TYPES = tuple(sorted(set(TRANSACTION_TYPES.values())))
ALLOWED_KYC = tuple(sorted(set(KYC_STATUSES.values())))


def _conform(df: DataFrame, table: str) -> DataFrame:
    """The table's columns, matched by name. A column that rows come without takes its default, or
    null, which the rules then report where it is required. A null that is there stays."""
    values = {f.name: f.name if f.name in df.columns else STAR_DEFAULTS.get(f.name, "NULL") for f in STAR_SCHEMAS[table].fields}
    return df.selectExpr(*[f"CAST({values[f.name]} AS {f.dataType.simpleString()}) AS {f.name}" for f in STAR_SCHEMAS[table].fields])


def dim_fund(master: DataFrame) -> DataFrame:
    """The fund master as given, with ``fund_key`` 1..N in line order."""
    keyed = assign_dense_keys(master, "fund_key", ["line_no"])
    return _conform(keyed, "dim_fund")


def dim_date(nav: DataFrame, transactions: DataFrame, performance: DataFrame) -> DataFrame:
    """Every distinct date used by the clean facts, with calendar attributes.

    Each feed's dates are de-duplicated map-side before the shuffle, so the
    exchange carries at most one row per date per task."""
    dates = (nav.select(F.col("nav_date").alias("d"))
             .unionByName(transactions.select(F.col("transaction_date").alias("d")))
             .unionByName(performance.select(F.col("period_end_date").alias("d")))
             .where(F.col("d").isNotNull())
             .distinct())
    attrs = calendar_attributes("d")
    return _conform(dates.select([v.alias(k) for k, v in attrs.items()]), "dim_date")


def _fund_keys(df: DataFrame, funds: DataFrame | None) -> DataFrame:
    """Look up ``fund_key`` by ``amfi_code``; an unknown code keeps a null key
    so that the constraint check reports it instead of an inner join hiding it."""
    if funds is None:
        return df.withColumn("fund_key", F.lit(None).cast("long"))
    return df.join(funds.select("amfi_code", "fund_key"), "amfi_code", "left")


def investor_periods(txn: DataFrame) -> DataFrame:
    """Periods in which an investor's state and KYC status stayed the same.

    ``txn`` needs ``line_no``. A day's last line gives the investor's values for that day, which
    leaves at most one row per investor and day to the window."""
    values = F.struct("state", "kyc_status")
    days = txn.groupBy("investor_id", "transaction_date").agg(F.max_by(values, "line_no").alias("now"))
    by_day = Window.partitionBy("investor_id").orderBy("transaction_date")
    before = F.lag("now").over(by_day)
    starts = days.withColumn("changed", before.isNull() | ~before.eqNullSafe(F.col("now"))).where("changed")
    following = F.lead("transaction_date").over(by_day)
    return starts.select("investor_id", "now.state", "now.kyc_status", F.col("transaction_date").alias("valid_from"),
                         F.date_sub(following, 1).alias("valid_to"), following.isNull().alias("is_current"))


def dim_investor(periods: DataFrame) -> DataFrame:
    """The investor dimension with dense keys, from stored ``investor_periods``."""
    keyed = assign_dense_keys(periods.withColumn("__spread", F.hash("investor_id").cast("long")), "investor_key",
                              ["__spread", "investor_id", "valid_from"])
    return keyed.select("investor_key", *periods.columns)


def fact_nav(nav: DataFrame, funds: DataFrame, with_keys: bool = True) -> DataFrame:
    """Daily NAV fact; ``nav_key`` follows fund code, then date."""
    df = _fund_keys(nav, funds).withColumn("date_key", date_key("nav_date"))
    if with_keys:
        df = assign_dense_keys(df, "nav_key", ["amfi_code", "nav_date"])
    else:
        df = df.withColumn("nav_key", F.lit(None).cast("long"))
    return _conform(df, "fact_nav")


def fact_transactions(transactions: DataFrame, funds: DataFrame | None,
                      with_keys: bool = True) -> DataFrame:
    """Transaction fact; ``transaction_key`` follows the kept rows' line order.
    ``transactions`` must carry ``line_no`` (``clean(with_lineage=True)``).
    Reports that need no fund pass no ``funds`` and skip the lookup."""
    df = _fund_keys(transactions, funds).withColumn("date_key", date_key("transaction_date"))
    if with_keys:
        df = assign_dense_keys(df, "transaction_key", ["line_no"])
    else:
        df = df.withColumn("transaction_key", F.lit(None).cast("long"))
    return _conform(df, "fact_transactions")


def _performance_base(performance: DataFrame, funds: DataFrame) -> DataFrame:
    return _fund_keys(performance, funds).withColumn("date_key", date_key("period_end_date"))


def fact_performance(performance: DataFrame, funds: DataFrame, with_keys: bool = True) -> DataFrame:
    """Monthly performance fact with 0/1 flags; key in line order."""
    df = _performance_base(performance, funds)
    if with_keys:
        df = assign_dense_keys(df, "performance_key", ["line_no"])
    else:
        df = df.withColumn("performance_key", F.lit(None).cast("long"))
    return _conform(df, "fact_performance")


def fact_aum(performance: DataFrame, funds: DataFrame, with_keys: bool = True) -> DataFrame:
    """Monthly AUM fact, split from the same clean performance rows."""
    df = _performance_base(performance, funds)
    if with_keys:
        df = assign_dense_keys(df, "aum_key", ["line_no"])
    else:
        df = df.withColumn("aum_key", F.lit(None).cast("long"))
    return _conform(df, "fact_aum")


@dataclass(frozen=True)
class Star:
    """The six star tables."""

    dim_fund: DataFrame
    dim_date: DataFrame
    fact_nav: DataFrame
    fact_transactions: DataFrame
    fact_performance: DataFrame
    fact_aum: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAR_SCHEMAS}


def build_star(master: DataFrame, cleaned: dict[str, CleanedFeed], with_keys: bool = True) -> Star:
    """All six tables from the raw master and the tagged feeds."""
    nav = cleaned["nav_history"].clean(with_lineage=True)
    txn = cleaned["investor_transactions"].clean(with_lineage=True)
    perf = cleaned["scheme_performance"].clean(with_lineage=True)
    funds = dim_fund(master)
    return Star(
        dim_fund=funds,
        dim_date=dim_date(nav, txn, perf),
        fact_nav=fact_nav(nav, funds, with_keys),
        fact_transactions=fact_transactions(txn, funds, with_keys),
        fact_performance=fact_performance(perf, funds, with_keys),
        fact_aum=fact_aum(perf, funds, with_keys),
    )


# --- constraints -------------------------------------------------------------

SURROGATE_KEYS = {
    "dim_fund": "fund_key", "dim_date": "date_key", "fact_nav": "nav_key",
    "fact_transactions": "transaction_key", "fact_performance": "performance_key",
    "fact_aum": "aum_key",
}

NOT_NULL = {
    "dim_fund": ("amfi_code", "scheme_name"),
    "dim_date": tuple(f.name for f in STAR_SCHEMAS["dim_date"].fields),
    "fact_nav": ("nav_key", "fund_key", "date_key", "nav"),
    "fact_transactions": ("transaction_key", "transaction_id", "investor_id", "fund_key",
                          "date_key", "transaction_type", "amount", "kyc_status"),
    "fact_performance": ("performance_key", "fund_key", "date_key", "is_return_anomaly",
                         "is_expense_ratio_out_of_range"),
    "fact_aum": ("aum_key", "fund_key", "date_key", "aum_cr"),
}

UNIQUE = {
    "dim_fund": (("fund_key",), ("amfi_code",)),
    "dim_date": (("date_key",), ("full_date",)),
    "fact_nav": (("nav_key",), ("fund_key", "date_key")),
    "fact_transactions": (("transaction_key",), ("transaction_id",)),
    "fact_performance": (("performance_key",), ("fund_key", "date_key")),
    "fact_aum": (("aum_key",), ("fund_key", "date_key")),
}

POSITIVE = {"fact_nav": ("nav",), "fact_transactions": ("amount",), "fact_aum": ("aum_cr",)}

ALLOWED = {"fact_transactions": (("transaction_type", ALLOWED_TYPES), ("kyc_status", ALLOWED_KYC))}

FOREIGN_KEYS = (("fund_key", "dim_fund"), ("date_key", "dim_date"))


def constraint_violations(star: Star, stored: Star | None = None, last_keys: Mapping[str, int] = {}) -> DataFrame:
    """One row per table and rule with its violation count, zeros included.

    With ``stored``, the tables in ``star`` are rows to be added to it: only they are checked,
    for values that repeat stored ones too, and foreign keys can point to stored rows.
    ``last_keys`` are the largest stored surrogate keys, which new ones must exceed.

    Each table is checked by one aggregate: not-null, positive and
    allowed-value rules are conditional counts; a foreign-key rule counts
    non-null keys that found no dimension row in a left join to the
    dimension's key column (joined by size, like every dimension).
    Uniqueness rules have a pass of their own (``_repeated``)."""
    parts = [table_violations(star, name, stored, last_keys) for name in STAR_SCHEMAS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_violations(star: Star, name: str, stored: Star | None = None, last_keys: Mapping[str, int] = {}) -> DataFrame:
    """``constraint_violations`` of one table."""
    df = getattr(star, name)
    unique = [_repeated(df, name, cols, stored, last_keys) for cols in UNIQUE[name]]
    rules = {f"not_null:{c}": f"count_if({c} IS NULL)" for c in NOT_NULL[name]}
    rules |= {f"positive:{c}": f"count_if({c} <= 0)" for c in POSITIVE.get(name, ())}
    rules |= {f"allowed:{c}": f"count_if({c} NOT IN {allowed})" for c, allowed in ALLOWED.get(name, ())}
    for key, dim in FOREIGN_KEYS if name.startswith("fact_") else ():
        rows = getattr(star, dim).unionByName(getattr(stored, dim)) if stored else getattr(star, dim)
        df = df.join(rows.selectExpr(key, f"true AS __known_{key}").distinct(), key, "left")
        rules[f"foreign_key:{key}"] = f"count_if({key} IS NOT NULL AND __known_{key} IS NULL)"
    wide = df.selectExpr(*[f"{count} AS `{rule}`" for rule, count in rules.items()])
    return (reduce(DataFrame.unionByName, unique, wide.unpivot([], [f"`{rule}`" for rule in rules], "rule", "violations"))
            .select(F.lit(name).alias("table_name"), "rule", "violations"))


def _repeated(df: DataFrame, name: str, cols: tuple[str, ...], stored: Star | None, last_keys: Mapping[str, int]) -> DataFrame:
    """The violations of one uniqueness rule: rows beyond the first of each value, and rows whose value is stored.

    Only the rule's columns are dealt, by value, and sorted there. Nearly every value is a new one, so
    hash tables of distinct values would be larger than the rows and outgrow a task's memory."""
    rows, known = df.select(*cols).dropna(), "false"
    if cols == (SURROGATE_KEYS[name],) and name in last_keys:
        known = f"{cols[0]} <= {last_keys[name]}"
    elif stored:
        rows, known = rows.join(getattr(stored, name).selectExpr(*cols, "true AS __stored").distinct(), list(cols), "left"), "__stored"
    place = F.row_number().over(Window.partitionBy(*cols).orderBy(*cols))
    return rows.withColumn("__place", place).selectExpr(
        f"'unique:{','.join(cols)}' AS rule", f"count_if(__place > 1) + count_if({known}) AS violations")


def orphan_codes(master: DataFrame, cleaned: dict[str, CleanedFeed]) -> DataFrame:
    """Fund codes in the clean feeds that the master does not know, with the
    number of clean rows holding each. Rows are counted per code map-side
    before the anti join."""
    parts = []
    for name, feed in cleaned.items():
        per_code = (feed.clean().groupBy("amfi_code").agg(F.count(F.lit(1)).alias("num_rows")))
        parts.append(per_code.join(master.select("amfi_code"), "amfi_code", "left_anti")
                     .select(F.lit(name).alias("dataset"), "amfi_code", "num_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
