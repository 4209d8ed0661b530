"""The ten warehouse reports, over the star tables.

Reports read facts by ``fund_key`` and ``date_key``; calendar parts come from
the date key (``yyyymmdd``) itself, which equals the date dimension's
attributes, so no report joins the date dimension. Facts are aggregated per
fund before the fund dimension is joined, so the join sees one row per fund
rather than every fact row, and hot funds are combined map-side.

Money and NAV sums are exact decimals, and rounded values are rounded from
the exact quotient (halves away from zero), so results do not depend on how
rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmart.functions import exact, exact_units, round_ratio
from fundmart.operators import latest_per_key
from fundmart.schemas import AMOUNT_SCALE, AUM_SCALE, NAV_SCALE, RETURN_SCALE


def _year(key: str = "date_key"):
    return (F.col(key) / 10000).cast("int")


def _month(key: str = "date_key"):
    return ((F.col(key) / 100).cast("int") % 100).cast("int")


def _key_date(key: str = "date_key"):
    return F.to_date(F.col(key).cast("string"), "yyyyMMdd")


def top_funds_by_latest_aum(fact_aum: DataFrame, dim_fund: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest AUMs on the latest date of the whole fact, ties by
    smaller ``fund_key``. Funds without a row on that date are left out."""
    latest = fact_aum.select(F.max("date_key")).scalar()
    on_latest = fact_aum.where(F.col("date_key") == latest)
    top = on_latest.orderBy(F.col("aum_cr").desc(), F.col("fund_key").asc()).limit(k)
    return (top.join(dim_fund.select("fund_key", "scheme_name", "fund_house"), "fund_key")
            .orderBy(F.col("aum_cr").desc(), F.col("fund_key").asc())
            .select("scheme_name", "fund_house", "aum_cr", _key_date().alias("full_date")))


def monthly_avg_nav_by_scheme(fact_nav: DataFrame, dim_fund: DataFrame) -> DataFrame:
    """Mean NAV per scheme name and month, pooling funds that share a name."""
    per_fund = (fact_nav.groupBy("fund_key", _year().alias("year"), _month().alias("month"))
                .agg(F.sum(exact_units("nav", NAV_SCALE)).alias("s"), F.count(F.lit(1)).alias("n")))
    named = per_fund.join(dim_fund.select("fund_key", "scheme_name"), "fund_key")
    pooled = named.groupBy("scheme_name", "year", "month").agg(
        F.sum("s").alias("s"), F.sum("n").alias("n"))
    return (pooled.select(
        "scheme_name", "year", "month",
        round_ratio(F.col("s"), F.col("n") * F.lit(10 ** NAV_SCALE), 2).alias("avg_nav"))
        .orderBy("scheme_name", "year", "month"))


def sip_yoy_growth(fact_transactions: DataFrame) -> DataFrame:
    """Yearly SIP total with growth against the nearest earlier year present.

    The window over years runs on one row per year, after the aggregate."""
    yearly = (fact_transactions.where(F.col("transaction_type") == "SIP")
              .groupBy(_year().alias("year"))
              .agg(F.sum(exact("amount", AMOUNT_SCALE)).alias("total")))
    prev = F.lag("total").over(Window.orderBy("year"))
    with_prev = yearly.withColumn("prev", prev)
    cents = F.lit(10 ** AMOUNT_SCALE)
    growth = round_ratio((F.col("total") - F.col("prev")) * cents * F.lit(100),
                         F.col("prev") * cents, 2)
    return with_prev.select(
        "year",
        F.col("total").cast("double").alias("total_sip"),
        F.col("prev").cast("double").alias("prev_year_sip"),
        growth.alias("yoy_growth_pct"),
    ).orderBy("year")


def transactions_by_state(fact_transactions: DataFrame) -> DataFrame:
    """Count, total and mean amount per state as given, largest total first."""
    per_state = fact_transactions.groupBy("state").agg(
        F.count(F.lit(1)).alias("num_transactions"),
        F.sum(exact_units("amount", AMOUNT_SCALE)).alias("s"))
    cents = 10 ** AMOUNT_SCALE
    return (per_state.select(
        "state", "num_transactions",
        round_ratio(F.col("s"), F.lit(cents), 2).alias("total_amount"),
        round_ratio(F.col("s"), F.col("num_transactions") * F.lit(cents), 2).alias("avg_amount"),
        F.col("s").alias("__s"))
        .orderBy(F.col("__s").desc(), F.col("state").asc_nulls_first())
        .drop("__s"))


def low_expense_funds(fact_performance: DataFrame, dim_fund: DataFrame,
                      threshold: float = 1.0) -> DataFrame:
    """Funds whose own latest expense ratio is below ``threshold``."""
    latest = latest_per_key(fact_performance.select("fund_key", "date_key", "expense_ratio_pct"),
                            ["fund_key"], "date_key")
    kept = latest.where(F.col("expense_ratio_pct") < threshold)
    return (kept.join(dim_fund.select("fund_key", "scheme_name", "fund_house"), "fund_key")
            .orderBy(F.col("expense_ratio_pct").asc(), F.col("fund_key").asc())
            .select("scheme_name", "fund_house", "expense_ratio_pct", _key_date().alias("full_date")))


def top_funds_by_3y_return(fact_performance: DataFrame, dim_fund: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best three-year returns of each fund's own latest row."""
    latest = latest_per_key(fact_performance.select("fund_key", "date_key", "returns_3y_pct"),
                            ["fund_key"], "date_key")
    top = latest.orderBy(F.col("returns_3y_pct").desc(), F.col("fund_key").asc()).limit(k)
    return (top.join(dim_fund.select("fund_key", "scheme_name", "category"), "fund_key")
            .orderBy(F.col("returns_3y_pct").desc(), F.col("fund_key").asc())
            .select("scheme_name", "category", "returns_3y_pct"))


def transaction_mix(fact_transactions: DataFrame) -> DataFrame:
    """Share of transactions by type, by count and by value."""
    per_type = fact_transactions.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("num_txns"),
        F.sum(exact_units("amount", AMOUNT_SCALE)).alias("s"))
    everything = Window.partitionBy()
    cents = 10 ** AMOUNT_SCALE
    return (per_type.select(
        "transaction_type", "num_txns",
        round_ratio(F.col("num_txns") * F.lit(100), F.sum("num_txns").over(everything), 2)
        .alias("pct_of_txns"),
        round_ratio(F.col("s"), F.lit(cents), 2).alias("total_value"),
        round_ratio(F.col("s") * F.lit(100), F.sum("s").over(everything), 2).alias("pct_of_value"),
        F.col("s").alias("__s"))
        .orderBy(F.col("__s").desc()).drop("__s"))


def kyc_by_state(fact_transactions: DataFrame) -> DataFrame:
    """Transactions per state and KYC status."""
    return (fact_transactions.groupBy("state", "kyc_status")
            .agg(F.count(F.lit(1)).alias("num_investors_txns"))
            .orderBy(F.col("state").asc_nulls_first(), F.col("kyc_status").asc_nulls_first()))


def category_performance(fact_performance: DataFrame, dim_fund: DataFrame) -> DataFrame:
    """Mean one-year return, mean expense ratio and fund count per category.

    Facts are summed per fund first; each fund then contributes one row, so
    counting rows after the join counts distinct funds exactly."""
    per_fund = fact_performance.groupBy("fund_key").agg(
        F.sum(exact_units("returns_1y_pct", RETURN_SCALE)).alias("r"),
        F.count(F.lit(1)).alias("n"),
        F.sum(exact_units("expense_ratio_pct", RETURN_SCALE)).alias("e"),
        F.count("expense_ratio_pct").alias("ne"))
    named = per_fund.join(dim_fund.select("fund_key", "category"), "fund_key")
    per_cat = named.groupBy("category").agg(
        F.sum("r").alias("r"), F.sum("n").alias("n"), F.sum("e").alias("e"),
        F.sum("ne").alias("ne"), F.count(F.lit(1)).alias("num_funds"))
    scale = F.lit(10 ** RETURN_SCALE)
    avg_r = round_ratio(F.col("r"), F.col("n") * scale, 2)
    return (per_cat.select(
        "category",
        avg_r.alias("avg_1y_return"),
        round_ratio(F.col("e"), F.col("ne") * scale, 2).alias("avg_expense_ratio"),
        "num_funds",
        (F.col("r") / F.col("n")).alias("__r"))
        .orderBy(F.col("__r").desc(), F.col("category").asc_nulls_first()).drop("__r"))


def nav_growth(fact_nav: DataFrame, dim_fund: DataFrame) -> DataFrame:
    """Growth from each fund's first to its last NAV.

    ``min_by`` and ``max_by`` take both ends in one hash aggregate, instead
    of two ranked copies joined together."""
    ends = fact_nav.groupBy("fund_key").agg(
        F.min_by("nav", "date_key").alias("start_nav"),
        F.max_by("nav", "date_key").alias("end_nav"))
    units = F.lit(10 ** NAV_SCALE)
    s = exact("start_nav", NAV_SCALE) * units
    e = exact("end_nav", NAV_SCALE) * units
    growth = round_ratio((e - s) * F.lit(100), s, 2)
    return (ends.join(dim_fund.select("fund_key", "scheme_name"), "fund_key")
            .select("scheme_name", "start_nav", "end_nav", growth.alias("pct_growth_over_period"),
                    "fund_key")
            .orderBy(F.col("pct_growth_over_period").desc(), F.col("fund_key").asc())
            .drop("fund_key"))


REPORTS = (
    "top_funds_by_latest_aum", "monthly_avg_nav_by_scheme", "sip_yoy_growth",
    "transactions_by_state", "low_expense_funds", "top_funds_by_3y_return",
    "transaction_mix", "kyc_by_state", "category_performance", "nav_growth",
)


def all_reports(star) -> dict[str, DataFrame]:
    """The ten reports over one star, keyed by name."""
    return {
        "top_funds_by_latest_aum": top_funds_by_latest_aum(star.fact_aum, star.dim_fund),
        "monthly_avg_nav_by_scheme": monthly_avg_nav_by_scheme(star.fact_nav, star.dim_fund),
        "sip_yoy_growth": sip_yoy_growth(star.fact_transactions),
        "transactions_by_state": transactions_by_state(star.fact_transactions),
        "low_expense_funds": low_expense_funds(star.fact_performance, star.dim_fund),
        "top_funds_by_3y_return": top_funds_by_3y_return(star.fact_performance, star.dim_fund),
        "transaction_mix": transaction_mix(star.fact_transactions),
        "kyc_by_state": kyc_by_state(star.fact_transactions),
        "category_performance": category_performance(star.fact_performance, star.dim_fund),
        "nav_growth": nav_growth(star.fact_nav, star.dim_fund),
    }
