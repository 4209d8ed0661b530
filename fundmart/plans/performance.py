"""Analytics over the clean monthly performance feed.

The feed has one row per fund and month, so per-fund windows are bounded
by the months of the span; category groupings are aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmart.functions import exact
from fundmart.operators import asof_join, latest_per_key
from fundmart.schemas import AUM_SCALE


def _with_master(perf: DataFrame, master: DataFrame, *cols: str) -> DataFrame:
    return perf.join(master.select("amfi_code", *cols), "amfi_code", "left")


def fund_house_aum_share(perf: DataFrame, master: DataFrame) -> DataFrame:
    """Each fund house's share of AUM on the latest period of the feed."""
    latest = perf.select(F.max("period_end_date")).scalar()
    on_latest = perf.where(F.col("period_end_date") == latest)
    per_house = _with_master(on_latest, master, "fund_house").groupBy("fund_house").agg(
        F.sum(exact("aum_cr", AUM_SCALE)).alias("t"), F.count(F.lit(1)).alias("num_funds"))
    total = F.sum("t").over(Window.partitionBy())
    return per_house.select(
        "fund_house", F.col("t").cast("double").alias("total_aum_cr"), "num_funds",
        (F.col("t").cast("double") * F.lit(100.0) / total.cast("double")).alias("share_pct"))


def category_monthly_aum(perf: DataFrame, master: DataFrame) -> DataFrame:
    """AUM, fund count and mean expense ratio per category and period."""
    return _with_master(perf, master, "category").groupBy("category", "period_end_date").agg(
        F.sum(exact("aum_cr", AUM_SCALE)).cast("double").alias("total_aum_cr"),
        F.count(F.lit(1)).alias("num_funds"),
        (F.sum(exact("expense_ratio_pct", 6)).cast("double") / F.count("expense_ratio_pct"))
        .alias("avg_expense_ratio"))


def performance_flag_summary(perf: DataFrame) -> DataFrame:
    """Rows and quality flags per reporting period."""
    either = F.col("is_return_anomaly") | F.col("is_expense_ratio_out_of_range")
    return perf.groupBy("period_end_date").agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.count_if("is_return_anomaly").alias("return_anomalies"),
        F.count_if("is_expense_ratio_out_of_range").alias("expense_flags"),
        (F.count_if(either) * F.lit(100.0) / F.count(F.lit(1))).alias("pct_flagged"))


def category_return_rank(perf: DataFrame, master: DataFrame) -> DataFrame:
    """Rank of each fund's own latest one-year return within its category;
    ties share a rank and the next rank skips."""
    latest = latest_per_key(perf.select("amfi_code", "period_end_date", "returns_1y_pct"),
                            ["amfi_code"], "period_end_date")
    named = _with_master(latest, master, "category")
    w = Window.partitionBy("category").orderBy(F.col("returns_1y_pct").desc())
    return named.select(
        "amfi_code", "category", "returns_1y_pct",
        F.rank().over(w).cast("int").alias("rank"),
        F.count(F.lit(1)).over(Window.partitionBy("category")).alias("num_funds"))


def aum_month_over_month_growth(perf: DataFrame) -> DataFrame:
    """Change of each fund's AUM against its previous reported period."""
    prev = F.lag("aum_cr").over(Window.partitionBy("amfi_code").orderBy("period_end_date"))
    return perf.select("amfi_code", "period_end_date", "aum_cr", prev.alias("prev_aum_cr")).withColumn(
        "growth_pct",
        F.try_divide((F.col("aum_cr") - F.col("prev_aum_cr")) * F.lit(100.0), F.col("prev_aum_cr")))


def aum_forecast_next_month(perf: DataFrame, min_rows: int = 6) -> DataFrame:
    """Linear-trend forecast of each fund's AUM for the month after its last
    report, from a least-squares line over month numbers."""
    m = (F.year("period_end_date") * 12 + F.month("period_end_date")).cast("double")
    agg = perf.select("amfi_code", "period_end_date", m.alias("m"), "aum_cr").groupBy("amfi_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("aum_cr", "m").alias("slope_per_month"),
        F.regr_intercept("aum_cr", "m").alias("a"),
        F.max("period_end_date").alias("last"))
    nxt = F.trunc(F.add_months("last", 1), "month")
    m_next = (F.year(nxt) * 12 + F.month(nxt)).cast("double")
    return agg.where(F.col("n") >= min_rows).select(
        "amfi_code", "n", "slope_per_month", nxt.alias("forecast_month"),
        (F.col("a") + F.col("slope_per_month") * m_next).alias("forecast_aum_cr"))


def _year_earlier(col: str):
    """The same calendar day one year earlier; 29 February maps to 28 February."""
    return F.add_months(F.col(col), -12)


def reported_vs_nav_return_gap(perf: DataFrame, nav: DataFrame) -> DataFrame:
    """Reported one-year return against the return implied by the fund's own
    prices as of the period date and as of one year earlier."""
    base = perf.select("amfi_code", "period_end_date", "returns_1y_pct",
                       _year_earlier("period_end_date").alias("start_date"))
    prices = nav.select("amfi_code", "nav_date", "nav")
    with_end = asof_join(base, prices, "amfi_code", "period_end_date", "nav_date", ["nav"])
    with_end = with_end.withColumnRenamed("nav", "nav_end").drop("asof_date")
    both = asof_join(with_end, prices, "amfi_code", "start_date", "nav_date", ["nav"])
    both = both.withColumnRenamed("nav", "nav_start")
    implied = (F.col("nav_end") - F.col("nav_start")) * F.lit(100.0) / F.col("nav_start")
    return both.select(
        "amfi_code", "period_end_date", "returns_1y_pct", implied.alias("nav_return_1y_pct"),
    ).withColumn("gap_pct", F.col("returns_1y_pct") - F.col("nav_return_1y_pct"))
