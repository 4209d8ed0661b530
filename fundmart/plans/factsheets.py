"""Fund reports that bring prices, money flows and reported figures together.

Each feed is reduced to one row per fund and day or month before the feeds meet,
so a fund with many transactions weighs no more than any other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmart.functions import exact, exact_units, round_ratio
from fundmart.plans.navs import month_end_nav_snapshot, monthly_fund_returns
from fundmart.schemas import AMOUNT_SCALE, NAV_SCALE, REDEMPTION_TYPE

RUPEES_PER_CRORE = 10_000_000


def _net_flow() -> Column:
    """Purchases minus redemptions, summed exactly."""
    money = exact("amount", AMOUNT_SCALE)
    return F.sum(F.when(F.col("transaction_type") == REDEMPTION_TYPE, -money).otherwise(money))


def fund_flow_attribution(perf: DataFrame, nav: DataFrame, txn: DataFrame) -> DataFrame:
    """Each fund's change in AUM since its previous report, split into investors'
    net flows, market movement and the rest.

    Flows, prices and reports form one daily series per fund. The total flow and the
    latest price up to each report are running windows over it, and neighbouring
    reports are then compared."""
    reported = perf.select("amfi_code", F.col("period_end_date").alias("day"), "aum_cr",
                           F.lit(True).alias("is_report"))
    prices = nav.select("amfi_code", F.col("nav_date").alias("day"), "nav")
    flows = txn.groupBy("amfi_code", F.col("transaction_date").alias("day")).agg(
        _net_flow().alias("flow"))
    days = (reported.unionByName(prices, allowMissingColumns=True)
            .unionByName(flows, allowMissingColumns=True)
            .repartition("amfi_code")
            .groupBy("amfi_code", "day")
            .agg(F.max("aum_cr").alias("aum_cr"), F.max("nav").alias("nav"), F.max("flow").alias("flow"),
                 F.max("is_report").alias("is_report")))
    in_order = Window.partitionBy("amfi_code").orderBy("day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reports = days.select(
        "amfi_code", "day", "aum_cr", "is_report",
        F.last("nav", ignorenulls=True).over(so_far).alias("nav"),
        F.coalesce(F.sum("flow").over(so_far), F.lit(0)).alias("flow")).where("is_report")
    pairs = reports.select(
        "*", *[F.lag(c).over(in_order).alias(f"prev_{c}") for c in ("day", "aum_cr", "nav", "flow")])
    growth = (F.col("nav") - F.col("prev_nav")) / F.col("prev_nav")
    return pairs.where(F.col("prev_day").isNotNull()).select(
        "amfi_code", F.col("day").alias("period_end_date"), F.col("prev_day").alias("prev_period_end_date"),
        (F.col("aum_cr") - F.col("prev_aum_cr")).alias("aum_change_cr"),
        ((F.col("flow") - F.col("prev_flow")).cast("double") / RUPEES_PER_CRORE).alias("net_flow_cr"),
        (F.col("prev_aum_cr") * growth).alias("market_cr"),
    ).withColumn("unexplained_cr", F.col("aum_change_cr") - F.col("net_flow_cr") - F.col("market_cr"))


def fund_monthly_factsheet(master: DataFrame, nav: DataFrame, txn: DataFrame,
                           perf: DataFrame) -> DataFrame:
    """Price, return, assets, cost, net flow and investors per fund and month,
    for every month in which the fund appears in any feed."""
    def month_of(date: str) -> list[Column]:
        return [F.year(date).cast("int").alias("year"), F.month(date).cast("int").alias("month")]

    key = ["amfi_code", "year", "month"]
    averages = nav.groupBy("amfi_code", *month_of("nav_date")).agg(
        round_ratio(F.sum(exact_units("nav", NAV_SCALE)), F.count("nav") * F.lit(10 ** NAV_SCALE), 2)
        .alias("avg_nav"))
    closing = monthly_fund_returns(month_end_nav_snapshot(nav)).select(
        *key, F.col("nav").alias("month_end_nav"), "monthly_return_pct")
    reported = perf.groupBy("amfi_code", *month_of("period_end_date")).agg(
        F.max_by(F.struct("aum_cr", "returns_1y_pct", "expense_ratio_pct"), "period_end_date")
        .alias("r")).select(*key, "r.*")
    money = txn.groupBy("amfi_code", *month_of("transaction_date")).agg(
        _net_flow().cast("double").alias("net_flow"),
        F.count_distinct("investor_id").alias("num_investors"))
    months = (averages.join(closing, key, "full").join(reported, key, "full").join(money, key, "full")
              .fillna(0, subset=["net_flow", "num_investors"]))
    names = master.select("amfi_code", "scheme_name", "fund_house", "category")
    return months.join(names, "amfi_code", "left").select(
        *key, "scheme_name", "fund_house", "category", "avg_nav", "month_end_nav",
        "monthly_return_pct", "aum_cr", "returns_1y_pct", "expense_ratio_pct", "net_flow",
        "num_investors")
