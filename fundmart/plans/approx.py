"""Approximate and sampled answers with stated error bounds.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna sketch
of ``percentile_approx``; both are mergeable, so each task builds a small
sketch and only sketches cross the shuffle. Heavy hitters use exact counts
per fund, which partial aggregation already reduces to one row per fund
and task, so the answer is within any error bound at the cost of a count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmart.functions import exact
from fundmart.schemas import AMOUNT_SCALE


def approx_distinct_investors_by_fund(txn: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct investors per fund (relative standard error ``rsd``)."""
    return txn.groupBy("amfi_code").agg(
        F.approx_count_distinct("investor_id", rsd).alias("approx_investors"))


def approx_amount_quantiles_by_type(txn: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per type; the rank
    error is at most 1/``accuracy`` of the group's rows."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    agg = txn.groupBy("transaction_type").agg(F.count(F.lit(1)).alias("num_txns"), q.alias("q"))
    return agg.select("transaction_type", "num_txns", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_heavy_hitter_funds(txn: DataFrame, share: float = 0.01) -> DataFrame:
    """Funds carrying at least ``share`` of all rows, with their row counts.
    The share is taken against the total of the per-fund counts, a window
    over one row per fund."""
    per_fund = txn.groupBy("amfi_code").agg(F.count(F.lit(1)).alias("approx_txns"))
    total = F.sum("approx_txns").over(Window.partitionBy())
    return (per_fund.withColumn("__total", total)
            .where(F.col("approx_txns") >= F.col("__total") * F.lit(share))
            .drop("__total"))


def approx_median_nav_by_category_month(nav: DataFrame, master: DataFrame,
                                        accuracy: int = 10000) -> DataFrame:
    """Approximate median NAV per fund category and calendar month."""
    named = nav.join(master.select("amfi_code", "category"), "amfi_code", "left")
    return named.groupBy("category", F.year("nav_date").cast("int").alias("year"),
                         F.month("nav_date").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.percentile_approx("nav", 0.5, accuracy).alias("approx_median_nav"))


def in_sample(key: str, fraction: float, seed: int) -> Column:
    """Whether a row is drawn, independently and with probability ``fraction``.

    The draw is a hash of the row's key and the seed, not a per-partition
    random stream, so the sample is the same however the data is split and
    a recomputed task after an executor loss keeps the same rows."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    u = (F.abs(h % F.lit(1 << 40)).cast("double")) / float(1 << 40)
    return u < fraction


def sampled_sip_total_estimate(txn: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Yearly SIP total estimated from a Bernoulli sample of clean SIP rows."""
    sip = txn.where(F.col("transaction_type") == "SIP")
    drawn = in_sample("transaction_id", fraction, seed)
    agg = sip.groupBy(F.year("transaction_date").cast("int").alias("year")).agg(
        F.count_if(drawn).alias("sample_rows"),
        F.coalesce(F.sum(F.when(drawn, exact("amount", AMOUNT_SCALE))), F.lit(0)).alias("s"))
    return agg.select("year", "sample_rows",
                      (F.col("s").cast("double") / F.lit(fraction)).alias("estimated_total"))
