"""Money-flow and investor analytics over clean transactions.

Every aggregate here is keyed by fund, investor, state or month. A hot key
(a flagship fund or an account present everywhere) is combined map-side by
Spark's partial aggregation before the shuffle, so no task receives its raw
rows; conditional sums replace pivots, so each report is one aggregate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmart.functions import exact, utc_date
from fundmart.operators import assign_dense_keys
from fundmart.plans.cleaning import validate_transactions
from fundmart.schemas import AMOUNT_SCALE, PURCHASE_TYPES, REDEMPTION_TYPE
from fundmart.storage import stored_copy

_TYPE_COLUMNS = (("SIP", "sip"), ("Lumpsum", "lumpsum"), ("Redemption", "redemption"))


def _money(cond: Column) -> Column:
    """Exact sum of ``amount`` over rows meeting ``cond``; 0 when none."""
    return F.coalesce(F.sum(F.when(cond, exact("amount", AMOUNT_SCALE))),
                      F.lit(0).cast("decimal(38,2)"))


def _is_purchase() -> Column:
    return F.col("transaction_type").isin(*PURCHASE_TYPES)


def _is_redemption() -> Column:
    return F.col("transaction_type") == REDEMPTION_TYPE


def _ym(col: str = "transaction_date") -> list[Column]:
    return [F.year(col).cast("int").alias("year"), F.month(col).cast("int").alias("month")]


def monthly_net_flows_by_fund(txn: DataFrame) -> DataFrame:
    """Inflows (SIP and lump sum), outflows (redemptions) and net flow per
    fund and month."""
    agg = txn.groupBy("amfi_code", *_ym()).agg(
        _money(_is_purchase()).alias("inflow"),
        _money(_is_redemption()).alias("outflow"),
        F.count(F.lit(1)).alias("num_txns"))
    return agg.select(
        "amfi_code", "year", "month",
        F.col("inflow").cast("double").alias("inflow"),
        F.col("outflow").cast("double").alias("outflow"),
        (F.col("inflow") - F.col("outflow")).cast("double").alias("net_flow"),
        "num_txns")


def investor_activity_summary(txn: DataFrame) -> DataFrame:
    """One profile row per investor."""
    sip_month = F.when(F.col("transaction_type") == "SIP",
                       F.year("transaction_date") * 12 + F.month("transaction_date"))
    agg = txn.groupBy("investor_id").agg(
        F.count(F.lit(1)).alias("num_txns"),
        F.count_distinct("amfi_code").alias("num_funds"),
        _money(_is_purchase()).alias("total_invested"),
        _money(_is_redemption()).alias("total_redeemed"),
        F.min("transaction_date").alias("first_txn_date"),
        F.max("transaction_date").alias("last_txn_date"),
        F.count_distinct(sip_month).alias("sip_months"))
    return agg.select(
        "investor_id", "num_txns", "num_funds",
        F.col("total_invested").cast("double").alias("total_invested"),
        F.col("total_redeemed").cast("double").alias("total_redeemed"),
        "first_txn_date", "last_txn_date", "sip_months")


def sip_cohort_retention(txn: DataFrame) -> DataFrame:
    """SIP retention by cohort month of each investor's first SIP.

    Rows are first reduced to distinct (investor, month) pairs, which bounds
    every investor by the number of months. The offset grid is built per
    cohort from the last SIP month, so offsets without activity show 0."""
    sip = txn.where(F.col("transaction_type") == "SIP")
    active = (sip.select("investor_id",
                         (F.year("transaction_date") * 12 + F.month("transaction_date") - 1)
                         .alias("m"))
              .distinct())
    cohort_of = active.groupBy("investor_id").agg(F.min("m").alias("c"))
    activity = (active.join(cohort_of, "investor_id")
                .groupBy("c", (F.col("m") - F.col("c")).alias("k"))
                .agg(F.count(F.lit(1)).alias("active_investors")))
    sizes = cohort_of.groupBy("c").agg(F.count(F.lit(1)).alias("cohort_size"))
    last_month = active.select(F.max("m")).scalar()
    grid = sizes.select("c", "cohort_size",
                        F.explode(F.sequence(F.lit(0), last_month - F.col("c"))).alias("k"))
    out = grid.join(activity, ["c", "k"], "left").fillna(0, subset=["active_investors"])
    cohort_month = F.make_date((F.col("c") / 12).cast("int"), (F.col("c") % 12 + 1).cast("int"),
                               F.lit(1))
    return out.select(
        cohort_month.alias("cohort_month"),
        F.col("k").cast("int").alias("month_offset"),
        "cohort_size",
        F.col("active_investors").cast("long").alias("active_investors"),
        (F.col("active_investors") * F.lit(100.0) / F.col("cohort_size")).alias("retention_pct"))


def top_investors_by_invested_amount(txn: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` investors with the largest SIP plus lump-sum total, ties by
    investor id; the ranking runs on the ``k`` rows kept by the top-k."""
    agg = txn.groupBy("investor_id").agg(
        F.sum(F.when(_is_purchase(), exact("amount", AMOUNT_SCALE))).alias("invested"),
        F.count(F.lit(1)).alias("num_txns"))
    top = (agg.where(F.col("invested").isNotNull())
           .orderBy(F.col("invested").desc(), F.col("investor_id").asc()).limit(k))
    rank = F.row_number().over(Window.orderBy(F.col("invested").desc(), F.col("investor_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "investor_id",
                      F.col("invested").cast("double").alias("total_invested"), "num_txns")


def monthly_type_pivot(txn: DataFrame) -> DataFrame:
    """Per month, count and amount of each transaction type and the total."""
    aggs = []
    for value, prefix in _TYPE_COLUMNS:
        is_type = F.col("transaction_type") == value
        aggs += [F.count_if(is_type).alias(f"{prefix}_count"),
                 _money(is_type).cast("double").alias(f"{prefix}_amount")]
    return txn.groupBy(*_ym()).agg(*aggs, F.count(F.lit(1)).alias("total_count"))


def kyc_exposure_by_state(txn: DataFrame) -> DataFrame:
    """Money per state by KYC status, and the share not yet verified."""
    agg = txn.groupBy("state").agg(
        _money(F.col("kyc_status") == "Verified").alias("v"),
        _money(F.col("kyc_status") == "Pending").alias("p"),
        _money(F.col("kyc_status") == "Rejected").alias("r"))
    total = F.col("v") + F.col("p") + F.col("r")
    return agg.select(
        "state",
        F.col("v").cast("double").alias("verified_amount"),
        F.col("p").cast("double").alias("pending_amount"),
        F.col("r").cast("double").alias("rejected_amount"),
        F.try_divide((F.col("p") + F.col("r")).cast("double") * F.lit(100.0),
                     total.cast("double")).alias("non_verified_pct"))


VERSION_COLUMNS = ("investor_id", "amfi_code", "transaction_type", "amount",
                   "transaction_date", "kyc_status", "state")


def duplicate_transaction_report(raw: DataFrame) -> DataFrame:
    """Transaction ids on more than one raw line, with their versions.

    One hash exchange on the id serves both aggregation levels: versions
    are counted within each id's partition, so no second shuffle is needed."""
    by_id = raw.repartition("transaction_id")
    per_version = by_id.groupBy("transaction_id", *VERSION_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("line_no").alias("lo"), F.max("line_no").alias("hi"),
        F.min("received_at").alias("rlo"), F.max("received_at").alias("rhi"))
    per_id = per_version.groupBy("transaction_id").agg(
        F.sum("n").alias("occurrences"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.min("lo").alias("first_line_no"), F.max("hi").alias("last_line_no"),
        F.min("rlo").alias("first_received_at"), F.max("rhi").alias("last_received_at"))
    return per_id.where(F.col("occurrences") > 1)


def arrival_delay_days(received_at: str = "received_at", trade_date: str = "transaction_date") -> Column:
    """Days from the trade date to the UTC date on which the row arrived."""
    return F.datediff(utc_date(received_at), F.col(trade_date))


def late_arrival_report(txn_with_arrival: DataFrame, late_after_days: int = 4) -> DataFrame:
    """Per trade month: clean transactions, those that arrived at or after
    00:00 UTC ``late_after_days`` days after the trade date, and the worst
    delay."""
    delay = arrival_delay_days()
    return (txn_with_arrival.withColumn("__delay", delay)
            .groupBy(*_ym())
            .agg(F.count(F.lit(1)).alias("num_txns"),
                 F.count_if(F.col("__delay") >= late_after_days).alias("late_txns"),
                 F.max("__delay").cast("int").alias("max_delay_days")))


def redemption_ratio_by_fund(txn: DataFrame) -> DataFrame:
    """Redemptions against purchases per fund, with distinct investors."""
    agg = txn.groupBy("amfi_code").agg(
        _money(_is_purchase()).alias("i"),
        _money(_is_redemption()).alias("o"),
        F.count_distinct("investor_id").alias("num_investors"))
    return agg.select(
        "amfi_code",
        F.col("i").cast("double").alias("inflow"),
        F.col("o").cast("double").alias("outflow"),
        F.when(F.col("i") != 0, F.col("o").cast("double") / F.col("i").cast("double"))
        .alias("redemption_ratio"),
        "num_investors")


# The same report as a DuckDB statement over the raw feed as a view, used to test it.
DUPLICATE_TRANSACTION_REPORT_SQL = """
WITH versions AS (
    SELECT transaction_id, count(*) AS n, min(line_no) AS lo, max(line_no) AS hi,
           min(received_at) AS rlo, max(received_at) AS rhi
    FROM investor_transactions
    GROUP BY transaction_id, investor_id, amfi_code, transaction_type, amount,
             transaction_date, kyc_status, state
)
SELECT transaction_id, sum(n)::BIGINT AS occurrences, count(*)::BIGINT AS distinct_versions,
       min(lo) AS first_line_no, max(hi) AS last_line_no,
       min(rlo) AS first_received_at, max(rhi) AS last_received_at
FROM versions
GROUP BY transaction_id
HAVING sum(n) > 1
"""


def investor_sip_streaks(txn: DataFrame) -> DataFrame:
    """Each investor's longest run of consecutive months with a SIP, the latest
    of equally long ones.

    Rows are first reduced to distinct months per investor. Within a run the
    month number minus its rank stays the same, so runs are plain groups."""
    months = (txn.where(F.col("transaction_type") == "SIP")
              .select("investor_id", (F.year("transaction_date") * 12
                                      + F.month("transaction_date") - 1).alias("m"))
              .distinct())
    rank = F.row_number().over(Window.partitionBy("investor_id").orderBy("m"))
    runs = months.withColumn("run", F.col("m") - rank).groupBy("investor_id", "run").agg(
        F.count(F.lit(1)).cast("int").alias("length"), F.max("m").alias("last"))
    best = runs.groupBy("investor_id").agg(F.max(F.struct("length", "last")).alias("b"))

    def first_day(m: Column) -> Column:
        return F.make_date(F.floor(m / 12).cast("int"), (m % 12 + 1).cast("int"), F.lit(1))

    return best.select(
        "investor_id", F.col("b.length").alias("longest_streak_months"),
        first_day(F.col("b.last") - F.col("b.length") + 1).alias("streak_start"),
        first_day(F.col("b.last")).alias("streak_end"))


def state_fund_house_penetration(txn: DataFrame, master: DataFrame) -> DataFrame:
    """Distinct investors per state and fund house, and their share of all
    investors of the state.

    Each investor of a state becomes one row with the set of their fund houses
    (few, however often they trade). An extra null entry in the set counts the
    investor once for the state as a whole."""
    funds = txn.select("state", "investor_id", "amfi_code").distinct()
    investors = (funds.join(master.select("amfi_code", "fund_house"), "amfi_code", "left")
                 .groupBy("state", "investor_id")
                 .agg(F.collect_set(F.struct("fund_house")).alias("houses")))
    counted = (investors.select("state", F.explode(F.array_append("houses", F.lit(None))).alias("house"))
               .groupBy("state", "house").agg(F.count(F.lit(1)).alias("num_investors")))
    whole_state = F.max(F.when(F.col("house").isNull(), F.col("num_investors"))).over(
        Window.partitionBy("state"))
    return (counted.withColumn("state_investors", whole_state).where(F.col("house").isNotNull())
            .select("state", F.col("house.fund_house").alias("fund_house"), "num_investors",
                    "state_investors",
                    (F.col("num_investors") * F.lit(100.0) / F.col("state_investors"))
                    .alias("penetration_pct")))


def month_close_revisions(raw: DataFrame) -> DataFrame:
    """Each month's net flow as it was known at every later month close.

    ``raw`` is the uncleaned feed. Of a transaction's valid rows, the first in file order
    counts, so a row is in force from the close after it arrived until the close at which an
    earlier line had arrived too. Each row thus adds its amount at one close and may take it
    back at another; running totals over the closes give what was known. The windows over
    closes see one row per month and close."""
    arrived = F.add_months(F.trunc(utc_date("received_at"), "month"), 1)
    earlier_lines = Window.partitionBy("transaction_id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    amount = exact("amount", AMOUNT_SCALE)
    rows = (validate_transactions(raw).where("__survives")
            .select("transaction_id", "line_no", F.trunc("__date", "month").alias("flow_month"), arrived.alias("since"),
                    F.when(F.col("__type").isin(*PURCHASE_TYPES), amount).otherwise(-amount).alias("flow"))
            .withColumn("until", F.min("since").over(earlier_lines))
            .where(F.col("until").isNull() | (F.col("since") < F.col("until"))))
    first_close = F.add_months("flow_month", 1)
    change = lambda close, sign: F.struct(F.greatest(close, first_close).alias("close_date"), F.lit(sign).alias("txns"),
                                          (F.col("flow") * sign).alias("flow"))
    changes = (rows.select("flow_month", F.col("until").isNull().alias("stays"),
                           F.explode(F.array(change(F.col("since"), 1), change(F.col("until"), -1))).alias("c"))
               # A row that is never replaced takes nothing back.
               .where(~F.col("stays") | (F.col("c.txns") > 0))
               .groupBy("flow_month", "c.close_date")
               .agg(F.sum("c.txns").alias("txns"), F.sum("c.flow").alias("flow"), F.max("stays").alias("stays")))
    last_close = raw.select(F.max(arrived)).scalar()
    closes = (changes.groupBy("flow_month").agg(F.max("stays").alias("stays")).where("stays")
              .where(first_close <= last_close)
              .select("flow_month", F.explode(F.sequence(first_close, last_close, F.expr("interval 1 month"))).alias("close_date")))
    by_close = Window.partitionBy("flow_month").orderBy("close_date")
    so_far = by_close.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = closes.join(changes.drop("stays"), ["flow_month", "close_date"], "left").select(
        "flow_month", "close_date", F.coalesce(F.sum("txns").over(so_far), F.lit(0)).cast("long").alias("num_txns"),
        F.coalesce(F.sum("flow").over(so_far), F.lit(0)).alias("net"))
    return known.select("flow_month", "close_date", "num_txns", F.col("net").cast("double").alias("net_flow"),
                        (F.col("net") - F.lag("net").over(by_close)).cast("double").alias("revision"))


def fund_baskets(txn: DataFrame) -> DataFrame:
    """``funds, investors``: every set of funds that investors bought, and how many bought just that set."""
    return (txn.where(_is_purchase()).groupBy("investor_id")
            .agg(F.sort_array(F.collect_set("amfi_code")).alias("funds"))
            .groupBy("funds").agg(F.count(F.lit(1)).alias("investors")))


def _common_buyers(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count, for one fund, the investors who also hold each fund in the lists of ``others``.

    Lists come a batch at a time, so only one number a fund is held."""
    one, counts = None, np.zeros(0, np.int64)
    for batch in rows:
        others = batch["others"]
        found = np.bincount(others.flatten(), np.repeat(batch["investors"], pc.list_value_length(others))).astype(np.int64)
        if len(found) > len(counts):
            found, counts = counts, found
        counts[:len(found)] += found
        one = batch["one"][0].as_py() if batch.num_rows else one
    other = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(other), one, np.int64)), pa.array(other), pa.array(counts[other])],
                                     names=["one", "other", "common"])


def funds_held_together(baskets: DataFrame, least_common: int = 10) -> DataFrame:
    """Pairs of funds with at least ``least_common`` common buyers, from stored ``fund_baskets``.

    Investors with equal baskets are counted together, so the many who hold one or a few popular
    funds cost one row. The few investors with the largest baskets, fewer than ``least_common``,
    make no pair on their own. Their baskets are not spread out into pairs but kept as one bit a
    fund and investor, and are added to the pairs that others hold.

    For all others, each fund gets the rest of every basket it is in, and counts the funds there.
    Baskets begin with their rarest fund, so that a fund in most baskets gets short rests."""
    investors = F.sum("investors")
    everyone = baskets.select(investors).scalar()
    sizes = baskets.groupBy(F.size("funds").alias("size")).agg(investors.alias("n")).orderBy(F.desc("size")).limit(least_common)
    # At most as many rows as common buyers are asked for.
    reached = sizes.withColumn("upto", F.sum("n").over(Window.orderBy(F.desc("size"))))
    usual = F.coalesce(reached.where(F.col("upto") >= least_common).select(F.max("size")).scalar(), F.lit(0))

    largest = (baskets.where(F.size("funds") > usual)
               .select("funds", F.explode(F.sequence(F.lit(1), F.col("investors"))).alias("copy"))
               .withColumn("bit", F.row_number().over(Window.orderBy("funds", "copy")) - 1)
               .select(F.explode("funds").alias("fund"), F.expr("shiftleft(1L, bit)").alias("bit"))
               .groupBy("fund").agg(F.sum("bit").alias("largest")))
    buyers = baskets.select(F.explode("funds").alias("fund"), "investors").groupBy("fund").agg(investors.alias("buyers"))
    funds = stored_copy(assign_dense_keys(buyers, "number", ["buyers", "fund"]).join(largest, "fund", "left")
                        .fillna(0, ["largest"]), "funds_by_buyers")

    # Joins with the list of funds, a few numbers for each, leave baskets and pairs where they are.
    numbered = (baskets.where(F.size("funds") <= usual).withColumn("basket", F.monotonically_increasing_id())
                .select("basket", "investors", F.explode("funds").alias("fund"))
                .join(F.broadcast(funds.select("fund", F.col("number").cast("int"))), "fund")
                .groupBy("basket", "investors").agg(F.sort_array(F.collect_list("number")).alias("funds")))
    rest = F.slice("funds", F.col("at") + 2, F.size("funds"))
    pairs = (numbered.select("funds", "investors", F.posexplode("funds").alias("at", "one"))
             .select("one", rest.alias("others"), "investors").where(F.size("others") > 0)
             .groupBy("one").applyInArrow(_common_buyers, "one long, other long, common long"))
    for side in ("one", "other"):
        pairs = pairs.join(F.broadcast(funds.select(F.col("number").alias(side), F.struct("fund", "buyers", "largest").alias(f"{side}_fund"))), side)
    common = F.col("common") + F.bit_count(F.col("one_fund.largest").bitwiseAND(F.col("other_fund.largest")))
    pairs = (pairs.select(F.least("one_fund", "other_fund").alias("a"), F.greatest("one_fund", "other_fund").alias("b"), common.alias("common_buyers"))
             .where(F.col("common_buyers") >= least_common))
    common, a, b = F.col("common_buyers"), F.col("a.buyers").cast("double"), F.col("b.buyers").cast("double")
    return pairs.select(F.col("a.fund").alias("amfi_code_a"), F.col("b.fund").alias("amfi_code_b"), "common_buyers",
                        (common * 100.0 / a).alias("pct_of_a"), (common * 100.0 / b).alias("pct_of_b"), (common * everyone / (a * b)).alias("lift"))
