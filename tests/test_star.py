import datetime as dt
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from fundmart.plans import cleaning, reports
from fundmart.plans.star import build_star, constraint_violations, table_violations
from fundmart.sources import load_feed, load_feeds


def _cleaned(feeds):
    return cleaning.clean_feeds(feeds)


def test_keys_are_dense_and_ordered(spark, small_dir):
    feeds = load_feeds(spark, small_dir)
    star = build_star(feeds["fund_master"], _cleaned(feeds))
    for table, key, order in (("dim_fund", "fund_key", None),
                              ("fact_transactions", "transaction_key", None),
                              ("fact_nav", "nav_key", None)):
        df = getattr(star, table)
        keys = sorted(r[0] for r in df.select(key).collect())
        assert keys == list(range(1, len(keys) + 1)), table
    nav = star.fact_nav.join(star.dim_fund.select("fund_key", "amfi_code"), "fund_key")
    ordered = [r["nav_key"] for r in nav.orderBy("amfi_code", "date_key").collect()]
    assert ordered == sorted(ordered)
    funds = [r["fund_key"] for r in feeds["fund_master"].join(star.dim_fund, "amfi_code")
             .orderBy("line_no").collect()]
    assert funds == sorted(funds)


def test_no_violations_on_the_feeds(spark, small_dir):
    feeds = load_feeds(spark, small_dir)
    star = build_star(feeds["fund_master"], _cleaned(feeds))
    rows = constraint_violations(star).collect()
    assert rows and all(r["violations"] == 0 for r in rows)
    assert len({(r["table_name"], r["rule"]) for r in rows}) == len(rows)


def test_repeated_values_are_counted_without_tables_of_distinct_ones(spark, small_dir):
    feeds = load_feeds(spark, small_dir)
    star = build_star(feeds["fund_master"], _cleaned(feeds))
    # Made-up repeats: three more copies of one transaction, and one whose id is missing.
    row = star.fact_transactions.where("transaction_key = 1")
    copies = row.unionByName(row).unionByName(row).unionByName(row.withColumns({"transaction_id": F.lit(None), "transaction_key": F.lit(-1)}))
    found = table_violations(replace(star, fact_transactions=star.fact_transactions.unionByName(copies)), "fact_transactions")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Aggregate\(keys=\[[^\]]*transaction_id", plan)
    assert {r.rule: r.violations for r in found.collect() if r.violations} == {
        "unique:transaction_key": 3, "unique:transaction_id": 3, "not_null:transaction_id": 1}


def _mini_star(spark, navs=(), aum=(), perf=(), txns=(), funds=None):
    funds = funds or [(1, "A"), (2, "B"), (3, "C"), (4, "D"), (5, "E"), (6, "F")]
    dim = spark.createDataFrame([(k, 100 + k, n, "H", "Cat", "Direct", None) for k, n in funds],
                                "fund_key long, amfi_code long, scheme_name string, fund_house string, "
                                "category string, plan_type string, launch_date string")
    fnav = spark.createDataFrame(list(navs) or [], "fund_key long, date_key int, nav double")
    faum = spark.createDataFrame(list(aum) or [], "fund_key long, date_key int, aum_cr double")
    fperf = spark.createDataFrame(list(perf) or [], "fund_key long, date_key int, returns_1y_pct double, "
                                  "returns_3y_pct double, expense_ratio_pct double")
    ftx = spark.createDataFrame(list(txns) or [], "date_key int, transaction_type string, amount double, "
                                "state string, kyc_status string")
    return dim, fnav, faum, fperf, ftx


def test_report_rules(spark):
    # A made-up miniature star: namesakes, a fund ending early, AUM ties.
    dim, fnav, faum, fperf, ftx = _mini_star(
        spark,
        funds=[(1, "Same"), (2, "Same"), (3, "C"), (4, "D"), (5, "E"), (6, "F"), (7, "G")],
        navs=[(1, 20240105, 10.0), (2, 20240110, 20.0)],
        aum=[(1, 20240101, 50.0)] + [(k, 20240201, 7.0) for k in range(2, 8)],
        perf=[(1, 20240101, 5.0, 9.0, 0.5), (1, 20240201, 5.0, 1.0, 1.0),
              (2, 20240101, 5.0, 8.0, 0.05)],
        txns=[(20240301, "SIP", 100.0, "X", "Verified"), (20260301, "SIP", 150.0, "x", "Verified"),
              (20260302, "Redemption", 1.005, None, "Pending")])
    assert [r["avg_nav"] for r in reports.monthly_avg_nav_by_scheme(fnav, dim).collect()] == [15.0]
    assert reports.nav_growth(fnav, dim).count() == 2
    top = reports.top_funds_by_latest_aum(faum, dim).collect()
    assert [r["scheme_name"] for r in top] == ["Same", "C", "D", "E", "F"]
    assert top[0]["full_date"] == dt.date(2024, 2, 1)
    assert reports.low_expense_funds(fperf, dim).count() == 1
    assert [r["returns_3y_pct"] for r in reports.top_funds_by_3y_return(fperf, dim).collect()] == [8.0, 1.0]
    growth = reports.sip_yoy_growth(ftx).collect()
    assert [(r["year"], r["yoy_growth_pct"]) for r in growth] == [(2024, None), (2026, 50.0)]
    states = reports.transactions_by_state(ftx).collect()
    assert len(states) == 3 and any(r["state"] is None for r in states)
    mix = {r["transaction_type"]: r for r in reports.transaction_mix(ftx).collect()}
    assert mix["Redemption"]["total_value"] == 1.01 and mix["SIP"]["num_txns"] == 2
