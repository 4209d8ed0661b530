import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fundmart.plans import approx, cleaning, flows, performance
from fundmart.sources import load_feed


@pytest.fixture(scope="module")
def clean(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    feeds = {n: load_feed(spark, d, n) for n in
             ("fund_master", "nav_history", "investor_transactions", "scheme_performance")}
    c = cleaning.clean_feeds(feeds)
    return {
        "master": feeds["fund_master"],
        "nav": c["nav_history"].clean(),
        "txn": c["investor_transactions"].clean(with_lineage=True),
        "perf": c["scheme_performance"].clean(),
    }


def test_cohort_retention_offsets(clean):
    rows = flows.sip_cohort_retention(clean["txn"]).collect()
    by_cohort = {}
    for r in rows:
        by_cohort.setdefault(r["cohort_month"], []).append(r)
    for cohort, rs in by_cohort.items():
        offsets = sorted(r["month_offset"] for r in rs)
        assert offsets == list(range(len(offsets)))
        zero = [r for r in rs if r["month_offset"] == 0][0]
        assert zero["active_investors"] == zero["cohort_size"] and zero["retention_pct"] == 100.0


def test_approximations_within_bounds(clean):
    txn = clean["txn"]
    exact = {r["amfi_code"]: r["n"] for r in
             txn.groupBy("amfi_code").agg(F.count_distinct("investor_id").alias("n")).collect()}
    for r in approx.approx_distinct_investors_by_fund(txn).collect():
        e = exact[r["amfi_code"]]
        assert abs(r["approx_investors"] - e) <= max(2, 0.05 * e)
    pdf = txn.toPandas()
    for r in approx.approx_amount_quantiles_by_type(txn).collect():
        a = np.sort(pdf[pdf.transaction_type == r["transaction_type"]].amount.to_numpy())
        n = len(a)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = np.where(a == r[col])[0] + 1
            target = math.ceil(q * n)
            assert ranks.size and np.min(np.abs(ranks - target)) <= 0.01 * n + 1
    hh = {r["amfi_code"] for r in approx.approx_heavy_hitter_funds(txn).collect()}
    counts = pdf.amfi_code.value_counts()
    assert {c for c, k in counts.items() if k >= 0.011 * len(pdf)} <= hh
    assert not {c for c, k in counts.items() if k < 0.009 * len(pdf)} & hh


def test_sample_is_stable_across_layouts(clean):
    a = approx.sampled_sip_total_estimate(clean["txn"])
    b = approx.sampled_sip_total_estimate(clean["txn"].repartition(5))
    assert sorted(a.collect()) == sorted(b.collect())


def test_rank_and_growth(clean):
    ranks = performance.category_return_rank(clean["perf"], clean["master"]).collect()
    for r in ranks:
        same = [x for x in ranks if x["category"] == r["category"]]
        assert r["rank"] == 1 + sum(1 for x in same if x["returns_1y_pct"] > r["returns_1y_pct"])
        assert r["num_funds"] == len(same)
    growth = performance.aum_month_over_month_growth(clean["perf"]).where("prev_aum_cr is null")
    assert growth.count() == clean["perf"].select("amfi_code").distinct().count()
