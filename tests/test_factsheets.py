"""The fund and investor reports against plain loops over the clean feeds."""

import os
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from fundmart.plans import cleaning, factsheets, flows
from fundmart.sources import load_feeds


@pytest.fixture(scope="module")
def feeds(spark, data_root):
    raw = load_feeds(spark, os.path.join(data_root, "sf0.001"))
    clean = cleaning.clean_feeds(dict(raw))
    return {"master": raw["fund_master"], "nav": clean["nav_history"].clean(),
            "txn": clean["investor_transactions"].clean(), "perf": clean["scheme_performance"].clean()}


@pytest.fixture(scope="module")
def frames(feeds):
    out = {name: df.toPandas() for name, df in feeds.items()}
    for name, date in (("nav", "nav_date"), ("txn", "transaction_date"), ("perf", "period_end_date")):
        out[name][date] = pd.to_datetime(out[name][date])
    return out


def _signed(txn):
    return np.where(txn.transaction_type == "Redemption", -txn.amount, txn.amount)


def _as_of(series, day):
    upto = series[series.nav_date <= day]
    return None if upto.empty else upto.nav.iloc[-1]


def _close(got, want, tolerance=1e-6):
    if want is None or want != want:
        return got is None or got != got
    return got is not None and abs(got - want) <= tolerance * max(1.0, abs(want))


def test_streaks_take_the_latest_of_equal_runs(spark):
    rows = [("a", "2023-11-05", "SIP"), ("a", "2023-12-05", "SIP"), ("a", "2023-12-09", "SIP"),
            ("a", "2024-01-31", "SIP"), ("a", "2024-03-01", "SIP"), ("a", "2024-02-01", "Lumpsum"),
            ("b", "2023-12-01", "SIP"), ("b", "2024-02-01", "SIP"), ("c", "2024-02-01", "Redemption")]
    txn = spark.createDataFrame(rows, "investor_id string, d string, transaction_type string").selectExpr(
        "investor_id", "date(d) transaction_date", "transaction_type")
    got = {tuple(map(str, r)) for r in flows.investor_sip_streaks(txn).collect()}
    assert got == {("a", "3", "2023-11-01", "2024-01-01"), ("b", "1", "2024-02-01", "2024-02-01")}


def test_penetration_matches_sets(feeds, frames):
    houses = dict(zip(frames["master"].amfi_code, frames["master"].fund_house))
    per_house, per_state = defaultdict(set), defaultdict(set)
    for r in frames["txn"].itertuples():
        state = r.state if isinstance(r.state, str) else None
        per_house[state, houses.get(r.amfi_code)].add(r.investor_id)
        per_state[state].add(r.investor_id)
    got = flows.state_fund_house_penetration(feeds["txn"], feeds["master"]).collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in got} == {
        k: (len(v), len(per_state[k[0]])) for k, v in per_house.items()}
    assert len(got) == len(per_house)
    assert all(r.penetration_pct == 100.0 * r.num_investors / r.state_investors for r in got)


def test_flow_attribution_matches_period_by_period(feeds, frames):
    nav = dict(list(frames["nav"].sort_values("nav_date").groupby("amfi_code")))
    txn = dict(list(frames["txn"].assign(flow=_signed(frames["txn"])).groupby("amfi_code")))
    want = {}
    for fund, reports in frames["perf"].sort_values("period_end_date").groupby("amfi_code"):
        rows = list(reports.itertuples())
        for before, now in zip(rows, rows[1:]):
            t = txn.get(fund)
            flow = 0.0 if t is None else t.flow[(t.transaction_date > before.period_end_date)
                                                & (t.transaction_date <= now.period_end_date)].sum() / 1e7
            a, b = (_as_of(nav[fund], r.period_end_date) if fund in nav else None for r in (before, now))
            market = before.aum_cr * (b - a) / a if a and b else None
            want[fund, now.period_end_date.date()] = (now.aum_cr - before.aum_cr, flow, market)
    got = factsheets.fund_flow_attribution(feeds["perf"], feeds["nav"], feeds["txn"]).collect()
    assert {(r.amfi_code, r.period_end_date) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        change, flow, market = want[r.amfi_code, r.period_end_date]
        assert _close(r.aum_change_cr, change, 1e-9) and _close(r.net_flow_cr, flow, 1e-9)
        assert _close(r.market_cr, market, 1e-9)
        assert _close(r.unexplained_cr, None if market is None else change - flow - market, 1e-8)


def test_factsheet_covers_every_month_of_every_feed(feeds, frames):
    def keys(name, date):
        d = frames[name]
        return list(zip(d.amfi_code, d[date].dt.year, d[date].dt.month))

    got = {(r.amfi_code, r.year, r.month): r for r in factsheets.fund_monthly_factsheet(
        feeds["master"], feeds["nav"], feeds["txn"], feeds["perf"]).collect()}
    priced, traded = keys("nav", "nav_date"), keys("txn", "transaction_date")
    reported = keys("perf", "period_end_date")
    assert set(got) == set(priced) | set(traded) | set(reported)
    means = frames["nav"].assign(key=priced).groupby("key").nav.mean()
    money = frames["txn"].assign(key=traded, flow=_signed(frames["txn"])).groupby("key").agg(
        flow=("flow", "sum"), investors=("investor_id", "nunique"))
    aum = dict(zip(reported, frames["perf"].sort_values("period_end_date").aum_cr.reindex(frames["perf"].index)))
    for key, r in got.items():
        assert (abs(r.avg_nav - means[key]) <= 0.005 + 1e-9) if key in means.index else r.avg_nav is None
        flow, investors = money.loc[[key]].iloc[0] if key in money.index else (0.0, 0)
        assert _close(r.net_flow, flow) and r.num_investors == investors
        assert r.aum_cr == aum.get(key)
