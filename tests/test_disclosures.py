"""Investor history, revisions and assets by state against plain loops over whole small tables."""

import itertools
import math
import os
from collections import Counter, defaultdict
from datetime import timedelta

import pandas as pd
import pytest

from fundmart.plans import cleaning, flows, profiling, star
from fundmart.sources import load_feeds
from tests import brute


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return load_feeds(spark, os.path.join(data_root, "sf0.001"))


@pytest.fixture(scope="module")
def feeds(raw):
    clean = cleaning.clean_feeds(dict(raw))
    return {"nav": clean["nav_history"].clean(), "txn": clean["investor_transactions"].clean(with_lineage=True)}


@pytest.fixture(scope="module")
def rows(feeds):
    return {name: [r.asDict() for r in df.collect()] for name, df in feeds.items()}


@pytest.fixture(scope="module")
def priced(rows):
    """Each transaction with the date and price it was made at, and its signed units."""
    prices = defaultdict(list)
    for r in sorted(rows["nav"], key=lambda r: r["nav_date"]):
        prices[r["amfi_code"]].append((r["nav_date"], r["nav"]))
    out = []
    for r in rows["txn"]:
        upto = [p for p in prices.get(r["amfi_code"], []) if p[0] <= r["transaction_date"]]
        if upto:
            sign = -1 if r["transaction_type"] == "Redemption" else 1
            out.append({**r, "priced_on": upto[-1][0], "sign": sign, "units": sign * r["amount"] / upto[-1][1]})
    return prices, out


def test_investor_periods_give_the_values_in_force_on_each_date(spark, feeds, rows):
    table = star.dim_investor(star.investor_periods(feeds["txn"])).collect()
    assert sorted(r.investor_key for r in table) == list(range(1, len(table) + 1))
    last_line = {}
    for r in sorted(rows["txn"], key=lambda r: r["line_no"]):
        last_line[r["investor_id"], r["transaction_date"]] = (r["state"], r["kyc_status"])
    periods = defaultdict(list)
    for r in sorted(table, key=lambda r: r.valid_from):
        periods[r.investor_id].append(r)
    for (investor, day), values in last_line.items():
        held = [p for p in periods[investor] if p.valid_from <= day and (p.valid_to is None or day <= p.valid_to)]
        assert [(p.state, p.kyc_status) for p in held] == [values]
    for own in periods.values():
        assert [p.is_current for p in own] == [False] * (len(own) - 1) + [True] and own[-1].valid_to is None
        for a, b in itertools.pairwise(own):
            assert a.valid_to == b.valid_from - timedelta(days=1) and (a.state, a.kyc_status) != (b.state, b.kyc_status)


def test_month_closes_match_cleaning_what_had_arrived(raw):
    feed = raw["investor_transactions"].toPandas()
    month = lambda days: pd.to_datetime(days).dt.to_period("M")

    def known(upto):
        clean, _ = brute.clean_transactions(feed[feed.received_at < upto] if upto is not None else feed)
        if clean.empty:
            return {}
        clean["flow"] = clean.amount.where(clean.transaction_type != "Redemption", -clean.amount)
        return {m: (len(g), g.flow.sum()) for m, g in clean.groupby(month(clean.transaction_date))}

    last = feed.received_at.max().to_period("M") + 1
    final, want = known(None), {}
    for close in pd.period_range(min(final) + 1, last, freq="M"):
        then = known(close.to_timestamp())
        want |= {(str(m), str(close)): then.get(m, (0, 0.0)) for m in final if m < close}
    got = {(str(r.flow_month)[:7], str(r.close_date)[:7]): r for r in flows.month_close_revisions(raw["investor_transactions"]).collect()}
    assert got.keys() == want.keys()
    for (m, close), (n, flow) in want.items():
        before = want.get((m, str(pd.Period(close) - 1)))
        row = got[m, close]
        assert row.num_txns == n and abs(row.net_flow - flow) < 1e-3
        assert (row.revision is None) == (before is None) and (before is None or abs(row.revision - flow + before[1]) < 2e-3)


def test_an_earlier_line_that_arrives_later_replaces_a_known_row(spark):
    # Made-up rows: line 1 arrives two months after line 2 of the same transaction.
    one = ("T", "I", 1, "SIP", "2024-01-10", "Verified", "Goa")
    feed = spark.createDataFrame([(2, *one, 100.0, "2024-01-11"), (1, *one, 70.0, "2024-03-01")],
                                 "line_no long, transaction_id string, investor_id string, amfi_code long, transaction_type string, "
                                 "transaction_date string, kyc_status string, state string, amount double, received_at string")
    out = flows.month_close_revisions(feed.withColumn("received_at", feed.received_at.cast("timestamp")))
    assert [(str(r.close_date), r.num_txns, r.net_flow, r.revision) for r in out.orderBy("close_date").collect()] == [
        ("2024-02-01", 1, 100.0, None), ("2024-03-01", 1, 100.0, 0.0), ("2024-04-01", 1, 70.0, -30.0)]


def test_funds_held_together_match_sets_of_buyers(feeds, rows):
    buyers = defaultdict(set)
    for r in rows["txn"]:
        if r["transaction_type"] != "Redemption":
            buyers[r["amfi_code"]].add(r["investor_id"])
    everyone = len(set().union(*buyers.values()))
    want = {}
    for a, b in itertools.combinations(sorted(buyers), 2):
        if (n := len(buyers[a] & buyers[b])) >= 3:
            want[a, b] = (n, 100 * n / len(buyers[a]), 100 * n / len(buyers[b]), n * everyone / len(buyers[a]) / len(buyers[b]))
    got = flows.funds_held_together(flows.fund_baskets(feeds["txn"]), least_common=3).collect()
    assert want and {(r[0], r[1]): pytest.approx(tuple(r[2:])) for r in got} == want


def test_profiles_match_plain_counts(spark, raw):
    # Made-up values: padding of several kinds, both zeros, NaN and empty text.
    odd = spark.createDataFrame([("a", 0.0, 1), ("a ", -0.0, 2), (" a", float("nan"), 2), ("", float("nan"), None), (None, None, -5)],
                                "word string, x double, k long")
    tables = {**raw, "odd": odd, "none": odd.limit(0)}
    got = {(r.table_name, r.column_name): tuple(r[2:]) for r in profiling.profile_columns(tables).collect()}
    assert got["none", "word"] == (0, 0, 0, 0, 0, None, None, None, None, None)
    want = {}
    for table, df in tables.items():
        cells = df.collect()
        for name, kind in df.dtypes:
            values = [r[name] for r in cells if r[name] is not None]
            plain = [v for v in values if v == v]
            counts = Counter("NaN" if v != v else v for v in values)
            text, number = kind == "string", kind in ("bigint", "double")
            lengths = [len(v) for v in values] if text else []
            want[table, name] = (
                len(cells), len(cells) - len(values), len(counts), max(counts.values(), default=0),
                sum(v != v.strip(brute.SPACES) for v in values) if text else None, min(lengths, default=None), max(lengths, default=None),
                len(values) - len(plain) if number else None,
                *((min(plain, default=None), max(plain, default=None)) if number else (None, None)))
    assert got == want
