"""Reports against plain loops over the clean rows, and stored jobs against the rows they store."""

import calendar
import datetime as dt
import math
import os
import statistics
from collections import defaultdict

import pytest

from fundmart import jobs
from fundmart.functions.dates import calendar_attributes
from fundmart.plans import approx, cleaning, flows, performance, reports, star
from fundmart.sources import load_feeds


@pytest.fixture(scope="module")
def feeds(spark, data_root):
    raw = load_feeds(spark, os.path.join(data_root, "sf0.001"))
    cleaned = cleaning.clean_feeds(dict(raw))
    return {"master": raw["fund_master"], "cleaned": cleaned, "nav": cleaned["nav_history"].clean(),
            "txn": cleaned["investor_transactions"].clean(with_lineage=True),
            "perf": cleaned["scheme_performance"].clean()}


@pytest.fixture(scope="module")
def rows(feeds):
    return {name: df.collect() for name, df in feeds.items() if name != "cleaned"}


def grouped(rows, key):
    out = defaultdict(list)
    for row in rows:
        out[key(row)].append(row)
    return out


def same(found, keys, want):
    """The report has one row per key of ``want``, with its values in column order."""
    got = {tuple(r[:keys]): tuple(r[keys:]) for r in found.collect()}
    assert len(got) == found.count() and got.keys() == want.keys() and got
    for key, values in want.items():
        assert len(values) == len(got[key])
        for a, b in zip(got[key], values):
            equal = math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if isinstance(a, float) and b is not None else a == b
            assert equal, (key, got[key], values)


def money(rows, *types):
    return math.fsum(r.amount for r in rows if r.transaction_type in types)


def month_of(day):
    return day.year, day.month


def test_calendar_attributes_match_the_standard_library(spark):
    days = [dt.date(2023, 12, 25) + dt.timedelta(i) for i in range(440)]
    found = spark.createDataFrame([(d,) for d in days], "d date").select(*[c.alias(n) for n, c in calendar_attributes("d").items()])
    same(found, 1, {(int(f"{d:%Y%m%d}"),): (
        d, d.year, (d.month + 2) // 3, d.month, calendar.month_name[d.month], d.day, calendar.day_name[d.weekday()],
        int(d.weekday() > 4), int(d.day == calendar.monthrange(d.year, d.month)[1])) for d in days})


def test_flows_by_fund_and_month(feeds, rows):
    groups = grouped(rows["txn"], lambda r: (r.amfi_code, *month_of(r.transaction_date)))
    same(flows.monthly_net_flows_by_fund(feeds["txn"]), 3, {
        key: (i := money(g, "SIP", "Lumpsum"), o := money(g, "Redemption"), i - o, len(g)) for key, g in groups.items()})
    same(flows.redemption_ratio_by_fund(feeds["txn"]), 1, {
        (fund,): (i := money(g, "SIP", "Lumpsum"), o := money(g, "Redemption"), o / i if i else None,
                  len({r.investor_id for r in g})) for fund, g in grouped(rows["txn"], lambda r: r.amfi_code).items()})


def test_investor_profiles_and_ranking(feeds, rows):
    groups = grouped(rows["txn"], lambda r: r.investor_id)
    same(flows.investor_activity_summary(feeds["txn"]), 1, {
        (who,): (len(g), len({r.amfi_code for r in g}), money(g, "SIP", "Lumpsum"), money(g, "Redemption"),
                 min(r.transaction_date for r in g), max(r.transaction_date for r in g),
                 len({month_of(r.transaction_date) for r in g if r.transaction_type == "SIP"}))
        for who, g in groups.items()})
    buyers = {who: g for who, g in groups.items() if any(r.transaction_type != "Redemption" for r in g)}
    best = sorted(buyers, key=lambda who: (-round(money(buyers[who], "SIP", "Lumpsum"), 2), who))[:7]
    same(flows.top_investors_by_invested_amount(feeds["txn"], 7), 1, {
        (i + 1,): (who, money(groups[who], "SIP", "Lumpsum"), len(groups[who])) for i, who in enumerate(best)})


def test_months_by_type_and_lateness(feeds, rows):
    groups = grouped(rows["txn"], lambda r: month_of(r.transaction_date))
    pivot = flows.monthly_type_pivot(feeds["txn"]).select(
        "year", "month", "sip_count", "sip_amount", "lumpsum_count", "lumpsum_amount", "redemption_count",
        "redemption_amount", "total_count")
    same(pivot, 2, {key: (*(v for kind in ("SIP", "Lumpsum", "Redemption")
                            for v in (sum(r.transaction_type == kind for r in g), money(g, kind))), len(g))
                    for key, g in groups.items()})
    delays = {key: [(r.received_at.date() - r.transaction_date).days for r in g] for key, g in groups.items()}
    same(flows.late_arrival_report(feeds["txn"]), 2, {
        key: (len(d), sum(n >= 4 for n in d), max(d)) for key, d in delays.items()})


def test_kyc_by_state(feeds, rows):
    by_state = grouped(rows["txn"], lambda r: r.state)
    parts = {state: [math.fsum(r.amount for r in g if r.kyc_status == status)
                     for status in ("Verified", "Pending", "Rejected")] for state, g in by_state.items()}
    same(flows.kyc_exposure_by_state(feeds["txn"]), 1, {
        (state,): (*p, 100 * (p[1] + p[2]) / sum(p)) for state, p in parts.items()})
    same(reports.kyc_by_state(feeds["txn"]), 2, {
        key: (len(g),) for key, g in grouped(rows["txn"], lambda r: (r.state, r.kyc_status)).items()})


def test_assets_by_house_and_category(feeds, rows):
    master = {r.amfi_code: r for r in rows["master"]}
    last = max(r.period_end_date for r in rows["perf"])
    latest = [r for r in rows["perf"] if r.period_end_date == last]
    total = math.fsum(r.aum_cr for r in latest)
    same(performance.fund_house_aum_share(feeds["perf"], feeds["master"]), 1, {
        (house,): (s := math.fsum(r.aum_cr for r in g), len(g), 100 * s / total)
        for house, g in grouped(latest, lambda r: master[r.amfi_code].fund_house).items()})
    want = {}
    for key, g in grouped(rows["perf"], lambda r: (master[r.amfi_code].category, r.period_end_date)).items():
        costs = [r.expense_ratio_pct for r in g if r.expense_ratio_pct is not None]
        want[key] = (math.fsum(r.aum_cr for r in g), len(g), statistics.fmean(costs) if costs else None)
    same(performance.category_monthly_aum(feeds["perf"], feeds["master"]), 2, want)


def test_category_averages(feeds, rows):
    built = star.build_star(feeds["master"], feeds["cleaned"])
    category = {r.amfi_code: r.category for r in rows["master"]}
    found = {r.category: r for r in reports.category_performance(built.fact_performance, built.dim_fund).collect()}
    groups = grouped(rows["perf"], lambda r: category[r.amfi_code])
    assert found.keys() == groups.keys()
    for name, g in groups.items():
        costs = [r.expense_ratio_pct for r in g if r.expense_ratio_pct is not None]
        assert abs(found[name].avg_1y_return - statistics.fmean(r.returns_1y_pct for r in g)) <= 0.005 + 1e-9
        assert abs(found[name].avg_expense_ratio - statistics.fmean(costs)) <= 0.005 + 1e-9
        assert found[name].num_funds == len({r.amfi_code for r in g})


def test_flags_and_forecasts(feeds, rows):
    def flagged(g):
        return sum(r.is_return_anomaly or r.is_expense_ratio_out_of_range for r in g)

    same(performance.performance_flag_summary(feeds["perf"]), 1, {
        (day,): (len(g), sum(r.is_return_anomaly for r in g), sum(r.is_expense_ratio_out_of_range for r in g),
                 100 * flagged(g) / len(g)) for day, g in grouped(rows["perf"], lambda r: r.period_end_date).items()})
    want = {}
    for fund, g in grouped(rows["perf"], lambda r: r.amfi_code).items():
        if len(g) >= 6:
            last = max(r.period_end_date for r in g)
            ahead = [(r.period_end_date.year - last.year) * 12 + r.period_end_date.month - last.month - 1 for r in g]
            slope, level = statistics.linear_regression(ahead, [r.aum_cr for r in g])
            month = dt.date(last.year + last.month // 12, last.month % 12 + 1, 1)
            want[fund,] = (len(g), round(slope, 5), month, round(level, 5))
    found = performance.aum_forecast_next_month(feeds["perf"]).selectExpr(
        "amfi_code", "n", "round(slope_per_month, 5)", "forecast_month", "round(forecast_aum_cr, 5)")
    same(found, 1, want)


def test_reported_returns_against_prices(feeds, rows):
    series = {fund: sorted((r.nav_date, r.nav) for r in g) for fund, g in grouped(rows["nav"], lambda r: r.amfi_code).items()}
    want = {}
    for r in rows["perf"]:
        end = r.period_end_date
        start = end.replace(year=end.year - 1, day=28 if (end.month, end.day) == (2, 29) else end.day)
        upto = [[nav for day, nav in series.get(r.amfi_code, []) if day <= limit] for limit in (start, end)]
        if all(upto):
            implied = 100 * (upto[1][-1] - upto[0][-1]) / upto[0][-1]
            want[r.amfi_code, end] = (r.returns_1y_pct, implied, r.returns_1y_pct - implied)
    same(performance.reported_vs_nav_return_gap(feeds["perf"], feeds["nav"]), 2, want)


def test_codes_without_a_fund_are_listed(feeds, rows):
    gone = rows["txn"][0].amfi_code
    found = star.orphan_codes(feeds["master"].where(f"amfi_code <> {gone}"), feeds["cleaned"]).collect()
    names = {"nav_history": "nav", "investor_transactions": "txn", "scheme_performance": "perf"}
    assert {tuple(r) for r in found} == {
        (feed, gone, n) for feed, name in names.items() if (n := sum(r.amfi_code == gone for r in rows[name]))}


def test_stored_copies_equal_what_was_written(spark, small_dir, rows):
    counts = {}
    for job in (jobs.csv_round_trip, jobs.star_round_trip):
        for name, written, read, differing in job(spark, small_dir).collect():
            assert written == read > 0 and differing == 0
            counts[name] = written
    assert [counts[n] for n in ("nav_history", "investor_transactions", "fact_nav", "fact_transactions", "dim_fund")] == [
        len(rows[n]) for n in ("nav", "txn", "nav", "txn", "master")]
